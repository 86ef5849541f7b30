"""Text expressions: whitespace trim, sentinels, canonical codes, accent folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented letters and their plain forms, position by position.
ACCENTED = "áàâãäéêèíóôõöúüç"
PLAIN = "aaaaaeeeiooooouuc"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def blank_to_null(c: Column) -> Column:
    """Whitespace-trimmed text, NULL when nothing is left."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def null_sentinels(c: Column, tokens=("na", "n/a", "null", "none")) -> Column:
    """Trimmed text; blank text or a placeholder token (any case) becomes NULL."""
    t = F.trim(c)
    return F.when((trim_ws(t) == "") | F.lower(t).isin(*tokens), F.lit(None)).otherwise(t)


def canonicalize(c: Column, synonyms: dict[str, tuple[str, ...]]) -> Column:
    """Lower-case and trim, then map every listed spelling to its code; others pass through lowered."""
    lowered = F.lower(F.trim(c))
    out = None
    for code, spellings in synonyms.items():
        cond = lowered.isin(*spellings)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(lowered) if out is not None else lowered


def strip_accents(c: Column) -> Column:
    """Replace Portuguese accented letters with plain ones (input expected lower case)."""
    return F.translate(c, ACCENTED, PLAIN)


def normalize_text(c: Column) -> Column:
    """Lower-case, strip accents, collapse white-space runs to one space and trim."""
    return trim_ws(F.regexp_replace(strip_accents(F.lower(c)), r"\s+", " "))


def has_special_chars(c: Column) -> Column:
    """True when the text holds any character other than ASCII letters, digits, '_', white space or '-'."""
    return c.rlike(r"[^A-Za-z0-9_\s-]")
