"""Lenient JSON: JSON text, or a Python-style literal (single quotes, None, True, False).

Parsing stays in the JVM: Python literal words outside quotes are rewritten to JSON words and
``from_json`` reads single-quoted names and strings. Placeholder text means "no data".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

NO_DATA = ("", "[]", "ERROR", "TIMEOUT_ERROR")

_WORDS = (("None", "null"), ("True", "true"), ("False", "false"))
_OPTIONS = {"allowSingleQuotes": "true"}
# A stretch without the word: quoted strings as a whole, and other text up to a letter it may start with.
_QUOTED = r""""[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"""


def normalize_literal(text: Column) -> Column:
    """Trim white space and rewrite None, True and False outside quoted strings to JSON words."""
    t = trim_ws(text)
    for py, js in _WORDS:
        first, rest = py[0], py[1:]
        before = rf"(?:[^\"'{first}]++|{_QUOTED}|{first}(?!{rest}\b)|(?<=\w){first})*+"
        t = F.regexp_replace(t, rf"\G({before}){py}\b", "$1" + js)
    return t


def is_no_data(text: Column) -> Column:
    return text.isNull() | trim_ws(text).isin(*NO_DATA)


def _object_text(text: Column) -> Column:
    """Text that parses as one object: as it stands if it is JSON, else with literal words rewritten;
    NULL if neither does."""
    plain = trim_ws(text)
    parses = lambda t: t.startswith("{") & t.endswith("}") & F.from_json(t, "map<string,string>", _OPTIONS).isNotNull()
    rewritten = normalize_literal(text)
    return F.when(parses(plain), plain).when(parses(rewritten), rewritten)


def parse_object(text: Column, schema: str) -> Column:
    """The object parsed with ``schema``; NULL unless the text is a JSON (or Python-literal) object."""
    return F.from_json(_object_text(text), schema, _OPTIONS)


def parse_status(text: Column) -> Column:
    """'no_data', 'parsed' or 'invalid' for lenient JSON object text."""
    return F.when(is_no_data(text), "no_data").when(_object_text(text).isNotNull(), "parsed").otherwise("invalid")
