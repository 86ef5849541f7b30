"""Language identification by compression.

Each language has a raw-content zstandard dictionary of its words, the most frequent last. A text
belongs to the language whose dictionary makes it smallest. Words instead of running text keep a
passage that the sample happens to share with a text from deciding. Where the runner-up comes close,
the answer is marked as rejected.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import derive, utf8

#: Labelled documents per language that a model is fitted on, at most, and bytes of their words kept.
SAMPLE_DOCS = 64
DICT_BYTES = 32 << 10
#: Least advantage over the runner-up, as a share of the runner-up's size.
MARGIN = 0.01
#: Texts are compressed in blocks of this many bytes, so that the dictionary counts all the way.
BLOCK = 16 << 10
LEVEL = 6
#: A-Z to lower case; other ASCII than letters to spaces.
FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if b > 127 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def folded(text: bytes) -> bytes:
    return b" ".join(text.translate(FOLD).split())


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCS, size: int = DICT_BYTES) -> dict[str, bytes]:
    """Frequent words per language, from at most ``sample`` labelled documents each.

    A document is drawn per language and hash slot of its id, so a frequent language or source costs
    no more than others. All lists are cut to the size of the shortest one (but not under 4 KB), as a
    larger dictionary would win by its size. Rows without label, id or text are not used.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    h = F.xxhash64("id")
    labelled = usable.where("id is not null and lang is not null and text is not null")
    chosen = labelled.groupBy("lang", F.pmod(h, F.lit(sample)).alias("slot")).agg(F.min_by("id", h).alias("id")).select("lang", "id")
    found: dict[str, Counter] = {}
    for r in labelled.join(F.broadcast(chosen), ["lang", "id"]).select("lang", "text").collect():  # `sample` rows per language
        found.setdefault(r.lang, Counter()).update(set(folded(r.text.encode()).split()))
    ranked = {k: b" ".join(sorted(n, key=lambda w: (-n[w], w))) for k, n in sorted(found.items()) if n}
    least = max(4096, min([size, *map(len, ranked.values())]))
    return {k: b" ".join(reversed(v[:least].split())) for k, v in ranked.items()}


def identify_languages(docs: DataFrame, model: dict[str, bytes], margin: float = MARGIN, text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to whole texts.

    The score is the advantage over the runner-up, full at a tenth of its size. Texts that are null or
    have no letter, and all texts if the model is empty, get ``und``, score 0 and are rejected. So are
    texts whose advantage is under ``margin``, which keep their best language. Ties go to the language
    first in the alphabet.
    """
    names = sorted(model)

    def make():
        presses = []
        for name in names:
            d = zstandard.ZstdCompressionDict(model[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=BLOCK, dict_size=len(model[name]), write_content_size=False, write_checksum=False, write_dict_id=False)
            d.precompute_compress(compression_params=how)
            presses.append(zstandard.ZstdCompressor(dict_data=d, compression_params=how))

        def one(text):
            plain = folded(text)
            if not names or not plain or not (any(97 <= b <= 122 for b in plain[:64]) or any(c.isalpha() for c in text.decode("utf-8", "replace"))):
                return UNKNOWN, 0.0, True
            blocks = [plain[i : i + BLOCK] for i in range(0, len(plain), BLOCK)]
            sizes = [sum(len(p.compress(b)) for b in blocks) for p in presses]
            best = int(np.argmin(sizes))
            second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
            ahead = (second - sizes[best]) / second
            return names[best], min(1.0, 10 * ahead), ahead < margin

        return lambda texts: list(zip(*map(one, utf8(texts)))) or [[]] * 3

    return derive(docs, make, "lang_pred string, score double, rejected boolean", (text_col,), drop)


def fold_of(id_col: str, folds: int = 3) -> Column:
    """A document's fold for held-out measurements, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))
