"""The text model: word counts against a plain count, held-out texts, and probabilities that add up."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.text_model import score_texts

FIELDS = "doc_id long, text string, score string"


def make_rows():
    """Made-up texts: sentences of a small grammar, plus null, empty, blank and odd ones."""
    rng = random.Random(3)
    def sentence():
        return f"The {rng.choice(['cat', 'dog', 'bird'])} {rng.choice(['sees', 'hears'])} the {rng.choice(['tree', 'river', 'moon'])}."
    rows = [(i, " ".join(sentence() for _ in range(12)), "x") for i in range(200)]
    return rows + [(200, None, "x"), (201, "", "x"), (202, " \n\t", None), (203, "A\x1fb É é THE", "x"), (None, "the cat", "x"), (5, "the", "x"), (204, "zyx" * 2000, "x")]


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame(make_rows(), FIELDS).repartition(3)
    return score_texts(docs, F.col("doc_id") % 5 != 1).collect()


def test_base_scores_match_a_plain_count(scored):
    rows = [(i, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]) for i, t, _ in make_rows()]
    counts = Counter(w for i, words in rows if i is not None and i % 5 != 1 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    wanted = sorted((-1 if i is None else i, len(ws), sum(w in counts for w in ws), round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws), 6)) for i, ws in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == wanted
    assert {r.train_tokens for r in scored} == {total}


def test_word_order_helps_with_unseen_texts(scored):
    unseen = [r for r in scored if not r.trained and r.n_tokens > 50]
    assert len(unseen) == 40 and all(r.base_score < r.score < 0 and r.bits_per_byte < 1.5 for r in unseen)


def test_probabilities_of_all_next_tokens_add_up(spark):
    """One-word texts over all words known to the model, and the mass left for new words."""
    rows = [(i, w, "") for i, w in enumerate(["a", "b", "b", "c", "c", "c", "d"] * 3)]
    probes = [(100 + i, w, "") for i, w in enumerate(["", "a", "b", "c", "d"])]
    got = score_texts(spark.createDataFrame(rows + probes, FIELDS), F.col("doc_id") < 100).where("doc_id >= 100").collect()
    assert 0.5 < sum(10**r.score for r in got) <= 1


def test_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame(make_rows()[:3], FIELDS)
    got = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(got) == 3 and all(r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in got)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
