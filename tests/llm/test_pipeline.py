"""The stages of the corpus pipeline keep the documents' own columns, whatever their names."""

import random

import pytest

import corpus_pipeline

ENGLISH = "the quick brown fox jumps over the lazy dog and then it runs back to the river again because of the rain"
FIELDS = "doc_id long, text string, lang string, source string, n_chars int, score string, n_words int, spans string, _key int, lang_pred string"


def rows():
    """Made-up documents with columns named like those that the stages work with."""
    texts = {
        1: ENGLISH, 2: ENGLISH, 3: f"First {ENGLISH} and so on", 4: "der schnelle Fuchs springt über den Hund und läuft dann zum Fluss zurück", 5: None, 6: "12 34",
        7: "password = hunter2hunter2x and nothing else was written on the old note by the door", 8: "an der", 9: "zzz qqq",
    }
    return [(i, t, "de" if i in (4, 8) else "en" if i < 4 else None, "s", len(t or ""), f"score {i}", -i, f"1:{i}", 10 * i, "mine") for i, t in texts.items()]


def apply(spark, stage):
    docs = spark.createDataFrame(rows(), FIELDS)
    found = stage(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    kept = {r.doc_id: tuple(r) for r in found.collect()}
    given = {r[0]: r for r in rows()}
    for i, row in kept.items():
        assert row[5:] == given[i][5:] and row[3] == given[i][3] and row[4] == len(row[1] or "")
    return kept


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_columns_pass_unchanged(spark, name, stage):
    assert apply(spark, stage)


def test_labelled_documents_stay_and_those_without_a_language_go(spark):
    kept = apply(spark, corpus_pipeline.identify_language)
    assert kept.keys() >= {1, 2, 3, 4, 8} and not kept.keys() & {5, 6}
    assert kept[8][2] == "de"


def test_decisions_take_effect(spark):
    assert apply(spark, corpus_pipeline.drop_near_duplicates).keys() == {1, 3, 4, 5, 6, 7, 8, 9}
    cut = apply(spark, corpus_pipeline.drop_repeated_passages)
    assert 2 not in cut and cut[3][1] == "First and so on" and cut[1][1] == ENGLISH
    assert apply(spark, corpus_pipeline.mask_secrets)[7][1].startswith("[secret]")


def test_languages_found_decide_which_documents_share_a_sequence(spark):
    """Made-up documents in two made-up languages; one has the wrong label and one has none."""
    rng = random.Random(5)
    words = [["".join(rng.choices(parts, k=5)) for _ in range(n)] for parts, n in ((["the", "ing", "ou", "wh", "ea", "ly"], 1500), (["sch", "ung", "ei", "ber", "zu", "kk"], 1000))]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=200)), "de" if i % 2 else "en") for i in range(60)]
    rows[1], rows[3] = (1, rows[1][1], "en"), (3, rows[3][1], None)
    docs = corpus_pipeline.identify_language(spark, spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, n_chars int"), "")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in packed} == {i: "de" if i % 2 else "en" for i in range(60)}
    english, other = ({r.sequence_id for r in packed if r.doc_id % 2 == odd} for odd in (0, 1))
    assert english and other and not english & other
