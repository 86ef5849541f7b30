"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each result is written to the cluster's shared folder and read
again, so a lost executor never costs more than one stage. Every stage but the last returns the columns
of the documents it is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import languages, packing, queries, repeats, secret_scan, simhash, token_files
from quarry.sources.tables import read_table

#: Score of a language from which it replaces a document's label, and characters that the text needs for it:
#: in short texts a few names or foreign words decide.
CONTRADICTS, LONG = 0.5, 500


def slim(docs: DataFrame) -> DataFrame:
    """Id and text, and the other columns as one, so that none clashes with those a stage adds."""
    rest = (F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))
    return docs.select("doc_id", "text", F.struct(*rest).alias("rest"))


def restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, but for those that a stage has changed."""
    held = {c: F.col(c if c in ("doc_id", "text") else f"rest.`{c}`") for c in docs.columns}
    return found.select(*(c.alias(name) for name, c in (held | changed).items()))


def with_text(found: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    size = F.coalesce(F.length(text), F.col("rest.n_chars"))
    return restored(found, docs, text=text, n_chars=size.cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language, or with neither a clear one nor a label; fill in missing labels, and
    correct those that the text clearly contradicts. Sequences are packed by this language."""
    found = languages.identify_languages(slim(docs), languages.fit_languages(docs))
    label = F.col("rest.lang")
    clear = ~F.col("rejected") | (label.isNotNull() & (F.col("lang_pred") != languages.UNKNOWN))
    lang = F.when((F.col("score") >= CONTRADICTS) & (F.length("text") >= LONG), F.col("lang_pred")).otherwise(F.coalesce(label, "lang_pred"))
    return restored(found.where(clear), docs, lang=lang)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occurred earlier; documents of which nothing is left go."""
    found = repeats.remove_repeats(slim(docs)).where("n_removed = 0 or n_removed < n_words")
    return with_text(found, docs, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a placeholder."""
    found = secret_scan.find_secrets(slim(docs), secret_scan.train_detector(docs), drop=("text",))
    return with_text(found, docs, F.col("masked_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens, each of one language."""
    return packing.pack_texts(docs, queries.vocabulary("word_bpe_49k.json"), group="lang").withColumnRenamed("group", "lang")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored table ``documents``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = token_files.new_folder(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
