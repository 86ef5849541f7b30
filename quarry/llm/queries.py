"""Jobs that apply the operators of this package to whole stored tables.

Each takes a session and the folder of the tables and returns a DataFrame. Vocabulary files are looked
up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, divergence, languages, licenses, packing, quality, repeats, secret_scan, simhash, text_model, token_files, vectors
from quarry.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words per document, how many lie in 20-word sequences seen earlier, and a digest of the rest."""
    found = repeats.remove_repeats(texts(spark, root), drop=("text",))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def license_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels per document."""
    found = licenses.scan_licenses(texts(spark, root), drop=("text",))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language per document, by a model that has not seen the documents of one fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    held_out = languages.fold_of("doc_id") == 1
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), model, drop=("text",))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token count per document, and digests of its ids and of the text decoded from them."""
    found = byte_pairs.encode_texts(texts(spark, root), vocabulary("byte_bpe_50k.json"), drop=("text",))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict per document."""
    return quality.judge_quality(texts(spark, root), drop=("text",))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash and near-duplicate group per document."""
    found = simhash.link_documents(texts(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token-id files and return what reading them back gives."""
    path = token_files.new_folder(spark, "token-files")
    token_files.write_token_files(texts(spark, root), vocabulary("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document."""
    docs = texts(spark, root)
    found = secret_scan.find_secrets(docs, secret_scan.train_detector(docs), drop=("text",))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_texts(texts(spark, root), vocabulary("word_bpe_49k.json"), carry=F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group per stored vector."""
    return vectors.link_vectors(read_table(spark, root, "embeddings"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a language model that has not seen the documents of one fold."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    found = text_model.score_texts(texts(spark, root), ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of each source differs from the other sources and from its language."""
    return divergence.audit_sources(read_table(spark, root, "documents").select("text", "lang", "source"))
