"""Image jobs over the embeddings table (vec_id, embedding, label), each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...session import new_dir, shared_dir
from ...sources.tables import read_table, table_path
from ...streaming.runner import CAMERA_SCHEMA, read_files_stream
from . import arrivals as A
from . import images as I
from . import model as M

SPLIT_FRAC = 0.2
SEED = 42
EPOCHS = 10
#: Values of an image's vector.
VALUES = 64


def _images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return I.label_distribution(_images(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    return I.encode_labels(_images(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return I.stratified_split(_images(spark, root), SPLIT_FRAC, SEED)


def training_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all labelled rows with features and class index, train rows, validation rows)."""
    img = _images(spark, root)
    enc = I.encode_labels(img).select("vec_id", "class_index")
    split = I.stratified_split(img, SPLIT_FRAC, SEED).select("vec_id", "split")
    data = M.features(img, "embedding", VALUES).join(enc, "vec_id").join(split, "vec_id")
    return data, data.filter(F.col("split") == "train"), data.filter(F.col("split") == "validation")


def trained_model(spark: SparkSession, data: DataFrame, train: DataFrame, validation: DataFrame):
    """The stored classifier of these images, trained only if there is none yet."""
    rows = data.select("vec_id", "embedding", "class_index", "split")
    return M.saved_model(rows, f"{shared_dir(spark)}/models/images", lambda: M.train_classifier(train, validation, EPOCHS).model, EPOCHS)


def scored_validation(model, validation: DataFrame) -> DataFrame:
    return M.predict_top_k(model, validation).join(validation.select("vec_id", "class_index"), "vec_id")


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train, keep the best model by validation loss, save it, and report sizes and accuracy."""
    data, tr, va = training_sets(spark, root)
    hit = F.coalesce(F.col("predicted_class") == F.col("class_index"), F.lit(False))
    acc = scored_validation(trained_model(spark, data, tr, va), va).agg(F.avg(hit.cast("double")).alias("validation_accuracy"))
    sizes = data.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
        F.count_distinct("class_index").cast("int").alias("class_count"),
    )
    return sizes.crossJoin(acc)


def predict_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Score every image with the trained classifier."""
    return M.predict_top_k(trained_model(spark, *training_sets(spark, root)), M.features(_images(spark, root), "embedding", VALUES))


def train_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Whole image job: encode, split, train, predict the held-out set and report per-class scores."""
    data, tr, va = training_sets(spark, root)
    pred = scored_validation(trained_model(spark, data, tr, va), va)
    return M.classification_report(pred, truth="class_index", pred="predicted_class")


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Learn the letters from labelled camera images once, then read arriving images with the saved model."""
    run = new_dir(spark, "camera-images")
    frames = read_table(spark, root, "camera_frames")
    model = A.letter_model(frames, f"{shared_dir(spark)}/models/letters")
    A.held_out_accuracy(model, frames).write.parquet(f"{run}/accuracy")
    stream = read_files_stream(spark, table_path(root, "camera_frames"), CAMERA_SCHEMA)
    A.read_images(stream, model, f"{run}/letters", f"{run}/checkpoint")
    return A.stored_letters(spark, f"{run}/letters")
