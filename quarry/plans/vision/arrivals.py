"""Reading hand signs from arriving camera images with a model that was trained and saved before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...streaming.corrections import BatchStore
from .images import letter
from .model import features, saved_model

LETTERS = "frame_id bigint, predicted_label int, confidence_pct double, letter string"
PIXELS, SHADES, HELD_OUT = 28 * 28, 255, 5
PASSES, PENALTY = 100, 0.01


def pixel_features(frames: DataFrame) -> DataFrame:
    """Images with ``features``, which is NULL where a pixel is missing or no shade of grey."""
    images = frames.where("pixels is not null")
    shade = F.transform("pixels", lambda p: F.when(p.between(0, SHADES), p / SHADES))
    return features(images.withColumn("shades", shade), "shades", PIXELS).drop("shades", "pixels")


def letter_model(frames: DataFrame, folder: str) -> LogisticRegressionModel:
    """The stored model for the labelled images of ``frames``, fitted only if there is none.

    Every fifth frame id is left out, to measure the accuracy with.
    """
    chosen = frames.where((F.col("frame_id") % HELD_OUT != 0) & F.col("label").isNotNull() & F.col("pixels").isNotNull()).select("frame_id", "label", "pixels")

    def fit():
        rows = pixel_features(chosen).where("features is not null").select("features", F.col("label").cast("double"))
        return LogisticRegression(labelCol="label", family="multinomial", maxIter=PASSES, regParam=PENALTY).fit(rows)

    return saved_model(chosen, folder, fit, PASSES, PENALTY)


def label_letter(label: Column) -> Column:
    """Letter of a label: A to Y, where label 9, the moving J, has none."""
    return F.when(label == 9, "Error").otherwise(letter(F.when(label > 9, label - 1).otherwise(label)))


def read_letters(model: LogisticRegressionModel, frames: DataFrame) -> DataFrame:
    """One row per image with its most likely label; unusable images have no results."""
    rows = pixel_features(frames)
    scored = model.transform(rows.where("features is not null"))
    scored = scored.select("frame_id", F.col("prediction").cast("int").alias("predicted_label"), (F.array_max(vector_to_array("probability")) * 100).alias("confidence_pct"))
    scored = scored.withColumn("letter", label_letter(F.col("predicted_label")))
    return scored.unionByName(rows.where("features is null").select("frame_id"), allowMissingColumns=True)


def held_out_accuracy(model: LogisticRegressionModel, frames: DataFrame) -> DataFrame:
    """One row: usable labelled images that the model has not seen, and the share it reads right."""
    held = frames.where((F.col("frame_id") % HELD_OUT == 0) & F.col("label").isNotNull())
    found = read_letters(model, held).where("predicted_label is not null").join(held.select("frame_id", "label"), "frame_id")
    return found.agg(F.count("*").alias("images"), F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"))


def read_images(stream: DataFrame, model: LogisticRegressionModel, target: str, checkpoint: str) -> None:
    """Score all images that have arrived and store each once below ``target``; a restart goes on from there."""

    def score(rows: DataFrame, batch: int) -> None:
        store = BatchStore(rows.sparkSession, target)
        place = store.new_place()
        store.write(place, "letters", read_letters(model, rows))
        store.commit(batch, place)

    query = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_letters(spark: SparkSession, target: str) -> DataFrame:
    return BatchStore(spark, target).read("letters", LETTERS)
