"""Training, scoring and evaluating a multi-class image classifier with MLlib.

The classifier is a multinomial logistic regression on the pixel (or embedding) vector. Training
tries 1..``max_epochs`` optimiser passes and keeps the model with the lowest validation log-loss,
then saves it. Scores, confusion matrix and report are aggregates over scored rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .images import letter

#: Rows that one task reads at least in a pass of the optimiser, where there are more tasks than cores.
ROWS_A_TASK = 250_000


@dataclass
class TrainResult:
    model: LogisticRegressionModel
    passes: int
    validation_loss: float
    path: str | None


def features(df: DataFrame, col: str, size: int | None = None) -> DataFrame:
    """Add the vector ``features``; NULL where values are missing or, given ``size``, their number differs."""
    values = F.col(col).cast("array<double>")
    usable = values.isNotNull() & (F.size(values) > 0) & ~F.exists(values, lambda v: v.isNull() | F.isnan(v))
    if size:
        usable &= F.size(values) == size
    filled = F.transform(F.coalesce(values, F.array().cast("array<double>")), lambda v: F.coalesce(v, F.lit(0.0)))
    return df.withColumn("features", F.when(usable, array_to_vector(filled)))


def fingerprint(df: DataFrame, *settings) -> str:
    """A name for the rows of ``df`` in any order, together with settings."""
    found = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((df.dtypes, tuple(found), settings)).encode()).hexdigest()


def saved_model(data: DataFrame, folder: str, fit: Callable[[], LogisticRegressionModel], *settings) -> LogisticRegressionModel:
    """The model stored in ``folder`` for these data and settings; fitted and stored only if there is none."""
    spark = data.sparkSession
    path = f"{folder.rstrip('/')}/{fingerprint(data, *settings)}"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(place(path)):
        # a model appears under its name only when it is complete
        written = f"{path}-{uuid.uuid4().hex}"
        fit().save(written)
        fs.rename(place(written), place(path))
    return LogisticRegressionModel.load(path)


def validation_loss(model: LogisticRegressionModel, val: DataFrame, label: str = "class_index") -> float:
    """Mean negative log-probability of the true class on the validation rows."""
    p = model.transform(val).select(vector_to_array("probability").alias("p"), F.col(label).cast("int").alias("y"))
    loss = p.select((-F.log(F.greatest(F.get(F.col("p"), F.col("y")), F.lit(1e-15)))).alias("l")).agg(F.avg("l")).first()[0]
    return float(loss) if loss is not None else float("inf")


def in_few_parts(df: DataFrame) -> DataFrame:
    """Cached rows in few partitions: one per core, or more where each still holds ``ROWS_A_TASK`` rows.

    The optimiser reads its rows again and again, and every task of every pass reports to the driver.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_A_TASK))


def train_classifier(train: DataFrame, val: DataFrame, max_epochs: int = 10, reg: float = 0.0, path: str | None = None) -> TrainResult:
    """Fit on ``train`` (columns features, class_index) and keep the model with the lowest validation loss."""
    best = None
    cached = [df.where("features is not null").select("features", "class_index").persist() for df in (train, val)]
    train, val = map(in_few_parts, cached)
    for passes in range(1, max_epochs + 1):
        lr = LogisticRegression(featuresCol="features", labelCol="class_index", family="multinomial", maxIter=passes, regParam=reg, tol=0.0)
        m = lr.fit(train)
        loss = validation_loss(m, val)
        if best is None or loss < best.validation_loss:
            best = TrainResult(m, passes, loss, None)
    for df in cached:
        df.unpersist()
    if path:
        best.model.write().overwrite().save(path)
        best.path = path
    return best


def predict_top_k(model: LogisticRegressionModel, df: DataFrame, key: str = "vec_id", k: int = 5) -> DataFrame:
    """Best class, its confidence in percent, the ``k`` most probable classes (ties to the lower class).

    A row without features is kept with NULL results."""
    p = model.transform(df.where("features is not null")).select(key, vector_to_array("probability").alias("p"))
    p = p.unionByName(df.where("features is null").select(key, F.lit(None).cast("array<double>").alias("p")))
    ranked = F.array_sort(F.transform(F.col("p"), lambda v, i: F.struct((-v).alias("neg"), i.alias("c"), v.alias("v"))))
    top = F.slice(ranked, 1, k)
    return p.select(
        key,
        F.get(top, 0)["c"].cast("int").alias("predicted_class"),
        (F.get(top, 0)["v"] * 100).alias("confidence_pct"),
        F.transform(top, lambda s: s["c"].cast("int")).alias("top5_classes"),
        F.transform(top, lambda s: s["v"]).alias("top5_probs"),
        F.when(F.col("p").isNotNull(), letter(F.get(top, 0)["c"])).alias("letter"),
    )


def confusion_matrix(df: DataFrame, truth: str = "true_label", pred: str = "predicted") -> DataFrame:
    """Images per (true, predicted) class pair that occurs."""
    d = df.filter(F.col(truth).isNotNull())
    return d.groupBy(F.col(truth).cast("int").alias("true_label"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("image_count")
    )


def classification_report(df: DataFrame, truth: str = "true_label", pred: str = "predicted") -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Built from the confusion counts (one row per class pair), so the data is read once. An image without
    a prediction counts against its true class.
    """
    cm = confusion_matrix(df, truth, pred)
    tp = cm.filter(F.col("true_label") == F.col("predicted")).select(F.col("true_label").alias("c"), F.col("image_count").alias("tp"))
    sup = cm.groupBy(F.col("true_label").alias("c")).agg(F.sum("image_count").alias("support"))
    prd = cm.where("predicted is not null").groupBy(F.col("predicted").alias("c")).agg(F.sum("image_count").alias("npred"))
    per = sup.join(prd, "c", "full").join(tp, "c", "left").fillna(0, ["support", "npred", "tp"])
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("npred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.withColumns({"precision": prec, "recall": rec})
    per = per.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    )
    rows = per.select(F.col("c").cast("string").alias("row_name"), "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"), F.col("c").cast("bigint").alias("_o"))
    tot = per.agg(
        F.sum("tp").alias("tp"),
        F.sum("support").alias("n"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    acc = F.col("tp") / F.col("n")

    def row(name, p, r, f, order):
        return F.struct(
            F.lit(name).alias("row_name"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), F.col("n").cast("bigint").alias("support"), F.lit(order).cast("bigint").alias("_o"),
        )

    summary = tot.select(
        F.explode(
            F.array(
                row("accuracy", acc, acc, acc, 1_000_001),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 1_000_002),
                row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), 1_000_003),
            )
        ).alias("s")
    ).select("s.*")
    return rows.unionByName(summary).orderBy("_o").drop("_o")
