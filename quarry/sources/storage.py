"""Loading raw files into tables, exporting, compacting, promoting, profiling and auditing them.

A "table" here is a Parquet folder under a root (or a catalog table for promotion). The loops in
this module run over a handful of files or tables; every read, count and write inside them is a
distributed Spark job, and nothing but per-table metadata reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of the raw tables, as the loaders receive them.
LINEAGE = "_ingestion_timestamp timestamp, _source_file string, _source_bucket string"
LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file", "_source_bucket")
RAW_SCHEMAS = {
    "movies": "movieId bigint, title string, genres string, " + LINEAGE,
    "ratings": "userId bigint, movieId bigint, rating double, timestamp bigint, " + LINEAGE,
    "tags": "userId bigint, movieId bigint, tag string, timestamp bigint, " + LINEAGE,
    "links": "movieId bigint, imdbId bigint, tmdbId double, " + LINEAGE,
    "genome_tags": "tagId bigint, tag string, " + LINEAGE,
    "genome_scores": "movieId bigint, tagId bigint, relevance double, " + LINEAGE,
    "shop_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, customer_city string, customer_state string",
    "shop_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    "order_items": "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double",
    "payments": "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value double",
    "reviews": "review_id string, order_id string, review_score bigint, review_comment_title string, review_comment_message string, "
    "review_creation_date string, review_answer_timestamp string",
    "products": "product_id string, product_category_name string, product_name_lenght double, product_description_lenght double, "
    "product_photos_qty double, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
    "sellers": "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
}
MOVIE_TABLES = ("movies", "ratings", "tags", "links", "genome_tags", "genome_scores")
COMMERCE_TABLES = ("shop_customers", "shop_orders", "order_items", "payments", "reviews", "products")

STATUS_SCHEMA = "table_name string, rows_loaded bigint, status string"


def stem(path: str) -> str:
    """File name without folders and extension."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.split(".", 1)[0]


def bronze_name(path: str, prefix: str = "bronze_") -> str:
    """Raw table name: prefix plus the lower-case stem, '-' and spaces turned into '_'."""
    return prefix + re.sub(r"[- ]", "_", stem(path).lower())


def upper_name(path: str) -> str:
    """Raw table name as the upper-case stem."""
    return stem(path).upper()


def read_declared(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw file with its declared schema (CSV files: header, quoted multi-line fields).

    Lineage columns that the file lacks are left out, so that ``with_lineage`` can add them."""
    r = spark.read.schema(schema)
    if fmt == "csv":
        r = r.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
        names = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns
        declared = StructType.fromDDL(schema)
        return r.schema(StructType([f for f in declared if f.name in names or f.name not in LINEAGE_COLUMNS])).csv(path)
    df, present = r.parquet(path), set(spark.read.parquet(path).columns)
    return df.drop(*(c for c in LINEAGE_COLUMNS if c in df.columns and c not in present))


def with_lineage(df: DataFrame, loaded_at: str, bucket: str) -> DataFrame:
    """Keep lineage columns where present; add load time, source file and bucket where absent."""
    cols = {}
    if "_ingestion_timestamp" not in df.columns:
        cols["_ingestion_timestamp"] = F.to_timestamp(F.lit(loaded_at))
    if "_source_file" not in df.columns:
        cols["_source_file"] = F.col("_metadata.file_path")
    if "_source_bucket" not in df.columns:
        cols["_source_bucket"] = F.lit(bucket)
    return df.withColumns(cols) if cols else df


def ingest_files(
    spark: SparkSession,
    files: dict[str, str],
    target_root: str,
    naming=bronze_name,
    mode: str = "overwrite",
    lineage: tuple[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Load each raw file (name -> path, read with ``RAW_SCHEMAS[name]``) into its own table folder.

    ``mode='overwrite'`` makes reruns idempotent; ``mode='append'`` creates the table when absent and
    appends otherwise. A file that cannot be read is reported as FAILED with 0 rows and skipped.
    Returns one status row per file.
    """
    status = []
    for name, path in files.items():
        table = naming(path)
        try:
            df = read_declared(spark, path, RAW_SCHEMAS[name], fmt)
            if lineage is not None:
                df = with_lineage(df, *lineage)
            n = df.count()
            df.write.mode(mode).parquet(f"{target_root.rstrip('/')}/{table}")
            status.append((table, n, "SUCCESS"))
        except Exception:
            status.append((table, 0, "FAILED"))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a stored Parquet table (metadata listing only)."""
    return list(spark.read.parquet(path).inputFiles())


def export_parquet(spark: SparkSession, tables: dict[str, DataFrame], root: str, n_files: int = 1) -> DataFrame:
    """Write each table as Snappy Parquet under root/<table>/, then compact it to ``n_files`` files.

    Shards are written first (in parallel, one file per task) to a staging folder this call creates,
    then read back and rewritten as ``n_files`` files; the staging folder is removed afterwards.
    Views are not exported: pass tables only. Returns (table_name, row_count, file_count).
    """
    import uuid

    root = root.rstrip("/")
    run = uuid.uuid4().hex[:12]
    out = []
    for name, df in tables.items():
        stage = f"{root}/_shards_{name}_{run}"
        df.write.mode("overwrite").option("compression", "snappy").parquet(stage)
        final = f"{root}/{name}"
        compact_parquet(spark, stage, final, n_files)
        fs, p = _hadoop_fs(spark, stage)
        fs.delete(p, True)
        out.append((name, spark.read.parquet(final).count(), len(data_files(spark, final))))
    return spark.createDataFrame(out, "table_name string, row_count bigint, file_count bigint")


def compact_parquet(spark: SparkSession, src: str, dst: str, n_files: int = 1) -> None:
    """Rewrite the shards of ``src`` as ``n_files`` Snappy files at ``dst`` (same rows and types)."""
    spark.read.parquet(src).repartition(n_files).write.mode("overwrite").option("compression", "snappy").parquet(dst)


def promote_tables(
    spark: SparkSession, locations: dict[str, str], database: str = "quarry_raw", prefix: str = "bronze_", location_root: str | None = None
) -> DataFrame:
    """Register each stored folder as an external table, then copy it to a managed table.

    The managed copy drops columns whose name starts with '_' (lineage) and the layer prefix of
    its name ('bronze_ratings' becomes 'ratings'). A database the catalog does not know yet is
    created at a new folder under ``location_root``, so folders left by earlier sessions are never
    reused. Returns (table_name, column_names, row_count).
    """
    import uuid

    if not spark.catalog.databaseExists(database):
        where = f" LOCATION '{location_root.rstrip('/')}/{database}_{uuid.uuid4().hex[:12]}'" if location_root else ""
        spark.sql(f"CREATE DATABASE {database}{where}")
    out = []
    for raw_name, path in locations.items():
        ext = f"{database}.{raw_name}"
        spark.sql(f"DROP TABLE IF EXISTS {ext}")
        spark.catalog.createTable(ext, path=path, source="parquet")
        target = raw_name[len(prefix):] if raw_name.startswith(prefix) else raw_name
        keep = [c for c in spark.table(ext).columns if not c.startswith("_")]
        spark.table(ext).select(*keep).write.mode("overwrite").saveAsTable(f"{database}.{target}")
        out.append((target, keep, spark.table(f"{database}.{target}").count()))
    return spark.createDataFrame(out, "table_name string, column_names array<string>, row_count bigint")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table."""
    return df.limit(n)


def table_profile(spark: SparkSession, locations: dict[str, str], show_preview: bool = False) -> DataFrame:
    """Per table: rows, columns, column names and total bytes of its data files (one pass each)."""
    out = []
    for name, path in locations.items():
        df = spark.read.parquet(path)
        files = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size").count()
        r = files.agg(F.sum("count").alias("rows"), F.sum("file_size").alias("bytes")).first()
        if show_preview:
            preview(df).show(truncate=40)
        out.append((name, int(r["rows"] or 0), len(df.columns), df.columns, int(r["bytes"] or 0)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, column_count int, column_names array<string>, size_bytes bigint")


def _arrow_type_name(t) -> str:
    import pyarrow as pa

    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    return str(t)


def _footer_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    for b in batches:
        rows = []
        for table, path in zip(b["table_name"], b["path"]):
            filesystem, p = pafs.FileSystem.from_uri(path)
            schema = pq.read_schema(p, filesystem=filesystem)
            for f in schema:
                rows.append((table, path, f.name, _arrow_type_name(f.type)))
        yield pd.DataFrame(rows, columns=["table_name", "path", "column_name", "type_name"])


def schema_drift(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Column types across every data file of each table folder; drift = more than one type.

    File paths are listed on the driver (metadata only); the footers are read by executors,
    one task per slice of files.
    """
    from ..session import ship_package

    ship_package(spark)
    paths = [(name, f) for name, loc in locations.items() for f in data_files(spark, loc)]
    files = spark.createDataFrame(paths, "table_name string, path string")
    files = files.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism)))
    cols = files.mapInPandas(_footer_columns, "table_name string, path string, column_name string, type_name string")
    g = cols.groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set("type_name")).alias("types"), F.count_distinct("path").alias("file_count")
    )
    return g.withColumn("drift", F.size("types") > 1)


def export_report(df: DataFrame, path: str, na: str = "N/A", timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write a flat CSV report folder: header, RFC 4180 quoting, UTF-8, NULL written as ``na``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", na)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report back as text columns, multi-line quoted fields included."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, by: list[str] | None = None, cluster_by: list[str] | None = None) -> None:
    """Write a table partitioned by ``by`` with files clustered (sorted) on ``cluster_by``.

    Rows are rebalanced on the partition columns first: small partition values are written by one
    task each, and Spark splits a large one over several. Sorting within partitions keeps Parquet min/max statistics tight on
    the clustering columns, which lets filters on them skip row groups.
    """
    if by:
        df = df.hint("rebalance", *by)
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    w = df.write.mode("overwrite").option("compression", "snappy")
    (w.partitionBy(*by) if by else w).parquet(path)
