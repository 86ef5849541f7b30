"""Loading a folder of CSV files about which nothing is known but their names.

Every file becomes a table of its own. Its column types are worked out from all of its values in one
aggregation, and a file that cannot be read stops no other. Files are loaded a few at a time, each by
distributed jobs; only names, types and counts reach the driver.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import _hadoop_fs, with_lineage

LOADED = "table_name string, status string, row_count bigint, column_types array<string>"
WHOLE = r"^[+-]?[0-9]+$"
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
ROW = rf"^{FIELD}(?:,{FIELD})*+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def find_files(spark: SparkSession, root: str, ending: str = ".csv") -> list[str]:
    """Paths of all files below ``root`` with this ending (in any case), in order."""
    fs, path = _hadoop_fs(spark, root)
    found, listed = [], fs.listFiles(path, True)
    while listed.hasNext():
        name = listed.next().getPath().toString()
        if name.lower().endswith(ending):
            found.append(name)
    return sorted(found)


def table_names(paths: list[str], prefix: str = "bronze_") -> list[str]:
    """One name per file: its own name in lower case, '-' and spaces as '_'; files of one name are numbered."""
    names = []
    for path in paths:
        name = base = prefix + re.sub(r"[- ]", "_", path.rsplit("/", 1)[-1][: -len(".csv")].lower())
        n = 1
        while name in names:
            n += 1
            name = f"{base}_{n}"
        names.append(name)
    return names


def infer_types(rows: DataFrame) -> list[str]:
    """The narrowest type that holds all values of each text column, empty ones aside.

    bigint where all are whole numbers of 64 bits, else double where all are numbers, else string; a
    column without values is a string.
    """
    checks = []
    for i, name in enumerate(rows.columns):
        c = F.col(f"`{name}`")
        filled = c != ""
        whole = c.rlike(WHOLE) & c.try_cast("bigint").isNotNull()
        checks += [F.count_if(filled).alias(f"n{i}"), F.count_if(filled & whole).alias(f"w{i}"), F.count_if(filled & c.rlike(NUMBER)).alias(f"d{i}")]
    found = rows.agg(*checks).first()
    kinds = []
    for i in range(len(rows.columns)):
        n, whole, number = (found[f"{k}{i}"] for k in "nwd")
        kinds.append("string" if not n else "bigint" if whole == n else "double" if number == n else "string")
    return kinds


def needs_whole_file(lines: DataFrame) -> bool:
    """Whether some line is no complete row by itself, so that a quoted field may go on over its end.

    A line of blanks counts too: it is a value to a reader of the whole file, and nothing to one of lines."""
    partial = F.contains("value", F.lit('"')) & ~F.col("value").rlike(ROW)
    return lines.where(partial | F.col("value").rlike(r"^[\x00-\x20]+$")).limit(1).count() > 0


def load_csv(spark: SparkSession, path: str, target: str, loaded_at: str) -> tuple[int, list[str]]:
    """Write one file as a table at ``target``; returns its rows and its columns as ``name:type``.

    The file has a header; fields may be quoted and hold line breaks. Text that is not UTF-8, and rows with
    more or fewer fields than the header, are errors. Many tasks share a file unless its fields hold line
    breaks, which only a reader of the whole file can tell from ends of rows.
    """
    path = re.sub(r"([\[\]{}*?\\])", r"\\\1", path)  # the name is no pattern
    lines = spark.read.text(path)
    if lines.where(~F.is_valid_utf8("value")).limit(1).count():
        raise ValueError(f"{path} is not UTF-8")
    reader = spark.read.option("header", True).option("multiLine", needs_whole_file(lines)).option("escape", '"').option("mode", "FAILFAST")
    rows = reader.csv(path)
    names, kinds = rows.columns, infer_types(rows)
    typed = (F.col(f"`{c}`") if k == "string" else F.col(f"`{c}`").try_cast(k).alias(c) for c, k in zip(names, kinds))
    rows = with_lineage(rows.select(*typed, "_metadata"), loaded_at, path.rsplit("/", 1)[0]).drop("_metadata")
    rows.write.parquet(target)
    return spark.read.parquet(target).count(), [f"{c}:{k}" for c, k in zip(names, kinds)]


def load_folder(spark: SparkSession, root: str, target_root: str, loaded_at: str = "2025-01-01", at_once: int = 4) -> DataFrame:
    """Load every CSV file below ``root`` into a new table below ``target_root``; one status row per file.

    Load time, source file and source folder are added to every row. A failed file has no rows and no
    column types.
    """
    paths = find_files(spark, root)

    def load(job):
        name, path = job
        try:
            return (name, "SUCCESS", *load_csv(spark, path, f"{target_root.rstrip('/')}/{name}", loaded_at))
        except Exception:  # any broken file is reported, none stops the others
            return name, "FAILED", 0, None

    with ThreadPoolExecutor(at_once) as pool:
        return spark.createDataFrame(list(pool.map(load, zip(table_names(paths), paths))), LOADED)
