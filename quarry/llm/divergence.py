"""How the word use of each source of a language differs from the other sources and from the language.

One pass over the texts builds postings in memory (how often a source uses a term, in how many texts).
A block of postings that has grown too large leaves the task as a run sorted by term. Spark deals the runs
to shards by the hash of the term, merges them in term order and adds up the frequencies.

Comparing two sources would mean a sum over the whole vocabulary, but most terms are absent from most
sources, and all absent terms contribute alike. So every pair starts as if no term occurred in either
source, and is then corrected: for the terms one source uses, by way of its number of terms per frequency,
and for the terms that both use. Chances are whole billionths, so all sums are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import slices, utf8
from quarry.llm.token_files import new_folder
from quarry.session import ship_package

#: Postings that a task holds before it lets a sorted run go.
RUN_POSTINGS = 1_000_000
POSTINGS = "lang string, source string, term string, n long, docs long"
SORTED_AGGREGATES = "spark.sql.execution.replaceHashWithSortAgg"

#: Byte map that lower-cases A-Z and turns all other ASCII characters but letters into spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def count_terms(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    """Postings of a slice of texts."""
    found = [t.translate(LETTERS).split() for t in utf8(texts)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    coded = pa.array([w for words in found for w in words], pa.binary()).dictionary_encode()
    width = max(1, len(coded.dictionary))
    cells, n = np.unique(np.repeat(np.arange(len(found)), sizes) * width + coded.indices.to_numpy(), return_counts=True)
    doc = cells // width
    columns = [langs.take(doc), sources.take(doc), coded.dictionary.cast(pa.string()).take(cells % width), n, np.ones_like(n)]
    return pa.table(columns, names=["lang", "source", "term", "n", "docs"])


def sorted_runs(batches):
    """Gather postings of whole texts and let them go as term-sorted runs of bounded size."""

    def merged(tables):
        table = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return table.rename_columns(["lang", "source", "term", "n", "docs"])

    held, rows = [], 0
    for batch in batches:
        for part in slices(batch, 2):
            held.append(count_terms(*part.columns))
            rows += len(held[-1])
            if rows >= RUN_POSTINGS:
                held = [merged(held)]
                rows = len(held[0])
            if rows >= RUN_POSTINGS // 2 and len(held) == 1:
                yield from held[0].sort_by("term").to_batches(max_chunksize=1 << 16)
                held, rows = [], 0
    if held:
        yield from merged(held).sort_by("term").to_batches(max_chunksize=1 << 16)


def term_frequencies(docs: DataFrame, min_docs: int, path: str) -> DataFrame:
    """Occurrences of each kept term per source (``n``) and in its language (``lang_n``), stored at ``path``."""
    spark = docs.sparkSession
    ship_package(spark)
    before = spark.conf.get(SORTED_AGGREGATES)
    runs = docs.mapInArrow(sorted_runs, POSTINGS)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    counts = merged.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    totals = counts.select("lang", "term", "source", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"))
    spark.conf.set(SORTED_AGGREGATES, "true")  # add up while merging, without a hash table
    try:
        totals.where(F.col("docs") >= min_docs).drop("docs").write.parquet(path)
    finally:
        spark.conf.set(SORTED_AGGREGATES, before)
    return spark.read.parquet(path)


def chance(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, plus one."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div ({total} + 2 * {terms})")


def gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their use of terms (runs of letters, A-Z in lower case).

    ``docs`` has the columns ``text``, ``lang`` and ``source``; nulls count as empty text and other columns
    are ignored. A language keeps the terms found in at least ``min_docs`` of its texts. The result has
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` the distance to every
    other source of the language; in part ``term`` the ``top`` terms that the source uses more than its
    language does. Equal values rank by item. A source without terms is compared as well; where a language
    keeps no term, all distances are 0. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = term_frequencies(docs, min_docs, new_folder(docs.sparkSession, "term-frequencies"))

    sizes = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    groups = groups.withColumn("p0", F.when(F.col("terms") > 0, chance("0", "total", "terms")))

    used = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", chance("n", "total", "terms").alias("p"), chance("lang_n", "lang_total", "terms").alias("q")
    )
    ranked = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    a = groups.select("lang", "source", "terms", "total", "p0")
    b = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"), F.col("total").alias("item_total"))
    pairs = a.join(b, "lang").where("source <> item")
    absent = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * gap("p0", "q0"), F.lit(0)).alias("value"))
    levels = kept.groupBy("lang", "source", "n").agg(F.count("*").alias("times"))
    one = levels.join(pairs, ["lang", "source"]).withColumn("p", chance("n", "total", "terms"))
    one = one.groupBy("lang", "source", "item").agg(F.sum(F.col("times") * (gap("p", "q0") - gap("p0", "q0"))).alias("value"))
    other = kept.select("lang", "term", F.col("source").alias("item"), F.col("n").alias("m"))
    both = kept.join(other, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item", "n", "m").agg(F.count("*").alias("times"))
    both = both.join(pairs, ["lang", "source", "item"]).withColumn("p", chance("n", "total", "terms")).withColumn("q", chance("m", "item_total", "terms"))
    change = gap("p", "q") - gap("p", "q0") - gap("p0", "q") + gap("p0", "q0")
    both = both.groupBy("lang", "source", "item").agg(F.sum(F.col("times") * change).alias("value"))
    mirrored = one.union(both).select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    distances = absent.union(one).union(both).union(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    distances = distances.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return distances.union(ranked)


#: The same result for a table ``documents``, over all terms of every pair.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\\x00-\\x60\\x7B-\\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10
), sizes AS (
  SELECT lang, sum(n)::HUGEINT AS total, count(*) AS terms FROM kept GROUP BY lang
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n, count(w.term)::HUGEINT AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term GROUP BY ALL
), chances AS (
  SELECT c.*, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * terms) AS p,
    1 + 1000000000 * (lang_n + 2)::HUGEINT // (total + 2 * terms) AS q
  FROM counts c JOIN sizes USING (lang)
), distances AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN chances x ON x.lang = a.lang AND x.source = a.source LEFT JOIN chances y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value FROM chances WHERE n > 0 AND p > q
)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
  FROM (FROM distances UNION ALL FROM marked)) WHERE part = 'pair' OR rank <= 10
"""
