"""quarry: raw files to clean tables, star schemas and KPIs on Spark.

Subpackages:
  functions  column expressions (text, keys, bands, dates, numbers, lenient JSON)
  operators  DataFrame operators (dedup, quantile fences, imputation, windows, checks, reshaping)
  sources    reading, writing, exporting, promoting and profiling stored tables
  plans      the movie, commerce, extraction and image jobs built from the operators
  streaming  Structured Streaming jobs: file arrival, prediction smoothing, event rates
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
