from quarry.plans.references import orphan_keys


def test_orphans_count_rows_and_distinct_keys(spark):
    child = spark.createDataFrame([("a",), ("a",), ("A",), ("b ",), ("b ",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert tuple(orphan_keys(child, parent, "k").first()) == (5, 3, 2)
    assert tuple(orphan_keys(child.limit(0), parent, "k").first()) == (0, 0, 0)
    assert tuple(orphan_keys(child, parent.limit(0), "k").first()) == (5, 5, 3)
