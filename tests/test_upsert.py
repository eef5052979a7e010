"""Keyed tables: merges replace and delete by key, and running a batch again
leaves the table as it was."""

from wayline.streaming.upsert import KeyedTable

SCHEMA = "k STRING, v BIGINT"


def rows(table):
    return sorted(tuple(r) for r in table.snapshot().collect())


def test_merge_is_idempotent_per_batch(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["k"])
    assert rows(table) == []
    table.merge(0, spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    table.merge(1, spark.createDataFrame([("b", 5), ("c", 3)], SCHEMA))
    after_one = rows(table)
    assert after_one == [("a", 1), ("b", 5), ("c", 3)]
    table.merge(1, spark.createDataFrame([("b", 5), ("c", 3)], SCHEMA))
    assert rows(table) == after_one
    table.merge(2, spark.createDataFrame([], SCHEMA), deletes=spark.createDataFrame([("a", None)], SCHEMA))
    assert rows(table) == [("b", 5), ("c", 3)]


def test_replace_where_swaps_a_scope(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", "g STRING, k STRING, v BIGINT", ["g", "k"])
    table.merge(0, spark.createDataFrame([("x", "a", 1), ("x", "b", 2), ("y", "a", 3)], "g STRING, k STRING, v BIGINT"))
    scope = spark.createDataFrame([("x",)], "g STRING")
    table.replace_where(1, scope, ["g"], spark.createDataFrame([("x", "c", 9)], "g STRING, k STRING, v BIGINT"))
    assert rows(table) == [("x", "c", 9), ("y", "a", 3)]
    table.replace_where(1, scope, ["g"], spark.createDataFrame([("x", "c", 9)], "g STRING, k STRING, v BIGINT"))
    assert rows(table) == [("x", "c", 9), ("y", "a", 3)]
