"""Sessions over several micro-batches: bridged by late lines, carried on, and handed whole to a function."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_result
from wayline.plans import expected_sql
from wayline.plans.sessions import channel_sessions
from wayline.sources.tables import read_line_feed
from wayline.streaming.runner import StreamRun


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_sessions_equal_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(channel_sessions(spark, folder).toPandas(), duckdb_result(expected_sql("sessions_per_channel"), folder))


@pytest.mark.parametrize("part", ["pmod(xxhash64(line_id), 3)", "floor(minute(received_at) / 20)"], ids=["any order", "in order"])
def test_sessions_across_files_and_a_stop(spark, data_dir, scratch_dir, part):
    """In files of any order, lines of one file bridge sessions that another one left apart."""
    feed = read_line_feed(spark, f"{data_dir}/sf0.001/line_feed.parquet").where("received_at < '2025-03-03 09:00:00'").withColumn("part", F.expr(part)).persist()
    run = StreamRun(f"{scratch_dir}/run")
    for i in range(3):
        feed.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/line_feed.parquet")
        if i:
            found = channel_sessions(spark, scratch_dir, run=run, max_files_per_trigger=1).toPandas()
    feed.drop("part").coalesce(1).write.parquet(f"{scratch_dir}/whole")
    sql = expected_sql("sessions_per_channel").replace("FROM line_feed", f"FROM '{scratch_dir}/whole/*.parquet'")
    assert_same_rows(found, duckdb_result(sql, scratch_dir))


def test_a_callers_function_over_whole_sessions(spark, data_dir):
    def ends(key, records):
        ids = [x for batch in records for x in batch.column("line_id").to_pylist()]
        return [(ids[0], "first"), (ids[-1], "last")]

    folder = f"{data_dir}/sf0.001"
    found = channel_sessions(spark, folder, ends, "line_id BIGINT, place STRING")
    assert found.count() == 2 * duckdb_result(expected_sql("sessions_per_channel"), folder).shape[0]
    assert found.where("place = 'first'").select("line_id").distinct().count() * 2 == found.count()
