"""Leg streams cut into many micro-batches give the same tables as one batch,
and a stopped stream resumes without losing or repeating legs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_result
from wayline.plans import expected_sql, kept_lines, streams, wordcount
from wayline.sources.tables import read_legs, read_line_feed
from wayline.streaming.batches import write_batch
from wayline.streaming.runner import StreamRun


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The sf0.01 legs cut into five files in recording order, with repeated
    deliveries landing in other files than their originals."""
    src = f"{data_dir}/sf0.01"
    out = str(tmp_path_factory.mktemp("split"))
    legs = read_legs(spark, f"{src}/legs.parquet")
    ranked = legs.withColumn("part", F.ntile(5).over(Window.orderBy("recorded_at", "leg_id")))
    for p in range(1, 6):
        ranked.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(f"{out}/legs.parquet")
    return src, out


def test_late_legs_over_many_batches(spark, split_tables):
    src, tables = split_tables
    got = streams.late_legs(spark, tables, max_files_per_trigger=1)
    assert_same_rows(got.toPandas(), duckdb_result(expected_sql("late_leg_records"), src))


def test_ingest_drops_repeats_across_batches(spark, split_tables):
    src, tables = split_tables
    got = streams.ingest_legs(spark, tables, max_files_per_trigger=1)
    assert got.count() == got.select("leg_id").distinct().count()
    assert_same_rows(got.toPandas(), duckdb_result(expected_sql("landed_legs"), src))


def test_positions_over_many_batches(spark, split_tables):
    src, tables = split_tables
    got = streams.product_position_upsert(spark, tables, max_files_per_trigger=1)
    assert_same_rows(got.toPandas(), duckdb_result(expected_sql("product_positions"), src))


def test_kept_lines_over_files_in_any_order(spark, data_dir, tmp_path):
    """Resent lines come in other files than their originals, later ones first."""
    src = f"{data_dir}/sf0.001"
    lines = read_line_feed(spark, f"{src}/line_feed.parquet")
    for part in range(3):
        lines.filter(F.pmod(F.xxhash64("line_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/line_feed.parquet")
    jobs = (
        (kept_lines.lines_without_resends, "first_sent_lines"), (kept_lines.latest_line_by_channel, "newest_lines_per_window"),
        (kept_lines.worst_lag_sliding_hour, "most_delayed_lines_per_hour"), (wordcount.trending_words, "words_on_the_rise"),
    )
    for job, sql in jobs:
        got = job(spark, str(tmp_path), max_files_per_trigger=1)
        assert_same_rows(got.toPandas(), duckdb_result(expected_sql(sql), src))


@pytest.mark.parametrize("job", [streams.route_detection_arrival, streams.late_legs, streams.route_detection_stream, streams.ingest_legs])
def test_leg_streams_keep_no_ids_in_state(spark, data_dir, scratch_dir, job):
    """Repeats are found among the landed legs, so state doesn't grow with all legs ever seen."""
    job(spark, f"{data_dir}/sf0.001", run=StreamRun(f"{scratch_dir}/run"))
    assert "offsets" in os.listdir(f"{scratch_dir}/run/checkpoint")
    assert "state" not in os.listdir(f"{scratch_dir}/run/checkpoint")


def test_a_day_of_legs_is_few_files(spark, tmp_path):
    legs = spark.range(4000).repartition(16).withColumn("day", F.col("id") % 3)
    write_batch(legs, f"{tmp_path}/legs", 0, partition_by="day")
    assert [len(list(day.glob("*.parquet"))) for day in (tmp_path / "legs/batch=0").glob("day=*")] == [1, 1, 1]
