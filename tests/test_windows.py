"""Window boundaries in batch and as a stream replayed file by file."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wayline.operators.words import window_counts, word_counts
from wayline.sources.tables import LINE_FEED_SCHEMA
from wayline.streaming.runner import StreamRun, drop_end_marker, replay

T0 = dt.datetime(2024, 1, 1)

# (file, seconds after T0, line)
FEED = [
    (0, 0.0, "a b a"),
    (0, 4.999, "a"),
    (1, 3.0, "b"),
    (1, 5.0, "b c"),
    (2, 12.0, "a"),
    (3, 13.0, "c"),
    (4, 1.0, "late"),
]


def feed_rows(files):
    rows = []
    for i, (f, sec, value) in enumerate(FEED):
        if f in files:
            ts = T0 + dt.timedelta(seconds=sec)
            rows.append((i, "test:1", ts, ts, value))
    return rows


def as_counts(df):
    out = {}
    for r in df.collect():
        start = int((r["window_start"] - T0).total_seconds())
        out.setdefault(start, {})[r["word"]] = r["count"]
    return out


def test_tumbling_bounds_batch(spark):
    lines = spark.createDataFrame(feed_rows({0, 1, 2, 3}), LINE_FEED_SCHEMA)
    got = as_counts(word_counts(lines, "received_at", "5 seconds"))
    assert got == {0: {"a": 3, "b": 2}, 5: {"b": 1, "c": 1}, 10: {"a": 1, "c": 1}}


def test_sliding_bounds_batch(spark):
    lines = spark.createDataFrame(feed_rows({0, 1, 2, 3}), LINE_FEED_SCHEMA)
    got = as_counts(word_counts(lines, "received_at", "5 seconds", "1 second"))
    expected = {}
    for s in (-4, -3, -2):
        expected[s] = {"a": 2, "b": 1}
    expected[-1] = {"a": 2, "b": 2}
    expected[0] = {"a": 3, "b": 2}
    for s in (1, 2, 3):
        expected[s] = {"a": 1, "b": 2, "c": 1}
    expected[4] = {"a": 1, "b": 1, "c": 1}
    expected[5] = {"b": 1, "c": 1}
    expected[8] = {"a": 1}
    for s in (9, 10, 11, 12):
        expected[s] = {"a": 1, "c": 1}
    expected[13] = {"c": 1}
    assert got == expected
    total = sum(sum(v.values()) for v in got.values())
    assert total == 5 * 9


def _write_feed_files(spark, folder):
    for f in range(5):
        spark.createDataFrame(feed_rows({f}), LINE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _build(source):
    lines = drop_end_marker(source.withWatermark("received_at", "0 seconds"), "received_at")
    return word_counts(lines, "received_at", "5 seconds")


def test_tumbling_stream_file_by_file_drops_only_the_late_line(spark, scratch_dir):
    folder = f"{scratch_dir}/feed"
    _write_feed_files(spark, folder)
    run = replay(spark, "test_tumbling", folder, LINE_FEED_SCHEMA, _build, max_files_per_trigger=1)
    got = as_counts(spark.read.parquet(run.table))
    assert got == {0: {"a": 3, "b": 2}, 5: {"b": 1, "c": 1}, 10: {"a": 1, "c": 1}}


def test_stream_resumes_from_checkpoint_without_repeating(spark, scratch_dir):
    folder = f"{scratch_dir}/feed"
    spark.createDataFrame(feed_rows({0, 1}), LINE_FEED_SCHEMA).write.mode("append").parquet(folder)
    run = StreamRun(f"{scratch_dir}/run")
    from wayline.streaming.runner import end_input, run_stream, source_with_end_marker

    result = _build(source_with_end_marker(spark, folder, LINE_FEED_SCHEMA, run))
    run_stream(result, run)  # first start: files 0 and 1
    spark.createDataFrame(feed_rows({2, 3}), LINE_FEED_SCHEMA).write.mode("append").parquet(folder)
    run_stream(result, run)  # restart from the checkpoint: only the new files
    end_input(spark, run, LINE_FEED_SCHEMA)
    run_stream(result, run)
    got = as_counts(spark.read.parquet(run.table))
    assert got == {0: {"a": 3, "b": 2}, 5: {"b": 1, "c": 1}, 10: {"a": 1, "c": 1}}


def test_stream_equals_batch_on_real_feed(spark, data_dir):
    from wayline.plans.wordcount import wordcount_tumbling
    from wayline.sources.tables import read_line_feed

    tables = f"{data_dir}/sf0.001"
    streamed = wordcount_tumbling(spark, tables)
    batch = word_counts(read_line_feed(spark, f"{tables}/line_feed.parquet"))
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    lines = read_line_feed(spark, f"{tables}/line_feed.parquet")
    from wayline.functions.text import split_whitespace

    n_tokens = lines.select(F.sum(F.size(split_whitespace("value")))).first()[0]
    assert streamed.agg(F.sum("count")).first()[0] == n_tokens


@pytest.mark.parametrize("job", ["wordcount_tumbling", "wordcount_sliding", "wordcount_apply"])
def test_lines_count_in_whatever_order_files_arrive_and_across_stops(spark, scratch_dir, data_dir, job):
    from wayline.plans import wordcount
    from wayline.sources.tables import read_line_feed

    count = getattr(wordcount, job)
    feed = read_line_feed(spark, f"{data_dir}/sf0.001/line_feed.parquet").where("line_id % 7 = 0").persist()
    folder = f"{scratch_dir}/line_feed.parquet"
    run = StreamRun(f"{scratch_dir}/run")
    # One file per producer group: each spans the whole feed's time.
    for group in range(3):
        feed.where(F.pmod(F.xxhash64("channel"), F.lit(3)) == group).coalesce(1).write.mode("append").parquet(folder)
        if group:
            streamed = count(spark, scratch_dir, run=run, max_files_per_trigger=1)
    feed.write.parquet(f"{scratch_dir}/whole/line_feed.parquet")
    whole = count(spark, f"{scratch_dir}/whole")
    assert sorted(streamed.collect()) == sorted(whole.collect())
    assert whole.count() > 0


def test_sliding_counts_equal_rows_counted_in_each_window(spark):
    """Panes with gaps of every length, and a null key."""
    at = [0, 0, 1, 4, 5, 9, 10, 16, 21, 22, 40]
    rows = [(T0 + dt.timedelta(seconds=s, milliseconds=250 * i % 1000), key) for i, s in enumerate(at) for key in ("a", None, *"b" * (i % 3))]
    found = window_counts(spark.createDataFrame(rows, "at TIMESTAMP, key STRING"), "at", "6 seconds", "2 seconds", keys=["key"])
    expected = Counter()
    for t, key in rows:
        second = int((t - T0).total_seconds()) // 2 * 2
        expected.update((T0 + dt.timedelta(seconds=second - back), T0 + dt.timedelta(seconds=second - back + 6), key) for back in (0, 2, 4))
    assert Counter({tuple(x)[:3]: x["count"] for x in found.collect()}) == expected
    assert found.count() == len(expected)
