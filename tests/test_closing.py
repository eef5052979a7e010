"""Windows are written once, when they close: by later lines, by the clock, and across stops."""

import datetime as dt
import time
from collections import Counter

from pyspark.sql import functions as F

from wayline import cli
from wayline.plans.wordcount import wordcount_apply, wordcount_tumbling
from wayline.sources.tables import LINE_FEED_SCHEMA, read_line_feed
from wayline.streaming import closing
from wayline.streaming.runner import StreamRun

T0 = dt.datetime(2024, 1, 1)


def _feed(spark, folder, rows, first_id=0):
    lines = [(first_id + i, "made:1", at, None, text) for i, (at, text) in enumerate(rows)]
    spark.createDataFrame(lines, LINE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_each_window_is_written_once_after_its_end(spark, scratch_dir):
    feed, run = f"{scratch_dir}/line_feed.parquet", StreamRun(f"{scratch_dir}/run")
    _feed(spark, feed, [(_at(0), "a b"), (_at(4), "a")])
    assert wordcount_tumbling(spark, scratch_dir, run=run).count() == 2
    assert spark.read.parquet(f"{run.root}/landed").count() == 2
    _feed(spark, feed, [(_at(4.5), "a"), (_at(6), "c")], 10)
    _feed(spark, feed, [(_at(11), "d")], 20)
    found = wordcount_tumbling(spark, scratch_dir, run=run, max_files_per_trigger=1)
    seconds = F.unix_timestamp("window_start") - F.unix_timestamp(F.lit(T0))
    assert sorted(tuple(x) for x in found.select(seconds, "word", "count").collect()) == [(0, "a", 3), (0, "b", 1), (5, "c", 1), (10, "d", 1)]
    written = spark.read.parquet(run.table).select(seconds, "word", "count").collect()
    assert sorted(tuple(x) for x in written) == [(0, "a", 3), (0, "b", 1), (5, "c", 1)]


def test_a_callers_function_sees_whole_windows(spark, data_dir, scratch_dir):
    """First and last line and the median place of each word; none of these can be put together from parts."""
    feed = read_line_feed(spark, f"{data_dir}/sf0.001/line_feed.parquet").where("line_id % 5 = 0").orderBy("received_at", "line_id").collect()
    for part in range(3):
        rows = feed[part * len(feed) // 3 : (part + 1) * len(feed) // 3]
        spark.createDataFrame(rows, LINE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/line_feed.parquet")

    def middle(key, records):
        seen = [x for batch in records for x in batch.to_pylist()]
        places = sorted(x["position"] for x in seen)
        yield seen[0]["line_id"], seen[-1]["line_id"], places[len(places) // 2]
        if len(seen) > 1:
            yield -1, -1, len(seen)

    found = wordcount_apply(spark, scratch_dir, middle, "first BIGINT, last BIGINT, middle INT", max_files_per_trigger=1).collect()
    groups = {}
    for line in feed:
        start = int(line.received_at.timestamp()) // 5 * 5
        words = line.value.split(" ") if line.value else [""]
        while line.value and words and not words[-1]:
            words.pop()
        for place, word in enumerate(words):
            groups.setdefault((start, word), []).append((line.line_id, place))
    expected = Counter()
    for key, seen in groups.items():
        places = sorted(x for _, x in seen)
        expected[(*key, min(seen)[0], max(seen)[0], places[len(places) // 2])] += 1
        if len(seen) > 1:
            expected[(*key, -1, -1, len(seen))] += 1
    assert Counter((int(x.window_start.timestamp()), x.word, x.first, x.last, x.middle) for x in found) == expected


def test_the_clock_closes_windows_of_an_idle_feed(spark, scratch_dir, capsys):
    """No line comes after the first ones; a second start prints and writes nothing again."""
    feed = f"{scratch_dir}/feed"
    _feed(spark, feed, [(dt.datetime.now(), "tick tock tick")])
    args = cli.parse_args(["wordcount_tumbling", "--source", "files", "--path", feed, "--run", f"{scratch_dir}/run", "--delay", "0", "--print"])
    table = f"{scratch_dir}/run/table"
    for _ in range(2):
        query = cli.build_query(spark, args).start()
        until = time.time() + 60
        while time.time() < until and query.isActive:
            done = [x for x in query.recentProgress if x["numInputRows"]]
            if len(done) > 2 and spark.read.schema("word STRING, count BIGINT").parquet(f"{table}/batch=*").count():
                break
            time.sleep(1)
        query.stop()
        assert query.exception() is None
    counts = spark.read.schema("word STRING, count BIGINT").parquet(f"{table}/batch=*").collect()
    assert sorted(map(tuple, counts)) == [("tick", 2), ("tock", 1)]
    assert sorted(x for x in capsys.readouterr().out.splitlines() if " : " in x) == ["tick : 2", "tock : 1"]


def test_partitions_follow_the_size_of_a_micro_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(closing, "_TASK_ROWS", 2)
    seen = []

    def emit(rows):
        seen.append(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return rows.groupBy("window_start", "window_end").count()

    windows = closing.ClosingWindows(
        StreamRun(scratch_dir), "at", "at", 5, 5, lambda x: x, "at TIMESTAMP", emit, "window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT"
    )
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = 2 * (before + 3)
    windows.write(spark.range(n).selectExpr("timestamp_seconds(id) AS at"), 0)
    assert seen == [before + 3]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
