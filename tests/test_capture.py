"""Lines from socket reads against a plain splitter per connection; the text is made up for the test."""

import datetime as dt
import random

from tests.helpers import assert_same_rows, duckdb_result
from wayline.operators.reads import lines_and_rests
from wayline.plans import expected_sql
from wayline.plans.capture import SOCKET_READS_SCHEMA, socket_capture, wordcount_socket
from wayline.streaming.runner import StreamRun

T0 = dt.datetime(2024, 1, 1)


def _reads():
    """Connections cut anywhere, also between a carriage return and its line feed."""
    rng = random.Random(4)
    left = {c: "".join(rng.choice(["a", "b c", " ", "\n", "\n", "\r\n", "\r", "é", "x" * 50, " "]) for _ in range(900 if c == 0 else 60)) for c in range(6)}
    left[6] = "no line feed at all"
    left[7] = "\n\n\r\n"
    whole, reads = dict(left), []
    while any(left.values()):
        c = rng.choice([c for c in left if left[c]])
        n = rng.choice([1, 1, 2, 5, 40])
        reads.append((len(reads), c, T0 + dt.timedelta(milliseconds=10 * len(reads)), left[c][:n]))
        left[c] = left[c][n:]
    expected = []
    for c, text in whole.items():
        *lines, rest = text.split("\n")
        expected += [(f"connection:{c}", x.removesuffix("\r")) for x in lines] + ([(f"connection:{c}", rest)] if rest else [])
    return reads, sorted(expected)


def test_lines_of_reads_cut_anywhere(spark):
    reads, expected = _reads()
    lines, rests = lines_and_rests(spark.createDataFrame(reads, SOCKET_READS_SCHEMA), reads_per_bucket=7)
    found = [(f"connection:{x.conn_id}", x.value) for x in lines.collect()] + [(f"connection:{x.conn_id}", x.data) for x in rests.collect()]
    assert sorted(found) == expected


def test_capture_over_micro_batches_and_a_stop(spark, scratch_dir):
    reads, expected = _reads()
    run = StreamRun(f"{scratch_dir}/run")
    cuts = [0, 3, len(reads) // 3, len(reads) // 2, len(reads)]
    for a, b in zip(cuts, cuts[1:]):
        spark.createDataFrame(reads[a:b], SOCKET_READS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/socket_reads.parquet")
        if a:
            found = socket_capture(spark, scratch_dir, run=run, max_files_per_trigger=1).collect()
    assert sorted((x.channel, x.value) for x in found) == expected
    assert len({x.line_id for x in found}) == len(found)


def test_captured_lines_equal_sql_and_are_counted(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    lines = socket_capture(spark, tables).drop("line_id").toPandas()
    assert_same_rows(lines, duckdb_result(expected_sql("captured_lines"), tables))
    assert wordcount_socket(spark, tables).count() > 0
