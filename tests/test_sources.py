"""Sources: the socket reader's schema (the reader is declared, never
connected) and the live entry point's plan."""

import time

from wayline.cli import build_query, parse_args
from wayline.sources.socket import socket_lines


def test_socket_lines_schema(spark):
    df = socket_lines(spark, "localhost", 8080)
    assert df.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("line_id", "bigint"),
        ("channel", "string"),
        ("received_at", "timestamp"),
        ("event_time", "timestamp"),
        ("value", "string"),
    ]


def test_cli_defaults_to_localhost_8080(spark, scratch_dir):
    args = parse_args(["wordcount_tumbling", "--run", f"{scratch_dir}/run"])
    assert (args.source, args.host, args.port) == ("socket", "localhost", 8080)
    assert build_query(spark, args) is not None


def test_cli_reads_a_folder_of_files(spark, scratch_dir):
    args = parse_args(
        ["wordcount_sliding", "--source", "files", "--path", scratch_dir, "--run", f"{scratch_dir}/run"]
    )
    assert args.source == "files"
    assert build_query(spark, args) is not None


def test_a_record_list_streams_in_order_and_goes_on(spark, scratch_dir):
    from wayline.sources.record_stream import stream_records

    records = [(f"r{i}", None if i % 3 else i) for i in range(25)]
    seen = []

    def run(known, batches):
        """Take some micro-batches, then stop."""
        stream = stream_records(spark, known, "name STRING, n BIGINT", per_batch=4)
        take = lambda batch, _: seen.append([tuple(x) for x in batch.orderBy("seq").collect()])
        query = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{scratch_dir}/checkpoint").start()
        until = time.time() + 60
        while sum(map(len, seen)) < batches and time.time() < until and query.isActive:
            time.sleep(0.2)
        query.processAllAvailable()
        query.stop()
        assert query.exception() is None

    run(records[:10], 10)
    run(records, 25)
    assert [x for batch in seen for x in batch] == [(*x, i) for i, x in enumerate(records)]
    assert max(map(len, seen)) == 4
