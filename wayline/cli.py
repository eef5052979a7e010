"""Run a word count as a live stream.

    python -m wayline.cli wordcount_tumbling [--host localhost] [--port 8080] \\
        --run FOLDER
    python -m wayline.cli wordcount_sliding --source files --path FEED_DIR \\
        --run FOLDER

The input is either a TCP socket of newline-delimited text (stamped on
arrival) or a folder where line-feed Parquet files land.  Each window's counts
are written once, when the clock has passed its end by ``--delay`` seconds, also
while no lines come.  They go to the Parquet table ``table`` in the folder
``--run``, which also holds the checkpoint: started again with it, the query goes on.
``--print`` shows each closed window as text lines, too.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wayline.functions.render import word_count_line
from wayline.functions.text import split_space, split_whitespace
from wayline.plans.wordcount import closing_counts
from wayline.sources.clock import with_clock
from wayline.sources.socket import DEFAULT_HOST, DEFAULT_PORT, socket_lines
from wayline.sources.tables import stream_line_feed
from wayline.streaming.runner import StreamRun

JOBS = {
    "wordcount_tumbling": ("5 seconds", None, split_whitespace),
    "wordcount_sliding": ("5 seconds", "1 second", split_whitespace),
    "wordcount_tuple": ("5 seconds", None, split_space),
    "wordcount_sliding_hour": ("1 hour", "1 minute", split_whitespace),
}


def build_query(spark: SparkSession, args: argparse.Namespace):
    size, slide, splitter = JOBS[args.job]
    if args.source == "socket":
        lines = socket_lines(spark, args.host, args.port)
    else:
        lines = stream_line_feed(spark, args.path)
    run = StreamRun(args.run)
    windows = closing_counts(run, size, slide, splitter, delay=args.delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        windows.write(batch, batch_id)
        if args.print:
            closed = windows.closed_by(spark, batch_id).orderBy("window_start", "word")
            for row in closed.select(word_count_line("word", "count").alias("line")).toLocalIterator():
                print(row["line"], flush=True)

    live = with_clock(lines).writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    return live.trigger(processingTime=args.trigger)


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", choices=["socket", "files"], default="socket")
    parser.add_argument("--host", default=DEFAULT_HOST)
    parser.add_argument("--port", type=int, default=DEFAULT_PORT)
    parser.add_argument("--path", help="folder of line-feed Parquet files (files source)")
    parser.add_argument("--run", required=True, help="folder for the result table and the checkpoint")
    parser.add_argument("--delay", type=int, default=2, help="seconds that a window stays open after its end")
    parser.add_argument("--print", action="store_true", help="show closed windows as text lines")
    parser.add_argument("--trigger", default="1 second")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"wayline-{args.job}").getOrCreate()
    build_query(spark, args).start().awaitTermination()


if __name__ == "__main__":
    main()
