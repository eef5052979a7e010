"""Text folders that are written in turns."""

from glob import glob

from wayline.plans.printed import printed


def test_no_writer_of_text_reads_the_whole_table(spark, scratch_dir):
    lines = spark.range(0, 1000, 1, 5).selectExpr("id", "concat('line ', id) AS line")
    table = printed(lines, scratch_dir, "line", turn_bytes=1)
    texts = glob(f"{scratch_dir}/text/part-*")
    assert len(texts) == 5
    assert sorted(x for name in texts for x in open(name).read().splitlines()) == sorted(f"line {i}" for i in range(1000))
    assert table.count() == 1000


def test_a_small_table_is_one_text_file(spark, scratch_dir):
    printed(spark.range(0, 10, 1, 5).selectExpr("concat('line ', id) AS line"), scratch_dir, "line")
    assert len(glob(f"{scratch_dir}/text/part-*")) == 1
