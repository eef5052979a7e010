"""The corpus pipeline on a few documents made up for the test, each meant for one stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_what_it_should(spark, scratch_dir):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(3, 9))) for _ in range(n))
    clean = {i: prose(150) for i in range(40)}
    item = prose(30)
    passage = "\n".join(prose(12) for _ in range(30))
    documents = clean | {
        100: clean[3], 101: clean[4] + " " + prose(3), 102: prose(60) + " " + item + " " + prose(60),
        103: prose(80) + "\n" + passage, 104: passage + "\n" + prose(80), 105: None, 106: "",
    }
    toxic = {200 + i: "you utter zorgblat, you rotten zorgblat! " * 3 + prose(40) for i in range(40)}
    documents |= toxic
    rows = [(i, text, "en", f"made/{i % 3}", len(text or "")) for i, text in documents.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels = [(i, 1, int(i in toxic)) for i in documents]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        left[name] = {x.doc_id for x in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        assert left[name] >= set(clean), name
    assert not left["toxicity"] & set(toxic)
    cut = {x.doc_id: x.n for x in spark.read.parquet(f"{scratch_dir}/line dedup").select("doc_id", F.length("text").alias("n")).collect()}
    assert cut[104] < len(documents[104]) and cut[103] == len(documents[103])
    assert not left["MinHash near-dedup"] & {100, 101}
    assert 102 in left["MinHash near-dedup"] and 102 not in left["benchmark decontamination"]
    assert left["best-fit packing"] == left["benchmark decontamination"]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
