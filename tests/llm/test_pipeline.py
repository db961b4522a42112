import os

import corpus_pipeline as pipeline


def test_stages_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = "One made up text that several rows repeat word for word, long enough to be compared."
    extra = [(90_000, text, "en", "s", 1), (90_001, text.upper(), "en", "s", 1), (90_002, None, None, None, None), (None, text, "en", "s", 1)]
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    extra.append((90_003, item, "en", "s", 1))
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    kept = docs
    for name, stage in pipeline.STAGES[:-1]:
        before, kept = kept, pipeline.cut(stage(spark, kept, folder))
        assert kept.columns == docs.columns and 0 < kept.count() <= before.count()
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert None in ids and 90_002 in ids
        assert (90_000 in ids) == (name == "toxicity") and 90_001 in ids
        assert (90_003 in ids) == (name != "decontamination")
    packed = pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.collect()} == ids
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
