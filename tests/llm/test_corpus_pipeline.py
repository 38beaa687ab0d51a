"""The pipeline's stages, one after the other, on stored documents."""

import corpus_pipeline
from wordtally.llm.near_copies import group_copies, with_fingerprints
from wordtally.llm.source_mix import mix_documents


def test_stages_follow_each_other(spark, scratch, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = seen[name] = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns[:len(columns)] == columns
    assert list(seen) == ["toxicity", "near_copies", "personal_data", "source_mix", "tokens"]
    groups = group_copies(with_fingerprints(seen["toxicity"]))
    assert seen["near_copies"].count() == groups.select("component_id").distinct().count()
    assert seen["personal_data"].count() == seen["near_copies"].count()
    assert seen["personal_data"].where("text rlike '[a-z]@mail[0-9]' or n_chars <> length(text)").count() == 0
    assert seen["tokens"].where("n_tokens <> size(token_ids)").count() == 0
    mixed = [row.text for row in mix_documents(seen["personal_data"]).collect()]
    assert [row.text for row in seen["tokens"].orderBy("position").collect()] == mixed
