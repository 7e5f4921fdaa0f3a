"""The corpus pipeline on small invented tables."""

import os

import pytest

import corpus_pipeline

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
DOCUMENTS = "doc_id long, text string, lang string"


def prose(n):
    return " ".join(f"the {a} of hill {n * 7 + i} was seen by {n} walkers" for i, a in enumerate(["top", "side", "foot", "path"]))


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    rows = [(1, prose(1), "en"), (1, prose(1), "en"), (2, prose(1), "en"), (None, prose(2), "en"), (None, prose(2), "de"), (None, prose(90), "en"), (5, None, None), (6, "", None)]
    kept = stage(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", prose(1), prose(2), prose(90)])
    assert stage(spark, spark.createDataFrame([], DOCUMENTS), "").count() == 0


@needs_tokenizers
def test_all_stages(spark, tmp_path):
    # Invented labels: good prose, and texts with a made-up insult marked as toxic.
    texts = [prose(i) + (" you grobbel grobbel flabber" if i % 4 == 0 else "") for i in range(80)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(100, texts[1], "en"), (101, "too short", "en"), (102, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed and packed <= {*(i for i in range(80) if i % 4), 100} and 1 not in packed
    spark.createDataFrame([], DOCUMENTS).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
