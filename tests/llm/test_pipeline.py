"""All stages of the corpus pipeline over a few odd documents. All texts are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_with_odd_rows_and_without_any(spark, tmp_path):
    random.seed(6)
    words = [a + b for a in ("ba", "ko", "li", "mu", "ne") for b in ("r", "st", "n", "lek", "do")]
    plain = [" ".join(random.choices(words, k=60)) for _ in range(12)]
    near = plain[0].split()
    near[30] = "other"
    texts = [*plain, plain[1], " ".join(near), None, "", "short", "same " * 50]
    rows = [(i if i < 10 else 10 if i < 12 else None if i == 14 else i, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (17, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, left = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        result = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert result.columns == docs.columns
            docs = spark.createDataFrame(result.collect(), SCHEMA)
            left[name] = docs.count()
    assert left["quality"] == 14 and left["exact copies"] == 13 and left["near copies"] == 12
    assert result.count() >= left["mixture"] > 0
