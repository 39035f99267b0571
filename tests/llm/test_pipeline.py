"""The corpus pipeline from stored documents to tokens. All texts are made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=7)) for i in range(3000)]


def test_copies_odd_ids_and_clashing_columns(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=200)) for _ in range(40)]
    leaked = " ".join(rng.choices(WORDS, k=40))
    rows = [(100 + i, t, "en" if i % 2 else "de") for i, t in enumerate(texts)]
    rows += [(i, texts[0], "en") for i in (1, 1, 2, None, None)]  # one text, with equal and null ids
    rows += [(3, texts[1] + " more", "en"), (4, None, None), (5, "12 34", None), (6, texts[2][:300] + leaked, "en")]
    names = ["score", "lang_pred", "removed_words", "kept_in", "place", "others", "a b.c"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", *(F.lit(i).alias(n) for i, n in enumerate(names)), F.length("text").cast("long").alias("n_chars"))
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == kept.columns and docs.first()["a b.c"] == 6, name
    found = sorted(r.doc_id for r in docs.collect())
    assert found == sorted([1, 3, *(100 + i for i in range(2, 40))])
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(t.doc_id for t in tokens) == found and all(t.lossless for t in tokens)
