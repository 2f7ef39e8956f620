"""The pipeline's stages keep the documents' columns, whatever these are called; all texts are made up."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, size int, target string, copies int, kept string, n_shingles string"


def test_stages_keep_clashing_columns_and_odd_rows(spark, scratch):
    rng = random.Random(1)

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    item, copied = words(30), words(60)
    texts = [*[words(50) for _ in range(20)], copied, copied, words(9) + " " + item, None, ""]
    rows = [(i, t, None if i % 7 == 0 else "web", i, f"t{i}", None, "k", "n") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert {tuple(r) for r in unique.collect()} == {r for r in rows if r[0] != 21}
    clean = corpus_pipeline.drop_contaminated(spark, unique, scratch)
    assert {tuple(r) for r in clean.collect()} == {r for r in rows if r[0] not in (21, 22)}
    for table in (docs, docs.limit(0)):
        mixed = corpus_pipeline.mix(spark, table, scratch)
        assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
