import corpus_pipeline
from tessera.llm import quality


def test_stages(spark, work, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE", 50)
    good = " ".join(f"word{n}" for n in range(80))
    rows = [(n, f"{good} {n * 7919} " * (n % 5 + 1), "en", f"s{n % 3}", 1) for n in range(60)]
    rows += [(100, rows[0][1] + " ", "en", "s0", 1), (0, rows[0][1], "en", "s0", 1), (101, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(n, 1) for n in range(50)], "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, work)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), work).count() == 0
    once = corpus_pipeline.without_copies(spark, docs, work).collect()
    assert sorted(r.doc_id for r in once) == [*range(60), 101]
    assert {"doc_id", "ids", "n_tokens"} <= set(corpus_pipeline.run(spark, work).columns)
