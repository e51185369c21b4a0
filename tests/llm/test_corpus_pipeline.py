"""The corpus pipeline from raw documents to tokens, on made-up texts."""

import corpus_pipeline


def test_stages_pass_documents_on(spark, tmp_path):
    text = lambda seed, n=120: " ".join(f"w{seed * i * i % 977}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(1, n))
    rows = [(i, text(i), "en", f"s{i % 2}", 0) for i in range(1, 40)] + [(50, text(3), "en", "s1", 0), (51, "short", "en", "s0", 0), (52, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.columns == docs.columns, name
        if name == "near-duplicates":
            assert {r.doc_id for r in seen.collect()} == set(range(1, 40))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= set(range(1, 40)) and all(r.ids for r in result)
