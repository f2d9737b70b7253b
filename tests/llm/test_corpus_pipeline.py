import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path, prose):
    rows = [(i, "\n".join(prose(f"{i}.{j}", 20) for j in range(5)), "en" if i % 3 else None) for i in range(120)]
    question = prose("question", 30)
    bad = [(200, rows[5][1], "en"), (201, rows[6][1] + " end", "en"), (202, f"{question}\n{prose('own', 60)}", "en"), (203, None, "en"), (204, "12 34", None), (205, "", None),
           (206, rows[7][1].replace(" ", "  ", 1), "en"), (207, rows[8][1].replace(" ", " so ", 1), "en"), (208, " ".join(rows[9][1].split() + ["end"]), "en")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows + bad], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text for r in found}
    assert texts == {i: t for i, t, _ in rows}  # copies leave nothing behind
    assert all(r.restored and r.n_tokens == len(r.token_ids) and r.n_chars == len(r.text) for r in found)


def test_stages_take_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
