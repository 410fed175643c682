from collections import Counter

import corpus_pipeline


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, tmp_path):
    # Made-up words; ids are repeated, shared by different texts, or missing.
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    benchmark = text("question", 20)
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [
        (1, text("a")), (1, text("a")), (None, text("a")), (None, text("b")), (None, text("b")),
        (2, text("c")), (2, f"{text('d')} {benchmark}"), (None, f"{text('e')} {benchmark}"), (3, None), (3, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stage(spark, docs, str(tmp_path))
    got = Counter((r.doc_id, r.text) for r in docs.collect())
    assert got == Counter([(1, text("a")), (None, text("b")), (2, text("c")), (3, None), (3, None)])


def test_columns_of_the_table_stay_as_they_are(spark, tmp_path):
    # Made-up words and address; the table's own columns bear names that stages might use.
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, text("a"), "same", "p", "t", "r"), (2, text("a"), "same", "q", "u", "s"), (3, f"{text('b')} a@b.com", "same", None, "v", "w")]
    spark.createDataFrame([(1, text("question"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, personal string, _text string, row string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mask_personal_data):
        docs = stage(spark, docs, str(tmp_path))
    got = sorted(tuple(r) for r in docs.select("doc_id", "text", "row_key", "personal", "_text", "row").collect())
    assert got == [rows[0], (3, f"{text('b')} [EMAIL]", *rows[2][2:])]


def test_blank_and_empty_tables_pass_all_stages_but_packing(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    blank = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    for start, count in ((blank, 3), (blank.where("false"), 0)):
        docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == count
