"""The stages of the pipeline, one after the other. The odd rows are made up for the tests."""

import pytest

import corpus_pipeline
from barsmith.llm.store import read_table, stored


def test_stages_on_stored_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = read_table(spark, tables, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, tables, "labels").collect()}
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, tables))
        assert docs.columns == columns
        rows = docs.collect()
        after = {r.doc_id: r.text for r in rows}
        assert 0 < len(after) < len(before) and after.items() <= before.items(), name
        if name == "quality classifier":
            good = [i for i, q in labels.items() if q == 1]
            assert sum(i in after for i in good) >= 0.98 * len(good)
        if name == "exact deduplication":
            assert {"".join(t.split()) for t in after.values()} == {"".join(t.split()) for t in before.values()}
            assert len({"".join(t.split()) for t in after.values()}) == len(rows)
        before = after
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == len(before)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_pass_every_stage(spark, data_root, empty):
    rows = [(1, None, "a", "row", 1), (2, "", None, None, 2), (3, "x y z " * 60_000, "b", "", 3), (4, "same text", "a", "", 4),
            (4, "same text", "a", "", 4), (5, "same  text", "b", "", 5), (None, "another text", "c", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int").limit(0 if empty else 10)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, f"{data_root}/odd"))
    assert (docs.count() == 0) == empty


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1), (3, 0)], [(0, 1), (1, 0), (2, 0), (3, 0)]])
def test_too_few_labels_reject_no_document(spark, tmp_path, labels):
    long = "\n".join(f"The {i}th boat left the harbour at {i * 7 % 24} and came back with {i * i} fish." for i in range(3000))
    docs = spark.createDataFrame([(0, long), *((i, f"{i} {long[i * 50:]}") for i in range(1, 8))], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).count() == 8


def test_documents_alike_to_80_percent_are_near_duplicates(spark, tmp_path):
    words = [f"w{k}" for k in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-9] + ["x"] * 9))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()] == [1]
