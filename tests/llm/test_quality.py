"""The quality score on held-out labels and on odd rows. All texts are made up for the tests."""

import numpy as np

from barsmith.llm.quality import QualityModel, quality_scores, scored, train


def area_under_curve(score, label):
    order = np.argsort(score, kind="stable")
    ranks = np.empty(len(score))
    ranks[order] = np.arange(1, len(score) + 1)
    good = label == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality_scores(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    accuracy = (rows["predicted"] == rows["quality"]).mean()
    kept = rows[rows["quality"] == 1]["predicted"].mean()
    area = area_under_curve(rows["score"].to_numpy(), rows["quality"].to_numpy())
    print("held out:", len(rows), "area", area, "accuracy", accuracy, "good kept", kept)
    assert area > 0.97 and accuracy > 0.95 and kept > 0.98


def test_odd_rows_and_few_labels(spark, data_root):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "x" * 500_000, 1), (3, "a", 1), (None, "a", 1)], "doc_id long, text string, label int")
    for labels in ([], [(1, 1)], [(1, 1), (2, 0), (3, None), (None, 0)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        out = scored(docs, model)
        assert out.columns == docs.columns + ["quality_score"] and out.count() == 5
        assert all(0 <= r.quality_score <= 1 for r in out.collect())
    assert scored(docs.limit(0), QualityModel(None, None, (0.0, 0.0, 0.0, 0.0))).count() == 0
    assert quality_scores(spark, f"{data_root}/odd").count() == 1000
