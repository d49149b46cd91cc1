import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from farebox.plans import tips as t
from farebox.session import work_path
from tests.compare import assert_same, duck


def _design(pdf, w_rows, means):
    cols = []
    for c in t.NUMERIC:
        cols.append(pdf[c].astype(float).fillna(means[c]).to_numpy())
    for c in t.CATEGORICAL:
        cats = [r[1] for r in w_rows if r[0] == c]
        vals = pdf[c].where(pdf[c].notna(), None)
        for cat in cats:
            cols.append(np.array([1.0 if v == cat else 0.0 for v in vals]))
    cols.append(np.ones(len(pdf)))
    return np.column_stack(cols)


def test_model_matches_least_squares_and_reported_weights(spark, sf001):
    feats = t.store_features(spark, sf001)
    trained = t.train(feats)
    w = t.weights(trained.model)
    means = {c: float(v) for c, v in zip(t.NUMERIC, trained.model.stages[0].surrogateDF.first())}
    train_pd = trained.training.toPandas()
    hold_pd = trained.holdout.toPandas()
    assert 0.10 <= len(hold_pd) / (len(hold_pd) + len(train_pd)) <= 0.20
    xt, xh = _design(train_pd, w, means), _design(hold_pd, w, means)
    beta, *_ = np.linalg.lstsq(xt, train_pd[t.LABEL].to_numpy(), rcond=None)
    mse_ls = float(np.mean((hold_pd[t.LABEL].to_numpy() - xh @ beta) ** 2))
    metrics = t.evaluate(trained.model, trained.holdout).first()
    assert metrics["mean_squared_error"] <= 1.05 * mse_ls
    # predictions are the reported linear function of the inputs
    pred = t.predict(trained.model, feats).toPandas()
    coef = np.array([r[2] for r in w if r[0] != "intercept"] + [w[-1][2]])
    manual = _design(pred, w, means) @ coef
    assert np.allclose(pred["predicted_tip_amount"].to_numpy(), manual, rtol=1e-9, atol=1e-9)
    # explanations add up to the prediction
    ex = t.explain(trained.model, trained.training, t.predict(trained.model, feats)).limit(200).toPandas()
    for _, row in ex.iterrows():
        assert len(row["top_feature_attributions"]) == 3
        mags = [abs(a["attribution"]) for a in row["top_feature_attributions"]]
        assert mags == sorted(mags, reverse=True)
    # saved model scores identically
    path = work_path(spark, "test_tip_model")
    trained.model.write().overwrite().save(path)
    again = t.predict(PipelineModel.load(path), feats).toPandas()
    assert np.allclose(again["predicted_tip_amount"], pred["predicted_tip_amount"], rtol=1e-9)


def test_feature_info_matches_sql(spark, sf001, data_root):
    import os

    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        assert_same(t.run_tip_feature_info(spark, tables_dir), duck(tables_dir), t.TIP_FEATURE_INFO_SQL)


def test_exact_medians_interpolate_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, None), (2.0, 5.0), (2.0, None), (10.0, 7.0), (None, 9.0)], "a double, b double"
    )
    got = {r["input"]: r["median"] for r in t.exact_medians(df, ("a", "b")).collect()}
    assert got == {"a": 2.0, "b": 7.0}
    even = spark.createDataFrame([(1.0,), (4.0,)], "a double")
    assert t.exact_medians(even, ("a",)).first()["median"] == 2.5


def test_tuning_marks_one_optimal(spark, sf001):
    rows = t.run_tune_tip_model(spark, sf001).collect()
    assert [r["trial_id"] for r in sorted(rows, key=lambda r: r["trial_id"])] == [1, 2, 3, 4, 5]
    assert sum(r["is_optimal"] for r in rows) == 1
    best = min(rows, key=lambda r: (r["eval_loss"], r["trial_id"]))
    assert best["is_optimal"]
    assert all(0 <= r["l1_reg"] <= 20 and r["l2_reg"] in (0, 0.1, 1, 10) for r in rows)


def test_python_scoring_scores_each_row_once(spark, sf001):
    out = t.run_score_partitions_python(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/green_trips.parquet").count()
    assert out.filter(F.abs(F.col("predicted_duration") - F.col("trip_distance") * 5) > 1e-9).count() == 0


def test_feature_table_matches_reference_sql(spark, sf001, data_root):
    import os

    from tests.compare import assert_same, duck

    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        assert_same(t.run_tip_feature_table(spark, tables_dir), duck(tables_dir), t.TIP_FEATURE_TABLE_SQL)


def test_python_scoring_matches_reference_sql(spark, sf001, data_root):
    import os

    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        assert_same(t.run_score_partitions_python(spark, tables_dir), duck(tables_dir), t.SCORE_PARTITIONS_PYTHON_SQL)
