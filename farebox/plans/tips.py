"""Tip model: feature table, feature statistics, a linear regression trained with MLlib,
its evaluation, per-row explanations, penalty tuning, persistence, and scoring with a
user-supplied pandas function.

Preprocessing lives in the saved ``PipelineModel`` (mean imputation of numerics, one
indicator per training category with NULL as its own category and unseen categories
contributing 0), so a loaded model scores exactly like the one that was trained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.partitioned import stored
from farebox.session import configure, work_path
from farebox.sources import tables

NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("PULocationID", "DOLocationID", "payment_type")
LABEL = "tip_amount"
NULL_CATEGORY = "<null>"
HOLDOUT_FRACTION = 0.15
SPLIT_SEED = 20240101


def tip_features(yellow: DataFrame) -> DataFrame:
    """Rows with a non-zero fare; codes become categories (decimal text, NULL kept)."""
    return yellow.filter(F.col("fare_amount") != 0).select(
        F.col("passenger_count").cast("long").alias("passenger_count"),
        "trip_distance",
        *[F.col(c).cast("string").alias(c) for c in CATEGORICAL],
        "fare_amount",
        "tolls_amount",
        "tip_amount",
    )


# Reference SQL (DuckDB, over ``yellow_trips``): the feature rows.
TIP_FEATURE_TABLE_SQL = """
SELECT CAST(passenger_count AS BIGINT) passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) PULocationID,
       CAST(DOLocationID AS VARCHAR) DOLocationID, CAST(payment_type AS VARCHAR) payment_type, fare_amount,
       tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount <> 0
"""


def store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored feature table and return it."""
    configure(spark)
    return stored(tip_features(tables.yellow(spark, tables_dir)), work_path(spark, "ml", "tip_features"))


def run_tip_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_features(spark, tables_dir)


def _stacked(df: DataFrame, cols: tuple[str, ...], kind: str) -> DataFrame:
    """(input, v) pairs of the non-NULL values of ``cols``, one row per value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast(kind).alias("v")) for c in cols]))
    return df.select(pairs.alias("_p")).select("_p.*").filter(F.col("v").isNotNull())


def exact_medians(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Exact continuous median (linear interpolation between the two middle values) of
    each column, as (input, median).

    Values are counted per (column, value) with a map-side pre-aggregate, so the work
    after the shuffle grows with the distinct values, not the rows; a running count
    over each column's sorted histogram (a sort that spills, not an in-memory map)
    locates the middle positions.
    """
    hist = _stacked(df, cols, "double").groupBy("input", "v").agg(F.count("*").alias("n"))
    w = Window.partitionBy("input").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_end", F.sum("n").over(w)).withColumn("_total", F.sum("n").over(Window.partitionBy("input")))
    pos = (F.col("_total") - 1) * 0.5
    located = cum.select(
        "input", "v", (F.col("_end") - F.col("n")).alias("_start"), "_end",
        pos.alias("_pos"), F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi"),
    )

    def holds(position: str):
        return (F.col("_start") <= F.col(position)) & (F.col(position) < F.col("_end"))

    picked = located.filter(holds("_lo") | holds("_hi")).groupBy("input").agg(
        F.max(F.when(holds("_lo"), F.col("v"))).alias("_lo_v"),
        F.max(F.when(holds("_hi"), F.col("v"))).alias("_hi_v"),
        F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
    )
    median = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo_v")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_lo_v") + (F.col("_pos") - F.col("_lo")) * F.col("_hi_v")
    )
    return picked.select("input", median.alias("median"))


def feature_info(training: DataFrame) -> DataFrame:
    """Range, mean, median, sample deviation, category and NULL counts per feature.

    Three plans, each a map-side pre-aggregate: one pass for ranges, moments and NULL
    counts; (feature, value) histograms for the category counts and the exact medians.
    No aggregate copies the input per distinct column, and no buffer holds a column's
    values in memory.
    """
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
        ]
    for c in CATEGORICAL:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    wide = training.agg(*aggs)
    rows = []
    for c in NUMERIC:
        rows.append(f"'{c}', {c}__min, {c}__max, {c}__mean, {c}__stddev, {c}__nulls")
    for c in CATEGORICAL:
        rows.append(f"'{c}', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), {c}__nulls")
    moments = wide.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (input, min, max, mean, stddev, null_count)")
    categories = (
        _stacked(training, CATEGORICAL, "string").groupBy("input", "v").agg(F.count("*").alias("_n"))
        .groupBy("input").agg(F.count("*").alias("category_count"))
    )
    categories = moments.select("input").filter(F.col("input").isin(*CATEGORICAL)).join(categories, "input", "left")
    categories = categories.select("input", F.coalesce("category_count", F.lit(0)).alias("category_count"))
    out = moments.join(exact_medians(training, NUMERIC), "input", "left").join(categories, "input", "left")
    return out.select(
        "input", "min", "max", "mean", "median", "stddev",
        F.col("category_count").cast("long"), F.col("null_count").cast("long"),
    )


# Reference SQL (DuckDB, over ``yellow_trips``): the statistics over the training rows.
TIP_FEATURE_INFO_SQL = (
    "WITH f AS (SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) PULocationID, "
    "CAST(DOLocationID AS VARCHAR) DOLocationID, CAST(payment_type AS VARCHAR) payment_type, fare_amount, "
    "tolls_amount FROM yellow_trips WHERE fare_amount <> 0 AND tip_amount IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT '{c}' input, min({c})::DOUBLE min, max({c})::DOUBLE max, avg({c}) mean, "
            f"quantile_cont({c}, 0.5) median, stddev_samp({c}) stddev, NULL::BIGINT category_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) null_count FROM f"
            for c in NUMERIC
        ]
        + [
            f"SELECT '{c}', NULL, NULL, NULL, NULL, NULL, count(DISTINCT {c}), count(*) FILTER (WHERE {c} IS NULL) FROM f"
            for c in CATEGORICAL
        ]
    )
)


def run_tip_feature_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_info(store_features(spark, tables_dir).filter(F.col(LABEL).isNotNull()))


def _prepared(df: DataFrame) -> DataFrame:
    """Numerics as doubles and NULL categories as their own label (model input view)."""
    return df.select(
        "*",
        *[F.col(c).cast("double").alias(f"_num_{c}") for c in NUMERIC],
        *[F.coalesce(F.col(c), F.lit(NULL_CATEGORY)).alias(f"_cat_{c}") for c in CATEGORICAL],
    )


def tip_pipeline(reg: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    """Imputation, indexing, one-hot encoding, assembly and linear regression."""
    num_in = [f"_num_{c}" for c in NUMERIC]
    num_out = [f"_imp_{c}" for c in NUMERIC]
    cat_in = [f"_cat_{c}" for c in CATEGORICAL]
    idx = [f"_idx_{c}" for c in CATEGORICAL]
    vec = [f"_vec_{c}" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            Imputer(inputCols=num_in, outputCols=num_out, strategy="mean"),
            StringIndexer(inputCols=cat_in, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
            VectorAssembler(inputCols=num_out + vec, outputCol="_features"),
            LinearRegression(
                featuresCol="_features", labelCol=LABEL, predictionCol="_prediction",
                regParam=reg, elasticNetParam=elastic_net, maxIter=200, tol=1e-9,
            ),
        ]
    )


@dataclass
class TrainedTipModel:
    model: PipelineModel
    training: DataFrame
    holdout: DataFrame


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Random hold-out of about 15% of the labelled rows (seeded, value-independent)."""
    labelled = features.filter(F.col(LABEL).isNotNull())
    train, test = labelled.randomSplit([1 - HOLDOUT_FRACTION, HOLDOUT_FRACTION], seed=SPLIT_SEED)
    return train, test


def train(features: DataFrame, reg: float = 0.0, elastic_net: float = 0.0) -> TrainedTipModel:
    train_rows, holdout = split(features)
    model = tip_pipeline(reg, elastic_net).fit(_prepared(train_rows))
    return TrainedTipModel(model, train_rows, holdout)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every input row plus ``predicted_tip_amount``."""
    scored = model.transform(_prepared(features))
    return scored.select(*features.columns, F.col("_prediction").alias("predicted_tip_amount"))


def weights(model: PipelineModel) -> list[tuple[str, str | None, float]]:
    """(feature, category, weight) rows: one per numeric, one per training category, and
    the intercept (feature 'intercept')."""
    indexer = model.stages[1]
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    out = [(c, None, float(coef[i])) for i, c in enumerate(NUMERIC)]
    pos = len(NUMERIC)
    for c, labels in zip(CATEGORICAL, indexer.labelsArray):
        for label in labels:
            out.append((c, None if label == NULL_CATEGORY else label, float(coef[pos])))
            pos += 1
    out.append(("intercept", None, float(lr.intercept)))
    return out


def weight_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(weights(model), "feature string, category string, weight double")


def _trained(spark: SparkSession, tables_dir: str) -> TrainedTipModel:
    return train(store_features(spark, tables_dir))


def run_train_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the model, saves it with its preprocessing, and returns its weights."""
    trained = _trained(spark, tables_dir)
    trained.model.write().overwrite().save(work_path(spark, "ml", "tip_model"))
    return weight_table(spark, trained.model)


def evaluate(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """MAE, MSE, R^2, explained variance and row count over the held-out rows (one pass)."""
    scored = predict(model, holdout).select(F.col(LABEL).alias("y"), F.col("predicted_tip_amount").alias("p"))
    r = F.col("y") - F.col("p")
    m = scored.agg(
        F.avg(F.abs(r)).alias("mae"),
        F.avg(r * r).alias("mse"),
        F.sum(r * r).alias("sse"),
        (F.count("*") * F.var_pop("y")).alias("sst"),
        F.var_pop(r).alias("var_r"),
        F.var_pop("y").alias("var_y"),
        F.count("*").alias("rows"),
    )
    return m.select(
        F.col("mae").alias("mean_absolute_error"),
        F.col("mse").alias("mean_squared_error"),
        (1 - F.col("sse") / F.col("sst")).alias("r2_score"),
        (1 - F.col("var_r") / F.col("var_y")).alias("explained_variance"),
        F.col("rows").cast("long"),
    )


def run_evaluate_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained = _trained(spark, tables_dir)
    return evaluate(trained.model, trained.holdout)


def run_predict_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = store_features(spark, tables_dir)
    return predict(train(features).model, features)


def explain(model: PipelineModel, training: DataFrame, scored: DataFrame, k: int = 3) -> DataFrame:
    """Per scored row: prediction, baseline (prediction at mean inputs) and the ``k``
    features with the largest absolute attribution.

    Numeric attribution is weight x (value - training mean); categorical attribution is
    the row's category weight minus the share-weighted mean weight of that feature.  The
    weights and shares are small literal maps, so the whole computation is built-in
    column expressions.
    """
    w = weights(model)
    lr_intercept = [x for x in w if x[0] == "intercept"][0][2]
    imputer = model.stages[0]
    means = {c: float(v) for c, v in zip(NUMERIC, imputer.surrogateDF.first())}
    total = training.count()
    attributions = []
    baseline = lr_intercept
    for c in NUMERIC:
        wc = [x[2] for x in w if x[0] == c][0]
        baseline += wc * means[c]
        attributions.append((c, F.lit(wc) * (F.coalesce(F.col(c).cast("double"), F.lit(means[c])) - F.lit(means[c]))))
    for c in CATEGORICAL:
        cat_w = {x[1] if x[1] is not None else NULL_CATEGORY: x[2] for x in w if x[0] == c}
        shares = {
            (r[0] if r[0] is not None else NULL_CATEGORY): r[1] / total
            for r in training.groupBy(c).count().collect()
        }
        mean_w = sum(cat_w.get(cat, 0.0) * s for cat, s in shares.items())
        baseline += mean_w
        pairs = []
        for cat, wt in cat_w.items():
            pairs += [F.lit(cat), F.lit(wt)]
        lookup = F.try_element_at(F.create_map(*pairs), F.coalesce(F.col(c), F.lit(NULL_CATEGORY)))
        attributions.append((c, F.coalesce(lookup, F.lit(0.0)) - F.lit(mean_w)))
    entries = F.array(
        *[F.struct((-F.abs(a)).alias("k"), F.lit(name).alias("feature"), a.alias("attribution")) for name, a in attributions]
    )
    top = F.slice(F.sort_array(entries), 1, k)
    return scored.select(
        "predicted_tip_amount",
        F.lit(baseline).alias("baseline"),
        F.transform(top, lambda e: F.struct(e["feature"].alias("feature"), e["attribution"].alias("attribution"))).alias(
            "top_feature_attributions"
        ),
    )


def run_explain_tip_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = store_features(spark, tables_dir)
    trained = train(features)
    return explain(trained.model, trained.training, predict(trained.model, features))


# Penalty trials: L1 strength in [0, 20], L2 strength from {0, 0.1, 1, 10}.
TUNING_TRIALS = ((0.0, 0.0), (0.5, 0.1), (2.0, 1.0), (8.0, 0.0), (20.0, 10.0))


def tune(features: DataFrame, trials=TUNING_TRIALS, parallel: int = 2) -> list[tuple]:
    """Fit one penalised model per (l1, l2) trial, at most ``parallel`` at a time, and
    score each on the shared hold-out.  Penalties map to ``regParam = l1 + l2`` and
    ``elasticNetParam = l1 / (l1 + l2)``."""
    train_rows, holdout = split(features)
    train_rows = train_rows.cache()
    holdout = holdout.cache()

    def run(trial):
        l1, l2 = trial
        reg = l1 + l2
        mix = l1 / reg if reg else 0.0
        model = tip_pipeline(reg, mix).fit(_prepared(train_rows))
        loss = evaluate(model, holdout).first()["mean_squared_error"]
        return l1, l2, loss

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, trials))
    train_rows.unpersist()
    holdout.unpersist()
    best = min(range(len(results)), key=lambda i: (results[i][2], i))
    return [(i + 1, l1, l2, loss, i == best) for i, (l1, l2, loss) in enumerate(results)]


def run_tune_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tune(store_features(spark, tables_dir))
    return spark.createDataFrame(rows, "trial_id int, l1_reg double, l2_reg double, eval_loss double, is_optimal boolean")


def run_score_saved_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained model, load it back, and score every feature row with it."""
    features = store_features(spark, tables_dir)
    path = work_path(spark, "ml", "tip_model")
    train(features).model.write().overwrite().save(path)
    return predict(PipelineModel.load(path), features)


# --- user-supplied Python scoring --------------------------------------------------------


def score_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], out_col: str, out_type: str = "double") -> DataFrame:
    """Apply a pandas scoring function to every Arrow batch of ``df`` (each row scored
    exactly once, in parallel over the partitions)."""
    schema = StructType.fromJson(df.schema.jsonValue()).add(out_col, out_type)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[out_col] = fn(batch)
            yield batch

    return df.mapInPandas(per_partition, schema)


def run_score_partitions_python(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores green trips with the sample model: duration is five times the distance."""

    def duration_from_distance(batch: pd.DataFrame) -> pd.Series:
        return batch["trip_distance"] * 5

    green = tables.green(spark, tables_dir).select(
        "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"
    )
    return score_batches(green, duration_from_distance, "predicted_duration")


SCORE_PARTITIONS_PYTHON_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, trip_distance * 5 predicted_duration
FROM green_trips
"""
