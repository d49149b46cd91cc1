import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.operators import quality
from farebox.operators.contract import ContractError, enforce_contract
from farebox.operators.dedup import first_per_key
from farebox.operators.windows import neighbours, rank_desc
from farebox.streaming.eventtime import running_aggregate


def test_first_per_key_orders_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 5, None), (1, 4, "z"), (2, None, "a"), (2, 1, "a")], "k int, o int, r string"
    )
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o", "r"]).collect())
    assert got == [(1, 4, "z"), (2, None, "a")]


def test_rank_handles_ties_nulls_and_many_tasks(spark):
    rows = [(z, float(v)) for z in (1, 2) for v in (95, 90, 90, 85)] + [(3, None), (3, 7.0)]
    df = spark.createDataFrame(rows * 3, "z int, v double").repartition(5)
    out = rank_desc(df, "z", "v").collect()
    by = {}
    for r in out:
        by.setdefault((r["z"], r["v"]), set()).add((r["rnk"], r["dense_rnk"]))
    assert by[(1, 95.0)] == {(1, 1)} and by[(1, 90.0)] == {(4, 2)} and by[(1, 85.0)] == {(10, 3)}
    assert by[(3, 7.0)] == {(1, 1)} and by[(3, None)] == {(4, 2)}
    rns = sorted(r["rn"] for r in out if r["z"] == 1)
    assert rns == list(range(1, 13))


def test_neighbours_cross_day_buckets(spark):
    t = lambda d, h: dt.datetime(2024, 1, d, h)
    df = spark.createDataFrame([(1, t(1, 23)), (1, t(3, 1)), (1, t(3, 1)), (1, t(3, 5)), (2, t(2, 0))], "z int, ts timestamp")
    got = sorted((r["z"], r["ts"], r["p"], r["n"]) for r in neighbours(df, "z", "ts", "p", "n").collect())
    assert got == [
        (1, t(1, 23), None, t(3, 1)),
        (1, t(3, 1), t(1, 23), t(3, 1)),
        (1, t(3, 1), t(3, 1), t(3, 5)),
        (1, t(3, 5), t(3, 1), None),
        (2, t(2, 0), None, None),
    ]


def test_running_aggregate_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(minutes=rnd.randint(0, 600)), i, rnd.randint(0, 100), rnd.choice(["a", "b"])) for i in range(300)]
    df = spark.createDataFrame(rows, "ts timestamp, seq int, v int, k string")
    got = {r["seq"]: r["m"] for r in running_aggregate(df, "v", ["ts", "seq"], "m", how="max").collect()}
    srt = sorted(rows, key=lambda r: (r[0], r[1]))
    best = None
    for ts, seq, v, k in srt:
        assert got[seq] == best
        best = v if best is None else max(best, v)
    sums = {r["seq"]: r["s"] for r in running_aggregate(df, "v", ["ts", "seq"], "s", how="sum", part=["k"], inclusive=True).collect()}
    acc = {}
    for ts, seq, v, k in srt:
        acc[k] = acc.get(k, 0) + v
        assert sums[seq] == acc[k]


def test_checks_count_planted_violations(spark):
    df = spark.createDataFrame([(1, 6, "x"), (None, 3, "x"), (2, 1, None), (2, 5, "y")], "id int, score int, s string")
    parent = spark.createDataFrame([(1,), (None,)], "id int")
    report = quality.quality_report(spark, df, [
        quality.not_null("id_not_null", "id"),
        quality.accepted_values("score_accepted", "score", [1, 2, 3, 4, 5]),
        quality.unique("id_unique", df, ["id"]),
        quality.relationship("id_relationship", df, "id", parent, "id"),
        quality.sign("score_positive", "score", strict=True),
        quality.scalar("not_empty", df, F.count("*") > 0, True),
    ])
    got = {r["check_name"]: (r["violations"], r["passed"]) for r in report.collect()}
    assert got == {"id_not_null": (1, False), "score_accepted": (1, False), "id_unique": (1, False),
                   "id_relationship": (2, False), "score_positive": (0, True), "not_empty": (0, True)}
    try:
        quality.enforce(report)
        raise AssertionError("violations must fail the run")
    except quality.DataCheckError:
        pass


def test_contract_refuses_drift(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    declared = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    ok = spark.createDataFrame([("x", 1)], "B string, a int")
    assert enforce_contract(ok, declared).columns == ["a", "b"]
    try:
        enforce_contract(spark.createDataFrame([(1, 2)], "a int, b int"), declared)
        raise AssertionError("type drift accepted")
    except ContractError:
        pass


def test_scalar_expressions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 59), dt.datetime(2024, 1, 1, 0, 1, 1), 3, 2.675)],
                               "a timestamp, b timestamp, code int, x double")
    r = df.select(
        X.duration_minutes("a", "b").alias("m"),
        X.duration_seconds("a", "b").alias("s"),
        X.map_codes("code", {1: "one"}).alias("unknown"),
        X.map_codes("code", {1: "one"}, F.col("code").cast("string")).alias("kept"),
        X.surrogate_key("code", F.lit(None)).alias("k1"),
        X.surrogate_key(F.lit(None), "code").alias("k2"),
        X.row_fingerprint(F.lit("1"), F.lit("23")).alias("f1"),
        X.row_fingerprint(F.lit("12"), F.lit("3")).alias("f2"),
        X.round_half_up(F.lit(0.125), 2).alias("r"),
    ).first()
    assert (r["m"], r["s"], r["unknown"], r["kept"]) == (1, 2, None, "3")
    assert r["k1"] != r["k2"] and r["f1"] == r["f2"] and r["r"] == 0.13


def test_neighbours_keep_rows_without_a_time(spark):
    rows = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 5)), ("a", None), (None, None)], "k string, t timestamp")
    got = neighbours(rows, "k", "t", "before", "after").collect()
    assert len(got) == 3 and all(r["before"] is None and r["after"] is None for r in got)


def test_base_code_of_any_length(spark):
    big = 7 * 10**24
    given = ["B00021", "B00021\n", f"B{big}", "B" + "3" * 5000, "B", "", None, "B\u0663"]
    rows = spark.createDataFrame([(x,) for x in given], "b string").select("b", X.base_code("b").alias("label")).collect()
    labels = {r["b"]: r["label"] for r in rows}
    assert labels["B00021"] == "s/015" and labels[f"B{big}"] == f"s/{big:x}" and labels["B" + "3" * 5000][:2] == "a/"
    assert [labels[x] for x in given if x is None or not x[1:].isascii() or not x[1:].isdigit()] == [None] * 5
