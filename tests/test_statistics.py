"""Quantiles, caps, histograms, densities, binary metrics, sampling and splits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.operators.binary_metrics import exact_auc, roc_points, threshold_metrics
from careflow.operators.distribution import gaussian_density, shared_bin_histogram
from careflow.operators.sampling import seeded_sample, select_smallest, stratified_split
from careflow.plans import los


def stays(spark, values, types=None, ages=None):
    rows = [
        (float(v), (types or [None] * len(values))[i], None, (ages or [40.0] * len(values))[i])
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "final_los double, type_of_admission_emergency_opd string, outcome_norm string, age double")


def test_quantiles_and_cap(spark):
    valid = stays(spark, [1, 2, 4, 10])
    summary = {(r["grouping"], r["group_value"]): r for r in los.summary_by_groupings(valid).collect()}
    row = summary[("admission_type", "Unknown")]
    assert (row["median"], row["q1"], row["q3"], row["iqr"]) == (3.0, 1.75, 5.5, 3.75)
    assert summary[("age_band", "0-11")]["count"] == 0 and summary[("age_band", "0-11")]["median"] is None
    assert len([k for k in summary if k[0] == "age_band"]) == 8
    cap = los.percentile_cap(valid).first()
    assert cap["cap"] == pytest.approx(9.1) and cap["capped_stays"] == 1 and cap["valid_stays"] == 4
    empty = los.percentile_cap(valid.where("false")).first()
    assert (empty["valid_stays"], empty["cap"], empty["capped_stays"]) == (0, 0.0, 0)


def test_approx_quantiles_within_one_percent(spark):
    values = [float(i % 97) for i in range(5000)]
    valid = stays(spark, values, types=["E"] * 5000)
    row = los.approx_quantiles_by_type(valid).first()
    arr = np.array(values)
    n = len(arr)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
        est = row[name]
        assert est in set(values)
        assert (arr < est).sum() < p * n + 0.01 * n and (arr <= est).sum() > p * n - 0.01 * n


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.5, 0.0), (48.5, 1.0), (49.0, 1.0)], "x double, label double")
    out = shared_bin_histogram(df, "x", "label").where("count > 0").orderBy("bin").collect()
    assert [r["bin"] for r in out] == [1, 2, 49]
    assert [r["count"] for r in out] == [1, 1, 2]
    full = shared_bin_histogram(df, "x", "label")
    assert full.count() == 98 and full.agg(F.sum("count")).first()[0] == 4


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0, 0.0), (3.0, 0.0)], "x double, label double")
    out = shared_bin_histogram(df, "x", "label").where("count > 0").collect()
    assert [(r["bin"], r["count"]) for r in out] == [(1, 2)]


def test_density_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 3.0, 7.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 4.0)], "g string, v double")
    out = gaussian_density(df, "v", ["g"]).orderBy("g", "point_index").collect()
    a = [r for r in out if r["g"] == "a"]
    arr = np.array(values)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    for r in a[::11]:
        expected = np.exp(-0.5 * ((r["x"] - arr) / h) ** 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(expected)
    assert a[0]["x"] == 1.0 and a[-1]["x"] == 7.0 and len(a) == 100
    assert all(r["density"] is None for r in out if r["g"] == "b")


def scored(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.8), (0, 0.3)], "label int, score double")


def test_auc_and_threshold_metrics(spark):
    df = scored(spark)
    assert exact_auc(df, "label", "score").first()["auc"] == pytest.approx(11 / 12)
    m = threshold_metrics(df.withColumn("p", (F.col("score") >= 0.5).cast("int")), "label", "p").first()
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (2, 1, 2, 0)
    assert m["accuracy"] == 0.8 and m["precision"] == pytest.approx(2 / 3) and m["recall"] == 1.0


def test_roc_area_equals_auc(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400) * 0.6 + labels * 0.2, 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "label int, score double")
    pts = sorted(((r["fpr"], r["tpr"]) for r in roc_points(df, "label", "score").collect()))
    pts = [(0.0, 0.0)] + pts
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(exact_auc(df, "label", "score").first()["auc"])


def test_seeded_sample_exact_and_layout_free(spark):
    df = spark.range(0, 20000).withColumn("k", F.col("id") % 7)
    a = seeded_sample(df, 500, ["id"], seed=42)
    b = seeded_sample(df.repartition(13), 500, ["id"], seed=42)
    assert a.count() == 500 and sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert seeded_sample(df, 10**6, ["id"]).count() == 20000
    big = select_smallest(df, ["id"], 42, 12345).where("_selected")
    assert big.count() == 12345 and big.select("id").distinct().count() == 12345


def test_stratified_split_quotas(spark):
    rows = [(i, 1.0 if i % 5 == 0 else 0.0) for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, label double")
    out = stratified_split(df, "label", ["id"])
    test = out.where("split = 'test'")
    n, n1 = 1003, len([r for r in rows if r[1] == 1.0])
    seats = math.ceil(0.25 * n)
    assert test.count() == seats
    ones = test.where("label = 1.0").count()
    assert ones in (math.floor(seats * n1 / n), math.floor(seats * n1 / n) + 1)
    again = stratified_split(df.repartition(5), "label", ["id"]).where("split = 'test'")
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in test.collect())


def test_auc_many_distinct_scores_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 30000)
    scores = rng.random(30000) * 0.7 + labels * 0.15
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "label int, score double")
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    n_pos, n_neg = labels.sum(), len(labels) - labels.sum()
    expected = (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert exact_auc(df.repartition(6), "label", "score").first()["auc"] == pytest.approx(expected, abs=1e-12)
    pts = sorted(((r["fpr"], r["tpr"]) for r in roc_points(df, "label", "score").collect()))
    pts = [(0.0, 0.0)] + pts
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(expected, abs=1e-9)


def test_sampling_and_splitting_leave_the_rows_where_they_are(spark):
    """Only small tables may be joined by sending them to all tasks, whatever Spark expects their size to be."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(3000).select("id", (F.col("id") % 3 == 0).cast("double").alias("label"))
        for chosen in (seeded_sample(df, 700, ["id"]), stratified_split(df, "label", ["id"]).where("split = 'test'")):
            assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
            assert chosen.count() in (700, 750)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_smaller_sample_is_part_of_a_larger_one(spark):
    df = spark.range(5000).selectExpr("id % 4000 AS id")
    large = seeded_sample(df, 900, ["id"])
    ids = lambda sample: sorted(r["id"] for r in sample.collect())
    assert ids(seeded_sample(large, 300, ["id"])) == ids(seeded_sample(df, 300, ["id"])) and large.count() == 900
