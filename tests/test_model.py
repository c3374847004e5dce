"""Logistic model: closed-form and dense fits, separated levels, dropped rows, design matrix and scoring."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.plans import no_show


def frame_from(spark, rows, numeric, categorical):
    schema = "patientid string, appointmentid long, label double, " + ", ".join(
        [f"{c} double" for c in numeric] + [f"{c} string" for c in categorical]
    )
    return no_show.ModelFrame(spark.createDataFrame(rows, schema), numeric, categorical, None)


def test_two_by_two_closed_form(spark):
    rows = []
    i = 0
    for x, yes, no in ((0.0, 10, 30), (1.0, 20, 20)):
        for label, count in ((1.0, yes), (0.0, no)):
            for _ in range(count):
                i += 1
                rows.append((str(i), i, label, x))
    table = no_show.coefficient_table(frame_from(spark, rows, ["x"], [])).first()
    assert table["coef_logit"] == pytest.approx(0.549306, abs=1e-5)
    assert table["odds_ratio"] == pytest.approx(1.732051, abs=1e-5)
    assert table["std_error"] == pytest.approx(0.241523, abs=1e-5)
    assert table["ci_low"] == pytest.approx(0.075930, abs=1e-5)
    assert table["ci_high"] == pytest.approx(1.022682, abs=1e-5)


def test_categorical_baseline_and_separated_level(spark):
    rows = []
    i = 0
    # Level A (most frequent) is the baseline; B has both labels; C only ever misses.
    for level, yes, no in (("A", 20, 40), ("B", 15, 15), ("C", 5, 0)):
        for label, count in ((1.0, yes), (0.0, no)):
            for _ in range(count):
                i += 1
                rows.append((str(i), i, label, float(i % 3), level))
    out = {r["feature"]: r for r in no_show.coefficient_table(frame_from(spark, rows, ["x"], ["g"])).collect()}
    assert "g_A" not in out
    assert out["g_C"]["coef_logit"] is None and out["g_C"]["std_error"] is None
    # With C's rows left out, B against A is the 2x2 log odds ratio (x is balanced noise).
    assert out["g_B"]["coef_logit"] == pytest.approx(math.log((15 / 15) / (20 / 40)), abs=0.05)


def test_design_matrix_long_form(spark):
    rows = [("1", 1, 1.0, 2.0, "F", None), ("2", 2, 0.0, 4.0, "M", "X"), ("3", 3, 0.0, 6.0, "F", "X")]
    frame = frame_from(spark, rows, ["age"], ["gender", "neighbourhood"])
    out = {(r["patientid"], r["feature"]): r["value"] for r in no_show.design_matrix_long(frame).collect()}
    sd = math.sqrt(((2 - 4) ** 2 + 0 + (6 - 4) ** 2) / 3)
    assert out[("1", "age")] == pytest.approx(-2 / sd)
    assert out[("1", "neighbourhood_null")] == 1.0 and ("1", "gender_M") not in out
    assert len(out) == 9


def test_scoring_and_evaluation(spark):
    rows = [(str(i), i, float(i % 3 == 0), float(i % 10), "F" if i % 2 else "M") for i in range(400)]
    frame = frame_from(spark, rows, ["x"], ["gender"])
    split = no_show.train_test_split(frame)
    scored = no_show.score_rows(frame, split)
    assert scored.count() == 400
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    metrics = {r["scope"]: r for r in no_show.evaluation(scored).collect()}
    assert metrics["all"]["rows"] == 400 and metrics["test"]["rows"] == 100
    assert metrics["all"]["tp"] + metrics["all"]["fp"] + metrics["all"]["tn"] + metrics["all"]["fn"] == 400
    roc = no_show.roc_curve(scored).orderBy("threshold").first()
    assert roc["fpr"] == 1.0 and roc["tpr"] == 1.0


def _dense_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors by Newton steps over all columns at once."""
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (p * (1 - p))[:, None])
        beta += np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.linalg.inv(information).diagonal())


def _visits(count: int, clinics: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        clinic = min(int(rng.paretovariate(0.8)), clinics)
        x, gender = rng.gauss(3, 2), rng.choice(["F", "F", "M", "m", None])
        odds = -0.8 + 0.3 * x - 0.2 * (clinic % 5) + 0.5 * (gender == "M")
        rows.append((str(i), i, float(rng.random() < 1 / (1 + math.exp(-odds))), x, gender, f"St. {clinic}"))
    return rows


def test_estimates_and_scores_equal_those_of_a_dense_solver(spark):
    rows = _visits(3000, 12)
    frame = frame_from(spark, rows, ["age"], ["gender", "neighbourhood"])
    got = {r["feature"]: r for r in no_show.coefficient_table(frame).collect()}
    x = np.array([r[3] for r in rows])
    levels = {f"gender_{g or 'null'}": [r[4] == g for r in rows] for g in ("M", "m", None)}
    levels |= {f"neighbourhood_St. {c}": [r[5] == f"St. {c}" for r in rows] for c in range(2, 13)}
    design = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std(), *[np.array(v, float) for v in levels.values()]])
    beta, errors = _dense_fit(design, np.array([r[2] for r in rows]))
    assert set(got) == {"age", *levels}
    for name, b, e in zip(["age", *levels], beta[1:], errors[1:]):
        assert (got[name]["coef_logit"], got[name]["std_error"]) == (pytest.approx(b, abs=1e-6), pytest.approx(e, abs=1e-6))
        assert got[name]["ci_high"] == pytest.approx(b + 1.959964 * e, abs=1e-5)

    model = no_show.fit_no_show(frame.rows, frame.numeric, frame.categorical)
    scores = {r["appointmentid"]: r["score"] for r in model.score(frame.rows).collect()}
    assert [scores[i] for i in range(len(rows))] == pytest.approx(list(1 / (1 + np.exp(-design @ beta))), abs=1e-6)


def test_ten_thousand_levels(spark):
    """Most clinics have few visits of one label; one holds a large share of all rows."""
    rows = _visits(60_000, 10**9)
    rows += [(str(i), i, float(i % 2), 1.0, "F", f"new {i // 4}") for i in range(100_000, 140_000)]
    table = no_show.coefficient_table(frame_from(spark, rows, ["age"], ["gender", "neighbourhood"])).collect()
    assert len(table) > 10_000 and sum(r["std_error"] is not None for r in table) > 10_000
    assert all(abs(r["coef_logit"]) < 20 for r in table if r["coef_logit"] is not None)


def test_levels_that_end_up_with_one_label_have_no_estimate(spark):
    """Without the rows of clinic C, gender X has missed visits only; without those, so has clinic D."""
    groups = [("F", "A", 30, 20), ("M", "A", 10, 25), ("F", "B", 9, 9), ("X", "C", 0, 4), ("X", "D", 3, 0), ("F", "D", 0, 2), ("X", "A", 1, 0), ("F", "E", 0, 3)]
    rows = [(g, c, float(k < yes), float(k % 3)) for g, c, yes, no in groups for k in range(yes + no)]
    frame = frame_from(spark, [(str(i), i, y, x, g, c) for i, (g, c, y, x) in enumerate(rows)], ["age"], ["gender", "neighbourhood"])
    found = {r["feature"]: r["coef_logit"] for r in no_show.coefficient_table(frame).collect()}
    assert {f for f, b in found.items() if b is None} == {"gender_X", "neighbourhood_C", "neighbourhood_D", "neighbourhood_E"}
    assert all(abs(b) < 5 for b in found.values() if b is not None)
    new = spark.createDataFrame([("1", 1, None, 1.0, "F", "E"), ("2", 2, None, 1.0, "F", "?"), ("3", 3, None, 1.0, "X", "A")], frame.rows.schema)
    model = no_show.fit_no_show(frame.rows, frame.numeric, frame.categorical)
    scored = {r["appointmentid"]: (r["score"], r["known"]) for r in model.score(new).collect()}
    assert scored[1] == (0.0, True) and scored[3] == (1.0, True) and 0 < scored[2][0] < 1 and not scored[2][1]


def test_rows_that_the_model_cannot_use_are_counted_by_reason(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("1", 1, day, 2, 30.0, "F", "A", 1.0), ("2", 2, day, 2, 30.0, None, None, 0.0), ("3", 3, day, 2, 30.0, "F", "A", None),
            ("4", 4, day, None, None, None, None, 1.0), ("5", 5, day, None, 30.0, "F", "A", 1.0), ("6", 6, day, 2, None, None, "A", 0.0)]
    schema = "patientid string, appointmentid long, appointmentday timestamp, waitingdays long, age double, gender string, neighbourhood string, no_show_flag double"
    frame = no_show.model_frame(spark.createDataFrame(rows, schema))
    assert [r["appointmentid"] for r in frame.rows.orderBy("appointmentid").collect()] == [1, 2]
    assert dict(map(tuple, frame.dropped.collect())) == {"null_label": 1, "all_features_null": 1, "null_numeric_feature": 2}


def test_fitting_and_scoring_leave_the_visits_where_they_are(spark):
    """Only small tables may be joined by sending them to all tasks; equal visits are fitted as one."""
    rows = [(str(i), i, float(i % 3 == 0), float(i % 4), "F" if i % 2 else "M", f"clinic {i % 5}") for i in range(600)]
    frame = frame_from(spark, rows, ["age"], ["gender", "neighbourhood"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = no_show.score_rows(frame, no_show.split_rows(frame))
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin LeftOuter" not in plan.split("BroadcastExchange")[0]
        by_id = {r["appointmentid"]: r["score"] for r in no_show.score_rows(frame, no_show.train_test_split(frame)).collect()}
        assert {r["appointmentid"]: r["score"] for r in scored.collect()} == pytest.approx(by_id, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
