"""No-show analysis: cohort rates, waiting-time histogram and a logistic model.

Numeric features are standardised with the population standard deviation. The
categorical column with the most levels, such as the clinic, may have any number of
them: their effects stay in a table. Levels of the other columns become 0/1 features.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.codes import age_band
from careflow.functions.dates import utc_day
from careflow.operators.binary_metrics import exact_auc, roc_points, threshold_metrics
from careflow.operators.distribution import shared_bin_histogram
from careflow.operators.logistic import LogisticFit, fit_logistic, probability
from careflow.operators.sampling import stratified_split
from careflow.session import checkpoint_dir, sent_if_small

NUMERIC_FEATURES = (
    "waitingdays",
    "age",
    "scholarship",
    "sms_received",
    "hipertension",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handcap",
)
CATEGORICAL_FEATURES = ("gender", "neighbourhood")
ID_COLS = ("patientid", "appointmentid")
WALD_Z = 1.959964
NULL_LEVEL = "null"
#: Levels that the categorical columns beside the largest may have together.
SMALL_LEVELS = 200
#: Standard errors beyond this belong to estimates that have no finite value.
LARGEST_ERROR = 100.0


def cohort_rates(clean: DataFrame) -> DataFrame:
    """No-show rate per neighbourhood (exact text) and age band; nulls as 'unknown'."""
    label = F.coalesce(F.col("no_show_flag"), F.lit(0.0))
    grouped = clean.groupBy(
        F.coalesce(F.col("neighbourhood"), F.lit("unknown")).alias("neighbourhood"),
        F.coalesce(age_band(F.col("age")), F.lit("unknown")).alias("age_band"),
    ).agg(F.count(F.lit(1)).alias("count"), F.avg(label).alias("no_show_rate"))
    return grouped.select(
        "neighbourhood",
        "age_band",
        F.col("count").cast("long"),
        "no_show_rate",
        F.bround(F.col("no_show_rate") * 100, 2).alias("no_show_rate_pct"),
    )


def waiting_days_histogram(clean: DataFrame, bins: int = 49) -> DataFrame:
    """Waiting days for attended and missed visits on shared equal-width bins.

    The visits are counted once per number of days; bounds and bins come from those counts.
    """
    rows = clean.where(F.col("waitingdays").isNotNull()).select(
        "waitingdays", F.coalesce(F.col("no_show_flag"), F.lit(0.0)).alias("label")
    )
    checkpoint_dir(clean.sparkSession)
    counts = rows.groupBy("waitingdays", "label").agg(F.count(F.lit(1)).alias("visits")).checkpoint()
    return shared_bin_histogram(counts, "waitingdays", "label", bins, weight="visits")


@dataclass
class ModelFrame:
    rows: DataFrame
    numeric: list[str]
    categorical: list[str]
    dropped: DataFrame


def model_frame(clean: DataFrame) -> ModelFrame:
    """Labelled rows with usable features.

    Drops rows with a null ``no_show_flag``, rows whose features are all null
    and rows with any null numeric feature; ``dropped`` counts each reason.
    """
    numeric = [c for c in NUMERIC_FEATURES if c in clean.columns]
    categorical = [c for c in CATEGORICAL_FEATURES if c in clean.columns]
    features = numeric + categorical
    label_null = F.col("no_show_flag").isNull()
    all_null = F.lit(True)
    for c in features:
        all_null = all_null & F.col(c).isNull()
    any_numeric_null = F.lit(False)
    for c in numeric:
        any_numeric_null = any_numeric_null | F.col(c).isNull()
    reason = (
        F.when(label_null, "null_label").when(all_null, "all_features_null").when(any_numeric_null, "null_numeric_feature")
    )
    tagged = clean.withColumn("_drop", reason)
    kept = tagged.where(F.col("_drop").isNull()).select(
        *ID_COLS,
        F.col("no_show_flag").alias("label"),
        *[F.col(c).cast("long" if c == "waitingdays" else "double").alias(c) for c in numeric],
        *[F.col(c).cast("string").alias(c) for c in categorical],
    )
    dropped = tagged.where(F.col("_drop").isNotNull()).groupBy(F.col("_drop").alias("reason")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    return ModelFrame(kept, numeric, categorical, dropped)


def split_rows(frame: ModelFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """The model rows with ``split``: train, or test with exact class-preserving seats."""
    return stratified_split(frame.rows, "label", list(ID_COLS), test_fraction, seed)


def train_test_split(frame: ModelFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """``patientid, appointmentid, label, split`` of the model rows."""
    return split_rows(frame, test_fraction, seed).select(*ID_COLS, "label", "split")


def numeric_stats(rows: DataFrame, numeric: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each numeric feature."""
    if not numeric:
        return {}
    agg = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric], *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
    return {c: (float(agg[f"m_{c}"] or 0.0), float(agg[f"s_{c}"] or 0.0)) for c in numeric}


def standardized(col: str, mean: float, std: float) -> Column:
    return (F.col(col).cast("double") - F.lit(mean)) / F.lit(std if std > 0 else 1.0)


def level_text(column: str) -> Column:
    """Feature name of a row's level: column and value, ``null`` for a missing one."""
    return F.concat(F.lit(f"{column}_"), F.coalesce(F.col(column), F.lit(NULL_LEVEL)))


def design_matrix_long(frame: ModelFrame) -> DataFrame:
    """One row per model row and feature: standardised numerics, and indicators equal to 1."""
    stats = numeric_stats(frame.rows, frame.numeric)
    entries = [
        F.struct(F.lit(c).alias("feature"), standardized(c, *stats[c]).alias("value")) for c in frame.numeric
    ] + [
        F.struct(
            level_text(c).alias("feature"), F.lit(1.0).alias("value")
        )
        for c in frame.categorical
    ]
    return frame.rows.select(*ID_COLS, F.inline(F.array(*entries)))


@dataclass
class NoShowModel:
    """A fitted model of the missed visits.

    ``cells`` counts the training rows and the missed ones by all combinations of levels. A level
    whose rows share one label, apart from those of other such levels, has no finite effect:
    ``certain`` names these levels of the small columns, with their label. ``base`` has the most
    frequent level of every column, and ``small`` the other levels that have a feature each.
    """

    numeric: list[str]
    stats: dict[str, tuple[float, float]]
    large: str | None
    base: dict[str, str]
    small: dict[str, list[str]]
    certain: dict[str, float]
    cells: DataFrame
    fit: LogisticFit

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score``, the probability of a missed visit, and ``known``, whether all its levels were trained on.

        A level that was not counts as the average of its column. A level whose training rows
        share one label gives that label.
        """
        by_level = _by_level(self.cells, "level").select("level", F.when(F.col("missed") % F.col("n") == 0, F.col("missed") / F.col("n")).alias("sure"), "n")
        effects = by_level.join(self.fit.levels.select("level", "effect"), "level", "left")
        average = effects.agg(F.sum(F.col("n") * F.col("effect")) / F.sum(F.when(F.col("effect").isNotNull(), F.col("n")))).first()[0]
        sure, known = F.col("sure"), F.col("n").isNotNull()
        for column, names in self.small.items():
            seen = {r[column]: r["n"] for r in _by_level(self.cells, column).collect()}
            rows = rows.withColumns({_feature(name): F.when(level_text(column).isin(*seen), (level_text(column) == name).cast("double")).otherwise(
                seen[name] / sum(seen.values())) for name in names})
            known = known & level_text(column).isin(*seen)
            for name, label in self.certain.items():
                sure = F.when(level_text(column) == name, label).otherwise(sure)
        placed = _with_numeric(rows, self.numeric, self.stats).withColumn("level", level_text(self.large) if self.large else F.lit(""))
        logit = F.coalesce(F.col("effect"), F.lit(average), F.lit(0.0)) + self.fit.linear()
        scored = placed.join(sent_if_small(effects, self.cells.count()), "level", "left").withColumns({"score": F.coalesce(sure, probability(logit)), "known": known})
        return scored.select(*[c for c in rows.columns if not c.startswith(_FEATURE)], "score", "known")


_FEATURE = "feature_"


def _feature(name: str) -> str:
    """A column name that needs no quoting; column names are equal if only their case differs, levels are not."""
    return _FEATURE + name.encode().hex()


def _with_numeric(rows: DataFrame, numeric: list[str], stats: dict[str, tuple[float, float]]) -> DataFrame:
    return rows.withColumns({_feature(c): standardized(c, *stats[c]) for c in numeric})


def _by_level(cells: DataFrame, column: str) -> DataFrame:
    return cells.groupBy(column).agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))


def fit_no_show(rows: DataFrame, numeric: list[str], categorical: list[str]) -> NoShowModel:
    """Fits the labels of ``rows`` by its features, at maximum likelihood."""
    checkpoint_dir(rows.sparkSession)
    stats = numeric_stats(rows, numeric)
    fitted = [c for c in numeric if stats[c][1] > 0]
    texts = rows.select("*", *[level_text(c).alias(f"level of {c}") for c in categorical])
    sizes = texts.agg(F.lit(0), *[F.approx_count_distinct(f"level of {c}") for c in categorical]).first()[1:]
    large = categorical[sizes.index(max(sizes))] if categorical else None
    others = [c for c in categorical if c != large]
    if sum(n for c, n in zip(categorical, sizes) if c != large) > SMALL_LEVELS:
        raise ValueError(f"{', '.join(others)} have over {SMALL_LEVELS} levels beside those of {large}: group rare levels first")
    leveled = texts.withColumn("level", F.col(f"level of {large}") if large else F.lit(""))
    named = leveled.select("level", "label", *fitted, *[F.col(f"level of {c}").alias(c) for c in others])
    cells = named.groupBy("level", *others).agg(F.count("label").alias("n"), F.sum("label").alias("missed")).checkpoint()
    base = {c: _by_level(cells, c).orderBy(F.desc("n"), c).first() for c in ("level", *others)}
    base = {c: r[c] if r else None for c, r in base.items()}

    # Leaving out a level's rows can leave another level with one label only, so this goes on until none is left.
    left, certain = cells, {}
    while True:
        mixed = _by_level(left, "level").where("missed > 0 AND missed < n").select("level")
        left = left.join(mixed, "level", "left_semi")
        counts = {c: {r[c]: (r["n"], r["missed"]) for r in _by_level(left, c).collect()} for c in others}
        new = {(c, name): float(missed > 0) for c in others for name, (n, missed) in counts[c].items() if name != base[c] and missed in (0, n)}
        if not new:
            break
        certain |= {name: label for (_, name), label in new.items()}
        for c, name in new:
            left = left.where(F.col(c) != name)
    small = {c: sorted(name for name in counts[c] if name != base[c]) for c in others}
    used = named.join(sent_if_small(left.select("level", *others), cells.count()), ["level", *others], "left_semi")
    indicators = {_feature(name): (F.col(c) == name).cast("double") for c in others for name in small[c]}
    features = [_feature(c) for c in fitted] + list(indicators)
    design = _with_numeric(used, fitted, stats).withColumns(indicators)
    return NoShowModel(fitted, stats, large, base, small, certain, cells, fit_logistic(design, features))


def coefficient_table(frame: ModelFrame) -> DataFrame:
    """Unpenalised logistic fit on all rows: coefficients, odds ratios and 95% Wald intervals.

    One baseline level per categorical column is left out (its most frequent level, ties
    to the first by code point). Nulls stand for what has no finite estimate: a level whose
    rows all share one label, whose rows are then left out of the fit; a numeric feature that
    is constant or a combination of others; and all levels, if the baseline's rows share one label.
    """
    model = fit_no_show(frame.rows, frame.numeric, frame.categorical)
    fit = model.fit
    found = {f: (float(b), math.sqrt(v)) for f, b, v in zip(fit.features, fit.coefficients, fit.covariance.diagonal()) if v <= LARGEST_ERROR**2}
    small = [r[c] for c in model.small for r in _by_level(model.cells, c).collect() if r[c] != model.base[c]]
    rows = [(name, *found.get(_feature(name), (None, None))) for name in [*frame.numeric, *small]]
    table = frame.rows.sparkSession.createDataFrame(rows, "feature string, coef_logit double, std_error double")
    if model.large:
        base = fit.levels.where(F.col("level") == model.base["level"]).first()
        estimates = fit.levels.where(F.lit(base is not None)).select(
            "level", (F.col("effect") - (base["effect"] if base else 0.0)).alias("coef_logit"),
            F.sqrt(fit.contrast_variance(F.col("lean"), F.col("weight"), base["lean"] if base else [], base["weight"] if base else 1.0)).alias("std_error"),
        )
        levels = model.cells.select("level").distinct().where(F.col("level") != model.base["level"])
        table = table.unionByName(levels.join(estimates, "level", "left").withColumnRenamed("level", "feature"))
    half = WALD_Z * F.col("std_error")
    return table.select(
        "feature", "coef_logit", F.exp("coef_logit").alias("odds_ratio"), "std_error",
        (F.col("coef_logit") - half).alias("ci_low"), (F.col("coef_logit") + half).alias("ci_high"),
    )


def score_rows(frame: ModelFrame, split: DataFrame) -> DataFrame:
    """Fit on the train split and score every model row that has its ids.

    ``split`` has ``split`` by id, or beside all columns of the model rows, which saves a join of large tables.
    """
    checkpoint_dir(frame.rows.sparkSession)
    if set(frame.rows.columns) <= set(split.columns):
        rows = split.dropna(subset=list(ID_COLS))
    else:
        rows = frame.rows.join(split.select(*ID_COLS, "split"), on=list(ID_COLS), how="inner")
    model = fit_no_show(rows.where(F.col("split") == "train"), frame.numeric, frame.categorical)
    scored = model.score(rows).select(*ID_COLS, "split", F.col("label").cast("double").alias("label"), "score")
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("int"))


def forecast_by_clinic(clean: DataFrame, days: int = 14) -> DataFrame:
    """Expected missed visits per clinic on each of the last ``days`` days, by a model of the visits before them.

    Returns ``visit_day, neighbourhood, appointments, scored, expected_no_shows``. A visit is scored if no
    numeric feature is missing and the model knows its gender and clinic; the statuses of the
    forecast days are not used. Without any visit day the result is empty.
    """
    dated = clean.withColumn("visit_day", utc_day(F.col("appointmentday")))
    last = dated.agg(F.max("visit_day")).first()[0] or dt.date.min + dt.timedelta(days)
    begin = last - dt.timedelta(days - 1)
    frame = model_frame(dated.where(F.col("visit_day") < begin))
    ahead = dated.where(F.col("visit_day") >= begin).select("visit_day", *frame.numeric, *frame.categorical)
    model = fit_no_show(frame.rows, frame.numeric, frame.categorical)
    complete = F.lit(True)
    for c in frame.numeric:
        complete = complete & F.col(c).isNotNull()
    usable = model.score(ahead).withColumn("usable", complete & F.col("known"))
    return usable.groupBy("visit_day", "neighbourhood").agg(
        F.count("*").alias("appointments"), F.count_if("usable").alias("scored"),
        F.coalesce(F.sum(F.when(F.col("usable"), F.col("score"))), F.lit(0.0)).alias("expected_no_shows"),
    )


def evaluation(scored: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and exact AUC on the test split and on all rows."""
    parts = []
    for scope, rows in (("test", scored.where(F.col("split") == "test")), ("all", scored)):
        metrics = threshold_metrics(rows, "label", "predicted")
        auc = exact_auc(rows, "label", "score").first()["auc"]
        parts.append(metrics.select(F.lit(scope).alias("scope"), "*", F.lit(auc).cast("double").alias("auc")))
    return parts[0].unionByName(parts[1])


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points of the test split, one per distinct score."""
    return roc_points(scored.where(F.col("split") == "test"), "label", "score")
