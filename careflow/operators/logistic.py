"""Logistic regression at maximum likelihood, with one categorical column of any number of levels.

Each row belongs to one level and has a few numeric features. The levels' effects stand in
a table and are solved apart from the features' coefficients: a Newton step needs sums per
level only, from which the level effects are eliminated (a Schur complement), so that a
small system of equations is left for the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.session import checkpoint_dir, materialized, sent_if_small

log = logging.getLogger("careflow")

#: A feature of which less than this share is its own is taken for a combination of the others.
_OWN_SHARE = 1e-9


@dataclass
class LogisticFit:
    """A fitted model.

    ``coefficients`` and ``covariance`` are those of ``features``, nan where a feature has no
    estimate of its own. ``levels`` has ``level``, ``effect``, the information ``weight`` on it
    and ``lean``, the weighted means of the features; the effects include the intercept.
    """

    features: list[str]
    coefficients: np.ndarray
    covariance: np.ndarray
    levels: DataFrame

    def contrast_variance(self, lean: Column, weight: Column, other_lean: list[float], other_weight: float) -> Column:
        """Variance of the difference between a level's effect and that of another level."""
        known = F.array(*[F.lit(list(map(float, row))) for row in np.nan_to_num(self.covariance)])
        apart = F.zip_with(lean, F.lit(list(other_lean)), lambda a, b: a - b)
        added = lambda terms: F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)
        spread = F.transform(apart, lambda a, i: a * added(F.zip_with(apart, F.get(known, i), lambda b, v: b * v)))
        return 1 / weight + F.lit(1 / other_weight) + added(spread)

    def linear(self) -> Column:
        """What the features of a row add to its level's effect."""
        return _total([F.col(f) * float(b) for f, b in zip(self.features, np.nan_to_num(self.coefficients)) if b])


def _total(terms: list[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _own_features(information: np.ndarray) -> list[int]:
    """Features that are no combination of those before them."""
    own: list[int] = []
    for i in range(len(information)):
        among = information[np.ix_(own, own)]
        rest = information[i, i] - information[i, own] @ np.linalg.solve(among, information[own, i]) if own else information[i, i]
        if rest > _OWN_SHARE * max(information[i, i], 1e-300):
            own.append(i)
    return own


def _level_sums(features: int, beta: np.ndarray):
    """Per level of a batch: how well the model fits, and the sums that a Newton step needs, as rows for Spark to add up.

    These are, with r what a row's label has beyond its probability p and w = p(1 - p): the likelihood,
    r, w, and for all features x and pairs of them, wx, rx and wxx. Equal rows come as one, with their number.
    """
    first, second = np.triu_indices(features)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = batch["level"].dictionary_encode()
            code = level.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            begin = np.flatnonzero(np.diff(code[order], prepend=-1))
            label, rows, effect, *x = (batch[i].to_numpy(zero_copy_only=False)[order] for i in range(1, features + 4))
            x = np.stack(x, axis=1) if x else np.empty((len(order), 0))
            logit = effect + x @ beta
            p = 1 / (1 + np.exp(-logit))
            r, w = rows * (label - p), rows * p * (1 - p)
            fit = rows * (label * logit - np.logaddexp(0, logit))
            terms = np.column_stack([fit, r, w, w[:, None] * x, r[:, None] * x, w[:, None] * x[:, first] * x[:, second]])
            sums = np.add.reduceat(terms, begin) if len(begin) else terms
            effects = effect[begin]
            columns = [level.dictionary.take(pa.array(code[order][begin])), pa.array(effects), *map(pa.array, np.ascontiguousarray(sums.T))]
            yield pa.RecordBatch.from_arrays(columns, ["level", "effect", *_sum_names(features)])

    return summed


def _sum_names(features: int) -> list[str]:
    pairs = zip(*np.triu_indices(features))
    return ["fit", "r", "w", *(f"w{i}" for i in range(features)), *(f"r{i}" for i in range(features)), *(f"w{i}_{k}" for i, k in pairs)]


def fit_logistic(rows: DataFrame, features: list[str], max_iter: int = 50, tol: float = 1e-14) -> LogisticFit:
    """Fits ``label`` (0 or 1) by ``level`` and ``features`` without a penalty.

    Every level must have rows of both labels, or its effect has no finite value. Steps end when the
    next one would move no estimate by more than the root of ``tol`` of its standard error, and are
    halved while they make the likelihood worse. Warns if ``max_iter`` steps don't suffice,
    which happens if the features tell the labels apart without error.
    """
    checkpoint_dir(rows.sparkSession)
    n, names = len(features), _sum_names(len(features))
    rows = rows.select("level", F.col("label").cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in features])
    # Ages, days and yes-or-no features leave far fewer different rows than visits, and every step reads them all.
    rows = materialized(rows.groupBy("level", "label", *features).agg(F.count("*").cast("double").alias("equal rows")))
    ones = F.sum(F.col("label") * F.col("equal rows"))
    odds = (ones + 0.5) / (F.sum("equal rows") - ones + 0.5)
    begin = rows.groupBy("level").agg(F.log(odds).alias("effect")).checkpoint()
    levels = begin.count()
    schema = ", ".join(["level string", *(f"{c} double" for c in ["effect", *names])])

    def sums(effects: DataFrame, beta: np.ndarray) -> tuple[DataFrame, np.ndarray]:
        """Sums per level; and over all levels the likelihood, the squared steps of the effects
        alone, and gradient and information of the features, less what the effects explain."""
        placed = rows.join(sent_if_small(effects, levels), "level").select("level", "label", "equal rows", "effect", *features)
        parts = placed.mapInArrow(_level_sums(n, beta), schema)
        by_level = parts.groupBy("level", "effect").sum(*names).toDF("level", "effect", *names).checkpoint()
        total = by_level.selectExpr(
            "sum(fit)", "sum(r * r / w)", *(f"sum(r{i} - w{i} * r / w)" for i in range(n)),
            *(f"sum(w{i}_{k} - w{i} * w{k} / w)" for i, k in zip(*np.triu_indices(n))),
        ).first()
        return by_level, np.array([x or 0.0 for x in total], float)

    beta, step = np.zeros(n), 1.0
    by_level, total = sums(begin, beta)
    for _ in range(max_iter):
        information = np.zeros((n, n))
        information[np.triu_indices(n)] = total[2 + n :]
        information += np.triu(information, 1).T
        own = _own_features(information)
        gradient, change = total[2 : 2 + n], np.zeros(n)
        change[own] = np.linalg.solve(information[np.ix_(own, own)], gradient[own])
        if total[1] + gradient @ change < tol:
            break
        explained = " + ".join(["0D", *(f"w{i} * {float(c)!r}D" for i, c in enumerate(change))])
        following = sums(by_level.selectExpr("level", f"effect + {step} * (r - ({explained})) / w AS effect"), beta + step * change)
        if following[1][0] < total[0] - 1e-9 * abs(total[0]):
            step /= 2
            continue
        beta, step = beta + step * change, 1.0
        by_level, total = following
    else:
        log.warning("the logistic fit stopped after %d steps without converging", max_iter)
    covariance = np.full((n, n), np.nan)
    covariance[np.ix_(own, own)] = np.linalg.inv(information[np.ix_(own, own)])
    coefficients = np.where(np.isin(np.arange(n), own), beta, np.nan)
    lean = f"CAST(array({', '.join(f'w{i} / w' for i in range(n))}) AS array<double>) AS lean"
    return LogisticFit(features, coefficients, covariance, by_level.selectExpr("level", "effect", "w AS weight", lean))
