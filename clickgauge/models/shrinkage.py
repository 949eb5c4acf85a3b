"""Empirical Bayes smoothing of teaser CTR using a beta prior fitted across all teasers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, lit, posexplode, struct

from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    count_events,
)
from clickgauge.operators.frames import array_literal
from clickgauge.workspace import materialize

# Coefficients of (alpha, beta) and signs for the click, non-click and impression terms of the
# log-likelihood.
_PARAMETERS = np.array([[1, 0], [0, 1], [1, 1]])
_SIGNS = np.array([1, 1, -1])
# Bound on log(alpha) and log(beta), for data whose likelihood has no finite maximum.
_LOG_LIMIT = 16.0
_MAX_STEPS = 200
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-6

# Log-gamma (up to a constant), digamma and trigamma. Each entry holds an asymptotic series in
# t = 1 / (x + 10) and the recurrence term applied ten times to shift the argument back to x.
_GAMMA_FUNCTIONS = (
    (
        "(0.5 - 1/t) * ln(t) - 1/t + t/12 - pow(t, 3)/360 + pow(t, 5)/1260",
        "- ln(x + {})",
    ),
    (
        "-ln(t) - t/2 - pow(t, 2)/12 + pow(t, 4)/120 - pow(t, 6)/252 + pow(t, 8)/240",
        "- 1 / (x + {})",
    ),
    (
        "t + pow(t, 2)/2 + pow(t, 3)/6 - pow(t, 5)/30 + pow(t, 7)/42",
        "+ pow(x + {}, -2)",
    ),
)


class _Likelihood(NamedTuple):
    """Log-likelihood (``level``), gradient (``slope``) and Hessian (``curvature``) at ``logs``.

    ``logs`` holds log(alpha) and log(beta); derivatives are taken with respect to these.
    """

    logs: np.ndarray
    level: float
    slope: np.ndarray
    curvature: np.ndarray


def smoothed_teaser_ctr(events: DataFrame) -> DataFrame:
    """Return each teaser's posterior mean CTR under the maximum-likelihood beta prior."""
    valid_events = filter_clicks_and_impressions(events, "teaser_id")
    teaser_counts = materialize(
        count_events(valid_events, "teaser_id").filter("clicks <= impressions")
    )
    alpha, beta = fit_prior(teaser_counts)
    return teaser_counts.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "smoothed_ctr": (col("clicks") + alpha)
            / (col("impressions") + alpha + beta),
        }
    )


def fit_prior(
    counts: DataFrame, initial_params: tuple[float, float] = (2.0, 20.0)
) -> tuple[float, float]:
    """Return the alpha and beta that maximise the beta-binomial likelihood of ``counts``.

    Three exact histograms are sufficient statistics. Uses Newton's method in log space, halving any
    step that lowers the likelihood. Each evaluation runs a Spark aggregation over the histograms.
    """
    values = array("clicks", col("impressions") - col("clicks"), "impressions")
    exploded_counts = counts.select(posexplode(values).alias("kind", "value"))
    histograms = materialize(exploded_counts.groupBy("kind", "value").count())
    current = _evaluate_likelihood(histograms, np.log(initial_params))
    for _ in range(_MAX_STEPS):
        # Using the absolute eigenvalues of the Hessian guarantees an ascent direction.
        eigenvalues, eigenvectors = np.linalg.eigh(current.curvature)
        step = eigenvectors @ (
            eigenvectors.T @ current.slope / np.maximum(np.abs(eigenvalues), 1e-12)
        )
        log_params = np.clip(
            current.logs + step / max(1.0, np.abs(step).max()), -_LOG_LIMIT, _LOG_LIMIT
        )
        if np.abs(log_params - current.logs).max() < _STEP_TOLERANCE:
            break
        candidate = _evaluate_likelihood(histograms, log_params)
        while (
            np.abs(candidate.logs - current.logs).max() > 1e-4
            and candidate.level < current.level
        ):
            candidate = _evaluate_likelihood(
                histograms, (current.logs + candidate.logs) / 2
            )
        current = candidate
    alpha, beta = np.exp(log_params)
    return float(alpha), float(beta)


def _evaluate_likelihood(histograms: DataFrame, log_params: np.ndarray) -> _Likelihood:
    jacobian = _PARAMETERS * np.exp(log_params)
    pseudocount = get(array_literal(jacobian.sum(axis=1).tolist(), "double"), "kind")
    frequency = col("count")
    gamma_args = array(
        struct(pseudocount + col("value"), frequency * 1),
        struct(pseudocount, frequency * -1),
    )
    aggregates = (
        expr(f"sum(weight * ({series} {' '.join(map(term.format, range(10)))}))")
        for series, term in _GAMMA_FUNCTIONS
    )
    terms = histograms.select("kind", inline(gamma_args).alias("x", "weight"))
    sums_by_kind = (
        terms.selectExpr("*", "1 / (x + 10) AS t").groupBy("kind").agg(*aggregates)
    )
    contributions = np.zeros((len(_GAMMA_FUNCTIONS), len(_SIGNS)))
    for kind, *gamma_sums in sums_by_kind.collect():
        contributions[:, kind] = np.multiply(gamma_sums, _SIGNS[kind])
    gradient = jacobian.T @ contributions[1]
    return _Likelihood(
        log_params,
        contributions[0].sum(),
        gradient,
        jacobian.T * contributions[2] @ jacobian + np.diag(gradient),
    )
