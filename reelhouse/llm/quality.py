"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents without negative examples.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). The required class prior, the fraction of high-quality text in the corpus, is estimated as in Garg et al.,
"Mixture Proportion Estimation and PU Learning" (2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import as_matrix, from_matrix
from reelhouse.llm.frames import bounded_sample, materialise_frame
from reelhouse.llm.text_signals import SIGNALS, text_signals
from reelhouse.operators.skew import lookup_join

# Quantiles used as knots for each signal's piecewise-linear effect on the score. Low-quality text lies in the tails.
KNOT_QUANTILES = (0.001, 0.01, 0.03, 0.1, 0.5, 0.9, 0.97, 0.99, 0.999)
# A ramp is selected only if its mean activation on unlabelled text exceeds MIN_CONTRAST times that on trusted text by
# MIN_STANDARD_ERRORS standard errors. With few trusted documents, the other ramps would only fit sampling noise.
MIN_CONTRAST = 4
MIN_STANDARD_ERRORS = 1.5
DESCENT_STEPS = 400
STEP_SIZE = 0.2
# Prior standard deviation of the weights. The resulting L2 penalty shrinks as the number of trusted documents grows.
WEIGHT_SPREAD = 4.0
SCORE_BINS = 1000


@dataclass(frozen=True)
class Ramp:
    """A basis function of one signal: linear from 0 at `foot` to `height` at `top`, and constant outside that range."""

    signal: int
    foot: float
    top: float
    height: float

    def climbed(self, signals: np.ndarray) -> np.ndarray:
        """Return the ramp's activation for each text, from 0 to 1."""
        return np.clip(
            (signals[:, self.signal] - self.foot) / (self.top - self.foot), 0, 1
        )


@dataclass(frozen=True)
class QualityModel:
    """A piecewise-linear model whose log-odds decrease as a text's signals deviate from those typical of trusted text.

    `weights` holds the intercept followed by one weight per ramp. `prior` is the estimated fraction of high-quality
    documents in the training corpus.
    """

    ramps: tuple[Ramp, ...]
    weights: tuple[float, ...]
    prior: float = math.nan

    def basis(self, signals: np.ndarray) -> np.ndarray:
        features = [ramp.height * ramp.climbed(signals) for ramp in self.ramps]
        return np.column_stack([np.ones(len(signals), np.float32), *features])

    def chances(self, signals: np.ndarray) -> np.ndarray:
        return _sigmoid((self.basis(signals) * self.weights).sum(axis=1)) * signals.any(
            axis=1
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, based on the full text. Null or blank text scores 0."""

        @F.arrow_udf("double")
        def quality_score_udf(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(text_signals(texts)))

        return quality_score_udf(text)


def fit_quality_model(
    documents: DataFrame, trusted_ids: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit a quality classifier on `documents`, using those whose `doc_id` is in `trusted_ids` as positive examples.

    The trusted documents should be a random sample of the high-quality ones. The weights are fitted on at most
    `sample_rows` trusted and `sample_rows` unlabelled documents; the prior is estimated from all documents. Scores
    depend only on `text`.

    Duplicate rows count once per occurrence, and rows with a null id are unlabelled. If no document is trusted, the
    model cannot be trained and every non-blank text scores 0.5.
    """

    @F.arrow_udf("array<float>")
    def signals_udf(texts: pa.Array) -> pa.Array:
        return from_matrix(text_signals(texts))

    trusted_ids = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    doc_signals = documents.select("doc_id", signals_udf("text").alias("signals"))
    doc_signals = lookup_join(
        materialise_frame(doc_signals, "signals"),
        trusted_ids,
        "doc_id",
        "left",
        spread_by="signals",
    )
    doc_signals = materialise_frame(doc_signals, "labelled-signals")
    trusted, unlabelled = (
        as_matrix(
            bounded_sample(df, sample_rows, "doc_id", "signals")["signals"],
            len(SIGNALS),
        )
        for df in (doc_signals.filter("trusted"), doc_signals)
    )
    if len(trusted) == 0:
        return QualityModel((), (0.0,))

    ramps = _build_ramps(trusted, unlabelled)
    initial_model = QualityModel(ramps, (0.0,) * (1 + len(ramps)))
    ranking_model = _minimise_risk(
        initial_model, trusted, unlabelled, _logistic_loss_gradients
    )
    prior = _estimate_prior(doc_signals, ranking_model)
    # The non-negative risk is not convex, so warm-start from the model that already ranks well.
    return _minimise_risk(
        replace(ranking_model, prior=prior),
        trusted,
        unlabelled,
        partial(non_negative_slopes, prior=prior),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores at least `min_score`, with their columns unchanged."""
    return documents.filter(model.score("text") >= min_score)


def non_negative_slopes(
    good: np.ndarray, mixed: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative risk's gradients with respect to the trusted (`good`) and unlabelled (`mixed`) log-odds.

    The negative-class risk is the loss from classifying all unlabelled text as negative, minus the contribution of the
    positives within it. An estimate below zero indicates overfitting, so the term is clamped at zero. The sigmoid loss
    is bounded, which limits the impact of a slightly inaccurate prior.
    """
    trusted_grad, unlabelled_grad = (
        _sigmoid(log_odds) * _sigmoid(-log_odds) / len(log_odds)
        for log_odds in (good, mixed)
    )
    if _sigmoid(mixed).mean() < prior * _sigmoid(good).mean():
        return -prior * trusted_grad, np.zeros_like(mixed)
    return -2 * prior * trusted_grad, unlabelled_grad


def _logistic_loss_gradients(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the trusted-versus-unlabelled logistic loss, which ranks well without a prior."""
    return (_sigmoid(good) - 1) / len(good), _sigmoid(mixed) / len(mixed)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_ramps(trusted: np.ndarray, unlabelled: np.ndarray) -> tuple[Ramp, ...]:
    """Build ramps that rise away from the trusted median, keeping those significantly more active on unlabelled text.

    Height scales with the square root of width, so the score declines across a wide interval rather than at its edge.
    """

    def is_discriminative(ramp: Ramp) -> bool:
        trusted_mean = ramp.climbed(trusted).mean()
        unlabelled_mean = ramp.climbed(unlabelled).mean()
        return (
            unlabelled_mean - MIN_CONTRAST * trusted_mean
            > MIN_STANDARD_ERRORS * math.sqrt(unlabelled_mean / len(trusted))
        )

    ramps = []
    for signal, (median, std) in enumerate(
        zip(np.median(trusted, axis=0), unlabelled.std(axis=0))
    ):
        knots = [
            np.quantile(sample[:, signal], KNOT_QUANTILES)
            for sample in (trusted, unlabelled)
        ]
        for low, high in pairwise(np.unique(np.round(knots, 3)).tolist()):
            start, end = (low, high) if (low + high) / 2 > median else (high, low)
            ramps.append(
                Ramp(signal, start, end, math.sqrt((high - low) / max(std, high - low)))
            )
    return tuple(filter(is_discriminative, ramps))


def _minimise_risk(
    model: QualityModel, trusted: np.ndarray, unlabelled: np.ndarray, grad_fn: Callable
) -> QualityModel:
    """Minimise a risk with the Adam optimiser, constraining ramp weights to be non-positive."""
    trusted = model.basis(trusted)
    unlabelled = model.basis(unlabelled)
    weights = np.float32(model.weights)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, DESCENT_STEPS + 1):
        trusted_grad, unlabelled_grad = grad_fn(trusted @ weights, unlabelled @ weights)
        gradient = (
            trusted_grad @ trusted
            + unlabelled_grad @ unlabelled
            + weights / (WEIGHT_SPREAD**2 * len(trusted))
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= STEP_SIZE * (1 - step / DESCENT_STEPS) * direction
        np.minimum(weights[1:], 0, out=weights[1:])
    return replace(model, weights=tuple(weights.tolist()))


def _estimate_prior(doc_signals: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the class prior as the fraction of all documents above a score threshold over that of trusted ones.

    This ratio equals the prior once the threshold is high enough to exclude all low-quality text. The threshold is
    chosen to minimise the ratio's upper confidence bound.
    """

    @F.arrow_udf("int")
    def score_bin_udf(signals: pa.Array) -> pa.Array:
        return pa.array(
            (
                ranking_model.chances(as_matrix(signals, len(SIGNALS))) * SCORE_BINS
            ).astype(np.int32)
        )

    bins = (
        doc_signals.groupBy(score_bin_udf("signals").alias("bin"))
        .agg(F.count("*"), F.count("trusted"))
        .collect()
    )
    counts = np.cumsum([counts for _, *counts in sorted(bins, reverse=True)], axis=0)
    overall_fraction, trusted_fraction = (counts[counts[:, 1] > 0] / counts[-1]).T
    margin = np.sqrt(math.log(4 / 0.1) / (2 * counts[-1])).sum()
    best = np.argmin((overall_fraction + margin) / trusted_fraction)
    return float(overall_fraction[best] / trusted_fraction[best])
