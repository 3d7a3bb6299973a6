"""Resample a corpus to match target domain weights, given soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r * t * p[d]`` tokens to domain ``d``. The rates minimise the squared error between the domain
totals and their targets, subject to ``r >= 0``, by projected gradient descent with momentum (Beck
and Teboulle, 2009). Each residual is weighted by the inverse of the domain's original size and each
rate by its token count, which makes a step size of 1 safe for any corpus.

Each step is one Spark aggregation that returns a total per domain. A document's rate is recomputed
from its posteriors and the step history, so no per-document state is stored or shuffled. Everything
runs in Spark SQL.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.columns import stored, total, uniform, expand_struct
from thermotide.llm.domains import DomainModel, with_posteriors

_log = logging.getLogger(__name__)


class DescentStep(NamedTuple):
    """A step's momentum coefficient and each domain's relative residual at the lookahead point."""

    momentum: float
    excess: tuple[float, ...]

    def as_sql(self) -> str:
        excess_sql = ", ".join(f"{value}D" for value in self.excess)
        return (
            f"named_struct('momentum', {self.momentum}D, 'excess', array({excess_sql}))"
        )


@dataclass(frozen=True)
class Mixture:
    """The descent steps that define each document's rate, and the resulting tokens per domain."""

    start: float
    steps: tuple[DescentStep, ...] = ()
    target_tokens: tuple[float, ...] = ()
    expected_tokens: tuple[float, ...] = ()

    def rate(self, posteriors: Column) -> Column:
        """Replay all steps from the initial sampling rate, projecting onto ``r >= 0`` after each."""

        def apply_step(state: Column, step: Column) -> Column:
            gradient = total(
                F.zip_with(
                    posteriors, step.excess, lambda prob, residual: prob * residual
                )
            )
            new_rate = (
                state.rate + step.momentum * (state.rate - state.before) - gradient
            )
            return F.struct(
                F.greatest(new_rate, F.lit(0.0)).alias("rate"),
                state.rate.alias("before"),
            )

        start = F.lit(float(self.start))
        if not self.steps:
            return start
        steps = F.expr(f"array({', '.join(step.as_sql() for step in self.steps)})")
        return F.aggregate(
            steps, F.struct(start.alias("rate"), start.alias("before")), apply_step
        ).rate


def fit_mixture(
    memberships: DataFrame,
    weights: Sequence[float],
    epochs: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates from ``n_tokens`` and ``posteriors``, scanning the input once per step.

    The token budget is ``epochs`` times the corpus size, split across domains by ``weights``.
    Descent stops when the domain totals reach their targets or stop changing, within ``tolerance``
    relative to the budget. Infeasible targets are approached as closely as possible, with a warning.

    Even a rare domain keeps its full target. Only an absent domain has its weight redistributed,
    which prevents unbounded oversampling of a few documents with low posteriors for it. A domain is
    absent if, in every row with tokens, it is not the most likely domain and its posterior does not
    exceed its target proportion. If all weighted domains are absent, all rates are ``epochs``.
    """
    if epochs <= 0 or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "epochs must be positive, and weights finite and not negative."
        )
    weights = _zero_absent_domains(memberships, weights)
    if not any(weights):
        return Mixture(epochs)

    domain_sizes = _expected_domain_tokens(memberships, F.lit(1.0), len(weights))
    budget = epochs * sum(domain_sizes)
    targets = tuple(budget * weight / sum(weights) for weight in weights)
    steps, steps_since_restart = (), 0
    previous = current = tuple(epochs * size for size in domain_sizes)

    def compute_residuals(totals: Sequence[float]) -> tuple[float, ...]:
        by_domain = zip(totals, targets, domain_sizes)
        return tuple(
            round((actual - target) / size, 9) if size else 0.0
            for actual, target, size in by_domain
        )

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            size * residual**2
            for size, residual in zip(domain_sizes, compute_residuals(totals))
        )

    while math.dist(current, targets) > tolerance * budget:
        has_stalled = (
            steps and math.dist(current, previous) <= tolerance * budget / max_steps
        )
        if has_stalled or len(steps) == max_steps:
            _log.warning("The mix holds %s tokens by domain, not %s.", current, targets)
            break
        # The totals are linear in the rates, so the lookahead totals need no extra scan.
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        lookahead = [
            new + momentum * (new - old) for new, old in zip(current, previous)
        ]
        steps += (DescentStep(momentum, compute_residuals(lookahead)),)
        rate = Mixture(epochs, steps).rate(F.col("posteriors"))
        previous, current = current, _expected_domain_tokens(
            memberships, rate, len(weights)
        )
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(current) < compute_loss(previous)
            else 0
        )
    return Mixture(epochs, steps, targets, current)


def with_sampling_rates(
    memberships: DataFrame, mixture: Mixture, draw_by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``rate`` and ``copies``, the rate after unbiased stochastic rounding.

    Rounding is deterministic given ``seed`` and the ``draw_by`` columns, so task retries are safe.
    """
    rates_df = expand_struct(
        memberships, F.struct(mixture.rate(F.col("posteriors")).alias("rate"))
    )
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + uniform(F.lit(seed), *draw_by))
    )


def mix_documents(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the target domain weights, preserving their columns.

    Model domains missing from ``weights`` get weight 0. Null and blank texts have no tokens and are
    sampled at the rate implied by the prior. Rows with the same key and text, including nulls, are
    counted separately and get the same number of copies. Empty input produces empty output.
    """
    packed_df = documents.select(F.struct("*"), key_col, text_col).toDF(
        "row", "key", "text"
    )
    memberships = with_posteriors(packed_df, model).withColumn(
        "draw", F.xxhash64("key", "text")
    )
    memberships = stored(memberships.drop("key", "text"))
    domain_weights = [weights.get(domain, 0.0) for domain in model.domains]
    rates_df = with_sampling_rates(
        memberships, fit_mixture(memberships, domain_weights, epochs), ["draw"], seed
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return rates_df.select("row", exploded_copies).select("row.*")


def _zero_absent_domains(
    memberships: DataFrame, weights: Sequence[float]
) -> Sequence[float]:
    """Return the weights with absent domains set to 0."""
    if not any(weights):
        return weights

    def is_present(domain: int) -> Column:
        posterior = F.get("posteriors", domain)
        is_most_likely = posterior == F.array_max("posteriors")
        return F.bool_or(is_most_likely | (posterior > weights[domain] / sum(weights)))

    non_empty_df = memberships.filter(F.col("n_tokens") > 0)
    present = non_empty_df.agg(*map(is_present, range(len(weights)))).first()
    for domain, weight in enumerate(weights):
        if weight and not present[domain]:
            _log.warning("Domain %d is absent and passes its weight on.", domain)
    return [weight if found else 0.0 for weight, found in zip(weights, present)]


def _expected_domain_tokens(
    memberships: DataFrame, rate: Column, num_domains: int
) -> tuple[float, ...]:
    """Return the expected token count per domain at the given sampling rates."""
    weighted_df = memberships.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posteriors"
    )
    sums = [
        F.sum(F.col("tokens") * F.get("posteriors", domain))
        for domain in range(num_domains)
    ]
    return (
        tuple(tokens or 0.0 for tokens in weighted_df.agg(*sums).first())
        if sums
        else ()
    )
