"""Numeric column expressions shared by features, scores and metrics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBABILITY_EPSILON = 1e-15


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the quotient is undefined."""
    return zero_if_null_or_nan(F.try_divide(numerator, denominator))


def zero_if_null_or_nan(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Aggregate function: sum ``value``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return total(F.when(condition, F.col(value) if isinstance(value, str) else value))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def index_pairs(count: int) -> Column:
    """Return a literal array of all index pairs ``a`` < ``b`` for a short list, such as features or models."""
    pairs = ", ".join(map(str, combinations(range(count), 2)))
    return F.expr(f"array({pairs})").cast("array<struct<a: int, b: int>>")


def signed_log(value: Column) -> Column:
    """Log-transform a heavy-tailed value, preserving sign and order."""
    return F.signum(value) * F.log1p(F.abs(value))


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def log_loss(probability: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log), clipped to stay finite for probabilities of 0 and 1."""
    clipped = clip(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def log_loss_from_logits(logit: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log) from log-odds, in a numerically stable form that cannot overflow."""
    negative_margin = F.when(label == 1, -logit).otherwise(logit)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))


def seeded_hash(key: Column | str, namespace: str, seed: int) -> Column:
    """Return a uniform 64-bit hash that depends only on the key, namespace and seed.

    Unlike ``rand``, it is deterministic across repartitioning and task retries. Hashes in different
    namespaces are independent, so a sample is uncorrelated with a later split of the same rows.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), key)
