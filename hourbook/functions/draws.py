"""Deterministic random values derived only from a seed and the row key.

``rand()`` depends on partitioning, so a retried task or a re-sorted table would change payments
and prices. Hashing gives the same value on every run, regardless of partitioning or row order.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    element_at,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from hourbook.functions.columns import ColumnLike, as_column, literal


class Draws:
    """Hash-based sampler for rows identified by ``keys``. Each salt gives an independent stream."""

    def __init__(self, seed: int, *keys: ColumnLike):
        self._seed = seed
        self._keys = keys

    def at(self, *keys: ColumnLike) -> "Draws":
        """Return a sampler with additional keys, for example to sample per array element."""
        return Draws(self._seed, *self._keys, *keys)

    def ticket(self, salt: str) -> Column:
        """Return a uniform 64-bit hash, usable as a random sort key."""
        return xxhash64(lit(f"{self._seed}:{salt}"), *self._keys)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        return shiftrightunsigned(self.ticket(salt), 11) * ((high - low) / 2**53) + low

    def integer(self, salt: str, low: object, high: object) -> Column:
        """Sample a 32-bit integer uniformly from ``[low, high]``."""
        low, high = as_column(low), as_column(high)
        return (low + pmod(self.ticket(salt), high - low + 1)).cast("int")

    def below(self, salt: str, upper_bound: int | Decimal) -> Column:
        """Sample an integral decimal from ``[0, upper_bound)``. The bound may exceed 64 bits."""
        high_bits, low_bits = (
            shiftrightunsigned(self.ticket(f"{salt} {half}"), 1).cast("decimal(19,0)")
            for half in ("high", "low")
        )
        return (high_bits * Decimal(2**63) + low_bits) % Decimal(upper_bound)

    def chance(self, salt: str, probability: object) -> Column:
        """Return true with the given probability (a Bernoulli trial)."""
        return self.uniform(salt) < as_column(probability)

    def normal(self, salt: str, stddev: object = 1.0) -> Column:
        """Sample from a zero-mean normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log1p(-self.uniform(f"{salt} radius")))
        angle = self.uniform(f"{salt} angle", 0, 2 * math.pi)
        return radius * cos(angle) * as_column(stddev)

    def one_of(self, salt: str, choices: Sequence | Column) -> Column:
        """Sample one element uniformly from a sequence or an array column."""
        array = choices if isinstance(choices, Column) else lit(list(choices))
        return element_at(array, self.integer(salt, 1, size(array)))

    def weighted(self, salt: str, weights: Mapping[object, object]) -> Column:
        """Sample a key of ``weights`` in proportion to its weight. Tuple keys become arrays."""
        cum_weights = list(accumulate(as_column(weight) for weight in weights.values()))
        sample = self.uniform(salt) * cum_weights[-1]
        buckets = zip(cum_weights, map(literal, weights))
        return coalesce(*(when(sample < bound, choice) for bound, choice in buckets))
