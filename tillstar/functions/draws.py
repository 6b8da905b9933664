"""Reproducible random values for sample data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_STEPS = 2**53


@dataclass(frozen=True)
class DeterministicRandom:
    """Generates pseudorandom values by hashing a seed, the row key and a per-value salt.

    Unlike ``rand()``, the results are independent of partitioning and task retries.
    """

    key: str
    seed: int

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return (
            F.pmod(
                F.xxhash64(self.key, F.lit(self.seed), F.lit(salt)),
                F.lit(high - low + 1),
            )
            + low
        )

    def uniform(self, salt: str, low: float, high: float) -> Column:
        """Return a random double in ``[low, high)``."""
        return (
            self.integer(salt, 0, _DOUBLE_STEPS - 1) / _DOUBLE_STEPS * (high - low)
            + low
        )

    def choice(self, salt: str, options: Sequence) -> Column:
        """Sample one of the options uniformly."""
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[int, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its integer weight."""
        sample = self.integer(salt, 1, sum(weights.values()))
        cum_weights = accumulate(weights.values())
        return F.coalesce(
            *(
                F.when(sample <= threshold, option)
                for option, threshold in zip(weights, cum_weights)
            )
        )
