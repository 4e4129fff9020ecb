"""Deterministic pseudorandom values derived from a seed and a row ID.

``rand(seed)`` also depends on the row's partition, so its values are not reproducible across clusters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RandomColumns:
    """Random column generator keyed on ``id_column``. Columns generated with different names are independent."""

    id_column: str
    seed: int

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from ``[0, 1)``."""
        hash_value = F.xxhash64(
            F.lit(self.seed).cast("bigint"), F.lit(name), self.id_column
        )
        return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return (F.floor(self.fraction(name) * (high - low + 1)) + low).cast("int")

    def hundredths(self, name: str, low: float, high: float) -> Column:
        """Sample a number with two decimal places uniformly from ``low`` to ``high``, inclusive."""
        return self.integer(name, round(low * 100), round(high * 100)) / 100

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` with equal probability."""
        return F.lit(list(values))[self.integer(name, 0, len(values) - 1)]

    def weighted_choice(self, name: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a key of ``probabilities``, weighted by its value."""
        sample = self.fraction(name)
        thresholds = list(accumulate(probabilities.values()))[:-1]
        return F.lit(list(probabilities))[
            sum(
                ((sample >= threshold).cast("int") for threshold in thresholds),
                F.lit(0),
            )
        ]
