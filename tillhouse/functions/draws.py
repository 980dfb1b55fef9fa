"""Deterministic pseudorandom values derived only from a seed and column values.

Unlike ``rand``, they are unaffected by partitioning, row order and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import named

_PROBABILITY_RESOLUTION = 2**53


def row_hash(seed: int | str, columns: Sequence[str]) -> Column:
    """Compute a seeded 64-bit row hash. Unlike plain ``xxhash64``, null positions affect it."""
    parts = [part for name in columns for part in (named(name), named(name).isNull())]
    return F.xxhash64(F.lit(str(seed)), *parts)


def random_integer(hash_col: Column, low: int, high: int) -> Column:
    """Map a hash to a uniform integer from ``low`` to ``high``, inclusive."""
    return F.pmod(hash_col, F.lit(high - low + 1)) + low


def random_choice(hash_col: Column, values: Sequence[str]) -> Column:
    """Map a hash to one of ``values`` with equal probability."""
    return F.get(
        F.lit(list(values)), random_integer(hash_col, 0, len(values) - 1).cast("int")
    )


def random_bernoulli(hash_col: Column, probability: float) -> Column:
    """Map a hash to a boolean that is true with the given probability."""
    return F.pmod(hash_col, F.lit(_PROBABILITY_RESOLUTION)) < int(
        probability * _PROBABILITY_RESOLUTION
    )
