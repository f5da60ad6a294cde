"""Deterministic pseudorandom values computed by hashing a seed and column values.

Unlike ``rand()``, they are stable across repartitioning and task retries. Each caller passes a
``salt``, so that operations sharing a seed, such as nested splits, are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """Hash the columns to a uniformly distributed non-negative 63-bit integer."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *cols), 1)


def seeded_uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """Return a uniformly distributed value in ``(0, 1]``."""
    return (seeded_hash(seed, salt, *cols) + 1.0) / 2.0**63


def seeded_randint(n_choices: int, seed: int, salt: str, *cols: Column | str) -> Column:
    """Return a uniformly distributed integer in ``[1, n_choices]``."""
    return (seeded_hash(seed, salt, *cols) % n_choices + 1).cast("int")
