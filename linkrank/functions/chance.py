"""Deterministic, hash-based random values that stay the same across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def draw(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer. Values for different purposes or keys are independent."""
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in (0, 1]."""
    return (shiftrightunsigned(draw(seed, purpose, *keys), 11) + 1) / float(2**53)
