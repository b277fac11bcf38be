"""Deterministic random numbers hashed from row values, stable across task retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_bits(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniform signed 64-bit integer. Different salts give independent values even with the same seed."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_columns)


def random_uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key_columns), 11) / float(2**53)
