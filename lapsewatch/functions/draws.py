"""Deterministic random values derived by hashing a seed, a name and a row key.

Unlike ``rand(seed)``, they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, xxhash64

from lapsewatch.policy import SEED

# Use few enough bits that a scaled value cannot round up to the exclusive upper bound.
_BITS = 48


def random_order(key: Column, name: str, seed: int = SEED) -> Column:
    """Return a 64-bit random sort key. Each ``name`` produces an independent ordering."""
    return xxhash64(key.cast("string"), lit(f"{seed}:{name}"))


def _uniform_random(key: Column, name: str, seed: int) -> Column:
    return shiftrightunsigned(random_order(key, name, seed), 64 - _BITS) / float(
        2**_BITS
    )


def random_uniform(
    key: Column, name: str, low: float, high: float, seed: int = SEED
) -> Column:
    """Return a uniformly distributed double in ``[low, high)``."""
    return _uniform_random(key, name, seed) * (high - low) + low


def random_int(key: Column, name: str, low: int, high: int, seed: int = SEED) -> Column:
    """Return a uniformly distributed integer in ``[low, high)``."""
    return floor(_uniform_random(key, name, seed) * (high - low)) + low


def random_choice(key: Column, name: str, values: Sequence, seed: int = SEED) -> Column:
    """Return an element of ``values`` chosen uniformly at random."""
    return get(
        lit(list(values)), random_int(key, name, 0, len(values), seed).cast("int")
    )
