"""Portable hashing, uniform draws and Gaussian noise.

``randn(seed)`` changes with partitioning, so repeatable randomness is derived from the
row's id instead: h(s) is the integer value of the first 8 hex digits of MD5(s). The same
value comes out of Spark, DuckDB or Python, which keeps fold assignment and noise
checkable outside Spark.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstack.functions.scalars import col_

TWO_POW_32 = 4294967296.0


def portable_hash(text: str | Column) -> Column:
    """h(s): first 8 hex digits of MD5 of the UTF-8 text, as a non-negative bigint."""
    return F.conv(F.substring(F.md5(col_(text)), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int | str, key: str | Column) -> Column:
    """h('<seed>:' || key), with ``key`` written as text (integers in decimal)."""
    return portable_hash(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))


def uniform(seed: int | str, key: str | Column) -> Column:
    """A repeatable uniform draw in (0, 1) for each key."""
    return (seeded_hash(seed, key) + F.lit(0.5)) / F.lit(TWO_POW_32)


def gaussian_noise(key: str | Column, sigma: float = 0.01, seed: int = 42, salt: str = "", bound: float = 5.99) -> Column:
    """Normal(0, sigma) noise, repeatable per key, by Box-Muller over two salted hashes.

    ``salt`` (for example the encoded column's name) makes draws independent across
    columns. The standard normal is bounded at +/- ``bound`` so one value can never drift
    more than ``bound * sigma`` from its mean; the cut removes mass of about 2e-9.
    """
    u1 = uniform(f"{seed}:{salt}:u1", key)
    u2 = uniform(f"{seed}:{salt}:u2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    z = F.least(F.greatest(z, F.lit(-bound)), F.lit(bound))
    return F.lit(sigma) * z


def python_hash(text: str) -> int:
    """The same h(s) computed in Python, for tests and small driver-side checks."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
