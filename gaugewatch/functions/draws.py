"""Random numbers and ids that are a pure function of a seed and a row's identity.

``rand`` and ``uuid`` depend on how rows fall into partitions, so a retried task or a rerun would draw anew. These do
not, and a job that uses them writes the same rows however often it is repeated.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def uniform(seed: str, *identity: Column | str) -> Column:
    """A draw from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def standard_normal(seed: str, *identity: Column | str) -> Column:
    """A draw from the standard normal distribution (Box and Muller, 1958)."""
    radius = F.sqrt(-2.0 * F.log(uniform(f"{seed}/radius", *identity)))
    return radius * F.cos(math.tau * uniform(f"{seed}/angle", *identity))


def uuid(seed: str, *identity: Column | str) -> Column:
    """A lower-case version 4 UUID."""
    digest = F.md5(F.concat_ws("\x1f", F.lit(seed), *identity))
    version = F.concat(F.lit("4"), digest.substr(14, 3))
    variant = F.concat(F.lit("8"), digest.substr(18, 3))
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        version,
        variant,
        digest.substr(21, 12),
    )
