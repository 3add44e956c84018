"""Keyed random draws.

``rand(seed)`` depends on how rows are partitioned, so a recomputed task or a
different cluster size would draw different values.  Here a draw is a pure
function of ``(seed, purpose, key columns)``: a 64-bit hash whose low 52 bits
become a uniform number in (0, 1).  Reruns, retries and repartitioning give
identical draws, and draws for different purposes are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52
_MASK = (1 << _MANTISSA_BITS) - 1


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform draw in (0, 1), strictly inside both bounds."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *_cols(keys))
    return (h.bitwiseAND(F.lit(_MASK)).cast("double") + F.lit(0.5)) / F.lit(float(1 << _MANTISSA_BITS))


def keyed_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, purpose + ":radius", *keys)
    u2 = keyed_uniform(seed, purpose + ":angle", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
