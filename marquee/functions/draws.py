"""Seeded random draws as pure column expressions.

Every draw is a function of (seed, stream name, row id) only: the MD5 of the
text '<seed>:<stream>:<id>' is cut to its first 8 hex digits h and mapped to
u = (h + 0.5) / 2^32, strictly inside (0, 1). Because no generator state is
carried between rows, a table generated from ``spark.range`` is identical at
any partition count or cluster size, unlike ``rand(seed)``.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_uniform(row_id: Column | str, stream: str | Column, seed: int = 42) -> Column:
    """Repeatable uniform draw in (0, 1) for a row id and named stream."""
    stream_col = stream if isinstance(stream, Column) else F.lit(stream)
    text = F.concat(F.lit(f"{seed}:"), stream_col, F.lit(":"), _col(row_id).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def uniform_int(u: Column, lo: int | Column, hi: int | Column) -> Column:
    """Integer from lo to hi, both included, each equally likely."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + F.lit(1)))).cast("bigint")


def uniform_real(u: Column, lo: float, hi: float) -> Column:
    """Real number in [lo, hi)."""
    return F.lit(lo) + u * F.lit(hi - lo)


def uniform_choice(u: Column, values: list) -> Column:
    """Equally likely pick from a list of literal values."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.get(arr, F.floor(u * F.lit(len(values))).cast("int"))


def weighted_choice(u: Column, values: list, weights: list[float]) -> Column:
    """Pick values[i] with probability weights[i] (weights sum to 1)."""
    expr = F.lit(values[-1])
    cumulative = []
    total = 0.0
    for w in weights[:-1]:
        total += w
        cumulative.append(total)
    for v, edge in reversed(list(zip(values[:-1], cumulative))):
        expr = F.when(u < F.lit(edge), F.lit(v)).otherwise(expr)
    return expr


def uniform_date(u: Column, start: _dt.date | Column, end: _dt.date | Column) -> Column:
    """Day from start to end, both included, each equally likely."""
    s = start if isinstance(start, Column) else F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    return F.date_add(s, uniform_int(u, F.lit(0), F.datediff(e, s)).cast("int"))


def bernoulli(u: Column, p: float) -> Column:
    """True with probability p."""
    return u < F.lit(p)


def null_unless(flag: Column, value: Column) -> Column:
    """The value where the flag holds, else null."""
    return F.when(flag, value)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Bounds x to [lo, hi]; a null stays null."""
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def clipped_lognormal(u1: Column, u2: Column, mu: float = 2.3, sigma: float = 0.25,
                      lo: float = 6.0, hi: float = 30.0) -> Column:
    """Lognormal(mu, sigma) draw by Box-Muller from two uniforms, clamped to [lo, hi]."""
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return clamp(F.exp(F.lit(mu) + F.lit(sigma) * z), lo, hi)


def line_total(unit: Column, qty: Column) -> Column:
    """unit * qty rounded half-even to cents, as decimal(12,2)."""
    return F.bround(unit * qty, 2).cast("decimal(12,2)")
