"""Numeric column helpers: missing values, probability clipping, seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_LOSS_EPS = 1e-15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL in place of NaN for a double column."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True for NULL, and for NaN in floating columns."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def fill_missing(c: Column | str, value) -> Column:
    """Replace NULL and NaN by ``value``, keeping the column's type."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(value)).otherwise(c)


def to_numeric(c: Column | str) -> Column:
    """Cast to double; text that is not a number gives NULL instead of an error."""
    return _col(c).try_cast("double")


def clip_probability(c: Column | str, eps: float = LOG_LOSS_EPS) -> Column:
    """Clamp a probability to [eps, 1 - eps]; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.least(c, F.lit(1.0 - eps)), F.lit(eps)))


def unit_hash(seed: int | Column, *cols: Column | str) -> Column:
    """Deterministic uniform value in [0, 1) from a seed and key columns.

    It depends only on the values, never on partitioning or row order, so a
    seeded sample or split is reproducible on any cluster layout.
    """
    h = F.xxhash64(seed if isinstance(seed, Column) else F.lit(int(seed)), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
