"""Member filters of the reports.

A report filter is a set of members of one dimension. An absent filter
keeps every row, NULL included; a given set keeps rows whose value is in
it, and NULL rows only when NULL is listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_predicate(column: str, members: Iterable | None) -> Column | None:
    """Predicate keeping the listed members of ``column`` (None keeps everything)."""
    if members is None:
        return None
    members = list(members)
    values = [m for m in members if m is not None]
    pred = F.col(column).isin(values) if values else F.lit(False)
    if len(values) != len(members):
        pred = pred | F.col(column).isNull()
    return pred


def filter_members(df: DataFrame, filters: Mapping[str, Iterable | None] | None) -> DataFrame:
    """Apply every given member filter; no predicate at all for absent ones."""
    for column, members in (filters or {}).items():
        pred = member_predicate(column, members)
        if pred is not None:
            df = df.where(pred)
    return df


def filter_params(df: DataFrame, **values) -> DataFrame:
    """Equality on run-time parameters; a None parameter is no filter, NULL never matches."""
    for column, value in values.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df
