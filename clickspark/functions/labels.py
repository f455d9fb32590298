"""Display labels and member orders of the report axes.

Reports keep their codes; these expressions add the words a reader sees
beside them and put members in the order an axis shows them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels of the cluster codes on the hourly sheet: -1 marks outliers, 0 marks
# marks left out of clustering, 1..4 are the clusters.
CLUSTER_LABELS = {-1: "Cluster Outliers", 0: "Not Clustered", 1: "Cluster 1", 2: "Cluster 2",
                  3: "Cluster 3", 4: "Cluster 4"}

# Order of the forecast flag on its axis: the actual days, then the estimates.
FORECAST_KIND_ORDER = ("actual", "estimate")


def label_values(column: str | Column, aliases: Mapping, default: Column | None = None) -> Column:
    """The alias of each code of ``column``; codes without one keep their own
    text (or ``default`` when given); NULL stays NULL."""
    col = F.col(column) if isinstance(column, str) else column
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in aliases.items()))
    fallback = col.cast("string") if default is None else default
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.element_at(lookup, col), fallback))


def member_rank(column: str | Column, manual: Sequence) -> Column:
    """1-based place of each member in a manual order; members not listed
    (and NULL) come after the listed ones."""
    col = F.col(column) if isinstance(column, str) else column
    place = F.array_position(F.array(*[F.lit(m) for m in manual]), col)
    return F.when(place > 0, place).otherwise(F.lit(len(manual) + 1))


def member_label(column: str | Column) -> Column:
    """A member as an axis shows it: its plain text, 'Null' when missing."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("string"), F.lit("Null"))


def sort_dimension(df: DataFrame, column: str, manual: Sequence | None = None) -> DataFrame:
    """Rows in the order of an ordinal axis: ascending members (NULL last), or
    the ``manual`` member order with unlisted members after it, ascending."""
    if manual is None:
        return df.orderBy(F.col(column).asc_nulls_last())
    return df.orderBy(member_rank(column, manual), F.col(column).asc_nulls_last())
