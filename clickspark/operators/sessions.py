"""Sessions: a user's events that follow each other without a long pause.

A user's timeline is cut into days. Pauses are found within each day, and one
row per user and active day says how the day joins the one before. A very active
user is thus spread over as many tasks as there are active days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, user: str, time: str, counts: Sequence[str], pause_minutes: int = 30) -> DataFrame:
    """(user, session_start, session_end, *counts): the sums of ``counts`` per session.

    A session goes on while each event comes at most ``pause_minutes`` after the
    one before. Events without a user or a time are left out.
    """
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    zero = F.lit(0).cast("long")
    # One shuffle by user and day serves every step up to the last aggregate.
    moments = (events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).withColumn("__day", F.to_date(time))
               .repartition(user, "__day").groupBy(user, "__day", time).agg(*[F.sum(c).alias(c) for c in counts]))
    inside = Window.partitionBy(user, "__day").orderBy(time)
    opens = (F.col(time) > F.lag(time).over(inside) + pause).cast("long")  # NULL for the day's first event
    moments = moments.withColumn("__opens", F.coalesce(opens, zero))
    days = moments.groupBy(user, "__day").agg(F.min(time).alias("first"), F.max(time).alias("last"), F.sum("__opens").alias("opened"))
    order = Window.partitionBy(user).orderBy("__day")
    days = days.withColumn("joins", F.coalesce(F.col("first") <= F.lag("last").over(order) + pause, F.lit(False)))
    # Sessions opened up to this day's first event: by first events that join no earlier day, and within earlier days.
    before = F.sum(F.when(F.col("joins"), 0).otherwise(1) + F.col("opened")).over(order) - F.col("opened")
    numbered = moments.withColumn("__place", F.sum("__opens").over(inside)).join(
        days.select(user, "__day", before.alias("__before")), [user, "__day"])
    return (numbered.groupBy(user, (F.col("__before") + F.col("__place")).alias("__session"))
            .agg(F.min(time).alias("session_start"), F.max(time).alias("session_end"), *[F.sum(c).alias(c) for c in counts])
            .drop("__session"))
