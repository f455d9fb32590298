"""What slots, ads and ad attributes do for clicks, each freed from the others' share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.operators.joins import labelled_contextual
from clickspark.session import ensure_checkpoint_dir
from clickspark.sources.tables import Catalog

#: Largest relative change of a slot's effect at which the search for the effects ends.
TOLERANCE = 1e-12
#: name:'value' in an ad's attribute text.
ATTRIBUTE = r"([\p{L}\p{Nd}_]+):'([^']*)'"


def click_effects(cat: Catalog) -> DataFrame:
    """(factor, id, impressions, clicks, effect): a rate f per position and an appeal q per ad.

    They solve f = clicks of the position / sum of q over its rows, and
    q = (clicks of the ad + 1) / (1 + sum of f over the ad's rows). The added 1
    keeps ads with few rows near 1, the average ad. Rows are counted once per
    ad and position. There are few positions, so each step of the search sends
    one number for each of them to the Spark driver.
    """
    ensure_checkpoint_dir(cat.spark)
    rows = labelled_contextual(cat.impressions).where(F.col("position").isNotNull())
    cells = rows.groupBy("ad_id", "position").agg(F.count(F.lit(1)).alias("n"), F.sum("is_click").alias("clicks")).checkpoint()
    slots = cells.groupBy("position").agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks")).orderBy("position").collect()
    ads = cells.groupBy("ad_id").agg(
        F.sum("n").alias("impressions"), F.sum("clicks").alias("clicks"),
        *[F.coalesce(F.sum(F.when(F.col("position") == s.position, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, s in enumerate(slots)])
    ads = ads.checkpoint()

    def appeal(effects: list[float]):
        shown = F.lit(1.0)
        for i, effect in enumerate(effects):
            shown = shown + F.col(f"n{i}") * F.lit(effect)
        return (F.col("clicks") + 1) / shown

    effects = [s.clicks / s.n for s in slots]
    while slots:
        sums = ads.withColumn("q", appeal(effects)).agg(*[F.sum(F.col(f"n{i}") * F.col("q")) for i in range(len(slots))]).first()
        new = [s.clicks / total for s, total in zip(slots, sums)]
        done = all(abs(a - b) <= TOLERANCE * b for a, b in zip(effects, new))
        effects = new
        if done:
            break
    schema = "factor string, id long, impressions long, clicks long, effect double"
    positions = cat.spark.createDataFrame([("position", s.position, s.n, s.clicks, e) for s, e in zip(slots, effects)], schema)
    return positions.unionByName(ads.select(F.lit("ad").alias("factor"), F.col("ad_id").alias("id"), "impressions", "clicks",
                                            appeal(effects).alias("effect")))


def attribute_clicks(cat: Catalog) -> DataFrame:
    """Impressions and clicks per attribute value of the ads shown, beside the clicks
    that the ads' categories and positions would bring anyway.

    Rows are counted per ad and position before anything is joined. An ad's
    expected clicks are its rows times the click rate of all rows with the same
    ad category and position.
    """
    shown = labelled_contextual(cat.impressions).groupBy("ad_id", "position").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_click").alias("clicks"))
    cells = shown.join(cat.ads.select("ad_id", "category_id"), "ad_id")
    rates = cells.groupBy("category_id", "position").agg((F.sum("clicks") / F.sum("n")).alias("rate"))
    same = F.col("c.category_id").eqNullSafe(F.col("r.category_id")) & F.col("c.position").eqNullSafe(F.col("r.position"))
    per_ad = cells.alias("c").join(rates.alias("r"), same).groupBy("c.ad_id").agg(
        F.sum("n").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum(F.col("n") * F.col("rate")).alias("expected_clicks"))
    names, values = (F.regexp_extract_all("params", F.lit(ATTRIBUTE), F.lit(i)) for i in (1, 2))
    pairs = cat.ads.where(F.col("params").isNotNull()).select(
        "ad_id", F.explode(F.array_distinct(F.arrays_zip(names.alias("attribute"), values.alias("value")))).alias("pair"))
    return (pairs.join(per_ad, "ad_id").groupBy("pair.attribute", "pair.value")
            .agg(F.count(F.lit(1)).alias("ads"), *[F.sum(c).alias(c) for c in ("impressions", "clicks", "expected_clicks")]))
