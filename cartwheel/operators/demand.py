"""How many units of each product will be bought soon, to plan stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.labels import is_purchase

YEAR = 365


def product_demand_forecast(events: DataFrame, catalog: DataFrame, cutoff: str = "2025-12-01", horizon_days: int = 30) -> DataFrame:
    """Per active product: units expected in the `horizon_days` days from `cutoff` on, and units bought then.

    A product keeps the pace of its last year, because single months hold few
    purchases of most products; one that was launched meanwhile is taken to sell as
    slowly as its units over the whole year say. The season follows
    from the store's total: what the same days a year ago had of that year's units.
    It counts as neutral without purchases in those days. Later events only tell
    `actual_units`.
    """
    at = F.lit(cutoff).cast("date")
    day = F.to_date("event_time")

    def between(first: Column, end: Column) -> Column:
        return (F.col("day") >= first) & (F.col("day") < end)

    ahead, year = between(at, F.date_add(at, horizon_days)), between(F.date_sub(at, YEAR), at)
    season = between(F.date_sub(at, YEAR), F.date_add(F.date_sub(at, YEAR), horizon_days))
    bought = events.where(is_purchase(F.col("event_type")) & F.col("product_id").isNotNull()).select("product_id", "event_id", day.alias("day")).distinct()
    units = bought.where(ahead | year).groupBy("product_id").agg(*[
        F.count_distinct(F.when(period, F.col("event_id"))).alias(name) for name, period in (("actual", ahead), ("past", year), ("season", season))])
    total = units.agg(F.sum("past").alias("past"), F.sum("season").alias("season")).first()
    factor = total.season * YEAR / (total.past * horizon_days) if total.season else 1.0
    return catalog.where("is_active").join(units, "product_id", "left").select(
        "product_id", (F.coalesce("past", F.lit(0)) * F.lit(horizon_days / YEAR * float(factor))).alias("forecast_units"),
        F.coalesce("actual", F.lit(0)).alias("actual_units"))
