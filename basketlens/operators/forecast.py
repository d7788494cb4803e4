"""Sales forecasts per store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.analytics import dated_purchases


def store_sales_forecast(purchases: DataFrame, first_week: dt.date, weeks: int = 8, level_weeks: int = 26) -> DataFrame:
    """Forecast of each store's sales for ``weeks`` weeks from the Sunday ``first_week``, next to the actual sales.

    A store's forecast is its mean weekly sales over the last ``level_weeks`` weeks times the season: sales of all
    stores in the same week a year earlier, against their mean in the eight weeks before that period.  Single stores
    sell too little for a season of their own.  Only purchases before ``first_week`` shape the forecast.
    """
    dated = dated_purchases(purchases).select(F.lower(F.trim("store_id")).alias("store"), "week_start", "amount")
    sales = dated.where("store is not null").groupBy("store", "week_start").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales"))
    earlier = sales.where(F.col("week_start") < F.lit(first_week))
    recent = F.col("week_start") >= F.lit(first_week - dt.timedelta(weeks=level_weeks))
    levels = earlier.groupBy("store").agg((F.sum(F.when(recent, F.col("sales")).otherwise(0.0)) / level_weeks).alias("level"))

    year_ago = first_week - dt.timedelta(weeks=52)
    same_weeks = F.col("week_start") >= F.lit(year_ago)
    span = F.col("week_start").between(year_ago - dt.timedelta(weeks=8), year_ago + dt.timedelta(weeks=weeks - 1))
    season = earlier.where(span).groupBy("week_start").agg(F.sum("sales").alias("all_stores"))
    week = F.struct(F.date_add("week_start", 7 * 52).alias("week_start"), "all_stores")
    season = season.agg(
        (F.sum(F.when(~same_weeks, F.col("all_stores"))) / 8).alias("usual"),
        F.collect_list(F.when(same_weeks, week)).alias("ahead"),
    ).select("usual", F.inline("ahead"))
    factor = F.when((F.col("usual") > 0) & (F.col("all_stores") > 0), F.col("all_stores") / F.col("usual"))
    season = season.select("week_start", factor.alias("factor"))

    ahead = F.array(*[F.lit(first_week + dt.timedelta(weeks=n)) for n in range(weeks)])
    forecast = levels.select("store", "level", F.explode(ahead).alias("week_start"))
    # One row per week ahead.
    forecast = forecast.join(F.broadcast(season), "week_start", "left")
    return forecast.join(sales, ["store", "week_start"], "left").select(
        "store",
        "week_start",
        (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
        F.coalesce("sales", F.lit(0.0)).alias("actual"),
    )
