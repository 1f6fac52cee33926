"""Weekly demand forecasts from an exponentially weighted mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekly_forecast(
    demand: DataFrame, item: str, day: str, quantity: str, first_day: Column, last_day: Column, known: int, coming: int, half_life: float
) -> DataFrame:
    """``(item, week_start, actual, forecast)`` for the last ``known`` weeks and the ``coming`` ones after ``last_day``.

    The forecast is the item's mean weekly demand since ``first_day``, in
    which a week counts half as much as one ``half_life`` weeks later. The
    known weeks are forecast from what came before all of them, so they show
    how far off the method is; the coming weeks from everything. An item's
    whole history is added up before the shuffle.
    """
    decay = 0.5 ** (1 / half_life)
    rows = demand.select(item, F.col(quantity).cast("bigint").alias("_q"), F.floor(F.date_diff(last_day, day) / 7).cast("int").alias("_ago"))
    weeks = F.floor(F.date_diff(last_day, first_day) / 7).cast("int") + 1

    def mean_before(week: int) -> Column:
        """Weighted mean over all weeks that lie at least ``week`` weeks back."""
        learned = F.sum(F.when(F.col("_ago") >= week, F.col("_q") * F.pow(F.lit(decay), F.col("_ago") - week)))
        all_weights = (1 - F.pow(F.lit(decay), F.max(weeks) - week)) / (1 - decay)
        return F.when(F.max(weeks) > week, F.greatest(F.coalesce(learned / all_weights, F.lit(0.0)), F.lit(0.0))).otherwise(0.0)

    actual = [F.coalesce(F.sum(F.when(F.col("_ago") == week, F.col("_q"))), F.lit(0)) for week in range(known)]
    items = rows.groupBy(item).agg(F.array(*actual).alias("_actual"), mean_before(known).alias("_tested"), mean_before(0).alias("_next"))
    return items.select(item, "_actual", "_tested", "_next", F.explode(F.sequence(F.lit(-coming), F.lit(known - 1))).alias("_ago")).select(
        item,
        F.date_sub(last_day, F.col("_ago") * 7 + 6).alias("week_start"),
        F.when(F.col("_ago") >= 0, F.get("_actual", F.col("_ago"))).cast("bigint").alias("actual"),
        F.when(F.col("_ago") >= 0, F.col("_tested")).otherwise(F.col("_next")).alias("forecast"),
    )
