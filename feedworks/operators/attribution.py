"""Attribute clicks to their preceding impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.times import epoch_date
from feedworks.operators.joins import splittable

_AD_KEY = ("auction_id_64", "campaign_id")


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Count first, repeat and orphan (no impression) clicks per date and campaign.

    A click is attributed to the latest impression at or before it with the same auction and campaign. Events are
    aggregated per second, then the latest impression and click times are forward-filled in two steps: across an
    ad's days, then within each day. This limits skew from a replayed auction to one day of per-second rows per task.
    """
    per_second = events.groupBy(
        "auction_id_64", F.col("line_item_id").alias("campaign_id"), "date_time"
    ).agg(
        F.max(F.when(F.col("is_imp") == 1, F.col("date_time"))).alias("shown"),
        F.max(F.when(F.col("is_click") == 1, F.col("date_time"))).alias("clicked"),
        F.count_if(F.col("is_click") == 1).alias("clicks"),
    )
    per_second = per_second.withColumn("click_dt", epoch_date(F.col("date_time")))
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy(*_AD_KEY).orderBy("click_dt").rowsBetween(*preceding_frame)
    )
    intraday_window = (
        Window.partitionBy(*_AD_KEY, "click_dt")
        .orderBy("date_time")
        .rowsBetween(*preceding_frame)
    )

    time_cols = ("shown", "clicked")
    per_day = per_second.groupBy(*_AD_KEY, "click_dt").agg(
        *(F.max(name).alias(name) for name in time_cols)
    )
    filled = per_day.withColumns(
        {f"last_{name}": F.max(name).over(prior_days_window) for name in time_cols}
    )
    click_day_rows = per_second.join(
        splittable(filled.filter("clicked IS NOT NULL").drop(*time_cols)),
        [*_AD_KEY, "click_dt"],
    )
    latest_times = {
        f"last_{name}": F.greatest(f"last_{name}", F.max(name).over(intraday_window))
        for name in time_cols
    }
    clicks = (
        click_day_rows.withColumns(latest_times)
        .filter("clicks > 0")
        .withColumn("shown", F.coalesce("shown", "last_shown"))
    )

    is_first = F.expr(
        "shown IS NOT NULL AND (last_clicked IS NULL OR last_clicked < shown)"
    )
    orphan_count = F.sum(F.when(F.isnull("shown"), F.col("clicks")).otherwise(0))
    return clicks.groupBy("click_dt", "campaign_id").agg(
        F.sum("clicks").alias("clicks"),
        F.count_if(is_first).alias("first_clicks"),
        (F.sum("clicks") - F.count_if(is_first) - orphan_count).alias("repeat_clicks"),
        orphan_count.alias("orphan_clicks"),
        F.count_if(is_first & (epoch_date(F.col("shown")) < F.col("click_dt"))).alias(
            "later_day_clicks"
        ),
        F.avg(F.when(is_first, F.col("date_time") - F.col("shown"))).alias(
            "mean_delay_seconds"
        ),
    )
