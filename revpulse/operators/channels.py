"""Won revenue credited to marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revpulse.functions.text import is_won


def channel_revenue_credit(opportunities: DataFrame, interactions: DataFrame) -> DataFrame:
    """Split each won deal's amount equally over its touches: the lead's interactions up to the
    end of the day the deal closed. Parts go to the touches' channels.

    Deals and touches are never paired. A deal closing on day d gives amount / touches up to d to
    each earlier touch, so a touch earns the sum of those shares over all later closing days: two
    running sums per lead over its active days. Deals without a lead or touch go to 'none'; NULL
    and blank channels are 'unknown'. Repeated opportunity rows count each time, a NULL amount is 0.
    """
    won = opportunities.where(F.col("close_date").isNotNull() & is_won()).groupBy("lead_id", F.col("close_date").alias("day")).agg(
        F.count(F.lit(1)).alias("deals"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    channel = F.lower(F.trim("channel"))
    channel = F.when(channel.isNull() | (channel == ""), "unknown").otherwise(channel)
    touches = (interactions.where("lead_id IS NOT NULL AND interaction_ts IS NOT NULL")
               .groupBy("lead_id", F.to_date("interaction_ts").alias("day"), channel.alias("channel"))
               .agg(F.count(F.lit(1)).alias("touches")))
    touches = touches.join(won.select("lead_id").distinct(), "lead_id", "left_semi")

    by_day = Window.partitionBy("lead_id").orderBy("day")
    upto, onward = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(0, Window.unboundedFollowing)
    known = won.where("lead_id IS NOT NULL").select("lead_id", "day", "deals", "amount", F.lit(0).cast("bigint").alias("touches"))
    days = (known.unionByName(touches.select("lead_id", "day", F.lit(0).cast("bigint").alias("deals"),
                                             F.lit(0).cast(known.schema["amount"].dataType).alias("amount"), "touches"))
            .groupBy("lead_id", "day").agg(*[F.sum(c).alias(c) for c in ("deals", "amount", "touches")])
            .withColumn("seen", F.sum("touches").over(upto)))
    share = F.when(F.col("seen") > 0, F.col("amount").cast("double") / F.col("seen")).otherwise(0.0)
    later = days.select("lead_id", "day", "seen", "deals", "amount", F.sum(share).over(onward).alias("earned"), F.sum("deals").over(onward).alias("closing"))

    first = F.row_number().over(Window.partitionBy("lead_id", "channel").orderBy("day")) == 1
    credited = (touches.withColumn("first", first).join(later, ["lead_id", "day"])
                .groupBy("channel").agg(F.sum(F.when(F.col("first"), F.col("closing")).otherwise(0)).alias("deals"),
                                        F.sum(F.col("touches") * F.col("closing")).alias("touches"),
                                        F.sum(F.col("touches") * F.col("earned")).alias("revenue"))
                .where("deals > 0"))
    alone = later.where("seen = 0 AND deals > 0").select("deals", "amount").unionByName(won.where("lead_id IS NULL").select("deals", "amount"))
    none = alone.agg(F.sum("deals").alias("deals"), F.sum("amount").cast("double").alias("revenue")).where("deals > 0").select(
        F.lit("none").alias("channel"), "deals", F.lit(0).alias("touches"), "revenue")
    return credited.unionByName(none).select("channel", F.col("deals").cast("bigint"), F.col("touches").cast("bigint"), "revenue")
