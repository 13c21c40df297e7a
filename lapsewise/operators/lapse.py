"""How distributors behave around their silences: who comes back, and whether spend falls first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exact import ratio_round
from lapsewise.operators.features import CHURN_HORIZON_DAYS, snapshot_column

SILENT_DAYS = tuple(range(30, 361, 30))
RETURN_DAYS = 90

PERIODS = 6
PERIOD_DAYS = 30
MIN_LIFESPAN_DAYS = 180


def return_after_silence(lines: DataFrame, silences: Sequence[int] = SILENT_DAYS, ahead: int = RETURN_DAYS) -> DataFrame:
    """For each length of silence, how many distributors called churned after it order in the ``ahead`` days that follow.

    Only calls whose following days are all known count.  There is a row for
    each length, also without calls.
    """
    days = lines.where("invoice_date IS NOT NULL").select("distributor_id", F.to_date("invoice_date").alias("day")).distinct()
    following = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("distributor_id").orderBy("day")))
    gap = F.datediff("next_day", "day")
    known = following.select(gap.alias("gap"), F.datediff(snapshot_column(lines), "day").alias("age"))
    counts = []
    for silent in silences:
        called = (F.col("age") > silent + ahead) & (F.col("gap").isNull() | (F.col("gap") > silent))
        counts.append(F.struct(F.lit(silent).alias("silent_days"), F.count_if(called).alias("churn_calls"),
                               F.count_if(called & (F.col("gap") <= silent + ahead)).alias("came_back")))
    rows = known.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))
    share = ratio_round(F.lit(100) * F.col("came_back"), F.col("churn_calls"), 2, out_type="decimal(10,2)")
    return rows.withColumn("came_back_pct", share)


def spend_before_last_order(summary: DataFrame, snapshot) -> DataFrame:
    """Orders and mean spend in the six 30-day periods before the last order, for churned and for active distributors.

    ``summary`` is the order summary, ``snapshot`` the reference date for
    recency.  Period 1 ends the day before the last order.  Distributors known
    for less than 180 days are left out, as they have no orders to compare.
    """
    days = summary.where("order_date IS NOT NULL").groupBy("distributor_id", "order_date").agg(F.sum("order_value").alias("spend"))
    everything = Window.partitionBy("distributor_id")
    last = days.withColumns({"last": F.max("order_date").over(everything), "first": F.min("order_date").over(everything)})
    known = last.where(F.datediff("last", "first") >= MIN_LIFESPAN_DAYS)
    period = F.ceil(F.datediff("last", "order_date") / PERIOD_DAYS)
    numbers = range(1, PERIODS + 1)
    each = known.groupBy("distributor_id", (F.datediff(snapshot, "last") > CHURN_HORIZON_DAYS).cast("int").alias("churned")).agg(
        *[F.sum(F.when(period == k, F.col("spend"))).alias(f"spend_{k}") for k in numbers])
    groups = each.groupBy("churned").agg(F.count(F.lit(1)).alias("distributors"), F.array(*[
        F.struct(F.lit(k).alias("period"), F.count(f"spend_{k}").alias("ordering"),
                 F.coalesce(F.sum(f"spend_{k}"), F.lit(0)).cast("decimal(28,2)").alias("spend")) for k in numbers]).alias("periods"))
    rows, n = groups.select("churned", "distributors", F.inline("periods")), F.col("distributors")
    return rows.select(
        "churned", "period", "distributors",
        ratio_round(F.lit(100) * F.col("ordering"), n, 2, out_type="decimal(10,2)").alias("ordering_pct"),
        ratio_round(F.col("spend"), n, 2, num_scale=2, out_type="decimal(22,2)").alias("mean_spend"))
