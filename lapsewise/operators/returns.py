"""What orders were worth once later cancellations are taken off.

A returned unit takes back the latest purchased unit of the same distributor,
product and price that is still kept, so purchases are a stack: each purchase
puts its units on top and each return takes units from the top.  A purchase
keeps as many units as the lowest later height of the stack leaves it, which
needs running sums and minima but no loop over units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exact import rounded_price
from lapsewise.functions.text import strip_unicode
from lapsewise.operators.cleaning import brief_lines, dedupe_lines, drop_anonymous, has_bad_price

_STACK = ["distributor_id", "product", "source_price"]


def returned_lines(raw: DataFrame) -> DataFrame:
    """Cancelled lines, once each: invoice starting with C in either case and a negative quantity."""
    cancelled = F.upper("invoice_no").startswith("C") & (F.col("quantity") < 0)
    return dedupe_lines(drop_anonymous(raw).where(cancelled & ~has_bad_price()))


def net_order_values(raw: DataFrame) -> DataFrame:
    """Gross, returned and net value of each distributor's invoices.

    Lines without a product or a time count in the gross value and match no
    return.  Returned units without an earlier purchase change nothing.
    """
    bought = brief_lines(raw).withColumnRenamed("unit_price", "source_price")
    product = F.when(F.col("invoice_date").isNotNull(), F.upper("stock_code")).alias("product")
    purchases = bought.groupBy("distributor_id", product, "source_price", "invoice_date", "invoice_no").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.lit(0).alias("is_return"))
    taken = returned_lines(raw).where("stock_code IS NOT NULL AND invoice_date IS NOT NULL")
    returns = taken.groupBy(strip_unicode(F.col("distributor_id")).alias("distributor_id"), product,
                            F.col("unit_price").alias("source_price"), "invoice_date").agg(
        F.sum(F.col("quantity").cast("int").cast("long")).alias("units"), F.lit(1).alias("is_return"))

    order = ["invoice_date", "is_return", "invoice_no"]
    so_far = Window.partitionBy(*_STACK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    later = (Window.partitionBy(*_STACK).orderBy(*[F.col(c).desc() for c in order])
             .rowsBetween(Window.unboundedPreceding, -1))
    moves = purchases.unionByName(returns, allowMissingColumns=True).withColumn("balance", F.sum("units").over(so_far))
    stacked = moves.withColumn("height", F.col("balance") - F.least(F.lit(0), F.min("balance").over(so_far)))
    lowest = stacked.withColumn("lowest", F.coalesce(F.min("height").over(later), "height")).where("is_return = 0")
    kept = F.greatest(F.lit(0), F.least("units", F.col("lowest") - F.col("height") + F.col("units")))
    price = rounded_price("source_price")
    values = lowest.select("distributor_id", "invoice_no", (F.col("units") * price).alias("gross"), ((F.col("units") - kept) * price).alias("returned"))
    totals = values.groupBy("distributor_id", "invoice_no").agg(
        F.sum("gross").cast("decimal(22,2)").alias("gross_value"), F.sum("returned").cast("decimal(22,2)").alias("returned_value"))
    return totals.withColumn("net_value", (F.col("gross_value") - F.col("returned_value")).cast("decimal(22,2)"))
