"""Cleaning raw invoice lines into order lines, and the distributor dimension.

The cleaning rules run in a fixed order: drop anonymous lines, drop
cancellations (invoice starting with upper-case ``C``), keep positive
quantities, keep positive prices, drop exact duplicates, then normalise.
Dedupe happens *before* trimming, so rows that differ only in padding
stay separate lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.exact import PRICE_EXACT, exact_price, rounded_price
from lapsewise.functions.text import strip_unicode
from lapsewise.schemas import DISTRIBUTOR_COLUMNS, ORDER_LINE_COLUMNS, RAW_COLUMNS

DESCRIPTION_FILL = "UNKNOWN"
DESCRIPTION_MAX = 255

#: Parts that the lines of one split of the files are dealt to, so that a part fits into a task's memory.
PARTS_PER_SPLIT = 12
#: Bytes of the digest that tells lines apart.
KEY_BYTES = 16

# Rule names, in the order they are applied.
RULES = ("missing_distributor", "cancellation", "bad_quantity", "bad_price", "duplicate")


def is_cancellation(prefix: str = "C") -> Column:
    """Invoice starts with ``prefix`` (case-sensitive); null invoices are kept."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def has_bad_quantity() -> Column:
    return ~F.coalesce(F.col("quantity") > 0, F.lit(False))


def has_bad_price() -> Column:
    """Null, NaN (which Spark orders above every number) or not positive."""
    return ~F.coalesce((F.col("unit_price") > 0) & ~F.isnan("unit_price"), F.lit(False))


def drop_anonymous(df: DataFrame) -> DataFrame:
    return df.filter(F.col("distributor_id").isNotNull())


def drop_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    return df.filter(~is_cancellation(prefix))


def keep_positive_quantity(df: DataFrame) -> DataFrame:
    return df.filter(~has_bad_quantity())


def keep_positive_price(df: DataFrame) -> DataFrame:
    return df.filter(~has_bad_price())


def by_invoice(raw: DataFrame) -> DataFrame:
    """Raw lines with those of an invoice together, in more parts the more is read.

    The lines of an invoice share most of their values, so they take little room
    on the way, and what is then summed up per invoice needs no further exchange.
    """
    return dealt_by(raw, "invoice_no")


def dealt_by(lines: DataFrame, column: str) -> DataFrame:
    """Lines as they were read, with those of equal ``column`` together, in more parts the more is read."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(parts, PARTS_PER_SPLIT * lines.rdd.getNumPartitions()), column)


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one row of each group equal in all eight raw values."""
    return by_invoice(df).dropDuplicates(RAW_COLUMNS)


def line_key() -> Column:
    """Digest of all eight raw values, the same for two lines exactly if they are equal in each.

    Null values are left out, under names that stay; times keep their full precision.
    """
    exact = [F.col(c).cast("string").alias(c) if c == "invoice_date" else F.col(c) for c in RAW_COLUMNS]
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256)), 1, KEY_BYTES)


def normalize_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim the ID, make quantity whole, fill, trim and cut the description; ``keep`` names further columns."""
    desc = strip_unicode(F.coalesce(F.col("description"), F.lit(DESCRIPTION_FILL)))
    return df.select(
        "invoice_no", "stock_code",
        F.substring(desc, 1, DESCRIPTION_MAX).alias("description"),
        F.col("quantity").cast("int").alias("quantity"),
        "invoice_date", "unit_price",
        strip_unicode(F.col("distributor_id")).alias("distributor_id"),
        "country", *keep,
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """All cleaning rules in order; ``unit_price`` stays unrounded."""
    return normalize_lines(valid_lines(raw))


def valid_lines(raw: DataFrame) -> DataFrame:
    """The lines that pass all rules, once each, with their raw values."""
    return dedupe_lines(passing_lines(raw))


def passing_lines(raw: DataFrame) -> DataFrame:
    """The lines that pass the rules for single lines, with all their copies."""
    df = drop_anonymous(raw)
    df = drop_cancellations(df)
    df = keep_positive_quantity(df)
    return keep_positive_price(df)


def brief_lines(raw: DataFrame) -> DataFrame:
    """Clean lines without description and country, for what is summed up from them.

    A hash of both still tells lines apart.  It takes a fraction of their room on
    the way, so that tasks can hold the lines that they deal out.
    """
    texts = ["description", "country"]
    text = F.xxhash64(*[part for c in texts for part in (F.col(c), F.col(c).isNull())])  # the hash leaves out null values
    lines = by_invoice(passing_lines(raw).withColumn("text", text).drop(*texts)).dropDuplicates()
    return lines.select("invoice_no", "stock_code", F.col("quantity").cast("int").alias("quantity"), "invoice_date", "unit_price",
                        strip_unicode(F.col("distributor_id")).alias("distributor_id"))


def loaded_lines(raw: DataFrame) -> DataFrame:
    """Order lines as they are stored: with the ``line_key`` that finds a line delivered
    again, and the ``exact_price`` that the distributors' revenue is summed from."""
    clean = normalize_lines(valid_lines(raw).withColumn("line_key", line_key()), keep=["line_key"])
    return price_lines(clean.withColumn("exact_price", F.col("unit_price")), keep=["line_key", "exact_price"])


def first_failed_rule() -> Column:
    """Name of the first row-level rule a raw line fails, or null."""
    return (F.when(F.col("distributor_id").isNull(), F.lit("missing_distributor"))
            .when(is_cancellation(), F.lit("cancellation"))
            .when(has_bad_quantity(), F.lit("bad_quantity"))
            .when(has_bad_price(), F.lit("bad_price")))


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Every raw line cleaning removes, once, with the first rule it fails.

    Extra copies of a line that passes the row rules are reported as
    ``duplicate``; one copy of each group is kept by cleaning and is not
    reported.  Lines are dealt by invoice, so a hot distributor does not
    concentrate in one task.
    """
    tagged = raw.withColumn("reason", first_failed_rule())
    rejected = tagged.filter(F.col("reason").isNotNull())
    passing = tagged.filter(F.col("reason").isNull()).drop("reason")
    extra = (by_invoice(passing).groupBy(*RAW_COLUMNS).count()
             .filter(F.col("count") > 1)
             .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("count"))))
             .select(*RAW_COLUMNS, F.lit("duplicate").alias("reason")))
    return rejected.unionByName(extra)


def price_lines(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order-line fact: price stored at 2 places, ``line_revenue = qty x price``."""
    return with_revenue(clean).select(*ORDER_LINE_COLUMNS, *keep)


def with_revenue(clean: DataFrame) -> DataFrame:
    """Clean lines with the price at 2 places and the ``line_revenue``."""
    revenue = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return clean.withColumn("unit_price", rounded_price("unit_price")).withColumn("line_revenue", revenue.cast("decimal(12,2)"))


def distributor_dimension(clean: DataFrame) -> DataFrame:
    """One row per distributor: modal country (ties to the smallest), first and
    last dates, distinct invoices and revenue from the unrounded prices."""
    revenue = F.col("quantity").cast("decimal(10,0)") * exact_price("unit_price").cast(PRICE_EXACT)
    return (clean.groupBy("distributor_id").agg(
        F.mode("country", True).alias("country"),
        F.to_date(F.min("invoice_date")).alias("first_seen_date"),
        F.to_date(F.max("invoice_date")).alias("last_seen_date"),
        F.count_distinct("invoice_no").cast("int").alias("total_orders"),
        F.round(F.sum(revenue), 2).cast("decimal(12,2)").alias("total_revenue"),
    ).select(*DISTRIBUTOR_COLUMNS))


def key_violations(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Orphan lines, duplicate registry keys and null registry keys.

    Orphans are counted per distributor first, so the anti join sees one row
    per distributor instead of every line.
    """
    per_dist = lines.groupBy("distributor_id").agg(F.count(F.lit(1)).alias("n"))
    keys = registry.select("distributor_id").filter(F.col("distributor_id").isNotNull()).distinct()
    orphans = (per_dist.join(keys, "distributor_id", "left_anti")
               .select(F.lit("orphan_line").alias("check"), "distributor_id", "n"))
    reg_counts = registry.groupBy("distributor_id").agg(F.count(F.lit(1)).alias("n"))
    dups = (reg_counts.filter(F.col("distributor_id").isNotNull() & (F.col("n") > 1))
            .select(F.lit("duplicate_key").alias("check"), "distributor_id", "n"))
    nulls = (reg_counts.filter(F.col("distributor_id").isNull() & (F.col("n") > 0))
             .select(F.lit("null_key").alias("check"), "distributor_id", "n"))
    return orphans.unionByName(dups).unionByName(nulls)


def cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows before, after and removed, in one row."""
    tagged = (raw.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(clean.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return (tagged.agg(F.sum("b").cast("long").alias("rows_before"),
                       F.sum("a").cast("long").alias("rows_after"))
            .na.fill(0)
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))


def load_summary(lines: DataFrame, distributors: DataFrame) -> DataFrame:
    """Distributor count, order-line count and invoice date range of a load."""
    tagged = (distributors.select(F.lit(1).alias("d"), F.lit(0).alias("l"),
                                  F.lit(None).cast("timestamp_ntz").alias("ts"))
              .unionByName(lines.select(F.lit(0).alias("d"), F.lit(1).alias("l"),
                                        F.col("invoice_date").alias("ts"))))
    return tagged.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distributors"),
                      F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("order_rows"),
                      F.min("ts").alias("min_invoice_date"),
                      F.max("ts").alias("max_invoice_date"))


def top_countries(distributors: DataFrame, k: int = 5) -> DataFrame:
    """Countries with the most distinct distributors (null is its own group)."""
    return (distributors.groupBy("country")
            .agg(F.count_distinct("distributor_id").alias("dist_count"))
            .orderBy(F.desc("dist_count"), F.asc_nulls_last("country"))
            .limit(k))
