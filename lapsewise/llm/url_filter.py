"""URL filtering by rules and by a tree of path templates.

Allow and block rules decide the URLs they fit.  They also label examples, from
which the method judges the rest: where a path varies much, segments that seldom
repeat and have no example become a wildcard, so that paths collapse into a tree
of templates; a branch
whose share of blocked URLs does not differ significantly from what is
expected above it is merged with its siblings; and a template is rejected if
its smoothed share of blocked URLs is over one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.common import read_table, stored

#: Verdict and pattern (host, then path) of the rules.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: Levels of the tree; what lies deeper is one wildcard.
DEPTH = 3
#: A place in the path varies much if it has more different segments than this.
FEW_SEGMENTS = 10
#: There, a segment is kept as it is if it has so many URLs or an example; others become wildcards.
LEAST_URLS = 10
#: Pseudo-examples with the expected share that smooth a template's own.
PRIOR_EXAMPLES = 5.0
#: Share of blocked URLs expected where there is no example.
PRIOR_SHARE = 0.2
#: Standard errors by which a branch must differ to stand on its own.
DISTINCT = 2.0
#: Template tables up to this many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 50_000


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null.

    A rule fits its host and all subdomains, if the path starts with its path.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _joined(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a stored table, broadcast if it is small."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)


def template_verdicts(urls: DataFrame) -> DataFrame:
    """``host, s1, s2, s3, template, purity`` for every combination of raw segments.

    ``urls`` has ``host``, the raw segments and ``blocked`` (null: no label).
    Digits in segments are expected to be zeros already, which keeps this table small.
    """
    raw = [f"s{i}" for i in range(1, DEPTH + 1)]
    tree = stored(urls.groupBy("host", *raw).agg(F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")), "url-paths")
    above = ["host"]
    for level, segment in enumerate(raw, 1):
        branch = tree.groupBy(*above, segment).agg(F.sum("n").alias("own"), F.sum("labelled").alias("labelled"))
        varied = branch.groupBy(*above).agg(F.count(F.lit(1)).alias("segments"))
        own = (F.col("segments") <= FEW_SEGMENTS) | (F.col("own") >= LEAST_URLS) | (F.col("labelled") > 0)
        kept = stored(branch.join(varied, above).where(own).select(*above, segment, F.col(segment).alias(f"t{level}")), "url-segments")
        tree = stored(_joined(tree, kept, [*above, segment]).withColumn(f"t{level}", F.coalesce(f"t{level}", F.lit("*"))), "url-tree")
        above.append(f"t{level}")

    smoothed = lambda expected: (F.col("bad") + PRIOR_EXAMPLES * expected) / (F.col("labelled") + PRIOR_EXAMPLES)
    sums = lambda keys: tree.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    scores = stored(sums(["host"]).select("host", smoothed(F.lit(PRIOR_SHARE)).alias("expected")), "url-scores")
    keys = ["host"]
    for level in range(1, DEPTH + 1):
        own = ["host", *(f"t{i}" for i in range(1, level + 1))]
        share, p = F.col("bad") / F.greatest("labelled", F.lit(1)), F.greatest(F.least("expected", F.lit(0.99)), F.lit(0.01))
        apart = (F.col("labelled") > 0) & (F.abs(share - p) > DISTINCT * F.sqrt(p * (1 - p) / F.greatest("labelled", F.lit(1))))
        expected = F.when(apart, smoothed(F.col("expected"))).otherwise(F.col("expected"))
        if level == 1:  # examples in one section of a host say nothing of a section without any
            expected = F.when(F.col("labelled") == 0, PRIOR_SHARE).otherwise(expected)
        scores = stored(_joined(sums(own), scores, keys).select(*own, expected.alias("expected")), "url-scores")
        keys = own
    template = F.concat_ws("/", "host", *[F.nullif(f"t{i}", F.lit("")) for i in range(1, DEPTH + 1)])
    return stored(_joined(tree, scores, keys).select("host", *raw, template.alias("template"), F.col("expected").alias("purity")), "url-verdicts")


def filter_urls(pages: DataFrame, url: str = "url", key: str = "page_id", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per input row: ``key, host, path, rule, verdict, template, blocked_share``.

    The last two are null where a rule decided.  A null URL has an empty host
    and path.  Without labelled examples everything else is allowed.
    """
    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).withColumn("fit", match_rule(F.col("host"), F.col("path"), rules))
    segments = F.split(F.regexp_replace(F.col("path"), "[0-9]++", "0"), "/", DEPTH + 2)
    at = lambda i: F.coalesce(F.get(segments, F.lit(i)), F.lit(""))
    parts = parts.withColumns({f"s{i}": at(i) for i in range(1, DEPTH + 1)}).withColumn("blocked", F.when(F.col("fit.verdict") == "block", 1).when(F.col("fit").isNotNull(), 0))
    verdicts = template_verdicts(parts)
    raw = ["host", *(f"s{i}" for i in range(1, DEPTH + 1))]
    judged = _joined(parts, verdicts, raw)
    return judged.select(
        key, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("purity") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("fit").isNull(), F.col("template")).alias("template"), F.when(F.col("fit").isNull(), F.col("purity")).alias("blocked_share"))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every web page by its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))
