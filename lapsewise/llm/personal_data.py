"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Well-formed data is found by fixed patterns with their checks (octets, Luhn
digit, number of digits).  On top, high-recall generators propose spans that
the patterns miss, such as phone numbers without a country prefix and masked
addresses, and gradient-boosted trees judge them by format and context.  The
trees learn from what the fixed checks accept and reject; the threshold is
the least score that keeps the wanted precision on rows not trained on.

All steps are column expressions.  Patterns use possessive repeats, which a
very long run of digits or letters cannot drive into deep recursion.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.llm.common import read_table, stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # Starts only where a run starts or the last match ended: any other start fails alike.
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of candidates for the model, and the kind that an accepted one gets.
GENERATORS = {
    "number": (r"(?<![0-9A-Za-z+.])\(?[0-9]{2,5}+(?:[)\x20./-]{1,2}+[0-9]{2,5}+){1,4}+(?![0-9A-Za-z])", "phone"),
    "masked": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]{1,63}+)++", "email"),
}
#: Digits that a phone number has at least.
PHONE_DIGITS = 7
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}"
#: A number that starts with a date.
DATED = rf"^(?:{_YEAR}([-/.]){_MONTH}\1{_DAY}|(?:{_DAY}([-/.]){_MONTH}\2|{_MONTH}([-/.]){_DAY}\3){_YEAR})(?![0-9])"
PRECISION = 0.98
CONTEXT = 24

_FEATURES = {
    "digits": lambda v, b: F.length(F.regexp_replace(v, "[^0-9]", "")),
    "groups": lambda v, b: F.size(F.split(F.trim(F.regexp_replace(v, "[^0-9A-Za-z]++", " ")), " ")),
    "last_group": lambda v, b: F.length(F.regexp_extract(v, "([0-9A-Za-z]*)$", 1)),
    "dots": lambda v, b: F.length(v) - F.length(F.replace(v, F.lit("."), F.lit(""))),
    "brackets": lambda v, b: F.length(v) - F.length(F.regexp_replace(v, r"[()\[\]]", "")),
    "letters": lambda v, b: F.length(F.regexp_replace(v, "[^A-Za-z]", "")),
    "luhn": lambda v, b: luhn(v).cast("int"),
    "octets": lambda v, b: octets(v).cast("int"),
    "named": lambda v, b: F.lower(b).rlike(r"(tel|phone|call|fax|mobile|cell|contact|mail|card|visa)[^a-z]*$").cast("int"),
}


def luhn(value: Column) -> Column:
    """Whether the check digit of 14 to 19 digits is right; other characters are passed over."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    last = F.filter(F.split(F.reverse(F.right(digits, F.lit(19))), ""), lambda c: c != "")
    doubled = F.transform(last, lambda c, i: c.cast("int") * (i % 2 + 1))
    total = F.aggregate(doubled, F.lit(0), lambda sum_, d: sum_ + F.when(d > 9, d - 9).otherwise(d))
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def octets(value: Column) -> Column:
    """Whether the value is four numbers up to 255 with dots between them."""
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?"
    return value.rlike(rf"^{part}(?:(?<=[0-9])\.{part}){{3}}(?<=[0-9])$")


def well_formed(kind: Column, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (F.when(kind == "email", True).when(kind == "ip", octets(value)).when(kind == "card", luhn(value))
            .when(kind == "phone", digits.between(10, 15)).otherwise(False))


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Every match with the length of the gap before it and the gap's last characters."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(x["gap"]).alias("gap"), x["value"].alias("value"), F.right(x["gap"], F.lit(CONTEXT)).alias("before")))


def find_matches(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``row, id, kind, start, end, value, before`` of every pattern and generator match.

    ``row`` numbers the rows of ``docs``; a text without a match has one row
    without a kind.  Offsets count code points.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = PATTERNS | {k: p for k, (p, _) in GENERATORS.items()}
    arrays = []
    for kind, pattern in patterns.items():
        found = _found(body, kind, pattern)
        if kind == "email":
            found = F.when(F.contains(body, F.lit("@")), found)
        elif kind == "masked":
            found = F.when(F.lower(body).rlike(r"[\[(]at[\])]"), found)
        arrays.append(F.coalesce(found, F.slice(_found(F.lit(""), kind, pattern), 1, 0)))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.concat(*arrays).alias("found")), "matches")
    flat = rows.select("row", "id", F.inline_outer("found"))
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return flat.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).select(
        "row", "id", "kind", "start", "end", "value", "before")


def _with_features(spans: DataFrame) -> DataFrame:
    value = F.regexp_replace("value", r"^\+", "")
    return spans.withColumns({k: F.coalesce(f(value, F.col("before")), F.lit(0)).cast("double") for k, f in _FEATURES.items()})


def _forms(value: Column) -> Column:
    """A phone number with a country prefix, and the ways to write it without."""
    national = F.regexp_replace(value, r"^\+[0-9]{1,3}(?:[\x20.-]++|(?=\())", "")
    groups = F.split(F.trim(F.regexp_replace(national, "[^0-9]++", " ")), " ")
    return F.array(value, national, *[F.array_join(groups, mark) for mark in ("-", ".", " ")])


def _examples(labelled: DataFrame) -> DataFrame:
    """All labelled spans as features, with the number of spans alike in all of them as ``weight``.

    Spans of even rows have ``half`` 0, to learn from; the others set the threshold.
    """
    phone = (F.col("kind") == "phone") & F.col("well_formed")
    every = _with_features(labelled.withColumn("value", F.explode(F.when(phone, _forms(F.col("value"))).otherwise(F.array("value")))))
    return every.groupBy("label", (F.col("row") % 2).alias("half"), *_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def judge(spans: DataFrame) -> DataFrame:
    """The candidates among ``spans`` that boosted trees accept: ``row, id, kind, start, end``.

    ``spans`` has ``well_formed`` and, on generated candidates, ``apart``: no
    well-formed data is there.  Short numbers and dates are examples of what
    to reject.  A run of digits too short for a card is no example: it can be
    a phone number.  Without examples of both outcomes nothing is accepted.
    """
    nothing = spans.where("false").select("row", "id", "kind", "start", "end")
    generated = F.col("kind").isin(*GENERATORS)
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    rejected = (F.col("kind") == "number") & ((digits < PHONE_DIGITS) | F.col("value").rlike(DATED))
    candidates = spans.where(generated & F.col("apart") & ~rejected)
    unclear = (F.col("kind") == "card") & digits.between(PHONE_DIGITS, 13)
    labelled = spans.where((~generated & ~unclear) | (F.col("apart") & rejected))
    labelled = labelled.where(F.col("kind") != "email").withColumn("label", F.col("well_formed").cast("double"))
    if candidates.isEmpty():
        return nothing
    assemble = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    examples = stored(_examples(labelled), "labelled-spans")
    fit, check = (assemble.transform(examples.where(F.col("half") == k)) for k in (0, 1))
    if fit.select("label").distinct().count() < 2:
        return nothing
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5, weightCol="weight").fit(fit)
    chance = vector_to_array("probability")[1]
    # Calibration: the least score from which on the wanted share of held-out spans is right.
    steps = (model.transform(check).groupBy(F.floor(chance * 200).alias("step"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect())
    threshold, right, n = None, 0.0, 0
    for step in sorted(steps, reverse=True):
        right, n = right + step["right"], n + step["n"]
        if right < PRECISION * n:
            break
        threshold = step["step"]
    if threshold is None:
        return nothing
    kinds = F.create_map(*[F.lit(x) for k, (_, kind) in GENERATORS.items() for x in (k, kind)])
    return (model.transform(assemble.transform(_with_features(candidates))).where(F.floor(chance * 200) >= threshold)
            .select("row", "id", kinds[F.col("kind")].alias("kind"), "start", "end"))


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: ``key``, the counts ``n_email, n_ip, n_card, n_phone``
    of well-formed data, ``base_sha256`` over their spans, and all ``spans``.

    Spans are written ``kind:start:end`` in code points, the end exclusive,
    ordered by start and kind and joined by commas.  A null text is empty.
    Repeated rows each get their own result.
    """
    matches = find_matches(docs, text, key).withColumn("well_formed", well_formed(F.col("kind"), F.col("value")))
    by_start = Window.partitionBy("row").orderBy("start", "end")
    fixed_end, fixed_start = F.when(F.col("well_formed"), F.col("end")), F.when(F.col("well_formed"), F.col("start"))
    before = F.max(fixed_end).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(fixed_start).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    spans = stored(matches.withColumn("apart", (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))), "spans")
    base = spans.select("row", "id", F.when(F.col("well_formed"), F.col("kind")).alias("kind"), "start", "end", F.lit(True).alias("base"))
    every = base.unionByName(judge(spans).withColumn("base", F.lit(False)))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    item = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", F.concat_ws(":", "kind", "start", "end").alias("span"), "base"))
    listed = every.groupBy("row", "id").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS], F.array_sort(F.collect_list(item)).alias("items"))
    joined = lambda items: F.array_join(F.transform(items, lambda x: x["span"]), ",")
    return listed.select(F.col("id").alias(key), *[f"n_{k}" for k in KINDS],
                         F.sha2(joined(F.filter("items", lambda x: x["base"])).cast("binary"), 256).alias("base_sha256"), joined(F.col("items")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
