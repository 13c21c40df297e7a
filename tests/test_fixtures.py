"""Hand-sized cases for the cleaning, feature and statistics rules.

All invoice lines, IDs and countries below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewise.functions.ranking import global_rank, ntile_of_rank
from lapsewise.operators import cleaning, prep, reports, scoring, segments
from lapsewise.schemas import RAW_COLUMNS

RAW_SCHEMA = ("invoice_no string, stock_code string, description string, quantity double, "
              "invoice_date timestamp_ntz, unit_price double, distributor_id string, country string")
T0 = dt.datetime(2011, 12, 9, 10, 0)
BASE = ("100", "AA1", "Mug", 2.0, T0, 10.0, "D1", "France")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _with(**changes):
    row = dict(zip(RAW_COLUMNS, BASE))
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


@pytest.mark.parametrize("change,kept", [
    ({}, True), ({"distributor_id": None}, False), ({"invoice_no": "C100"}, False),
    ({"invoice_no": "c100"}, True), ({"invoice_no": None}, True), ({"quantity": 0.0}, False),
    ({"quantity": -1.0}, False), ({"quantity": None}, False), ({"unit_price": 0.0}, False),
    ({"unit_price": -1.0}, False), ({"unit_price": None}, False),
    ({"unit_price": float("nan")}, False), ({"unit_price": 0.001}, True),
])
def test_cleaning_rules(spark, change, kept):
    out = cleaning.clean_lines(_raw(spark, [_with(**change)]))
    assert out.count() == (1 if kept else 0)


def test_clean_and_quarantine_partition_the_raw_rows(spark):
    rows = [_with(), _with(), _with(distributor_id=" D1 "), _with(invoice_no="C1"),
            _with(quantity=None), _with(unit_price=float("nan")), _with(distributor_id=None)]
    raw = _raw(spark, rows)
    clean = cleaning.clean_lines(raw)
    rejected = cleaning.quarantine_lines(raw)
    assert clean.count() + rejected.count() == raw.count()
    # Padding differences survive dedupe; both rows end up as D1.
    assert sorted(r[0] for r in clean.select("distributor_id").collect()) == ["D1", "D1"]
    reasons = sorted(r[0] for r in rejected.select("reason").collect())
    assert reasons == ["bad_price", "bad_quantity", "cancellation", "duplicate", "missing_distributor"]


def test_price_rounding_and_description(spark):
    long_text = "x" * 300
    rows = [_with(unit_price=0.001), _with(invoice_no="101", description=None),
            _with(invoice_no="102", description="\tMug　 "),
            _with(invoice_no="103", description=long_text)]
    lines = cleaning.price_lines(cleaning.clean_lines(_raw(spark, rows)))
    got = {r["invoice_no"]: r for r in lines.collect()}
    assert float(got["100"]["unit_price"]) == 0.0 and float(got["100"]["line_revenue"]) == 0.0
    assert got["101"]["description"] == "UNKNOWN"
    assert got["102"]["description"] == "Mug"
    assert len(got["103"]["description"]) == 255


FEATURE_ROWS = [
    ("D1", "100", "2011-12-09", "AA1", 2, 10), ("D1", "100", "2011-12-09", "AB2", 1, 5),
    ("D1", "101", "2011-12-09", "AA1", 1, 15), ("D1", "102", "2011-08-11", "AA3", 2, 10),
    ("D2", "200", "2011-09-11", "BB1", 3, 10), ("D3", "300", "2011-09-10", "CC1", 4, 10),
    ("D4", "400", "2011-06-13", "DD1", 5, 10), ("D4", "401", "2011-06-12", "DE1", 2, 10),
    ("D5", "500", "2011-06-12", "EE1", 1, 10), ("D6", "600", "2011-11-30", "FF1", 5, 10),
    ("D6", "600", "2011-11-29", "FF2", 3, 10),
]

EXPECTED = {  # recency, freq, monetary, avg, gap std, gap mean, skus, cats, last, prev, trend, life, churned
    "D1": (1, 3, 60, 20, 60, 60, 3, 2, 40, 20, 1, 120, 0),
    "D2": (90, 1, 30, 30, 0, 0, 1, 1, 30, 0, 0, 0, 0),
    "D3": (91, 1, 40, 40, 0, 0, 1, 1, 0, 40, -1, 0, 1),
    "D4": (180, 2, 70, 35, 0, 1, 2, 2, 0, 50, -1, 1, 1),
    "D5": (181, 1, 10, 10, 0, 0, 1, 1, 0, 0, 0, 0, 1),
    "D6": (10, 1, 80, 40, 0, 1, 2, 1, 80, 0, 0, 1, 0),
}


def _feature_lines(spark):
    rows = [(d, i, "x", q, dt.datetime.fromisoformat(day + " 12:00"), float(p), "France", c)
            for d, i, day, c, q, p in FEATURE_ROWS]
    df = spark.createDataFrame(rows, "distributor_id string, invoice_no string, description string, "
                               "quantity int, invoice_date timestamp_ntz, unit_price double, "
                               "country string, stock_code string")
    return cleaning.price_lines(df)


def test_segment_rules_on_all_score_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame([(str(i), *t) for i, t in enumerate(triples)],
                               "distributor_id string, r_score int, f_score int, m_score int")
    got = {tuple(r[1:4]): r["rfm_segment"] for r in segments.rfm_segments(df).collect()}

    def expect(r, f, m):
        if r >= 4 and f >= 4 and m >= 4:
            return "Champions"
        if r >= 3 and f >= 3:
            return "Loyal"
        if r >= 4 and f <= 2:
            return "New Distributor"
        if r <= 2 and f >= 3:
            return "At Risk"
        if r <= 2 and f <= 2 and m <= 2:
            return "Lost"
        return "Needs Attention"
    assert all(got[t] == expect(*t) for t in triples)


@pytest.mark.parametrize("n", [1, 4, 5, 7, 11, 59])
def test_ntile_matches_sql(spark, n):
    df = spark.createDataFrame([(str(i).zfill(3), i % 3) for i in range(n)], "distributor_id string, v int")
    ranked = global_rank(df, [F.col("v"), F.col("distributor_id")], "rank", num_partitions=3)
    tiles = ranked.withColumn("t", ntile_of_rank(F.col("rank"), F.lit(n), 5)).orderBy("rank")
    got = [r["t"] for r in tiles.collect()]
    b, e = divmod(n, 5)
    expected = []
    for t in range(1, 6):
        expected += [t] * (b + (1 if t <= e else 0))
    assert got == expected


def test_quartiles_and_caps(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 100])],
                               "distributor_id string, x double")
    caps = prep.fit_caps(df, ["x"])
    q1, q3, lo, hi = caps.bounds["x"]
    assert (q1, q3) == (1.75, 27.25)
    out = sorted(r[0] for r in caps.transform(df).select("x").collect())
    assert out == [1, 2, 3, 65.5]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([([float(v)],) for v in [1, 2, 3, 5, 9]], "features array<double>")
    s = prep.fit_scaler(df, width=1)
    assert s.means == [4.0] and abs(s.stds[0] - 2.8284271) < 1e-6


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0, float(v)) for v in [0, 1, 2, 3, 4]], "churned int, x double")
    h = reports.density_histograms(df, ["x"], bins=2).orderBy("bin").collect()
    assert [(r["bin_start"], r["bin_end"], r["density"]) for r in h] == [(0, 2, 0.2), (2, 4, 0.3)]
    df2 = spark.createDataFrame([(0, 3.0), (0, 3.0)], "churned int, x double")
    h2 = reports.density_histograms(df2, ["x"], bins=2).orderBy("bin").collect()
    assert [(r["bin_start"], r["bin_end"], r["density"]) for r in h2] == [(2.5, 3, 0), (3, 3.5, 2)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    got = {(r[0], r[1]): r[2] for r in reports.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] == 1.0


def test_exact_auc_with_ties(spark):
    rows = [("m", str(i), lab, p, 1) for i, (lab, p) in enumerate(
        [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.2)])]
    df = spark.createDataFrame(rows, "model string, distributor_id string, label int, "
                               "p_churn double, prediction int")
    auc = scoring.roc_auc(df).first()["roc_auc"]
    assert abs(auc - 0.8333333333) < 1e-9


def test_split_sizes_and_folds(spark):
    df = spark.createDataFrame([(f"d{i}", i % 3 == 0) for i in range(101)], "distributor_id string, l boolean")
    df = df.select("distributor_id", F.col("l").cast("int").alias("label"))
    split = prep.train_test_split(df)
    assert split.filter("split = 'test'").count() == 21
    again = prep.train_test_split(df.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())
    folds = prep.stratified_folds(df).groupBy("label", "fold").count().collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in by_class.values())
    val = prep.validation_split(df)
    assert val.filter("part = 'validation'").count() == 11
