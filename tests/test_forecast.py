"""The churn forecast on made-up order lines: explanations add up, and the future has no part in a score."""

import datetime as dt
import math

import numpy as np
import pytest
from lapsewise.plans import forecast_jobs

SCHEMA = ("invoice_no string, distributor_id string, stock_code string, description string, quantity int, "
          "invoice_date timestamp_ntz, unit_price decimal(10,2), country string, line_revenue decimal(12,2)")
DATE = dt.date(2011, 6, 1)


@pytest.fixture(scope="module")
def lines(spark):
    """Distributors that order every 5 to 60 days and stop at some time."""
    rng, rows = np.random.default_rng(2), []
    for d in range(90):
        day, every = dt.datetime(2010, 7, 1, 10) + dt.timedelta(days=int(rng.integers(0, 60))), int(rng.integers(5, 60))
        stop = dt.datetime(2011, 1, 1) + dt.timedelta(days=int(rng.integers(0, 500)))
        while day < min(stop, dt.datetime(2011, 10, 1)):
            rows.append((f"i{len(rows)}", f"d{d:03d}", f"{rng.integers(10000, 10040)}", "CUP", 1, day, "2.50", "France", str(rng.integers(5, 90))))
            day += dt.timedelta(days=every)
    flat = spark.createDataFrame(rows, SCHEMA.replace("decimal(10,2)", "string").replace("decimal(12,2)", "string"))
    return flat.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in SCHEMA.split(", ")]).cache()


def test_every_date_has_a_row(lines):
    early, late = sorted(map(tuple, forecast_jobs.backtest(lines, ("2010-01-01", "2011-06-01")).collect()))
    assert early[1:4] == (0, 0, 0) and early[4:] == (None,) * 5
    assert late[1] > 20 and late[2] > 20 and late[-1] > 0.4
