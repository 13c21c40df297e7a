"""Returned units take back the latest kept purchase, as a unit-by-unit count does."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from lapsewise.operators.returns import net_order_values

SCHEMA = ("invoice_no string, stock_code string, description string, quantity double, invoice_date timestamp_ntz, "
          "unit_price double, distributor_id string, country string")


def _unit_by_unit(rows):
    gross, back, events = defaultdict(Decimal), defaultdict(Decimal), defaultdict(list)
    for inv, code, _, qty, when, price, who, _ in set(rows):
        if who is None or price is None or not price > 0 or qty is None:
            continue
        cancelled = (inv or "").upper().startswith("C") and qty < 0
        who, cents = who.strip(), Decimal(str(price)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        if qty > 0 and not (inv or "").startswith("C"):
            gross[who, inv] += int(qty) * cents
        elif not cancelled:
            continue
        if code is not None and when is not None:
            events[who, code.upper(), price].append((when, cancelled, inv is not None and not cancelled, inv or "", int(qty), cents))
    for (who, _, _), moves in events.items():
        stack = []
        for _, cancelled, known, inv, qty, cents in sorted(moves, key=lambda m: m[:4]):
            for _ in range(abs(qty)):
                if not cancelled:
                    stack.append((inv if known else None, cents))
                elif stack:
                    inv_back, cents_back = stack.pop()
                    back[who, inv_back] += cents_back
    return {k: (v, back[k], v - back[k]) for k, v in gross.items()}


def test_returns_match_a_count_unit_by_unit(spark):
    draw = random.Random(11)
    start = dt.datetime(2011, 1, 1)
    rows = []
    for _ in range(900):
        cancelled = draw.random() < 0.4
        number = draw.choice([None, *map(str, range(100, 112))])
        rows.append((
            draw.choice("Cc") + (number or "") if cancelled else number, draw.choice(["84029e", "84029E", "1", None]), draw.choice("xy"),
            draw.choice([None, 0.0, float(draw.randrange(1, 6))]) if not cancelled else -float(draw.randrange(1, 9)),
            draw.choice([None] + [start + dt.timedelta(minutes=m) for m in range(12)]),
            draw.choice([None, float("nan"), 0.0, 1.005, 1.01, 2.5]), draw.choice([None, "a", " a", "b"]), "UK"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in net_order_values(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()}
    assert found == _unit_by_unit(rows)
    assert any(v[1] > 0 for v in found.values()) and all(0 <= v[2] <= v[0] for v in found.values())


def test_no_lines_give_no_orders(spark):
    assert net_order_values(spark.createDataFrame([], SCHEMA)).collect() == []
