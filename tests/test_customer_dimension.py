"""The customer dimension against a day-by-day walk in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from linegate.functions.names import matching_text
from linegate.jobs.customer_dimension import customer_history
from linegate.operators.dimensions import attribute_history
from tests.brute_force_files import parse_date
from tests.oracle import duck

COLUMNS = "customer_name, customer_segment, province, row_id, order_date"


def _walk(rows):
    """Rows of name, two values, order and day to rows of the dimension."""
    shown = defaultdict(dict)
    for row in rows:
        for i, text in enumerate(row[:3]):
            if key := matching_text(text):
                shown[i][key] = max(shown[i].get(key, ""), text.strip())
    days = defaultdict(lambda: defaultdict(lambda: ([], [])))
    for name, *values, order, day in rows:
        if matching_text(name) and day:
            found = days[shown[0][matching_text(name)]][day]
            for i, text in enumerate(values):
                if key := matching_text(text):
                    found[i].append((order is not None, order or 0, shown[i + 1][key]))
    want = set()
    for name, by_day in days.items():
        now, runs = [None, None], []
        for day in sorted(by_day):
            now = [max(found)[2] if found else old for found, old in zip(by_day[day], now)]
            if not runs or runs[-1][0] != now:
                runs.append((now, day))
        for (values, start), end in zip(runs, [d for _, d in runs[1:]] + [None]):
            want.add((name, *values, start, end))
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history_matches_the_walk(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck(d, f"SELECT {COLUMNS} FROM sales_target")
    for table in ("order_lines", "order_lines_2014"):
        rows = rows + [(*r[:4], parse_date(r[4])) for r in duck(d, f"SELECT {COLUMNS} FROM {table}")[1]]
    got = [tuple(r) for r in customer_history(spark, d).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == _walk(rows)


def test_made_up_moves(spark):
    """Made-up customers: a day without values, a return, tied rows and spellings."""
    rows = [
        ("Ann", "Home", "Ontario", 1, 1), (" ANN ", None, " ", 2, 2), ("ann", "home", "Quebec", 3, 3),
        ("Ann", "Home", "Ontario", 4, 4), ("Ann", "Home", "Yukon", None, 4), ("Ann", "Home", "Ontario", 4, 4),
        ("Bo", None, None, 5, 1), ("Bo", "B", None, 6, 2), ("Bo", "C", None, 6, 2), (None, "B", "Yukon", 7, 1),
        ("Cy", "B", "Yukon", 8, None), ("bo", None, "YUKON", 9, None),
    ]
    lines = spark.createDataFrame(rows, "name string, segment string, place string, id long, day int")
    got = {tuple(r) for r in attribute_history(lines, "name", ["segment", "place"], "day", "id").collect()}
    assert got == _walk(rows) == {
        ("ann", "home", "Ontario", 1, 3), ("ann", "home", "Quebec", 3, 4), ("ann", "home", "Ontario", 4, None),
        ("bo", None, None, 1, 2), ("bo", "C", None, 2, None),
    }
    assert attribute_history(lines.limit(0), "name", ["segment", "place"], "day", "id").collect() == []
