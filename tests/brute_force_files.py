"""A plain-Python, brute-force version of export-file handling, used as a test oracle.

It follows the written rules directly (stdlib decoding and CSV reader), independently of
the Spark code paths under test."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
TARGET = [
    "row_id", "order_id", "order_date", "order_priority", "order_quantity", "sales", "discount",
    "ship_mode", "profit", "unit_price", "shipping_cost", "customer_name", "province", "region",
    "customer_segment", "product_category", "product_sub_category", "product_name",
    "product_container", "product_base_margin", "ship_date",
]
DECIMALS = {"sales", "discount", "profit", "unit_price", "shipping_cost", "product_base_margin"}


def land(content: bytes) -> str:
    return content.decode("utf-8", errors="replace").replace("\r\n", "\n").replace("\r", "\n")


def records(content: bytes) -> tuple[list[str], list[list[str]]]:
    t = land(content)
    if t.startswith("﻿"):
        t = t[1:]
    rows = [r for r in csv.reader(io.StringIO(t)) if r != []]
    if not rows:
        return [], []
    return rows[0], rows[1:]


def norm_name(n: str) -> str:
    return n.strip().lower().replace(" ", "_").replace("-", "_")


def parse_date(s):
    if s is None:
        return None
    t = s.strip(" \t")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def to_float(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def to_int(s, bits):
    try:
        v = int(s.strip())
    except (AttributeError, ValueError):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_dec(s):
    try:
        d = decimal.Decimal(s.strip()).quantize(decimal.Decimal("1e-10"), rounding=decimal.ROUND_HALF_UP)
    except (AttributeError, decimal.InvalidOperation):
        return None
    return d if abs(d) < decimal.Decimal(10) ** 18 else None


def file_verdict(content: bytes):
    header, data = records(content)
    names = [norm_name(h) for h in header]
    header_ok = len(set(names)) == len(names) and set(names) == set(TARGET)
    malformed = sum(1 for r in data if len(r) != len(header))
    out = {"header_ok": header_ok, "malformed_records": malformed, "counts": None, "accepted": False, "lines": []}
    if not header_ok or malformed:
        return out
    counts = [0, 0, 0, 0]
    lines = []
    for r in data:
        v = {n: (None if x in NULL_TOKENS else x) for n, x in zip(names, r)}
        od, sd = parse_date(v["order_date"]), parse_date(v["ship_date"])
        disc = to_float(v["discount"])
        counts[0] += od is None
        counts[1] += sd is None
        counts[2] += not (disc is not None and disc == disc and 0 <= disc <= 1)
        counts[3] += od is not None and sd is not None and sd < od
        typed = []
        for c in TARGET:
            x = v[c]
            if c in ("order_date", "ship_date"):
                typed.append(parse_date(x))
            elif c in DECIMALS:
                typed.append(to_dec(x))
            elif c == "order_quantity":
                typed.append(to_int(x, 32))
            elif c in ("row_id", "order_id"):
                typed.append(to_int(x, 64))
            else:
                typed.append(x)
        lines.append(tuple(typed))
    out["counts"] = counts
    out["accepted"] = counts == [0, 0, 0, 0]
    out["lines"] = lines if out["accepted"] else []
    return out
