"""Plain-Python statement of the CSV field and record rules, for comparison.

Written independently of the Spark expressions: a character-by-character
field splitter and straightforward rule checks. Slow, but obviously
following the rules, which is what a comparison needs.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

HEADER_NAMES = [
    "Transaction ID",
    "Date",
    "Customer ID",
    "Gender",
    "Age",
    "Product Category",
    "Quantity",
    "Price per Unit",
    "Total Amount",
]
COLUMNS = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
]


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def split(text: str, drop_leading_blanks: bool):
    """(fields, quote_ok): fields as text (None when empty)."""
    fields, quote_ok = [], True
    i, n = 0, len(text)
    while True:
        value = []
        if i < n and text[i] == '"':
            i += 1
            closed = False
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    closed = True
                    i += 1
                    break
                value.append(text[i])
                i += 1
            if not closed:
                quote_ok = False
            while i < n and text[i] != ",":
                value.append(text[i])
                i += 1
        else:
            while i < n and text[i] != ",":
                value.append(text[i])
                i += 1
        field = "".join(value)
        if drop_leading_blanks:
            field = field.lstrip(" ")
        fields.append(field if field != "" else None)
        if i < n and text[i] == ",":
            i += 1
            continue
        break
    return fields, quote_ok


def is_int(text):
    return re.fullmatch(r"[+-]?[0-9]+", text) is not None


def is_num(text):
    return re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) is not None


def money(text, precision):
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(value) >= Decimal(10) ** (precision - 2):
        return None
    return value


def ymd(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def nbytes(text):
    return 0 if text is None else len(text.encode("utf-8"))


def lenient(line: str, line_no: int):
    """('discarded'|'rejected'|'loaded', values or None)."""
    fields, quote_ok = split(clean(line, line_no), True)
    f = (fields + [None] * 9)[:9]
    if all(v is None for v in f):
        return "discarded", None
    rec = dict(zip(COLUMNS, f))
    if not quote_ok:
        return "rejected", None
    for c in ("age", "quantity"):
        if rec[c] is not None and not is_int(rec[c]):
            return "rejected", None
    for c, p in (("price_per_unit", 10), ("total_amount", 12)):
        if rec[c] is not None and (not is_num(rec[c]) or money(rec[c], p) is None):
            return "rejected", None
    for c, limit in (("transaction_id", 50), ("transaction_date", 50), ("customer_id", 50), ("gender", 10), ("product_category", 100)):
        if nbytes(rec[c]) > limit:
            return "rejected", None
    out = dict(rec)
    for c in ("age", "quantity"):
        out[c] = None if rec[c] is None else int(rec[c])
    out["price_per_unit"] = None if rec["price_per_unit"] is None else money(rec["price_per_unit"], 10)
    out["total_amount"] = None if rec["total_amount"] is None else money(rec["total_amount"], 12)
    return "loaded", [out[c] for c in COLUMNS]


def header_positions(header_line: str):
    names, _ = split(clean(header_line, 1), False)
    positions = {}
    for name, column in zip(HEADER_NAMES, COLUMNS):
        positions[column] = names.index(name) if name in names else None
    return positions, len(names)


def header_bound(line: str, positions, header_len):
    fields, quote_ok = split(clean(line, 2), False)
    rec = {c: (fields[p] if p is not None and p < len(fields) else None) for c, p in positions.items()}
    complete = quote_ok and len(fields) >= header_len
    return rec, complete


def strict(rec, complete):
    """Values or None when the record is bad."""
    if not complete:
        return None
    day = ymd(rec["transaction_date"])
    if day is None:
        return None
    for c in ("age", "quantity"):
        if rec[c] is None or not is_int(rec[c]):
            return None
    for c in ("price_per_unit", "total_amount"):
        if rec[c] is None or not is_num(rec[c]) or money(rec[c], 10) is None:
            return None
    for c, limit in (("transaction_id", 50), ("customer_id", 50), ("product_category", 50), ("gender", 10)):
        if nbytes(rec[c]) > limit:
            return None
    return [
        rec["transaction_id"],
        day,
        rec["customer_id"],
        rec["gender"],
        int(rec["age"]),
        rec["product_category"],
        int(rec["quantity"]),
        money(rec["price_per_unit"], 10),
        money(rec["total_amount"], 10),
    ]
