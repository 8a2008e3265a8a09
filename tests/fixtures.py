"""Small input tables built in the tests, with the same schemas as the real inputs.

Every account, quantity and header here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 2, 1, tzinfo=UTC)

REGISTER_SCHEMA = (
    "upload_id bigint, line_no bigint, period string, account_name string, "
    "ccd_quantity string, dealer_code string, region string, uploaded_at timestamp"
)
SHEETS_SCHEMA = (
    "sheet_id bigint, period string, source_path string, sheet_name string, "
    "header array<string>, extracted_at timestamp"
)
LINES_SCHEMA = "sheet_id bigint, row_no bigint, cells array<string>"
FILES_SCHEMA = "path string, period string, modified_at timestamp, length bigint, content binary"


def register_rows(spark, lines, upload_id=1, period="2025-01", uploaded_at=T0):
    rows = [
        (upload_id, i, period, acct, qty, "D1", "R00", uploaded_at)
        for i, (acct, qty) in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, REGISTER_SCHEMA)


def sheets(spark, specs):
    """``specs``: (sheet_id, period, header[, extracted_at])."""
    rows = []
    for spec in specs:
        sid, period, header = spec[:3]
        at = spec[3] if len(spec) > 3 else T0
        rows.append((sid, period, f"invoices/{sid}.xlsx", "Sheet1", header, at))
    return spark.createDataFrame(rows, SHEETS_SCHEMA)


def lines(spark, sheet_id, cell_rows, first_row=2):
    rows = [(sheet_id, first_row + i, list(c)) for i, c in enumerate(cell_rows)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def files(spark, items, period="2025-01"):
    rows = [(path, period, T0, len(content), bytearray(content)) for path, content in items]
    return spark.createDataFrame(rows, FILES_SCHEMA)


# The hand fixtures: a register, a legacy invoice and a summary invoice.
HAND_REGISTER = [
    ("Acme", "10"),
    ("Birch", "5"),
    ("Birch", "7"),
    ("Cedar", None),
    ("Register Only", "3"),
    (None, "2"),
]
HAND_LEGACY = [
    ("Acme", "4"),
    ("Acme", "10"),
    ("Birch", "5"),
    ("Birch", None),
    ("Cedar", "1"),
    ("acme", "9"),
    ("Dune", "2"),
    ("Dune", "2"),
    (None, "6"),
]
HAND_SUMMARY = [
    ("Acme", "4"),
    ("Acme", " 6 "),
    ("Birch", "2.5"),
    ("Birch", "1,200"),
    ("Birch", "-1"),
    ("Cedar", "1e1"),
    ("Dune", "TBD"),
    ("Dune", None),
    ("Dune", "NaN"),
    ("Dune", "1d"),
    ("Acme ", "1"),
    ("Grand Total", "99"),
    (None, "8"),
]
