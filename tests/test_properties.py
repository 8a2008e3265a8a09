"""Property test: the Spark comparison equals a brute-force model of the rules on
random small inputs with null and token accounts, junk quantities, copied lines and
mixed layouts. All generated values are invented for the test."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiptally.functions.nulls import NULL_TOKENS
from shiptally.plans.extracted import reconcile_tables
from tests import fixtures as fx

ACCOUNTS = ["Acme", "Acme ", "acme", "Birch", "NA", "", None, "Grand Total"]
QUANTITIES = ["1", "2.5", " 6 ", "-1", "1e1", "inf", "1,200", "TBD", "NaN", "1d", "", None, "0"]
LEGACY_QUANTITIES = ["1", "2", "0", "-3", None, "NA", ""]
HEADERS = {
    "legacy": ["Ship To\nDealer", "Shipped", "Notes"],
    "summary": ["Invoice No", "Ship To", "New Unit"],
    "customer": ["Ship to Customer Name", "New Unit"],
    "rejected": ["Account Name", "Total Quantity"],
}
STRICT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
LENIENT = re.compile(r"[ \t\n\x0b\x0c\r]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)))[ \t\n\x0b\x0c\r]*")


def tok(v):
    return None if v in NULL_TOKENS else v


def lenient(v):
    v = tok(v)
    m = LENIENT.fullmatch(v) if v is not None else None
    return float(m.group(1)) if m else 0.0


def strict(v):
    v = tok(v)
    return None if v is None else float(v)


def model(register, sheets):
    """Brute force: every sheet against the one register, as Python loops."""
    if any(tok(q) is not None and not STRICT.fullmatch(tok(q)) for _, q in register):
        register = []
    reg = [(tok(a), strict(q)) for a, q in register]
    matched, only = Counter(), Counter()
    for sid, layout, rows in sheets:
        rows = list(dict.fromkeys(rows))
        if layout == "rejected":
            continue
        if layout == "legacy":
            canon = [(tok(r[1][0]), strict(r[1][1])) for r in rows]
        else:
            key_i, qty_i = (1, 2) if layout == "summary" else (0, 1)
            sums = {}
            for _, cells in rows:
                a = tok(cells[key_i]) if key_i < len(cells) else None
                q = cells[qty_i] if qty_i < len(cells) else None
                if a is not None:
                    sums[a] = sums.get(a, 0.0) + lenient(q)
            canon = list(sums.items())
        for a, t in canon:
            hits = [c for ra, c in reg if ra == a]
            for c in hits:
                d = None if c is None or t is None else c - t
                matched[(sid, a, c, t, d)] += 1
            if not hits:
                only[(sid, a, t)] += 1
    return matched, only


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


row = st.tuples(st.sampled_from(ACCOUNTS), st.sampled_from(QUANTITIES))
legacy_row = st.tuples(st.sampled_from(ACCOUNTS), st.sampled_from(LEGACY_QUANTITIES))


@st.composite
def inputs(draw):
    register = draw(st.lists(st.tuples(st.sampled_from(ACCOUNTS), st.sampled_from(["1", "5", "7.5", None, "NA"])), max_size=6))
    sheets = []
    for sid in range(1, draw(st.integers(1, 3)) + 1):
        layout = draw(st.sampled_from(list(HEADERS)))
        raw = draw(st.lists(legacy_row if layout == "legacy" else row, max_size=8))
        rows = []
        for i, (a, q) in enumerate(raw):
            cells = {"legacy": [a, q, "note"], "summary": ["INV1", a, q], "customer": [a, q], "rejected": [a, q]}[layout]
            if draw(st.booleans()) and layout != "legacy":
                cells = cells[:-1]
            rows.append((i + 2, tuple(cells)))
        if rows and draw(st.booleans()):
            rows.append(rows[0])
        sheets.append((sid, layout, rows))
    return register, sheets


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(inputs())
def test_comparison_equals_model(spark, case):
    register, sheets = case
    reg_df = fx.register_rows(spark, register)
    sheet_df = fx.sheets(spark, [(sid, "2025-01", HEADERS[layout]) for sid, layout, _ in sheets])
    line_rows = [(sid, r, list(c)) for sid, _, rows in sheets for r, c in rows]
    line_df = spark.createDataFrame(line_rows, fx.LINES_SCHEMA)
    got = reconcile_tables(reg_df, sheet_df, line_df).collect()
    matched = Counter(
        (r.sheet_id, r.account_name, r.ccd_quantity, norm(r.total_quantity), norm(r.difference))
        for r in got if r.sheet == "Matched Accounts"
    )
    only = Counter((r.sheet_id, r.account_name, norm(r.total_quantity)) for r in got if r.sheet == "XLSX Only Accounts")
    want_m, want_o = model(register, sheets)
    assert matched == Counter({tuple(norm(x) for x in k): v for k, v in want_m.items()})
    assert only == Counter({tuple(norm(x) for x in k): v for k, v in want_o.items()})
