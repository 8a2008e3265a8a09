"""The comparison rules on small invented inputs with known answers."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiptally.functions import sql
from shiptally.functions.nulls import NULL_TOKENS
from shiptally.functions.numbers import total
from shiptally.operators import compare as cmp
from shiptally.operators import invoice as inv
from shiptally.operators import register as reg
from shiptally.operators.layouts import classify_sheets
from shiptally.plans.extracted import compare_sheets, reconcile_tables
from tests import fixtures as fx


def _values(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(F.expr(rule("v"))).collect()]


def test_line_breaks_after_a_number(spark):
    raw = ["12\n", "12\u0085", "12\u2028", "12"]
    assert _values(spark, raw, sql.strict_number) == [None, None, None, 12.0]
    assert _values(spark, raw, sql.is_bad_strict) == [True, True, True, False]
    assert _values(spark, raw, sql.lenient_number) == [12.0, 0.0, 0.0, 12.0]


def test_lenient_numbers(spark):
    raw = [" 6 ", "1e1", "-1", "inf", "-Infinity", "2.5", ".5", "1.", "+3",
           "1,200", "$5", "(3)", "1d", "TBD", "NaN", None, "", "1e", "0x10"]
    got = _values(spark, raw, sql.lenient_number)
    want = [6.0, 10.0, -1.0, float("inf"), float("-inf"), 2.5, 0.5, 1.0, 3.0,
            0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert got == want


def test_strict_numbers(spark):
    raw = ["12", "-1.5", "2e3", ".5", None, "ten", "1,200", " 12", "12 units", "inf", "NaN"]
    assert _values(spark, raw, sql.strict_number) == [12.0, -1.5, 2000.0, 0.5] + [None] * 7
    bad = _values(spark, raw, sql.is_bad_strict)
    assert bad == [False, False, False, False, False, True, True, True, True, True, True]


def test_null_tokens(spark):
    got = _values(spark, list(NULL_TOKENS) + ["Acme", " NA", "na"], sql.null_if_token)
    assert got == [None] * len(NULL_TOKENS) + ["Acme", " NA", "na"]


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("Ship To\nDealer", "Ship To Dealer"),
        (" Shipped ", "Shipped"),
        ("Ship To  \nDealer", "Ship To   Dealer"),
        ("\tNew Unit \r", "New Unit"),
        ("New\r\nUnit", "New\r Unit"),
        ("2024", "2024"),
        (None, None),
    ],
)
def test_header_cleaning(spark, raw, clean):
    assert _values(spark, [raw], sql.clean_label) == [clean]
    assert _values(spark, [clean], sql.clean_label) == [clean]


@pytest.mark.parametrize(
    "header, layout, key, qty",
    [
        (["Ship To\nDealer", " Shipped "], "legacy", 0, 1),
        (["Ship To", "New\nUnit", "2024"], "summary", 0, 1),
        (["Ship To Dealer", "Shipped", "Ship To", "New Unit"], "legacy", 0, 1),
        (["Ship To", "Ship to Customer Name", "New Unit"], "summary", 0, 2),
        (["Ship To", "New Unit", "Total Quantity"], "summary", 0, 1),
        (["Invoice No", "Ship to\nCustomer Name", "New Unit", None], "customer", 1, 2),
        (["Ship To \nDealer", "Shipped"], "rejected", None, None),
        (["Ship To Customer Name", "New Unit"], "rejected", None, None),
        (["Ship To Dealer", "New Unit"], "rejected", None, None),
        (["Account Name", "Total Quantity"], "rejected", None, None),
        (["Ship To", "New Unit", "Ship To"], "summary", 0, 1),
    ],
)
def test_layout_detection(spark, header, layout, key, qty):
    df = fx.sheets(spark, [(1, "2025-01", header)])
    row = classify_sheets(df).select("layout", "key_column", "quantity_column").first()
    assert tuple(row) == (layout, key, qty)


def _hand(spark, layout):
    header = {
        "legacy": ["Ship To Dealer", "Shipped"],
        "summary": ["Ship To", "New Unit"],
        "customer": ["Ship to Customer Name", "New Unit"],
    }[layout]
    cells = fx.HAND_LEGACY if layout == "legacy" else fx.HAND_SUMMARY
    return (
        fx.register_rows(spark, fx.HAND_REGISTER),
        fx.sheets(spark, [(1, "2025-01", header)]),
        fx.lines(spark, 1, cells),
    )


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


MATCHED_COLS = ["account_name", "ccd_quantity", "total_quantity", "difference"]
ONLY_COLS = ["account_name", "total_ccd_value"]


def test_hand_legacy(spark):
    matched, only = compare_sheets(*_hand(spark, "legacy"))
    assert _bag(matched, MATCHED_COLS) == Counter(
        [
            ("Acme", 10.0, 4.0, 6.0),
            ("Acme", 10.0, 10.0, 0.0),
            ("Birch", 5.0, 5.0, 0.0),
            ("Birch", 7.0, 5.0, 2.0),
            ("Birch", 5.0, None, None),
            ("Birch", 7.0, None, None),
            ("Cedar", None, 1.0, None),
            (None, 2.0, 6.0, -4.0),
        ]
    )
    assert _bag(only, ONLY_COLS) == Counter([("acme", 9.0), ("Dune", 2.0), ("Dune", 2.0)])


def test_null_key_is_invoice_only_without_register_null(spark):
    register = [r for r in fx.HAND_REGISTER if r[0] is not None]
    _, sheets, lines = _hand(spark, "legacy")
    _, only = compare_sheets(fx.register_rows(spark, register), sheets, lines)
    assert (None, 6.0) in _bag(only, ONLY_COLS)


@pytest.mark.parametrize("layout", ["summary", "customer"])
def test_hand_summed(spark, layout):
    matched, only = compare_sheets(*_hand(spark, layout))
    assert _bag(matched, MATCHED_COLS) == Counter(
        [
            ("Acme", 10.0, 10.0, 0.0),
            ("Birch", 5.0, 1.5, 3.5),
            ("Birch", 7.0, 1.5, 5.5),
            ("Cedar", None, 10.0, None),
        ]
    )
    assert _bag(only, ONLY_COLS) == Counter(
        [("Acme ", 1.0), ("Dune", 0.0), ("Grand Total", 99.0)]
    )


def test_register_rejects_upload_and_drops_copies(spark):
    good = fx.register_rows(spark, [("A", "1"), ("B", "2")], upload_id=1)
    bad = fx.register_rows(spark, [("C", "3"), ("D", "ten"), ("E", "12 units")], upload_id=2)
    rows = good.unionByName(good).unionByName(bad)
    values = reg.register_values(rows)
    assert sorted(r.account_name for r in values.collect()) == ["A", "B"]
    assert [tuple(r) for r in reg.rejected_uploads(rows).collect()] == [(2, "ten")]


def test_bad_shipped_rejects_legacy_sheet(spark):
    sheets = fx.sheets(spark, [(1, "2025-01", ["Ship To Dealer", "Shipped"])])
    lines = fx.lines(spark, 1, [("A", "1"), ("B", "three")])
    cells = inv.accepted_cells(inv.without_bad_sheets(sheets, lines), lines)
    assert inv.legacy_lines(cells).count() == 0
    assert inv.canonical_rows(sheets, lines).count() == 0
    bad = inv.bad_legacy_sheets(inv.line_cells(sheets, lines))
    assert [tuple(r) for r in bad.collect()] == [(1, "three")]


def test_repeated_lines_count_once_and_short_rows_read_null(spark):
    sheets = fx.sheets(spark, [(1, "2025-01", ["Ship To", "New Unit"])])
    lines = spark.createDataFrame(
        [(1, 2, ["A", "5"]), (1, 2, ["A", "5"]), (1, 3, ["A"]), (1, 4, ["B", "1", "x"])],
        fx.LINES_SCHEMA,
    )
    totals = inv.summed_totals(inv.line_cells(sheets, lines))
    assert {r.account_name: r.total_quantity for r in totals.collect()} == {"A": 5.0, "B": 1.0}


def test_salted_join_equals_plain_join(spark, data_root):
    from shiptally.sources.tables import extracted_inputs

    rows, sheets, lines = extracted_inputs(spark, f"{data_root}/sf0.001")
    canonical = inv.canonical_rows(sheets, lines)
    register = reg.register_values(rows)
    plain = cmp.compare(canonical, register, hot_key_rows=None)
    salted = cmp.compare(canonical, register, hot_key_rows=0, salt_buckets=5)
    every = cmp.compare(canonical, register, all_hot=True, salt_buckets=3)
    for a, b, c in zip(plain, salted, every):
        cols = a.columns
        assert _bag(a, cols) == _bag(b, cols) == _bag(c, cols)


def test_report_of_one_join_equals_both_outputs(spark, data_root):
    from shiptally.sources.tables import extracted_inputs

    rows, sheets, lines = extracted_inputs(spark, f"{data_root}/odd")
    canonical, register = inv.canonical_rows(sheets, lines), reg.register_values(rows)
    want = cmp.report_rows(*cmp.compare(canonical, register), ["period", "sheet_id"])
    for options in ({}, {"all_hot": True, "salt_buckets": 3}):
        assert _bag(cmp.compare_report(canonical, register, **options), want.columns) == _bag(want, want.columns)


def test_lines_that_differ_in_other_cells_only_are_no_copies(spark):
    sheets = spark.createDataFrame(
        [(1, "2025-01", ["Ship To Dealer", "Shipped", "Notes", "Model"])], "sheet_id bigint, period string, header array<string>"
    )
    rows = [["A", "1", "x", None], ["A", "1", None, "x"], ["A", "1", "x"], ["A", "1", "x", None]]
    lines = spark.createDataFrame([(1, 2, cells) for cells in rows], "sheet_id bigint, row_no bigint, cells array<string>")
    assert inv.line_cells(sheets, lines).count() == 3


def test_every_canonical_row_is_matched_or_invoice_only(spark, data_root):
    from shiptally.sources.tables import extracted_inputs

    rows, sheets, lines = extracted_inputs(spark, f"{data_root}/odd")
    canonical = inv.canonical_rows(sheets, lines)
    register = reg.register_values(rows)
    matched, only = cmp.compare(canonical, register)
    keys = ["period", "sheet_id", "account_name", "total_quantity"]
    matched_rows = set(matched.select(*keys).distinct().collect())
    only_rows = set(
        only.select("period", "sheet_id", "account_name", F.col("total_ccd_value").alias("total_quantity"))
        .distinct()
        .collect()
    )
    canon_rows = set(canonical.select(*keys).distinct().collect())
    assert not (matched_rows & only_rows)
    assert matched_rows | only_rows == canon_rows


def test_period_batch_is_union_of_single_period_runs(spark, data_root):
    from shiptally.sources.tables import extracted_inputs

    rows, sheets, lines = extracted_inputs(spark, f"{data_root}/sf0.001")
    whole = cmp.report_rows(
        *cmp.compare(inv.period_canonical_rows(sheets, lines), reg.register_values(rows), ("period",), ()),
        ["period"],
    )
    parts = Counter()
    for (period,) in sheets.select("period").distinct().collect():
        s = sheets.where(F.col("period") == period)
        r = rows.where(F.col("period") == period)
        one = cmp.report_rows(
            *cmp.compare(inv.period_canonical_rows(s, lines), reg.register_values(r), ("period",), ()),
            ["period"],
        )
        parts += _bag(one, one.columns)
    assert _bag(whole, whole.columns) == parts


def test_as_of_after_everything_equals_whole_job(spark, data_root):
    import datetime as dt

    from shiptally.plans import extracted
    from shiptally.sources.tables import extracted_inputs

    folder = f"{data_root}/sf0.001"
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    a = extracted.reconcile_as_of(spark, folder, as_of=late)
    b = reconcile_tables(*extracted_inputs(spark, folder))
    assert _bag(a, a.columns) == _bag(b, b.columns)


def test_the_first_bad_text_does_not_depend_on_row_order(spark):
    sheets = fx.sheets(spark, [(1, "2025-01", ["Ship To Dealer", "Shipped"])])
    late, first = fx.lines(spark, 1, [["A", "a"]], first_row=4), fx.lines(spark, 1, [["A", "c"]], first_row=3)
    tied = fx.lines(spark, 1, [["A", "b"]], first_row=3)
    for lines in (late.union(first).union(tied), tied.union(first).union(late)):
        assert [tuple(r) for r in inv.bad_legacy_sheets(inv.line_cells(sheets, lines)).collect()] == [(1, "b")]


def test_totals_do_not_depend_on_order(spark):
    rng = random.Random(8)
    values = [round(rng.uniform(-1e6, 1e6), rng.randrange(9)) for _ in range(3000)]
    for n, order in ((1, values), (7, sorted(values)), (5, values[::-1])):
        table = spark.createDataFrame([(v,) for v in order], "q double").repartition(n)
        assert table.agg(total("q")).first()[0] == float(sum(Decimal(repr(v)) for v in values))


@pytest.mark.parametrize("values, want", [
    ([0.1, 0.2], 0.3), ([None, None], None), ([None, 2.5], 2.5), ([1.0, float("inf")], float("inf")), ([1e300, 1e300], 2e300),
    ([1e-30], 1e-30), ([1e15, 0.5], 1e15 + 0.5), ([-0.0], 0.0),
])
def test_totals_of_odd_quantities(spark, values, want):
    assert spark.createDataFrame([(v,) for v in values], "q double").agg(total("q")).first()[0] == want
