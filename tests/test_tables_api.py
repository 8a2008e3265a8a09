"""The single-pair comparison on named columns, with its checks."""

from collections import Counter

import pytest

from shiptally.operators import tables
from tests import fixtures as fx


def _register(spark, rows=fx.HAND_REGISTER, names=("Account Name", "CCD Quantity")):
    return spark.createDataFrame(rows, f"`{names[0]}` string, `{names[1]}` string")


def _invoice(spark, header, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_legacy_pair(spark):
    matched, only = tables.reconcile(
        _register(spark), _invoice(spark, ["Ship To\\nDealer".replace("\\n", "\n"), " Shipped "], fx.HAND_LEGACY)
    )
    assert matched.columns == ["Account Name", "CCD Quantity", "Total Quantity", "Difference"]
    assert only.columns == ["Account Name", "TOTAL CCD Value"]
    assert _bag(only) == Counter([("acme", 9.0), ("Dune", 2.0), ("Dune", 2.0)])
    assert matched.count() == 8


def test_summary_pair_with_extra_columns(spark):
    header = ["Ship To", "New\nUnit", "Total Quantity", "2024"]
    rows = [(a, q, "999", None) for a, q in fx.HAND_SUMMARY]
    matched, only = tables.reconcile(_register(spark), _invoice(spark, header, rows))
    assert _bag(matched) == Counter(
        [("Acme", 10.0, 10.0, 0.0), ("Birch", 5.0, 1.5, 3.5), ("Birch", 7.0, 1.5, 5.5), ("Cedar", None, 10.0, None)]
    )
    assert _bag(only) == Counter([("Acme ", 1.0), ("Dune", 0.0), ("Grand Total", 99.0)])


def test_unknown_layout_is_reported_before_missing_register_columns(spark):
    bad_register = _register(spark, names=(" Account Name", "CCD Quantity"))
    invoice = _invoice(spark, ["Account Name", "Total Quantity"], [("A", "1")])
    with pytest.raises(tables.UnknownLayoutError) as err:
        tables.reconcile(bad_register, invoice)
    assert err.value.found == ["Account Name", "Total Quantity"]


def test_missing_register_columns(spark):
    invoice = _invoice(spark, ["Ship To", "New Unit"], [("A", "1")])
    with pytest.raises(tables.MissingColumnsError) as err:
        tables.reconcile(_register(spark, names=("Account", "Qty")), invoice)
    assert err.value.missing == ["Account Name", "CCD Quantity"]
    assert err.value.found == ["Account", "Qty"]


def test_register_text_quantity_fails_when_evaluated(spark):
    invoice = _invoice(spark, ["Ship To", "New Unit"], [("A", "1")])
    matched, _ = tables.reconcile(_register(spark, rows=[("A", "ten")]), invoice)
    with pytest.raises(Exception):
        matched.collect()


def test_pairs_by_period_equal_separate_runs(spark):
    reg = spark.createDataFrame(
        [("P1", "A", "1"), ("P1", "B", "2"), ("P2", "A", "5")],
        "period string, `Account Name` string, `CCD Quantity` string",
    )
    inv = spark.createDataFrame(
        [("P1", "A", "3"), ("P1", "C", "1"), ("P2", "A", "1"), ("P2", "A", "2"), ("P2", "B", "7")],
        "period string, `Ship To` string, `New Unit` string",
    )
    matched, only = tables.reconcile(reg, inv, by=["period"])
    assert _bag(matched) == Counter([("P1", "A", 1.0, 3.0, -2.0), ("P2", "A", 5.0, 3.0, 2.0)])
    assert _bag(only) == Counter([("P1", "C", 1.0), ("P2", "B", 7.0)])


def test_the_register_column_that_was_checked_is_read(spark):
    register = spark.createDataFrame([("wrong", "Acme", 5.0)], "` Account Name` string, `Account Name` string, `CCD Quantity` double")
    assert tables.register_table(register).first() == ("Acme", 5.0)
