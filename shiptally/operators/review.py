"""Reports that help people act on a comparison.

* :func:`summary` -- per period and invoice, how many rows matched and how many are
  invoice-only, with their quantity totals; one row per invoice.
* :func:`near_matches` -- invoice-only rows whose account equals a register account
  of the same period once case and white space are ignored. The comparison itself
  keys on the exact text, so spelling drift (``acme`` against ``Acme``, a trailing
  space, a doubled inner space) shows up as invoice-only; this report lists the
  register spellings that were probably meant, without changing the comparison.

Both are aggregates or equi-joins on small derived keys: the summary is one
partially aggregated ``groupBy``, and the near-match join pairs each invoice-only
row with the distinct register spellings of its normalised key (never all pairs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.operators.compare import INVOICE_ONLY, MATCHED

# Runs of ASCII white space collapse to one space before trimming and lower-casing.
_SPACE_RUN = r"[ \t\n\r\f\x0b]+"


def account_key(c: str) -> F.Column:
    """The case- and space-insensitive form of an account name."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), _SPACE_RUN, " ")))


def summary(report: DataFrame, keys: Sequence[str] = ("period", "sheet_id")) -> DataFrame:
    """``*keys, matched_rows, invoice_only_rows, matched_total_quantity,
    matched_ccd_quantity, total_difference, invoice_only_quantity`` from report rows
    (``sheet, ccd_quantity, total_quantity, difference``); sums skip nulls and are
    null when every value is null."""
    m = F.col("sheet") == MATCHED
    o = F.col("sheet") == INVOICE_ONLY
    return report.groupBy(*keys).agg(
        F.count(F.when(m, 1)).alias("matched_rows"),
        F.count(F.when(o, 1)).alias("invoice_only_rows"),
        F.sum(F.when(m, F.col("total_quantity"))).alias("matched_total_quantity"),
        F.sum(F.when(m, F.col("ccd_quantity"))).alias("matched_ccd_quantity"),
        F.sum(F.when(m, F.col("difference"))).alias("total_difference"),
        F.sum(F.when(o, F.col("total_quantity"))).alias("invoice_only_quantity"),
    )


def near_matches(invoice_only: DataFrame, register: DataFrame) -> DataFrame:
    """``period, sheet_id, account_name, total_ccd_value, register_account``: each
    invoice-only row with a non-null account, paired with every distinct register
    spelling of the same period and the same normalised key."""
    spellings = (
        register.where(F.col("account_name").isNotNull())
        .select("period", F.col("account_name").alias("register_account"))
        .distinct()
        .withColumn("key", account_key("register_account"))
    )
    rows = invoice_only.where(F.col("account_name").isNotNull()).withColumn(
        "key", account_key("account_name")
    )
    return rows.join(spellings, ["period", "key"]).select(
        "period", "sheet_id", "account_name", "total_ccd_value", "register_account"
    )
