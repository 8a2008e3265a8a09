"""The register: account lines with a "CCD Quantity", uploaded per period.

Rules
    * Null tokens apply to the account and the quantity.
    * A quantity must be a plain decimal. An upload holding any other non-null
      quantity is rejected whole and gives no rows; it is listed with the first bad
      text by line.
    * Copies of a line (same ``upload_id`` and ``line_no``) count once.
    * Accounts repeated in an upload stay separate rows: the register is never
      summed, so a key with m register rows and n invoice rows gives m x n matches.

Plan shape
    Rejected uploads are found with a partially aggregated ``groupBy(upload_id)``
    over the raw rows (copies cannot change the verdict) and removed with an anti
    join; Spark broadcasts that list when it is small. Only then are copies removed,
    with one hash ``distinct`` over the whole row, which no hot account can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiptally.functions import sql as sqlf
from shiptally.functions.nulls import NULL_TOKENS


def _parsed(register_rows: DataFrame) -> DataFrame:
    return register_rows.selectExpr(
        "upload_id",
        "line_no",
        "period",
        f"{sqlf.null_if_token('account_name')} AS account_name",
        f"{sqlf.null_if_token('ccd_quantity')} AS ccd_text",
        "uploaded_at",
    )


def rejected_uploads(register_rows: DataFrame) -> DataFrame:
    """``upload_id, value``: uploads with a quantity that is not a number, and the
    first such text by line number."""
    return (
        _parsed(register_rows)
        .where(F.expr(sqlf.is_bad_strict("ccd_text")))
        .groupBy("upload_id")
        .agg(F.min_by("ccd_text", "line_no").alias("value"))
    )


def rejected_lines(register_rows: DataFrame) -> DataFrame:
    """``upload_id, period, account_name`` of every line of a rejected upload."""
    bad = rejected_uploads(register_rows).select("upload_id")
    return _parsed(register_rows).join(bad, "upload_id", "left_semi").select("upload_id", "period", "account_name")


def register_accounts(register_rows: DataFrame) -> DataFrame:
    """``account_name, period`` of every line, once, also of rejected uploads."""
    return _parsed(register_rows).select("account_name", "period").distinct()


def register_values(register_rows: DataFrame, account: str | None = None) -> DataFrame:
    """One row per distinct line of an accepted upload:
    ``upload_id, line_no, period, account_name, ccd_quantity, uploaded_at``.

    ``account``, when given, keeps only that account's lines; uploads are still
    judged on all their lines.
    """
    bad = rejected_uploads(register_rows).select("upload_id")
    source = register_rows
    if account is not None and account not in NULL_TOKENS:
        # The same test on the raw column, so that it reaches the Parquet scan.
        source = source.where(F.col("account_name") == F.lit(account))
    rows = _parsed(source)
    if account is not None:
        rows = rows.where(F.col("account_name") == F.lit(account))
    # Rows equal in (upload_id, line_no) are copies, so a hash distinct over the
    # whole row keeps one of each without sort-based first() aggregation.
    return (
        rows.join(bad, "upload_id", "left_anti")
        .distinct()
        .selectExpr(
            "upload_id",
            "line_no",
            "period",
            "account_name",
            f"{sqlf.strict_number('ccd_text')} AS ccd_quantity",
            "uploaded_at",
        )
    )
