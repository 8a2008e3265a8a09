"""From extracted invoice sheets to canonical invoice rows.

Lines
    A sheet's lines are its line rows; identical repeated rows count once, and a
    cell beyond a short row is null. Lines whose sheet is unknown are ignored.

Canonical rows
    * ``legacy``: one row per line, account from ``Ship To Dealer`` and quantity from
      ``Shipped`` read strictly. Null accounts and quantities are kept. A ``Shipped``
      cell that is text but not a number rejects the whole sheet.
    * ``summary`` / ``customer``: lines with a null account are dropped, ``New Unit``
      is read leniently (junk counts 0), and quantities are summed per account.

Null tokens (``NA``, ``N/A``, ...) are null in both accounts and quantities.

Plan shape
    Copies of a line are removed with one ``distinct``, hash-partitioned on the whole
    row, so no account or sheet can skew it. Of the cells that the comparison does not
    use only a hash is shuffled. It runs after lines of other sheets are gone. Sheets are classified with a narrow projection and joined to the lines
    on ``sheet_id``; the sheet table has one short row per sheet, so Spark
    broadcasts it when its measured size is under the broadcast threshold and falls
    back to a sort-merge join (with adaptive skew splitting) otherwise. Each line is
    then reduced to its key and quantity cells. Sums use partial aggregation, so a
    hot account is pre-aggregated on the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiptally.functions import sql as sqlf
from shiptally.functions.numbers import total
from shiptally.operators.layouts import REJECTED, SUMMED_LAYOUTS, classify_sheets
from shiptally.plans.workspace import checkpointed


def accepted_sheets(sheets: DataFrame) -> DataFrame:
    """``sheet_id, period, layout, key_column, quantity_column`` of sheets with a
    recognised layout."""
    return (
        classify_sheets(sheets)
        .where(F.col("layout") != REJECTED)
        .select("sheet_id", "period", "layout", "key_column", "quantity_column")
    )


#: Tells apart lines with equal sheet, row number, account and quantity that differ in other
#: cells. The hash skips nulls, so their places are hashed as well.
_ALL_CELLS = "xxhash64(size(cells), transform(cells, c -> c IS NULL), cells) AS all_cells"


def accepted_cells(
    accepted: DataFrame,
    lines: DataFrame,
    account: str | None = None,
    distinct: bool = True,
) -> DataFrame:
    """:func:`line_cells` for sheets already classified by :func:`accepted_sheets`."""
    lc = lines.select("sheet_id", "row_no", "cells").join(accepted, "sheet_id")
    if account is not None:
        lc = lc.where(F.expr("get(cells, key_column)") == F.lit(account))
    used = lc.selectExpr(
        "sheet_id",
        "period",
        "layout",
        "row_no",
        "get(cells, key_column) AS key_cell",
        "get(cells, quantity_column) AS quantity_cell",
        *([_ALL_CELLS] if distinct else []),
    )
    # Every other column comes from the sheet, so this equals deduplicating on
    # (sheet_id, row_no, cells), but lines of other sheets are never shuffled.
    return used.distinct().drop("all_cells") if distinct else used


def line_cells(
    sheets: DataFrame,
    lines: DataFrame,
    account: str | None = None,
    distinct: bool = True,
) -> DataFrame:
    """One row per distinct line of an accepted sheet, reduced to its two cells.

    Columns: ``sheet_id, period, layout, row_no, key_cell, quantity_cell``.
    ``account``, when given, keeps only lines whose raw key cell equals it; the
    filter runs before the deduplication shuffle. ``distinct=False`` skips the
    deduplication for checks that repeated lines cannot change.
    """
    return accepted_cells(accepted_sheets(sheets), lines, account, distinct)


def _legacy_parsed(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("layout") == "legacy").selectExpr(
        "sheet_id",
        "period",
        "row_no",
        f"{sqlf.null_if_token('key_cell')} AS account_name",
        f"{sqlf.null_if_token('quantity_cell')} AS shipped",
    )


def bad_legacy_sheets(cells: DataFrame) -> DataFrame:
    """``sheet_id, value``: legacy sheets holding a ``Shipped`` cell that is text but
    not a number, with the first such text by row, then in code-point order."""
    return (
        _legacy_parsed(cells)
        .where(F.expr(sqlf.is_bad_strict("shipped")))
        .groupBy("sheet_id")
        .agg(F.min(F.struct("row_no", "shipped"))["shipped"].alias("value"))
    )


def legacy_lines(cells: DataFrame) -> DataFrame:
    """``sheet_id, period, row_no, account_name, total_quantity`` of legacy sheets,
    one row per line, never summed. ``cells`` must come from sheets that passed
    :func:`good_sheets`."""
    return _legacy_parsed(cells).selectExpr(
        "sheet_id",
        "period",
        "row_no",
        "account_name",
        f"{sqlf.strict_number('shipped')} AS total_quantity",
    )


def good_sheets(accepted: DataFrame, lines: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Accepted sheets minus legacy sheets whose ``Shipped`` holds text that is not
    a number. The anti join runs on the sheet table, not on the lines, so the lines
    are never shuffled by sheet. ``bad`` is the result of :func:`bad_legacy_sheets`
    where a job has it already; otherwise the lines are read for it."""
    if bad is None:
        # Copies of a line change neither the verdict nor the first bad value, so this
        # check reads the lines without deduplicating them.
        bad = bad_legacy_sheets(accepted_cells(accepted, lines, distinct=False))
    return accepted.join(bad.select("sheet_id"), "sheet_id", "left_anti")


def without_bad_sheets(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`good_sheets` of raw sheets: classified, accepted, and not rejected
    for a bad ``Shipped`` value."""
    return good_sheets(accepted_sheets(sheets), lines)


def coerced_lines(cells: DataFrame) -> DataFrame:
    """Lines of summary and customer sheets with the raw ``New Unit`` text and the
    quantity it counts for: ``sheet_id, period, layout, row_no, account_name, raw,
    quantity``."""
    return cells.where(F.col("layout").isin(*SUMMED_LAYOUTS)).selectExpr(
        "sheet_id",
        "period",
        "layout",
        "row_no",
        f"{sqlf.null_if_token('key_cell')} AS account_name",
        "quantity_cell AS raw",
        f"{sqlf.lenient_number(sqlf.null_if_token('quantity_cell'))} AS quantity",
    )


def summed_totals(cells: DataFrame) -> DataFrame:
    """One row per summed sheet and non-null account: ``sheet_id, period, layout,
    account_name, total_quantity``."""
    return (
        coerced_lines(cells)
        .where(F.col("account_name").isNotNull())
        .groupBy("sheet_id", "period", "layout", "account_name")
        .agg(total("quantity").alias("total_quantity"))
    )


def _canonical_cells(
    sheets: DataFrame, lines: DataFrame, account: str | None, distinct: bool, bad: DataFrame | None = None
) -> DataFrame:
    return accepted_cells(good_sheets(accepted_sheets(sheets), lines, bad), lines, account, distinct)


def canonical_rows(
    sheets: DataFrame, lines: DataFrame, account: str | None = None, distinct: bool = True,
    bad: DataFrame | None = None,
) -> DataFrame:
    """Canonical invoice rows of every accepted sheet.

    Columns: ``sheet_id, period, layout, row_no, account_name, total_quantity``;
    ``row_no`` is the line for legacy rows and null for summed rows.
    ``distinct=False`` skips the deduplication of lines for inputs whose lines are
    unique by construction, such as rows read from workbooks. For ``bad`` see
    :func:`good_sheets`.
    """
    cells = _canonical_cells(sheets, lines, account, distinct, bad)
    legacy = legacy_lines(cells).select(
        "sheet_id",
        "period",
        F.lit("legacy").alias("layout"),
        "row_no",
        "account_name",
        "total_quantity",
    )
    summed = summed_totals(cells).select(
        "sheet_id",
        "period",
        "layout",
        F.lit(None).cast("bigint").alias("row_no"),
        "account_name",
        "total_quantity",
    )
    return legacy.unionByName(summed)


def sum_by_account(cells: DataFrame) -> DataFrame:
    """Lenient ``New Unit`` totals per period and non-null account over all summary
    and customer lines: ``period, account_name, total_quantity, line_count``."""
    return (
        coerced_lines(cells)
        .where(F.col("account_name").isNotNull())
        .groupBy("period", "account_name")
        .agg(total("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("line_count"))
    )


def period_canonical_rows(
    sheets: DataFrame, lines: DataFrame, account: str | None = None, distinct: bool = True
) -> DataFrame:
    """Canonical invoice of each period taken as one batch: legacy lines of all its
    sheets one by one, plus one row per account summed over all its summary and
    customer lines. Columns: ``period, sheet_id, row_no, account_name,
    total_quantity`` (``sheet_id`` and ``row_no`` null for summed rows)."""
    cells = _canonical_cells(sheets, lines, account, distinct)
    legacy = legacy_lines(cells).select(
        "period", "sheet_id", "row_no", "account_name", "total_quantity"
    )
    key_type = legacy.schema["sheet_id"].dataType
    summed = sum_by_account(cells).select(
        "period",
        F.lit(None).cast(key_type).alias("sheet_id"),
        F.lit(None).cast("bigint").alias("row_no"),
        "account_name",
        "total_quantity",
    )
    return legacy.unionByName(summed)


def sorted_totals(cells: DataFrame) -> DataFrame:
    """Summed sheets' account totals ranked by account in code-point order.

    ``position`` is the 1-based rank within the sheet. Totals are sorted in range
    partitions and numbered where they lie; what a sheet has in earlier partitions is
    added from a table of one row for each sheet and partition. So no task holds a
    whole sheet, however long it is.
    """
    numbered = checkpointed(
        summed_totals(cells)
        .repartitionByRange("sheet_id", "account_name")
        .sortWithinPartitions("sheet_id", "account_name")
        .select("sheet_id", "account_name", "total_quantity",
                F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    )
    earlier = Window.partitionBy("sheet_id").orderBy("part")
    parts = numbered.groupBy("sheet_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select("sheet_id", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first") + 1).alias("shift"))
    return numbered.join(parts, ["sheet_id", "part"]).select(
        "sheet_id", (F.col("at") + F.col("shift")).alias("position"), "account_name", "total_quantity"
    )
