"""Jobs over the extracted tables: ``register_rows``, ``invoice_sheets`` and
``invoice_lines``.

Each invoice sheet is one comparison run against the register of its billing
period. The register and the canonical invoice are built once per job and shared
by both outputs; Spark reuses their shuffles inside one plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiptally.functions.naming import report_file_name as _file_name
from shiptally.operators import compare as cmp
from shiptally.operators import invoice as inv
from shiptally.operators import register as reg
from shiptally.operators.layouts import REJECTED, SUMMED_LAYOUTS, classify_sheets
from shiptally.operators.rejects import orphan_lines, rejected_by_period, rejected_rows
from shiptally.operators.review import near_matches, summary
from shiptally.plans.workspace import checkpointed, job_dir
from shiptally.sinks.tables import read_report_tables, report_dir, table_row_counts, write_report_tables
from shiptally.sinks.workbooks import export_workbooks
from shiptally.sources.tables import INVOICE_LINES, INVOICE_SHEETS, extracted_inputs, read_table

HOT_ACCOUNT = "Quillmoor Equipment Partners"
DEFAULT_AS_OF = _dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=_dt.timezone.utc)
DEFAULT_RUN_DATE = _dt.date(2025, 3, 7)

REPORT_COLUMNS = [
    "period",
    "sheet_id",
    "sheet",
    "account_name",
    "ccd_quantity",
    "total_quantity",
    "difference",
]


# ---------------------------------------------------------------- sheets and lines


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's header with newlines turned into spaces and ends stripped."""
    sheets = read_table(spark, folder, INVOICE_SHEETS)
    return classify_sheets(sheets).select("sheet_id", "clean_header")


def detect_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's layout (legacy, summary, customer or rejected) and the 0-based
    positions of its account and quantity columns."""
    sheets = read_table(spark, folder, INVOICE_SHEETS)
    return classify_sheets(sheets).select("sheet_id", "layout", "key_column", "quantity_column")


def _summed_cells(spark: SparkSession, folder: str, *layouts: str) -> DataFrame:
    """Distinct lines of sheets in the summed ``layouts`` (default: all), whose quantities
    cannot reject a sheet, so the lines are read once."""
    accepted = inv.accepted_sheets(read_table(spark, folder, INVOICE_SHEETS))
    accepted = accepted.where(F.col("layout").isin(*(layouts or SUMMED_LAYOUTS)))
    return inv.accepted_cells(accepted, read_table(spark, folder, INVOICE_LINES))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of accepted sheets, legacy sheets with a bad ``Shipped``
    removed, reduced to their key and quantity cells."""
    sheets = read_table(spark, folder, INVOICE_SHEETS)
    lines = read_table(spark, folder, INVOICE_LINES)
    return inv.accepted_cells(inv.without_bad_sheets(sheets, lines), lines)


def invoice_legacy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy sheets reduced to account and shipped quantity per line, unsummed."""
    return inv.legacy_lines(_cells(spark, folder)).select(
        "sheet_id", "row_no", "account_name", "total_quantity"
    )


def _layout_totals(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    return inv.summed_totals(_summed_cells(spark, folder, layout)).select("sheet_id", "account_name", "total_quantity")


def invoice_summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summary sheets reduced to one lenient total per account and sheet."""
    return _layout_totals(spark, folder, "summary")


def invoice_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Customer sheets reduced to one lenient total per account and sheet."""
    return _layout_totals(spark, folder, "customer")


def coerce_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Every summary and customer line's raw ``New Unit`` text and the number it
    counts for."""
    return inv.coerced_lines(_summed_cells(spark, folder)).select("sheet_id", "row_no", "raw", "quantity")


def canonical_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted sheet as canonical account and quantity rows."""
    _, sheets, lines = extracted_inputs(spark, folder)
    return inv.canonical_rows(sheets, lines).select(
        "sheet_id", "period", "layout", "account_name", "total_quantity"
    )


def sum_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient ``New Unit`` totals and line counts per period and account over all
    summary and customer sheets."""
    return inv.sum_by_account(_summed_cells(spark, folder))


def sorted_canonical_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Summed sheets' totals in account order with their rank, as report sheets are
    ordered."""
    return inv.sorted_totals(_summed_cells(spark, folder)).orderBy("sheet_id", "position")


def report_file_name(
    spark: SparkSession, folder: str, run_date: _dt.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """The dated report name of every accepted sheet."""
    sheets = read_table(spark, folder, INVOICE_SHEETS)
    return (
        classify_sheets(sheets)
        .where(F.col("layout") != REJECTED)
        .select("sheet_id", F.lit(_file_name(run_date)).alias("file_name"))
    )


# ---------------------------------------------------------------- register


def register_values(spark: SparkSession, folder: str) -> DataFrame:
    """The register ready for the comparison: null tokens applied, numbers strict,
    rejected uploads excluded, copies once, never summed."""
    rows, _, _ = extracted_inputs(spark, folder)
    return reg.register_values(rows).select(
        "upload_id", "line_no", "period", "account_name", "ccd_quantity"
    )


# ---------------------------------------------------------------- comparison


def _compared_inputs(
    register_rows: DataFrame,
    sheets: DataFrame,
    lines: DataFrame,
    layout: str | None = None,
    account: str | None = None,
    bad: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Canonical invoice rows and register rows to compare."""
    if layout is not None:
        named = classify_sheets(sheets).where(F.col("layout") == layout).select("sheet_id")
        sheets = sheets.join(named, "sheet_id", "left_semi")
    canonical = inv.canonical_rows(sheets, lines, account, bad=bad)
    if account is not None:
        # One account's rows are few beside all lines; both joins start from them.
        canonical = checkpointed(canonical)
    return canonical, reg.register_values(register_rows, account)


def compare_sheets(
    register_rows: DataFrame,
    sheets: DataFrame,
    lines: DataFrame,
    *,
    layout: str | None = None,
    account: str | None = None,
    bad: DataFrame | None = None,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """``(matched, invoice_only)`` with every sheet compared to its period's
    register; ``layout`` and ``account`` narrow the sheets and accounts. ``bad`` lists
    the legacy sheets to leave out, where a job knows them already."""
    canonical, register = _compared_inputs(register_rows, sheets, lines, layout, account, bad)
    return cmp.compare(canonical, register, ("period",), ("sheet_id",), **options)


def reconcile_tables(
    register_rows: DataFrame, sheets: DataFrame, lines: DataFrame, *, bad: DataFrame | None = None, **options
) -> DataFrame:
    """Both report sheets of every invoice sheet as one table (see
    :data:`REPORT_COLUMNS`). For ``bad`` see :func:`compare_sheets`."""
    canonical, register = _compared_inputs(register_rows, sheets, lines, bad=bad)
    return cmp.compare_report(canonical, register, **options).select(*REPORT_COLUMNS)


def matched_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: canonical rows paired with the register rows of the same account."""
    matched, _ = compare_sheets(*extracted_inputs(spark, folder))
    return matched


def invoice_only_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: canonical rows whose account is absent from the period's register."""
    _, only = compare_sheets(*extracted_inputs(spark, folder))
    return only


def matched_accounts_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Matched accounts of legacy sheets, where every line is its own row."""
    matched, _ = compare_sheets(*extracted_inputs(spark, folder), layout="legacy")
    return matched


def invoice_only_accounts_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice-only rows of legacy sheets, every repeated line kept."""
    _, only = compare_sheets(*extracted_inputs(spark, folder), layout="legacy")
    return only


def reconcile_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each period's invoices as one batch against its register: legacy lines one
    by one, summed layouts pooled per account over all the period's sheets."""
    rows, sheets, lines = extracted_inputs(spark, folder)
    canonical = inv.period_canonical_rows(sheets, lines)
    return cmp.compare_report(canonical, reg.register_values(rows), ("period",), ())


def hot_account_reconcile(
    spark: SparkSession, folder: str, account: str = HOT_ACCOUNT, salt_buckets: int = 32
) -> DataFrame:
    """Both report sheets for one heavy account across all sheets and periods.

    Every row shares one key, so the joins are salted over ``salt_buckets``
    buckets instead of sending a period's rows to one task.
    """
    matched, only = compare_sheets(
        *extracted_inputs(spark, folder),
        account=account,
        all_hot=True,
        salt_buckets=salt_buckets,
    )
    return cmp.report_rows(matched, only, ["period", "sheet_id"]).select(
        "period", "sheet_id", "sheet", "account_name", "ccd_quantity", "total_quantity", "difference"
    )


def reconcile_as_of(
    spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The per-sheet comparison as it stood at ``as_of``: only register rows
    uploaded and sheets extracted by then, and the lines of those sheets."""
    rows, sheets, lines = extracted_inputs(spark, folder)
    cut = F.lit(as_of)
    return reconcile_tables(
        rows.where(F.col("uploaded_at") <= cut),
        sheets.where(F.col("extracted_at") <= cut),
        lines,
    )


def rejected_inputs_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Register uploads, sheets and orphan lines the comparison sets aside."""
    return rejected_rows(*extracted_inputs(spark, folder))


# ---------------------------------------------------------------- jobs that write


def run_extracted_job(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    run_date: _dt.date | str = DEFAULT_RUN_DATE,
    **options,
) -> str:
    """The whole job on extracted tables: compare every sheet with its period's
    register, write both report tables partitioned by period (a re-run replaces the
    periods it writes) and the rejected inputs, and return the report folder.

    ``options`` go to :func:`shiptally.operators.compare.compare`, for example
    ``hot_key_rows`` and ``salt_buckets`` to salt known hot accounts."""
    rows, sheets, lines = extracted_inputs(spark, folder)
    out_dir = out_dir or job_dir(spark, "reconcile_extracted", folder)
    # Found once: the report leaves these sheets out, and the rejects list them.
    bad = checkpointed(inv.bad_legacy_sheets(inv.line_cells(sheets, lines, distinct=False)))
    report = reconcile_tables(rows, sheets, lines, bad=bad, **options)
    rejected = rejected_by_period(rows, sheets, lines, bad).unionByName(
        orphan_lines(sheets, lines).withColumn("period", F.lit(None).cast("string"))
    )
    covered = rows.select("period").unionByName(sheets.select("period"))
    return write_report_tables(report, out_dir, run_date, rejected=rejected, covered=covered)


def reconcile_extracted(
    spark: SparkSession, folder: str, run_date: _dt.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the whole job on extracted tables and return both report sheets as
    written, read back from storage."""

    base = run_extracted_job(spark, folder, run_date=run_date)
    return read_report_tables(spark, base).select(*REPORT_COLUMNS)


def report_tables_write(
    spark: SparkSession, folder: str, run_date: _dt.date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the whole job and return the rows written per period and table, counted
    from what was read back."""

    base = run_extracted_job(spark, folder, run_date=run_date)
    return table_row_counts(spark, base)


def report_workbook_export(
    spark: SparkSession,
    folder: str,
    run_date: _dt.date | str = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one dated report workbook per accepted sheet, under the sheet's own
    folder, and return each sheet's file name and data row counts.

    A report that is too long for a worksheet has no file name.
    """

    rows, sheets, lines = extracted_inputs(spark, folder)
    out_dir = out_dir or job_dir(spark, "report_workbook_export", folder)
    accepted = inv.without_bad_sheets(sheets, lines).select("sheet_id", "period")
    report = checkpointed(reconcile_tables(rows, sheets, lines))
    target = f"{report_dir(out_dir, run_date)}/workbooks"
    return export_workbooks(accepted, report, target, run_date).drop("reason")


# ---------------------------------------------------------------- review reports


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per period and sheet: matched and invoice-only row counts and quantity
    totals, one row per sheet that produced report rows."""

    return summary(reconcile_tables(*extracted_inputs(spark, folder)))


def invoice_only_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice-only rows whose account matches a register account of the period
    once case and white space are ignored, with the register spelling."""

    rows, sheets, lines = extracted_inputs(spark, folder)
    _, only = compare_sheets(rows, sheets, lines)
    return near_matches(only, reg.register_values(rows))
