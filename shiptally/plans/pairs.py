"""Single comparisons: one register CSV and one invoice workbook each.

Every pair is a batch of its own. Its key takes the place of the billing period, so any
number of pairs runs as one job and no pair can meet another's rows. A pair that cannot
be compared gives its error instead.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiptally.functions.naming import report_stem
from shiptally.operators import compare as cmp
from shiptally.operators import invoice as inv
from shiptally.operators.tables import MissingColumnsError, ReconcileInputError, UnknownLayoutError
from shiptally.plans.workspace import checkpointed, job_dir
from shiptally.session import run_all
from shiptally.sinks.workbooks import export_workbooks
from shiptally.sources import csv_register as csvreg
from shiptally.sources import workbooks as wb
from shiptally.sources.tables import UPLOAD_PAIRS, read_table

# Errors in the order in which they are reported.
ERRORS = ("unreadable", "unknown_layout", "missing_columns", "bad_quantity")


def decode_pairs(registers: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded rows of both files of every pair, each given as ``pair, content``."""
    registers, invoices = (
        files.select(F.col("pair").alias("path"), F.col("pair").alias("period"), "content")
        for files in (registers, invoices)
    )
    return run_all(
        lambda: checkpointed(csvreg.decode_register_files(registers)),
        lambda: checkpointed(wb.compact_headers(wb.decode_workbooks(invoices))),
    )


def pair_errors(registers: DataFrame, workbooks: DataFrame) -> DataFrame:
    """``pair, error, detail`` of pairs that cannot be compared, with the first error of
    :data:`ERRORS` that holds, the register's before the invoice's."""
    empty = registers.where((F.col("line_no") == 0) & (F.size("header") == 0)).select(
        "path", F.lit("unreadable").alias("reason"), F.lit(None).cast("string").alias("value")
    )
    faults = (
        csvreg.rejected_files(registers).unionByName(empty).withColumn("file", F.lit(0))
        .unionByName(wb.rejected_workbooks(workbooks).withColumn("file", F.lit(1)))
    )
    place = F.array_position(F.array(*map(F.lit, ERRORS)), F.col("reason"))
    first = F.min(F.struct(place.alias("place"), "file", "reason", "value")).alias("first")
    return faults.groupBy("path").agg(first).select(
        F.col("path").alias("pair"),
        F.col("first.reason").alias("error"),
        F.when(F.col("first.reason") != "unreadable", F.col("first.value")).alias("detail"),
    )


def compare_pairs(registers: DataFrame, workbooks: DataFrame, errors: DataFrame) -> DataFrame:
    """Both report sheets of every pair without an error: ``pair, sheet, account_name,
    ccd_quantity, total_quantity, difference``."""
    canonical = inv.canonical_rows(
        wb.workbook_sheets(workbooks), wb.workbook_lines(workbooks), distinct=False
    ).join(errors.select(F.col("pair").alias("sheet_id")), "sheet_id", "left_anti")
    report = cmp.compare_report(canonical, csvreg.register_records(registers), ("period",), ())
    return report.withColumnRenamed("period", "pair")


def reconcile_upload_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every submitted pair and write one workbook for each compared one, named
    after the UTC date of its submission. Returns the rows of both report sheets, and one
    row with ``error`` and ``detail`` for each pair that cannot be compared."""
    pairs = read_table(spark, folder, UPLOAD_PAIRS)
    pair = F.col("pair_id").cast("string").alias("pair")
    registers, workbooks = decode_pairs(
        pairs.select(pair, F.col("register_content").alias("content")),
        pairs.select(pair, F.col("invoice_content").alias("content")),
    )
    errors = checkpointed(pair_errors(registers, workbooks))
    report = checkpointed(compare_pairs(registers, workbooks, errors))
    submitted = F.to_date(F.to_utc_timestamp("submitted_at", F.current_timezone()))
    compared = pairs.select(pair, F.lit(None).cast("string").alias("period"), submitted.alias("run_date")).join(
        errors, "pair", "left_anti"
    )
    out = job_dir(spark, "reconcile_upload_pairs", folder)
    export_workbooks(compared, report, f"{out}/workbooks", F.col("run_date"), key="pair").write.mode(
        "overwrite"
    ).parquet(f"{out}/workbook_index")
    return report.unionByName(errors, allowMissingColumns=True).select(
        F.col("pair").cast("bigint").alias("pair_id"), "sheet", "account_name", "ccd_quantity",
        "total_quantity", "difference", "error", "detail",
    )


def run_pair(
    spark: SparkSession, register: str, invoice: str, out_dir: str, run_date: _dt.date | str
) -> str:
    """Compare the register CSV file ``register`` with the workbook file ``invoice``, in any
    folders. Writes both report sheets as tables and one dated workbook; returns their
    folder. ``workbook_index`` there says why if a report is too long for a workbook. Raises :class:`ReconcileInputError` when the files cannot be compared."""
    name = F.lit(posixpath.basename(invoice)).alias("pair")
    registers, workbooks = decode_pairs(
        *(spark.read.format("binaryFile").load(path).select(name, "content") for path in (register, invoice))
    )
    errors = checkpointed(pair_errors(registers, workbooks))
    if fault := errors.first():
        if fault.error == "unknown_layout":
            raise UnknownLayoutError(wb.workbook_layouts(workbooks).first().clean_header)
        if fault.error == "missing_columns":
            raise MissingColumnsError(fault.detail.split(", "), csvreg.header_check(registers).first().found)
        raise ReconcileInputError(f"{fault.error}: {fault.detail or 'one of the files cannot be read'}")
    report = checkpointed(compare_pairs(registers, workbooks, errors))
    base = f"{out_dir.rstrip('/')}/{report_stem(run_date)}"
    for sheet in (cmp.MATCHED, cmp.INVOICE_ONLY):
        report.where(F.col("sheet") == sheet).drop("pair", "sheet").write.mode("overwrite").parquet(f"{base}/{sheet}")
    compared = spark.range(1).select(name, F.lit(None).cast("string").alias("period"))
    export_workbooks(compared, report, f"{base}/workbooks", run_date, key="pair").write.mode("overwrite").parquet(
        f"{base}/workbook_index"
    )
    return base
