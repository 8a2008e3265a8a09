"""Named input tables stored as Parquet under one folder (``<folder>/<name>.parquet``).

Reading through ``spark.read.parquet`` keeps column pruning and filter pushdown:
each job only decodes the columns its plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTER_ROWS = "register_rows"
REGISTER_FILES = "register_files"
INVOICE_SHEETS = "invoice_sheets"
INVOICE_LINES = "invoice_lines"
INVOICE_WORKBOOKS = "invoice_workbooks"
UPLOAD_PAIRS = "upload_pairs"


# Column types of the input tables. Declaring them skips reading Parquet footers to
# infer a schema each time a job starts; the scan still prunes unused columns.
SCHEMAS = {
    REGISTER_ROWS: (
        "upload_id bigint, line_no bigint, period string, account_name string, "
        "ccd_quantity string, dealer_code string, region string, uploaded_at timestamp"
    ),
    REGISTER_FILES: "path string, period string, modified_at timestamp, length bigint, content binary",
    INVOICE_SHEETS: (
        "sheet_id bigint, period string, source_path string, sheet_name string, "
        "header array<string>, extracted_at timestamp"
    ),
    INVOICE_LINES: "sheet_id bigint, row_no bigint, cells array<string>",
    INVOICE_WORKBOOKS: "path string, period string, modified_at timestamp, length bigint, content binary",
    UPLOAD_PAIRS: (
        "pair_id bigint, submitted_at timestamp, register_name string, register_content binary, "
        "invoice_name string, invoice_content binary"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def extracted_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(register_rows, invoice_sheets, invoice_lines)`` of a folder."""
    return (
        read_table(spark, folder, REGISTER_ROWS),
        read_table(spark, folder, INVOICE_SHEETS),
        read_table(spark, folder, INVOICE_LINES),
    )
