"""Every extracted-table job against its expected-result SQL on DuckDB, over the small
scale and over the copy with nulls, repeated rows and repeated keys."""

import pytest

from shiptally.plans import extracted as jobs
from shiptally.plans import extracted_sql as sql
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "normalize_headers": sql.NORMALIZED_HEADERS_SQL,
    "detect_layout": sql.SHEET_LAYOUTS_SQL,
    "invoice_legacy_lines": sql.LEGACY_LINES_SQL,
    "invoice_summary_totals": sql.SUMMARY_TOTALS_SQL,
    "invoice_customer_totals": sql.CUSTOMER_TOTALS_SQL,
    "coerce_quantity": sql.COERCED_QUANTITIES_SQL,
    "canonical_invoice": sql.CANONICAL_ROWS_SQL,
    "sum_by_account": sql.PERIOD_ACCOUNT_TOTALS_SQL,
    "sorted_canonical_invoice": sql.RANKED_TOTALS_SQL,
    "register_values": sql.ACCEPTED_REGISTER_SQL,
    "matched_accounts": sql.MATCHED_ROWS_SQL,
    "invoice_only_accounts": sql.INVOICE_ONLY_ROWS_SQL,
    "matched_accounts_legacy": sql.LEGACY_MATCHED_ROWS_SQL,
    "invoice_only_accounts_legacy": sql.LEGACY_INVOICE_ONLY_ROWS_SQL,
    "reconcile_by_period": sql.PERIOD_BATCH_REPORT_SQL,
    "hot_account_reconcile": sql.HOT_ACCOUNT_ROWS_SQL,
    "report_file_name": sql.REPORT_NAMES_SQL,
    "reconcile_as_of": sql.as_of_report_sql(),
    "rejected_inputs_rows": sql.REJECTED_INPUTS_SQL,
    "reconcile_extracted": sql.REPORT_ROWS_SQL,
    "reconcile_summary": sql.REPORT_SUMMARY_SQL,
    "invoice_only_near_matches": sql.NEAR_MATCHES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duckdb_rows(folder, CASES[name]), ordered=name == "sorted_canonical_invoice")
