"""Expected-result SQL (DuckDB dialect) stating what the extracted-table jobs return.

The tables are views named after the inputs (``register_rows``, ``invoice_sheets``,
``invoice_lines``). The statements spell every rule out row by row -- exact
``DISTINCT`` over whole lines, pattern-checked casts, ``IS NOT DISTINCT FROM``
joins -- so that tests can compare the Spark plans with an independent engine.
"""

from __future__ import annotations

# White space stripped from header ends: the characters Python's str.strip removes.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_NULL_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_STRICT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LENIENT = r"^[\t\n\x0b\x0c\r ]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?))[\t\n\x0b\x0c\r ]*$"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_NULL_TOKENS}) THEN NULL ELSE {x} END)"


# Shared views: cleaned headers and layouts, distinct lines with their two cells,
# the register of accepted uploads, and the canonical rows of every sheet.
PRELUDE = f"""
WITH
sheets_clean AS (
  SELECT sheet_id, period, extracted_at, header,
         list_transform(header, lambda x: regexp_replace(replace(x, chr(10), ' '),
                        '^{_WS}+|{_WS}+$', '', 'g')) AS h
  FROM invoice_sheets),
sheets_layout AS (
  SELECT *,
    CASE WHEN list_contains(h, 'Ship To Dealer') AND list_contains(h, 'Shipped') THEN 'legacy'
         WHEN list_contains(h, 'Ship To') AND list_contains(h, 'New Unit') THEN 'summary'
         WHEN list_contains(h, 'Ship to Customer Name') AND list_contains(h, 'New Unit') THEN 'customer'
         ELSE 'rejected' END AS layout
  FROM sheets_clean),
sheets_pos AS (
  SELECT sheet_id, period, extracted_at, h, layout,
    CASE layout WHEN 'legacy' THEN list_position(h, 'Ship To Dealer')
                WHEN 'summary' THEN list_position(h, 'Ship To')
                WHEN 'customer' THEN list_position(h, 'Ship to Customer Name') END - 1 AS key_column,
    CASE layout WHEN 'legacy' THEN list_position(h, 'Shipped')
                WHEN 'summary' THEN list_position(h, 'New Unit')
                WHEN 'customer' THEN list_position(h, 'New Unit') END - 1 AS quantity_column
  FROM sheets_layout),
lines_d AS (SELECT DISTINCT sheet_id, row_no, cells FROM invoice_lines),
cells AS (
  SELECT s.sheet_id, s.period, s.layout, l.row_no,
         {_tok('l.cells[s.key_column + 1]')} AS acct,
         {_tok('l.cells[s.quantity_column + 1]')} AS qty,
         l.cells[s.quantity_column + 1] AS raw
  FROM lines_d l JOIN sheets_pos s ON l.sheet_id = s.sheet_id
  WHERE s.layout <> 'rejected'),
bad_legacy AS (
  SELECT DISTINCT sheet_id FROM cells
  WHERE layout = 'legacy' AND qty IS NOT NULL AND NOT regexp_matches(qty, '{_STRICT}')),
legacy AS (
  SELECT sheet_id, period, row_no, acct AS account_name, CAST(qty AS DOUBLE) AS total_quantity
  FROM cells WHERE layout = 'legacy' AND sheet_id NOT IN (SELECT sheet_id FROM bad_legacy)),
coerced AS (
  SELECT sheet_id, period, layout, row_no, acct AS account_name, raw,
         CASE WHEN qty IS NOT NULL AND regexp_matches(qty, '{_LENIENT}')
              THEN CAST(regexp_extract(qty, '{_LENIENT}', 1) AS DOUBLE) ELSE 0.0 END AS quantity
  FROM cells WHERE layout IN ('summary', 'customer')),
summed AS (
  SELECT sheet_id, period, layout, account_name, SUM(quantity) AS total_quantity
  FROM coerced WHERE account_name IS NOT NULL GROUP BY ALL),
canonical AS (
  SELECT sheet_id, period, 'legacy' AS layout, account_name, total_quantity FROM legacy
  UNION ALL
  SELECT sheet_id, period, layout, account_name, total_quantity FROM summed),
reg_d AS (
  SELECT upload_id, line_no, period, {_tok('account_name')} AS account_name,
         {_tok('ccd_quantity')} AS q
  FROM (SELECT DISTINCT ON (upload_id, line_no) * FROM register_rows)),
bad_uploads AS (
  SELECT upload_id, arg_min(q, line_no) AS value FROM reg_d
  WHERE q IS NOT NULL AND NOT regexp_matches(q, '{_STRICT}') GROUP BY upload_id),
register AS (
  SELECT upload_id, line_no, period, account_name, CAST(q AS DOUBLE) AS ccd_quantity
  FROM reg_d WHERE upload_id NOT IN (SELECT upload_id FROM bad_uploads)),
matched AS (
  SELECT c.period, c.sheet_id, c.layout, c.account_name, r.ccd_quantity, c.total_quantity,
         r.ccd_quantity - c.total_quantity AS difference
  FROM canonical c JOIN register r
    ON c.period = r.period AND c.account_name IS NOT DISTINCT FROM r.account_name),
invoice_only AS (
  SELECT c.period, c.sheet_id, c.layout, c.account_name, c.total_quantity AS total_ccd_value
  FROM canonical c
  WHERE NOT EXISTS (SELECT 1 FROM register r WHERE r.period = c.period
                    AND r.account_name IS NOT DISTINCT FROM c.account_name))
"""

NORMALIZED_HEADERS_SQL = PRELUDE + "SELECT sheet_id, h AS clean_header FROM sheets_clean"

SHEET_LAYOUTS_SQL = PRELUDE + (
    "SELECT sheet_id, layout, CAST(key_column AS INT) AS key_column, "
    "CAST(quantity_column AS INT) AS quantity_column FROM sheets_pos"
)

LEGACY_LINES_SQL = PRELUDE + "SELECT sheet_id, row_no, account_name, total_quantity FROM legacy"

SUMMARY_TOTALS_SQL = PRELUDE + (
    "SELECT sheet_id, account_name, total_quantity FROM summed WHERE layout = 'summary'"
)

CUSTOMER_TOTALS_SQL = PRELUDE + (
    "SELECT sheet_id, account_name, total_quantity FROM summed WHERE layout = 'customer'"
)

COERCED_QUANTITIES_SQL = PRELUDE + "SELECT sheet_id, row_no, raw, quantity FROM coerced"

CANONICAL_ROWS_SQL = PRELUDE + (
    "SELECT sheet_id, period, layout, account_name, total_quantity FROM canonical"
)

PERIOD_ACCOUNT_TOTALS_SQL = PRELUDE + (
    "SELECT period, account_name, SUM(quantity) AS total_quantity, COUNT(*) AS line_count "
    "FROM coerced WHERE account_name IS NOT NULL GROUP BY ALL"
)

RANKED_TOTALS_SQL = PRELUDE + (
    "SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY account_name) AS position, "
    "account_name, total_quantity FROM summed ORDER BY sheet_id, position"
)

ACCEPTED_REGISTER_SQL = PRELUDE + (
    "SELECT upload_id, line_no, period, account_name, ccd_quantity FROM register"
)

MATCHED_ROWS_SQL = PRELUDE + (
    "SELECT period, sheet_id, account_name, ccd_quantity, total_quantity, difference FROM matched"
)

INVOICE_ONLY_ROWS_SQL = PRELUDE + (
    "SELECT period, sheet_id, account_name, total_ccd_value FROM invoice_only"
)

LEGACY_MATCHED_ROWS_SQL = PRELUDE + (
    "SELECT period, sheet_id, account_name, ccd_quantity, total_quantity, difference "
    "FROM matched WHERE layout = 'legacy'"
)

LEGACY_INVOICE_ONLY_ROWS_SQL = PRELUDE + (
    "SELECT period, sheet_id, account_name, total_ccd_value FROM invoice_only "
    "WHERE layout = 'legacy'"
)

_REPORT = """
SELECT period, sheet_id, 'Matched Accounts' AS sheet, account_name, ccd_quantity,
       total_quantity, difference FROM matched
UNION ALL
SELECT period, sheet_id, 'XLSX Only Accounts', account_name, NULL, total_ccd_value, NULL
FROM invoice_only
"""

REPORT_ROWS_SQL = PRELUDE + _REPORT

HOT_ACCOUNT_ROWS_SQL = PRELUDE + (
    "SELECT * FROM (" + _REPORT + ") WHERE account_name = 'Quillmoor Equipment Partners'"
)

PERIOD_BATCH_REPORT_SQL = PRELUDE + """,
period_canonical AS (
  SELECT period, account_name, total_quantity FROM legacy
  UNION ALL
  SELECT period, account_name, SUM(quantity) FROM coerced
  WHERE account_name IS NOT NULL GROUP BY period, account_name)
SELECT c.period, 'Matched Accounts' AS sheet, c.account_name, r.ccd_quantity, c.total_quantity,
       r.ccd_quantity - c.total_quantity AS difference
FROM period_canonical c JOIN register r
  ON c.period = r.period AND c.account_name IS NOT DISTINCT FROM r.account_name
UNION ALL
SELECT c.period, 'XLSX Only Accounts', c.account_name, NULL, c.total_quantity, NULL
FROM period_canonical c
WHERE NOT EXISTS (SELECT 1 FROM register r WHERE r.period = c.period
                  AND r.account_name IS NOT DISTINCT FROM c.account_name)
"""

REPORT_NAMES_SQL = PRELUDE + (
    "SELECT sheet_id, 'ACCOUNT_COMPARISON_Mar_07_2025.xlsx' AS file_name "
    "FROM sheets_pos WHERE layout <> 'rejected'"
)

REJECTED_INPUTS_SQL = PRELUDE + f"""
SELECT 'register' AS kind, upload_id AS id, 'bad_quantity' AS reason, value FROM bad_uploads
UNION ALL
SELECT 'sheet', sheet_id, 'unknown_layout',
       array_to_string(list_transform(h, lambda x, i: coalesce(x, 'Unnamed: ' || CAST(i - 1 AS VARCHAR))), ', ')
FROM sheets_pos WHERE layout = 'rejected'
UNION ALL
SELECT 'sheet', sheet_id, 'bad_quantity', arg_min(qty, row_no) FROM cells
WHERE layout = 'legacy' AND qty IS NOT NULL AND NOT regexp_matches(qty, '{_STRICT}')
GROUP BY sheet_id
UNION ALL
SELECT 'orphan_lines', sheet_id, 'orphan_lines', CAST(COUNT(*) AS VARCHAR)
FROM invoice_lines WHERE sheet_id NOT IN (SELECT sheet_id FROM invoice_sheets) GROUP BY sheet_id
"""


def as_of_report_sql(as_of: str = "2026-06-30 23:59:59") -> str:
    """:data:`REPORT_ROWS_SQL` over inputs that had arrived by ``as_of`` (UTC)."""
    cut = f"TIMESTAMPTZ '{as_of}+00'"
    return (
        REPORT_ROWS_SQL.replace(
            "FROM invoice_sheets)",
            f"FROM (SELECT * FROM invoice_sheets WHERE extracted_at <= {cut}))",
            1,
        ).replace(
            "FROM register_rows)",
            f"FROM (SELECT * FROM register_rows WHERE uploaded_at <= {cut}))",
            1,
        )
    )


REPORT_SUMMARY_SQL = PRELUDE + """,
report AS (""" + _REPORT + """)
SELECT period, sheet_id,
       COUNT(*) FILTER (WHERE sheet = 'Matched Accounts') AS matched_rows,
       COUNT(*) FILTER (WHERE sheet = 'XLSX Only Accounts') AS invoice_only_rows,
       SUM(total_quantity) FILTER (WHERE sheet = 'Matched Accounts') AS matched_total_quantity,
       SUM(ccd_quantity) FILTER (WHERE sheet = 'Matched Accounts') AS matched_ccd_quantity,
       SUM(difference) FILTER (WHERE sheet = 'Matched Accounts') AS total_difference,
       SUM(total_quantity) FILTER (WHERE sheet = 'XLSX Only Accounts') AS invoice_only_quantity
FROM report GROUP BY period, sheet_id
"""

_NORM = "lower(trim(regexp_replace({x}, '[ \\t\\n\\r\\f\\x0b]+', ' ', 'g')))"

NEAR_MATCHES_SQL = PRELUDE + f""",
spellings AS (SELECT DISTINCT period, account_name AS register_account FROM register
              WHERE account_name IS NOT NULL)
SELECT o.period, o.sheet_id, o.account_name, o.total_ccd_value, s.register_account
FROM invoice_only o JOIN spellings s
  ON o.period = s.period AND {_NORM.format(x="o.account_name")} = {_NORM.format(x="s.register_account")}
WHERE o.account_name IS NOT NULL
"""
