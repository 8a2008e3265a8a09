"""Cells that spreadsheet and CSV readers treat as missing values."""

from __future__ import annotations

# The text values a pandas reader turns into a missing value by default. They apply to
# account names as well as quantities, so an account literally named "NA" is null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
