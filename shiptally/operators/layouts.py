"""Invoice layouts and their detection from a sheet's header row.

A sheet's layout is the first of :data:`LAYOUTS` whose key and quantity headers are
both among its cleaned header labels, compared exactly (case and inner spaces
count). Extra columns are allowed. A sheet that matches none is rejected; a sheet
that only has the canonical names ``Account Name`` and ``Total Quantity`` is
rejected too, because those are not a layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shiptally.functions import sql as sqlf


@dataclass(frozen=True)
class Layout:
    name: str
    key: str
    quantity: str
    summed: bool


# The three invoice layouts in the order they are tried: name, account header,
# quantity header, and whether the quantities are summed per account.
LAYOUTS: tuple[Layout, ...] = (
    Layout("legacy", "Ship To Dealer", "Shipped", summed=False),
    Layout("summary", "Ship To", "New Unit", summed=True),
    Layout("customer", "Ship to Customer Name", "New Unit", summed=True),
)
REJECTED = "rejected"
SUMMED_LAYOUTS = tuple(lay.name for lay in LAYOUTS if lay.summed)

# Names the comparison outputs use.
ACCOUNT = "Account Name"
CCD_QUANTITY = "CCD Quantity"
TOTAL_QUANTITY = "Total Quantity"
REGISTER_COLUMNS = (ACCOUNT, CCD_QUANTITY)


def _layout_sql(clean: str) -> tuple[str, str, str]:
    """``(layout, key_column, quantity_column)`` as SQL over a cleaned header."""
    pos = {}
    for lay in LAYOUTS:
        for label in (lay.key, lay.quantity):
            pos[label] = f"array_position({clean}, {sqlf.literal(label)})"
    found = {
        lay.name: f"({pos[lay.key]} > 0 AND {pos[lay.quantity]} > 0)" for lay in LAYOUTS
    }
    layout = "CASE " + " ".join(
        f"WHEN coalesce({found[lay.name]}, false) THEN {sqlf.literal(lay.name)}" for lay in LAYOUTS
    ) + f" ELSE {sqlf.literal(REJECTED)} END"
    key = "CASE " + " ".join(
        f"WHEN coalesce({found[lay.name]}, false) THEN CAST({pos[lay.key]} - 1 AS INT)"
        for lay in LAYOUTS
    ) + " END"
    quantity = "CASE " + " ".join(
        f"WHEN coalesce({found[lay.name]}, false) THEN CAST({pos[lay.quantity]} - 1 AS INT)"
        for lay in LAYOUTS
    ) + " END"
    return layout, key, quantity


def classify_sheets(sheets: DataFrame, header: str = "header") -> DataFrame:
    """Add ``clean_header``, ``layout``, ``key_column`` and ``quantity_column``.

    A narrow projection: no shuffle, one pass over the sheet table.
    """
    layout, key, quantity = _layout_sql("clean_header")
    return sheets.selectExpr(
        "*", f"{sqlf.clean_header(sqlf.ident(header))} AS clean_header"
    ).selectExpr(
        "*",
        f"{layout} AS layout",
        f"{key} AS key_column",
        f"{quantity} AS quantity_column",
    )


def layout_of(labels: list[str | None]) -> Layout | None:
    """The layout of one header list already cleaned, for driver-side checks of a
    single table's column names."""
    present = set(x for x in labels if x is not None)
    for lay in LAYOUTS:
        if lay.key in present and lay.quantity in present:
            return lay
    return None
