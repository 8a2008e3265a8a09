"""The comparison for one register table and one invoice table with named columns.

This is the single-pair form: a register with ``Account Name`` and ``CCD
Quantity`` columns, and an invoice whose column names follow one of the three
layouts. Invoice column names are cleaned first (newline to space, ends stripped);
register names must match exactly. Checks happen while the plan is built, before
any data is read:

* an invoice in no known layout raises :class:`UnknownLayoutError`, naming every
  layout and the columns found; this check comes first;
* a register without both columns raises :class:`MissingColumnsError`, naming the
  missing columns (sorted) and the columns found.

Columns are picked by position, not by name, because Spark resolves names without
regard to case and reads a dot as a field access. Quantities must be numbers or
text; text follows the strict rule in the register and in ``Shipped`` (a value
that is not a number fails when it is evaluated) and the lenient rule in ``New
Unit``. ``by`` columns, such as a billing period, reconcile many pairs in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiptally.functions import sql as sqlf
from shiptally.functions.numbers import STRICT_NUMBER, total
from shiptally.operators import compare as cmp
from shiptally.operators.layouts import (
    ACCOUNT,
    CCD_QUANTITY,
    LAYOUTS,
    REGISTER_COLUMNS,
    TOTAL_QUANTITY,
    Layout,
    layout_of,
)


class ReconcileInputError(ValueError):
    """An input table cannot be compared."""


class UnknownLayoutError(ReconcileInputError):
    """The invoice's column names fit no layout. ``found`` holds them, cleaned."""

    def __init__(self, found: Sequence[str]):
        self.found = list(found)
        known = ", ".join(f"'{lay.key}' with '{lay.quantity}'" for lay in LAYOUTS)
        super().__init__(f"no invoice layout ({known}) fits the columns {self.found}")


class MissingColumnsError(ReconcileInputError):
    """The register lacks the columns ``missing``, sorted; ``found`` holds what it has."""

    def __init__(self, missing: Sequence[str], found: Sequence[str]):
        self.missing, self.found = sorted(missing), list(found)
        super().__init__(f"the register has {self.found} but needs {self.missing} as well")


def clean_name(label) -> str:
    return str(label).replace("\n", " ").strip()


def invoice_layout(invoice: DataFrame) -> Layout:
    """The layout of an invoice table from its cleaned column names."""
    names = [clean_name(c) for c in invoice.columns]
    if layout := layout_of(names):
        return layout
    raise UnknownLayoutError(names)


def _pick(df: DataFrame, labels: list[str], picks: dict[str, str], by: Sequence[str], **more: Column) -> DataFrame:
    """Select columns by their labels (one for each column), renamed; the first of any
    repeated label wins."""
    names = list(df.columns)
    tmp = [f"c{i}" for i in range(len(names))]
    positional = df.toDF(*tmp)
    cols = []
    for label, alias in picks.items():
        cols.append(F.col(tmp[labels.index(label)]).alias(alias))
    for b in by:
        cols.append(F.col(tmp[names.index(b)]).alias(b))
    return positional.select(*cols, *(c.alias(name) for name, c in more.items()))


def _account(df: DataFrame, tokens: bool) -> str:
    text = _as_text(df, "a")
    return sqlf.null_if_token(text) if tokens else text


def _as_text(df: DataFrame, column: str) -> str:
    """SQL text for a column as string: whole doubles without a fraction."""
    typ = dict(df.dtypes)[column]
    if typ in ("float", "double"):
        return (
            f"CASE WHEN isnan({column}) THEN NULL "
            f"WHEN {column} = floor({column}) AND abs({column}) < 1e15 "
            f"THEN CAST(CAST({column} AS BIGINT) AS STRING) ELSE CAST({column} AS STRING) END"
        )
    return f"CAST({column} AS STRING)"


def _strict(text: str, what: str) -> str:
    """SQL: the number in ``text``, null for null, an error for anything else."""
    return (
        f"CASE WHEN {text} IS NULL THEN NULL "
        f"WHEN {text} RLIKE {sqlf.literal(STRICT_NUMBER)} THEN CAST({text} AS DOUBLE) "
        f"ELSE raise_error(concat({sqlf.literal(what + ' is not a number: ')}, {text})) END"
    )


def register_table(register: DataFrame, by: Sequence[str] = (), tokens: bool = True) -> DataFrame:
    """``*by, account_name, ccd_quantity`` of a register table, checked."""
    if lacking := [c for c in REGISTER_COLUMNS if c not in register.columns]:
        raise MissingColumnsError(lacking, register.columns)
    r = _pick(register, register.columns, {ACCOUNT: "a", CCD_QUANTITY: "q"}, by)
    qty = sqlf.null_if_token(_as_text(r, "q"))
    return r.selectExpr(
        *by,
        f"{_account(r, tokens)} AS account_name",
        f"{_strict(qty, CCD_QUANTITY)} AS ccd_quantity",
    )


def canonical_invoice(invoice: DataFrame, by: Sequence[str] = (), tokens: bool = True) -> DataFrame:
    """``*by, account_name, total_quantity, row_no`` of an invoice table.

    ``legacy`` rows pass through one by one (``row_no`` is a hash of all their columns, by
    which salting spreads them alike in every attempt of a task); ``summary`` and ``customer`` rows with an account are
    summed per account and ``by`` group with the lenient number rule.
    """
    layout = invoice_layout(invoice)
    whole_row = F.xxhash64(*(F.col(f"c{i}") for i in range(len(invoice.columns))))
    inv = _pick(invoice, [clean_name(c) for c in invoice.columns], {layout.key: "a", layout.quantity: "q"}, by, row_no=whole_row)
    account = _account(inv, tokens)
    qty = sqlf.null_if_token(_as_text(inv, "q"))
    if not layout.summed:
        return inv.selectExpr(
            *by,
            f"{account} AS account_name",
            f"{_strict(qty, layout.quantity)} AS total_quantity",
            "row_no",
        )
    return (
        inv.selectExpr(*by, f"{account} AS account_name", f"{sqlf.lenient_number(qty)} AS quantity")
        .where(F.col("account_name").isNotNull())
        .groupBy(*by, "account_name")
        .agg(total("quantity").alias("total_quantity"))
        .withColumn("row_no", F.lit(None).cast("bigint"))
    )


def reconcile(
    register: DataFrame, invoice: DataFrame, by: Sequence[str] = (), tokens: bool = True, **options
) -> tuple[DataFrame, DataFrame]:
    """``(matched, invoice_only)`` with the report's column names. ``tokens=False`` is for
    tables whose missing cells are null already: an account called ``NA`` is then an account.

    * ``Matched Accounts``: ``*by, Account Name, CCD Quantity, Total Quantity,
      Difference``;
    * ``XLSX Only Accounts``: ``*by, Account Name, TOTAL CCD Value``.
    """
    canonical = canonical_invoice(invoice, by, tokens)
    reg = register_table(register, by, tokens)
    matched, only = cmp.compare(
        canonical, reg, list(by), (), identity=("row_no",), **options
    )
    matched = matched.select(
        *by,
        F.col("account_name").alias(ACCOUNT),
        F.col("ccd_quantity").alias(CCD_QUANTITY),
        F.col("total_quantity").alias(TOTAL_QUANTITY),
        F.col("difference").alias("Difference"),
    )
    only = only.select(
        *by,
        F.col("account_name").alias(ACCOUNT),
        F.col("total_ccd_value").alias("TOTAL CCD Value"),
    )
    return matched, only
