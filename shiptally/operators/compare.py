"""The comparison: canonical invoice rows against register rows of the same group.

Matched Accounts
    One row per pair of canonical row and register row with the same group (the
    billing period) and the same account. Accounts compare exactly, and a null
    account equals a null account (a null-safe equi-join). Nothing is deduplicated:
    m register rows and n canonical rows of a key give m x n rows.
    ``difference = ccd_quantity - total_quantity``, null if either is null.

XLSX Only Accounts
    Canonical rows whose account has no register row in the group (a null-safe left
    anti join), duplicates kept. Their quantity is labelled ``total_ccd_value``
    although it comes from the invoice. Register-only accounts appear nowhere.

Skew
    One account may carry a large share of all invoice lines, and the join output
    for it is inherently m x n rows. Two mechanisms spread such a key over many
    tasks:

    * by default, adaptive query execution's skew-join handling: a join partition
      far larger than the median is split into several tasks, each joined with a
      copy of the matching partition of the other side. It costs nothing when no
      key is hot, and it applies to both the inner and the left-anti join here;
    * explicit salting, when a key is known to be hot (``all_hot``, used for the
      single-account report) or when ``hot_key_rows`` is given: hot keys' canonical
      rows are spread over ``salt_buckets`` buckets by a hash of the row, and their
      register rows (or, for the anti join, their single distinct key) are copied
      into every bucket. The salt is a pure function of the row, so a retried task
      sees the same buckets. Hot keys are found with one partially aggregated count;
      the list is broadcast, and it has at most ``rows / hot_key_rows`` entries,
      which bounds its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED = "Matched Accounts"
INVOICE_ONLY = "XLSX Only Accounts"

DEFAULT_HOT_KEY_ROWS: int | None = None
DEFAULT_SALT_BUCKETS = 32


def _hot_keys(canonical: DataFrame, by: Sequence[str], hot_key_rows: int) -> DataFrame:
    return (
        canonical.groupBy(*by, "account_name")
        .count()
        .where(F.col("count") > F.lit(hot_key_rows))
        .select(*by, "account_name", F.lit(True).alias("hot"))
    )


def _flag_hot(df: DataFrame, hot: DataFrame, by: Sequence[str]) -> DataFrame:
    d = df.alias("d")
    h = hot.alias("h")
    cond = [F.col(f"d.{b}") == F.col(f"h.{b}") for b in by]
    cond.append(F.col("d.account_name").eqNullSafe(F.col("h.account_name")))
    return d.join(h, cond, "left").select(
        "d.*", F.coalesce(F.col("h.hot"), F.lit(False)).alias("hot")
    )


def _salt(
    canonical: DataFrame,
    register_side: DataFrame,
    by: Sequence[str],
    identity: Sequence[str],
    hot_key_rows: int | None,
    salt_buckets: int,
    all_hot: bool,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join column to both sides."""
    if all_hot:
        c = canonical.withColumn("hot", F.lit(True))
        r = register_side.withColumn("hot", F.lit(True))
    elif hot_key_rows is None or salt_buckets <= 1:
        return canonical.withColumn("salt", F.lit(0)), register_side.withColumn("salt", F.lit(0))
    else:
        hot = _hot_keys(canonical, by, hot_key_rows)
        c = _flag_hot(canonical, hot, by)
        r = _flag_hot(register_side, hot, by)
    bucket = F.pmod(F.xxhash64(*[F.col(x) for x in identity]), F.lit(salt_buckets)).cast("int")
    c = c.withColumn("salt", F.when(F.col("hot"), bucket).otherwise(F.lit(0))).drop("hot")
    copies = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
        F.array(F.lit(0))
    )
    r = r.withColumn("salt", F.explode(copies)).drop("hot")
    return c, r


def _key_condition(by: Sequence[str]) -> list:
    cond = [F.col(f"c.{b}") == F.col(f"r.{b}") for b in by]
    cond.append(F.col("c.account_name").eqNullSafe(F.col("r.account_name")))
    cond.append(F.col("c.salt") == F.col("r.salt"))
    return cond


def compare(
    canonical: DataFrame,
    register: DataFrame,
    by: Sequence[str] = ("period",),
    carry: Sequence[str] = ("sheet_id",),
    *,
    identity: Sequence[str] = ("sheet_id", "row_no"),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    all_hot: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """``(matched, invoice_only)`` for canonical rows against register rows.

    ``canonical`` needs ``by``, ``carry``, ``identity``, ``account_name`` and
    ``total_quantity``; ``register`` needs ``by``, ``account_name`` and
    ``ccd_quantity``. Outputs:

    * matched: ``*by, *carry, account_name, ccd_quantity, total_quantity,
      difference``;
    * invoice_only: ``*by, *carry, account_name, total_ccd_value``.
    """
    by, carry, identity = list(by), list(carry), list(identity)
    canon = canonical.select(*dict.fromkeys(by + carry + identity + ["account_name", "total_quantity"]))
    reg_rows = register.select(*by, "account_name", "ccd_quantity")
    reg_keys = register.select(*by, "account_name").distinct()

    c1, r1 = _salt(canon, reg_rows, by, identity, hot_key_rows, salt_buckets, all_hot)
    matched = (
        c1.alias("c")
        .join(r1.alias("r"), _key_condition(by), "inner")
        .select(
            *[F.col(f"c.{x}") for x in by + carry],
            F.col("c.account_name"),
            F.col("r.ccd_quantity"),
            F.col("c.total_quantity"),
            (F.col("r.ccd_quantity") - F.col("c.total_quantity")).alias("difference"),
        )
    )

    c2, r2 = _salt(canon, reg_keys, by, identity, hot_key_rows, salt_buckets, all_hot)
    invoice_only = (
        c2.alias("c")
        .join(r2.alias("r"), _key_condition(by), "left_anti")
        .select(
            *[F.col(x) for x in by + carry],
            F.col("account_name"),
            F.col("total_quantity").alias("total_ccd_value"),
        )
    )
    return matched, invoice_only


def compare_report(
    canonical: DataFrame,
    register: DataFrame,
    by: Sequence[str] = ("period",),
    carry: Sequence[str] = ("sheet_id",),
    *,
    identity: Sequence[str] = ("sheet_id", "row_no"),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    all_hot: bool = False,
) -> DataFrame:
    """:func:`report_rows` of both outputs of :func:`compare`, from a single outer join, so
    that the canonical rows are computed and shuffled once."""
    by, carry, identity = list(by), list(carry), list(identity)
    canon = canonical.select(*dict.fromkeys(by + carry + identity + ["account_name", "total_quantity"]))
    held = register.select(*by, "account_name", "ccd_quantity", F.lit(True).alias("held"))
    c, r = _salt(canon, held, by, identity, hot_key_rows, salt_buckets, all_hot)
    return c.alias("c").join(r.alias("r"), _key_condition(by), "left").select(
        *[F.col(f"c.{x}") for x in by + carry],
        F.when(F.col("r.held"), F.lit(MATCHED)).otherwise(F.lit(INVOICE_ONLY)).alias("sheet"),
        F.col("c.account_name"),
        F.col("r.ccd_quantity"),
        F.col("c.total_quantity"),
        (F.col("r.ccd_quantity") - F.col("c.total_quantity")).alias("difference"),
    )


def report_rows(
    matched: DataFrame, invoice_only: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Both outputs as one table with a ``sheet`` column naming the report sheet.

    Columns: ``*keep, sheet, account_name, ccd_quantity, total_quantity,
    difference``; invoice-only rows hold their quantity in ``total_quantity`` and
    null ``ccd_quantity`` and ``difference``.
    """
    keep = list(keep)
    m = matched.select(
        *keep,
        F.lit(MATCHED).alias("sheet"),
        "account_name",
        "ccd_quantity",
        "total_quantity",
        "difference",
    )
    o = invoice_only.select(
        *keep,
        F.lit(INVOICE_ONLY).alias("sheet"),
        "account_name",
        F.lit(None).cast("double").alias("ccd_quantity"),
        F.col("total_ccd_value").alias("total_quantity"),
        F.lit(None).cast("double").alias("difference"),
    )
    return m.unionByName(o)
