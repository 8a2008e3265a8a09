"""The two number rules of the comparison.

* **Lenient** (invoice ``New Unit`` cells): after trimming white space, a signed
  decimal with an optional exponent, or ``inf``/``infinity`` in any case, is its
  number; anything else -- null, ``NaN``, ``1,200``, ``$5``, ``(3)``, ``1d``, ``TBD``
  -- counts as 0.
* **Strict** (register ``CCD Quantity`` and invoice ``Shipped`` cells): a plain
  decimal with optional sign, fraction and exponent. Any other non-null text is an
  error that rejects the whole upload or sheet; it is never turned into 0.

Both guard the cast with a pattern, because Spark's own cast also accepts forms such
as ``1d`` or ``NaN`` that the comparison must not count. The patterns end in ``\\z``: ``$`` would
also match before a final line break.

Totals are summed exactly, so they do not depend on the order in which rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No white space, no thousands separators.
STRICT_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# The lenient form: the same decimal or an infinity, with white space around it.
# Java's \s is the ASCII white space set that pandas' number parser skips.
LENIENT_NUMBER = (
    r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity)))\s*\z"
)

_EXACT = "decimal(38,18)"


def total(quantity: str) -> Column:
    """The sum of a column of doubles, null without any, as an aggregate.

    Doubles added in another order can give another last digit. Those below 10**12 that
    have at most 18 decimals are therefore added as decimals; their total is the same for
    any partitioning, and 0.1 + 0.2 is 0.3. All others, infinities too, are added as they are.
    """
    q = F.col(quantity)
    exact = F.when(F.abs(q) < 1e12, q.cast(_EXACT))
    exact = F.when(exact.cast("double") == q, exact)
    sums = F.sum(exact).cast("double"), F.sum(F.when(exact.isNull(), q))
    return F.when(sums[1].isNull(), sums[0]).otherwise(F.coalesce(sums[0], F.lit(0.0)) + sums[1])
