"""shiptally: reconcile invoiced quantities against an account register with Spark.

A register lists accounts with a "CCD Quantity". An invoice is the first sheet of a
dealer workbook in one of three layouts. The comparison reduces every invoice to
canonical (account, quantity) rows, joins them to the register of the same billing
period on the exact account text (a null account equals a null account), and
reports two tables:

* ``Matched Accounts`` -- one row per pair of invoice row and register row with the
  same account, with ``difference = ccd_quantity - total_quantity``;
* ``XLSX Only Accounts`` -- invoice rows whose account is not in the register.

Everything is expressed with DataFrames so that it runs unchanged from a laptop to a
large cluster. See README.md for the module map.
"""

from shiptally.functions.nulls import NULL_TOKENS
from shiptally.operators.layouts import LAYOUTS, Layout, classify_sheets

__all__ = [
    "NULL_TOKENS",
    "LAYOUTS",
    "Layout",
    "classify_sheets",
]
