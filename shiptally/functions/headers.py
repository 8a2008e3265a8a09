"""Header cleaning, the only text cleaning the comparison applies.

Each invoice header cell has every newline replaced by one space and white space
stripped at both ends. Inner runs of spaces, inner carriage returns and case are
kept, so ``Ship To  \\nDealer`` stays unrecognised. Register headers are never
cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a label: Unicode white space plus the four ASCII
# separator controls that Python's str.strip also removes.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def display_header(clean: Column) -> Column:
    """Cleaned labels joined by ``, `` for messages; a blank cell shows as
    ``Unnamed: <0-based position>`` as a spreadsheet reader would name it."""
    named = F.transform(
        clean, lambda x, i: F.coalesce(x, F.concat(F.lit("Unnamed: "), i.cast("string")))
    )
    return F.array_join(named, ", ")
