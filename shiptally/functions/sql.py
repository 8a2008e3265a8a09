"""The comparison's rules as SQL expression text, for building whole projections in one
call.

Each function takes SQL expression text and returns SQL expression text; wrap the
result in ``F.expr`` or pass it to ``selectExpr``. Building a projection from one
SQL string costs a single round trip to the JVM, where composing ``Column``
objects costs one per node; Catalyst receives the same expression either way.
"""

from __future__ import annotations

from shiptally.functions.headers import EDGE_SPACE
from shiptally.functions.nulls import NULL_TOKENS
from shiptally.functions.numbers import LENIENT_NUMBER, STRICT_NUMBER


def literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKENS = ", ".join(literal(t) for t in NULL_TOKENS)


def null_if_token(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def lenient_number(x: str) -> str:
    pattern = literal(LENIENT_NUMBER)
    return (
        f"(CASE WHEN {x} RLIKE {pattern} "
        f"THEN CAST(regexp_extract({x}, {pattern}, 1) AS DOUBLE) ELSE 0.0D END)"
    )


def strict_number(x: str) -> str:
    return f"(CASE WHEN {x} RLIKE {literal(STRICT_NUMBER)} THEN CAST({x} AS DOUBLE) END)"


def is_bad_strict(x: str) -> str:
    return f"coalesce({x} IS NOT NULL AND NOT {x} RLIKE {literal(STRICT_NUMBER)}, false)"


def clean_label(x: str) -> str:
    return f"regexp_replace(replace({x}, '\\n', ' '), {literal(EDGE_SPACE)}, '')"


def clean_header(x: str) -> str:
    return f"transform({x}, h -> {clean_label('h')})"
