"""SQL CASE expressions that branch on a row's group key."""

from collections.abc import Mapping

GroupKey = int | None


def build_case_sql(
    column: str, expressions: Mapping[GroupKey, str], otherwise: str = "NULL"
) -> str:
    """Build a null-safe SQL CASE that maps the values of an integer column to expressions."""
    branches = " ".join(
        f"WHEN {column} <=> {'NULL' if key is None else int(key)} THEN {expression}"
        for key, expression in expressions.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise
