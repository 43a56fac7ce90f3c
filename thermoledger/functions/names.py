"""Normalise place names for use as join keys between readings and population updates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_place_name_sql(name_expr: str) -> str:
    """Build SQL that trims and collapses spaces and capitalises only the first letter of each word.

    Only spaces delimit words: ``STOKE-ON-TRENT`` becomes ``Stoke-on-trent``. ``initcap`` is not
    equivalent, since it uses title case, which differs from upper case for letters like ``ǆ``.
    """
    words = f"array_remove(split({name_expr}, ' '), '')"
    capitalised = "upper(left(word, 1)) || lower(substr(word, 2))"
    return f"array_join(transform({words}, word -> {capitalised}), ' ')"


def normalise_place_name(column: str) -> Column:
    """Normalise the place names in a column, preserving nulls."""
    return F.expr(normalise_place_name_sql(f"`{column}`"))
