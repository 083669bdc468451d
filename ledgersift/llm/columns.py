"""Column expressions that several text operators share. None of them leaves the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and pass it to ``body``.

    An expression that is written inside a lambda is computed again for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: str | Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(text, F.lit(""))


def split_on_whitespace(text: str | Column) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    # Splitting at one plain character takes less than half the time of a regular expression.
    spaced = null_to_empty(text)
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def index_range(count: Column) -> Column:
    """The array 0, 1, ... below ``count``, which is empty unless the count is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(numbers: Column) -> Column:
    """The sum of an array of whole numbers; 0 if it is empty."""
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + number
    )
