"""Array literals for fitted parameters and labels, each built in a single JVM call."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(numbers: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal, preserving exact values and infinities."""
    return F.expr(_doubles_sql(numbers))


def integer_array(numbers: Iterable[int | None]) -> Column:
    """Build an ``array<int>`` literal that may contain nulls."""
    items = ", ".join(
        "NULL" if number is None else str(int(number)) for number in numbers
    )
    return F.expr(f"CAST(array({items}) AS array<int>)")


def double_matrix(rows: Iterable[Iterable[float]]) -> Column:
    """Build an ``array<array<double>>`` literal."""
    return F.expr(
        f"CAST(array({', '.join(map(_doubles_sql, rows))}) AS array<array<double>>)"
    )


def string_array(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal. Values are hex-encoded to avoid SQL escaping."""
    items = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return F.expr(f"CAST(array({items}) AS array<string>)")


def parameter_array(array: Column, reference_col: str) -> Column:
    """Wrap an array literal that changes between iterations so generated code can be reused.

    Spark inlines plain literals into generated code, which would force a recompile per iteration.
    Depending on the array column ``reference_col`` makes Spark treat the values as data instead.
    """
    return F.when(F.size(reference_col) >= 0, array)


def _doubles_sql(numbers: Iterable[float]) -> str:
    items = ", ".join(f"'{float(number)!r}'" for number in numbers)
    return f"CAST(array({items}) AS array<double>)"
