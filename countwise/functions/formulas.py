"""Spark SQL builders for arithmetic over a record's classes and feature positions.

In a formula, ``k`` is the class index, ``i`` is the position, and ``entry`` is the lookup result
for that position, as in ``entry[k] * weights[i]``.

Spark generates code for plain arithmetic but interprets lambdas, which is several times slower.
Formulas are therefore unrolled for small numbers of classes and positions, and fall back to
higher-order functions for large ones. Both forms give identical results.
"""

import re

MOST_WRITTEN_OUT = 48

# Identity element for each operator.
NEUTRAL = {"*": "1D", "+": "0D"}


def substitute(formula: str, **values: int | str) -> str:
    """Replace each named variable in the formula with its value."""
    return re.sub(
        rf"\b({'|'.join(values)})\b", lambda match: str(values[match[0]]), formula
    )


def each(size: int, formula: str) -> str:
    """Build SQL for an array of the formula's values for ``k`` in ``range(size)``."""
    if size == 0:
        return f"transform(CAST(array() AS array<int>), k -> {formula})"
    if size <= MOST_WRITTEN_OUT:
        return f"array({', '.join(substitute(formula, k=k) for k in range(size))})"
    # Keep k=0 outside the lambda: a column referenced only inside is recomputed for every class.
    tail_sql = f"transform(sequence(1, {size - 1}), k -> {formula})"
    return f"array_prepend({tail_sql}, {substitute(formula, k=0)})"


def total(size: int, formula: str) -> str:
    """Build SQL that sums the formula over ``k`` in ``range(size)``."""
    if 0 < size <= MOST_WRITTEN_OUT:
        return " + ".join(f"({substitute(formula, k=k)})" for k in range(size))
    return f"aggregate({each(size, formula)}, 0D, (so_far, term) -> so_far + term)"


def fold(size: int, unroll_width: int, operator: str, start: str, operand: str) -> str:
    """Build SQL that folds ``operand`` over ``_entries`` per class, with initial value ``start``.

    Operands are applied strictly in position order, and nulls are skipped. Only records with more
    than ``unroll_width`` entries fall back to a higher-order fold.
    """
    step = f"{operator} coalesce({operand}, {NEUTRAL[operator]})"
    step = substitute(step, entry="get(_entries, i)")
    unrolled_sql = " ".join(
        [f"({start})", *(substitute(step, i=i) for i in range(unroll_width))]
    )
    aggregate_sql = f"aggregate(sequence(0, size(_entries) - 1), {start}, (so_far, i) -> so_far {step})"
    class_indices = f"slice(sequence(0, {size}), 1, {size})"
    is_wide = f"size(_entries) > {unroll_width}"
    fallback_sql = (
        f"if({is_wide}, transform({class_indices}, k -> {aggregate_sql}), NULL)"
    )
    # Subexpression elimination shares an entry lookup across classes only outside `if` branches.
    return (
        f"get(array({each(size, unrolled_sql)}, {fallback_sql}), if({is_wide}, 1, 0))"
    )
