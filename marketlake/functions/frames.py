"""Sliding window frames represented as arrays, and statistics over them.

Spark's window operator recomputes a sliding frame for every row and every aggregate. Fetching each
preceding value once with ``lag`` lets all statistics share it and reduces them to arithmetic in
generated code, which is several times faster. The optimizer eliminates the arrays and prunes
unused elements. Unlike with a running total, a huge or infinite value stops affecting the result
once it leaves the frame.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def trailing_frame(column: str, length: int, step: int = 1) -> Column:
    """Build an array of the column's trailing ``length`` values per symbol, ``step`` bars apart.

    Index 0 is the current bar. Elements before the symbol's first bar are null.
    """
    lag_exprs = (
        f"lag({column}, {i * step}) OVER (PARTITION BY symbol ORDER BY date)"
        for i in range(1, length)
    )
    return expr(f"array({', '.join([column, *lag_exprs])})")


def frame_element_exprs(frame: str, length: int, field: str | None = None) -> list[str]:
    """Return SQL expressions for a frame's latest ``length`` elements, or for one field of each."""
    return [
        f"get({frame}, {i})" + (f".{field}" if field else "") for i in range(length)
    ]


def total(terms: Iterable[str]) -> Column:
    """Sum SQL expressions as doubles, treating nulls as zero."""
    return expr(" + ".join(f"coalesce(double({term}), 0D)" for term in terms) or "0D")


def shifted_sum(values: list[str], weights: list[str] | None = None) -> Column:
    """Sum each value's offset from the first. The result is exactly zero if all are equal."""
    return total(_apply_weights(_offsets_from_first(values), weights))


def co_moment(
    xs: list[str], ys: list[str], count: Column, weights: list[str] | None = None
) -> Column:
    """Compute the sum of ``(x - mean x) * (y - mean y)`` over the non-null elements.

    ``count`` is the number of those elements, or the sum of their ``weights``. When ``xs`` equals
    ``ys``, this is the sum of squared deviations. Values are shifted by the first element for
    numerical stability.
    """
    products = [
        f"{x} * {y}"
        for x, y in zip(_offsets_from_first(xs), _offsets_from_first(ys), strict=True)
    ]
    product_of_sums = shifted_sum(xs, weights) * shifted_sum(ys, weights)
    return total(_apply_weights(products, weights)) - product_of_sums / count


def _offsets_from_first(values: list[str]) -> list[str]:
    return [f"({value} - {values[0]})" for value in values[1:]]


def _apply_weights(offsets: list[str], weights: list[str] | None) -> list[str]:
    if weights is None:
        return offsets
    return [
        f"{offset} * {weight}"
        for offset, weight in zip(offsets, weights[1:], strict=True)
    ]
