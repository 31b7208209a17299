"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates between 0 and ``max_repeats`` that meet each source's token target, the mix
uses those closest in relative entropy to sampling every document once. The solution is an
exponential tilt::

    rate = min(max_repeats, exp(tilt * size))

with one tilt per source, found by minimizing the convex dual. The dual's gradient is the sampled
token count minus the target, and its Hessian is diagonal. Both are sums over *cells* (documents
grouped by source and size), so Newton's method runs on that aggregate regardless of row count.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    struct,
    try_divide,
    when,
)

from marketlake.llm.groups import SaltedGroups
from marketlake.llm.tables import unique_column_name, text_or_empty
from marketlake.sources.scratch import Materializer, materialize, working_tables

_TOLERANCE = 1e-9
_STEPS_PER_JOB = 8
_MAX_JOBS = 25


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text_col), lit(r"\S+")).cast("long")


def balance_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_repeats: int = 3,
    budget_share: float = 1.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add per-source ``source_size`` and ``target``, and per-row sampling ``rate`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. The token budget is ``budget_share`` of the
    total size, allocated by weight. Each target is capped at ``max_repeats`` times the source's
    size, and the excess is redistributed. Copies are the rate rounded down or up, so that a source
    misses its target by at most half its longest document, and usually by only a few tokens.

    Null is treated as a regular source, and a source with no weight gets no budget. A null or
    negative size counts as 0; such a row uses no budget and keeps one copy. Duplicate rows are
    separate documents. Among equal sizes, a hash of the id determines which rows are rounded up.
    Empty input produces empty output.
    """
    size = greatest(col(size_col).cast("long"), lit(0))
    cell_key = struct(
        struct(col(source_col).alias("name")).alias("source"), size.alias("size")
    )
    by_cell = SaltedGroups(docs, cell_key, [id_col])
    with working_tables() as store:
        cells = store(by_cell.sizes().select("key.*", "rows"))
        sources = _compute_source_targets(
            cells, weights, max_repeats, budget_share, store
        )
        tilted = _solve_tilts(cells.join(sources, "source"), max_repeats, store)
        rates = tilted.withColumn("rate", _sampling_rate(max_repeats))
        plan = materialize(_round_cells(rates).drop("source", "size"))

    cell_col = unique_column_name(docs, "cell")
    cell = col(cell_col)
    copies = call_function("div", cell["copies"] + cell["rank"], cell["rows"])
    columns = {field: cell[field] for field in ("source_size", "target", "rate")}
    ranked = by_cell.numbered(docs, cell_col, plan)
    return ranked.withColumns({**columns, "copies": copies}).drop(cell_col)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    max_repeats: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Emit each row of ``docs``, unchanged, once per copy assigned by :func:`balance_sources`."""
    sized = docs.select(
        struct("*").alias("row"),
        col(id_col).alias("doc_id"),
        col(source_col).alias("source"),
        size.alias("size"),
    )
    balanced = balance_sources(sized, weights, max_repeats)
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return balanced.select("row", exploded_copies).select("row.*")


def _compute_source_targets(
    cells: DataFrame,
    weights: DataFrame,
    max_repeats: int,
    budget_share: float,
    store: Materializer,
) -> DataFrame:
    """Allocate the token budget by weight, using water-filling to redistribute capped excess."""
    weights = weights.groupBy(struct(col("source").alias("name")).alias("source"))
    sources = store(
        cells.groupBy("source")
        .agg(F.sum(col("size") * col("rows")).alias("source_size"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        capped = cap <= weight * level
        remaining = F.sum(
            col("source_size") * budget_share - when(capped, cap).otherwise(0)
        )
        new_level = sources.agg(
            try_divide(remaining, F.sum(when(~capped, weight)))
        ).first()[0]
        if new_level is None or new_level <= level:
            target = least(cap, weight * level)
            return sources.select("source", "source_size", target.alias("target"))
        level = new_level


def _sampling_rate(max_repeats: int) -> Column:
    """Compute the tilted rate, special-casing capped and excluded sources (infinite tilt)."""
    return (
        when(col("size") == 0, 1.0)
        .when(col("target") <= 0, 0.0)
        .when(col("target") >= col("source_size") * max_repeats, float(max_repeats))
        .otherwise(least(exp(col("tilt") * col("size")), lit(float(max_repeats))))
    )


def _solve_tilts(cells: DataFrame, max_repeats: int, store: Materializer) -> DataFrame:
    """Run Newton's method on all sources at once until each meets its token target."""
    # Nonzero sizes are at least 1, so these initial bounds bracket the solution.
    lower_bound = least(log(try_divide("target", "source_size")), lit(0.0)) - 1
    cells = cells.withColumns(
        {
            "tilt": lit(0.0),
            "too_low": lower_bound,
            "too_high": lit(math.log(max_repeats) + 1),
        }
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            cells = _newton_step(cells, max_repeats)
        cells = store(cells)
        if not cells.filter("NOT solved").count():
            return cells
    raise ArithmeticError("the sources' tilts did not converge")


def _newton_step(cells: DataFrame, max_repeats: int) -> DataFrame:
    """Apply one Newton step, falling back to bisection if it would leave the bracket."""
    window = Window.partitionBy("source")
    rate = _sampling_rate(max_repeats)
    tokens = rate * col("rows") * col("size")
    cells = cells.withColumns(
        {
            "gradient": F.sum(tokens).over(window) - col("target"),
            "hessian": F.sum(when(rate < max_repeats, tokens * col("size"))).over(
                window
            ),
        }
    )
    tilt, gradient = col("tilt"), col("gradient")
    converged = F.abs(gradient) <= _TOLERANCE * col("target")
    lower_bound = when(gradient < 0, tilt).otherwise(col("too_low"))
    upper_bound = when(gradient > 0, tilt).otherwise(col("too_high"))
    newton_tilt = tilt - try_divide(gradient, col("hessian"))
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > lower_bound) & (newton_tilt < upper_bound), newton_tilt)
        .otherwise((lower_bound + upper_bound) / 2)
    )
    return cells.withColumns(
        {
            "tilt": next_tilt,
            "too_low": lower_bound,
            "too_high": upper_bound,
            "solved": converged,
        }
    ).drop("gradient", "hessian")


def _round_cells(cells: DataFrame) -> DataFrame:
    """Assign integer ``copies`` to cells, longest first, carrying token rounding error forward."""

    def round_source(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        copies = []
        carry = 0.0
        for size, n_rows, rate in zip(
            *group.select(["size", "rows", "rate"]).to_pydict().values()
        ):
            unclamped = round(n_rows * rate + carry / max(size, 1))
            copies.append(
                min(max(unclamped, n_rows * math.floor(rate)), n_rows * math.ceil(rate))
            )
            carry += (n_rows * rate - copies[-1]) * size
        return group.append_column("copies", pa.array(copies, pa.int64()))

    # Round off the last digits of the rate, which depend on floating-point summation order.
    cells = cells.select(
        "source",
        "size",
        "rows",
        "source_size",
        "target",
        F.round("rate", 8).alias("rate"),
    )
    schema = cells.schema.toNullable().add("copies", "long")
    rounded = cells.groupBy("source").applyInArrow(round_source, schema)
    return rounded.withColumn("key", struct("source", "size"))
