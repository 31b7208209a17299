"""Standard recursive forms of the indicators that the silver layer computes with simple averages.

Spark window functions can't express a value that depends on its own previous value. Spark still
partitions and sorts the bars; pandas then smooths many symbols at once in each Arrow batch.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, when

from marketlake.functions.numbers import is_finite
from marketlake.functions.windows import history_window, cumulative_window
from marketlake.operators.indicators import (
    FAST_BARS,
    RSI_BARS,
    SIGNAL_BARS,
    SLOW_BARS,
    gain_and_loss,
    relative_strength_index,
)
from marketlake.schemas import BAR_KEY, DATE, DOUBLE, STRING, struct


def compute_exponential_macd(bars: DataFrame) -> DataFrame:
    """Compute EMAs and MACD over each symbol's full history of finite closes."""
    closes = bars.where(is_finite("close")).select(*BAR_KEY, "close")
    smoothed = _map_histories(
        closes, _compute_macd, ["ema_12", "ema_26", "macd", "macd_signal"]
    )
    return smoothed.withColumn("macd_histogram", col("macd") - col("macd_signal"))


def compute_wilder_rsi(bars: DataFrame) -> DataFrame:
    """Compute Wilder's RSI, seeded on bar 15 with simple averages over 14 price changes."""
    closes = bars.where(is_finite("close")).repartition("symbol")
    change = col("close") - lag("close").over(history_window())
    changes = closes.withColumns(
        {"moves": row_number().over(history_window()) - 1, "change": change}
    )

    def seed_with_sma(value: Column) -> Column:
        seed = F.sum(value).over(cumulative_window()) / RSI_BARS
        return when(col("moves") == RSI_BARS, seed).when(col("moves") > RSI_BARS, value)

    inputs = [
        seed_with_sma(value).alias(name)
        for name, value in gain_and_loss(col("change")).items()
    ]
    smoothed = _map_histories(
        changes.select(*BAR_KEY, *inputs),
        _compute_wilder_averages,
        ["avg_gain", "avg_loss"],
    )
    rsi = relative_strength_index(col("avg_gain"), col("avg_loss"))
    return smoothed.withColumn("rsi_14", rsi)


def _compute_macd(rows: pd.DataFrame) -> list[pd.Series]:
    fast = _compute_ema(rows["close"], span=FAST_BARS)
    slow = _compute_ema(rows["close"], span=SLOW_BARS)
    return [fast, slow, fast - slow, _compute_ema(fast - slow, span=SIGNAL_BARS)]


def _compute_wilder_averages(rows: pd.DataFrame) -> list[pd.Series]:
    return [
        _compute_ema(rows[column], alpha=1 / RSI_BARS) for column in ("gain", "loss")
    ]


def _compute_ema(values: pd.Series, **ewm_kwargs: float) -> pd.Series:
    """Compute each symbol's exponential moving average, starting at its first non-null value."""
    return (
        values.groupby(level=0)
        .ewm(adjust=False, **ewm_kwargs)
        .mean()
        .set_axis(values.index)
    )


def _map_histories(
    bars: DataFrame,
    func: Callable[[pd.DataFrame], list[pd.Series]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Replace the non-key columns of ``bars`` with the ``output_cols`` computed by ``func``.

    ``func`` receives complete histories in date order, indexed by an ascending ID per symbol.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_symbol(batches):
            symbol_ids = table["symbol"].combine_chunks().dictionary_encode().indices
            rows = (
                table.drop_columns(BAR_KEY).to_pandas().set_axis(symbol_ids.to_numpy())
            )
            result = table.select(BAR_KEY)
            for name, values in zip(output_cols, func(rows), strict=True):
                result = result.append_column(name, pa.array(values))
            yield from result.combine_chunks().to_batches()

    schema = struct(symbol=STRING, date=DATE, **dict.fromkeys(output_cols, DOUBLE))
    return (
        bars.repartition("symbol")
        .sortWithinPartitions(BAR_KEY)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no symbol spans a batch boundary."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_symbol_offset = pc.index(table["symbol"], table["symbol"][-1]).as_py()
        if last_symbol_offset:
            yield table.slice(0, last_symbol_offset)
        buffered = table.slice(last_symbol_offset).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
