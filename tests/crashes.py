"""Fault injection for simulating a crash in the middle of a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from marketlake.sources.dated_table import DatePartitionedTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_while_overwriting(after: int = 0) -> Iterator[None]:
    """Let ``after`` overwrites succeed; the next one clears its partitions and then crashes."""
    original_overwrite = DatePartitionedTable._overwrite
    call_counter = count()

    def failing_overwrite(table, df, partitions):
        if next(call_counter) < after:
            return original_overwrite(table, df, partitions)
        original_overwrite(table, df.limit(0), table.sizes(df))
        raise SimulatedCrash

    with patch.object(DatePartitionedTable, "_overwrite", failing_overwrite):
        yield
