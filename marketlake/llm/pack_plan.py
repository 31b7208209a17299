"""Plan sequence packing with shortest-pack-first histogram packing (Krell et al., 2021).

The plan records how many sequences use each pattern of lengths. Its size depends only on the
capacity, and pieces are mapped to slots by their rank among pieces of the same length.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_MAX_SPLIT_PASSES = 4


class Pattern(NamedTuple):
    """A layout shared by ``sequences`` packs: ``used`` tokens in ordered (length, repeats) runs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, repeats: int, sequences: int) -> "Pattern":
        """Return a pattern for ``sequences`` packs with ``repeats`` more pieces of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), sequences)


class Lot(NamedTuple):
    """A slice of ``length`` tokens at offset ``skip``, taken from each of ``count`` pieces.

    The source pieces have length ``whole`` and ranks starting at ``first_rank``. The resulting
    slices have ranks starting at ``new_rank``.
    """

    whole: int
    first_rank: int
    count: int
    skip: int
    length: int
    new_rank: int = 0


class Slot(NamedTuple):
    """Placement of ``count`` equal-length pieces from ``first_rank``, ``repeats`` per sequence."""

    length: int
    first_rank: int
    count: int
    repeats: int
    first_sequence: int
    offset: int


def pack_shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack lengths in descending order, each into the shortest sequences that have room for it.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` in total.
    """
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                repeats = 1
                sequences = min(remaining, shortest.sequences)
                if leftover := shortest.sequences - sequences:
                    heapq.heappush(patterns, shortest._replace(sequences=leftover))
            else:
                shortest = Pattern(0, (), 0)
                repeats = min(remaining, capacity // length)
                sequences = remaining // repeats
            heapq.heappush(patterns, shortest.plus(length, repeats, sequences))
            remaining -= repeats * sequences
    return sorted(patterns, reverse=True)


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[list[Lot], list[Slot]]:
    """Pack a histogram, splitting pieces only if the padding ratio would exceed ``max_padding``.

    This happens when one length dominates, such as that of a heavily duplicated text. Some pieces
    in underfilled patterns are then split to fit the gaps, and the new histogram is packed.
    """
    lots = defaultdict(
        list, {n: [Lot(n, 0, count, 0, n)] for n, count in histogram.items()}
    )
    n_tokens = sum(length * count for length, count in histogram.items())
    patterns = pack_shortest_pack_first(histogram, capacity)
    for _ in range(_MAX_SPLIT_PASSES):
        if n_tokens >= (1 - max_padding) * capacity * sum(
            pattern.sequences for pattern in patterns
        ):
            break
        for used, ((longest, _), *_), sequences in patterns:
            if max_padding * capacity < (gap := capacity - used) < longest:
                _split_pieces(
                    lots, longest, sequences * gap * used // (capacity * longest), gap
                )
        counts = {
            length: sum(lot.count for lot in stack) for length, stack in lots.items()
        }
        patterns = pack_shortest_pack_first(counts, capacity)
    return list(_assign_ranks(lots)), list(_iter_slots(patterns))


def _split_pieces(
    lots: dict[int, list[Lot]], length: int, count: int, split_size: int
) -> None:
    """Split ``count`` pieces of ``length`` into slices of ``split_size``, plus any remainder."""
    while count:
        lot = lots[length].pop()
        n_split = min(count, lot.count)
        if remaining := lot.count - n_split:
            lots[length].append(
                lot._replace(first_rank=lot.first_rank + n_split, count=remaining)
            )
        for offset in range(0, length, split_size):
            size = min(split_size, length - offset)
            lots[size].append(
                lot._replace(count=n_split, skip=lot.skip + offset, length=size)
            )
        count -= n_split


def _assign_ranks(lots: Mapping[int, list[Lot]]) -> Iterator[Lot]:
    for stack in lots.values():
        rank = 0
        for lot in stack:
            yield lot._replace(new_rank=rank)
            rank += lot.count


def _iter_slots(patterns: list[Pattern]) -> Iterator[Slot]:
    ranks, first_sequence = Counter(), 0
    for _, runs, sequences in patterns:
        offset = 0
        for length, repeats in runs:
            yield Slot(
                length,
                ranks[length],
                repeats * sequences,
                repeats,
                first_sequence,
                offset,
            )
            ranks[length] += repeats * sequences
            offset += length * repeats
        first_sequence += sequences
