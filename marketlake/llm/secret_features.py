"""Tokenization and features for the secret tagger: token shape, context words and file kind.

A token is a run of letters and digits, or a single symbol or line break. A secret such as
``sk-live_4f9A`` therefore spans several tokens: the first is tagged BEGIN and the rest INSIDE.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm import batches

TABLE_SIZE = 1 << 15

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SYMBOL = 8
_NOT_HEX = 16
_FIRST_WORD_ID = 2
_MIN_WORD_COUNT = 5
_WORD_CONTEXT_OFFSETS = range(-4, 3)
_SHAPE_CONTEXT_OFFSETS = range(-2, 5)
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 28, 40)
_SWITCH_BIN_EDGES = (1, 2, 3, 5, 8, 13)
_FRACTION_BIN_EDGES = (0.01, 0.05, 0.2, 0.35)


def _ascii_class(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if character.isalpha():
        return (_UPPER if character.isupper() else _LOWER) | _NOT_HEX * (
            character.lower() > "f"
        )
    return _SPACE if character.isspace() and character != "\n" else _SYMBOL


_ASCII_CLASSES = np.array([_ascii_class(chr(point)) for point in range(128)])


def _classify(points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Accented, Greek and Cyrillic letters are word characters; other non-ASCII ones are symbols.
    """
    non_ascii_classes = np.where(
        (points >= 0xC0) & (points < 0x2000), _LOWER | _NOT_HEX, _SYMBOL
    )
    return np.where(points < 128, _ASCII_CLASSES[points % 128], non_ascii_classes)


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts: per-text byte spans, word hashes and shapes."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    file_kinds: np.ndarray

    def common_words(self) -> np.ndarray:
        """Return hashes of words frequent enough to train on, capped to fit the feature table."""
        words, counts = np.unique(self.words, return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[
            : TABLE_SIZE - _FIRST_WORD_ID
        ]
        return words[most_frequent][counts[most_frequent] >= _MIN_WORD_COUNT]

    def features(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return ``features[template, token]``; 0 pads text boundaries and 1 is an unknown word."""
        word_ids = (
            pc.index_in(self.words, pa.array(vocabulary)).fill_null(-1).to_numpy()
            + _FIRST_WORD_ID
        )
        counts = np.diff(self.offsets)
        padding = max(-_WORD_CONTEXT_OFFSETS[0], _SHAPE_CONTEXT_OFFSETS[-1])
        text_indices = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(text_indices)) + padding * (text_indices + 1)
        rows = [self.file_kinds[text_indices]]
        rows.append((rows[0] * 7919 + self.shapes) % TABLE_SIZE)
        for values, window in (
            (word_ids, _WORD_CONTEXT_OFFSETS),
            (self.shapes, _SHAPE_CONTEXT_OFFSETS),
        ):
            padded = np.zeros(
                len(text_indices) + padding * (len(counts) + 1), np.uint16
            )
            padded[positions] = values
            rows += [np.roll(padded, -offset)[positions] for offset in window]
        return np.array(rows, np.uint16)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into tokens and compute token-level and text-level features."""
    data, offsets = batches.utf8_bytes(texts)
    classes = batches.classify_bytes(data, _classify)
    non_space = np.flatnonzero(classes != _SPACE)
    data = data[non_space]
    classes = classes[non_space]
    text_starts = np.searchsorted(non_space, offsets)

    follows_space = np.diff(non_space, prepend=-2) > 1
    follows_space[text_starts[text_starts < len(non_space)]] = True
    is_symbol = classes & _SYMBOL > 0
    is_start = (follows_space | is_symbol | np.roll(is_symbol, 1)) & (
        data & 0xC0 != 0x80
    )
    starts = np.flatnonzero(is_start)
    bounds = np.append(starts, len(data))
    text_offsets = np.searchsorted(starts, text_starts)

    cases = classes & (_LOWER | _UPPER | _DIGIT)
    switches = batches.segment_sums((cases != np.roll(cases, 1)) & ~is_start, bounds)
    class_masks = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
    shapes = _encode_binned_features(
        class_masks * 2 + follows_space[starts],
        (np.diff(bounds), _LENGTH_BIN_EDGES),
        (switches, _SWITCH_BIN_EDGES),
    )
    lowercased = pc.ascii_lower(
        batches.split_bytes(data, starts).view(pa.large_string())
    )
    word_hashes = batches.hash_values(lowercased)

    # Prose, code and config files differ in their fractions of symbols, newlines and assignments.
    lead_bytes = data[starts]
    counts = np.maximum(np.diff(text_offsets), 1)
    masks = (
        is_symbol[starts],
        lead_bytes == ord("\n"),
        (lead_bytes == ord("=")) | (lead_bytes == ord(":")),
    )
    fractions = [batches.segment_sums(mask, text_offsets) / counts for mask in masks]
    file_kinds = _encode_binned_features(
        0, *((fraction, _FRACTION_BIN_EDGES) for fraction in fractions)
    )

    base_offsets = np.repeat(offsets[:-1], np.diff(text_offsets))
    first_bytes = non_space[starts] - base_offsets
    last_bytes = non_space[bounds[1:] - 1] - base_offsets
    return Tokens(
        text_offsets, first_bytes, last_bytes + 1, word_hashes, shapes + 1, file_kinds
    )


def _encode_binned_features(
    code: np.ndarray | int, *features: tuple[np.ndarray, tuple]
) -> np.ndarray:
    """Combine a base code and the bin index of each feature into a single integer."""
    for values, edges in features:
        code = code * (len(edges) + 1) + sum(
            (values >= edge).view(np.uint8) for edge in edges
        )
    return code.astype(np.int64)
