"""Cutting texts into the pre-tokens of a byte-level BPE tokenizer, and encoding those with a cache.

Such a tokenizer never merges across pre-tokens, so a text's ids are those of its pre-tokens in a
row. A corpus repeats few of them very often, and each needs encoding only once.
"""

import json
import os
import re
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlake.llm import batches

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 16 << 20

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
_BYTES_TYPE = pa.large_binary()
_MAX_CHUNKS = 256
_ENCODE_BATCH_SIZE = 4096


def default_tokenizer_path() -> str:
    """The 50,257-id byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PretokenEncoder:
    """A tokenizer with a cache of pre-tokens and their ids of about ``cache_bytes``.

    The file is read where the application starts, so executors need no copy of it.
    """

    def __init__(self, tokenizer_path: str, cache_bytes: int = CACHE_BYTES):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        specials = _get_added_tokens(json.loads(self._definition))
        self._special = re.compile(b"|".join(map(re.escape, specials)) or b"(?!)")
        self._cache = self._encode_anew(pa.array([], _BYTES_TYPE))
        self._cache_bytes = cache_bytes
        self._classes = np.zeros(0x110000, np.uint8)
        self._loaded: Tokenizer | None = None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pre-tokens of all texts in a row, and the offsets of each text's among them.

        A special string is one pre-token. An apostrophe stays with the letters after it, and the
        tokenizer decides whether they are a contraction.
        """
        data, offsets = batches.utf8_bytes(texts)
        classes = batches.classify_bytes(data, self._classify)
        specials = self._special_spans(data, offsets)
        edges = np.concatenate([offsets, specials.ravel()])

        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = classes[1:] != classes[:-1]
        cut[edges] = False
        last_spaces = np.flatnonzero(cut[1:] & (classes == _SPACE))
        for _ in range(2):
            last_spaces -= (data[last_spaces] & 0xC0) == 0x80
        before = data[:-1]
        cut[1:-1] &= (before != ord(" ")) & (
            (before != ord("'")) | (classes[1:] != _LETTER)
        )
        cut[last_spaces] = True
        for start, end in specials:
            cut[start:end] = False
        cut[edges] = True

        starts = np.flatnonzero(cut[:-1])
        return batches.split_bytes(data, starts), np.searchsorted(starts, offsets)

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """The number of ids of each pre-token."""
        coded = pretokens.dictionary_encode()
        offsets = batches.utf8_bytes(self._packed_ids(coded.dictionary))[1]
        return (np.diff(offsets) // ID_TYPE.itemsize)[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's among them."""
        pretokens, firsts = self.split(texts)
        coded = pretokens.dictionary_encode()
        data, offsets = batches.utf8_bytes(
            self._packed_ids(coded.dictionary).take(coded.indices)
        )
        return data.view(ID_TYPE), offsets[firsts] // ID_TYPE.itemsize

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # A task has one core, so the tokenizer's own threads would only compete.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def _classify(self, points: np.ndarray) -> np.ndarray:
        """Ask the tokenizer itself about new characters, as its Unicode tables may not be ours."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for point in np.unique(points[self._classes[points] == _UNSEEN]):
            alike = (
                kind
                for kind, one in _CLASS_EXAMPLES.items()
                if len(split(one + chr(point))) == 1
            )
            self._classes[point] = next(alike, _SPACE)
        return self._classes[points]

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = pairwise(offsets) if self._special.search(data) else ()
        spans = [
            found.span()
            for text in texts
            for found in self._special.finditer(data, *text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        """The ids of each of some distinct pre-tokens, as bytes."""
        found = pc.index_in(self._cache["pretoken"], distinct)
        hits = self._cache["ids"].filter(found.is_valid())
        sources = np.full(len(distinct), -1)
        sources[found.drop_null().to_numpy()] = np.arange(len(hits))
        misses = np.flatnonzero(sources < 0)
        sources[misses] = len(hits) + np.arange(len(misses))

        new = self._encode_anew(distinct.take(misses))
        cache = pa.concat_tables([self._cache, new])
        while cache.nbytes > self._cache_bytes and len(cache):
            # Frequent pre-tokens turn up early, so it is the latest entries that go.
            cache = cache[: len(cache) * 7 // 8]
        self._cache = (
            cache.combine_chunks() if cache["ids"].num_chunks > _MAX_CHUNKS else cache
        )
        both = pa.chunked_array(hits.chunks + new["ids"].chunks, _BYTES_TYPE)
        return both.combine_chunks().take(sources)

    def _encode_anew(self, pretokens: pa.Array) -> pa.Table:
        packed = []
        for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
            texts = (
                pretokens.slice(start, _ENCODE_BATCH_SIZE)
                .cast(pa.large_string())
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            starts = (
                batches.lengths_to_offsets(list(map(len, ids)))[:-1] * ID_TYPE.itemsize
            )
            data = np.fromiter(chain.from_iterable(ids), ID_TYPE).view(np.uint8)
            packed.append(batches.split_bytes(data, starts))
        return pa.table(
            {"pretoken": pretokens, "ids": pa.chunked_array(packed, _BYTES_TYPE)}
        )


def _get_added_tokens(definition: dict) -> list[bytes]:
    """The added tokens, longest first, of a tokenizer whose pre-tokens this module can find."""
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        definition["normalizer"]
        or splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    ):
        raise ValueError("expected a byte-level tokenizer that does not alter the text")
    return sorted((token["content"].encode() for token in added), key=len, reverse=True)
