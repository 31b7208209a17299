"""Secret detection using regex patterns and a conditional random field (CRF).

The patterns find high-confidence matches. The tagger is trained on those matches and on synthetic
secrets injected into corpus text, so it can detect what the patterns miss: prefixed tokens, bearer
headers, passwords with symbols and keys with other names.
"""

import re
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm import batches
from marketlake.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, fit_crf
from marketlake.llm.secret_examples import generate_examples
from marketlake.llm.secret_features import TABLE_SIZE, Tokens, tokenize
from marketlake.llm.tables import text_or_empty, uniform_draw

# Maps each kind to its regex and minimum secret length. The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED_KIND = "tagged"

_KINDS = [*PATTERNS, TAGGED_KIND]
_MIN_TAGGED_LENGTH = 8
_EXAMPLES_SCHEMA = pa.schema(
    {
        "draw": pa.float64(),
        "text": pa.string(),
        "spans": pa.list_(pa.list_(pa.int64())),
        "file_kind": pa.int64(),
    }
)
# Sentinel for standalone config file examples. Other examples inherit their document's file kind.
_SETTINGS_FILE_KIND = -1
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a secret in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretTagger(NamedTuple):
    """A trained tagger: its vocabulary of word hashes and its CRF weights."""

    vocabulary: np.ndarray
    crf: ChainCrf


def fit_secret_tagger(
    docs: DataFrame,
    sample_docs: int = 2_000,
    max_examples: int = 8_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SecretTagger:
    """Train the tagger on up to ``max_examples`` short excerpts of about ``sample_docs`` documents.

    Null and empty texts produce examples with no surrounding context. A tagger trained on empty
    input never tags anything.
    """
    num_docs = docs.count()
    examples_per_doc = -(-max_examples // max(min(num_docs, sample_docs), 1))
    sample = docs.select(uniform_draw(id_col, text_col), text_or_empty(text_col))
    sample = sample.toDF("draw", "text").where(col("draw") * num_docs < sample_docs)

    def build_examples(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_row_slices(record_batches, "text"):
            matches = _find_pattern_spans(batch["text"], secret_only=True)
            kinds = tokenize(batch["text"]).file_kinds
            records = []
            for row, known_spans, kind in zip(batch.to_pylist(), matches, kinds):
                spans = sorted({span[1:] for span in known_spans})
                random = Random(row["draw"])
                for example in generate_examples(
                    row["text"], spans, examples_per_doc, random
                ):
                    file_kind = _SETTINGS_FILE_KIND if example.own_file else kind
                    records.append(row | example._asdict() | {"file_kind": file_kind})
            yield pa.RecordBatch.from_pylist(records, _EXAMPLES_SCHEMA)

    examples = sample.mapInArrow(build_examples, from_arrow_schema(_EXAMPLES_SCHEMA))
    train_set = examples.orderBy("draw", "text").limit(max_examples).toArrow()
    tokens = tokenize(train_set["text"].combine_chunks())
    kinds = train_set["file_kind"].to_numpy()
    tokens = replace(
        tokens,
        file_kinds=np.where(kinds == _SETTINGS_FILE_KIND, tokens.file_kinds, kinds),
    )
    tags = _spans_to_tags(
        tokens, train_set["text"].to_pylist(), train_set["spans"].to_pylist()
    )
    vocabulary = tokens.common_words()
    crf = fit_crf(tokens.features(vocabulary), tags, tokens.offsets, TABLE_SIZE)
    return SecretTagger(vocabulary, crf)


def with_secrets(
    docs: DataFrame, tagger: SecretTagger, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, ordered by start and kind.

    Offsets are in code points. Each of ``PATTERNS`` contributes its leftmost non-overlapping
    matches, though spans of different kinds may overlap. A span covers the whole match, so an
    assignment span starts at its keyword. The tagger adds spans of kind ``tagged`` unless pattern
    matches already cover them fully. Null and empty texts have no spans. Every row is scanned,
    including duplicates, regardless of text length.
    """
    tagger_bc = batches.WorkerCachedBroadcast(docs.sparkSession, tagger)

    def scan(texts: pa.Array) -> pa.Array:
        text_spans = _find_pattern_spans(texts)
        for i, tagged in _find_tagged_spans(texts, tagger_bc.get()):
            covered = np.zeros(max(span.end for span in text_spans[i] + tagged), bool)
            for span in text_spans[i]:
                covered[span.start : span.end] = True
            text_spans[i] += [
                span for span in tagged if not covered[span.start : span.end].all()
            ]
        for spans in text_spans:
            spans.sort(key=lambda span: (span.start, _KINDS.index(span.kind)))
        return pa.array(text_spans, _SPANS_TYPE)

    result_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn("secrets", batches.map_texts(scan, text_col, result_type))


def _find_pattern_spans(texts: pa.Array, secret_only: bool = False) -> list[list[Span]]:
    """Return each text's regex match spans, narrowed to the secret value if ``secret_only``.

    Arrow's faster regex engine prefilters the texts so that only those with a match are scanned.
    """
    text_spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_len) in PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        group = regex.groups if secret_only else 0
        for i in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            text_spans[i] += [
                Span(kind, *match.span(group))
                for match in regex.finditer(texts[i].as_py())
                if len(match[regex.groups]) >= min_len
            ]
    return text_spans


def _find_tagged_spans(
    texts: pa.Array, tagger: SecretTagger
) -> Iterator[tuple[int, list[Span]]]:
    """Yield the index and spans of each text in which the tagger detects secrets."""
    tokens = tokenize(texts)
    tags = tagger.crf.decode(tokens.features(tagger.vocabulary), tokens.offsets)
    tagged = np.flatnonzero(tags != OUTSIDE)
    text_indices = np.searchsorted(tokens.offsets, tagged, side="right") - 1
    is_new_run = (np.diff(tagged, prepend=-2) > 1) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    is_start = is_new_run | (tags[tagged] == BEGIN)
    starts = tokens.starts[tagged[is_start]]
    ends = tokens.ends[tagged[np.roll(is_start, -1)]]
    unique_indices, span_offsets = np.unique(text_indices[is_start], return_index=True)
    for i, (first, last) in zip(unique_indices, pairwise([*span_offsets, len(starts)])):
        byte_offsets = _character_byte_offsets(texts[i].as_py())
        bounds = np.searchsorted(
            byte_offsets, [starts[first:last], ends[first:last]]
        ).T.tolist()
        if spans := [
            Span(TAGGED_KIND, a, b) for a, b in bounds if b - a >= _MIN_TAGGED_LENGTH
        ]:
            yield i, spans


def _character_byte_offsets(text: str) -> np.ndarray:
    """Return the UTF-8 byte offset of each character, followed by the total byte length."""
    return np.flatnonzero(np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80)


def _spans_to_tags(
    tokens: Tokens, texts: list[str], spans: list[list[list[int]]]
) -> np.ndarray:
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text, secret_spans, (first, last) in zip(
        texts, spans, pairwise(tokens.offsets)
    ):
        for start, end in (
            _character_byte_offsets(text)[secret_spans] if secret_spans else ()
        ):
            overlap = (tokens.ends[first:last] > start) & (
                tokens.starts[first:last] < end
            )
            token_indices = first + np.flatnonzero(overlap)
            tags[token_indices], tags[token_indices[:1]] = INSIDE, BEGIN
    return tags
