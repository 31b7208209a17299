"""Small test corpora and helpers. All text, including insults and corrupted text, is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType

from marketlake.schemas import INT, LONG, STRING, struct
from tests.builders import make_dataframe

DOCUMENTS = struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
LABELS = struct(doc_id=LONG, toxic=INT)
EMBEDDINGS = struct(vec_id=LONG, embedding=ArrayType(FloatType()))

SYLLABLES = {
    "aa": "the an re on ing er st ou ly ed".split(),
    "bb": "ción que os ña do ra mi ez ta co".split(),
    "cc": "ни ко ва ст ра по ли те ем да".split(),
}
INSULTS = ["dolt", "nitwit", "oaf", "twit"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 345 !!!",
    "\x00 nul\x00 ﻿�",
    "İSTANBUL ſ ß 東京 \U0001f600\U0001f600 é x y\x85z",
    "x" * 30_000,
    "over and " * 150_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id salt salts part _part _place _record _cell _piece _slot _digest _attempts digest first key"
    " rank row rows count label block kind identity vector score copies kept draw weight document"
).split()


def prose(seed: int, words: int = 100, language: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def add_insults(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a three-partition documents DataFrame, with IDs from 0 unless ``doc_id`` is given."""
    rows = (
        {"doc_id": n, "text": text}
        | {name: values[n] for name, values in columns.items()}
        for n, text in enumerate(texts)
    )
    return make_dataframe(spark, rows, DOCUMENTS).repartition(3)


def embeddings(
    spark: SparkSession, vectors: Iterable, ids: Sequence | None = None
) -> DataFrame:
    rows = (
        {"vec_id": ids[n] if ids else n, "embedding": v} for n, v in enumerate(vectors)
    )
    return make_dataframe(spark, rows, EMBEDDINGS).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("mine"))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(*CONFLICTING_COLUMNS, "`odd.name`").first()) == {"mine"}


def collect_ordered(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect a column's values in ascending ``sort_key`` order."""
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
