"""Tests for the predefined corpus queries and the pipeline, on sample and empty tables."""

import inspect
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marketlake.definitions import build_sql_definition
from marketlake.llm import queries
from marketlake.llm.corpus import BATCH_BYTES_SETTING, Corpus
from marketlake.sources.scratch import materialize
from tests.builders import make_arrow_table, values
from tests.compare import assert_same_rows
from tests.llm import texts as made_up
from tests.llm.texts import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    EDGE_CASE_TEXTS,
    add_insults,
    prose,
)

TABLES = {"documents": DOCUMENTS, "labels": LABELS, "embeddings": EMBEDDINGS}
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


def write_corpus(directory, **tables: list[dict]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, name):
    assert QUERIES[name](spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", ["nearest_embeddings", "text_duplicates"])
def test_query_matches_sql_definition(spark, market_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{market_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_sql_definition(name)).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, market_dir), expected)


def test_language_and_toxicity_accuracy_on_held_out_documents(spark, market_dir):
    corpus = Corpus(spark, market_dir)
    languages = queries.document_languages(spark, market_dir).join(
        corpus.documents, "doc_id"
    )
    predictions = languages.select("doc_id", "held_out", "lang", "lang_pred").toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98

    scores = queries.toxicity_scores(spark, market_dir).join(corpus.labels, "doc_id")
    rejection_rates = dict(
        scores.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert rejection_rates[0] < 0.02 and rejection_rates[1] > 0.7


def test_batch_size_limit_uses_default_unless_configured(spark, tmp_path):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, "32MB")
    for session, size in ((default_session, "4MB"), (configured_session, "32MB")):
        assert (
            Corpus(session, str(tmp_path)).spark.conf.get(BATCH_BYTES_SETTING) == size
        )


def test_secret_spans_are_ordered_by_offset_and_type(spark, tmp_path):
    # The token is synthetic test data.
    corpus_dir = write_corpus(
        tmp_path, documents=[{"doc_id": 1, "text": f"é token={'a1' * 16}"}]
    )
    spans = queries.secret_spans(spark, corpus_dir).where(
        "base_sha256 = sha2(spans, 256)"
    )
    actual = values(spans, "n_assign", "n_access", "n_hex", "spans")
    assert actual == [(1, 0, 1, "assign:2:40,hex:8:40")]


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [add_insults(prose(n), n) if n % 5 == 0 else prose(n) for n in range(300)]
    texts += [
        prose(1),
        f"{prose(2)} more",
        f"{prose(302)} jo@example.com",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        {"doc_id": n, "text": text, "source": "ab"[n % 2]}
        for n, text in enumerate(texts)
    ]
    label_rows = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(250)]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[3], {}], labels=label_rows
    )

    docs = made_up.with_conflicting_columns(Corpus(spark, corpus_dir).documents)
    outputs = [
        docs.withColumns(dict.fromkeys(["toxicity", "replaced", "size"], lit("mine")))
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
    input_df, non_toxic, deduplicated, anonymized, mixed, packed = outputs

    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    clean_ids = [(n,) for n in range(len(texts)) if n % 5 or n >= 300]
    assert values(non_toxic, "doc_id") == [(None,), *sorted([*clean_ids, (3,)])]
    assert values(deduplicated, "doc_id") == [
        (None,),
        *(n for n in clean_ids if n[0] not in (300, 301)),
    ]
    (changed_row,) = anonymized.exceptAll(deduplicated).collect()
    assert re.fullmatch(rf"{prose(302)} ..@(?!example)\w+\.com", changed_row.text)
    assert changed_row.n_chars == len(changed_row.text)
    assert (
        mixed.subtract(anonymized).isEmpty()
        and not mixed.exceptAll(anonymized).isEmpty()
    )
    assert values(packed.where("start = 0"), "doc_id") == values(mixed, "doc_id")
