"""Full-table queries for each corpus operator. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from marketlake.llm import corpus
from marketlake.llm.corpus import Corpus, held_out
from marketlake.llm.language import fit_languages, with_language
from marketlake.llm.minhash import MinHash, find_near_duplicates
from marketlake.llm.mixing import balance_sources, word_count
from marketlake.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from marketlake.llm.pivot_index import find_near_duplicate_vectors
from marketlake.llm.pretokens import default_tokenizer_path
from marketlake.llm.secret_scan import PATTERNS, fit_secret_tagger, with_secrets
from marketlake.llm.surrogates import replace_personal_data
from marketlake.llm.token_counts import with_token_counts
from marketlake.llm.top_k import top_inner_products
from marketlake.llm.toxicity import with_toxicity
from marketlake.llm.vectors import quantize
from marketlake.sources.scratch import materialize


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by integer inner product for every twentieth vector."""
    embeddings = Corpus(spark, sf_dir).embeddings
    vectors = embeddings.withColumn("embedding", quantize(col("embedding"), 64))
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus regex match counts and digest."""
    docs = Corpus(spark, sf_dir).documents

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return with_secrets(docs, fit_secret_tagger(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = Corpus(spark, sf_dir).documents
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    balanced = balance_sources(sizes, corpus.build_cyclic_weights(sizes))
    return balanced.withColumn("taken", col("copies") * col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, plus the replacement count and kinds."""
    pseudonymized = replace_personal_data(
        Corpus(spark, sf_dir).documents, corpus.get_surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("replaced")), ",").alias("kinds"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = Corpus(spark, sf_dir).documents
    capacity = corpus.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        docs, default_tokenizer_path(), capacity, corpus.END_OF_DOCUMENT
    )
    packed = assign_pieces_to_sequences(
        pieces, capacity, digest=crc32
    ).withColumnRenamed("ids", "ids_crc32")
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language; ``rejected`` flags low-confidence predictions."""
    docs = Corpus(spark, sf_dir).documents
    return with_language(docs, fit_languages(docs.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("similarity").alias("score"),
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return with_token_counts(
        Corpus(spark, sf_dir).documents, default_tokenizer_path()
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > corpus.SEQUENCE_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    tables = Corpus(spark, sf_dir)
    return with_toxicity(tables.documents, tables.toxicity_model()).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count, duplicate group and ``kept`` flag at cosine >= 0.9."""
    return find_near_duplicate_vectors(Corpus(spark, sf_dir).embeddings)


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate group and ``kept`` flag at 80% four-word shingle overlap."""
    return find_near_duplicates(
        Corpus(spark, sf_dir).documents, MinHash(shingle_words=4)
    ).drop("n_rows")
