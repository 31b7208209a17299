"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from marketlake.llm import corpus
from marketlake.llm.minhash import drop_near_duplicates
from marketlake.llm.mixing import mix_documents, word_count
from marketlake.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from marketlake.llm.pretokens import default_tokenizer_path
from marketlake.llm.surrogates import replace_personal_data
from marketlake.llm.toxicity import with_toxicity
from marketlake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels."""
    scored = with_toxicity(
        _wrap_row_with_text(docs), corpus.Corpus(spark, sf_dir).toxicity_model()
    )
    return scored.filter(col("toxicity") < corpus.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified documents."""
    rewritten = replace_personal_data(
        _wrap_row_with_text(docs), corpus.get_surrogate_key(spark)
    )
    n_chars = when(size("replaced") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return rewritten.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 1, 2, 3."""
    return mix_documents(docs, corpus.build_cyclic_weights(docs), word_count("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy into pieces of token IDs and assign them to sequences."""
    capacity = corpus.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        docs, default_tokenizer_path(), capacity, corpus.END_OF_DOCUMENT
    )
    return assign_pieces_to_sequences(pieces, capacity)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = corpus.Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    packed = run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.corpus
    )
    sequences = assemble_sequences(
        packed, corpus.SEQUENCE_TOKENS, pad_id=corpus.END_OF_DOCUMENT
    )
    sequences.write.parquet(args.output)


def _wrap_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct so operators can't overwrite it."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
