"""Corpus pipeline: language identification, line and near-duplicate deduplication, source mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but
the last return only the ``documents`` columns. Empty input produces empty output. From the second stage on, rows
with a null ``doc_id`` are dropped and rows are deduplicated by ``doc_id``, until source mixing upsamples documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, sha2

from linkrank.llm import bpe, language, line_dedup, mixing, simhash
from linkrank.llm.queries import (
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    MIX_WEIGHTS,
    load_default_ranks,
)
from linkrank.llm.tables import TABLE_COLUMNS, is_held_out, read_corpus_table, settle

MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or no dominant known language, and fill in a missing ``lang``.

    Without labelled training data, only documents that contain no letters are dropped.
    """
    model = language.train_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(
            *TABLE_COLUMNS["documents"]
        )
    predictions = language.identify_languages(
        docs, model, keep=TABLE_COLUMNS["documents"]
    )
    accepted = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *TABLE_COLUMNS["documents"]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, drop documents that lose all their lines and recompute ``n_chars``."""
    deduplicated = line_dedup.dedup_lines_with_document(
        docs.select(*TABLE_COLUMNS["documents"])
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    retained_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_lines")
    return retained_docs.select(
        "document.doc_id", "text", "document.lang", "document.source", n_chars
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash connected component. Documents with no words form one component."""
    return simhash.drop_near_duplicates(
        docs.select(*TABLE_COLUMNS["documents"]),
        simhash.SHINGLE_WORDS,
        simhash.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy. Documents with no words are never sampled."""
    weight_fn = mixing.round_robin_weights(MIX_WEIGHTS)
    return mixing.mix_documents(
        docs.select(*TABLE_COLUMNS["documents"]), weight_fn, MIX_BUDGET, MIX_MAX_EPOCHS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id, ids, n_tokens, decoded_sha256``.

    The digest matches that of the input text if the encode/decode round trip is lossless.
    """
    encoded = bpe.encode_and_decode(docs, load_default_ranks())
    n_tokens = array_size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each result as Parquet until the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage_fn in STAGES:
        staged = settle(stage_fn(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.table, staged
    return docs
