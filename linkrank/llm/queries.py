"""Queries that apply the operators to a stored corpus. Each query is a function of ``(spark, data_dir)``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, length, lower, lpad, sha2

from linkrank.llm import (
    bpe,
    extraction,
    language,
    licenses,
    line_dedup,
    mixing,
    simhash,
    top_k,
    toxicity,
)
from linkrank.llm.tables import is_held_out, read_corpus_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

# Brute-force DuckDB SQL equivalent of ``nearest_vectors``, for vectors of equal length.
TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in every document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that are not held out, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "margin"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.simhash_components(
        simhash.compute_simhashes(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the documents that are not held out, and label every document and its spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(documents.filter(~is_held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text, using a model trained on self-labelled pages and synthetic examples."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = extraction.train_extractor(
        extraction.sample_self_labelled_pages(pages).union(
            extraction.build_synthetic_examples(spark)
        )
    )
    texts = extraction.extract_main_text(pages, model).withColumn(
        "text", array_join("blocks", " ")
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from every document."""
    return line_dedup.dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        documents, mixing.round_robin_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_EPOCHS
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of its token ids and decoded bytes."""
    tokenized = bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"),
        load_default_ranks(tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by quantised inner product for every 50th embedding, excluding self-matches."""
    vectors = top_k.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return top_k.top_inner_products(
        vectors,
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.load_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
