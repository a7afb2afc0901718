"""License detection by hashing normalized text, using only built-in Spark expressions.

Normalization is modeled on the SPDX matching guidelines: case, whitespace, punctuation, comment markers,
list numbers, copyright lines and spelling variants are ignored. Any other change alters the hash, so a modified
license does not match the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from linkrank.llm.license_texts import ALL_RIGHTS_RESERVED, iter_known_licenses
from linkrank.operators.joins import LookupTable
from linkrank.scratch import stage_table

SCOPES = ["text", "paragraph", "line"]

# Matches a list number, or a copyright statement up to the end of the line or a license notice on the same line.
_IGNORED_PREFIX_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©]*+(?:\d{1,2}[.)](?=\h)"
    r"|(?:copyright[\h:]*+(?:\(c\)|©|\d{4}|[\[<])|©|c\)\h*+\d{4})"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|spdx-|$))"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}&\n]++"
# Spelling variants mapped to their canonical form, applied after whitespace is removed.
_SPELLING_VARIANTS = {
    "&": "and",
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "organisation": "organization",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
    "https": "http",
    "version": "v",
}
# Matches variants of "licensed under" at the start of a notice.
_NOTICE_PREFIX_PATTERN = (
    r"^(?:this(?:work|software|project|code|file|document|page|article|text|content)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?"
)
# Spelling normalization shrinks a text by at most 7x, and rewriting a notice prefix removes fewer than 40 characters.
_MOST_SHRINKAGE, _LONGEST_OPENING = 7, 40


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return a ``license, text`` DataFrame of common open licenses and their notices."""
    return spark.createDataFrame(
        list(iter_known_licenses()), "license STRING, text STRING"
    )


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match documents against a ``license, text`` catalogue and return ``doc_id, license, scope, licenses`` per id.

    The full text is looked up, as is each whole paragraph and line, since that is where notices appear.
    ``licenses`` lists all matches. ``license`` is the match with the widest ``scope``, with ties broken by name;
    any license grant takes precedence over a bare "All rights reserved".

    If nothing matches, as with null or empty text, ``license`` and ``scope`` are null and ``licenses`` is empty.
    Rows with the same id, including a null id, are aggregated into one row with all their matches.
    """
    catalogue = (
        build_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    entries_df = catalogue.select(
        "license",
        _normalize_spelling(_remove_line_breaks(_normalize_text(col("text")))).alias(
            "form"
        ),
    )
    entries_by_digest = entries_df.filter("form <> ''").groupBy(
        _digest(col("form")).alias("digest")
    )
    staged_catalogue = stage_table(
        entries_by_digest.agg(
            expr("min(license) license"), expr("max(length(form)) size")
        ),
        most=F.max("size"),
    )

    normalized_df = documents.select(
        "doc_id", explode(array(_normalize_text(col("text")))).alias("text")
    )
    segments_by_scope = array(
        array("text"), split("text", "\n\n+"), split("text", "\n")
    )
    segments_df = normalized_df.select(
        "doc_id", posexplode(segments_by_scope).alias("scope", "parts")
    )
    segments_df = segments_df.select("doc_id", "scope", explode("parts").alias("part"))
    segment = _remove_line_breaks(col("part"))
    is_candidate = length(segment).between(
        1, _MOST_SHRINKAGE * ((staged_catalogue.totals["most"] or 0) + _LONGEST_OPENING)
    )
    # Always keep the full-text row so that every document appears in the output without a second pass.
    hashed_df = segments_df.filter(is_candidate | (col("scope") == 0))
    hashed_df = hashed_df.select(
        "doc_id",
        "scope",
        when(is_candidate, _digest(_normalize_spelling(segment))).alias("digest"),
    )

    joined_df = LookupTable(staged_catalogue.table.drop("size")).attach(
        hashed_df, "digest", "left"
    )
    precedence = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserved"), "scope", "license"
    )
    doc_licenses_df = (
        joined_df.filter("license IS NOT NULL OR scope = 0")
        .groupBy("doc_id")
        .agg(
            F.min(when(col("license").isNotNull(), precedence)).alias("best"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    return doc_licenses_df.select(
        "doc_id",
        "best.license",
        get(lit(SCOPES), "best.scope").alias("scope"),
        "licenses",
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip list numbers and copyright lines, and keep only alphanumerics, ``&`` and newlines."""
    return regexp_replace(
        regexp_replace(lower(text), _IGNORED_PREFIX_PATTERN, ""),
        _NON_ALPHANUMERIC_PATTERN,
        "",
    )


def _remove_line_breaks(text: Column) -> Column:
    return replace(text, lit("\n"))


def _normalize_spelling(text: Column) -> Column:
    normalized = reduce(
        lambda acc, replacement: replace(acc, *map(lit, replacement)),
        _SPELLING_VARIANTS.items(),
        text,
    )
    return regexp_replace(normalized, _NOTICE_PREFIX_PATTERN, "licensedunder")


def _digest(normalized_text: Column) -> Column:
    return sha2(normalized_text, 256)
