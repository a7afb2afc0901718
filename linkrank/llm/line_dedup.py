"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are collapsed first, so each distinct line gets one signature. MinHash bands then group similar
lines into buckets. Rather than expanding a bucket into all pairs, its lines are verified against one pivot. Lines
that fail are compared only with lines that share a difference from the pivot, which misses no pair above the
threshold. Union-find merges the verified edges into connected components, and the first line of each is kept.

By default no Python runs on the executors. With ``sign=line_minhash_arrays.array_band_keys``, only the signatures
are computed with NumPy, which is cheaper.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linkrank.llm.line_minhash import LineSimilarity, band_keys, hash_shingles
from linkrank.llm.tables import dedup_by_doc_id, settle, with_columns_evaluated_once
from linkrank.llm.union_find import find_roots
from linkrank.operators.joins import LookupTable, find_hot_keys
from linkrank.scratch import StagedTable
from linkrank.session import sql_settings

_WHITESPACE_CHARS = " \t\r\f\v"
# Prevents floating-point rounding from rejecting a pair exactly at the threshold.
_EPSILON = 1e-6
_BITMAP_WORDS = 8
# For pivots with fewer members than this, bitmaps cost more than the comparisons they save.
_BITMAP_MIN_SIZE = 16
# Signature aggregation has far more groups than Spark's first-level hash map holds, so most lookups there would miss.
_SINGLE_LEVEL_AGG_CONF = {"spark.sql.codegen.aggregate.map.twolevel.enabled": False}

# Replaces the ``line`` column with ``bands``.
SignatureFn = Callable[[DataFrame, LineSimilarity], DataFrame]
_DEFAULT_SIGNATURE_FN = partial(band_keys, carried=("copies", "doc_id", "line_no"))


def dedup_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    sign: SignatureFn = _DEFAULT_SIGNATURE_FN,
) -> DataFrame:
    """Remove lines that are similar to an earlier line, returning ``doc_id, text, n_lines, n_removed``.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hashes of the line and its shingles.
    Similarity is treated as transitive, and "earlier" means a smaller ``doc_id`` or a smaller line number in the
    same document. Blank lines are neither counted nor removed, and a null text stays null with zero lines.

    ``doc_id`` identifies a document: rows with a null ID are dropped, and for duplicate IDs only the first row
    ordered by text is returned.
    """
    deduped = dedup_lines_with_document(
        documents.select("doc_id", "text"), similarity, sign
    )
    return deduped.select("document.doc_id", "text", "n_lines", "n_removed")


def dedup_lines_with_document(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    sign: SignatureFn = _DEFAULT_SIGNATURE_FN,
) -> DataFrame:
    """Like ``dedup_lines``, but return the full input row as a ``document`` struct instead of ``doc_id``."""
    unique_docs = dedup_by_doc_id(documents)
    lines_to_keep = _find_lines_to_keep(
        unique_docs.select("doc_id", "document.text"), similarity, sign
    )
    split_docs = unique_docs.join(lines_to_keep, "doc_id", "left").select(
        "document",
        coalesce("kept", array()).alias("kept"),
        _split_lines("document.text").alias("lines"),
    )
    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(_trim_line(line) == "", line_no))
    )
    split_docs = with_columns_evaluated_once(split_docs, blank=blank_line_nos)
    output_lines = transform(
        sort_array(concat("kept", "blank")), lambda line_no: get("lines", line_no)
    )
    n_lines = zeroifnull(array_size("lines") - array_size("blank"))
    return split_docs.select(
        "document",
        array_join(output_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - array_size("kept")).alias("n_removed"),
    )


def _find_lines_to_keep(
    documents: DataFrame, similarity: LineSimilarity, sign: SignatureFn
) -> DataFrame:
    """Return ``doc_id, kept``, with the zero-based numbers of the lines that are first in their component."""
    with sql_settings(documents.sparkSession, _SINGLE_LEVEL_AGG_CONF):
        signed = settle(sign(_distinct_lines(documents), similarity)).table
    members = _assign_bucket_pivots(signed)
    candidates = _attach_line_text(signed.join(members.table, "key", "semi"), documents)

    compared = _compare_with_pivots(members.table, candidates, similarity)
    pairs = settle(_open_pairs(compared.table, similarity.threshold)).table
    edges = (
        compared.table.filter("alike")
        .select("key", "pivot")
        .union(_verified(pairs, compared, similarity.threshold))
    )

    with_roots = candidates.table.join(
        find_roots(edges).table.toDF("key", "root"), "key", "left"
    )
    first_lines = with_roots.groupBy(coalesce("root", "key")).agg(
        F.min(struct("doc_id", "line_no")).alias("first")
    )
    duplicates = candidates.table.join(
        first_lines.select("first.*"), ["doc_id", "line_no"], "anti"
    )
    line_nos = signed.select("doc_id", "line_no").unionByName(
        duplicates.selectExpr("doc_id", "line_no AS gone"), True
    )
    return line_nos.groupBy("doc_id").agg(
        array_except(collect_list("line_no"), collect_list("gone")).alias("kept")
    )


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    """Trim whitespace. Trimming indexes every character, so skip it if the first and last bytes are both above 0x20."""
    may_be_padded = (line < "!") | (substring(line.cast("binary"), -1, 1) < lit(b"!"))
    return when(may_be_padded, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(line)


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return ``key, copies, doc_id, line_no, line`` for the first occurrence of each non-blank line."""
    lines = documents.select(
        "doc_id", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", _trim_line(col("line")))
    first_occurrence = F.min(struct("doc_id", "line_no", "line")).alias("first")
    deduped = lines.groupBy(xxhash64("line").alias("key")).agg(
        count("*").alias("copies"), first_occurrence
    )
    return deduped.select("key", "copies", "first.*").filter("line <> ''")


def _assign_bucket_pivots(signed: DataFrame) -> StagedTable:
    """Return ``key, pivot, weight``, pairing each line with the pivot of every bucket it shares with another line.

    The pivot is the member with the highest ``weight`` (the total size of its buckets), with ties broken by copy
    count. This favours the line from which a group of variants derives, and gives most of its buckets the same pivot.
    """
    banded = signed.select("key", "copies", explode("bands").alias("band"))
    # Hot buckets found by sampling are known to have multiple lines, so they can be salted across tasks.
    hot_bands = list(find_hot_keys(banded, "band"))
    is_hot = col("band").isin(hot_bands)
    # Use a single numeric key, since Spark sorts by one column much faster than by two.
    partition_key = (
        when(is_hot, xxhash64("band", "key")).otherwise(col("band"))
        if hot_bands
        else col("band")
    )
    bucket_size = count("*").over(Window.partitionBy(partition_key))
    collisions = settle(
        banded.withColumn("company", bucket_size)
        .filter(is_hot | (col("company") > 1))
        .drop("company")
    )

    with_counts = LookupTable.save(collisions.table.groupBy("band").count()).attach(
        collisions.table, "band"
    )
    weighted = with_counts.withColumn(
        "weight", F.sum("count").over(Window.partitionBy("key"))
    )
    pivots = weighted.groupBy("band").agg(
        F.max(struct("weight", "copies", "key")).alias("best")
    )
    members = LookupTable.save(
        pivots.selectExpr("band", "best.weight", "best.key AS pivot")
    ).attach(collisions.table, "band")
    return settle(members.select("key", "pivot", "weight").distinct())


def _attach_line_text(line_refs: DataFrame, documents: DataFrame) -> StagedTable:
    """Add the ``line`` text to rows of ``key, doc_id, line_no``."""
    refs_by_doc = line_refs.groupBy("doc_id").agg(
        collect_list(struct("key", "line_no")).alias("wanted")
    )
    split_docs = documents.join(refs_by_doc, "doc_id").select(
        "doc_id", "wanted", array(_split_lines("text")).alias("lines")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda ref: ref.withField("line", _trim_line(get(lines, ref["line_no"]))),
        )

    return settle(
        split_docs.select("doc_id", inline(transform("lines", extract_lines)[0]))
    )


def _compare_with_pivots(
    members: DataFrame, candidates: StagedTable, similarity: LineSimilarity
) -> StagedTable:
    """Compare each member with its pivot, returning ``member, key, pivot, size, differences, alike, anchor``.

    ``differences`` is the symmetric difference of their shingles: those only in the line, sorted, followed by those
    only in the pivot, in pivot order. It is null for a pivot's only member, which needs no pairwise comparison.
    ``anchor`` is the highest-weight pivot that the line is similar to, or the line itself if there is none.
    """
    texts = candidates.table.select("key", "line")
    pivot_flags = (
        members.groupBy("pivot")
        .agg(expr("count_if(key <> pivot) > 1"))
        .toDF("key", "has_several")
    )
    pivot_shingles = array_distinct(hash_shingles("line", similarity.shingle)).alias(
        "theirs"
    )
    pivots = LookupTable.save(
        texts.join(pivot_flags, "key").select("key", "has_several", pivot_shingles)
    )
    member_lines = LookupTable(texts, candidates.rows).attach(
        members.filter("key <> pivot"), "key", like=members
    )
    joined = with_columns_evaluated_once(
        pivots.attach(member_lines, "pivot", like=members),
        own=hash_shingles("line", similarity.shingle),
    )
    diffs = with_columns_evaluated_once(
        joined,
        extra=array_except("own", "theirs"),
        missing=array_except("theirs", "own"),
    )

    pivot_size, n_extra, n_missing = (
        array_size(name) for name in ("theirs", "extra", "missing")
    )
    member_size = pivot_size + n_extra - n_missing
    compared = diffs.select(
        xxhash64("key", "pivot").alias("member"),
        "key",
        "pivot",
        "weight",
        member_size.alias("size"),
        when(col("has_several"), concat(sort_array("extra"), "missing")).alias(
            "differences"
        ),
        (
            n_extra + n_missing
            <= _max_symmetric_difference(member_size + pivot_size, similarity.threshold)
        ).alias("alike"),
    )
    best_pivot = F.max(when(col("alike"), struct("weight", "pivot"))).over(
        Window.partitionBy("key")
    )
    return settle(
        compared.withColumn("anchor", coalesce(best_pivot["pivot"], "key")).drop(
            "weight"
        )
    )


def _open_pairs(compared: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``src, dst`` of members that share a pivot and are not yet known to be connected.

    The symmetric difference of two lines equals that of their ``differences``. A line that does not match the pivot
    can therefore match another only if they share a difference, and only if the first shared one occurs early enough
    in both lists (the prefix and positional filters of Xiao et al., 2008). Each bit set in only one of their
    bitmaps implies at least one more difference between them.
    """
    tokens = _prefix_tokens(compared, threshold)

    def bitmap_bound(left: str, right: str) -> str:
        left_only_bits = " + ".join(
            f"bit_count({left}.bits_{word} & ~{right}.bits_{word})"
            for word in range(_BITMAP_WORDS)
        )
        return f"{right}.length - {left}.length + 2 * ({left_only_bits})"

    position_bound = "a.pos + b.pos + abs(a.length - a.pos - b.length + b.pos)"
    min_distance = expr(
        f"greatest(abs(a.size - b.size), {position_bound}, {bitmap_bound('a', 'b')}, {bitmap_bound('b', 'a')})"
    )
    max_distance = _max_symmetric_difference(expr("a.size + b.size"), threshold)
    is_new = expr("a.previous <> b.previous AND a.anchor <> b.anchor")
    # If neither line matches the pivot, the one with fewer differences goes on the right and needs only half its prefix.
    is_ordered = expr(
        "b.alike OR b.length < a.length OR (b.length = a.length AND b.member < a.member)"
    )
    right_tokens = tokens.filter(
        col("alike") | (2 * col("pos") < _prefix_length(threshold))
    )
    joined = (
        tokens.filter("NOT alike")
        .alias("a")
        .join(right_tokens.alias("b"), ["pivot", "token"])
        .filter(is_ordered)
    )
    return (
        joined.filter(is_new & (min_distance <= max_distance))
        .selectExpr("a.member AS src", "b.member AS dst")
        .distinct()
    )


def _prefix_tokens(compared: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``token`` in the prefix of each member's differences, for pivots with a non-matching member.

    Shingles unique to the pivot appear in nearly every member's differences. These common tokens are estimated by
    intersecting two members' differences, and are moved to the end of the token order.
    """
    common_tokens = array_intersect(
        min_by("differences", "member"), max_by("differences", "member")
    ).alias("quirks")
    pivot_stats = compared.groupBy("pivot").agg(
        common_tokens, count("*").alias("members"), bool_and("alike").alias("settled")
    )
    unresolved = LookupTable.save(
        pivot_stats.filter("members > 1 AND NOT settled")
    ).attach(compared, "pivot")

    def build_bitmap_word(word: int) -> Column:
        token_bit = f"if(pmod(shiftright(token, 6), {_BITMAP_WORDS}) = {word}, shiftleft(1L, int(token & 63)), 0)"
        return expr(
            f"if(members < {_BITMAP_MIN_SIZE}, 0, aggregate(differences, 0L, (bits, token) -> bits | {token_bit}))"
        )

    ordered_tokens = concat(
        array_except("differences", "quirks"), array_intersect("differences", "quirks")
    )
    prefix = F.slice(ordered_tokens, 1, _prefix_length(threshold))
    bitmap_cols = {
        f"bits_{word}": build_bitmap_word(word) for word in range(_BITMAP_WORDS)
    }
    with_prefix = with_columns_evaluated_once(
        unresolved, prefix=prefix, length=array_size("differences"), **bitmap_cols
    )
    token_pairs = arrays_zip(
        col("prefix").alias("token"),
        array_prepend("prefix", col("member")).alias("previous"),
    )
    tokens = with_prefix.select(
        "pivot",
        "member",
        "anchor",
        "alike",
        "size",
        "length",
        *bitmap_cols,
        posexplode(token_pairs),
    )
    return tokens.select("*", "col.*").drop("col")


def _verified(pairs: DataFrame, compared: StagedTable, threshold: float) -> DataFrame:
    """Return the line keys of the candidate pairs whose exact Jaccard similarity meets the threshold."""
    members = LookupTable(
        compared.table.select("member", "key", "size", "differences"), compared.rows
    )
    overlap = array_size(array_intersect("src_differences", "dst_differences"))
    distance = (
        array_size("src_differences") + array_size("dst_differences") - 2 * overlap
    )
    matches = members.attach_to_ends(pairs).filter(
        distance <= _max_symmetric_difference(expr("src_size + dst_size"), threshold)
    )
    return matches.select("src_key", "dst_key")


def _max_symmetric_difference(total_size: Column, threshold: float) -> Column:
    """Return the largest symmetric difference at which two shingle sets of combined ``total_size`` are similar."""
    return total_size * ((1 - threshold) / (1 + threshold)) + _EPSILON


def _prefix_length(threshold: float) -> Column:
    """Return one plus the symmetric difference between a line of ``size`` shingles and its largest possible match."""
    return (
        _max_symmetric_difference(col("size") * (1 + 1 / threshold), threshold).cast(
            "int"
        )
        + 1
    )
