"""Co-citation: the pages that are most often linked together with each page (Small, 1973).

The counts are exact. They are expensive because a source with ``d`` targets generates ``d * d`` pairs.
Sources with identical targets are therefore deduplicated and weighted, and sources with a high out-degree (*hubs*)
are expanded only where they can still change the result:

* Pages cited by the same hubs form a *group* (the ``kind`` column). They are interchangeable as hub-only partners,
  and ties go to the smaller id, so only the first few pages of a group can reach the top N.
* Pair counts from non-hub sources, with shared hubs added, give a lower bound for any further partner. A page's
  largest hubs whose total weight is below that bound cannot yield one, so they are only probed for known candidates.

If many hubs overlap at random and non-hub sources give no useful bound, the cost is still quadratic in the group count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from linkrank.operators.edges import deduplicate_links, reverse_edges
from linkrank.operators.joins import (
    LookupTable,
    find_hot_keys,
    salted_join,
    sliced_join,
)
from linkrank.operators.ordering import get_top_n_per_group
from linkrank.operators.target_sets import describe_target_sets
from linkrank.scratch import materialize, stage_table
from linkrank.session import get_shuffle_partitions

MIN_COCITATIONS = 2
HUB_MIN_OUT_DEGREE = 1_000


def find_cocited_pages(
    edges: DataFrame, count: int = 5, hub_targets: int = HUB_MIN_OUT_DEGREE
) -> DataFrame:
    """Return ``id, position, other_id, shared_sources, similarity`` for each page's top ``count`` partners.

    A partner shares at least two sources. ``similarity`` is the Jaccard similarity of the two pages'
    sources. ``hub_targets`` is the minimum out-degree of a hub; it affects only performance.
    """
    links = materialize(deduplicate_links(edges).sortWithinPartitions("src", "dst"))
    hubs = (
        links.groupBy("src")
        .count()
        .filter(col("count") >= hub_targets)
        .selectExpr("src", "true AS is_hub")
    )
    flagged_links = (
        LookupTable.save(hubs).attach(links, "src", "left").fillna({"is_hub": False})
    )
    pages = flagged_links.groupBy("dst").agg(
        F.count("*").alias("sources"), bool_or("is_hub").alias("has_hub")
    )
    pages = stage_table(
        pages.filter(col("sources") >= MIN_COCITATIONS), has_hubs=bool_or("has_hub")
    )
    source_counts = LookupTable(pages.table.drop("has_hub"), pages.rows)
    citations = LookupTable(pages.table.drop("sources"), pages.rows).attach(
        flagged_links, "dst", like=links
    )

    pairs = _count_shared_sources(
        citations.filter("NOT is_hub"), list(find_hot_keys(links, "dst"))
    )
    if pages.totals["has_hubs"]:
        partners = _with_hubs(
            materialize(pairs),
            _deduplicate_hubs(
                materialize(citations.filter("is_hub").select("src", "dst"))
            ),
            count,
        )
    else:
        partners = _symmetrize_pairs(pairs)

    top_partners = get_top_n_per_group(partners, "src", [desc("shared"), "dst"], count)
    return source_counts.attach_to_ends(materialize(top_partners)).selectExpr(
        "src AS id",
        "position",
        "dst AS other_id",
        "shared AS shared_sources",
        "shared / (src_sources + dst_sources - shared) AS similarity",
    )


def _deduplicate_hubs(links: DataFrame) -> DataFrame:
    """Return ``src, dst, size, twins`` for the links of one representative hub per distinct target set."""
    representatives = (
        describe_target_sets(links, min_size=2)
        .filter("src = model")
        .select("src", "size", "twins")
    )
    return materialize(LookupTable(representatives).attach(links, "src"))


def _count_shared_sources(links: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Count the non-hub sources shared by each unordered pair of pages, returning ``src, dst, have_hubs, shared``.

    Each target receives the rest of its source's sorted target list, so the exploded pairs are counted without a
    shuffle. Only pairs for ``hot_keys``, which would overload one task, are aggregated across all tasks. A pair below
    ``MIN_COCITATIONS`` is returned only if both pages have hubs, since nothing else can add to its count.
    """
    partitions = get_shuffle_partitions(links.sparkSession)
    # Pages with hubs sort last, so if the first page of a pair has hubs, both do.
    sorted_targets = sort_array(collect_list(struct("has_hub", "dst"))).alias("targets")
    target_lists = (
        links.repartition(partitions, "src").groupBy("src").agg(sorted_targets)
    )
    target_lists = target_lists.selectExpr(
        "targets.dst AS ids", "targets.has_hub"
    ).filter("size(ids) > 1")
    distinct_lists = (
        target_lists.repartition(partitions, "ids")
        .groupBy("ids", "has_hub")
        .agg(F.count("*").alias("twins"))
    )
    exploded = distinct_lists.select("ids", "twins", posexplode("has_hub"))
    suffixes = exploded.filter("pos + 1 < size(ids)").selectExpr(
        "ids[pos] AS src",
        "col AS have_hubs",
        "twins",
        "slice(ids, pos + 2, size(ids)) AS later",
    )
    is_hot_key = col("src").isin(hot_keys)

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = df.withColumn("dst", explode("later"))
        return pairs.groupBy("src", "dst", "have_hubs").agg(
            F.sum("twins").alias("shared")
        )

    pairs = count_pairs(
        suffixes.filter(~is_hot_key).repartition(partitions, "src")
    ).union(count_pairs(suffixes.filter(is_hot_key)))
    return pairs.filter(col("have_hubs") | (col("shared") >= MIN_COCITATIONS))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    partners = pairs.filter(col("shared") >= MIN_COCITATIONS)
    return partners.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "shared")


def _with_hubs(pairs: DataFrame, hub_links: DataFrame, count: int) -> DataFrame:
    """Add shared hubs to the ``pairs`` counts and merge in the top hub-only partners, as ``src, dst, shared``."""
    hub_sets = describe_target_sets(
        reverse_edges(hub_links.select("src", "dst")), min_size=1
    )
    page_groups = hub_sets.selectExpr("src AS page", "model AS kind", "size AS hubs")
    representative_links = LookupTable(
        page_groups.filter("page = kind").select("page")
    ).attach(hub_links, "dst")
    group_hubs = materialize(
        representative_links.selectExpr(
            "dst AS kind", "src AS hub", "twins AS weight", "size"
        )
    )

    keyed_pairs = (
        LookupTable(page_groups)
        .attach_to_ends(pairs.filter("have_hubs"), "left")
        .selectExpr(
            "src",
            "dst",
            "shared",
            "if(src_hubs <= dst_hubs, array(src_kind, dst_kind), array(dst_kind, src_kind)) AS two",
        )
    )
    keyed_pairs = materialize(
        keyed_pairs.withColumn("both", array_join("two", ",", ""))
    )
    group_pairs = materialize(
        keyed_pairs.selectExpr("two[0] AS kind", "two[1] AS other").dropna().distinct()
    )
    shared_weights = _sum_shared_weights(group_pairs, group_hubs, group_hubs).select(
        concat_ws(",", "kind", "other").alias("both"), "through"
    )
    pair_totals = LookupTable.save(shared_weights).attach(keyed_pairs, "both", "left")
    pair_totals = pair_totals.withColumn(
        "shared", col("shared") + zeroifnull("through")
    )
    all_pairs = _symmetrize_pairs(pair_totals).union(
        _symmetrize_pairs(pairs.filter("NOT have_hubs"))
    )
    # These counts are final, so partners outside a page's top N can be pruned now.
    top_pairs = materialize(
        get_top_n_per_group(all_pairs, "src", [desc("shared"), "dst"], count)
    )

    cutoffs = top_pairs.filter(col("position") == count)
    page_bounds = page_groups.join(
        cutoffs.selectExpr("src AS page", "shared"), "page", "left"
    )
    lower_bounds = materialize(
        page_bounds.groupBy("kind").agg(
            F.min(coalesce("shared", lit(MIN_COCITATIONS))).alias("bound")
        )
    )
    # A page may appear among its own group's top partners, so keep one extra.
    hub_partners = _expand_groups_to_pages(
        _get_top_group_partners(group_hubs, lower_bounds, count + 1),
        page_groups,
        count + 1,
    )
    return (
        top_pairs.drop("position")
        .union(hub_partners)
        .groupBy("src", "dst")
        .agg(F.max("shared").alias("shared"))
    )


def _sum_shared_weights(
    group_pairs: DataFrame, probes: DataFrame, group_hubs: DataFrame
) -> DataFrame:
    """For each ``kind, other`` pair, sum the weights of ``kind``'s ``probes`` linking to ``other`` as ``through``."""
    candidates = salted_join(
        group_pairs,
        probes.select("kind", "hub", "weight"),
        "kind",
        find_hot_keys(group_pairs, "kind"),
    )
    matches = candidates.join(
        group_hubs.selectExpr("kind AS other", "hub"), ["other", "hub"]
    )
    return matches.groupBy("kind", "other").agg(F.sum("weight").alias("through"))


def _get_top_group_partners(
    group_hubs: DataFrame, lower_bounds: DataFrame, top_n: int
) -> DataFrame:
    """Return ``kind, other, shared`` for each group's ``top_n`` partners via hubs, among those that meet its bound."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("kind").orderBy(desc("size"), "hub")
    )
    flagged_hubs = materialize(
        group_hubs.join(lower_bounds, "kind").withColumn(
            "expanded", cumulative_weight >= col("bound")
        )
    )
    unexpanded_hubs = flagged_hubs.filter("NOT expanded")
    hub_sizes = LookupTable.save(
        group_hubs.groupBy("hub").agg(F.count("*").alias("kinds"))
    )
    other_groups = hub_sizes.attach(
        group_hubs.selectExpr("hub", "kind AS other"), "hub"
    )
    probes = hub_sizes.attach(
        flagged_hubs.filter("expanded").select("hub", "kind", "weight"), "hub"
    )
    matches = sliced_join(other_groups, probes, "hub", size="kinds", spread="other")
    partial_counts = stage_table(
        matches.groupBy("kind", "other").agg(F.sum("weight").alias("shared"))
    )

    cutoffs = get_top_n_per_group(
        partial_counts.table, "kind", [desc("shared")], top_n
    ).filter(col("position") == top_n)
    slack = unexpanded_hubs.groupBy("kind").agg(F.sum("weight").alias("slack"))
    thresholds = lower_bounds.join(cutoffs, "kind", "left").join(slack, "kind", "left")
    thresholds = LookupTable.save(
        thresholds.selectExpr(
            "kind", "greatest(bound, shared) - coalesce(slack, 0) AS needed"
        )
    )
    candidates = materialize(
        thresholds.attach(partial_counts.table, "kind")
        .filter("shared >= needed")
        .drop("needed")
    )
    partial_counts.discard()

    exact_counts = candidates.join(
        _sum_shared_weights(candidates, unexpanded_hubs, group_hubs),
        ["kind", "other"],
        "left",
    )
    exact_counts = exact_counts.selectExpr(
        "kind", "other", "shared + coalesce(through, 0) AS shared"
    )
    return materialize(
        get_top_n_per_group(
            exact_counts.filter(col("shared") >= MIN_COCITATIONS),
            "kind",
            [desc("shared"), "other"],
            top_n,
        )
    )


def _expand_groups_to_pages(
    group_partners: DataFrame, page_groups: DataFrame, top_n: int
) -> DataFrame:
    """Return ``src, dst, shared``, pairing each page with the ``top_n`` pages from its group's top partner groups."""
    top_pages = (
        get_top_n_per_group(page_groups, "kind", ["page"], top_n)
        .groupBy("kind")
        .agg(collect_list("page").alias("ids"))
    )
    candidates = (
        LookupTable.save(top_pages)
        .attach(group_partners, "other")
        .withColumn("dst", explode("ids"))
    )
    top_partners = get_top_n_per_group(
        candidates, "kind", [desc("shared"), "dst"], top_n
    )
    partner_lists = top_partners.groupBy("kind").agg(
        collect_list(struct("dst", "shared")).alias("leaders")
    )
    partners_by_group = LookupTable.save(
        partner_lists.selectExpr(
            "kind", "leaders.dst AS ids", "leaders.shared AS counts"
        )
    )
    partners = partners_by_group.attach(page_groups, "kind").selectExpr(
        "page", "inline(arrays_zip(ids, counts))"
    )
    return partners.toDF("src", "dst", "shared").filter("src <> dst")
