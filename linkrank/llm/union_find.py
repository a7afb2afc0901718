"""Union-find over a table of links, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.joins import LookupTable
from linkrank.operators.pointers import follow_pointers
from linkrank.scratch import StagedTable, stage_table


def find_roots(links: DataFrame) -> StagedTable:
    """Return ``id, root`` for each id that the two integer columns of ``links`` connect to a smaller id.

    The root is the smallest id in the connected component; roots themselves have no row. Each iteration performs
    all unions at once, by hooking each root onto the smallest root it is linked to, and then applies path
    compression. Every two iterations at least halve the number of trees that still have links, regardless of the
    component's diameter.
    """
    pending = _canonicalize_links(links.toDF("src", "dst"))
    forest = None
    while pending.rows:
        parents = pending.table.groupBy("src").agg(F.min("dst")).toDF("id", "parent")
        new_roots = stage_table(follow_pointers(parents).select("id", "root"))
        root_lookup = LookupTable(new_roots.table, new_roots.rows)
        links_with_roots = root_lookup.attach_to_ends(pending.table, "left")
        remaining = _canonicalize_links(
            links_with_roots.selectExpr(
                "coalesce(src_root, src) AS src", "coalesce(dst_root, dst) AS dst"
            )
        )
        pending.discard()
        pending = remaining
        forest = new_roots if forest is None else _update_roots(forest, new_roots)
    return forest or stage_table(pending.table.toDF("id", "root"))


def _canonicalize_links(links: DataFrame) -> StagedTable:
    """Drop self-loops, orient each link from the larger id to the smaller, and deduplicate."""
    oriented = links.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    return stage_table(oriented.distinct())


def _update_roots(forest: StagedTable, new_roots: StagedTable) -> StagedTable:
    """Add ``new_roots`` to the forest and point the members of merged trees at their new root."""
    joined = LookupTable(new_roots.table, new_roots.rows).attach(
        forest.table, "root", "left", prefix="new_"
    )
    updated_forest = stage_table(
        new_roots.table.union(joined.selectExpr("id", "coalesce(new_root, root)"))
    )
    forest.discard()
    new_roots.discard()
    return updated_forest
