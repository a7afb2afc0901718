"""DuckDB SQL equivalents of the queries in ``preparation``."""

from linkrank.plans.common_sql import EDGES, GRAPH, VALID_SCORES

GRAPH_PROFILE = f"""
WITH {GRAPH}
SELECT (SELECT count(*) FROM graph_edges) AS raw_rows,
       (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(DISTINCT (src, dst)) FROM edges) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       count(*) AS vertices,
       (SELECT count(*) FROM vertices ANTI JOIN graph_vertices USING (id)) AS unlisted,
       count(*) FILTER (out_degree = 0) AS dangling,
       count(*) FILTER (in_degree = 0) AS no_inbound,
       count(*) FILTER (in_degree + out_degree = 0) AS isolated,
       coalesce(max(in_degree), 0) AS max_in_degree,
       coalesce(max(out_degree), 0) AS max_out_degree
FROM degrees"""

DEGREE_DISTRIBUTION = f"""
WITH {GRAPH},
sides(direction, degree, n) AS (
    SELECT 'in', in_degree, n FROM degrees UNION ALL SELECT 'out', out_degree, n FROM degrees
)
SELECT direction, degree, count(*) AS vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / n AS share_at_least
FROM sides GROUP BY direction, degree, n"""

SIMPLE_GRAPH = """
WITH links AS (SELECT src, dst, count(*) AS copies FROM graph_edges WHERE src <> dst GROUP BY src, dst)
SELECT links.*, back.src IS NOT NULL AS reciprocal
FROM links LEFT JOIN links back ON back.src = links.dst AND back.dst = links.src"""

ADJACENCY_LISTS = f"""
WITH {EDGES} SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree FROM edges GROUP BY src"""

VERTEX_START_TABLE = f"""
WITH {GRAPH}
SELECT id, id IN (SELECT id FROM graph_vertices) AS listed, in_degree, out_degree,
       out_degree = 0 AS dangling, 1 / n AS rank
FROM degrees"""

EDGES_NOT_FROM_SENTINEL = f"WITH {EDGES} SELECT src, dst FROM edges WHERE src <> 0"

SENTINEL_FORM = f"""
WITH {GRAPH}
SELECT src, dst, false AS added FROM edges WHERE src <> 0
UNION ALL SELECT id, 0, true FROM degrees WHERE out_degree = 0 AND id <> 0"""

REPLICATED_EDGES = f"""
WITH {EDGES}
SELECT copy_number, src + copy_number * stride AS src, dst + copy_number * stride AS dst
FROM (
    SELECT *, unnest([0, 1, 2]) AS copy_number,
           (SELECT max(greatest(src, dst)) - min(least(src, dst)) + 1 FROM edges) AS stride
    FROM edges
)"""

REPLICATED_SCORES = f"""
WITH {VALID_SCORES}
SELECT id + copy_number * (SELECT max(id) - min(id) + 1 FROM stored_ranks) AS id, copy_number, score AS rank
FROM (SELECT *, unnest([0, 1, 2]) AS copy_number FROM usable)"""

UNIONED_SCORES = f"SELECT id, rank FROM ({REPLICATED_SCORES})"
