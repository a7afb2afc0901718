"""DuckDB SQL equivalents of the queries in ``maintenance``."""

from linkrank.plans.common_sql import (
    CHANGES,
    DEGREES,
    VERTICES_FROM_EDGES_AND_PAGES,
    FILE_EDGES,
    MERGED_PAIRS,
    STANDARD_RANKS,
    SEEDS,
    STORED_PAIRS,
    build_power_iteration_sql,
)

PAIRS_AFTER_DELIVERY = f"""
WITH {STORED_PAIRS}, {FILE_EDGES}
SELECT src, dst, coalesce(copies, 1) AS copies,
       CASE WHEN stored_pairs.copies IS NULL THEN 'files' WHEN delivered THEN 'both' ELSE 'table' END AS origin
FROM stored_pairs FULL JOIN (SELECT DISTINCT src, dst, true AS delivered FROM file_edges) USING (src, dst)"""

PAIRS_AFTER_CHANGES = f"WITH {MERGED_PAIRS} SELECT * FROM merged"

LINK_VALIDITY_PERIODS = f"""
WITH {CHANGES}, {STORED_PAIRS},
events AS (
    SELECT src, dst, changed_at, change_id, op FROM changes
    UNION ALL SELECT src, dst, NULL, NULL, 'add' FROM stored_pairs
),
turns AS (
    SELECT * FROM events
    QUALIFY op <> lag(op, 1, 'remove') OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT src, dst, (count(*) FILTER (op = 'add') OVER in_time)::INTEGER AS version, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'add'"""

RANK_TABLE_ACTIONS = f"""
WITH RECURSIVE {MERGED_PAIRS},
edges AS (SELECT src, dst, unnest(range(copies)) FROM merged), {VERTICES_FROM_EDGES_AND_PAGES}, {DEGREES}, {STANDARD_RANKS}
SELECT id, CASE WHEN rank IS NULL THEN 'delete' WHEN kept THEN 'update' ELSE 'insert' END AS action, rank
FROM ranks FULL JOIN (SELECT id, true AS kept FROM stored_ranks) USING (id)"""

WEEKLY_RANKS = f"""
WITH RECURSIVE {CHANGES}, {STORED_PAIRS},
weeks AS (SELECT list(DISTINCT date_trunc('week', changed_at)::DATE) FROM changes),
last_ops AS (
    SELECT run, src, dst, op FROM (SELECT *, unnest((FROM weeks)) AS run FROM changes) WHERE changed_at < run + 7
    QUALIFY row_number() OVER (PARTITION BY run, src, dst ORDER BY changed_at DESC, change_id DESC) = 1
),
weighted AS (
    SELECT run, src, dst, coalesce(copies, 1) AS weight
    FROM (SELECT *, unnest((FROM weeks)) AS run FROM stored_pairs) FULL JOIN last_ops USING (run, src, dst)
    WHERE op IS DISTINCT FROM 'remove'
),
members AS (
    SELECT run, unnest([src, dst]) AS id FROM weighted UNION SELECT unnest((FROM weeks)), id FROM graph_vertices
),
{SEEDS} AS (SELECT run, id, 1 / count(*) OVER (PARTITION BY run) AS p, p, p, 0.15::DOUBLE FROM members),
{build_power_iteration_sql()}
SELECT run AS week_start, id, rank FROM ranks"""

RETAINED_CHANGES = f"""
WITH {CHANGES}
SELECT * FROM changes
QUALIFY changed_at >= TIMESTAMP '2025-03-24' OR 1 = row_number() OVER (
    PARTITION BY src, dst, changed_at >= TIMESTAMP '2025-03-24' ORDER BY changed_at DESC, change_id DESC
)"""

RANKS_AS_OF = f"""
WITH RECURSIVE {CHANGES}, {STORED_PAIRS},
last_ops AS (
    SELECT src, dst, op FROM changes WHERE changed_at <= TIMESTAMP '2025-03-19 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
),
edges AS (SELECT src, dst FROM stored_pairs FULL JOIN last_ops USING (src, dst) WHERE op IS DISTINCT FROM 'remove'),
{VERTICES_FROM_EDGES_AND_PAGES}, {DEGREES}, {STANDARD_RANKS}
SELECT id, in_degree AS in_links, out_degree AS out_links, rank FROM ranks JOIN degrees USING (id)"""
