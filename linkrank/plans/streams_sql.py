"""DuckDB SQL batch equivalents of the final results of the exact queries in ``streams``."""

from linkrank.plans.common_sql import (
    CHANGES,
    DEGREES,
    VERTICES_FROM_EDGES,
    FILE_EDGES,
    MERGED_PAIRS,
)

INGESTED_PAIRS = f"""
WITH {FILE_EDGES}
SELECT src, dst, count(*) AS copies, count(DISTINCT file_path) AS files FROM file_edges GROUP BY src, dst"""

HOURLY_ACTIVITY = f"""
WITH {CHANGES}
SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) FILTER (op = 'add' AND NOT late) AS adds,
       count(*) FILTER (op = 'remove' AND NOT late) AS removes,
       count(DISTINCT src) FILTER (NOT late) AS sources,
       count(*) FILTER (late) AS late_changes
FROM (SELECT *, logged_at > changed_at + INTERVAL 24 HOUR AS late FROM changes) GROUP BY 1"""

LIVE_DEGREES = f"""
WITH {MERGED_PAIRS}, edges AS (SELECT src, dst FROM merged), {VERTICES_FROM_EDGES}, {DEGREES}
SELECT id, in_degree AS in_links, out_degree AS out_links, out_degree = 0 AS dangling FROM degrees"""

LINK_BURSTS = f"""
WITH {CHANGES},
adds AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY dst ORDER BY changed_at) + INTERVAL 10 MINUTE AS paused
    FROM changes WHERE op = 'add'
)
SELECT dst, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS adds,
       count(DISTINCT src) AS sources
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY dst ORDER BY changed_at) AS burst FROM adds)
GROUP BY dst, burst HAVING count(*) >= 10"""

LINK_EXCHANGES = f"""
WITH {CHANGES}, adds AS (SELECT * FROM changes LEFT JOIN graph_vertices ON id = src WHERE op = 'add')
SELECT a.change_id AS forward_change_id, b.change_id AS return_change_id, a.src AS low_id, a.dst AS high_id,
       greatest(a.changed_at, b.changed_at) AS completed_at
FROM adds a JOIN adds b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 86400000000
  AND (a.site_id = b.site_id) IS NOT TRUE"""
