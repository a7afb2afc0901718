"""DuckDB SQL equivalents of the neighbourhood queries in ``structure``, using plain self-joins."""

from linkrank.plans.common_sql import EDGES, LINKS

TRIANGLES = f"""
WITH {LINKS},
near AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
up AS (SELECT * FROM near WHERE src < dst),
corners AS (
    SELECT unnest([a.src, b.src, b.dst]) AS id
    FROM up a JOIN up b ON b.src = a.dst JOIN up c ON c.src = a.src AND c.dst = b.dst
)
SELECT id, neighbours, coalesce(found, 0) AS triangles,
       if(neighbours = 1, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM (SELECT src AS id, count(*) AS neighbours FROM near GROUP BY src)
LEFT JOIN (SELECT id, count(*) AS found FROM corners GROUP BY id) USING (id)"""

COCITED_PAGES = f"""
WITH {LINKS},
cited AS (SELECT *, count(*) OVER (PARTITION BY dst) AS sources FROM links),
pairs AS (
    SELECT a.dst AS id, b.dst AS other_id, a.sources + b.sources AS total, count(*) AS shared_sources
    FROM cited a JOIN cited b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL HAVING count(*) >= 2
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY shared_sources DESC, other_id)::INTEGER AS position,
       other_id, shared_sources, shared_sources / (total - shared_sources) AS similarity
FROM pairs QUALIFY position <= 5"""

# Prefix filtering: mirrors share at least four targets, so one remains after dropping each page's three most linked.
MIRROR_PAGES = f"""
WITH {EDGES},
targets AS (SELECT *, count(*) OVER (PARTITION BY dst) AS sources FROM (SELECT DISTINCT * FROM edges)),
pages AS (SELECT src, list(dst) AS dsts FROM targets GROUP BY src HAVING count(*) >= 5),
rare AS (SELECT * FROM targets QUALIFY row_number() OVER (PARTITION BY src ORDER BY sources DESC, dst) > 3),
pairs AS (SELECT DISTINCT a.src AS low_id, b.src AS high_id FROM rare a JOIN rare b USING (dst) WHERE a.src < b.src)
SELECT low_id, high_id, len(list_intersect(a.dsts, b.dsts)) / list_unique(a.dsts || b.dsts) AS similarity
FROM pairs JOIN pages a ON a.src = low_id JOIN pages b ON b.src = high_id WHERE similarity >= 0.8"""
