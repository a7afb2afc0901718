"""DuckDB SQL equivalents of the queries in ``reports``."""

from linkrank.plans.common_sql import GRAPH, STANDARD_RANKS, VALID_SCORES

_RANKED_CTES = f"""
WITH RECURSIVE {GRAPH}, {STANDARD_RANKS}, {VALID_SCORES},
ranked AS (SELECT *, floor(rank * n * 1e6 + 0.5) AS level FROM ranks JOIN degrees USING (id))"""

TOP_PAGES = f"""{_RANKED_CTES}
SELECT row_number() OVER (ORDER BY level DESC, id)::INTEGER AS position, id, rank, in_degree, url
FROM ranked LEFT JOIN graph_vertices USING (id) QUALIFY position <= 100"""

TOP_PAGES_PER_SITE = f"""{_RANKED_CTES}
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY level DESC, id)::INTEGER AS position, id, rank,
       fsum(rank) OVER (PARTITION BY site_id) AS site_rank, rank / site_rank AS share
FROM ranked JOIN graph_vertices USING (id) WHERE site_id IS NOT NULL QUALIFY position <= 3"""

RANK_POSITIONS = f"""{_RANKED_CTES}
SELECT id, rank, rank() OVER (ORDER BY level DESC) AS position,
       if(score IS NULL, NULL, rank() OVER (ORDER BY score DESC NULLS LAST)) AS stored_position,
       stored_position - position AS gain
FROM ranked LEFT JOIN usable USING (id)"""

RANK_AGREEMENT = f"""{_RANKED_CTES},
places AS (
    SELECT abs(rank - score) AS gap,
           rank() OVER (ORDER BY level) + (count(*) OVER (PARTITION BY level) - 1) / 2 AS x,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS y,
           row_number() OVER (ORDER BY level DESC, id) <= 100
               AND row_number() OVER (ORDER BY score DESC, id) <= 100 AS leads
    FROM ranked JOIN usable USING (id)
)
SELECT count(*) AS compared, coalesce(fsum(gap), 0) AS distance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman,
       count(*) FILTER (leads) AS top_overlap
FROM places"""

SITE_RANK_FLOW = f"""{_RANKED_CTES}
SELECT a.site_id AS src_site, b.site_id AS dst_site, count(*) AS edges, fsum(0.85 * rank / out_degree) AS flow
FROM edges JOIN ranked ON ranked.id = src
JOIN graph_vertices a ON a.id = src JOIN graph_vertices b ON b.id = dst
WHERE src_site IS NOT NULL AND dst_site IS NOT NULL GROUP BY ALL"""

RANK_SOURCES = f"""{_RANKED_CTES},
sent AS (
    SELECT src, dst, n, rank * count(*) / out_degree AS contribution
    FROM edges JOIN ranked ON id = src GROUP BY src, dst, n, rank, out_degree
)
SELECT dst,
       row_number() OVER (PARTITION BY dst ORDER BY floor(contribution * n * 1e6 + 0.5) DESC, src)::INTEGER
           AS position,
       src, contribution, contribution / fsum(contribution) OVER (PARTITION BY dst) AS share
FROM sent QUALIFY position <= 3"""
