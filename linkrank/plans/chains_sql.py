"""DuckDB reference queries for ``chains``. These rank every vertex, without relying on symmetry."""

from linkrank.plans.common_sql import DEGREES, LAST_DANGLING_MASS, STANDARD_RANKS

_CHAIN_CTES = f"""
size AS (SELECT greatest(1, floor(sqrt(count(*))))::BIGINT AS k FROM graph_vertices),
vertices AS (SELECT k, unnest(range(1, k * k + 1)) AS id FROM size),
edges AS (SELECT id AS src, id + 1 AS dst FROM vertices WHERE id % k <> 0),
{DEGREES}"""

CHAIN_EDGES = f"WITH {_CHAIN_CTES} SELECT src, dst FROM edges"

CHAIN_TEMPLATE = f"WITH {_CHAIN_CTES} SELECT id AS src, if(id = k, 0, id + 1) AS dst FROM vertices WHERE id <= k"

CHAIN_RANKS = (
    f"WITH RECURSIVE {_CHAIN_CTES}, {STANDARD_RANKS} SELECT id, rank FROM ranks"
)

CHAIN_RANKS_WITH_DANGLING_MASS = f"""
WITH RECURSIVE {_CHAIN_CTES}, {STANDARD_RANKS}
SELECT id, rank, {LAST_DANGLING_MASS} AS dangling_mass FROM ranks"""

CHAIN_DANGLING_MASSES = f"""
WITH RECURSIVE {_CHAIN_CTES}, {STANDARD_RANKS}
SELECT iteration + 1 AS iteration, fsum(rank) AS dangling_mass
FROM history JOIN degrees USING (id) WHERE out_degree = 0 AND history.iteration < 10 GROUP BY 1"""

CHAIN_RANKS_BY_POSITION = f"""
WITH RECURSIVE {_CHAIN_CTES}, {STANDARD_RANKS}
SELECT (id - 1) % k + 1 AS position, count(*) AS vertices, sum(out_degree)::BIGINT AS out_edges,
       min(rank) AS min_rank, max(rank) AS max_rank
FROM ranks JOIN degrees USING (id) JOIN vertices USING (id) GROUP BY 1"""

REQUESTED_CHAIN_RANKS = """
WITH RECURSIVE history(run_id, k, to_go, id, rank, dangling_mass) AS (
    SELECT run_id, k, greatest(iterations, 0), unnest(range(1, k * k + 1)), 1 / (k * k), 0::DOUBLE
    FROM chain_runs WHERE k BETWEEN 1 AND 2147483647 AND iterations IS NOT NULL
    UNION ALL
    SELECT run_id, k, to_go - 1, id, 0.85 * (coalesce(inbound, 0) + mass / (k * k)) + 0.15 / (k * k), mass
    FROM history
    LEFT JOIN (SELECT run_id, id + 1 AS id, rank AS inbound FROM history WHERE id % k <> 0) USING (run_id, id)
    JOIN (SELECT run_id, fsum(rank) AS mass FROM history WHERE id % k = 0 GROUP BY run_id) USING (run_id)
    WHERE to_go > 0
)
SELECT run_id, id, rank, dangling_mass FROM history WHERE to_go = 0"""
