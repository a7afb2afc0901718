"""DuckDB SQL equivalents of the queries in ``ranking``."""

from linkrank.plans.common_sql import (
    CHANGES,
    DEGREES,
    VERTICES_FROM_EDGES,
    EQUAL_WEIGHTS,
    GRAPH,
    LAST_DANGLING_MASS,
    STANDARD_RANKS,
    SEEDS,
    UNIFORM_SEEDS,
    VALID_SCORES,
    build_power_iteration_sql,
)

_ITERATION_STATS_CTE = """
steps AS (
    SELECT now.iteration, coalesce(fsum(was.rank) FILTER (out_degree = 0), 0) AS dangling_mass,
           fsum(abs(now.rank - was.rank)) AS change
    FROM history now
    JOIN history was ON was.id = now.id AND was.iteration = now.iteration - 1
    JOIN degrees ON degrees.id = now.id
    GROUP BY now.iteration
)"""

_SPAM_VOTES_CTE = """
votes AS (SELECT id, count(*) FILTER (is_spam) - count(*) FILTER (NOT is_spam) AS spam FROM spam_labels GROUP BY id)"""

PAGE_RANKS = f"WITH RECURSIVE {GRAPH}, {STANDARD_RANKS} SELECT id, rank FROM ranks"

SIDECAR = f"WITH RECURSIVE {GRAPH}, {STANDARD_RANKS} SELECT 0::BIGINT AS id, {LAST_DANGLING_MASS} AS dangling_mass"

ITERATION_TRACE = f"""
WITH RECURSIVE {GRAPH}, {STANDARD_RANKS}, {_ITERATION_STATS_CTE}
SELECT iteration, dangling_mass, if(change < 1e-12, 0, change) AS total_change FROM steps"""

CONVERGED_RANKS = f"""
WITH RECURSIVE {GRAPH}, {EQUAL_WEIGHTS}, {UNIFORM_SEEDS}, {build_power_iteration_sql(63)}, {_ITERATION_STATS_CTE}
SELECT id, rank, iteration AS rounds
FROM history WHERE iteration = (SELECT min(iteration) FROM steps WHERE change < 1e-4)"""

WARM_START_RANKS = f"""
WITH RECURSIVE {GRAPH}, {VALID_SCORES}, {EQUAL_WEIGHTS},
taken AS (SELECT id, n, coalesce(score, 1 / n) AS value FROM degrees LEFT JOIN usable USING (id)),
{SEEDS} AS (
    SELECT 0, id, coalesce(value / nullif(fsum(value) OVER (), 0), 1 / n), 1 / n, 1 / n, 0.15::DOUBLE FROM taken
),
{build_power_iteration_sql()}
SELECT id, start AS start_rank, rank FROM ranks JOIN seeds USING (id)"""

RANKS_BY_TELEPORT = f"""
WITH RECURSIVE {GRAPH},
weighted AS (SELECT unnest([5, 15, 30, 50]) AS run, src, dst, 1 AS weight FROM edges),
{SEEDS} AS (
    SELECT run, id, 1 / n, 1 / n, 1 / n, run / 100 FROM (SELECT *, unnest([5, 15, 30, 50]) AS run FROM degrees)
),
{build_power_iteration_sql()}
SELECT run AS teleport_percent, id, rank FROM ranks"""

RANKS_BY_TOPIC = f"""
WITH RECURSIVE {GRAPH},
entries AS (
    SELECT topic AS run, id, sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS p
    FROM topic_pages SEMI JOIN vertices USING (id)
    WHERE topic IS NOT NULL AND isfinite(weight) AND weight > 0 GROUP BY topic, id
),
topics AS (SELECT list(DISTINCT run) FROM entries),
weighted AS (SELECT unnest((FROM topics)) AS run, src, dst, 1 AS weight FROM edges),
{SEEDS} AS (
    SELECT run, id, coalesce(p, 0), coalesce(p, 0), coalesce(p, 0), 0.15::DOUBLE
    FROM (SELECT unnest((FROM topics)) AS run, id FROM vertices) LEFT JOIN entries USING (run, id)
),
{build_power_iteration_sql()}
SELECT run AS topic, id, rank FROM ranks"""

SITE_RANKS = f"""
WITH RECURSIVE
vertices AS (SELECT site_id AS id, count(*) AS pages FROM graph_vertices WHERE site_id IS NOT NULL GROUP BY 1),
edges AS (
    SELECT a.site_id AS src, b.site_id AS dst
    FROM graph_edges e JOIN graph_vertices a ON a.id = e.src JOIN graph_vertices b ON b.id = e.dst
    WHERE a.site_id <> b.site_id
),
{DEGREES}, {STANDARD_RANKS}
SELECT id AS site_id, pages, out_degree AS out_edges, in_degree AS in_edges, rank
FROM ranks JOIN degrees USING (id) JOIN vertices USING (id)"""

RECENCY_WEIGHTED_RANKS = f"""
WITH RECURSIVE {CHANGES},
edges AS (SELECT src, dst, epoch_us(changed_at) AS time FROM latest WHERE op = 'add'), {VERTICES_FROM_EDGES}, {DEGREES},
weighted AS (
    SELECT 0 AS run, src, dst, pow(0.5, (max(time) OVER (PARTITION BY src) - time) / 86400e6 / 7) AS weight
    FROM edges
),
{UNIFORM_SEEDS}, {build_power_iteration_sql()}
SELECT id, rank FROM ranks"""

SPAM_MASS = f"""
WITH RECURSIVE {GRAPH}, {_SPAM_VOTES_CTE},
weighted AS (SELECT unnest(['all', 'trusted']) AS run, src, dst, 1 AS weight FROM edges),
trust AS (SELECT id, n, if(spam < 0, 1 / n, 0) AS t FROM degrees LEFT JOIN votes USING (id)),
{SEEDS} AS (
    SELECT 'all', id, 1 / n, 1 / n, 1 / n, 0.15::DOUBLE FROM trust
    UNION ALL SELECT 'trusted', id, t, t, 1 / n, 0.15::DOUBLE FROM trust
),
{build_power_iteration_sql()}
SELECT id, a.rank, b.rank AS trusted_rank, if(1 - b.rank / a.rank < 1e-9, 0, 1 - b.rank / a.rank) AS spam_mass
FROM ranks a JOIN ranks b USING (id) WHERE a.run = 'all' AND b.run = 'trusted'"""

RANKS_WITH_AND_WITHOUT_SPAM = f"""
WITH RECURSIVE {GRAPH}, {_SPAM_VOTES_CTE},
spam_pages AS (SELECT id FROM votes WHERE spam > 0),
weighted AS (
    SELECT 'before' AS run, src, dst, 1 AS weight FROM edges
    UNION ALL SELECT 'after', src, dst, 1 FROM edges WHERE src NOT IN (FROM spam_pages) AND dst NOT IN (FROM spam_pages)
),
{SEEDS} AS (SELECT unnest(['before', 'after']), id, 1 / n, 1 / n, 1 / n, 0.15::DOUBLE FROM degrees),
{build_power_iteration_sql()}
SELECT id, id IN (FROM spam_pages) AS is_spam, a.rank AS rank_before, b.rank AS rank_after
FROM ranks a JOIN ranks b USING (id) WHERE a.run = 'before' AND b.run = 'after'"""

BOUGHT_NEXT_RANKS = f"""
WITH RECURSIVE
edges AS (
    SELECT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber::BIGINT + 1
    WHERE a.l_returnflag = 'R' AND src IS NOT NULL AND dst IS NOT NULL
),
{VERTICES_FROM_EDGES}, {DEGREES}, {STANDARD_RANKS}
SELECT id, rank FROM ranks"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst), {VERTICES_FROM_EDGES},
ways AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
halves(half, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT half + 1, dst, fsum(score) / fsum(fsum(score)) OVER ()
    FROM halves JOIN ways ON src = id AND parity = half % 2 WHERE half < 20 GROUP BY half, dst
)
SELECT id, coalesce(max(score) FILTER (half = 20), 0) AS hub, coalesce(max(score) FILTER (half = 19), 0) AS authority
FROM halves GROUP BY id"""
