"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

EDGES = "edges AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

LINKS = "links AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst)"

VERTICES_FROM_EDGES = (
    "vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"
)

VERTICES_FROM_EDGES_AND_PAGES = """
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM graph_vertices)"""

DEGREES = """
degrees AS (
    SELECT id, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
           count(*) OVER () AS n
    FROM vertices
    LEFT JOIN (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst) USING (id)
    LEFT JOIN (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src) USING (id)
)"""

GRAPH = f"{EDGES}, {VERTICES_FROM_EDGES_AND_PAGES}, {DEGREES}"

VALID_SCORES = "usable AS (SELECT id, score FROM stored_ranks WHERE isfinite(score) AND score >= 0)"

FILE_EDGES = """
file_edges AS (
    SELECT file_path, TRY_CAST(split_part(pair, ',', 1) AS BIGINT) AS src,
           TRY_CAST(split_part(pair, ',', 2) AS BIGINT) AS dst
    FROM (SELECT file_path, unnest(regexp_extract_all(file_text, '[0-9]+,[0-9]+')) AS pair FROM edge_files)
    WHERE src IS NOT NULL AND dst IS NOT NULL
)"""

CHANGES = """
changes AS (
    SELECT DISTINCT change_id, op, src, dst, make_timestamp(epoch_us(changed_at)) AS changed_at,
           make_timestamp(epoch_us(logged_at)) AS logged_at
    FROM edge_changes
    WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
),
latest AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
)"""

STORED_PAIRS = """
stored_pairs AS (
    SELECT src, dst, count(*) AS copies FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
)"""

MERGED_PAIRS = f"""{CHANGES}, {STORED_PAIRS},
merged AS (
    SELECT src, dst, coalesce(copies, 1) AS copies, changed_at AS last_changed_at
    FROM stored_pairs FULL JOIN latest USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove'
)"""


def build_power_iteration_sql(iterations: int = 10) -> str:
    """Build the power iteration CTEs for multiple runs: the per-iteration ``history`` and the final ``ranks``.

    Requires ``weighted(run, src, dst, weight)`` and ``seeds(run, id, start, jump_to, dangling_to, teleport)``.
    """
    return f"""
shares AS MATERIALIZED (
    SELECT run, src AS id, dst, weight / sum(weight) OVER (PARTITION BY run, src) AS share FROM weighted
),
history(iteration, run, id, rank) AS (
    SELECT 0, run, id, start::DOUBLE FROM seeds
    UNION ALL
    SELECT iteration + 1, run, id,
           (1 - teleport) * (coalesce(inbound, 0) + coalesce(mass, 0) * dangling_to) + teleport * jump_to
    FROM history JOIN seeds USING (run, id)
    LEFT JOIN (
        SELECT run, dst AS id, fsum(rank * share) AS inbound
        FROM history JOIN shares USING (run, id) GROUP BY run, dst
    ) USING (run, id)
    LEFT JOIN (
        SELECT run, fsum(rank) AS mass FROM history ANTI JOIN shares USING (run, id) GROUP BY run
    ) USING (run)
    WHERE iteration < {iterations}
),
ranks AS (SELECT run, id, rank FROM history WHERE iteration = {iterations})"""


SEEDS = "seeds(run, id, start, jump_to, dangling_to, teleport)"

EQUAL_WEIGHTS = "weighted AS (SELECT 0 AS run, src, dst, 1 AS weight FROM edges)"

UNIFORM_SEEDS = (
    f"{SEEDS} AS (SELECT 0, id, 1 / n, 1 / n, 1 / n, 0.15::DOUBLE FROM degrees)"
)

STANDARD_RANKS = f"{EQUAL_WEIGHTS}, {UNIFORM_SEEDS}, {build_power_iteration_sql()}"

LAST_DANGLING_MASS = """(
    SELECT coalesce(fsum(rank), 0) FROM history JOIN degrees USING (id) WHERE iteration = 9 AND out_degree = 0
)"""
