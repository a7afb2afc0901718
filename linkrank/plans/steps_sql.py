"""DuckDB SQL equivalents of the queries in ``steps``."""

from linkrank.plans.common_sql import GRAPH, VALID_SCORES

_UPDATE_TERM_CTES = """
sent AS (SELECT src, dst, out_degree, rank, rank / out_degree AS contribution FROM edges JOIN start ON id = src),
received AS (SELECT dst AS id, fsum(contribution) AS inbound FROM sent GROUP BY dst),
mass AS (SELECT coalesce(fsum(rank), 0) AS dangling_mass FROM start WHERE out_degree = 0),
terms AS (
    SELECT id, rank AS previous, coalesce(inbound, 0) AS inbound, (FROM mass) AS dangling_mass, n
    FROM start LEFT JOIN received USING (id)
),
step AS (SELECT * EXCLUDE n, 0.85 * (inbound + dangling_mass / n) + 0.15 / n AS rank FROM terms)"""

_UNIFORM_START_CTES = f"WITH {GRAPH}, start AS (SELECT *, 1 / n AS rank FROM degrees), {_UPDATE_TERM_CTES}"

STEP_FROM_STORED_SCORES = f"""
WITH {GRAPH}, {VALID_SCORES},
start AS (SELECT *, coalesce(score, 1 / n) AS rank FROM degrees LEFT JOIN usable USING (id)), {_UPDATE_TERM_CTES}
SELECT * FROM step"""

STORED_SCORE_CONTRIBUTIONS = f"""
WITH {GRAPH}, {VALID_SCORES}, start AS (SELECT *, score AS rank FROM degrees JOIN usable USING (id)), {_UPDATE_TERM_CTES}
SELECT * FROM sent"""

UNIFORM_RANKS = f"{_UNIFORM_START_CTES} SELECT id, rank FROM start"

EDGES_WITH_SOURCE_RANK = (
    f"{_UNIFORM_START_CTES} SELECT src, dst, out_degree, rank FROM sent"
)

FIRST_CONTRIBUTIONS = f"{_UNIFORM_START_CTES} SELECT * FROM sent"

FIRST_INBOUND_OF_TARGETS = f"{_UNIFORM_START_CTES} SELECT id, inbound FROM received"

FIRST_INBOUND_OF_VERTICES = f"{_UNIFORM_START_CTES} SELECT id, inbound FROM step"

FIRST_DANGLING_MASS = f"{_UNIFORM_START_CTES} SELECT dangling_mass FROM mass"

FIRST_UPDATE = f"{_UNIFORM_START_CTES} SELECT id, inbound, rank FROM step"
