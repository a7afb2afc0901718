"""DuckDB SQL equivalents of the queries in ``files``."""

from linkrank.plans.common_sql import (
    DEGREES,
    VERTICES_FROM_EDGES,
    VERTICES_FROM_EDGES_AND_PAGES,
    EDGES,
    FILE_EDGES,
    LAST_DANGLING_MASS,
    STANDARD_RANKS,
    VALID_SCORES,
)

DELIVERED_EDGES = f"WITH {FILE_EDGES} SELECT file_path, src, dst FROM file_edges"

DELIVERED_EDGE_RANKS = f"""
WITH RECURSIVE {FILE_EDGES}, edges AS (SELECT src, dst FROM file_edges), {VERTICES_FROM_EDGES}, {DEGREES}, {STANDARD_RANKS}
SELECT id, rank, {LAST_DANGLING_MASS} AS dangling_mass FROM ranks"""

NON_EMPTY_FILES = "SELECT file_path, file_text FROM edge_files WHERE file_text <> ''"

NUMBERED_LINES = """
SELECT * FROM (
    SELECT file_path, generate_subscripts(pieces, 1) AS line_number, unnest(pieces) AS line
    FROM (SELECT file_path, string_split(file_text, chr(10)) AS pieces FROM edge_files)
) WHERE line <> ''"""

FILE_INVENTORY = f"""
WITH {FILE_EDGES}, texts AS (SELECT file_path, coalesce(file_text, '') AS text FROM edge_files)
SELECT file_path, strlen(text) AS bytes, coalesce(lines, 0) AS lines, coalesce(edges, 0) AS edges,
       if(text = '', NULL, nullif(min(file_path) OVER (PARTITION BY text), file_path)) AS copy_of
FROM texts
LEFT JOIN (SELECT file_path, count(*) AS lines FROM ({NUMBERED_LINES}) GROUP BY 1) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS edges FROM file_edges GROUP BY 1) USING (file_path)"""

REJECTED_LINES = rf"""
WITH lines AS (SELECT file_path, line_number, regexp_replace(line, '\r\z', '') AS line FROM ({NUMBERED_LINES})),
parts AS (
    SELECT *, regexp_extract_all(line, '[0-9]+,[0-9]+') AS pairs,
           regexp_split_to_array(line, '[0-9]+,[0-9]+') AS gaps
    FROM lines WHERE NOT regexp_full_match(line, '[ \t]*')
)
SELECT file_path, line_number, line,
       CASE
           WHEN len(pairs) = 0 THEN 'no_pair'
           WHEN list_bool_or([
               TRY_CAST(number AS BIGINT) IS NULL FOR number IN string_split(array_to_string(pairs, ','), ',')
           ]) THEN 'overflow'
           WHEN list_bool_or([suffix(gap, '-') OR suffix(gap, '.') FOR gap IN gaps[:-2]])
             OR list_bool_or([prefix(gap, '.') FOR gap IN gaps[2:]]) THEN 'misread'
       END AS reason
FROM parts WHERE reason IS NOT NULL"""

LINE_COUNTS = r"""
SELECT line, count(*) AS copies
FROM (SELECT unnest(regexp_split_to_array(file_text, '[\r\n]')) AS line FROM edge_files)
WHERE line <> '' GROUP BY line"""

EXPORTABLE_EDGES = "SELECT src, dst FROM graph_edges WHERE src >= 0 AND dst >= 0"

EXPORTED_EDGE_LINES = f"SELECT src || ',' || dst AS line FROM ({EXPORTABLE_EDGES})"

VALID_EDGES = f"WITH {EDGES} SELECT src, dst FROM edges"

BUCKETED_EDGES = f"WITH {EDGES} SELECT src, dst, ((src % 100 + 100) % 100)::INTEGER AS bucket FROM edges"

RENUMBERED_EDGES = f"""
WITH {EDGES}, {VERTICES_FROM_EDGES_AND_PAGES}, numbers AS (SELECT id, row_number() OVER (ORDER BY id) AS number FROM vertices)
SELECT a.number AS src_number, b.number AS dst_number, src, dst
FROM edges JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst"""

SHARDED_SCORES = f"""
WITH {VALID_SCORES}
SELECT id, score,
       ((row_number() OVER (ORDER BY id) - 1) // ceil(count(*) OVER () / 100)::BIGINT)::INTEGER AS shard
FROM usable"""

EXPORTED_SCORES = f"""
WITH {EDGES}, {VALID_SCORES}
SELECT id, score AS rank,
       (SELECT coalesce(fsum(score), 0) FROM usable ANTI JOIN edges ON id = src) AS dangling_mass
FROM usable"""

_RANK_LINES = r"""
paths AS (
    SELECT file_text, unnest(regexp_extract(
        file_path, '(?s)\A(.*)/Iteration([0-9]{1,9})/(Dummy/|)([^/]+)\z', ['out_dir', 'digits', 'sub', 'name']
    ))
    FROM rank_files
),
files AS (
    SELECT out_dir, TRY_CAST(digits AS INTEGER) AS iterations, sub <> '' AS sidecar, name, file_text
    FROM paths WHERE name <> ''
),
lines AS (
    SELECT out_dir, iterations, sidecar,
           regexp_extract(line, '\A\((-?[0-9]+),([0-9][.][0-9]+(?:E-[0-9]+)?)\)\z', ['id', 'rank']) AS parts,
           TRY_CAST(parts['id'] AS BIGINT) AS id, if(id IS NULL, NULL, TRY_CAST(parts['rank'] AS DOUBLE)) AS rank
    FROM (SELECT *, unnest(regexp_split_to_array(file_text, '[\r\n]')) AS line FROM files)
    WHERE line <> '' AND name[1] NOT IN ('_', '.')
),
sidecars AS (
    SELECT out_dir, iterations, max(rank) AS dangling_mass FROM lines WHERE sidecar
    GROUP BY ALL HAVING count(id) = 1
)"""

LOADED_RANK_LINES = f"""
WITH {_RANK_LINES}
SELECT out_dir, iterations, id, rank, dangling_mass
FROM lines LEFT JOIN sidecars USING (out_dir, iterations) WHERE NOT sidecar AND id IS NOT NULL"""

RUN_AUDIT = f"""
WITH {_RANK_LINES},
runs AS (SELECT out_dir, iterations, bool_or(name = '_SUCCESS' AND NOT sidecar) AS finished FROM files GROUP BY ALL),
findings AS (
    SELECT out_dir, iterations, count(id) AS ranks, count(sidecar) - count(id) AS bad_lines,
           count(id) - count(DISTINCT id) AS repeated_ids, coalesce(fsum(rank), 0) AS rank_sum,
           dangling_mass IS NOT NULL AS has_sidecar, finished
    FROM runs
    LEFT JOIN (SELECT * FROM lines WHERE NOT sidecar) USING (out_dir, iterations)
    LEFT JOIN sidecars USING (out_dir, iterations)
    GROUP BY ALL
)
SELECT *, finished AND has_sidecar AND bad_lines + repeated_ids = 0 AND abs(rank_sum - 1) <= 1e-6 AS sound
FROM findings"""
