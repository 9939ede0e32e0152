"""DuckDB SQL equivalents of the exact queries in :mod:`zoneflow.plans.points`."""

from zoneflow.plans.common_sql import power_iteration_cte, query

_EDGE_ROWS_CTE = """
edge_rows AS (
    SELECT time_cluster, src, dst,
           CASE WHEN weight IS NULL THEN 1 WHEN weight < 0 THEN 0 ELSE weight END AS weight
    FROM point_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
pairs AS (SELECT src, dst, sum(weight)::BIGINT AS weight FROM edge_rows GROUP BY ALL),
period_pairs AS (
    SELECT time_cluster, src, dst, sum(weight)::BIGINT AS weight
    FROM edge_rows WHERE time_cluster IS NOT NULL GROUP BY ALL),
points AS (
    SELECT point_id FROM point_vertices UNION SELECT src FROM pairs UNION SELECT dst FROM pairs)"""

_WEIGHTS_CTE = """
weights AS (
    SELECT point_id,
           IF(isfinite(personalization) AND personalization > 0, personalization, 0) AS p,
           IF(isfinite(nstart) AND nstart > 0, nstart, 0) AS s,
           IF(isfinite(dangling) AND dangling > 0, dangling, 0) AS d
    FROM point_vertices)"""

_POINT_RANKS_SELECT = "SELECT id AS point_id, rank, step AS iterations FROM ranks"

POINT_VECTOR_SHARES = query(
    _WEIGHTS_CTE,
    """SELECT point_id, p / nullif(sum(p) OVER (), 0) AS personalization_share,
              s / nullif(sum(s) OVER (), 0) AS nstart_share,
              d / nullif(sum(d) OVER (), 0) AS dangling_share
       FROM weights""",
)

POINT_DEGREES = query(
    _EDGE_ROWS_CTE,
    """SELECT *, out_weight = 0 AS is_dangling
       FROM (SELECT point_id, point_id IN (SELECT point_id FROM point_vertices) AS is_listed,
                    (SELECT count(*) FROM pairs WHERE src = point_id) AS out_degree,
                    (SELECT count(*) FROM pairs WHERE dst = point_id) AS in_degree,
                    (SELECT coalesce(sum(weight), 0)::BIGINT FROM pairs WHERE src = point_id)
                        AS out_weight
             FROM points)""",
)

POINT_TRANSITIONS = query(
    _EDGE_ROWS_CTE,
    """SELECT *, coalesce(weight / nullif(sum(weight) OVER (PARTITION BY time_cluster, src), 0), 0)
                     AS share
       FROM period_pairs""",
)

POINT_EDGES_UNDIRECTED = query(
    _EDGE_ROWS_CTE,
    """SELECT src, dst, sum(weight)::BIGINT AS weight
       FROM (FROM pairs UNION ALL SELECT dst, src, weight FROM pairs WHERE src != dst)
       GROUP BY ALL""",
)

POINT_RANK = query(
    _EDGE_ROWS_CTE,
    power_iteration_cte(
        "SELECT 0, src, dst, 1 FROM pairs",
        "SELECT 0, point_id, 1, 1, 1 FROM points",
        threshold="0.001",
    ),
    _POINT_RANKS_SELECT,
)

POINT_RANK_BY_CLUSTER = query(
    _EDGE_ROWS_CTE,
    power_iteration_cte(
        "FROM period_pairs",
        """SELECT *, 1, 1, 1 FROM (
               SELECT time_cluster, point_id
               FROM (SELECT DISTINCT time_cluster FROM period_pairs), point_vertices
               UNION SELECT time_cluster, src FROM period_pairs
               UNION SELECT time_cluster, dst FROM period_pairs)""",
        threshold="0.001",
    ),
    "SELECT g AS time_cluster, id AS point_id, rank, step AS iterations FROM ranks",
)

POINT_RANK_ALL_VECTORS = query(
    _EDGE_ROWS_CTE,
    _WEIGHTS_CTE,
    power_iteration_cte(
        """SELECT 0, * FROM pairs
           WHERE src IN (SELECT point_id FROM weights) AND dst IN (SELECT point_id FROM weights)""",
        "SELECT 0, point_id, s, p, d FROM weights",
        threshold="0.001",
    ),
    _POINT_RANKS_SELECT,
)
