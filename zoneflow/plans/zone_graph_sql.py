"""DuckDB SQL equivalents of the queries in :mod:`zoneflow.plans.zone_graph`."""

from zoneflow.plans.common_sql import IN_LEDGER, TRIPS_CTE, query, zone_graph_cte

VECTOR_ENTRIES_CTE = """
entries AS MATERIALIZED (
    SELECT v.profile_id, v.kind, id, IF(isfinite(weight) AND weight >= 0, weight, NULL) AS weight
    FROM (SELECT DISTINCT profile_id, kind, id FROM zone_weights, zone_ids) v
    LEFT JOIN zone_weights w ON (w.profile_id, w.kind, w.zone_id) = (v.profile_id, v.kind, id))"""

ZONE_EDGES = query(
    TRIPS_CTE,
    zone_graph_cte("weekday"),
    "SELECT g AS weekday, src, dst, trips AS weight FROM zone_edges",
)

ZONE_EDGES_MERGE = query(
    TRIPS_CTE,
    f"""SELECT weekday, pulocationid AS src, dolocationid AS dst,
               count(*) FILTER (old) AS old_weight, count(*) AS weight,
               CASE WHEN bool_and(old) THEN 'kept' WHEN bool_or(old) THEN 'updated'
                    ELSE 'inserted' END AS outcome
        FROM (SELECT *, {IN_LEDGER} AS old FROM trips) GROUP BY ALL""",
)

ZONE_DEGREES = query(
    TRIPS_CTE,
    zone_graph_cte("weekday"),
    "outs AS (SELECT g, src AS id, count(*) AS n, sum(trips) AS t FROM zone_edges GROUP BY ALL)",
    "ins AS (SELECT g, dst AS id, count(*) AS n, sum(trips) AS t FROM zone_edges GROUP BY ALL)",
    """SELECT g AS weekday, id AS zone_id,
              coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
              coalesce(o.t, 0)::BIGINT AS trips_out, coalesce(i.t, 0)::BIGINT AS trips_in,
              o.n IS NULL AS is_dangling, count(*) OVER (PARTITION BY g) AS vertex_count
       FROM zone_ids LEFT JOIN outs o USING (g, id) LEFT JOIN ins i USING (g, id)""",
)

ZONE_TRANSITIONS = query(
    TRIPS_CTE,
    zone_graph_cte("weekday"),
    """SELECT g AS weekday, src, dst,
              1 / count(*) OVER w AS uniform_share, trips / sum(trips) OVER w AS weighted_share
       FROM zone_edges WINDOW w AS (PARTITION BY g, src)""",
)

WEIGHT_VECTOR_CHECK = query(
    TRIPS_CTE,
    zone_graph_cte("0"),
    VECTOR_ENTRIES_CTE,
    """extra AS (
        SELECT profile_id, kind, count(*) FILTER (id IS NULL) AS extra_zones
        FROM zone_weights LEFT JOIN zone_ids ON id = zone_id GROUP BY ALL)""",
    """SELECT profile_id, kind,
              coalesce(list(id ORDER BY id) FILTER (weight IS NULL), []) AS missing_zones,
              extra_zones, coalesce(sum(weight), 0) AS weight_sum,
              CASE WHEN count(weight) < count(*) THEN 'incomplete'
                   WHEN sum(weight) = 0 THEN 'zero_sum' ELSE 'ok' END AS status
       FROM entries JOIN extra USING (profile_id, kind) GROUP BY profile_id, kind, extra_zones""",
)
