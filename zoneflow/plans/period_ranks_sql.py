"""DuckDB reference queries for :mod:`zoneflow.plans.period_ranks` (repeatable periods only)."""

from zoneflow.plans.common_sql import (
    IN_LEDGER,
    TRIP_WEIGHTED_EDGES,
    TRIPS_CTE,
    labelled_trips_cte,
    power_iteration_cte,
    query,
    zone_graph_cte,
)

_PERIOD_RANKS_SELECT = "SELECT g AS cluster, id AS zone_id, rank FROM ranks"


def build_analysis_query(condition: str, select_sql: str) -> str:
    """Build a query over ``labelled``, ``spans`` and ``ranks`` for trips matching ``condition``."""
    return query(
        TRIPS_CTE,
        f"chosen AS (FROM trips WHERE {condition})",
        labelled_trips_cte("chosen", "chosen"),
        zone_graph_cte("cluster", "labelled"),
        power_iteration_cte(),
        select_sql,
    )


REFRESH_ANALYSIS_ON_SIGNAL = f"""
    SELECT 1 AS run_no, * FROM ({build_analysis_query(IN_LEDGER, _PERIOD_RANKS_SELECT)})
    UNION ALL
    SELECT 2, * FROM ({build_analysis_query("true", _PERIOD_RANKS_SELECT)})"""

REFRESH_ANALYSIS_FROM_SUMMARY = REFRESH_ANALYSIS_ON_SIGNAL

ZONE_RANK_BY_PERIOD = build_analysis_query("true", _PERIOD_RANKS_SELECT)

ZONE_RANK_TRIP_WEIGHTED = query(
    TRIPS_CTE,
    labelled_trips_cte(),
    zone_graph_cte("cluster", "labelled"),
    power_iteration_cte(TRIP_WEIGHTED_EDGES),
    _PERIOD_RANKS_SELECT,
)

TOP_ZONES_PER_PERIOD = build_analysis_query(
    "true",
    """SELECT cluster,
              (row_number() OVER (PARTITION BY g ORDER BY round(rank, 9) DESC, id))::INT AS place,
              id AS zone_id, rank, min_pickup_hour_of_week, max_pickup_hour_of_week
       FROM ranks JOIN spans ON cluster = g QUALIFY place <= 10""",
)

TRIPS_SCORED_BY_RANK = build_analysis_query(
    "true",
    """SELECT pulocationid, dolocationid, base_passenger_fare, pickup_datetime, cluster,
              p.rank AS pickup_rank, d.rank AS dropoff_rank
       FROM labelled
       JOIN ranks p ON p.g = cluster AND p.id = pulocationid
       JOIN ranks d ON d.g = cluster AND d.id = dolocationid""",
)

RANK_FILES_AUDIT = build_analysis_query(
    "true",
    """SELECT cluster, min_pickup_hour_of_week, max_pickup_hour_of_week, count(*) AS zones,
              sum(rank) AS rank_sum, min(rank) AS min_rank, max(rank) AS max_rank
       FROM ranks JOIN spans ON cluster = g GROUP BY ALL""",
)

PUBLISH_NAMED_RESULT_FILES = build_analysis_query(
    "true",
    """SELECT 'timespanRange.csv' AS file_name, cluster::BIGINT AS line_key,
              min_pickup_hour_of_week, max_pickup_hour_of_week, NULL::DOUBLE AS rank
       FROM spans
       UNION ALL
       SELECT 'pagerank_cluster_' || g || '.csv', id, NULL, NULL, rank FROM ranks""",
)

_PROFILE_VERTICES_CTE = """
supplied AS MATERIALIZED (
    SELECT profile_id, kind, g AS cluster, id,
           max(IF(zone_id = id AND weight >= 0 AND isfinite(weight), weight, NULL)) AS weight
    FROM zone_ids, zone_weights WHERE kind IN ('nstart', 'personalization', 'dangling')
    GROUP BY ALL),
accepted AS MATERIALIZED (
    SELECT profile_id, cluster, row_number() OVER () AS ranking
    FROM (SELECT profile_id, cluster, count(weight) = count(*) AND max(weight) > 0 AS usable
          FROM supplied GROUP BY profile_id, cluster, kind)
    GROUP BY profile_id, cluster HAVING bool_and(usable)),
profile_vertices AS (
    SELECT ranking, id, coalesce(max(weight) FILTER (kind = 'nstart'), 1) AS s,
           coalesce(max(weight) FILTER (kind = 'personalization'), 1) AS t,
           coalesce(max(weight) FILTER (kind = 'dangling'), t) AS d
    FROM supplied JOIN accepted USING (profile_id, cluster) GROUP BY ranking, id)"""

ANALYSIS_WITH_OPTIONS = query(
    TRIPS_CTE,
    labelled_trips_cte(),
    zone_graph_cte("cluster", "labelled", last_zone=265),
    _PROFILE_VERTICES_CTE,
    power_iteration_cte(
        "SELECT ranking, src, dst, 1 FROM zone_edges JOIN accepted ON g = cluster",
        "FROM profile_vertices",
        damping="0.9",
        threshold="size * 1e-8",
        max_steps=200,
    ),
    """SELECT profile_id, cluster, id AS zone_id, rank, step AS iterations
       FROM ranks JOIN accepted ON g = ranking""",
)
