"""DuckDB SQL queries that reproduce the final results of :mod:`zoneflow.streaming.backfill`."""

from zoneflow.plans.common_sql import (
    IN_LEDGER,
    CLEANED_COLUMNS_SQL,
    TRIP_WEIGHTED_EDGES,
    TRIPS_CTE,
    labelled_trips_cte,
    power_iteration_cte,
    query,
    zone_graph_cte,
)
from zoneflow.plans.zone_ranks_sql import WEEKDAY_RANKS_SELECT

INGEST_STREAM = query(TRIPS_CTE, f"SELECT {CLEANED_COLUMNS_SQL} FROM trips")

STREAM_ZONE_EDGES = query(
    TRIPS_CTE,
    """SELECT weekday, pulocationid AS src, dolocationid AS dst, count(*) AS weight,
              max(pickup_datetime) AS last_pickup
       FROM trips GROUP BY ALL""",
)

STREAM_ZONE_RANKS = query(
    TRIPS_CTE,
    zone_graph_cte("weekday"),
    power_iteration_cte(TRIP_WEIGHTED_EDGES),
    WEEKDAY_RANKS_SELECT,
)

STREAM_CLUSTER_LABELS = query(
    TRIPS_CTE,
    labelled_trips_cte(learn_from=f"trips WHERE {IN_LEDGER}"),
    """SELECT cluster, service, count(*) AS trips,
              min(pickup_hour_of_week) AS min_pickup_hour_of_week,
              max(pickup_hour_of_week) AS max_pickup_hour_of_week
       FROM labelled GROUP BY ALL""",
)
