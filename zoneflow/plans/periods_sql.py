"""DuckDB reference queries for :mod:`zoneflow.plans.periods` (fixed initial centroids only)."""

from zoneflow.plans.common_sql import (
    CLEANED_COLUMNS_SQL,
    TRIPS_CTE,
    labelled_trips_cte,
    lloyd_centroids_cte,
    query,
)

_CLUSTER_MEMBERS_CTE = """
members AS (
    SELECT g, cluster, m, n FROM demand JOIN centres USING (g)
    QUALIFY row_number() OVER (PARTITION BY g, m ORDER BY abs(m - centre), cluster) = 1)"""

WEEK_MINUTE_PROFILE = query(
    TRIPS_CTE,
    """SELECT m::INT AS minute_of_week, m / 60 AS hour_of_week,
              (SELECT count(*) FROM trips WHERE pickup_minute = m) AS pickups,
              (SELECT count(*) FROM trips WHERE dropoff_minute = m) AS dropoffs
       FROM range(10080) r(m)""",
)

REPEATABLE_TIME_SPANS = query(
    TRIPS_CTE,
    labelled_trips_cte(),
    """SELECT cluster, centre, coalesce(trips, 0) AS trips,
              min_pickup_hour_of_week, max_pickup_hour_of_week
       FROM (SELECT i::INT AS cluster, coalesce(centre / 60, 12 + 24 * i) AS centre
             FROM range(7) r(i) LEFT JOIN centres ON cluster = i)
       LEFT JOIN spans USING (cluster)""",
)

TIME_SPANS_BY_SERVICE = query(
    TRIPS_CTE,
    lloyd_centroids_cte("SELECT service, pickup_minute FROM trips"),
    _CLUSTER_MEMBERS_CTE,
    """SELECT g AS service, cluster, centre / 60 AS centre, sum(n)::BIGINT AS trips,
              min(m) / 60 AS min_pickup_hour_of_week, max(m) / 60 AS max_pickup_hour_of_week
       FROM centres JOIN members USING (g, cluster) GROUP BY ALL""",
)

TIME_SPAN_DRIFT = query(
    TRIPS_CTE,
    lloyd_centroids_cte("""SELECT through_month, pickup_minute
           FROM (SELECT DISTINCT pickup_month AS through_month FROM trips)
           JOIN trips ON pickup_month <= through_month"""),
    _CLUSTER_MEMBERS_CTE,
    """SELECT *, lag(centre) OVER (PARTITION BY cluster ORDER BY through_month) AS previous_centre
       FROM (SELECT g AS through_month, cluster, centre / 60 AS centre,
                    coalesce(sum(n), 0)::BIGINT AS trips
             FROM centres LEFT JOIN members USING (g, cluster) GROUP BY ALL)""",
)

CLUSTERED_TRIPS_EXPORT = query(
    TRIPS_CTE,
    labelled_trips_cte(),
    f"SELECT {CLEANED_COLUMNS_SQL}, cluster FROM labelled",
)

CLUSTER_TRIP_PROFILE = query(
    TRIPS_CTE,
    labelled_trips_cte(),
    """SELECT cluster, service, count(*) AS trips,
              avg(base_passenger_fare) FILTER (isfinite(base_passenger_fare)) AS mean_fare,
              avg(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS mean_minutes
       FROM labelled GROUP BY ALL""",
)

CLUSTER_CROSSINGS = query(
    TRIPS_CTE,
    labelled_trips_cte(),
    """SELECT l.cluster AS pickup_cluster, n.cluster AS dropoff_cluster, count(*) AS trips
       FROM labelled l JOIN nearest n ON m = dropoff_minute GROUP BY ALL""",
)
