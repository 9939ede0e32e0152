"""Common table expressions (CTEs) in DuckDB SQL, shared by the ``*_sql`` modules.

They favour readability over performance and share no logic with the Spark code they validate.
"""


def query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def minute_of_week(timestamp: str) -> str:
    """Return a SQL expression for whole minutes since Monday 00:00."""
    return f"((isodow({timestamp}) - 1) * 1440 + hour({timestamp}) * 60 + minute({timestamp}))"


def hour_of_week(timestamp: str) -> str:
    """Return a SQL expression for fractional hours since Monday 00:00, at minute precision."""
    return f"((isodow({timestamp}) - 1) * 24 + hour({timestamp}) + minute({timestamp}) / 60)"


REQUIRED_COLUMNS_SQL = (
    "pulocationid, dolocationid, base_passenger_fare, pickup_datetime, dropoff_datetime"
)
CLEANED_COLUMNS_SQL = (
    f"{REQUIRED_COLUMNS_SQL}, pickup_hour_of_week, dropoff_hour_of_week"
)
IN_LEDGER = "file_path IN (SELECT file_path FROM processed_files)"

IS_COMPLETE = """(
    pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare)
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)"""

RAW_TRIPS_CTE = f"""
deliveries AS (
    SELECT 'fhvhv' AS service, file_path, {REQUIRED_COLUMNS_SQL} FROM fhvhv_trips
    UNION ALL
    SELECT 'yellow', file_path, pulocationid, dolocationid, fare_amount,
           tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
    UNION ALL
    SELECT 'green', file_path, pulocationid, dolocationid, fare_amount,
           lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips)"""

TRIPS_CTE = f"""{RAW_TRIPS_CTE},
trips AS (
    SELECT *,
           {hour_of_week("pickup_datetime")} AS pickup_hour_of_week,
           {hour_of_week("dropoff_datetime")} AS dropoff_hour_of_week,
           {minute_of_week("pickup_datetime")} AS pickup_minute,
           {minute_of_week("dropoff_datetime")} AS dropoff_minute,
           (isodow(pickup_datetime) - 1)::INT AS weekday,
           date_trunc('month', pickup_datetime)::DATE AS pickup_month
    FROM deliveries WHERE {IS_COMPLETE})"""


def lloyd_centroids_cte(points_sql: str) -> str:
    """Build CTEs that run Lloyd's algorithm to produce ``centres(g, cluster, centre)``.

    ``points_sql`` selects a group key and a minute of the week. Centroids are in minutes.
    """
    return f"""
demand AS MATERIALIZED (SELECT g, m, count(*) AS n FROM ({points_sql}) p(g, m) GROUP BY ALL),
lloyd(g, step, cluster, centre) AS (
    SELECT g, 0, i::INT, (720 + 1440 * i)::DOUBLE
    FROM (SELECT DISTINCT g FROM demand), range(7) r(i)
    UNION ALL
    SELECT g, step + 1, cluster, coalesce(mean, centre)
    FROM lloyd LEFT JOIN (
        SELECT g, cluster, sum(m * n) / sum(n) AS mean
        FROM (SELECT g, m, n, min((abs(m - centre), cluster))[2] AS cluster
              FROM demand JOIN lloyd USING (g) GROUP BY g, m, n)
        GROUP BY g, cluster) USING (g, cluster)
    WHERE step < 20),
centres AS MATERIALIZED (SELECT g, cluster, centre FROM lloyd WHERE step = 20)"""


def labelled_trips_cte(learn_from: str = "trips", apply_to: str = "trips") -> str:
    """Build CTEs that fit centroids on ``learn_from`` and label the trips in ``apply_to``.

    ``nearest`` maps each minute of the week to its nearest centroid, and ``labelled`` adds
    ``cluster`` and ``centre`` to each trip.
    """
    return f"""{lloyd_centroids_cte(f"SELECT 0, pickup_minute FROM {learn_from}")},
nearest AS MATERIALIZED (
    SELECT m, cluster, coalesce(centre, 720 + 1440 * cluster) AS minute_centre
    FROM range(10080) r(m),
         (SELECT i::INT AS cluster FROM range(7) r(i)) LEFT JOIN centres USING (cluster)
    QUALIFY row_number() OVER (PARTITION BY m ORDER BY abs(m - minute_centre), cluster) = 1),
labelled AS MATERIALIZED (
    SELECT t.*, cluster, minute_centre / 60 AS centre
    FROM {apply_to} t JOIN nearest ON m = pickup_minute),
spans AS (
    SELECT cluster, count(*) AS trips,
           min(pickup_hour_of_week) AS min_pickup_hour_of_week,
           max(pickup_hour_of_week) AS max_pickup_hour_of_week
    FROM labelled GROUP BY cluster)"""


def zone_graph_cte(
    graph_key: str, trips: str = "trips", name: str = "zone", last_zone: int = 263
) -> str:
    """Build the ``<name>_edges(g, src, dst, trips, fares)`` and ``<name>_ids(g, id)`` CTEs.

    ``graph_key`` is the SQL expression for the grouping column ``g``.
    """
    graph_keys_sql = (
        "SELECT 0 AS g" if graph_key == "0" else f"SELECT DISTINCT g FROM {name}_edges"
    )
    return f"""
{name}_edges AS MATERIALIZED (
    SELECT {graph_key} AS g, pulocationid AS src, dolocationid AS dst, count(*) AS trips,
           sum(IF(base_passenger_fare > 0 AND isfinite(base_passenger_fare),
                  base_passenger_fare, 0)) AS fares
    FROM {trips} GROUP BY ALL),
{name}_ids AS MATERIALIZED (
    SELECT g, id FROM ({graph_keys_sql}), range(1, {last_zone + 1}) r(id)
    UNION SELECT g, src FROM {name}_edges
    UNION SELECT g, dst FROM {name}_edges)"""


def power_iteration_cte(
    edges: str = "SELECT g, src, dst, 1 FROM zone_edges",
    vertices: str = "SELECT g, id, 1, 1, 1 FROM zone_ids",
    damping: str = "0.85",
    threshold: str = "size * 1e-6",
    name: str = "ranks",
    max_steps: int = 100,
) -> str:
    """Build CTEs that compute PageRank by power iteration.

    ``<name>(g, id, rank, step, ...)`` holds the final iteration and ``<name>_steps`` holds all
    iterations.

    ``edges`` selects graph key, source, target and weight. ``vertices`` selects graph key, ID and
    the unnormalised initial, teleport and dangling weights.
    """

    def normalise(weight: str) -> str:
        return (
            f"coalesce({weight} / nullif(sum({weight}) OVER w, 0), 1 / count(*) OVER w)"
        )

    return f"""
{name}_shares AS MATERIALIZED (
    SELECT g, src, dst, weight / sum(weight) OVER (PARTITION BY g, src) AS share
    FROM ({edges}) e(g, src, dst, weight) WHERE weight > 0),
{name}_nodes AS MATERIALIZED (
    SELECT g, id, ({damping})::DOUBLE AS damping, count(*) OVER w AS size,
           {normalise("s")} AS start, {normalise("t")} AS teleport, {normalise("d")} AS spread,
           NOT EXISTS (FROM {name}_shares e WHERE e.g = v.g AND e.src = v.id) AS dangling
    FROM ({vertices}) v(g, id, s, t, d) WINDOW w AS (PARTITION BY g)),
{name}_steps(g, id, rank, step, mass, change, converged) AS (
    SELECT g, id, start::DOUBLE, 0, 0::DOUBLE, 0::DOUBLE, false FROM {name}_nodes
    UNION ALL
    SELECT g, id, new_rank, step + 1, mass, sum(abs(new_rank - rank)) OVER w,
           sum(abs(new_rank - rank)) OVER w < {threshold}
    FROM (
        SELECT g, id, rank, step, size, mass,
               damping * inflow + mass * spread + (1 - damping) * teleport AS new_rank
        FROM (
            SELECT n.*, rank, step, coalesce(inflow, 0) AS inflow,
                   damping * sum(IF(dangling, rank, 0)) OVER (PARTITION BY g) AS mass
            FROM {name}_nodes n JOIN {name}_steps USING (g, id)
            LEFT JOIN (SELECT e.g, dst AS id, sum(rank * share) AS inflow
                       FROM {name}_steps x JOIN {name}_shares e ON e.g = x.g AND e.src = x.id
                       GROUP BY ALL) USING (g, id)
            WHERE NOT converged AND step < {max_steps}))
    WINDOW w AS (PARTITION BY g)),
{name} AS MATERIALIZED (FROM {name}_steps WHERE converged OR step = {max_steps})"""


TRIP_WEIGHTED_EDGES = "SELECT g, src, dst, trips FROM zone_edges"
