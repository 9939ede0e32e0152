"""DuckDB SQL equivalents of the queries in :mod:`zoneflow.plans.zone_ranks`."""

from zoneflow.plans.common_sql import (
    IN_LEDGER,
    TRIP_WEIGHTED_EDGES,
    TRIPS_CTE,
    power_iteration_cte,
    query,
    zone_graph_cte,
)
from zoneflow.plans.zone_graph_sql import VECTOR_ENTRIES_CTE

_WEEKDAY_GRAPH_CTES = (TRIPS_CTE, zone_graph_cte("weekday"))
WEEKDAY_RANKS_SELECT = "SELECT g AS weekday, id AS zone_id, rank FROM ranks"

ZONE_RANK_BY_WEEKDAY = query(
    *_WEEKDAY_GRAPH_CTES,
    power_iteration_cte(),
    "SELECT g AS weekday, id AS zone_id, rank, step AS iterations FROM ranks",
)

ZONE_RANK_FARE_WEIGHTED = query(
    *_WEEKDAY_GRAPH_CTES,
    power_iteration_cte("SELECT g, src, dst, fares FROM zone_edges"),
    WEEKDAY_RANKS_SELECT,
)

ZONE_RANK_UNDIRECTED = query(
    *_WEEKDAY_GRAPH_CTES,
    power_iteration_cte(
        "SELECT g, src, dst, 1 FROM zone_edges UNION SELECT g, dst, src, 1 FROM zone_edges"
    ),
    WEEKDAY_RANKS_SELECT,
)

ZONE_RANK_CONVERGENCE_TRACE = query(
    *_WEEKDAY_GRAPH_CTES,
    power_iteration_cte(),
    """SELECT DISTINCT g AS weekday, step AS iteration, change AS l1_change,
              mass AS dangling_mass, converged
       FROM ranks_steps WHERE step > 0""",
)

ZONE_RANK_DAMPING_SWEEP = query(
    TRIPS_CTE,
    zone_graph_cte("0"),
    "dampings(p) AS (VALUES (50), (70), (85), (95), (99))",
    power_iteration_cte(
        "SELECT p, src, dst, 1 FROM zone_edges, dampings",
        "SELECT p, id, 1, 1, 1 FROM zone_ids, dampings",
        damping="g / 100",
    ),
    """SELECT g AS damping_percent, id AS zone_id, IF(converged, rank, NULL) AS rank,
              step AS iterations, converged
       FROM ranks""",
)

ZONE_RANK_BY_HOUR = query(
    TRIPS_CTE,
    zone_graph_cte("(pickup_minute // 60)::INT"),
    power_iteration_cte(TRIP_WEIGHTED_EDGES),
    "SELECT g AS week_hour, id AS zone_id, rank FROM ranks",
)

ZONE_RANK_MONTHLY_TREND = query(
    TRIPS_CTE,
    zone_graph_cte("{'service': service, 'month': pickup_month}"),
    power_iteration_cte(TRIP_WEIGHTED_EDGES),
    "monthly AS (SELECT g.service, g.month AS pickup_month, id AS zone_id, rank FROM ranks)",
    """SELECT m.*, p.rank AS previous_rank
       FROM monthly m LEFT JOIN monthly p
       ON p.service = m.service AND p.zone_id = m.zone_id
          AND p.pickup_month + INTERVAL 1 MONTH = m.pickup_month""",
)

ZONE_RANK_WEIGHTING_SHIFT = query(
    *_WEEKDAY_GRAPH_CTES,
    power_iteration_cte(name="u"),
    power_iteration_cte(TRIP_WEIGHTED_EDGES, name="w"),
    """SELECT g AS weekday, id AS zone_id, u.rank AS uniform_rank, w.rank AS weighted_rank,
              (row_number() OVER (PARTITION BY g ORDER BY round(u.rank, 9) DESC, id))::INT
                  AS uniform_place,
              (row_number() OVER (PARTITION BY g ORDER BY round(w.rank, 9) DESC, id))::INT
                  AS weighted_place
       FROM u JOIN w USING (g, id)""",
)

ZONE_RANK_WARM_START = query(
    *_WEEKDAY_GRAPH_CTES,
    zone_graph_cte("weekday", f"trips WHERE {IN_LEDGER}", name="loaded"),
    power_iteration_cte(
        "SELECT g, src, dst, 1 FROM loaded_edges",
        "SELECT *, 1, 1, 1 FROM (FROM loaded_ids UNION FROM zone_ids WHERE id BETWEEN 1 AND 263)",
        name="earlier",
    ),
    power_iteration_cte(vertices="""SELECT g, id, coalesce(rank, 0), 1, 1
                    FROM zone_ids LEFT JOIN earlier USING (g, id)"""),
    """SELECT g AS weekday, id AS zone_id, e.rank AS old_rank, r.rank, r.step AS iterations
       FROM ranks r LEFT JOIN earlier e USING (g, id)""",
)


def _build_profile_rank_query(
    kind: str, start_teleport_dangling_sql: str, extra_columns: str = ""
) -> str:
    return query(
        TRIPS_CTE,
        zone_graph_cte("0"),
        VECTOR_ENTRIES_CTE,
        f"""accepted AS (
            SELECT profile_id, kind FROM entries WHERE kind = '{kind}'
            GROUP BY ALL HAVING count(weight) = count(*) AND sum(weight) > 0)""",
        power_iteration_cte(
            "SELECT profile_id, src, dst, 1 FROM zone_edges, accepted",
            f"""SELECT profile_id, id, {start_teleport_dangling_sql}
                FROM entries JOIN accepted USING (profile_id, kind)""",
        ),
        f"SELECT g AS profile_id, id AS zone_id, rank{extra_columns} FROM ranks",
    )


ZONE_RANK_PERSONALIZED = _build_profile_rank_query(
    "personalization", "1, weight, weight"
)

ZONE_RANK_START_VECTOR = _build_profile_rank_query(
    "nstart", "weight, 1, 1", ", step AS iterations"
)

ZONE_RANK_DANGLING_VECTOR = _build_profile_rank_query("dangling", "1, 1, weight")
