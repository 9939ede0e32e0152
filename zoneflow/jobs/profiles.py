"""Personalised PageRank on zone graphs, using a separate set of vectors per user profile."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    every,
    expr,
    isnotnull,
    lit,
    when,
)

from zoneflow.functions.numbers import weight_or_null
from zoneflow.operators.graphs import Graphs
from zoneflow.operators.joins import cross_join_values
from zoneflow.operators.pagerank import pagerank
from zoneflow.operators.vectors import vector_status
from zoneflow.scratch import materialise_with_metrics

# Maps each user-supplied vector kind to its role in PageRank.
VECTOR_ROLE_BY_KIND = {
    "nstart": "start",
    "personalization": "teleport",
    "dangling": "dangling",
}

log = logging.getLogger(__name__)


class ValidatedProfiles(NamedTuple):
    """Validation result: graphs with one variant per accepted profile, and the rejected vectors.

    ``refusals`` contains ``profile_id``, the graph keys, ``kind``, ``status`` and all
    ``missing_zones``. ``refused_count`` is the number of rejected (profile, graph) pairs.
    """

    graphs: Graphs
    refusals: DataFrame
    refused_count: int

    def warn(self, report_path: str) -> None:
        """Log the rejection count and the report path if any profile was rejected."""
        if self.refused_count:
            log.warning(
                "%d rankings lack usable vectors; see %s",
                self.refused_count,
                report_path,
            )


def validate_profiles(graphs: Graphs, weights_df: DataFrame) -> ValidatedProfiles:
    """Validate each profile's vectors against the zone graphs.

    ``weights_df`` has the columns ``profile_id``, ``kind``, ``zone_id`` and ``weight``.

    A profile is accepted for a graph if each of its vectors assigns a finite, non-negative weight
    to every vertex and is not all zeros. A missing start or teleport vector defaults to uniform,
    and a missing dangling vector defaults to the teleport vector. An invalid profile does not
    block the others.
    """
    weights_df = weights_df.filter(col("kind").isin(*VECTOR_ROLE_BY_KIND))
    zone_weights_df = weights_df.groupBy("profile_id", col("zone_id").alias("id")).agg(
        *(
            F.max(when(col("kind") == kind, weight_or_null("weight"))).alias(role)
            for kind, role in VECTOR_ROLE_BY_KIND.items()
        )
    )
    kinds_df = weights_df.groupBy("profile_id").agg(collect_set("kind").alias("kinds"))
    key_columns = ["profile_id", *graphs.keys]
    # Each window partition holds the zones of a single graph.
    window = Window.partitionBy(*key_columns)
    is_accepted = lit(True)
    for kind, role in VECTOR_ROLE_BY_KIND.items():
        is_valid = every(isnotnull(role)).over(window) & (F.max(role).over(window) > 0)
        is_accepted &= ~array_contains("kinds", kind) | is_valid
    entries_df, (accepted_count, rejected_count) = materialise_with_metrics(
        cross_join_values(graphs.vertices(), weights_df.select("profile_id").distinct())
        .join(kinds_df, "profile_id")
        .join(zone_weights_df, ["profile_id", "id"], "left")
        .withColumns(
            {"accepted": is_accepted, "is_first": col("id") == F.min("id").over(window)}
        ),
        "count_if(is_first AND accepted)",
        "count_if(is_first AND NOT accepted)",
    )
    accepted_df = entries_df.filter("accepted").selectExpr(
        *key_columns,
        "id",
        "nvl(start, 1D) AS start",
        "nvl(teleport, 1D) AS teleport",
        "coalesce(dangling, teleport, 1D) AS dangling",
    )
    stack_args = ", ".join(
        f"'{kind}', {role}" for kind, role in VECTOR_ROLE_BY_KIND.items()
    )
    rejected_df = (
        entries_df.filter("NOT accepted")
        .selectExpr(
            *key_columns,
            "id",
            "kinds",
            f"stack({len(VECTOR_ROLE_BY_KIND)}, {stack_args}) AS (kind, weight)",
        )
        .filter("array_contains(kinds, kind)")
        .groupBy(*key_columns, "kind")
        .agg(
            expr(
                "sort_array(collect_list(IF(weight IS NULL, id, NULL))) AS missing_zones"
            ),
            expr("sum(weight) AS weight_sum"),
        )
        .withColumn("status", vector_status("missing_zones", "weight_sum"))
        .filter("status != 'ok'")
        .select(*key_columns, "kind", "status", "missing_zones")
    )
    profile_graphs = replace(
        graphs,
        listed=accepted_df,
        variants=("profile_id",),
        variant_count=accepted_count,
    )
    return ValidatedProfiles(profile_graphs, rejected_df, rejected_count)


def rank_for_profiles(
    graphs: Graphs, weights_df: DataFrame, report_path: str
) -> DataFrame:
    """Run PageRank per accepted profile and write rejections to a new folder, ``report_path``."""
    profiles = validate_profiles(graphs, weights_df)
    profiles.refusals.write.parquet(report_path)
    profiles.warn(report_path)
    return pagerank(profiles.graphs)
