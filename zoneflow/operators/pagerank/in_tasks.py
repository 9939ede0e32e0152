"""Task-local PageRank for many small graphs, with one shuffle regardless of the iteration count.

A zone graph stays small as trip volume grows, since trips are already aggregated into routes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from zoneflow.functions.numbers import safe_scale
from zoneflow.operators.graphs import Graphs
from zoneflow.operators.pagerank.settings import Stop


class _PageRankResult(NamedTuple):
    ids: np.ndarray
    rank: np.ndarray
    l1_changes: list[float]
    dangling_masses: list[float]
    converged: bool


@dataclass(frozen=True)
class TaskLocalRanker:
    """Ranks graphs that are each known to fit in a single task.

    A graph's variants are hash-partitioned across ``lanes`` tasks, with the edges replicated to
    each.
    """

    graphs: Graphs
    damping: float | str
    stop: Stop
    lanes: int = 1

    def ranks(self) -> DataFrame:
        return self._run(
            _rank_columns, "id bigint, rank double, iterations int, converged boolean"
        )

    def trace(self) -> DataFrame:
        result_ddl = (
            "iteration int, l1_change double, dangling_mass double, converged boolean"
        )
        return self._run(_trace_columns, result_ddl)

    def _run(
        self, to_columns: Callable[[_PageRankResult], list[np.ndarray]], result_ddl: str
    ) -> DataFrame:
        graphs, stop = self.graphs, self.stop
        keys = list(graphs.keys)
        variants = list(graphs.variants)
        key_fields = [
            StructField(key, graphs.listed.schema[key].dataType)
            for key in keys + variants
        ]
        schema = StructType([*key_fields, *StructType.fromDDL(result_ddl)])
        arrow_schema = to_arrow_schema(schema)

        def rank_graph(group: pa.Table) -> pa.Table:
            edges = group.filter(group["id"].is_null()).sort_by(
                [("src", "ascending"), ("dst", "ascending")]
            )
            tables = [arrow_schema.empty_table()]
            for listed in _split_by_variant(
                group.filter(group["id"].is_valid()), variants
            ):
                ranking_rows = listed if variants else group
                values = to_columns(
                    _run_power_iteration(
                        edges, listed, ranking_rows["_damping"][0].as_py(), stop
                    )
                )
                key_arrays = [
                    pa.repeat(ranking_rows[name][0], len(values[0]))
                    for name in keys + variants
                ]
                tables.append(pa.table([*key_arrays, *values], schema=arrow_schema))
            return pa.concat_tables(tables)

        return (
            self._task_rows().groupBy(*keys, "_lane").applyInArrow(rank_graph, schema)
        )

    def _task_rows(self) -> DataFrame:
        """Union the listed vertices and the edges. Only vertex rows have a non-null ``id``."""
        graphs = self.graphs
        keys = self.graphs.keys
        variants = self.graphs.variants
        bucket_sql = (
            f"pmod(hash({', '.join(variants)}), {self.lanes})" if variants else "0"
        )
        all_buckets_sql = f"explode(sequence(0, {self.lanes - 1}))" if variants else "0"
        listed = graphs.listed.selectExpr(
            *keys, *variants, "id", *graphs.vectors, f"{bucket_sql} AS _lane"
        )
        edges = graphs.edges.selectExpr(
            *keys, "src", "dst", "weight", f"{all_buckets_sql} AS _lane"
        )
        combined = listed.unionByName(edges, allowMissingColumns=True)
        return combined.selectExpr("*", f"DOUBLE({self.damping}) AS _damping")


def _split_by_variant(listed: pa.Table, variants: Sequence[str]) -> Iterator[pa.Table]:
    if not variants:
        yield listed
        return
    indexed = listed.select(variants).append_column(
        "_row", pa.array(np.arange(len(listed)))
    )
    for row_indices in indexed.group_by(variants).aggregate([("_row", "list")])[
        "_row_list"
    ]:
        yield listed.take(row_indices.values)


def _rescale_weights(column: pa.ChunkedArray) -> np.ndarray:
    weights = column.to_numpy()
    return weights * safe_scale(weights.max(initial=0))


def _run_power_iteration(
    edges: pa.Table, listed: pa.Table, damping: float, stop: Stop
) -> _PageRankResult:
    id_arrays = [
        listed["id"].to_numpy(),
        edges["src"].to_numpy(),
        edges["dst"].to_numpy(),
    ]
    ids = np.unique(np.concatenate(id_arrays))
    listed_indices, src, dst = (
        np.searchsorted(ids, id_array) for id_array in id_arrays
    )
    vertex_count = len(ids)

    def build_distribution(name: str) -> np.ndarray:
        if name in listed.column_names:
            weights = np.bincount(
                listed_indices, _rescale_weights(listed[name]), vertex_count
            )
            if weights.sum() > 0:
                return weights / weights.sum()
        return np.full(vertex_count, 1 / vertex_count)

    rank = build_distribution("start")
    teleport = build_distribution("teleport")
    dangling = (
        build_distribution("dangling")
        if "dangling" in listed.column_names
        else teleport
    )
    weight = _rescale_weights(edges["weight"])
    out_weight = np.bincount(src, weight, vertex_count)
    is_dangling = out_weight == 0
    transition_prob = weight / np.where(is_dangling, 1, out_weight)[src]

    l1_changes = []
    dangling_masses = []
    converged = False
    while not converged and len(l1_changes) < stop.max_steps:
        dangling_masses.append(damping * rank[is_dangling].sum())
        inflow = np.bincount(dst, rank[src] * transition_prob, vertex_count)
        rank, previous = (
            damping * inflow
            + dangling_masses[-1] * dangling
            + (1 - damping) * teleport,
            rank,
        )
        l1_changes.append(np.abs(rank - previous).sum())
        converged = bool(l1_changes[-1] < stop.threshold(vertex_count))
    return _PageRankResult(ids, rank, l1_changes, dangling_masses, converged)


def _rank_columns(result: _PageRankResult) -> list[np.ndarray]:
    size = len(result.ids)
    iterations = len(result.l1_changes)
    return [
        result.ids,
        result.rank,
        np.full(size, iterations),
        np.full(size, result.converged),
    ]


def _trace_columns(result: _PageRankResult) -> list[np.ndarray]:
    iterations = np.arange(1, len(result.l1_changes) + 1)
    converged = (iterations == iterations[-1]) & result.converged
    return [
        iterations,
        np.array(result.l1_changes),
        np.array(result.dangling_masses),
        converged,
    ]
