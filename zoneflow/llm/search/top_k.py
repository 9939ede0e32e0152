"""Build a vector index as a table of M-tree entries and run top-k searches against it.

Vectors are hash-partitioned by id into shards of bounded size, each with its own tree. Queries are
partitioned into blocks the same way. Every block searches every shard, and results are merged per
query. Vectors are never broadcast or collected, and identical vectors do not cause skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from zoneflow.llm.arrays import list_array
from zoneflow.llm.search.mtree import MTreeEntries, MTreeSearch, bulk_load
from zoneflow.llm.workspace import Workspace
from zoneflow.operators.joins import Lookup

PAGE_ENTRIES = 128

# Target number of vector components per shard and per query block. This bounds task memory.
SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 22

# Blocks are large so each tree is shuffled fewer times. They are searched in batches of this size.
_QUERY_BATCH_SIZE = 2048

# Count each vector as at least this many components to account for per-row overhead.
_MIN_COMPONENTS = 64

_INDEX_SCHEMA = (
    "dimensions int, shard long, page long, child long, radius double, parent_distance double, "
    "vec_id long, vector array<long>"
)


def quantise(
    embeddings: DataFrame,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component quantised to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, or any component that is null, NaN, infinite or
    outside the 64-bit range after scaling.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    return (
        # Spark orders NaN above all numbers, and a null component makes the predicate null.
        embeddings.filter(forall(scaled, lambda x: F.abs(x) < 2.0**63))
        .select(
            col(id_column).cast("long").alias("vec_id"),
            transform(scaled, lambda x: floor(x)).alias("vector"),
        )
        .filter("vec_id IS NOT NULL")
    )


def build_index(
    vectors: DataFrame,
    page_entries: int = PAGE_ENTRIES,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Build one M-tree per shard and return the entries as a table that can be saved and reused.

    ``vectors`` has the schema returned by :func:`quantise`. Rows are deduplicated by id and
    dimensionality, keeping the lexicographically smallest vector.
    """
    if page_entries < 2:
        raise ValueError("a page needs room for two entries")

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        dimensions, shard_id = key
        tree = bulk_load(*_deduplicate_vectors(shard, dimensions.as_py()), page_entries)
        size = len(tree.page)
        vector_array = list_array(
            tree.vector.ravel(), np.full(size, dimensions.as_py())
        )
        key_cols = {
            "dimensions": pa.repeat(dimensions, size),
            "shard": pa.repeat(shard_id, size),
        }
        return pa.table(key_cols | tree._replace(vector=vector_array)._asdict())

    sharded_df, num_shards = _assign_partitions(vectors, "shard", shard_components)
    index_df = (
        sharded_df.repartition(_get_task_count(num_shards), "dimensions", "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build_tree, _INDEX_SCHEMA)
    )
    with Workspace(vectors.sparkSession, "vector-index") as workspace:
        return workspace.keep(index_df)


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the
    same schema as the indexed vectors and is deduplicated the same way. Candidates are all indexed
    vectors with the same dimensionality and a different id; if there are fewer than ``k``, all are
    returned. Ranks start at 1, and lower ids win ties. Scores are clipped to the 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tree(key: tuple, entries: pa.Table, block: pa.Table) -> pa.Table:
        dimensions, entries = key[0].as_py(), entries.sort_by("page")
        columns = (entries[name].to_numpy() for name in MTreeEntries._fields[:-1])
        tree = MTreeEntries(*columns, _to_matrix(entries, dimensions))
        ids, vectors = _deduplicate_vectors(block, dimensions)
        batches = np.array_split(np.arange(len(ids)), len(ids) // _QUERY_BATCH_SIZE + 1)
        results = (
            MTreeSearch(tree, ids[batch], vectors[batch], k).run() for batch in batches
        )
        return pa.table(
            [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
        )

    query_df, _ = _assign_partitions(queries, "block", block_components)
    blocks = Lookup.materialised(query_df.select("dimensions", "block").distinct())
    shards = Lookup.materialised(index.select("dimensions", "shard").distinct())
    keys = ["dimensions", "shard", "block"]
    num_tasks = _get_task_count(blocks.join(shards.table, ["dimensions"]).count())
    entry_groups = (
        blocks.join(index, ["dimensions"]).repartition(num_tasks, *keys).groupBy(*keys)
    )
    query_groups = (
        shards.join(query_df, ["dimensions"])
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        entry_groups.cogroup(query_groups)
        .applyInArrow(search_tree, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _assign_partitions(
    vectors: DataFrame, column: str, target_size: int
) -> tuple[DataFrame, int]:
    """Add ``dimensions`` and a hash partition id in ``column``; also return the partition count."""
    df = vectors.select("vec_id", "vector", F.size("vector").alias("dimensions"))
    row_size = greatest("dimensions", lit(_MIN_COMPONENTS))
    counts = Lookup.materialised(
        df.groupBy("dimensions").agg(ceil(F.sum(row_size) / target_size).alias("parts"))
    )
    partition_id = pmod(xxhash64("vec_id"), col("parts"))
    partitioned_df = (
        counts.join(df, ["dimensions"]).withColumn(column, partition_id).drop("parts")
    )
    return partitioned_df, counts.table.agg(F.sum("parts")).first()[0] or 0


def _get_task_count(num_groups: int) -> int:
    """Return a task count that stops Spark packing small but expensive groups into few tasks."""
    return max(1, min(2 * num_groups, 200_000))


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), dimensions)
    )


def _deduplicate_vectors(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table, dimensions)
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    sorted_rows = np.unique(np.column_stack([ids, vectors]), axis=0)
    ids, first_indices = np.unique(sorted_rows[:, 0], return_index=True)
    return ids, sorted_rows[first_indices, 1:]
