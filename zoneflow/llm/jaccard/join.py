"""Similarity self-join with grouped prefix filtering, and near-duplicate removal built on it.

Every row is treated as a document, regardless of its id. Rows with identical shingle sets,
including duplicate rows, are collapsed into one node before pairing. A null, empty or blank text
has an empty set and matches nothing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from zoneflow.llm.jaccard.candidates import Candidates, build_shared_postings
from zoneflow.llm.jaccard.components import connected_components
from zoneflow.llm.jaccard.shingles import ShingleOrder, Similarity
from zoneflow.llm.kernels import (
    ROW_KEY,
    select_keyed_texts,
    row_key,
    with_struct_fields,
)
from zoneflow.llm.workspace import Workspace
from zoneflow.operators.joins import unique_column_name

# Verify all remaining pairs directly when that takes at most this many comparisons per posting.
_CHEAP_EFFORT = 16

# Otherwise, repeat pivot passes while each reduces ``scatter`` by at least this fraction.
_LEAST_PROGRESS = 0.1

# Maximum number of 64-bit words in the key bitmap, so it can always be broadcast.
_BITMAP_WORDS = 1 << 20

# Sort key that orders rows by id, nulls last.
_ROW_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


class SimilarityJoinResult(NamedTuple):
    """The full join result, without expanding identical sets into pairs.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``representative_id`` (the
    smallest id with the same set) and ``n_links``, the number of other documents it matches.
    ``pairs`` has each matching pair of representatives: ``left_id``, ``right_id`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def duplicate_classes(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    ``is_first`` flags the document with that id, and ``doc_id`` and ``text_hash`` identify the row.

    Clusters are exact, but pairs that are already transitively connected are not compared. A large
    cluster of near-duplicates is merged through a few pivots, so its cost is roughly linear in its
    size rather than quadratic.
    """
    with Workspace(docs_df.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin(
            select_keyed_texts(docs_df, id_column, text_column), similarity, workspace
        )
        members_df = join.classes()
        representatives_df = workspace.store(
            members_df.groupBy("component").agg(F.min("first").alias("class_first"))
        )
        clusters_df = members_df.join(representatives_df, "component").select(
            "digest", "class_first"
        )
        representative_sql = f"coalesce(class_first, {_ROW_ORDER})"
        return workspace.keep(
            join.signatures.join(clusters_df, "digest", "left").selectExpr(
                *ROW_KEY,
                "CAST(size AS long) AS n_shingles",
                f"{representative_sql}.doc_id AS component_id",
                f"{representative_sql} = {_ROW_ORDER} AS is_first",
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, deduplicating it if it is repeated."""
    clusters_df = duplicate_classes(docs_df, similarity, id_column, text_column)
    key_column = unique_column_name("_key", docs_df)
    rank_column = unique_column_name("_copy", docs_df)
    representatives_df = clusters_df.filter("is_first").select(
        struct(*ROW_KEY).alias(key_column)
    )
    return (
        docs_df.withColumn(key_column, row_key(id_column, text_column))
        .join(representatives_df, key_column, "left_semi")
        .withColumn(
            rank_column,
            row_number().over(Window.partitionBy(key_column).orderBy(lit(0))),
        )
        .filter(col(rank_column) == 1)
        .drop(key_column, rank_column)
    )


def similarity_links(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoinResult:
    """Return all matching pairs. A cluster of n distinct near-duplicates has up to n^2 / 2 of them.

    Use :func:`duplicate_classes` to avoid that cost if only the clusters are needed.
    """
    with Workspace(docs_df.sparkSession, "jaccard") as workspace:
        join = _SimilarityJoin(
            select_keyed_texts(docs_df, id_column, text_column), similarity, workspace
        )
        matches_df, _ = join.verify(join.candidates().all_pairs())
        for side in ("one", "other"):
            node_docs_df = join.nodes.selectExpr("node", "first.doc_id", "copies")
            matches_df = matches_df.join(
                node_docs_df.toDF(side, f"{side}_id", f"{side}_copies"), side
            )
        matches_df = workspace.keep(matches_df)
        match_counts_df = (
            matches_df.selectExpr(
                "stack(2, one, other_copies, other, one_copies) AS (node, linked)"
            )
            .groupBy("node")
            .agg(F.sum("linked").alias("linked"))
        )
        node_stats_df = join.nodes.join(match_counts_df, "node", "left").select(
            "digest", "first", expr("nvl(linked, 0) + copies - 1 AS n_links")
        )
        members_df = join.signatures.join(node_stats_df, "digest", "left").selectExpr(
            "doc_id",
            "CAST(size AS long) AS n_shingles",
            "nvl(first.doc_id, doc_id) AS representative_id",
            "nvl(n_links, 0) AS n_links",
        )
        pairs_df = matches_df.selectExpr(
            "least(one_id, other_id) AS left_id",
            "greatest(one_id, other_id) AS right_id",
            "jaccard",
        )
        return SimilarityJoinResult(workspace.keep(members_df), pairs_df)


class _SimilarityJoin:
    """Intermediate join tables: ``signatures`` per row, ``nodes`` per distinct set and postings."""

    def __init__(
        self, texts_df: DataFrame, similarity: Similarity, workspace: Workspace
    ):
        self._texts = texts_df
        self._similarity = similarity
        self._work = workspace
        shingle_order = ShingleOrder(texts_df, similarity)
        signatures_df = with_struct_fields(
            texts_df, shingle_order.signature("text")
        ).drop("text")
        self.signatures = workspace.store(
            signatures_df.withColumn("row", monotonically_increasing_id())
        )
        non_empty_df = self.signatures.filter("size > 0")
        self.nodes = workspace.store(
            non_empty_df.groupBy("digest", "group", "size").agg(
                F.min("row").alias("node"),
                expr(f"min({_ROW_ORDER}) AS first"),
                F.count("*").alias("copies"),
            )
        ).withColumn("component", col("node"))
        self._postings = workspace.store(
            build_shared_postings(non_empty_df, similarity.percent, shingle_order.hot)
        )
        self._compared: DataFrame | None = None

    def candidates(self) -> Candidates:
        return Candidates.initial(self._postings, self.nodes, self._work)

    def classes(self) -> DataFrame:
        """Return the nodes with their final ``component``."""
        members_df = self.nodes
        target_scatter = float("inf")
        candidates = self.candidates()
        while (
            candidates.effort > _CHEAP_EFFORT * candidates.items
            and candidates.scatter <= target_scatter
        ):
            target_scatter = (1 - _LEAST_PROGRESS) * candidates.scatter
            merged_df = self._unite(members_df, candidates.around_pivots())
            if merged_df is not members_df:
                members_df = merged_df
                candidates = candidates.remaining(merged_df)
        return (
            self._unite(members_df, candidates.all_pairs())
            if candidates.effort
            else members_df
        )

    def verify(self, pairs_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the node pairs that meet the threshold, with their ``jaccard``, and their count.

        Pairs compared in an earlier call are skipped.
        """
        if self._compared is not None:
            pairs_df = pairs_df.join(self._compared, ["one", "other"], "left_anti")
        pairs_df, (count,) = self._work.store_and_measure(pairs_df, "count(*)")
        if not count:
            return pairs_df.withColumn("jaccard", lit(None).cast("double")), 0
        self._compared = (
            pairs_df if self._compared is None else self._compared.union(pairs_df)
        )
        with self._work.stored_briefly(self._sets_of(pairs_df)) as sets_df:
            for side in ("other", "one"):
                pairs_df = pairs_df.join(sets_df.toDF(side, f"{side}_set"), side)
            # explode() blocks predicate pushdown, which would recompute the intersection.
            overlap_sql = "explode(array(bigint(size(array_intersect(one_set, other_set))))) AS shared"
            matches_df = (
                pairs_df.selectExpr(
                    "one",
                    "other",
                    "size(one_set) + size(other_set) AS sizes",
                    overlap_sql,
                )
                .filter(
                    f"100 * shared >= {self._similarity.percent} * (sizes - shared)"
                )
                .selectExpr("one", "other", "shared / (sizes - shared) AS jaccard")
            )
            matches_df, (count,) = self._work.store_and_measure(matches_df, "count(*)")
        return matches_df, count

    def _sets_of(self, pairs_df: DataFrame) -> DataFrame:
        """Return each ``node`` in the given pairs with its ``shingles``.

        Sets are several times larger than prefixes, so they are recomputed for these nodes only.
        """
        paired_nodes_df = pairs_df.select(
            explode(array("one", "other")).alias("node")
        ).distinct()
        keys_df = self._work.store(
            self.nodes.join(paired_nodes_df, "node", "left_semi").select(
                struct("first.doc_id", "first.text_hash").alias("key"), "node"
            )
        )
        return (
            _prefilter_by_bitmap(
                self._texts.select(struct(*ROW_KEY).alias("key"), "text"), keys_df
            )
            .join(keys_df, "key")
            .dropDuplicates(["key"])
            .select("node", self._similarity.shingles("text").alias("shingles"))
        )

    def _unite(self, members_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
        """Verify candidate pairs and merge the components connected by the matches."""
        matches_df, count = self.verify(pairs_df)
        if not count:
            return members_df
        edges_df = matches_df.select("one", "other").union(
            members_df.select("node", "component")
        )
        labels_df = connected_components(edges_df, self._work)
        labelled_df = self.nodes.drop("component").join(labels_df, "node", "left")
        return self._work.store(
            labelled_df.withColumn("component", coalesce("component", "node"))
        )


def _prefilter_by_bitmap(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling them.

    Each key sets one bit in a bitmap. With a million keys, the false positive rate is 1.5%.
    """
    word_index = expr(f"pmod(shiftright(xxhash64(key), 6), {_BITMAP_WORDS})")
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_set, "left_semi")
