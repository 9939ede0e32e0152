"""Candidate pair generation using the group join of Bouros, Ge and Mamoulis (2012).

A *node* is a distinct set, and a *group* is all nodes with the same size and prefix. The prefix,
length and positional filters depend only on size and prefix, so they are applied to groups, and the
remaining group pairs are then expanded to their members.

Candidates are paired within *posting lists*, which hold either the groups that have a given token
in their prefix or the members of one group. A group is identified by its smallest node id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from zoneflow.llm.jaccard.shingles import HASH_BITS
from zoneflow.llm.workspace import Workspace

# Long posting lists are salted into buckets of about this many items, paired in separate tasks.
_LANE_ITEMS = 128

_POSTING_LIST_KEYS = ["of_groups", "list"]
_ITEM_STRUCT_SQL = (
    "struct(reach / size AS promise, item, item AS component, size, reach, early, last)"
)

# Prefix positions where the positional filter is also applied, as a percentage of prefix length.
_MARKS = {"early": 75, "last": 100}

# Tokens sort as unsigned integers. Flipping this bit preserves that order in signed comparisons.
_SIGN_BIT = -(1 << 63)


def build_shared_postings(
    signatures_df: DataFrame, percent: int, hot_threshold: int
) -> DataFrame:
    """Return ``list``, ``item``, ``size`` and ``reach`` for groups that may share a prefix token.

    ``reach`` is the maximum size of a similar set, assuming this is the first shared token.
    Near-duplicates share many tokens, so tokens that occur in exactly the same groups are merged
    into one posting list. Tokens with a frequency level of at least ``hot_threshold`` are kept
    without inspecting their groups, which avoids skewed tasks.

    A token that is in no other prefix is absent from every set whose prefix extends at least as far
    in the token order. The ``early`` and ``last`` marks therefore each hold a prefix ``token`` and
    the remaining ``reach`` for sets whose prefix extends that far. This prunes most pairs that only
    share a passage.
    """

    def max_match_size_sql(missing_sql: str) -> str:
        return f"(CAST(size - ({missing_sql}) AS long) * {100 + percent}) DIV {percent} - size"

    def build_mark(position_sql: str) -> Column:
        token_sql = f"max(IF(position = {position_sql}, token ^ {_SIGN_BIT}L, NULL)) OVER (PARTITION BY item)"
        shared_sql = f"count(IF(position <= {position_sql}, list, NULL)) OVER (PARTITION BY item)"
        return expr(
            f"struct({token_sql} AS token, {max_match_size_sql(f'{position_sql} + 1 - {shared_sql}')} AS reach)"
        )

    mark_positions = {
        name: f"(CAST(size AS long) * {(100 - percent) * prefix_percent}) DIV 10000"
        for name, prefix_percent in _MARKS.items()
    }
    is_hot = shiftrightunsigned("token", HASH_BITS) >= hot_threshold
    token_window = Window.partitionBy("token", when(is_hot, col("item")))
    membership_hash = when(
        count("*").over(token_window) > 1, bit_xor(xxhash64("item")).over(token_window)
    )
    return (
        signatures_df.groupBy("size", "prefix")
        .agg(F.min("row").alias("item"))
        .select("item", "size", posexplode("prefix").alias("position", "token"))
        .withColumn("list", when(is_hot, col("token")).otherwise(membership_hash))
        .filter(
            f"list IS NOT NULL OR position IN ({', '.join(mark_positions.values())})"
        )
        .withColumns(
            {
                name: build_mark(position_sql)
                for name, position_sql in mark_positions.items()
            }
        )
        .filter("list IS NOT NULL")
        .groupBy("list", "item", "size", *_MARKS)
        .agg(expr(f"max({max_match_size_sql('position')}) AS reach"))
    )


class Candidates:
    """Node pairs that pass the filters and are not yet known to be in the same component.

    ``members_df`` holds each ``node`` with its ``group``, ``size`` and current ``component``.
    Within a posting list, every candidate pair has at least one item outside the largest component,
    so only those items (``outsiders``) probe for matches. ``effort`` is the number of comparisons
    they would make, and ``scatter`` sums, over all items, the component count of the item's list.
    """

    def __init__(
        self, items_df: DataFrame, members_df: DataFrame, workspace: Workspace
    ):
        self._members, self._work = members_df, workspace
        unresolved_df, (self.items, self.effort, self.scatter) = (
            workspace.store_and_measure(
                _get_unresolved_lists(items_df),
                "nvl(sum(items), 0)",
                "nvl(sum(double(items) * outsiders), 0)",
                "nvl(sum(double(items) * components), 0)",
            )
        )
        self._open = items_df.join(unresolved_df, _POSTING_LIST_KEYS)

    @classmethod
    def initial(
        cls, postings_df: DataFrame, nodes_df: DataFrame, workspace: Workspace
    ) -> "Candidates":
        """Build the initial candidates, with every node in its own component."""
        node_items_df = nodes_df.selectExpr(
            "*", "node AS item", "bigint(size) AS reach"
        ).withColumns(dict.fromkeys(_MARKS, expr("struct(0L AS token, reach)")))
        items_df = postings_df.selectExpr(
            "true AS of_groups", "list", f"{_ITEM_STRUCT_SQL} AS other"
        ).union(node_items_df.selectExpr("false", "xxhash64(group)", _ITEM_STRUCT_SQL))
        return cls(items_df, nodes_df, workspace)

    def remaining(self, members_df: DataFrame) -> "Candidates":
        """Return the candidates left after merging components. Resolved lists are never reread."""
        # A group that spans several components gets its own negative component id.
        component_sql = "IF(min(component) = max(component), min(component), ~min(node)) AS component"
        groups_df = members_df.groupBy("group").agg(
            F.min("node").alias("item"), expr(component_sql)
        )
        labels_df = groups_df.selectExpr(
            "true AS of_groups", "item", "component"
        ).union(members_df.selectExpr("false", "node", "component"))
        items_df = (
            self._open.select(*_POSTING_LIST_KEYS, "other", "other.item")
            .join(labels_df, ["of_groups", "item"])
            .withColumn("other", col("other").withField("component", col("component")))
            .select(*_POSTING_LIST_KEYS, "other")
        )
        return Candidates(self._work.store(items_df), members_df, self._work)

    def around_pivots(self) -> DataFrame:
        """Pair each list's pivot with its other items, representing groups by their first node."""
        pairs_df = _filter_candidate_pairs(self._open.withColumnRenamed("pivot", "one"))
        return pairs_df.select("one", "other").distinct()

    def all_pairs(self) -> DataFrame:
        """Return every candidate pair exactly once."""
        num_buckets = expr(f"items DIV {_LANE_ITEMS} + 1")
        items_df = self._work.store(self._open.drop("pivot"))
        probes_df = items_df.filter("other.component != largest").select(
            *_POSTING_LIST_KEYS,
            explode(sequence(lit(0), num_buckets - 1)).alias("lane"),
            expr("other AS one"),
        )
        salted_df = items_df.withColumn(
            "lane", pmod(xxhash64("other.item"), num_buckets)
        )
        pairs_df = self._work.store(
            _filter_candidate_pairs(
                probes_df.join(salted_df, [*_POSTING_LIST_KEYS, "lane"])
            ).distinct()
        )
        node_pairs_df = pairs_df.filter("NOT of_groups").select("one", "other")
        return node_pairs_df.union(self._expand(pairs_df.filter("of_groups")))

    def _expand(self, group_pairs_df: DataFrame) -> DataFrame:
        """Expand group pairs to node pairs, splitting by component to skip connected nodes."""
        paired_items_df = group_pairs_df.select(
            explode(array("one", "other")).alias("item")
        ).distinct()
        groups_df = self._members.selectExpr("node AS item", "group").join(
            paired_items_df, "item", "left_semi"
        )
        subgroup = struct("item", "component").alias("part")
        members_df = self._work.store(
            self._members.join(groups_df, "group").select(subgroup, "node")
        )
        subgroups_df = self._work.store(
            members_df.select("part.item", "part").distinct()
        )
        cross_component_df = _remap_pairs(group_pairs_df, subgroups_df).filter(
            "one.component != other.component"
        )
        return _remap_pairs(cross_component_df, members_df)


def _get_unresolved_lists(items_df: DataFrame) -> DataFrame:
    """Return ``items``, ``outsiders``, ``largest`` and ``pivot`` for multi-component lists.

    The pivot is the item with the highest reach-to-size ratio among the smallest components.
    """
    sort_key = struct("items", -col("best.promise"), "best")
    return (
        items_df.groupBy(*_POSTING_LIST_KEYS, "other.component")
        .agg(count("*").alias("items"), F.max("other").alias("best"))
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(
            count("*").alias("components"),
            F.sum("items").alias("items"),
            (F.sum("items") - F.max("items")).alias("outsiders"),
            F.max(sort_key)["best"]["component"].alias("largest"),
            F.min(sort_key)["best"].alias("pivot"),
            F.max("best.promise").alias("promise"),
        )
        # In any candidate pair, the smaller set has reach >= size.
        .filter("outsiders > 0 AND promise >= 1")
        .drop("promise")
    )


def _filter_candidate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return the item ids of cross-component pairs that pass the length and positional filters."""
    mark_conditions = (
        f"({side}.{mark}.token > {opposite}.last.token OR {opposite}.size <= {side}.{mark}.reach)"
        for side, opposite in (("one", "other"), ("other", "one"))
        for mark in _MARKS
    )
    return (
        pairs_df.filter("one.component != other.component")
        .filter("one.size <= other.reach AND other.size <= one.reach")
        .filter(" AND ".join(mark_conditions))
        .selectExpr(
            "of_groups",
            "least(one.item, other.item) AS one",
            "greatest(one.item, other.item) AS other",
        )
    )


def _remap_pairs(pairs_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace ``one`` and ``other`` with every matching value from a key-value mapping table."""
    for side in ("one", "other"):
        mapped_df = pairs_df.join(mapping_df.toDF(side, "value"), side)
        pairs_df = mapped_df.drop(side).withColumnRenamed("value", side)
    return pairs_df.select("one", "other")
