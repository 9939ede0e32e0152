"""Traverse a chain of forward links in parallel, so no single task processes the whole table.

Positions are split into fixed-size blocks, each stored as an array. For every position, the point
where its chain exits the block is computed locally. Joins then use pointer jumping to find where
the chain from position 0 enters each block, and each block is traversed independently from there.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from zoneflow.scratch import create_local_dataframe, materialise

BLOCK_POSITIONS = 256


def follow_chain(
    links: DataFrame, count: int, max_steps: int, block_size: int = BLOCK_POSITIONS
) -> DataFrame:
    """Return the ``start``, ``end`` and 1-based ``step`` of each link reachable from position 0.

    ``links`` must have one row for each ``start`` below ``count``, with ``end > start``. The chain
    must have at most ``max_steps`` links.
    """
    block_start = expr(f"start - start % {block_size}")
    blocks = links.groupBy(block_start.alias("block")).agg(
        sort_array(collect_list(struct("start", "end"))).alias("links")
    )
    entry_points = create_local_dataframe(
        links.sparkSession, [(0, 0)], "start bigint, earlier bigint"
    )
    max_entry_points = min(max_steps, math.ceil(count / block_size))
    if max_entry_points > 1:
        blocks = materialise(blocks)
        entry_points = _expand_block_entries(
            entry_points, _find_block_exits(blocks, block_size), max_entry_points
        )
    traversal_sql = """aggregate(
        links,
        filter(links, link -> link.start = start),
        (taken, link) -> IF(link.start = element_at(taken, -1).end, taken || array(link), taken))"""
    return (
        entry_points.filter(col("start") < count)
        .withColumn("block", block_start)
        .join(blocks, "block")
        .selectExpr("earlier", f"posexplode({traversal_sql}) AS (in_block, link)")
        .selectExpr("link.*", "earlier + in_block + 1 AS step")
    )


def _find_block_exits(blocks: DataFrame, block_size: int) -> DataFrame:
    """For each ``start``, find the first ``end`` outside its block and the ``steps`` to reach it."""
    next_jump_sql = "jumps[int(jump.end - block)]"
    doubled_jumps_sql = f"""transform(jumps, jump -> IF(
        jump.end - block < size(jumps),
        struct(jump.start AS start, {next_jump_sql}.end AS end, jump.steps + {next_jump_sql}.steps AS steps),
        jump))"""
    return blocks.selectExpr(f"""inline(aggregate(
            array_repeat(0, {(block_size - 1).bit_length()}),
            transform(links, link -> struct(link.start AS start, link.end AS end, 1L AS steps)),
            (jumps, unused) -> {doubled_jumps_sql}))""")


def _expand_block_entries(
    entry_points: DataFrame, exits: DataFrame, max_entry_points: int
) -> DataFrame:
    """Add the remaining block entry points, with the number of preceding steps in ``earlier``."""
    candidates = entry_points.select("start").union(exits.select("end")).distinct()
    jumps = exits.join(candidates, "start", "left_semi")
    expand_sql = "stack(2, start, earlier, end, earlier + steps) AS (start, earlier)"
    for _ in range((max_entry_points - 1).bit_length()):
        jumps = materialise(jumps)
        entry_points = (
            entry_points.join(jumps, "start", "left").selectExpr(expand_sql).dropna()
        )
        doubled_jumps = jumps.toDF("start", "via", "steps").join(
            jumps.toDF("via", "end", "more"), "via"
        )
        jumps = doubled_jumps.selectExpr("start", "end", "steps + more AS steps")
    return entry_points
