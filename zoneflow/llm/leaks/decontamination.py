"""Benchmark decontamination: join on shared seeds, tile each pair, and threshold the coverage.

Texts are compared by their runs of letters and digits in lower case, so case, punctuation and
spacing do not hide a leak. A null or empty text, of a document or an item, matches nothing.
Repeated rows of the benchmark count once, and repeated documents are judged alike.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from zoneflow.llm.kernels import ROW_KEY, row_key, text_of, with_fields, with_findings
from zoneflow.llm.leaks import seeds
from zoneflow.llm.leaks.tiling import Tile, greedy_tiles
from zoneflow.llm.workspace import Workspace
from zoneflow.operators.joins import unused_name

_TILES = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
_TILES_TYPE = "array<struct<item_start: int, text_start: int, length: int>>"


@dataclass(frozen=True)
class LeakRule:
    """A document leaks an item if tiles of ``tile_words`` or more cover ``percent`` of its words.

    They must also cover ``least_words`` words, or all of a shorter item, since a few words match by
    chance. An item of fewer than ``tile_words`` words is never found.
    """

    tile_words: int = 4
    percent: int = 50
    least_words: int = 10

    def __post_init__(self) -> None:
        if min(self.tile_words, self.least_words) < 1 or not 1 <= self.percent <= 100:
            raise ValueError(f"no leak can be told by {self}")

    def needed(self, words: Column) -> Column:
        """How many of an item's words have to be covered."""
        share = ceil(words.cast("long") * self.percent / 100)
        return greatest(share, least(words, lit(self.least_words)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """A row for each document and item of ``benchmark`` (``item_id``, ``text``) that it leaks.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` (the covered share of the item)
    and the ``tiles``, whose positions count words from 0.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), text_of(text_column).alias("text")
    )
    split = seeds.words_and_seeds("text", rule.tile_words)
    with Workspace(docs.sparkSession, "leaks") as work:
        items, (seed_count,) = work.store_and_measure(
            with_fields(benchmark.select("item_id", "text").distinct(), split).select(
                monotonically_increasing_id().alias("item"),
                "item_id",
                "seeds",
                col("words").alias("item_words"),
                rule.needed(size("words")).alias("needed"),
            ),
            "nvl(sum(size(seeds)), 0)",
        )
        passing = seeds.seed_filter(items, seed_count)
        excerpts = work.store(
            seeds.excerpts(texts, passing, rule.tile_words).distinct()
        )
        pairs = seeds.seeded_pairs(excerpts, items, rule.tile_words)
        tiled = work.keep(
            pairs.join(excerpts.drop("seeds"), "key")
            .join(items, "item")
            .select(
                "key.*",
                "item_id",
                "needed",
                size("item_words").alias("size"),
                _tiles(rule.tile_words).alias("tiles"),
            )
        )
    covered = aggregate("tiles", lit(0), lambda total, tile: total + tile["length"])
    return tiled.filter(covered >= col("needed")).select(
        *ROW_KEY, "item_id", (covered / col("size")).alias("coverage"), "tiles"
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the number of leaked items ``n_items``, and the best-covered of them.

    That is given by ``item_id``, ``coverage`` and ``tiles``, and ties go to the smaller id. A clean
    document has no item, no tiles and a coverage of 0.
    """
    best = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles"))
    found = (
        find_leaks(docs, benchmark, rule, id_column, text_column)
        .groupBy(*ROW_KEY)
        .agg(
            count("*").alias("n_items"),
            *(best[name].alias(name) for name in ("item_id", "coverage", "tiles")),
        )
    )
    return with_findings(docs, found, id_column, text_column).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "coverage": coalesce("coverage", lit(0.0)),
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows that leak no item, unchanged."""
    key = unused_name("_key", docs)
    leaking = find_leaks(docs, benchmark, rule, id_column, text_column)
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    return keyed.join(
        leaking.select(struct(*ROW_KEY).alias(key)), key, "left_anti"
    ).drop(key)


def _tiles(tile_words: int) -> Column:
    def tile_pair(
        item: list[int], words: list[int], positions: list[int]
    ) -> list[Tile]:
        """A gap in an excerpt becomes one token that matches nothing."""
        text, places = [], []
        for word, position in zip(words, positions):
            if places and position != places[-1] + 1:
                text.append(None)
                places.append(None)
            text.append(word)
            places.append(position)
        tiles = greedy_tiles(item, text, tile_words)
        return [tile._replace(text_start=places[tile.text_start]) for tile in tiles]

    def tile_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pairs in batches:
            lists = (
                [part.values.to_numpy().tolist() for part in pair.values()]
                for pair in pairs
            )
            yield pa.array([tile_pair(*pair) for pair in lists], _TILES)

    return arrow_udf(tile_pairs, _TILES_TYPE)(
        struct("item_words", "words", "positions")
    )
