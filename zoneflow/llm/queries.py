"""Queries that run each operator with production settings on a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from zoneflow.llm.chat import render_per_participant
from zoneflow.llm.extraction import fit_extractor, self_labelled, with_main_text
from zoneflow.llm.jaccard import duplicate_classes
from zoneflow.llm.leaks import with_contamination
from zoneflow.llm.repeats import remaining_text, with_passages_cut
from zoneflow.llm.search import build_index, quantise, top_k
from zoneflow.llm.tokenizer import load_model, with_token_counts, with_token_ids
from zoneflow.llm.toxicity import ToxicityModel, fit_toxicity
from zoneflow.llm.url_filter import ALLOW, BLOCK, with_url_verdicts
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.storage import literal_path

TOKENIZER = "piece_bpe_32k.model"

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

QUERY_ID_STEP = 50
NEIGHBOURS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of ``doc_id`` values held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus, excluding held-out labels."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = with_token_ids(
        read_table(spark, folder, "documents"), load_model(TOKENIZER)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context limit."""
    counts = with_token_counts(
        read_table(spark, folder, "documents"), load_model(TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict under :data:`URL_RULES`."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = with_url_verdicts(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score with the examples and terms that explain it."""
    scored = train_toxicity_model(spark, folder).with_scores(
        read_table(spark, folder, "documents")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "neighbours",
        "terms",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five top-scoring other vectors for each vector whose id is a multiple of 50."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return top_k(build_index(vectors), queries, NEIGHBOURS)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's statistics and remaining text.

    Counts and digest are byte-level, while ``text`` keeps partially repeated characters.
    ``n_passages`` counts repeated passages of more than 50 words, which can be shorter than 400
    bytes. ``clean_text`` has those passages removed as well.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return with_passages_cut(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        coalesce(remaining_text(), lit("")).alias("text"),
        size("passages").cast("long").alias("n_passages"),
        coalesce("clean_text", lit("")).alias("clean_text"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    clusters = duplicate_classes(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = read_table(spark, folder, "pages")
    extracted = with_main_text(pages, fit_extractor(self_labelled(pages)))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and its highest-coverage benchmark item."""
    flagged = with_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "coverage", "n_items", "item_id", "tiles"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return render_per_participant(read_table(spark, folder, "conversations"))
