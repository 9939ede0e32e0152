"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, including any extra ones. Null text is treated as empty and passes through every stage.
Empty input produces empty output.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from zoneflow.llm.jaccard import drop_near_duplicates
from zoneflow.llm.leaks import decontaminate
from zoneflow.llm.queries import TOKENIZER, read_table, train_toxicity_model
from zoneflow.llm.repeats import remove_repeats
from zoneflow.llm.tokenizer import load_model, with_token_ids
from zoneflow.llm.workspace import Workspace
from zoneflow.operators.joins import unique_column_name
from zoneflow.session import build_session
from zoneflow.sources.storage import Storage

INPUT_TABLES = ("documents", "labels", "benchmark")

# Minimum length of a repeated passage to remove. More than fifty words of prose reach this limit.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the corpus's toxicity classifier. Does not deduplicate rows."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near or exact duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a long repeated passage and update ``n_chars``.

    Documents left blank by the removal are dropped, including all copies of a long duplicate row.
    """
    original_bytes_col = unique_column_name("_bytes_before", docs)
    deduped_df = remove_repeats(
        docs.withColumn(original_bytes_col, octet_length("text")),
        min_bytes=PASSAGE_BYTES,
    )
    is_unchanged = col(original_bytes_col).eqNullSafe(octet_length("text"))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(original_bytes_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Does not deduplicate rows."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, with ``round_trip`` marking whether its token ids decode to its text."""
    encoded_df = with_token_ids(docs, load_model(TOKENIZER))
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(last_stage(spark, docs, sf_dir))


def write_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but save each stage's output as ``<name>.parquet`` in ``folder``.

    Tables are committed atomically, so rerunning after an interruption resumes from the first
    stage with no output. Raises ``ValueError`` if ``folder`` was created from other input files.
    """
    storage = Storage(spark)
    input_files = storage.data_files(
        *(f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES)
    )
    fingerprint = hashlib.sha256(repr(sorted(input_files)).encode()).hexdigest()
    fingerprint_path = f"{folder}/_input"
    if storage.read_json(fingerprint_path, fingerprint) != fingerprint:
        raise ValueError(
            f"{folder} holds the stages of other input; choose a new folder"
        )
    storage.write_json(fingerprint_path, fingerprint)

    docs = read_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage in STAGES:
        if not storage.exists(path := f"{folder}/{name}.parquet"):
            with storage.new_folder(path) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = tables[name] = read_table(spark, folder, name)
    return tables


def main(arguments: list[str] | None = None) -> None:
    """Write the stages of a corpus, and print how many documents each of them leaves."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help=f"folder with the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output", help="folder for the stages' tables")
    args = parser.parse_args(arguments)
    for name, table in write_stages(build_session(), args.corpus, args.output).items():
        print(f"{name}: {table.count()} documents")


if __name__ == "__main__":
    main()
