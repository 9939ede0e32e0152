"""Corpus fixtures for end-to-end query tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import get_dataset_dir
from zoneflow.llm.queries import TOKENIZER

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


def read_model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_bytes()


def _write_transformed_corpus(folder, transform):
    for name in TABLES:
        table = pq.read_table(f"{get_dataset_dir('sf0.001')}/{name}.parquet")
        pq.write_table(transform(table), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_transformed_corpus(
        tmp_path_factory.mktemp("corpus"), lambda table: table.slice(0, 0)
    )


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    """Corpus of 30 rows per table plus duplicates, nulls in every column and name collisions."""

    def add_edge_cases(table):
        rows = table.slice(0, 30).to_pylist()
        rows_with_nulls = [
            {**row, name: None} for row, name in zip(rows, table.column_names)
        ]
        edge_case_table = pa.Table.from_pylist(
            [*rows, *rows[:5], *rows_with_nulls, {}], table.schema
        )
        colliding_columns = "score size digest prefix group key spans kept host rule text_hash _key _result"
        for name in colliding_columns.split():
            edge_case_table = edge_case_table.append_column(
                name, pa.array(["extra"] * len(edge_case_table))
            )
        return edge_case_table

    return _write_transformed_corpus(tmp_path_factory.mktemp("corpus"), add_edge_cases)
