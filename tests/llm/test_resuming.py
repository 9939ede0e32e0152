"""Test checkpointing pipeline stages and resuming after a failure, using synthetic tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline


def write_corpus(data_dir, num_rows):
    for name in corpus_pipeline.INPUT_TABLES:
        pq.write_table(
            pa.table({"doc_id": range(num_rows)}), data_dir / f"{name}.parquet"
        )


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    started_stages = []
    paths = [str(tmp_path), f"{tmp_path}/output"]

    def patch_filter_stages(**conditions):
        def make_stage(name):
            def stage(_spark, docs_df, _data_dir):
                started_stages.append(name)
                return docs_df.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, conditions))
        )

    write_corpus(tmp_path, 10)
    patch_filter_stages(first="doc_id < 6", second="BOOLEAN(raise_error('crash'))")
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.write_stages(spark, *paths)

    patch_filter_stages(first="doc_id < 6", second="doc_id > 3")
    corpus_pipeline.main(paths)
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines() == [
        "first: 6 documents",
        "second: 2 documents",
    ]

    write_corpus(tmp_path, 100)
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.write_stages(spark, *paths)
