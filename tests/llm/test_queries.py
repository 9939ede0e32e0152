"""Test the corpus queries and pipeline on realistic, edge-case and empty tables."""

import html
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.conftest import read_model_bytes
from tests.llm.corpora import random_words
from zoneflow.llm import queries, queries_sql
from zoneflow.scratch import create_local_dataframe, materialise

QUERIES_WITH_SQL = [
    queries.url_verdicts,
    queries.nearest_vectors,
    queries.repeated_bytes,
    queries.near_duplicate_classes,
]
ROW_PRESERVING_QUERIES = {
    queries.sentencepiece_ids: "documents",
    queries.token_counts: "documents",
    queries.url_verdicts: "pages",
    queries.toxicity_scores: "documents",
    queries.repeated_bytes: "documents",
    queries.near_duplicate_classes: "documents",
    queries.main_texts: "pages",
    queries.benchmark_leaks: "documents",
}
ALL_QUERIES = [
    *ROW_PRESERVING_QUERIES,
    queries.nearest_vectors,
    queries.chat_perspectives,
]


def run_queries(query_fns, spark, data_dir):
    """Run queries concurrently, since a single query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, data_dir).toArrow(), query_fns),
            )
        )


def test_queries_match_sql(spark, sample_dir):
    for query, result in run_queries(QUERIES_WITH_SQL, spark, sample_dir).items():
        assert_same_table(
            result, run_sql(getattr(queries_sql, query.__name__.upper()), sample_dir)
        )


def test_sample_token_counts_match_sentencepiece(spark, sample_dir):
    processor = sentencepiece.SentencePieceProcessor(model_proto=read_model_bytes())
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == [
        (*c, c[2] > 4096) for c in counts
    ]


def test_main_texts_extracts_sample_articles(spark, sample_dir):
    def extract_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    extracted = collect_sorted_rows(
        queries.main_texts(spark, sample_dir), "page_id", "text"
    )
    assert extracted == [
        (page_id, extract_article_text(page)) for page_id, page in pages
    ]


def test_repeated_bytes_returns_deduplicated_text(spark, tmp_path):
    # Synthetic texts. The characters around the last two passages share some UTF-8 bytes.
    rng = random.Random(20)
    passage, boundary_passage, short_passage = (
        rng.randbytes(200).hex()[:size] for size in (400, 400, 399)
    )
    texts = [
        f"a{passage}b{passage}c",
        passage,
        f"d{short_passage}d",
        f"e{short_passage}e",
        "",
        None,
    ]
    texts += [f"é{boundary_passage}😀", f"ɩ{boundary_passage}😁"]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")

    result = queries.repeated_bytes(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    columns = "doc_id n_bytes n_removed n_spans kept_sha256 text n_passages clean_text"
    assert result.column_names == columns.split()
    assert result["text"].to_pylist() == ["abc", "", *texts[2:4], "", "", "é😀", "ɩ😁"]
    assert result["n_removed"].to_pylist() == [800, 400, 0, 0, 0, 0, 404, 404]
    assert_same_table(result, run_sql(queries_sql.REPEATED_BYTES, str(tmp_path)))


def test_detects_repeated_passages_over_50_words_and_under_400_bytes(spark, tmp_path):
    # Synthetic texts built from numbered words.
    def make_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    passage = make_words("a", 51)
    fifty_words = make_words("b", 50)
    long_word = make_words("c", 99).replace(" ", "-") * 2
    texts = [f"é {passage} 😀", f"x\n{passage.upper()}\ty".replace(" ", "\r\n")]
    texts += [
        f"d {fifty_words} d",
        f"e {fifty_words} e",
        f"f {passage} g{long_word}h",
        long_word,
        None,
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")

    result = queries.repeated_bytes(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    assert result["n_removed"].to_pylist() == [
        0,
        0,
        0,
        0,
        len(long_word),
        len(long_word),
        0,
    ]
    assert result["text"].to_pylist() == [*texts[:4], f"f {passage} gh", "", ""]
    assert result["n_passages"].to_pylist() == [1, 1, 0, 0, 1, 0, 0]
    assert result["clean_text"].to_pylist() == [
        "é  😀",
        "x\n\ty",
        *texts[2:4],
        "f  gh",
        "",
        "",
    ]
    assert_same_table(result, run_sql(queries_sql.REPEATED_BYTES, str(tmp_path)))


def test_empty_tables_return_empty_results(spark, empty_corpus):
    results = run_queries([corpus_pipeline.run, *ALL_QUERIES], spark, empty_corpus)
    assert [len(result) for result in results.values()] == [0] * len(results)


def test_queries_preserve_row_counts_on_edge_case_tables(spark, awkward_corpus):
    results = run_queries(ALL_QUERIES, spark, awkward_corpus)
    assert all(map(len, results.values()))
    for query, table in ROW_PRESERVING_QUERIES.items():
        assert (
            len(results[query])
            == pq.read_metadata(f"{awkward_corpus}/{table}.parquet").num_rows
        )


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, awkward_corpus):
    docs_df = queries.read_table(spark, awkward_corpus, "documents")
    with ThreadPoolExecutor(4) as pool:
        *filtered_tables, encoded = pool.map(
            lambda stage: stage[1](spark, docs_df, awkward_corpus).toArrow(),
            corpus_pipeline.STAGES,
        )
    assert len(encoded) == docs_df.count()
    for table in filtered_tables:
        assert table.schema == docs_df.toArrow().schema
        assert table["text"].null_count == 2 and set(table["_key"].to_pylist()) == {
            "extra"
        }


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(19)

    def make_text(num_words=80):
        return " ".join(random_words(rng, num_words))

    original = make_text()
    passage = make_text()
    item = make_text(20)
    texts = {
        doc_id: f"{make_text()} {'zorblax zorblax' * (doc_id < 10)}"
        for doc_id in range(40)
    }
    texts |= {50: original, 51: f"{original} again", 52: original.replace("a", "A")}
    texts |= {
        60: f"first:{passage}.",
        61: f"{make_text()};{passage}!{make_text()}",
        62: "ab" * 300,
    }
    texts |= {70: f"{make_text()} {item}", 80: None, 81: ""}
    tables = {
        "documents": (
            [(doc_id, text, len(text or "")) for doc_id, text in texts.items()],
            "doc_id long, text string, n_chars long",
        ),
        "labels": (
            [(doc_id, int(doc_id < 10)) for doc_id in range(40)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        create_local_dataframe(spark, *table).coalesce(2).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    docs_df, removed_ids = queries.read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialise(stage(spark, docs_df, str(tmp_path)))
        removed_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        removed_ids.append([doc_id for (doc_id,) in collect_sorted_rows(removed_df)])
    assert removed_ids == [list(range(10)), [51, 52], [62], [70]]
    expected_texts = {
        doc_id: texts[doc_id] for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
    }
    expected_texts |= {
        doc_id: expected_texts[doc_id].replace(passage, "") for doc_id in (60, 61)
    }
    assert collect_sorted_rows(docs_df) == [
        (doc_id, text, len(text or "")) for doc_id, text in expected_texts.items()
    ]

    processor = sentencepiece.SentencePieceProcessor(model_proto=read_model_bytes())
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
    )
    assert encoded == [
        (doc_id, processor.encode(text or ""))
        for doc_id, text in expected_texts.items()
    ]
