"""Train the block labeller on a bounded sample of pages and apply it to extract main text."""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from zoneflow.llm.extraction.blocks import extract_leaf_blocks
from zoneflow.llm.extraction.crf import BlockLabeller, train
from zoneflow.llm.extraction.features import (
    FeatureChain,
    build_feature_chain,
    is_boilerplate,
)
from zoneflow.llm.extraction.layouts import composed_page
from zoneflow.llm.kernels import apply_kernel, to_valid_utf8
from zoneflow.llm.sampling import bounded_sample
from zoneflow.scratch import create_local_dataframe

MAX_TRAINING_PAGES = 2_000
SAMPLED_PAGES = 100
SYNTHETIC_PAGES = 400

_LABELLED_CHAIN_SCHEMA = pa.schema(
    [
        ("features", pa.list_(pa.string())),
        ("joints", pa.list_(pa.int32())),
        ("labels", pa.list_(pa.bool_())),
    ]
)


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BlockLabeller:
    """Train a block labeller on at most ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled as main text if it matches a line of ``main_text`` after whitespace
    normalisation. Rows with nulls and duplicate rows are ignored. With no training rows, the
    labeller classifies nothing as main text.
    """

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [_build_labelled_chain(**page) for page in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(pages, _LABELLED_CHAIN_SCHEMA)

    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    utf8_df = sample_df.select(
        *(to_valid_utf8(name).alias(name) for name in sample_df.columns)
    )
    schema = "features array<string>, joints array<int>, labels array<boolean>"
    pages = sorted(utf8_df.mapInArrow(featurise_batches, schema).collect())
    chains = [
        FeatureChain([names.split() for names in page.features], page.joints)
        for page in pages
    ]
    return train(chains, [page.labels for page in pages])


def self_labelled(
    pages_df: DataFrame,
    html_column: str = "html",
    num_sampled_pages: int = SAMPLED_PAGES,
    num_synthetic_pages: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Build a labelled training set from unlabelled pages.

    Combines sampled pages that have an ``<article>`` element with synthetic pages that cover the
    layouts of sites without one.
    """

    def extract_articles(htmls: pa.Array) -> pa.Array:
        return pa.array(map(_extract_article_text, htmls.to_pylist()), pa.string())

    sample_df = bounded_sample(
        pages_df.select(to_valid_utf8(html_column).alias("html")), num_sampled_pages
    )
    labelled_df = sample_df.withColumn(
        "main_text", apply_kernel(extract_articles, col("html"), "string")
    )
    synthetic_pages = map(composed_page, range(num_synthetic_pages))
    rows = [
        *(page for page in labelled_df.collect() if page.main_text),
        *synthetic_pages,
    ]
    return create_local_dataframe(pages_df.sparkSession, rows, labelled_df.schema)


def with_main_text(
    pages_df: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add a page's main ``text`` and its length in code points, ``n_chars``. No shuffle is needed.

    The text is the main blocks in page order, joined by one space, with character references
    decoded and whitespace collapsed. It is empty if the page is null or empty or has no main block.
    """

    def extract_main_text(html: str) -> str:
        blocks = extract_leaf_blocks(html)
        return " ".join(
            block.text
            for block in compress(blocks, labeller.label(build_feature_chain(blocks)))
        )

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(extract_main_text, htmls.to_pylist()), pa.string())

    extracted_df = pages_df.withColumn(
        "text", apply_kernel(extract_batch, to_valid_utf8(html_column), "string")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _extract_article_text(html: str) -> str:
    return "\n".join(
        text
        for text, element, _ in extract_leaf_blocks(html)
        if "article" in element.ancestry.tags and not is_boilerplate(element.ancestry)
    )


def _build_labelled_chain(html: str, main_text: str) -> dict[str, list]:
    blocks = extract_leaf_blocks(html)
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    features, joints = build_feature_chain(blocks)
    return {
        "features": [" ".join(names) for names in features],
        "joints": joints,
        "labels": [block.text in lines for block in blocks],
    }
