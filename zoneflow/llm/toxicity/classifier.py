"""A k-nearest-neighbour toxicity classifier with calibrated, distance-weighted voting."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from zoneflow.llm.arrays import (
    get_lengths,
    list_array,
    lengths_to_run_ids,
    struct_array,
)
from zoneflow.llm.kernels import apply_kernel, to_valid_utf8, with_struct_fields
from zoneflow.llm.sampling import bounded_sample
from zoneflow.llm.toxicity.blockmax import NO_EXAMPLE, BlockMaxIndex, Sparse
from zoneflow.llm.toxicity.terms import ANY_WORD_INDEX, Vocabulary, fit_vocabulary
from zoneflow.llm.workspace import Workspace

THRESHOLD = 0.3
NEIGHBOURS = 9

# These two limits cap the size of the model, which is shipped to every executor.
MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000

# Added to every distance so that an identical example gets a large but finite weight.
_MIN_DISTANCE = 0.01

# Prior slope and intercept for Platt scaling, and the regularisation strength towards them.
_PRIOR_PLATT_PARAMS = (8.0, -4.0)
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples, their ids and labels, and the calibration curve from votes to scores."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: pa.Array
    id_type: str
    is_toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = _PRIOR_PLATT_PARAMS

    def with_scores(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and explanations.

        ``neighbours`` lists the examples that voted (``doc_id``, ``cosine``, ``toxic``), nearest
        first, and ``terms`` lists the toxic terms found. A score depends only on the text. A text
        with no words has no neighbours and is scored as a unanimous non-toxic vote.
        """
        scored_df = with_struct_fields(docs, self._judgement(text_column))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._judgement(text_column)["score"] < threshold)

    def votes(self, examples: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each row's fraction of toxic neighbours, weighted by inverse cosine distance."""
        weights = (examples != NO_EXAMPLE) / (1 - cosines + _MIN_DISTANCE)
        toxic_weight = (weights * np.append(self.is_toxic, False)[examples]).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), _MIN_DISTANCE)

    def _judgement(self, text_column: str) -> Column:
        neighbour_type = (
            f"struct<doc_id: {self.id_type}, cosine: double, toxic: boolean>"
        )
        schema = (
            f"score double, neighbours array<{neighbour_type}>, terms array<string>"
        )
        return apply_kernel(self._judge, to_valid_utf8(text_column), schema)

    def _judge(self, texts: pa.Array) -> pa.Array:
        vectors = self.vocabulary.vectors(texts)
        examples, cosines = self.index.nearest(vectors, self.neighbours)
        is_neighbour = examples != NO_EXAMPLE
        is_toxic_term = vectors.terms != ANY_WORD_INDEX
        neighbours = struct_array(
            doc_id=self.example_ids.take(examples[is_neighbour]),
            cosine=cosines[is_neighbour],
            toxic=self.is_toxic[examples[is_neighbour]],
        )
        return struct_array(
            score=_logistic(self.curve, self.votes(examples, cosines)),
            neighbours=list_array(neighbours, is_neighbour.sum(axis=1)),
            terms=list_array(
                self.vocabulary.terms.take(vectors.terms[is_toxic_term]),
                np.bincount(vectors.rows[is_toxic_term], minlength=vectors.size),
            ),
        )


def fit_toxicity(
    corpus: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    most_examples: int = MAX_EXAMPLES,
    most_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on ``corpus`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Trains on a sample of at most ``most_examples`` labelled documents, with document frequencies
    from the whole corpus. Null labels and labels with no matching document are ignored. Examples
    are deduplicated by id and by text, and are toxic if any duplicate is. With no toxic examples,
    every score is near 0. Ties between equidistant examples are broken by index order.
    """
    if min(neighbours, most_examples, most_terms) < 1:
        raise ValueError("neighbours, most_examples and most_terms must be positive")
    texts_df = corpus.select("doc_id", to_valid_utf8("text").alias("text"))
    valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    with Workspace(corpus.sparkSession, "toxicity") as workspace:
        examples_df = workspace.store(
            texts_df.join(
                broadcast(bounded_sample(valid_labels_df, most_examples)), "doc_id"
            )
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        )
        vocabulary = fit_vocabulary(examples_df, texts_df.select("text"), most_terms)
        table = _vectorise_examples(examples_df, vocabulary)

    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    rows = lengths_to_run_ids(get_lengths(terms))
    vectors = Sparse(
        len(table), rows, terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )
    model = ToxicityModel(
        vocabulary,
        BlockMaxIndex(vectors, len(vocabulary.terms)),
        table["doc_id"].combine_chunks(),
        examples_df.schema["doc_id"].dataType.simpleString(),
        table["toxic"].to_numpy().astype(bool),
        neighbours,
    )
    return replace(
        model,
        curve=_fit_platt_scaling(_leave_one_out_scores(model, vectors), model.is_toxic),
    )


def _vectorise_examples(examples: DataFrame, vocabulary: Vocabulary) -> pa.Table:
    """Collect ``doc_id``, ``toxic``, ``terms`` and ``weights``, with similar examples adjacent."""

    def vectorise(texts: pa.Array) -> pa.Array:
        vectors = vocabulary.vectors(texts)
        lengths = np.bincount(vectors.rows, minlength=vectors.size)
        return struct_array(
            terms=list_array(vectors.terms, lengths),
            weights=list_array(vectors.values, lengths),
        )

    vector = apply_kernel(
        vectorise, col("text"), "terms array<long>, weights array<double>"
    )
    table = (
        with_struct_fields(examples, vector).drop("text").toArrow().sort_by("doc_id")
    )
    terms = table["terms"].to_pylist()
    return table.take(
        pa.array(sorted(range(len(terms)), key=terms.__getitem__), pa.int64())
    )


def _leave_one_out_scores(model: ToxicityModel, vectors: Sparse) -> np.ndarray:
    """Return each example's uncalibrated vote, excluding the example from its own neighbours."""
    examples, cosines = model.index.nearest(vectors, model.neighbours + 1)
    is_excluded = examples == np.arange(vectors.size)[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(axis=1)
    return model.votes(np.where(is_excluded, NO_EXAMPLE, examples), cosines)


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on votes (Platt scaling) using damped Newton steps."""
    features = np.column_stack([votes, np.ones(len(votes))])
    params = np.array(_PRIOR_PLATT_PARAMS)
    for _ in range(100):
        scores = _logistic(params, votes)
        gradient = features.T @ (scores - is_toxic) + _PRIOR_WEIGHT * (
            params - _PRIOR_PLATT_PARAMS
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(np.abs(step).max(), 1)
    return float(params[0]), float(params[1])


def _logistic(params: tuple[float, float], votes: np.ndarray) -> np.ndarray:
    slope, intercept = params
    return 1 / (1 + np.exp(-(slope * votes + intercept)))
