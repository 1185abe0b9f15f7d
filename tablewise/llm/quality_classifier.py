"""A linear-chain conditional random field (CRF) that labels each line of a document as good or bad.

Unary potentials depend on the features of a line and its neighbours, and transition potentials on the label pair.
A document's quality score is the length-weighted mean of its lines' forward-backward marginals.

Labels are document-level, so each training line inherits its document's label. Each training chain concatenates several
documents; otherwise the model would never observe a label change and would learn that labels cannot change.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tablewise.llm.arrays import (
    binary_array,
    flat_bytes,
    flatten_lists,
    parent_indices,
    split_batches,
    segment_sums,
    text_slices,
)
from tablewise.llm.chains import LinearChains, Posterior
from tablewise.llm.documents import (
    deduplicate_by_id,
    text_or_empty,
    select_text_columns,
)
from tablewise.llm.line_features import (
    FEATURES,
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from tablewise.operators.joins import fits_broadcast, measured_checkpoint
from tablewise.session import target_parallelism, checkpoint

SAMPLE_DOCUMENTS = 8000
MIN_SCORE = 0.3

_DOCUMENTS_PER_CHAIN = 3
_N_PARAMETERS = 3 * (len(FEATURES) + 1) + 4
_REGULARIZATION = 0.05
_MAX_STEPS = 200
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class LineCRF:
    """A line-level CRF. ``weights`` map features to the log-odds of a good line; ``transitions`` score label pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Return each line's unary potentials for the labels (bad, good), normalized to sum to 1."""
        log_odds = np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return 1 / (1 + np.exp(np.column_stack([log_odds, -log_odds])))

    def posterior(self, potentials: np.ndarray, chains: LinearChains) -> Posterior:
        """Compute the forward-backward marginals for chains of lines."""
        return chains.posterior(np.ones(2), np.exp(self.transitions), potentials)

    def chances(self, lines: LineFeatures) -> np.ndarray:
        """Return the probability that each line is good, given all lines in its document."""
        potentials = self.potentials(
            add_neighbour_features(lines.features, lines.bounds)
        )
        return (
            self.posterior(potentials, LinearChains(lines.bounds))
            .marginals[:, 1]
            .clip(0, 1)
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the expected fraction of each text's bytes that are in good lines, or 0 if it has no words."""
        lines = extract_line_features(texts)
        lengths = lines.ends - lines.starts
        return segment_sums(
            self.chances(lines) * lengths, lines.bounds, np.float64
        ) / np.maximum(segment_sums(lengths, lines.bounds), 1)


def fit_line_crf(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> LineCRF:
    """Fit a CRF to ``labels`` (``doc_id``, ``quality`` 0 or 1) by L2-regularized maximum likelihood.

    Trains on every line of up to ``sample_documents`` labelled documents, sampled by ID hash. If the measured size of
    the features is too large to collect to the driver, each step's gradient is aggregated on the executors.

    Null, conflicting and unmatched labels are ignored, and documents are deduplicated with ``deduplicate_by_id``.
    With no training data, the model predicts a probability of 0.5 for every line.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    sample_index = row_number().over(Window.orderBy(xxhash64("doc_id"), "doc_id")) - 1
    labelled = deduplicate_by_id(select_text_columns(docs)).join(
        broadcast(sample.withColumn("place", sample_index)), "doc_id"
    )
    features = labelled.mapInArrow(
        _extract_features, "place int, quality double, features binary"
    )
    by_chain = features.groupBy(expr(f"place div {_DOCUMENTS_PER_CHAIN} AS chain"))
    chains = measured_checkpoint(
        by_chain.agg(sort_array(collect_list(struct("*"))).alias("documents"))
    )
    if fits_broadcast(chains):
        loss_fn = _make_loss_function(
            chains.toArrow().sort_by("chain")["documents"].combine_chunks()
        )
    else:
        loss_fn = partial(
            _total_loss,
            checkpoint(
                chains.repartition(target_parallelism(docs.sparkSession), "chain")
            ),
        )

    def regularized_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, *grad = loss_fn(parameters)
        return (
            loss + _REGULARIZATION / 2 * parameters @ parameters,
            grad + _REGULARIZATION * parameters,
        )

    return _crf_from_parameters(
        _minimize_bfgs(regularized_loss, np.zeros(_N_PARAMETERS))
    )


def quality_score(model: LineCRF) -> Column:
    """Score the ``text`` column from 0 to 1. Text with no words, including null or empty text, scores 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = [model.scores(texts[text_slice]) for text_slice in text_slices(texts)]
        return pa.chunked_array(chunks, pa.float64()).combine_chunks()

    return score(text_or_empty())


def score_documents(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Return each row's ``doc_id`` and its ``quality_score`` as ``score``.

    Long texts are scored in full as a single chain. Each input row produces one output row, including duplicates and
    null IDs. Other columns are ignored, and empty input produces empty output. Documents are scored independently.
    """
    return select_text_columns(docs).select(
        "doc_id", quality_score(model).alias("score")
    )


def label_lines(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` byte offsets, ``chance`` and ``is_good`` for each line with a word."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = extract_line_features(batch["text"])
            doc_ids = batch["doc_id"].take(parent_indices(lines.bounds))
            probs = model.chances(lines)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": lines.starts,
                    "end": lines.ends,
                    "chance": probs,
                }
            )

    predictions = select_text_columns(docs).mapInArrow(
        label_batches, "doc_id long, start long, end long, chance double"
    )
    return predictions.withColumn("is_good", col("chance") >= 0.5)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = extract_line_features(batch["text"])
        features = binary_array(
            lines.features.astype("<f4").ravel(), lines.bounds * 4 * len(FEATURES)
        )
        yield pa.record_batch(
            {"place": batch["place"], "quality": batch["quality"], "features": features}
        )


def _crf_from_parameters(parameters: np.ndarray) -> LineCRF:
    return LineCRF(parameters[:-4], parameters[-4:].reshape(2, 2))


def _make_loss_function(
    document_chains: pa.Array,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the chains' negative log-likelihood followed by its gradient, in one array."""
    documents, chain_offsets = flatten_lists(document_chains)
    feature_bytes, doc_offsets = flat_bytes(documents.field("features"))
    doc_offsets //= 4 * len(FEATURES)
    offsets = doc_offsets[chain_offsets]
    labels = np.repeat(documents.field("quality"), np.diff(doc_offsets)).astype(int)
    features = add_neighbour_features(
        feature_bytes.view("<f4").reshape(-1, len(FEATURES)), offsets
    )
    chains = LinearChains(offsets)
    edge_starts = np.flatnonzero(np.diff(parent_indices(offsets)) == 0)
    transition_counts = np.bincount(
        2 * labels[edge_starts] + labels[edge_starts + 1], minlength=4
    ).reshape(2, 2)

    def loss_and_gradient(parameters: np.ndarray) -> np.ndarray:
        model = _crf_from_parameters(parameters)
        potentials = model.potentials(features)
        posterior = model.posterior(potentials, chains)
        gold_score = (
            np.log(potentials[np.arange(len(labels)), labels]).sum()
            + (transition_counts * model.transitions).sum()
        )
        grad = np.append(
            (posterior.marginals[:, 1] - labels) @ features,
            posterior.transitions - transition_counts,
        )
        return np.append(posterior.log_totals.sum() - gold_score, grad)

    return loss_and_gradient


def _total_loss(chains: DataFrame, parameters: np.ndarray) -> np.ndarray:
    def compute_partition_loss(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (_make_loss_function(batch["documents"])(parameters) for batch in batches),
            np.zeros(len(parameters) + 1),
        )
        yield pa.record_batch({"term": np.arange(len(total)), "value": total})

    totals = dict(
        chains.mapInArrow(compute_partition_loss, "term long, value double")
        .groupBy("term")
        .sum("value")
        .collect()
    )
    return np.array([totals.get(term, 0.0) for term in range(len(parameters) + 1)])


def _minimize_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex ``loss_fn`` returning (loss, gradient), using BFGS with backtracking line search."""
    loss, grad = loss_fn(x)
    inverse_hessian = identity = np.eye(len(x))
    for _ in range(_MAX_STEPS):
        step = -inverse_hessian @ grad
        if -grad @ step < 1e-6:
            break
        step /= max(np.abs(step).max(), 1)
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        grad_delta = trial[1] - grad
        if grad_delta @ step <= 0:
            break
        projection = identity - np.outer(step, grad_delta) / (grad_delta @ step)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (grad_delta @ step)
        x, (loss, grad) = x + step, trial
    return x
