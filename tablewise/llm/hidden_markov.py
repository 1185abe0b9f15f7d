"""A hidden Markov model with per-token emission probabilities, trained with Baum-Welch on an encoded corpus.

Emissions are kept in a distributed table with one row per ``vocabulary`` shard. In each iteration, every block receives
the emissions for its tokens and runs the forward-backward algorithm, and the resulting expected counts are aggregated
by shard. Only the initial-state counts, transition counts and per-state totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tablewise.llm.arrays import (
    binary_array,
    flat_bytes,
    mix64,
    segment_sums,
    text_slices,
)
from tablewise.llm.chains import LinearChains
from tablewise.llm.vocabulary import (
    EncodedCorpus,
    map_groups,
    map_rows,
    unpack_sequences,
)
from tablewise.operators.joins import union_all

EXTRA_COUNT = 0.5
PSEUDO_COUNT = 0.01
SHARED_EMISSIONS = 0.01

# Sums are computed in double precision, but shuffled and stored in single precision.
_WEIGHT_DTYPE = np.dtype("<f4")
_SLOT_DTYPE = np.dtype("<i4")
_CACHED_SYMBOLS = 4096
# Reserved shard: slot 0 holds the initial-state counts, and the rest hold each state's outgoing transition counts.
_TRANSITION_SHARD = -1
_COUNTS_SCHEMA = "shard long, expected binary, totals array<double>"
_SCORES_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


def init_emission_shares(hashes: np.ndarray, states: int, seed: int) -> np.ndarray:
    """Return a random initial split of each token's count across states, determined only by its hash and the seed."""
    draws = mix64(
        hashes[:, None] + mix64(np.arange(states) + seed * states)
    ) >> np.uint64(12)
    weights = -np.log((draws + 0.5) / 2**52)
    return weights / weights.sum(axis=1, keepdims=True)


def init_transition_counts(states: int) -> np.ndarray:
    """Initialize the initial-state and transition counts. Sticky states quickly specialize by language or style."""
    return np.vstack([np.ones(states), states * np.eye(states)])


def init_expected_counts(corpus: EncodedCorpus, states: int, seed: int) -> DataFrame:
    """Build the initial table of expected counts for training."""

    def init_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _rows(batches):
            shares = init_emission_shares(
                np.frombuffer(row["hashes"], np.uint64), states, seed
            )
            yield _counts_row(
                row["shard"], np.frombuffer(row["counts"], np.int64)[:, None] * shares
            )

    return map_rows(corpus.shards, init_shard_counts, _COUNTS_SCHEMA)


def vocabulary_size(corpus: EncodedCorpus) -> tuple[int, int]:
    """Return the total and distinct counts of training tokens."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for counts in (
            np.frombuffer(row["counts"], np.int64) for row in _rows(batches)
        ):
            yield {"n_tokens": [counts.sum()], "n_distinct": [np.count_nonzero(counts)]}

    sizes = map_rows(
        corpus.shards.select("counts"), count_tokens, "n_tokens long, n_distinct long"
    )
    return tuple(size or 0 for size in sizes.groupBy().sum().first())


@dataclass(frozen=True)
class Parameters:
    """Model parameters, excluding the counts table. ``transitions`` has one row per source state."""

    initial: np.ndarray
    transitions: np.ndarray
    state_totals: np.ndarray
    smoothed_tokens: float

    @classmethod
    def of(
        cls, counts: DataFrame, states: int, n_tokens: int, n_distinct: int
    ) -> "Parameters":
        """Estimate the parameters from a table of expected counts and the result of ``vocabulary_size``."""
        is_transition = (col("shard") == _TRANSITION_SHARD).alias("is_chain")
        sums = (
            counts.select(is_transition, posexplode("totals"))
            .groupBy("is_chain", "pos")
            .sum("col")
            .collect()
        )
        totals, transitions = (
            [row[2] for row in sorted(sums) if row[0] == flag] for flag in (False, True)
        )
        transitions = (
            np.reshape(transitions, (-1, states))
            if transitions
            else init_transition_counts(states)
        ) + PSEUDO_COUNT
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(
            transitions[0],
            transitions[1:],
            np.array(totals or [0.0] * states),
            n_tokens + EXTRA_COUNT * (n_distinct + 1),
        )

    def emissions(self, counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Return one column per state with the ``frequencies`` of its expected counts, scaled to the corpus size.

        The unigram counts are interpolated with a weight of 1%, so that no state rules out a common token.
        """
        scaled = expected * (
            self.state_totals.sum()
            / np.maximum(self.state_totals, np.finfo(_WEIGHT_DTYPE).tiny)
        )
        return self.frequencies(
            (1 - SHARED_EMISSIONS) * scaled + SHARED_EMISSIONS * counts[:, None]
        )

    def frequencies(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing over the vocabulary and the unknown token."""
        return (counts + EXTRA_COUNT) / self.smoothed_tokens


def compute_expected_counts(
    corpus: EncodedCorpus, counts: DataFrame, model: Parameters
) -> DataFrame:
    """Run one E-step: compute the expected initial-state, transition and emission counts over the training texts."""
    states = len(model.initial)

    def compute_block_counts(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        routes, emissions, rows = _load_block(batches, states)
        emission_counts = np.zeros(emissions.size)
        transition_counts = np.zeros((states + 1, states))
        for symbols, offsets in map(unpack_sequences, rows):
            posterior = LinearChains(offsets).posterior(
                model.initial, model.transitions, emissions.take(symbols, axis=0)
            )
            transition_counts += np.vstack(
                [
                    posterior.marginals[offsets[:-1]].sum(axis=0, dtype=np.float64),
                    posterior.transitions,
                ]
            )
            for chunk in (
                slice(start, start + _CACHED_SYMBOLS)
                for start in range(0, len(symbols), _CACHED_SYMBOLS)
            ):
                flat_indices = (symbols[chunk] * states)[:, None] + np.arange(states)
                np.add.at(
                    emission_counts,
                    flat_indices.ravel(),
                    posterior.marginals[chunk].ravel().astype(np.float64),
                )
        expected = binary_array(
            emission_counts.astype(_WEIGHT_DTYPE), flat_bytes(routes["weights"])[1]
        )
        yield {"shard": routes["shard"], "slots": routes["slots"], "weights": expected}
        all_slots = np.arange(states + 1, dtype=_SLOT_DTYPE).tobytes()
        yield {
            "shard": [_TRANSITION_SHARD],
            "slots": [all_slots],
            "weights": [transition_counts.astype(_WEIGHT_DTYPE).tobytes()],
        }

    blocks = _with_emissions(
        corpus.sequences.filter("trains"),
        corpus.routes.filter("trains"),
        corpus,
        counts,
        model,
    )
    partial_counts = map_groups(
        blocks.drop("counts"),
        ["block", "first"],
        compute_block_counts,
        "shard long, slots binary, weights binary",
    )
    return map_groups(
        partial_counts, ["shard"], partial(_sum_shard_counts, states), _COUNTS_SCHEMA
    )


def scores(corpus: EncodedCorpus, counts: DataFrame, model: Parameters) -> DataFrame:
    """Compute each text's exact log10 probability with the scaled forward algorithm, and its unigram baseline."""

    def score_block(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        routes, emissions, rows = _load_block(batches, len(model.initial))
        token_counts = flat_bytes(routes["counts"])[0].view(np.int64)
        log_frequencies = np.log10(model.frequencies(token_counts))
        is_known = token_counts > 0
        for row in rows:
            symbols, offsets = unpack_sequences(row)
            log_likelihoods = LinearChains(offsets).log_totals(
                model.initial, model.transitions, emissions.take(symbols, axis=0)
            )
            yield {
                "doc_id": row["doc_ids"],
                "trains": np.full(len(log_likelihoods), row["trains"]),
                "n_tokens": row["sizes"],
                "n_known": segment_sums(is_known[symbols], offsets),
                "base_score": segment_sums(
                    log_frequencies[symbols], offsets, np.float64
                ),
                "score": np.minimum(log_likelihoods, 0) / np.log(10),
            }

    blocks = _with_emissions(corpus.sequences, corpus.routes, corpus, counts, model)
    return map_groups(
        blocks.drop("slots"), ["block", "first"], score_block, _SCORES_SCHEMA
    )


def _with_emissions(
    sequences: DataFrame,
    routes: DataFrame,
    corpus: EncodedCorpus,
    counts: DataFrame,
    model: Parameters,
) -> DataFrame:
    """Union the sequences with the routes, adding each route's emission ``weights`` and token ``counts``."""

    def attach_emissions(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The shard's two count rows have a null block, so they sort before its routes.
        head = pa.concat_batches(list(islice(batches, 2)))
        token_counts = flat_bytes(head["counts"].drop_null())[0].view(np.int64)
        expected = (
            flat_bytes(head["expected"].drop_null())[0]
            .view(_WEIGHT_DTYPE)
            .reshape(-1, len(model.initial))
        )
        # Trailing slots may belong to tokens that never occur in the training texts.
        expected = np.pad(expected, [(0, len(token_counts) - len(expected)), (0, 0)])
        emissions = model.emissions(token_counts, expected).astype(_WEIGHT_DTYPE)
        route_batches = chain([head[head["block"].null_count :]], batches)
        for chunk in (
            batch[row_slice]
            for batch in route_batches
            for row_slice in text_slices(batch["slots"])
        ):
            data, offsets = flat_bytes(chunk["slots"])
            slots = data.view(_SLOT_DTYPE)
            offsets = offsets // _SLOT_DTYPE.itemsize
            yield {
                **{name: chunk[name] for name in ("block", "first", "shard", "slots")},
                "weights": binary_array(
                    emissions.take(slots, axis=0), offsets * emissions[0].nbytes
                ),
                "counts": binary_array(
                    token_counts[slots], offsets * token_counts.itemsize
                ),
            }

    count_tables = corpus.shards.drop("hashes"), counts.filter(
        col("shard") != _TRANSITION_SHARD
    ).drop("totals")
    schema = "block long, first long, shard long, slots binary, weights binary, counts binary"
    return union_all(
        [
            sequences,
            map_groups(
                union_all([*count_tables, routes]),
                ["shard", "block"],
                attach_emissions,
                schema,
            ),
        ]
    )


def _load_block(
    batches: Iterator[pa.RecordBatch], states: int
) -> tuple[pa.RecordBatch, np.ndarray, Iterator[dict]]:
    """Return a block's routes, its emission matrix in token order, and its sequence rows."""
    block = pa.concat_batches(list(batches))
    sequences = block[: block["first"].null_count]
    routes = block[block["first"].null_count :]
    return (
        routes,
        flat_bytes(routes["weights"])[0].view(_WEIGHT_DTYPE).reshape(-1, states),
        _rows([sequences]),
    )


def _sum_shard_counts(
    states: int, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    expected = np.zeros((states, 0))
    for batch in batches:
        slots, weights = flat_bytes(batch["slots"])[0].view(_SLOT_DTYPE), flat_bytes(
            batch["weights"]
        )[0].view(_WEIGHT_DTYPE)
        expected = np.pad(
            expected, [(0, 0), (0, max(slots.max() + 1 - expected.shape[1], 0))]
        )
        expected += [
            np.bincount(slots, weights[state::states], expected.shape[1])
            for state in range(states)
        ]
    yield _counts_row(shard, expected.T)


def _counts_row(shard: int, expected: np.ndarray) -> dict:
    totals = expected.ravel() if shard == _TRANSITION_SHARD else expected.sum(axis=0)
    return {
        "shard": [shard],
        "expected": [expected.astype(_WEIGHT_DTYPE).tobytes()],
        "totals": [totals],
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
