"""Score documents with a hidden Markov language model trained on the corpus itself.

The model grows with the corpus: every training token, however rare or long, has its own emission probability in each
state. No vocabulary-sized data is broadcast or collected to the driver.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tablewise.functions.columns import is_true
from tablewise.llm.documents import deduplicate_by_id, select_text_columns
from tablewise.llm.hidden_markov import (
    Parameters,
    compute_expected_counts,
    init_expected_counts,
    scores,
    vocabulary_size,
)
from tablewise.llm.vocabulary import encode_corpus
from tablewise.session import checkpoint, interim_tables, overridden

# Each iteration is materialized, so Spark can delete its shuffle files immediately instead of several iterations later.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. ``block_tokens`` and ``shard_tokens`` limit per-task memory and affect only rounding."""

    states: int = 8
    passes: int = 5
    seed: int = 0
    block_tokens: int = 10_000_000
    shard_tokens: int = 100_000

    def __post_init__(self) -> None:
        if (
            min(self.states, self.block_tokens, self.shard_tokens) < 1
            or min(self.passes, self.seed) < 0
        ):
            raise ValueError(
                "A model needs states, blocks and shards, and no negative passes or seed."
            )


def score_with_language_model(
    docs: DataFrame, is_training: Column, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Tokens are ASCII-lowercased words followed by one end-of-text token. Returns ``doc_id``, ``trains``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, and two log10 probabilities of the text: ``score`` under the
    model, and ``base_score`` under a unigram baseline with add-0.5 smoothing.

    A null or empty text has only the end-of-text token, and a long text is scored as a single sequence. A null
    ``is_training`` is treated as false; without training data, every token is unknown. Duplicate texts count once per
    occurrence, but the input is deduplicated with ``deduplicate_by_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    flagged_docs = select_text_columns(
        deduplicate_by_id(docs), is_true(is_training).alias("trains")
    )
    with overridden(spark, _SHUFFLE_CLEANUP_CONF), interim_tables(
        spark, "tokens"
    ) as store, ExitStack() as counts_stack:
        corpus = encode_corpus(
            flagged_docs, store, config.block_tokens, config.shard_tokens
        )
        n_tokens, n_distinct = vocabulary_size(corpus)

        def update_model(expected_counts: DataFrame) -> tuple[DataFrame, Parameters]:
            """Materialize the new counts, delete the previous iteration's, and re-estimate the parameters."""
            with counts_stack.pop_all():
                counts = counts_stack.enter_context(interim_tables(spark, "counts"))(
                    expected_counts
                )
            return counts, Parameters.of(counts, config.states, n_tokens, n_distinct)

        model = update_model(init_expected_counts(corpus, config.states, config.seed))
        for _ in range(config.passes):
            model = update_model(compute_expected_counts(corpus, *model))
        count_columns = (
            "n_tokens",
            "n_known",
            lit(n_tokens).cast("long").alias("train_tokens"),
        )
        return checkpoint(
            scores(corpus, *model).select(
                "doc_id", "trains", *count_columns, "base_score", "score"
            )
        )
