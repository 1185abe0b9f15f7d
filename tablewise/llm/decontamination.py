"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window is kept as a fingerprint. Identical windows select the same fingerprint,
so joining documents to the benchmark on fingerprints finds every shared window. Each hit is then expanded to the
surrounding windows, which are verified by exact word comparison. Only built-in Spark expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tablewise.llm.documents import (
    broadcast_if_small,
    inclusive_range,
    let,
    deduplicate_by_id,
    sliding_reduce,
    text_or_empty,
    select_text_columns,
    exclude_ids,
    extract_words,
)
from tablewise.operators.joins import enrich_join, measured_checkpoint
from tablewise.session import checkpoint

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java
# matches single characters with a lookup table, which is three times as fast as testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing scheme in which texts that share ``guarantee`` consecutive words always share a fingerprint."""

    guarantee: int

    @property
    def window(self) -> int:
        """The number of consecutive k-grams from which one fingerprint is selected."""
        return max(self.guarantee // 2, 1)

    @property
    def gram(self) -> int:
        """The number of words in a k-gram."""
        return self.guarantee - self.window + 1

    def fingerprints(self, words: Column) -> Column:
        """Return the zero-based ``position`` and the ``fingerprint`` of each selected k-gram, in order.

        Ties go to the leftmost k-gram. The last few windows extend past the end of the text, which can only add
        candidate hits, and all hits are verified later.
        """

        def select_fingerprints(gram_hashes: Column) -> Column:
            def build_entry(rank: Column) -> Column:
                position = rank.bitwiseAND(_POSITION_MASK).cast("int")
                return struct(
                    lit(self.guarantee).alias("guarantee"),
                    position.alias("position"),
                    get(gram_hashes, position).alias("fingerprint"),
                )

            # Store the position in the low bits of the hash, so that a plain minimum also gives the argmin.
            ranks = transform(
                gram_hashes,
                lambda gram_hash, position: gram_hash.bitwiseAND(~_POSITION_MASK)
                + position,
            )
            return transform(
                array_distinct(sliding_reduce(ranks, self.window, least)), build_entry
            )

        tokens = (
            words if self.gram > 1 else transform(words, lambda word: xxhash64(word))
        )
        return let(sliding_reduce(tokens, self.gram, xxhash64), select_fingerprints)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Find the words in each document that are covered by a window of a benchmark item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case. Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` of word positions, the ``item_ids`` as
    sorted strings, and ``contaminated``: true if at least one word and at least ``threshold_percent`` percent of the
    words match.

    Null and empty texts have no words in either input, and long texts are not truncated. Documents are deduplicated
    with ``deduplicate_by_id``. Items that share an id count as one; items with a null id match words but are not
    listed. An empty benchmark matches nothing, an empty corpus returns no rows, and other columns are ignored.
    """
    corpus = select_text_columns(deduplicate_by_id(docs))
    word_counts = corpus.select(
        "doc_id", regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    index = _BenchmarkIndex(benchmark, window)
    hits = checkpoint(_match_documents(corpus, index).drop("n_words"))
    matched_items = enrich_join(
        hits.select("doc_id", explode("item_sets").alias("item_set")),
        index.items(),
        ["item_set"],
    )
    item_ids_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    defaults = {"n_hit": lit(0), "spans": array(), "item_ids": array()}
    return (
        word_counts.join(
            hits.drop("item_sets").join(item_ids_by_doc, "doc_id"), "doc_id", "left"
        )
        .withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
        .withColumn("contaminated", _is_contaminated(threshold_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _match_documents(
            select_text_columns(docs), _BenchmarkIndex(benchmark, window)
        ).filter(_is_contaminated(threshold_percent)),
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )


def _normalized_words() -> Column:
    return extract_words(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), _WORD_PATTERN
    )


class _BenchmarkIndex:
    """Index from each ``distinct`` benchmark window to its ``item_set``, the id of the set of items containing it.

    All windows of a prompt shared by many items have the same set id. A document that quotes the prompt therefore
    joins to each window and each item once, rather than to every (window, item) pair. The set id is a 128-bit hash
    of the item ids.
    """

    def __init__(self, benchmark: DataFrame, window: int) -> None:
        self.window = window
        self._owned = checkpoint(_item_windows(benchmark, window))
        hash_halves = [
            bit_xor(xxhash64(lit(half), "item_id")).alias(half)
            for half in ("high", "low")
        ]
        self.distinct = checkpoint(
            self._owned.groupBy("words").agg(struct(*hash_halves).alias("item_set"))
        )

    def items(self) -> DataFrame:
        """Return one row per ``item_set`` and member ``item_id``."""
        representative_windows = self.distinct.groupBy("item_set").agg(
            F.min("words").alias("words")
        )
        return measured_checkpoint(
            self._owned.join(representative_windows, "words").drop("words")
        )


def _match_documents(corpus: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    benchmark_windows = index.distinct
    window = index.window
    # Safe to collect: there are at most ``window`` distinct lengths.
    lengths = {
        row[0] for row in benchmark_windows.select(size("words")).distinct().collect()
    }
    schemes = _plan_winnowing_schemes(sorted(lengths | {window}), window)
    hits = checkpoint(_fingerprint_hits(corpus, benchmark_windows, schemes))
    candidates = let(
        _normalized_words(),
        lambda words: _candidate_windows(words, col("hits"), schemes),
    )
    phrases = benchmark_windows.select(
        "item_set", concat_ws(" ", "words").alias("phrase")
    )
    return (
        corpus.join(broadcast_if_small(hits), "doc_id")
        .select("doc_id", inline(candidates))
        .join(broadcast_if_small(phrases), "phrase")
        .groupBy("doc_id", "n_words")
        .agg(
            _merge_windows(sort_array(collect_set(struct("start", "end")))).alias(
                "spans"
            ),
            collect_set("item_set").alias("item_sets"),
        )
        .withColumn(
            "n_hit",
            aggregate(
                "spans",
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        )
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        last_start = greatest(size(words) - (window - 1), least(size(words), lit(1)))
        return transform(
            inclusive_range(1, last_start), lambda start: F.slice(words, start, window)
        )

    item_id = col("item_id").cast("string")
    return benchmark.select(
        item_id, explode(let(_normalized_words(), build_windows)).alias("words")
    ).distinct()


def _plan_winnowing_schemes(
    lengths: Sequence[int], window: int
) -> dict[Winnowing, list[int]]:
    """Group window lengths by winnowing scheme. Short items share a few schemes, each halving the guarantee."""
    schemes = {}
    for length in lengths:
        guarantee = window
        while guarantee > length:
            guarantee //= 2
        schemes.setdefault(Winnowing(guarantee), []).append(length)
    return schemes


def _fingerprint_hits(
    corpus: DataFrame, wanted: DataFrame, schemes: Mapping[Winnowing, list[int]]
) -> DataFrame:
    """Find the positions in each document that match the first fingerprint of a benchmark window in ``wanted``."""
    first_fingerprints = [
        when(
            size("words").isin(lengths),
            scheme.fingerprints(col("words"))[0]["fingerprint"],
        )
        for scheme, lengths in schemes.items()
    ]
    benchmark_fingerprints = checkpoint(
        wanted.select(coalesce(*first_fingerprints).alias("fingerprint")).distinct()
    )
    doc_fingerprints = let(
        _normalized_words(),
        lambda words: concat(*[scheme.fingerprints(words) for scheme in schemes]),
    )
    return (
        corpus.select("doc_id", inline(doc_fingerprints))
        .join(broadcast_if_small(benchmark_fingerprints), "fingerprint", "left_semi")
        .groupBy("doc_id")
        .agg(collect_list(struct("guarantee", "position")).alias("hits"))
    )


def _candidate_windows(
    words: Column, hits: Column, schemes: Mapping[Winnowing, list[int]]
) -> Column:
    """Return the document windows whose first fingerprint could be one of the hits."""

    def build_candidates(scheme: Winnowing, length: int) -> Column:
        def get_start_positions(hit: Column) -> Column:
            first_start = greatest(hit["position"] - (scheme.window - 1), lit(0))
            return inclusive_range(
                first_start, least(hit["position"], size(words) - length)
            )

        def build_window(start: Column) -> Column:
            phrase = concat_ws(
                " ", *[get(words, start + offset) for offset in range(length)]
            ).alias("phrase")
            n_words = size(words).cast("long").alias("n_words")
            return struct(
                n_words, start.alias("start"), (start + length).alias("end"), phrase
            )

        scheme_hits = F.filter(hits, lambda hit: hit["guarantee"] == scheme.guarantee)
        return transform(
            array_distinct(flatten(transform(scheme_hits, get_start_positions))),
            build_window,
        )

    return concat(
        *[
            build_candidates(scheme, length)
            for scheme, lengths in schemes.items()
            for length in lengths
        ]
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into maximal spans, in time linear in their total word count."""

    def build_spans(covered: Column) -> Column:
        run_starts = F.filter(
            covered, lambda position, i: ~get(covered, i - 1).eqNullSafe(position - 1)
        )
        run_ends = F.filter(
            covered, lambda position, i: ~get(covered, i + 1).eqNullSafe(position + 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    positions = flatten(
        transform(windows, lambda span: sequence(span["start"], span["end"] - 1))
    )
    return let(array_distinct(positions), build_spans)
