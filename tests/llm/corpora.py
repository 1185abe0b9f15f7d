"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Edge cases for tokenization, line splitting and byte encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "one",
    "It's  we'll\n\n they'RE 12 345,6 \n x   y   z　\x85 \x1c\x1f \n",
    "Ünï çödé ΣΑΣ İı 日本語 🙂🙂 é � \U000e0041",
    "a  <|endoftext|>b\n\n<|endoftext|><|endoftext|> <|endoftext| c",
    "nul\x00in a\x00\x00 word",
    "a" * 700,
    "ab " * 300,
    "\n".join(["the same line again and again"] * 30),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random lowercase words with occasional periods and line breaks."""
    syllables = ["ka", "lo", "mé", "nu", "ri", "sa", "te", "vo", "wi", "zu"]
    sampled_words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [50, 4, 1])[0]
            for word in sampled_words
        ).rstrip(" .\n")
        + "."
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), min(n_edits, len(tokens))):
        tokens[position] = f"x{rng.randrange(1000)}"
    return " ".join(tokens)


def make_corpus_with_duplicates(seed: int, size: int = 120) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared passages, small-vocabulary texts and edge cases, with shuffled IDs."""
    rng = random.Random(seed)
    passages, texts = [random_text(rng, n_words) for n_words in (12, 13, 14, 30, 60)], [
        random_text(rng, 80)
    ]
    while len(texts) < size:
        text_factories = [
            lambda: random_text(rng, rng.randrange(1, 150)),
            lambda: rng.choice(texts),
            lambda: replace_random_words(rng, rng.choice(texts), rng.randrange(1, 4)),
            lambda: " ".join(
                rng.sample(
                    [random_text(rng, 9), random_text(rng, 20), *passages],
                    rng.randrange(1, 5),
                )
            ),
            lambda: " ".join(
                rng.choices(["a", "bb"], [6, 1], k=rng.randrange(10, 120))
            ),
            lambda: rng.choice(texts).replace(" ", "\t ")[rng.randrange(40) :],
        ]
        texts.append(rng.choice(text_factories)())
    texts += EDGE_CASE_TEXTS
    doc_ids = [*rng.sample(range(-500, 500), len(texts) - 2), -(2**63), 2**63 - 1]
    rng.shuffle(doc_ids)
    return dict(zip(doc_ids, texts))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, using the mapping's keys or sequential IDs starting at 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(spark, "doc_id long, text string", rows).repartition(3)


def load_sample_texts(
    data_dir: str, table_name: str = "documents"
) -> dict[int, str | None]:
    """Load the texts of a sample table, keyed by its first column."""
    sample_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(sample_table[0].to_pylist(), sample_table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}
