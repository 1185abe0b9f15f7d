"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np

from tests.llm.corpora import words

Corpus = Mapping[int, str | None]


def windows(symbols: Sequence, size: int) -> list:
    symbols = symbols if isinstance(symbols, bytes) else tuple(symbols)
    return [symbols[start : start + size] for start in range(len(symbols) - size + 1)]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spans(positions: Collection[int]) -> list[dict]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def repeated_bytes(corpus: Corpus, size: int) -> dict[int, dict]:
    seen, rows = set(), {}
    for doc_id in sorted(corpus):
        data, removed = (corpus[doc_id] or "").encode(), set()
        for start, window in enumerate(windows(data, size)):
            if window in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        retained_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": spans(removed),
            "kept": retained_bytes,
        }
    return rows


def repeated_words(corpus: Corpus, size: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(corpus):
        ngrams = windows(words(corpus[doc_id]), size)
        removed[doc_id] = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(size)
        }
        seen.update(ngrams)
    return removed


def remaining_words(text: str | None, removed_positions: Collection[int]) -> list[str]:
    return [
        word
        for position, word in enumerate(words(text))
        if position not in removed_positions
    ]


def similar(
    corpus: Corpus, size: int = 5, threshold: str = "0.8"
) -> dict[tuple[int, int], Fraction]:
    """Return the Jaccard similarity of each document pair that meets the threshold."""
    shingles = {
        doc_id: set(windows(words(text), min(size, len(words(text)))))
        for doc_id, text in corpus.items()
        if words(text)
    }
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    jaccard = {
        (a, b): Fraction(n, len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlap_counts.items()
    }
    return {
        pair: value for pair, value in jaccard.items() if value >= Fraction(threshold)
    }


def components(
    nodes: Collection[int], edges: Collection[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def classes(
    corpus: Corpus, size: int = 5, threshold: str = "0.8"
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and its degree in the similarity graph."""
    edges = similar(corpus, size, threshold)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return {
        doc_id: (cluster_id, degrees[doc_id])
        for doc_id, cluster_id in components(corpus, edges).items()
    }


def text_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated = {
        start + i
        for start, ngram in enumerate(windows(tokens, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def contamination(
    corpus: Corpus, benchmark_items: Collection[tuple], size: int = 13
) -> dict[int, dict]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram, rows = defaultdict(set), {}
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(size, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpus.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_hit": len(matched_positions),
            "spans": spans(matched_positions),
            "item_ids": sorted(map(str, matched_item_ids - {None})),
            "contaminated": bool(matched_positions)
            and 20 * len(matched_positions) >= len(tokens),
        }
    return rows


def unigram_scores(corpus: Corpus, training_ids: Collection[int]) -> dict[int, dict]:
    tokens_by_doc = {
        doc_id: [*words(ascii_lower(text)), None] for doc_id, text in corpus.items()
    }
    counts = Counter(
        token for doc_id in training_ids for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    return {
        doc_id: {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        }
        for doc_id, tokens in tokens_by_doc.items()
    }


def runs(text: str | None, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by comparing the text with itself at every lag."""
    token_ids = np.unique(np.array(words(text), object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(token_ids) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(
                np.concatenate(
                    [[False], token_ids[period:] == token_ids[:-period], [False]]
                )
            )
        )
        starts = bounds[::2]
        lengths = bounds[1::2] - bounds[::2] + period
        is_run = lengths >= max(min_words, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed_words(
    text: str | None, repeats: Collection[tuple[int, int, int]]
) -> list[str]:
    return remaining_words(
        text,
        {
            i
            for start, size, period in repeats
            for i in range(start + period, start + size)
        },
    )


def hex_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: Sequence) -> str:
    return hex_digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    leaves: Sequence[str], fan_out: int
) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    level, proofs, leaves_per_node = list(leaves), [[] for _ in leaves], 1
    while len(level) > 1:
        groups = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, slot = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                {
                    "before": "".join(groups[parent][:slot]),
                    "after": "".join(groups[parent][slot + 1 :]),
                }
            )
        level, leaves_per_node = [
            hex_digest(*siblings) for siblings in groups
        ], leaves_per_node * fan_out
    return level[0], proofs


def manifest(rows: Collection[Sequence], fan_out: int = 16) -> list[tuple]:
    """Return (ID, source, leaf, subroot, root, proof) for each row. Input rows must start with ID and source."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([leaf(row) for row in rows_by_source[source]], fan_out)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[0], source, leaf(row), subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def deduplicate_lines(
    corpus: Corpus, min_documents: int = 2, min_characters: int = 10
) -> list[tuple]:
    """Return (ID, line count, dropped line count, deduplicated text) for each document."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in corpus.items()}
    index = defaultdict(set)
    for doc_id, lines in doc_lines.items():
        for line in lines:
            index[normalize(line)].add(doc_id)
    min_ids = {
        k: min(ids)
        for k, ids in index.items()
        if len(k) >= min_characters and len(ids) >= min_documents
    }
    retained = {
        n: [line for line in lines if min_ids.get(normalize(line), n) == n]
        for n, lines in doc_lines.items()
    }
    return [
        (
            n,
            len(doc_lines[n]),
            len(doc_lines[n]) - len(retained[n]),
            "\n".join(retained[n]),
        )
        for n in corpus
    ]


def forward_backward(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> tuple:
    """Return one sequence's log-likelihood, marginals and expected transition counts using scaled forward-backward."""
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.ones(len(emissions))
    for step in range(len(emissions)):
        forward[step] *= forward[step - 1] @ transitions if step else initial
        scales[step] = forward[step].sum()
        forward[step] /= scales[step]
    for step in reversed(range(1, len(emissions))):
        backward[step - 1] = (
            transitions @ (emissions[step] * backward[step]) / scales[step]
        )
    expected_transitions = transitions * (
        forward[:-1].T @ (emissions * backward / scales[:, None])[1:]
    )
    return np.log(scales).sum(), forward * backward, expected_transitions


def line_features(text: str) -> list[list[float]]:
    rows = []
    lines = [
        [word.encode() for word in words(line)]
        for line in text.split("\n")
        if words(line)
    ]
    for i, tokens in enumerate(lines):
        joined = b"".join(tokens)
        char_classes = (
            rb"[A-Z]",
            rb"[0-9]",
            rb"[.,;:]",
            rb"[!?]",
            rb"[#$%&*+/<=>@\\^_`{|}~]",
        )
        char_features = [
            math.sqrt(len(re.findall(pattern, joined)) / len(joined))
            for pattern in char_classes
        ]
        sizes = [
            min(math.log10(len(tokens)) / 2, 1),
            min(len(joined) / len(tokens) / 20, 1),
        ]
        counts = [
            sum(len(word) <= 3 for word in tokens),
            sum(a == b for a, b in zip(tokens, tokens[1:])),
            len(set(tokens)),
        ]
        rows.append(
            [
                *char_features,
                *sizes,
                *(n / len(tokens) for n in counts),
                joined[-1] in b".!?",
                tokens in lines[:i],
            ]
        )
    return rows
