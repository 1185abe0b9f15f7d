"""Test duplicate key detection against a dict-based reference, with single-stage and multi-stage shuffles."""

from collections import defaultdict

import numpy as np
import pytest

from tablewise.llm import census
from tests.llm.corpora import collect_by_id
from tests.support import table

FIELDS = ["key", "doc_id", "place", "value"]


@pytest.mark.parametrize("differing_in", [None, "value", "doc_id"])
@pytest.mark.parametrize("fan_out", [4, 2048])
def test_finds_duplicate_and_hot_key_positions(
    spark, monkeypatch, differing_in, fan_out
):
    monkeypatch.setattr(census, "MAX_FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    rows_by_key = defaultdict(list)
    expected = defaultdict(lambda: ([], []))
    keys = np.append(rng.integers(0, 6, 2000), rng.integers(6, 1500, 2000)).tolist()
    rows = [
        (key, 7 if key == 0 else pos % 90, pos, int(pos % 1999 == 0))
        for pos, key in enumerate(keys)
    ]
    for row in rows:
        rows_by_key[row[0]].append(row)
    for key_rows in rows_by_key.values():
        if len({row[FIELDS.index(differing_in or "place")] for row in key_rows}) > 1:
            for _, doc_id, pos, _ in key_rows:
                expected[doc_id][len(key_rows) > 100].append(pos)

    def extract_occurrences(batches):
        for batch in batches:
            keys, doc_ids, positions, values = (
                column.to_numpy() for column in batch.columns
            )
            yield census.Occurrences(keys, doc_ids, positions, values.astype(np.uint64))

    input_df = table(
        spark, ", ".join(f"{name} long" for name in FIELDS), rows
    ).repartition(40, "place")
    actual = collect_by_id(
        census.find_duplicate_key_positions(
            input_df,
            extract_occurrences,
            30 * census.ENTRIES_PER_BUCKET,
            differing_in,
            100,
        )
    )
    positions = {
        n: [sorted(part) for part in np.split(row["places"], [row["n_hot"]])]
        for n, row in actual.items()
    }
    assert positions == {
        doc_id: [sorted(hot), sorted(cold)] for doc_id, (cold, hot) in expected.items()
    }


@pytest.mark.parametrize("buckets", [1000, 10**6, 10**8])
def test_blob_count_and_size_are_bounded_for_any_bucket_count(buckets):
    indices = np.arange(census.ENTRIES_PER_BUCKET)
    [entries] = census._entry_batches(
        [census.Occurrences(indices, indices // 100, indices % 100)], buckets
    )
    blobs = census._partition_entries(
        entries, None, census._shuffle_group_sizes(buckets)[0]
    )["blob"]
    assert len(blobs) <= census.MAX_FAN_OUT and blobs.nbytes < 12 * len(entries)
