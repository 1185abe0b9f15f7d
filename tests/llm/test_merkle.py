"""Test manifests against in-memory Merkle trees. All rows and their modifications are synthetic."""

import pytest

from tablewise.llm import reports
from tablewise.llm.merkle import read_manifest, write_manifest
from tests.llm import brute_force
from tests.support import assert_rows_equal, table

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Covers a single leaf, full tree levels and overflow by one node. The last two sources sort differently in UTF-16.
DOC_COUNTS_BY_SOURCE = {
    None: 3,
    "": 1,
    "full": 16,
    "over": 17,
    "hot": 257,
    "￮": 2,
    "🙂": 9,
}
ROWS = [
    (i * 37 % 1009 - 500, source, None if i % 7 else "dé", i, f"text é {i}")
    for i, source in enumerate(
        name for name, size in DOC_COUNTS_BY_SOURCE.items() for _ in range(size)
    )
]


@pytest.mark.parametrize("fan_out", [2, 7, 16])
def test_roots_and_proofs_match_reference_tree(spark, tmp_path, as_if_large, fan_out):
    rows = [row for row in ROWS if fan_out > 2 or row[1] != "hot"]
    rows += [
        rows[0],
        (rows[0][0], None, None, None, None),
        (None, "over", None, None, ""),
    ]
    manifest = write_manifest(
        table(spark, DOCUMENT_SCHEMA, rows), str(tmp_path), fan_out
    )
    expected = brute_force.manifest(rows, fan_out)
    assert_rows_equal(read_manifest(spark, str(tmp_path)).proofs(), expected)
    assert_rows_equal(
        manifest.subroots(),
        {(source, subroot) for _, source, _, subroot, _, _ in expected},
    )
    assert manifest.root == expected[0][4]


def test_detects_changed_missing_and_added_rows(spark, tmp_path):
    unchanged, changed, moved, missing = ROWS[2:6]
    manifest = write_manifest(
        table(spark, DOCUMENT_SCHEMA, [unchanged, changed, moved, missing]),
        str(tmp_path),
    )
    added = (9999, *unchanged[1:])
    updated_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            unchanged,
            (*changed[:4], "other"),
            (moved[0], "elsewhere", *moved[2:]),
            added,
        ],
    )
    expected = [
        (unchanged[0], True, True),
        (changed[0], False, True),
        (moved[0], False, True),
        (missing[0], False, False),
    ]
    assert_rows_equal(
        manifest.verify(updated_df).selectExpr(
            "doc_id", "verified", "folded_root IS NOT NULL"
        ),
        expected,
    )
    assert_rows_equal(
        manifest.unlisted(updated_df).select("doc_id"),
        [(changed[0],), (moved[0],), (9999,)],
    )


def test_single_document_root_equals_leaf_hash(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, ROWS[:1]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    leaf = brute_force.leaf(ROWS[0])
    empty_proof_hash = brute_force.hex_digest("")
    assert_rows_equal(
        reports.merkle_manifest(spark, str(tmp_path), f"{tmp_path}/manifest"),
        brute_force.manifest(ROWS[:1]),
    )
    assert_rows_equal(
        reports.manifest_audit(spark, str(tmp_path)),
        [(ROWS[0][0], leaf, leaf, leaf, empty_proof_hash, leaf, True)],
    )
