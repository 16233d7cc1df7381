"""Test Merkle manifests against a pure-Python reference tree built level by level."""

from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from fieldobs.llm.manifest import Manifest, build_manifest, folded_root
from fieldobs.llm.queries import MANIFEST_COLUMNS, verify_documents
from fieldobs.llm.workers import create_small_dataframe
from tests.building import MANY_PARTITIONS, settings
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, executed_plan

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest(rows, arity):
    """Yield each row with its leaf hash, subtree root, Merkle root and inclusion proof."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            reference_leaf_hash(row),
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in members], arity)
        for members in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for members, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, reference_leaf_hash(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(members, proofs)
        )


def reference_verification(rows, transform):
    """Yield the expected ``verify_documents`` output when ``transform`` is applied to each received row."""
    for row, leaf, subroot, root, proof in reference_manifest(rows, 8):
        node_hash = reference_leaf_hash(transform(row))
        for left, right in proof:
            node_hash = digest(left, node_hash, right)
        yield row[0], leaf, subroot, root, digest(
            *map("".join, proof)
        ), node_hash, node_hash == root


def generate_rows(sizes):
    rng = Random(0)
    languages = [language for language, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 5000), len(languages))
    return [
        (
            doc_id,
            rng.choice([None, "", "ä"]),
            language,
            doc_id % 3 or None,
            rng.choice(EDGE_CASE_TEXTS),
        )
        for doc_id, language in zip(ids, languages)
    ]


def assert_proofs_match_reference(spark, rows, arity):
    docs = create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "1 AS leaf", "1 AS node", "1 AS subtree"
    )
    manifest = build_manifest(docs, MANIFEST_COLUMNS, within="lang", arity=arity)
    actual = [
        (*row[:4], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    expected = [(row[0], *rest) for row, *rest in reference_manifest(rows, arity)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert manifest.root == expected[0][3]


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [
        ({"en": 1}, 8),
        ({None: 8}, 8),
        ({"en": 9}, 8),
        ({"en": 1, "de": 1}, 8),
        (
            {
                None: 1,
                "": 64,
                "en": 65,
                "\U0001f426": 2,
                "￮": 9,
                **dict.fromkeys("abcd", 1),
            },
            8,
        ),
        ({"en": 28, "de": 1, "fr": 3, "es": 10}, 3),
    ],
)
def test_proofs_match_reference(spark, sizes, arity):
    assert_proofs_match_reference(spark, generate_rows(sizes), arity)


def test_deep_tree_with_duplicate_rows_and_ids_across_many_partitions_without_broadcast(
    spark,
):
    rows = generate_rows({"en": 150, None: 3, "de": 1})
    rows += [rows[0]] * 120 + [
        (rows[1][0], "other", "en", 1, "long " * 300_000),
        (None,) * 5,
        (None,) * 5,
    ]
    with settings(
        spark, MANY_PARTITIONS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_proofs_match_reference(spark, rows, 2)


def test_tampered_rows_produce_different_root(spark):
    rows = generate_rows({"en": 70, None: 9, "de": 1})

    def tamper(row):
        return (*row[:4], row[4] and row[4].replace("x", "y"))

    received = create_small_dataframe(spark, [tamper(row) for row in rows], SCHEMA)
    expected = sorted(reference_verification(rows, tamper))
    assert (
        sorted_rows(
            verify_documents(create_small_dataframe(spark, rows, SCHEMA), received)
        )
        == expected
    )
    assert {row[-1] for row in expected} == {True, False}


def test_saved_manifest_verifies_duplicate_ids_and_rejects_unknown_rows(
    spark, tmp_path
):
    rows = [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (2, None), (3, "")]
    build_manifest(
        create_small_dataframe(spark, rows, "doc_id long, text string"),
        ["doc_id", "text"],
    ).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    unknown_rows = [(1, "c"), (None, "d"), (2, ""), (3, None), (4, "a")]
    result = manifest.verify(
        create_small_dataframe(spark, rows + unknown_rows, "doc_id long, text string")
    )
    assert sorted_rows(result.filter("verified"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    rejected = result.filter("NOT verified").selectExpr("doc_id", "folded_root IS NULL")
    assert sorted_rows(rejected) == [
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert set(
        sorted_rows(manifest.proofs().select(folded_root(col("leaf"), col("proof"))))
    ) == {(manifest.root,)}


def reference_diff(before, after):
    added = Counter(after) - Counter(before)
    removed = Counter(before) - Counter(after)
    for doc_id in {row[0] for row in added + removed}:
        in_before, in_after = (
            any(row[0] == doc_id for row in snapshot) for snapshot in (before, after)
        )
        counts = (
            sum(count for row, count in delta.items() if row[0] == doc_id)
            for delta in (added, removed)
        )
        yield doc_id, *counts, (
            "changed" if in_before and in_after else "added" if in_after else "removed"
        )


def test_audit_and_manifest_diff_report_added_removed_and_changed_rows(spark):
    rng, columns = Random(0), ["doc_id", "text"]
    before, after = (
        [(rng.choice([None, *range(30)]), rng.choice([None, ""])) for _ in range(45)]
        for _ in "ab"
    )
    before_df, after_df = (
        create_small_dataframe(spark, rows, "doc_id long, text string")
        for rows in (before, after)
    )
    baseline = build_manifest(before_df, columns)
    expected = Counter(reference_diff(before, after))
    assert {row[-1] for row in expected} == {"added", "removed", "changed"}
    assert (
        Counter(
            sorted_rows(
                baseline.audit(after_df.selectExpr("*", "1 AS leaf", "1 AS had"))
            )
        )
        == expected
    )
    assert (
        Counter(sorted_rows(build_manifest(after_df, columns).changes_since(baseline)))
        == expected
    )
    assert Counter(sorted_rows(baseline.audit(after_df.limit(0)))) == Counter(
        reference_diff(before, [])
    )
    assert (
        baseline.audit(before_df).isEmpty()
        and baseline.changes_since(baseline).isEmpty()
    )
    assert "Exchange" not in executed_plan(baseline.changes_since(baseline))
    with pytest.raises(ValueError, match="same columns"):
        baseline.changes_since(replace(baseline, columns=["text"]))


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    docs = create_small_dataframe(spark, generate_rows({"en": 1}), SCHEMA)
    manifest = build_manifest(docs.limit(0), MANIFEST_COLUMNS, within="lang")
    assert (manifest.root, manifest.proofs().count()) == (None, 0)
    assert sorted_rows(manifest.verify(docs), "verified") == [(False,)]
