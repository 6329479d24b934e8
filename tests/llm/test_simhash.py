"""Tests for SimHash fingerprints and the trie join against brute-force reference implementations."""

import re
import string

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    brute_force_components,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tickerlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tickerlake.llm.trie_join import find_trie_links


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


@pytest.mark.parametrize(
    ("distance", "subtree_leaves"), [(3, 1 << 15), (3, 150), (6, 1 << 15)]
)
def test_trie_join_components_match_brute_force(spark, distance, subtree_leaves):
    rng = np.random.default_rng(distance)
    values = [0, 2**63, 2**64 - 1, *rng.integers(0, 2**64, 400, np.uint64).tolist()]
    for step in range(1200):
        # A third of the values cluster around one fingerprint; the rest form chains.
        base = values[5] if step % 3 == 0 else values[rng.integers(len(values))]
        values.append(
            base
            ^ sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, 9), replace=False)
            )
        )
    fingerprints = np.unique(np.array(values, np.uint64))
    signed = fingerprints.view(np.int64).tolist()

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for a, b in find_trie_links(fingerprints_df, distance, subtree_leaves).collect():
        adjacency[signed.index(a), signed.index(b)] = True
    assert (
        brute_force_components(adjacency | adjacency.T).tolist()
        == brute_force_components(
            within_hamming_distance(fingerprints, distance)
        ).tolist()
    )


def test_groups_near_duplicates(spark):
    original = generate_text(1, 800).split()
    texts = [
        " ".join(original[:i] + ["edited"] + original[i + 1 :])
        for i in range(0, 800, 40)
    ]
    texts += [
        "ONE",
        "one\x0b",
        "one two",
        "É a b",
        "é A B",
        "a\xa0b c",
        "x x x x y",
        None,
        "",
        generate_text(2, 800),
    ]
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    components = brute_force_components(
        within_hamming_distance(fingerprints, 3)
    ).tolist()
    assert len(set(components)) < len(set(fingerprints.tolist()))

    actual = near_duplicate_groups(documents(spark, list(enumerate(texts)))).collect()
    assert_same_rows(
        actual,
        [
            (i, f"{value:016x}", components[i])
            for i, value in enumerate(fingerprints.tolist())
        ],
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    fingerprints = [reference_simhash(row[1]) for row in rows]
    expected = [
        (row[0], f"{value:016x}", row[0] if value else 1)
        for row, value in zip(rows, fingerprints)
    ]
    assert_same_rows(near_duplicate_groups(docs).collect(), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    non_blank_rows = {row for row, value in zip(rows, fingerprints) if value}
    assert_same_rows(
        [row[:4] for row in deduplicated_df.collect()], [rows[0], *non_blank_rows]
    )


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(drop_near_duplicates(documents(session, [(1, "text")])))
    assert plan[: plan.index("Scan")].count("Exchange") == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
