"""Tests for SimHash, the trie join and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import hamming_trie, simhash
from skyledger.llm.components import connected_components
from skyledger.llm.hamming_trie import HammingTries
from skyledger.llm.subtries import assign_jobs
from tests.builders import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(edges: list[tuple]) -> set[frozenset]:
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_mutated_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def generate_near_duplicate_fingerprints(count: int, noise: float) -> list[int]:
    """Simulate distinct fingerprints for edits of one text; only near-zero-weight bits flip."""
    rng = np.random.default_rng(0)
    bit_weights = rng.normal(size=64) + rng.normal(scale=noise, size=(count, 64))
    return np.unique(np.packbits(bit_weights > 0, axis=1).view(np.int64)).tolist()


@settings(max_examples=60)
@given(st.integers(2, 150), st.integers(0, 8), st.integers())
def test_trie_join_yields_each_pair_within_distance_once(count, max_distance, seed):
    fingerprints = generate_mutated_fingerprints(count, seed)
    leaves = fingerprints[::2] + fingerprints[1::2]
    tries = HammingTries(
        np.array(leaves, np.uint64), np.array([0, len(fingerprints[::2])])
    )
    batches = tries.join(tries.roots[[0, 0, 1]], tries.roots[[0, 1, 1]], max_distance)
    actual = [
        tuple(sorted((leaves[a], leaves[b])))
        for batch in batches
        for a, b in zip(*batch)
    ]
    assert sorted(actual) == find_pairs_within_distance(fingerprints, max_distance)


@pytest.mark.parametrize("budget", [1, 2, 4])
@pytest.mark.parametrize("noise", [0.2, 0.4, 0.6])
def test_pruning_connected_nodes_preserves_components(monkeypatch, budget, noise):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 64)
    fingerprints = sorted(
        value % 2**64 for value in generate_near_duplicate_fingerprints(400, noise)
    )
    labels = HammingTries(np.array(fingerprints, np.uint64), np.array([0])).classes(
        budget
    )
    edges = [
        (fingerprints[leaf], fingerprints[label])
        for leaf, label in enumerate(labels)
        if leaf != label
    ]
    assert classes(edges) == classes(find_pairs_within_distance(fingerprints, budget))


@pytest.mark.parametrize(("mean_leaves", "part_leaves"), [(64, 2048), (1e-4, 6)])
def test_spanning_edges_preserve_components_for_any_trie_partitioning(
    spark, monkeypatch, as_if_large, mean_leaves, part_leaves
):
    monkeypatch.setattr(simhash, "MEAN_LEAVES", mean_leaves)
    monkeypatch.setattr(simhash, "PART_LEAVES", part_leaves)
    fingerprints = (
        np.array(generate_mutated_fingerprints(500, 1), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges_df = simhash.find_spanning_edges(
        table(spark, "fingerprint bigint", list(zip(fingerprints * 2))), 4
    )
    assert classes(collect_tuples(edges_df)) == classes(
        find_pairs_within_distance(fingerprints, 4)
    )


def test_splitting_skewed_subtrie_reduces_replication_and_colocates_matching_pairs(
    spark,
):
    fingerprints = generate_near_duplicate_fingerprints(1200, 0.4)
    assignments = collect_tuples(
        assign_jobs(
            table(spark, "fingerprint bigint", list(zip(fingerprints))), [0], 4, 10
        )
    )
    jobs = {value: set() for value in fingerprints}
    for *job, value in assignments:
        jobs[value].add(tuple(job))
    pairs = find_pairs_within_distance(fingerprints, 4)
    assert pairs and all(jobs[left] & jobs[right] for left, right in pairs)
    unsplit_assignment_count = len(fingerprints) ** 2 / 10
    assert len(assignments) < unsplit_assignment_count / 4


def test_splitting_subtries_preserves_near_duplicate_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_LEAVES", 4)
    fingerprints = generate_near_duplicate_fingerprints(700, 0.4)
    edges_df = simhash.find_spanning_edges(
        table(spark, "fingerprint bigint", list(zip(fingerprints))), 2
    )
    expected = classes(find_pairs_within_distance(fingerprints, 2))
    assert classes(collect_tuples(edges_df)) == expected and len(expected) > 1


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 300)]
        + [(-1, -2)]
    )
    actual = collect_tuples(
        connected_components(table(spark, "one bigint, other bigint", edges)).table
    )
    assert (
        classes(actual) == classes(edges)
        and len({component for _, component in actual}) == 3
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two\x0bTHREE",
        "one  two three",
        "a b c d e",
        generate_text(40_000),
    ]
    texts += [
        f"{generate_text(300, n % 9)} {generate_text(n % 7, n)}" for n in range(90)
    ]
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    edges = [(fp, fp) for fp in fingerprints] + find_pairs_within_distance(
        fingerprints, 4
    )
    min_doc_ids = {
        fp: min(map(fingerprints.index, group))
        for group in classes(edges)
        for fp in group
    }
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    actual = [
        (value % 2**64, component)
        for _, value, component in collect_sorted_tuples(groups_df)
    ]
    assert actual == [(fp, min_doc_ids[fp]) for fp in fingerprints] and len(
        set(min_doc_ids.values())
    ) < len(min_doc_ids)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    a, b, c = (generate_text(500, seed) for seed in range(3))
    rows = [
        (3, a + " more"),
        (4, a),
        (5, b),
        (5, b),
        (None, c),
        (None, c),
        (7, None),
        (6, " "),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (3, a + " more"),
        (5, b),
        (6, " "),
    ]
