"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from salesmart.llm.anchors import link_fingerprints
from salesmart.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
    split_words,
)
from tests.support import make_df, collect_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def find_near_duplicate_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def generate_near_duplicate_chain():
    words = generate_text("drift", 400).split()
    for step in range(40):
        words[step * 9] = f"edit{step}"
        yield 100 + step, " ".join(words).upper() if step % 2 else " ".join(words)


def test_groups_match_reference_for_edge_cases_and_near_duplicate_chain(
    spark, as_if_large
):
    texts = [*make_edge_case_texts(), *generate_near_duplicate_chain()]
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    values = {bits for _, bits in hashed}
    components = find_connected_components(values, find_near_duplicate_pairs(values, 4))
    assert max(map(len, components.values())) > 5
    expected = [
        (
            i,
            bits,
            min(
                (j for j, b in hashed if b in components[bits] and j is not None),
                default=None,
            ),
        )
        for i, bits in hashed
    ]
    result = group_near_duplicates(documents(spark, texts))
    actual = collect_rows(result.select("doc_id", "fingerprint", "component_id"))
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_anchors_link_pairs_for_any_split_of_differing_bits_across_halves(
    spark, distance
):
    rng, values = random.Random(distance), set()
    for n_low_bits in range(6):
        for n_high_bits in range(6 - n_low_bits):
            for _ in range(25):
                flipped_bits = rng.sample(range(32), n_low_bits) + rng.sample(
                    range(32, 64), n_high_bits
                )
                value = rng.getrandbits(64)
                values |= {
                    to_signed_int64(value),
                    to_signed_int64(value ^ sum(1 << bit for bit in flipped_bits)),
                }
    edges = link_fingerprints(
        make_df(spark, "fingerprint long", [(v,) for v in values]), distance
    )
    assert find_connected_components(
        values, collect_rows(edges)
    ) == find_connected_components(values, find_near_duplicate_pairs(values, distance))


def test_dense_cluster_is_tiled_without_emitting_all_pairs(spark):
    values = [n << 32 for n in range(1024)]
    edges = link_fingerprints(
        make_df(spark, "fingerprint long", [(v,) for v in values]), 4, tile=50
    )
    edges = collect_rows(edges)
    assert len(find_connected_components(values, edges)[0]) == len(values)
    assert len(edges) < len(find_near_duplicate_pairs(values, 4)) / 20


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    texts = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts)).select(
        "doc_id", "text"
    )
    assert sorted_rows(collect_rows(deduplicated_df)) == sorted_rows(
        [(3, text), (None, other_text), (8, None)]
    )
