import random

import numpy as np
import pytest
import xxhash

from tallylake.llm.bk_tree import build_bk_tree
from tallylake.llm.queries import near_duplicates
from tallylake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallylake.llm.tables import read_corpus
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_clusters(texts: dict, radius: int = 2) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    cluster_ids = {}
    for root_id in fingerprints:
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += [
                    other_id
                    for other_id in fingerprints
                    if (fingerprints[doc_id] ^ fingerprints[other_id]).bit_count()
                    <= radius
                ]
    return [
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id in fingerprints
    ]


def to_unsigned_fingerprints(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in rows
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.permutation(
        np.unique(rng.integers(-2048, 2048, 500) << 52 | rng.integers(4, size=500))
    )
    tree = build_bk_tree(np.append(fingerprints, ~fingerprints[0]))
    query_indices, node_indices = tree.within(fingerprints[:100], radius)
    expected_pairs = {
        (a, b)
        for a in fingerprints[:100].tolist()
        for b in fingerprints.tolist()
        if ((a ^ b) % 2**64).bit_count() <= radius
    }
    assert sorted(
        zip(
            fingerprints[query_indices].tolist(),
            tree.fingerprints[node_indices].tolist(),
        )
    ) == sorted(expected_pairs)


def test_near_duplicates_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        collect_by_id(read_corpus(spark, data_dir, "documents"), "text")
    )
    assert collect_tuples(near_duplicates(spark, data_dir)) == [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]


@pytest.mark.parametrize(
    "method",
    [SimHashConfig(), SimHashConfig(tree_size=12, broadcast_nodes=0)],
    ids=["broadcast", "split"],
)
def test_dense_cluster_and_long_transitive_chain_match_brute_force(spark, method):
    rng = random.Random(0)
    base_words = generate_text(400, 1).split()
    chain_words = generate_text(900, 2).split()
    texts = []
    for i in range(150):
        edit_index = rng.randrange(400)
        chain_words[rng.randrange(900)] = f"edit{i}"
        texts += [
            " ".join(
                [*base_words[:edit_index], f"edit{i}", *base_words[edit_index + 1 :]]
            ),
            " ".join(chain_words),
            generate_text(9, 3),
        ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert (
        len({cluster_id for *_, cluster_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 2
    )
    assert (
        to_unsigned_fingerprints(
            collect_tuples(near_duplicate_classes(documents(spark, texts), method))
        )
        == expected
    )


def test_handles_short_texts_and_normalises_only_ascii_case_and_whitespace(spark):
    texts = [
        "A",
        "a b",
        " a\x0bB\r\n",
        "a b",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a a a a a b",
    ]
    assert to_unsigned_fingerprints(
        collect_tuples(near_duplicate_classes(documents(spark, texts)))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_edge_case_rows_are_deduplicated_to_one_per_cluster(spark):
    edge_case_df = edge_case_documents(spark)
    cluster_ids = {0: 0, 1: 0, 2: 0, 6: 5}
    expected = [
        (doc_id, reference_fingerprint(text), cluster_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in [EDGE_CASE_ROWS[-1], *EDGE_CASE_ROWS[:-1]]
    ]
    assert (
        to_unsigned_fingerprints(collect_tuples(near_duplicate_classes(edge_case_df)))
        == expected
    )
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "mine") for doc_id in (None, 0, 3, 4, 5, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
