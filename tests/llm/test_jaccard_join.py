"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from gaugewell.llm.jaccard_join import (
    deduplicate_similar_documents,
    cluster_similar_documents,
)
from tests.llm.texts import (
    Row,
    find_connected_components,
    make_df,
    get_min_id,
    make_edge_case_documents,
    generate_text,
)


def find_duplicates_brute_force(rows: list[Row], width: int, percent: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    clusters = find_connected_components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (
            doc_id,
            len(shingle_sets[i]),
            get_min_id(rows[j][0] for j in clusters[i]),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_chains(seed: int) -> list[Row]:
    """Build chains of texts of varying lengths, each a few edits from an earlier one. Some share boilerplate."""
    rng, texts = random.Random(seed), []
    for chain_id in range(45):
        versions = [
            generate_text(seed * 100 + chain_id, 2 + chain_id * chain_id // 6).split()
        ]
        for _ in range(60 if chain_id == 25 else 8):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + len(words) // 50)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = [
                    f"new{rng.randrange(50)}"
                ] * rng.randint(0, 1)
            versions.append(words)
        texts += [
            " ".join(words)
            + (f"\n{generate_text(-1, 25)}" if chain_id % 3 == 0 else "")
            for words in versions
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_threshold_pairs(percent: int) -> list[Row]:
    """Build superset/subset text pairs of many sizes whose unigram similarity just meets or misses the threshold."""
    texts = []
    for size in range(1, 130):
        for extra_words in (0, 1):
            words = [
                f"w{size}-{extra_words}-{i}"
                for i in range(size * 100 // percent + extra_words)
            ]
            texts += [" ".join(words), " ".join(words[:size])]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("rows", "width", "percent"),
    [
        (
            [
                *make_near_duplicate_chains(1),
                *make_edge_case_documents(),
                *enumerate(["TWO\twords", "É", "é", generate_text(4, 60)], 7000),
            ],
            3,
            90,
        ),
        (make_near_duplicate_chains(2), 5, 80),
        (make_threshold_pairs(60), 1, 60),
    ],
    ids=["odd rows", "five words", "at the threshold"],
)
def test_clusters_and_link_counts_match_brute_force(spark, rows, width, percent):
    clusters_df = cluster_similar_documents(
        make_df(spark, rows), width, percent, block_texts=4, count_links=True
    )
    assert Counter(map(tuple, clusters_df.collect())) == find_duplicates_brute_force(
        rows, width, percent
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, text_c),
        (8, f"{text_c} more"),
    ]
    documents_df = make_df(
        spark, [*rows, (10, None), (11, None), (12, " "), (None, "alone")]
    )
    deduplicated_df = deduplicate_similar_documents(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 7, 8, 10, 11, 12, None]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert cluster_similar_documents(
        make_df(spark, []), count_links=count_links
    ).isEmpty()
