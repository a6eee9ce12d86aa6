"""Tests comparing the Jaccard join with a brute-force reference across join configurations."""

import random
from fractions import Fraction

import pytest

from tests.llm.support import collect_sorted, create_documents_df
from tests.support import assert_rows_equal
from wattledger.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    similarity_groups,
)


def generate_near_duplicates():
    """Generate star- and chain-shaped clusters of near duplicates in varying sizes.

    The texts use a small vocabulary, and some share a common prefix.
    """
    rng = random.Random(10)
    prefix, texts = [f"w{rng.randrange(40)}" for _ in range(25)], []
    for num_words, num_copies in [
        (1, 6),
        (3, 8),
        (7, 12),
        (20, 15),
        (35, 15),
        (60, 90),
        (400, 10),
    ]:
        cluster = [[f"w{rng.randrange(40)}" for _ in range(num_words)]]
        for _ in range(num_copies):
            words = list(rng.choice([cluster[0], cluster[-1]]))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words) + 1)
                inserted = [f"W{rng.randrange(40)}"] * rng.randrange(2)
                words[position : position + rng.randrange(2)] = inserted
            cluster.append(words)
        texts += cluster + [prefix + words for words in cluster[:4]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def brute_force_groups(texts, join):
    size = join.shingle_words
    threshold = Fraction(str(join.threshold))
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in (text.lower().split() for text in texts)
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        roots = [
            min(roots[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(shingle_sets))
    ]


JOIN_CONFIGS = {
    "by cost": JaccardJoin(3, 0.9),
    "all light": JaccardJoin(5, 0.8, boundary=10_000),
    "all heavy and unranked": JaccardJoin(3, 0.9, boundary=0, ranked_shingles=0),
    "mixed and tiled": JaccardJoin(2, 0.5, boundary=22, block_shingles=1500),
}


@pytest.mark.parametrize("join", JOIN_CONFIGS.values(), ids=JOIN_CONFIGS)
def test_components_and_link_counts_match_brute_force(spark, join):
    texts = generate_near_duplicates()
    assert_rows_equal(
        similarity_groups(create_documents_df(spark, texts), join),
        brute_force_groups(texts, join),
    )


def test_skipping_already_connected_sets_preserves_components(spark, configure):
    configure("spark.wattledger.max_broadcast_bytes", 0)
    texts = generate_near_duplicates()
    join = JaccardJoin(3, 0.85, block_shingles=500)
    actual = similarity_groups(
        create_documents_df(spark, texts), join, count_links=False
    )
    assert_rows_equal(actual, [row[:3] for row in brute_force_groups(texts, join)])


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    docs = create_documents_df(
        spark, ["a b c d e", "a b c d", "a b x y z", None, None, "", "A B C D"]
    )
    deduplicated = drop_near_duplicates(
        docs.union(docs.where("doc_id < 3")), JaccardJoin(1, 0.8)
    )
    assert [row["doc_id"] for row in collect_sorted(deduplicated)] == [0, 2, 3, 4, 5]


def test_size_boundary_depends_on_estimated_cost(spark):
    def get_boundary(max_list_length, other_list_length=2):
        small_set = (0, 64, [(pool, 2) for pool in range(6)])
        large_set = (1, 4096, [(0, other_list_length)] * 400 + [(1, max_list_length)])
        schema = "set_id long, n_shingles long, shared array<struct<pool: long, length: long>>"
        return choose_size_boundary(
            spark.createDataFrame([small_set, large_set], schema)
        )

    assert 64 < get_boundary(2) < 4096 < get_boundary(10_000_000)
    # For near duplicates, all posting lists are long, so subsets would not prune any candidates.
    assert get_boundary(10_000_000, other_list_length=9_999_990) == get_boundary(2)
