from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.components import connected_components
from starmart.llm.minhash import ShingleSets
from starmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starmart.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    lowercase_ascii,
    generate_text,
    read_table_records,
    split_words,
)
from tests.support import bag


def get_shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(texts, width):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def make_edge_case_texts():
    """Generate clusters near the similarity threshold, an overlap chain, a hot key, and texts sharing a passage."""
    rng = Random(1)

    def mutate_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"e{rng.randrange(4)}" if position in positions else word
            for position, word in enumerate(words)
        ]

    base_texts = [generate_text(rng, size).split() for size in (12, 40, 60, 60)]
    texts = [
        mutate_words(base, rng.randrange(len(base) // 12 + 1))
        for base in base_texts
        for _ in range(40)
    ]
    long_text = generate_text(rng, 500).split()
    texts += [long_text[start : start + 100] for start in range(0, 300, 10)]
    texts += [base_texts[1]] * 150
    passage = generate_text(rng, 70).split()
    texts += [
        passage + generate_text(rng, rng.randrange(4, 30)).split() for _ in range(80)
    ]
    texts += [
        "a b c d e".split(),
        "a b c d e f".split(),
        "p q r s".split(),
        "p q r s t".split(),
    ]
    very_long_text = generate_text(rng, 100_000).split()
    texts += [very_long_text, very_long_text[:95_000], very_long_text[:70_000]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2


def test_near_duplicate_groups_match_brute_force(shuffling_spark):
    texts = make_edge_case_texts()
    result_df = find_near_duplicates(
        documents(shuffling_spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert sorted(result_df.collect()) == deduplicate_brute_force(
        dict(enumerate(texts)), 2
    )


def test_groups_similar_documents_when_neither_matches_bucket_representative(spark):
    words = [f"w{n}" for n in range(40)]
    similar_texts = [" ".join(words), " ".join(words[:-1])]
    config = SimilarityConfig(shingle_words=1, n_bands=1, band_rows=1)
    buckets = (
        ShingleSets.of(pa.array([*similar_texts, *words]), 1)
        .buckets(1, 1)
        .ravel()
        .tolist()
    )
    assert buckets[0] == buckets[1]
    representative = words[buckets[2:].index(buckets[0])]
    result_df = find_near_duplicates(
        documents(spark, [representative, *similar_texts]), config
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [0, 1, 1]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_deduplication_keeps_one_copy_and_preserves_extra_columns_and_null_ids(
    request, session
):
    spark = request.getfixturevalue(session)
    text = generate_text(Random(2), 200)
    expected = [
        (1, text, "a"),
        (None, text, "b"),
        (None, text, "b"),
        (3, None, None),
        (4, None, None),
    ]
    expected += [(6, "one text", "e"), (6, "another under the same id", "e")]
    duplicates = [
        (2, text + " more", "c"),
        (2, text + " more", "c"),
        (5, text.upper(), "d"),
    ]
    duplicates += [(1, text, "a"), (3, None, None)]
    docs_df = make_df(
        spark, expected + duplicates, "doc_id long, text string, kept string"
    )
    assert bag(drop_near_duplicates(docs_df)) == bag(
        make_df(spark, expected, "doc_id long, text string, kept string")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_query_matches_brute_force(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(small_data, "documents")
    }
    assert sorted(
        near_duplicate_groups(spark, small_data).collect()
    ) == deduplicate_brute_force(texts, 2)


@pytest.mark.parametrize("n_words", [9, 90, 900])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    def compute_signatures(start):
        texts = [
            " ".join(f"{pair}-{n}" for n in range(start, start + n_words))
            for pair in range(200)
        ]
        return ShingleSets.of(pa.array(texts), 1).sketches(240)

    assert compute_signatures(0).all()
    assert np.mean(
        compute_signatures(0) == compute_signatures(n_words // 9)
    ) == pytest.approx(0.8, abs=0.01)


def test_minhash_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(Random(n), n % 50) for n in range(500)]
    batch_signatures = ShingleSets.of(pa.array(texts), 2).sketches(240)
    assert all(
        (
            ShingleSets.of(pa.array([texts[n]]), 2).sketches(240) == batch_signatures[n]
        ).all()
        for n in range(20)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 199))]
    edges += [rng.sample(range(200, 400), 2) for _ in range(120)]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, component long"
    )
    result_df = connected_components(edges_df, len(edges)).table.select(
        "node", "component"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
