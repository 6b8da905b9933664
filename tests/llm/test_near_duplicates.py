import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_rows_equal,
    make_documents_df,
    generate_text,
    read_rows,
)
from tillstar.llm.batches import mix64
from tillstar.llm.minhash import MinHasher
from tillstar.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillstar.llm.queries import near_duplicates

COLUMNS = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"


def groups(documents):
    """Compute the expected groups from the exact Jaccard similarity of every pair of rows that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    components = [{i} for i in range(len(documents))]
    for i, (_, text) in enumerate(documents):
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for j, n_shared in Counter(
            j for shingle in shingle_sets[i] for j in inverted_index[shingle]
        ).items():
            if (
                100 * n_shared
                >= 75 * (len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared)
                and j not in components[i]
            ):
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    min_ids = [
        min({documents[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(documents, shingle_sets, min_ids)
    ]


def make_near_duplicate_texts():
    """Generate variants above and below the similarity threshold, transitive chains, and partial overlaps."""
    rng, texts = random.Random(5), []
    for base_seed in range(3):
        for variant in range(40):
            words = generate_text(base_seed, 120).split()
            for _ in range(rng.randint(base_seed, 2 + base_seed)):
                words[rng.randrange(len(words))] = (
                    f"edit{rng.randrange(3)}x{variant % 7}"
                )
            texts.append(" ".join(words))
    chain_words = generate_text(10, 400).split()
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in [*range(0, 150, 10), *range(151, 300, 10)]
    ]
    texts += [
        f"{generate_text(11, 64)} {generate_text(100 + seed, rng.randint(6, 40))}"
        for seed in range(80)
    ]
    texts += [texts[3].upper()] * 30
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, any_corpus):
    expected = groups(read_rows(any_corpus, "documents", "doc_id", "text"))
    assert_rows_equal(near_duplicates(spark, any_corpus), COLUMNS, expected)


@pytest.mark.parametrize(
    "settings",
    [
        MinHashConfig(),
        MinHashConfig(tile_shingles=1500),
        MinHashConfig(bands=16, rows=1, tile_shingles=1000),
    ],
)
def test_groups_match_brute_force_across_tile_and_band_configs(spark, settings):
    texts = make_near_duplicate_texts()
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, texts), settings),
        COLUMNS,
        groups(list(enumerate(texts))),
    )


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 8], ids=["roomy filter", "saturated filter"]
)
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr("tillstar.llm.near_duplicates._FILTER_BYTES", filter_bytes)
    unique_texts = [None, "", *(generate_text(seed, 60) for seed in range(40))]
    documents_df = make_documents_df(
        spark, [*unique_texts, unique_texts[2] + " more", *[unique_texts[3]] * 200]
    )
    duplicated_df = documents_df.union(documents_df.filter("doc_id in (0, 2, 9, 42)"))
    assert_rows_equal(
        drop_near_duplicates(duplicated_df),
        "doc_id bigint, text string",
        enumerate(unique_texts),
    )


@pytest.mark.parametrize("size", [8, 80, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hasher, estimates = MinHasher(48, 5), []
    for trial in range(100):
        shingles = mix64(np.arange(size) + trial * size)
        left = np.sort(shingles[size // 8 :])
        right = np.sort(shingles[: -size // 8])
        assert np.isin(hasher.signature(left), left).all()
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.02) and np.std(estimates) < 0.05
    )
