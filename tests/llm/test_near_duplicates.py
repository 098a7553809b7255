"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import bloom, jobs, near_duplicates
from fitloom.llm.minhash import HASH_BATCH_SIZE, NUM_HASHES, SimilarityConfig
from fitloom.session import session_setting
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    core_rows,
    documents,
    frame,
    generate_prose,
)
from tests.support import assert_same_rows


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def compute_signatures(texts):
    return np.frombuffer(
        b"".join(SimilarityConfig(1).sketch(pa.array(texts))[2]), np.uint8
    ).reshape(-1, NUM_HASHES)


def make_overlapping_pairs(shared, own, count):
    word_ranges = range(shared + own), range(own, shared + 2 * own)
    texts = [
        " ".join(f"{pair_id}-{word}" for word in word_range)
        for pair_id in range(count)
        for word_range in word_ranges
    ]
    return (
        compute_signatures(texts),
        np.arange(0, 2 * count, 2),
        np.arange(1, 2 * count, 2),
    )


def test_minhash_match_counts_have_binomial_mean_and_variance():
    signatures, left, right = make_overlapping_pairs(shared=80, own=10, count=2000)
    match_counts = (signatures[left] == signatures[right]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * NUM_HASHES, rel=0.005)
    assert match_counts.var() == pytest.approx(0.8 * 0.2 * NUM_HASHES, rel=0.15)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    assert (
        len(SimilarityConfig().survivors(*make_overlapping_pairs(80, 10, 2000))[0])
        == 2000
    )
    assert (
        len(SimilarityConfig().survivors(*make_overlapping_pairs(50, 25, 2000))[0]) == 0
    )


@pytest.mark.parametrize("miss", [1e-2, 1e-6])
def test_pruning_bounds_match_posterior(miss):
    similarities = np.linspace(0, 1, 200_001)[1:-1]

    def mass_above_threshold(num_matches, num_hashes):
        density = np.exp(
            num_matches * np.log(similarities)
            + (num_hashes - num_matches) * np.log1p(-similarities)
        )
        return density[similarities >= 0.8].sum() / density.sum()

    false_negative_bound = 0
    for num_hashes, min_matches in zip(
        range(HASH_BATCH_SIZE, NUM_HASHES + 1, HASH_BATCH_SIZE),
        SimilarityConfig(miss_probability=miss).fewest_matches,
    ):
        assert (
            mass_above_threshold(min_matches - 1, num_hashes)
            < miss * HASH_BATCH_SIZE / NUM_HASHES
            < mass_above_threshold(min_matches, num_hashes)
        )
        false_negative_bound += sum(
            math.comb(num_hashes, m) * 0.8**m * 0.2 ** (num_hashes - m)
            for m in range(min_matches)
        )
    assert false_negative_bound < 2 * miss


def test_rejects_unreachable_miss_probability():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01)


def test_job_finds_all_duplicate_clusters(spark, corpus, corpus_dir):
    expected = plain.find_duplicate_clusters(corpus["documents"], 2)
    assert sum(not row[-1] for row in expected) > 10
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("crowd", [1000, 10])
def test_finds_all_edges_in_large_groups_near_threshold(
    spark, monkeypatch, no_broadcast, crowd
):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 40)
    rng = random.Random(0)
    page = generate_prose("page", 120)
    chain_words = generate_prose("trail", 400).split()
    group = [apply_random_edits(page, rng.randrange(12), rng) for _ in range(200)]
    chain = [" ".join(chain_words[start : start + 91]) for start in range(0, 300, 10)]
    texts = rng.sample(group + chain, 230) + [
        " ".join(chain_words[301:392]),
        "word",
        "WORD",
        "é",
        "É",
    ]
    # The lowest ids become the hubs. They share LSH buckets with the group but have no near-duplicates.
    rows = documents([f"{page} {generate_prose(i, 31)}" for i in range(12)] + texts)
    expected = plain.find_duplicate_clusters(rows, 2)
    assert (
        all(row[-1] for row in expected[:12])
        and 20 < sum(row[-1] for row in expected) < 150
    )
    assert_same_rows(
        near_duplicates.cluster_near_duplicates(
            frame(spark, rows), SimilarityConfig(2)
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_prose("original", 300)
    rows = documents(
        [
            text,
            text.upper(),
            apply_random_edits(text, 2, random.Random(0)),
            apply_random_edits(text, 30, random.Random(0)),
        ]
    )
    deduplicated_rows = core_rows(
        near_duplicates.drop_near_duplicates(frame(spark, rows + EDGE_CASE_ROWS))
    )
    later_version = max(row for row in EDGE_CASE_ROWS if row[0] == 9006)
    assert_same_rows(
        deduplicated_rows, [rows[0], rows[3], *set(EDGE_CASE_ROWS) - {later_version}]
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the input row count of each tile-processing step (each `map_keyed` call)."""
    row_counts = []
    original_map_keyed = near_duplicates.map_keyed

    def map_keyed_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_map_keyed(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_keyed", map_keyed_spy)
    return row_counts


def test_prunes_pages_sharing_a_template_but_finds_their_near_duplicates(spark, seats):
    pages = [
        f"{generate_prose('template', 260)} {generate_prose(i, 45)}"
        for i in range(3000)
    ]
    duplicates = [
        " ".join(pages[i].split()[:-25] + generate_prose(-i, 25).split())
        for i in range(1000, 1030)
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        frame(spark, documents(pages + duplicates)), SimilarityConfig(2)
    )
    assert_same_rows(
        clusters_df.filter("NOT kept").select("doc_id", "component_id"),
        enumerate(range(1000, 1030), 3000),
    )
    assert max(seats[2:]) <= 4 * len(duplicates)


def test_repeated_rows_are_deduplicated_before_tiling(spark, seats):
    text = generate_prose("repeated", 100)
    clusters_df = near_duplicates.cluster_near_duplicates(
        frame(spark, documents([text, f"{text} more"]) * 500)
    )
    assert_same_rows(clusters_df, [(0, 96, 0, True), (1, 97, 0, False)] * 500)
    assert max(seats) == 2


def test_lsh_bands_are_shuffled_once(spark, monkeypatch, capsys, no_broadcast):
    original_store = near_duplicates.store
    monkeypatch.setattr(
        near_duplicates, "store", lambda df: df.explain() or original_store(df)
    )
    near_duplicates.cluster_near_duplicates(
        frame(spark, documents([generate_prose(0, 100), generate_prose(0, 101)]))
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning(bucket") == 1


@pytest.mark.parametrize("sift_keys", [bloom.SIFT_KEYS, 0])
def test_handles_edge_case_rows_and_empty_input_without_broadcast(
    spark, monkeypatch, no_broadcast, sift_keys
):
    monkeypatch.setattr(bloom, "SIFT_KEYS", sift_keys)
    text = generate_prose("original", 100)
    second_version = generate_prose("second version", 50)
    rows = (
        documents(
            [
                text,
                text.upper(),
                f"{text} more",
                f"{second_version} more",
                generate_prose("twice", 40),
            ]
        )
        + EDGE_CASE_ROWS
    )
    clusters_df = near_duplicates.cluster_near_duplicates(
        frame(spark, [*rows, (None, text, "en", "web", 1)])
    )
    assert_same_rows(
        clusters_df, [*plain.find_duplicate_clusters(rows, 5), (None, 96, 0, False)]
    )
    assert near_duplicates.cluster_near_duplicates(frame(spark, [])).isEmpty()


def get_shuffle_row_counts(plan, columns):
    """Yield the number of rows written by each shuffle in the executed plan that includes any of `columns`."""
    if plan.nodeName() == "Exchange" and columns & set(plan.schema().fieldNames()):
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for child_index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(child_index), columns)


def test_unmatched_texts_and_signatures_are_not_shuffled(
    spark, monkeypatch, no_broadcast
):
    shuffle_row_counts = []
    original_store = near_duplicates.store

    def store_spy(df):
        df.collect()
        shuffle_row_counts.extend(
            get_shuffle_row_counts(
                df._jdf.queryExecution().executedPlan(), {"text", "signature"}
            )
        )
        return original_store(df)

    monkeypatch.setattr(near_duplicates, "store", store_spy)
    texts = [generate_prose(i, 60) for i in range(1000)]
    rows = documents(texts + texts[:10] + [f"{text} more" for text in texts[10:20]])
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        clusters_df = near_duplicates.cluster_near_duplicates(
            original_store(frame(spark, rows))
        )
    assert_same_rows(
        clusters_df.filter("NOT kept").select("doc_id", "component_id"),
        enumerate(range(20), 1000),
    )
    assert 20 <= max(shuffle_row_counts) < 100


def test_bloom_filter_false_positives_do_not_change_clusters(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(bloom, "SIFT_BLOCKS", 1)
    texts = [generate_prose(i, 60) for i in range(100)]
    rows = (
        documents(texts + texts[:40] + [f"{text} more" for text in texts[30:70]])
        + EDGE_CASE_ROWS
    )
    assert_same_rows(
        near_duplicates.cluster_near_duplicates(frame(spark, rows)),
        plain.find_duplicate_clusters(rows, 5),
    )


def test_shingle_words_are_compared_once_per_document_not_per_pair(monkeypatch):
    comparisons = []
    original_shingles = SimilarityConfig.shingles

    class ShingleSpy(tuple):
        __hash__ = tuple.__hash__

        def __eq__(self, other):
            comparisons.append(self)
            return super().__eq__(other)

    monkeypatch.setattr(
        SimilarityConfig,
        "shingles",
        lambda self, text: set(map(ShingleSpy, original_shingles(self, text))),
    )
    pages = [
        f"{generate_prose('template', 260)} {generate_prose(i, 45)}" for i in range(40)
    ]
    # Page 39 matches page 7 only through a second version with the same doc_id.
    doc_ids = [*range(40), 39]
    texts = [*pages, f"{pages[7]} more"]
    candidate_ids = [list(range(doc_id + 1, 40)) for doc_id in doc_ids]
    tile = pa.record_batch(
        {
            "doc_id": doc_ids,
            "component": doc_ids,
            "partners": candidate_ids,
            "text": texts,
        }
    )
    assert near_duplicates._verify_candidates(SimilarityConfig(2), tile) == ([7], [39])
    assert len(comparisons) < 305 * len(texts)


def test_batched_pruning_does_not_pair_documents_across_tiles():
    signature = compute_signatures([generate_prose("same", 50)]).tobytes()
    common_fields = {
        "n_shingles": 50,
        "only_right": False,
        "bands": -1,
        "signature": signature,
    }
    # Tile 3 has no right-side rows, tile 4 has no left-side rows, and tile 9 contains one document twice.
    assignments = [
        (-5, 1, False),
        (-5, 0, True),
        (3, 2, True),
        (4, 3, False),
        (9, 4, True),
        (9, 5, False),
        (9, 5, False),
    ]
    rows = [
        {
            "tile": tile_id,
            "doc_id": doc_id,
            "component": doc_id,
            "on_left": on_left,
            **common_fields,
        }
        for tile_id, doc_id, on_left in assignments
    ]
    tile_ids, doc_ids, _, candidate_ids = near_duplicates._prune_candidates(
        SimilarityConfig(), pa.RecordBatch.from_pylist(rows)
    )
    expected = [(-5, 1, []), (-5, 0, [1]), (9, 4, [5, 5]), (9, 5, []), (9, 5, [])]
    assert (
        list(zip(tile_ids.tolist(), doc_ids.tolist(), candidate_ids.to_pylist()))
        == expected
    )


def test_bloom_filter_split_uses_small_batches_and_preserves_all_rows(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(
        bloom, "map_batches", lambda df, func, _: list(func(df.toArrow().to_batches()))
    )
    candidate_batches, rejected_batches = bloom.sift(
        spark.range(5000, numPartitions=1), spark.range(0, 5000, 2), "id"
    )
    candidate_keys, rejected_keys = (
        [key for batch in batches for key in batch["id"].to_pylist()]
        for batches in (candidate_batches, rejected_batches)
    )
    assert sorted(candidate_keys + rejected_keys) == list(range(5000)) and all(
        key % 2 for key in rejected_keys
    )
    assert (
        len(rejected_keys) > 2400
        and max(map(len, candidate_batches + rejected_batches)) <= 512
    )
