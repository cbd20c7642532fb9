"""Test SimHash fingerprints, similar pairs and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyhail.llm import components, simhash
from skyhail.llm.components import component_roots
from skyhail.llm.hashing import hash_spans
from skyhail.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    find_similar_fingerprint_pairs,
)
from skyhail.operators.joins import (
    DEFAULT_MIN_ROWS_PER_TASK,
    MIN_ROWS_PER_TASK_CONFIG_KEY,
)
from skyhail.session import session_settings
from tests.building import make_df, write_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    random_text,
    count_text_shuffles,
    with_conflicting_columns,
)

BASE_TEXT = random_text(1, 600)
TEXTS = (
    [f"{BASE_TEXT} edit{n}" for n in range(25)]
    + [BASE_TEXT.upper()] * 40
    + EDGE_CASE_TEXTS
)
TEXTS += [random_text(seed, 30) for seed in range(20)] + [
    random_text(2, 70_000),
    "a b c d",
    "x " * 70_000,
]
ROWS = [
    *enumerate(TEXTS),
    (None, BASE_TEXT),
    (None, random_text(77, 9)),
    (0, TEXTS[0]),
    (0, random_text(78, 9)),
]


def reference_simhash(text: str | None) -> int:
    tokens = tokenize_lowercase(text)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    distinct_fingerprints = {value for _, value in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(distinct_fingerprints, 2)
        if (a ^ b).bit_count() <= 2
    ]
    component_by_node = find_connected_components(distinct_fingerprints, edges)
    assert edges

    def get_min_doc_id(component: set) -> int | None:
        return min(
            (n for n, value in fingerprints if value in component and n is not None),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(component_by_node[value]))
        for doc_id, value in fingerprints
    ]


def test_fingerprints_and_components_match_reference(spark, expected, at_any_size):
    assert_same_rows(
        find_near_duplicates(with_conflicting_columns(make_documents_df(spark, ROWS))),
        expected,
    )


def test_hash_spans_matches_xxhash_across_lengths():
    data = random.Random(1).randbytes(200)
    starts = np.arange(80)
    expected = [xxhash.xxh64_intdigest(data[start : 2 * start], 42) for start in starts]
    assert (
        hash_spans(np.frombuffer(data, np.uint8), starts, 2 * starts).tolist()
        == expected
    )


def test_keeps_one_row_per_component_with_all_columns(spark, expected):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = drop_near_copies(docs_df)
    canonical_rows = {
        row
        for row, (n, _, min_doc_id) in zip(ROWS, expected, strict=True)
        if n == min_doc_id
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), list(canonical_rows))


def test_texts_are_shuffled_at_most_once(spark, tmp_path, request):
    path = write_table(
        make_documents_df(spark, [(n, random_text(n % 5, 30)) for n in range(20)]),
        tmp_path,
    )
    assert count_text_shuffles(drop_near_copies(spark.read.parquet(path))) == 0
    request.getfixturevalue("as_if_huge")
    assert count_text_shuffles(drop_near_copies(spark.read.parquet(path))) == 1


def test_heavily_duplicated_row_is_kept_once(spark, as_if_huge):
    rows = (
        [(1, random_text(1, 30))] * 90
        + [(2, random_text(1, 30))] * 2
        + [(None, None), (3, random_text(3, 30))]
    )
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "map('id', doc_id) AS tags"
    )
    deduped_df = drop_near_copies(docs_df).selectExpr("doc_id", "tags.id")
    assert_same_rows(deduped_df, [(1, 1), (3, 3), (None, None)])


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 32), (2, 32), (2, 2), (3, 8)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng, fingerprints = random.Random(3), [0, -1, 2**63 - 1, -(2**63)]
    fingerprints += [rng.getrandbits(63) for _ in range(4)]
    for _ in range(300):
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 30, 31, 32, 33, 61, 62], rng.randint(1, 3)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    pairs = combinations(sorted(set(fingerprints), reverse=True), 2)
    expected_pairs = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    assert_same_rows(
        find_similar_fingerprint_pairs(fingerprints_df, distance, segments),
        expected_pairs,
    )


def test_pair_search_on_stored_fingerprints_avoids_broadcast(spark, tmp_path):
    path = write_table(
        make_df(spark, "fingerprint long", [(0,), (3,), (-1,)]), tmp_path
    )
    pairs_df = find_similar_fingerprint_pairs(spark.read.parquet(path))
    assert pairs_df.collect() == [(3, 0)]
    assert "Broadcast" not in get_physical_plan(pairs_df)


def test_near_duplicate_pair_search_avoids_broadcast(spark, monkeypatch):
    plans = []

    def component_roots_spy(edges_df):
        plans.append(get_physical_plan(edges_df))
        return component_roots(edges_df)

    monkeypatch.setattr(simhash, "component_roots", component_roots_spy)
    result_df = find_near_duplicates(
        make_documents_df(spark, [(1, BASE_TEXT), (2, BASE_TEXT.upper()), (3, "other")])
    )
    assert_same_rows(result_df.drop("fingerprint"), [(1, 1), (2, 1), (3, 3)])
    assert ["Broadcast" in plan for plan in plans] == [False]


@pytest.mark.parametrize("task_load", [DEFAULT_MIN_ROWS_PER_TASK, 1])
def test_edges_roots_and_canonical_ids_are_not_broadcast(spark, monkeypatch, task_load):
    plans = []

    def with_plan_capture(materialize):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return materialize(df)

        return wrapper

    chain = [(n, n, 4**n - 1) for n in range(3)]
    fingerprints_df = make_df(
        spark, "doc_id long, text_hash long, fingerprint long", [*chain, (9, 9, -1)]
    )
    monkeypatch.setattr(simhash, "fingerprint_documents", lambda docs, _: docs)
    monkeypatch.setattr(simhash, "stage", with_plan_capture(simhash.stage))
    monkeypatch.setattr(
        components, "checkpoint", with_plan_capture(components.checkpoint)
    )
    with session_settings(spark, {MIN_ROWS_PER_TASK_CONFIG_KEY: str(task_load)}):
        result_df = find_near_duplicates(fingerprints_df)
        assert_same_rows(
            result_df.drop("fingerprint"), [(0, 0), (1, 0), (2, 0), (9, 9)]
        )
    broadcast_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)#", "".join([*plans, get_physical_plan(result_df)])
    )
    # Salted joins look up hot keys on this column. That broadcast is safe because there are fewer hot keys than tasks.
    assert set(broadcast_keys) <= {"_key"}


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(500, 560))]
    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    expected_roots = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 560), 1000]
    ]
    assert_same_rows(component_roots(edges_df), expected_roots)


@pytest.mark.parametrize("rows", [[], [(4, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert collect_rows(find_near_duplicates(make_documents_df(spark, rows))) == [
        (n, "0" * 16, n) for n, _ in rows
    ]
