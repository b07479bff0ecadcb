import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bidlake.llm.documents import load
from bidlake.llm.queries import simhash_groups
from bidlake.llm.simhash import (
    choose_key_segments,
    drop_near_duplicates,
    find_hamming_components,
    build_join_key_masks,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, evaluate, get_query_plan, setting, table

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def hamming_distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a B\tc",
        "a b c d",
        "a b c d e",
        "É é x \x1f y\x0bz w",
        random_text(0, 200_000),
    ]
    actual = evaluate(spark, lambda _: simhash(), texts)
    assert [actual[text] & UINT64_MASK for text in texts] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_fingerprints_differing_in_four_bits_share_a_join_key(segments):
    differences = np.bitwise_or.reduce(
        np.int64(1) << np.array(list(combinations(range(64), 4))), axis=1
    )
    for mask in build_join_key_masks(4, segments):
        differences = differences[differences & mask != 0]
    assert not len(differences)


def test_key_segments_increase_with_fingerprint_count():
    assert [
        choose_key_segments(count, 4) for count in (0, 10**8, 10**10, 10**12)
    ] == [2, 2, 3, 4]


@pytest.mark.parametrize(
    ("max_distance", "tile", "segments"),
    [
        (4, 1024, None),
        (4, 4, None),
        (1, 1024, None),
        (0, 1024, None),
        (7, 16, None),
        (4, 16, 3),
        (4, 1024, 4),
    ],
)
def test_components_match_all_pairs_comparison(spark, max_distance, tile, segments):
    rng = random.Random(max_distance)
    fingerprints = set()
    for cluster_size in [150, *[2] * 200]:
        centre = rng.getrandbits(64) - 2**63
        for num_flips in (
            0,
            *(max_distance + rng.randint(-1, 1) for _ in range(cluster_size - 1)),
        ):
            perturbed = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), max(num_flips, 0))
            )
            fingerprints.add((perturbed + 2**63) % 2**64 - 2**63)
    actual_edges = find_hamming_components(
        table(spark, "fingerprint long", zip(fingerprints)),
        max_distance,
        tile,
        segments,
    ).collect()
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]
    assert connected_components(fingerprints, actual_edges) == connected_components(
        fingerprints, expected_edges
    )


def test_handles_edge_case_rows(spark, hot_keys):
    text = random_text(1, 2000)
    other_text = random_text(2, 50)
    duplicates = [
        (9, text),
        (None, text),
        (8, text.upper() + " more"),
        *[(7, text)] * 50,
    ]
    docs_df = make_corpus(
        spark, [*duplicates, (3, None), (4, ""), (7, other_text), (None, "alone")]
    )
    expected = [(9, 7), (None, 7), (8, 7), *[(7, 7)] * 51, (3, 3), (4, 3), (None, None)]
    assert to_multiset(
        find_near_duplicate_groups(docs_df).drop("fingerprint")
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(7, text), (3, None), (7, other_text), (None, "alone")]
    )
    assert deduplicated_df.columns == with_conflicting_columns(
        docs_df
    ).columns and has_clashing_columns(deduplicated_df)


def test_texts_are_shuffled_once(spark, data_dir, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(
            drop_near_duplicates(load(spark, data_dir, "documents")), capsys
        )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_no_documents(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_simhash_groups_match_brute_force(spark, data_dir):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in load(spark, data_dir, "documents").collect()
    }
    components = connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert to_multiset(simhash_groups(spark, data_dir)) == to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in fingerprints
    )
