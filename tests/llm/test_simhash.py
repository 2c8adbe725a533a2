"""Tests for SimHash deduplication, using all-pairs fingerprint comparison as the reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from clicktally.llm.queries import read_table, simhash_groups
from clicktally.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def test_fingerprints_and_groups_match_brute_force(spark, as_folder):
    base_text = prose(1, 1500)
    near_duplicate_chain = [base_text + " " + prose(2, 3 * step) for step in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicate_chain,
        base_text.upper(),
        *map(prose, range(20)),
        prose(3, 70_000),
        "ONE",
    ]
    fingerprints = [reference_fingerprint(text or "") for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_components(ids, edges)
    rows = collect_sorted_by_id(
        simhash_groups(spark, as_folder(documents=make_documents_df(spark, texts)))
    )
    assert list(map(tuple, rows)) == [
        (n, f"{fingerprints[n]:016x}", min(components[n])) for n in ids
    ]
    assert any(
        (fingerprints[n] ^ fingerprints[min(components[n])]).bit_count() > 2
        for n in ids
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_produce_same_connected_components_as_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    while len(fingerprints) < 60:
        bits = rng.sample(
            [0, 1, 31, 32, 62, 63, *range(8, 12 + 3 * distance)], rng.randint(2, 9)
        )
        fingerprints.add(sum(1 << bit for bit in bits))
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edge_rows = find_near_duplicate_edges(
        spark.createDataFrame(signed_rows * 2, "fingerprint long"), distance
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert len(edges) == len(set(edges))
    assert all(0 < (a ^ b).bit_count() <= distance for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(5, prose(1))] * 300 + [(9, prose(1)), (None, prose(1)), (5, prose(2))]
    rows += [(None, prose(3))] * 2 + [(7, None), (8, ""), (7, " ")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, *list(zip(*rows))[::-1]), "fingerprint component first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    expected = {(5, prose(1)), (5, prose(2)), (None, prose(3)), (7, "")}
    assert (
        len(rows) == 4
        and {(row.doc_id, (row.text or "").strip()) for row in rows} == expected
    )
    assert are_columns_preserved(rows, "fingerprint component first")


def test_texts_are_shuffled_once(spark, settings, as_folder, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = as_folder(documents=make_documents_df(spark, [prose(1)]))
    drop_near_duplicates(read_table(spark, input_dir, "documents")).explain()
    plan_above_scan, _ = capsys.readouterr().out.split("FileScan", 1)
    assert plan_above_scan.count("Exchange") == 1


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
