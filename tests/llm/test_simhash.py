"""Test SimHash grouping against a brute-force reference. All texts and fingerprints are synthetic."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import queries
from ledgerloom.llm.simhash import (
    Nearness,
    group_fingerprints,
    keep_originals,
    simhash_groups,
)
from ledgerloom.llm.simhash.covering import Band, bands_for
from ledgerloom.llm.simhash.fingerprints import fingerprint
from ledgerloom.llm.simhash.groups import _emit_packets, find_spanning_edges
from tests.helpers import data_dir, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
    words,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text, size=4):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, threshold=4):
    """Return each (id, unsigned fingerprint) row with the minimum id and size of its connected component."""
    unvisited, grouped = list(rows), []
    while unvisited:
        group = [unvisited.pop()]
        for _, current in group:
            group += [
                row for row in unvisited if (current ^ row[1]).bit_count() <= threshold
            ]
            unvisited = [
                row for row in unvisited if (current ^ row[1]).bit_count() > threshold
            ]
        min_id = min(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        )
        grouped += [(doc_id, value, min_id, len(group)) for doc_id, value in group]
    return grouped


def assert_groups(result_df, rows, threshold=4):
    expected = [
        (doc_id, to_signed_int64(value), *group)
        for doc_id, value, *group in reference_groups(rows, threshold)
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def make_fingerprints_df(spark, rows):
    return make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
    )


def flip_random_bits(rng, value, count, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_sample_groups_match_all_pairs_reference(spark):
    rows = [(doc["doc_id"], reference_fingerprint(doc["text"])) for doc in sample()]
    expected = [
        (doc_id, f"{value:016x}", *group)
        for doc_id, value, *group in reference_groups(rows)
    ]
    assert sorted(
        queries.fingerprint_groups(spark, data_dir("sf0.01")).collect()
    ) == sorted(expected)
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(rows)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "One TWO", "", ""),
        (21, "one\ttwo\n", "", ""),
        (21, "five words tie many bits", "", ""),
    ]
    assert_groups(
        simhash_groups(documents(spark, rows)),
        [(row[0], reference_fingerprint(row[1])) for row in rows],
    )
    assert simhash_groups(documents(spark, [])).collect() == []


def test_deduplication_preserves_originals_and_at_least_one_row_per_group(spark):
    duplicates = [
        (3, None, "", ""),
        (4, "", "", ""),
        (5, prose(1).upper(), "", ""),
        (5, prose(1), "", ""),
    ]
    originals = [(1, prose(1), "en", "web")] * 2 + [
        (2, " ", None, None),
        (None, prose(1), "", ""),
    ]
    originals += [(6, prose(1), "", ""), (6, prose(6), "", "")]
    docs = documents(spark, originals + duplicates)
    empty_df = documents(spark, [])
    groups = simhash_groups(docs)
    deduped_df = keep_originals(docs, groups)
    assert deduped_df.columns == docs.columns and Counter(
        row[:4] for row in deduped_df.collect()
    ) == Counter(originals)
    assert keep_originals(empty_df, groups).collect() == []


def test_zero_fingerprint_groups_normally_and_nulls_are_singletons(spark):
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(1, None), (2, None), (3, 15), (4, 0), (5, -1)],
    )
    groups = group_fingerprints(with_conflicting_columns(fingerprints_df)).select(
        "doc_id", "component_id"
    )
    assert dict(groups.collect()) == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5}


@pytest.mark.parametrize("size", [1, 4, 5])
@pytest.mark.parametrize("window_bytes", [1, 7, 100])
def test_fingerprint_is_independent_of_window_size(size, window_bytes):
    for text in (
        prose(1),
        "É b  C",
        "a b c d" + " " * 30,
        "a a a a a a a b",
        " " * 20 + "x",
        "",
        "\n",
    ):
        assert fingerprint(text.encode(), size, 42, window_bytes) == to_signed_int64(
            reference_fingerprint(text, size)
        )


def test_fingerprinting_long_text_uses_bounded_memory():
    text = prose(1, 1_000).encode() * 300
    tracemalloc.start()
    fingerprint(text, 4, 42, window_bytes=10_000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text) / 2


@pytest.mark.parametrize("threshold", [0, 1, 2])
def test_value_probes_exactly_the_anchors_within_radius_plus_threshold(threshold):
    band = Band(0, 4, threshold, cell_bits=3)
    all_values = np.arange(2**15)
    anchors = np.unique(band.homes(all_values))
    assert (
        len(anchors) == 2**11
        and np.bitwise_count(band.homes(all_values) ^ all_values).max() == 1
    )
    for value in np.random.default_rng(1).choice(all_values, (40, 1)):
        probed = np.concatenate(
            [
                band.visited_anchors(value, cell)[1]
                for cell in band.visited_cells(value)[1]
            ]
        )
        assert sorted(probed) == list(
            anchors[np.bitwise_count(anchors ^ value) <= 1 + threshold]
        )


def test_probe_count_is_bounded_regardless_of_cell_count():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 500)
    assert (
        sum(
            np.bincount(band.visited_cells(fingerprints)[0])
            for band in bands_for(4, 40)
        ).max()
        <= 172
    )


@pytest.mark.parametrize("threshold", [0, 3, 4, 7])
def test_pairs_match_at_hamming_threshold_but_not_above(spark, threshold):
    rng, values = random.Random(threshold), []
    for _ in range(200):
        centre = rng.getrandbits(64)
        values += [
            centre,
            flip_random_bits(rng, centre, threshold),
            flip_random_bits(rng, centre, threshold + 1),
        ]
    rows = list(enumerate(values))
    assert_groups(
        group_fingerprints(make_fingerprints_df(spark, rows), Nearness(threshold, 64)),
        rows,
        threshold,
    )


def test_tiling_skewed_cells_preserves_groups(spark):
    rng = random.Random(5)
    skewed_values = [
        flip_random_bits(rng, 2**63 + 9, 6, range(28, 64)) for _ in range(900)
    ]
    chain = [2 ** (4 * step) - 1 for step in range(17)]
    rows = list(enumerate(skewed_values + chain + skewed_values[:1] * 500))
    assert 20 < len({row[2] for row in reference_groups(rows)}) < 800
    assert_groups(
        group_fingerprints(
            make_fingerprints_df(spark, rows), Nearness(tile_residents=5)
        ),
        rows,
    )


def test_dense_group_emits_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(2_048).selectExpr("shiftleft(id, 3) AS fingerprint")
    assert 2_047 <= find_spanning_edges(fingerprints_df, Nearness()).count() < 4 * 2_048


@pytest.mark.parametrize("cell_bits", [0, 7, 19])
def test_probes_are_batched_into_few_bounded_packets_regardless_of_cell_count(
    cell_bits,
):
    # Generate as many first-band neighbours as would share one cell in a corpus with this cell count.
    rng, (band, _) = np.random.default_rng(3), bands_for(4, cell_bits)
    fingerprints = rng.integers(-(2**31), 2**31, 2_048) << 32 | rng.integers(
        0, 2 ** (31 - cell_bits), 2_048
    )
    input_batch = pa.record_batch(
        {"band": np.zeros(len(fingerprints), np.int32), "fingerprint": fingerprints}
    )
    packets = [
        row
        for batch in _emit_packets([input_batch], 512, 4, cell_bits)
        for row in batch.to_pylist()
        if not row["at_home"]
    ]
    probe_indices, cells = band.visited_cells(fingerprints)
    emitted = [
        (row["cell"], value)
        for row in packets
        for value in np.frombuffer(row["packet"], np.int64).tolist()
    ]
    assert sorted(emitted) == sorted(
        zip(cells.tolist(), fingerprints[probe_indices].tolist())
    )
    assert (
        max(row["size"] for row in packets) <= 512 and len(packets) < len(emitted) / 50
    )
