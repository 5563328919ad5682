"""Test token encoding with a per-word cache, bit packing, and token file I/O."""

import os
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm import bitpack, queries
from ledgerloom.llm.token_files import read_ids, read_token_files, write_token_files
from ledgerloom.llm.tokens import Encoder
from tests.helpers import collect_by_key, data_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sample,
    reference_token_ids,
    get_tokenizer_path,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r.,'sAΣé1\xa0\x85\x1c\u2003\u0301😀",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return tokenizer, Encoder(tokenizer.to_str(), remembered_bytes=2_000)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    assert encoder.by_word
    assert encode_to_lists(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_without_truncation():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    text = "One, two.\nThree"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = tokenizer.encode(text).ids
    tokenizer.enable_truncation(2)
    assert encode_to_lists(Encoder(tokenizer.to_str()), [text, ""]) == [
        [*expected, 7],
        [7],
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    values = np.append(
        np.random.default_rng(bits).integers(2**bits, size=149, dtype=np.uint32),
        np.uint32(2**bits - 1),
    )
    packed = bitpack.pack(values, bits)
    assert len(packed) == 3 * 8 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(value) << bits * n for n, value in enumerate(values)
    )
    offset, size = bitpack.byte_range(70, 80, bits)
    assert (
        bitpack.unpack(packed[offset : offset + size], bits)[6:86].tolist()
        == values[70:].tolist()
    )


def test_bit_width_is_minimal_and_overflow_raises():
    assert [
        bitpack.required_bits(max_value) for max_value in (0, 1, 255, 256, 50_256)
    ] == [1, 1, 8, 9, 16]
    with pytest.raises(ValueError, match="8 bits"):
        bitpack.pack(np.array([256]), 8)


def test_edge_case_documents_round_trip_in_id_order_with_full_and_range_reads(
    spark, cluster_plans, tmp_path
):
    output_dir, end_id = str(tmp_path), 70_000
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id,
    )
    # Simulate an orphaned shard from a failed task; the bytes are arbitrary.
    (tmp_path / "shards" / "00000000-stray.bin").write_bytes(b"half a block")
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS),
        reference_token_ids(BYTE_TOKENIZER, [row[1] for row in EDGE_CASE_ROWS], end_id),
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
    ]
    assert sorted(map(str, zip((row.doc_id for row in rows), actual))) == sorted(
        map(str, expected)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, actual))
    )

    stream = [token_id for ids in actual for token_id in ids]
    shards = list(Path(output_dir, "shards").iterdir())
    assert len(shards) > 3
    assert sum(shard.stat().st_size for shard in shards) == pytest.approx(
        len(stream) * 17 / 8, rel=0.01
    )
    for start, count in ((0, len(stream)), (191, 700), (len(stream) - 3, 10), (5, 0)):
        assert (
            read_ids(spark, output_dir, start, count).tolist()
            == stream[start : start + count]
        )


def test_shards_and_index_resolve_relative_path_against_spark_working_directory(
    spark, tmp_path
):
    output_dir = tmp_path / "run #1 100%"
    relative_path = os.path.relpath(
        output_dir, spark._jvm.java.lang.System.getProperty("user.dir")
    )
    write_token_files(
        documents(spark, EDGE_CASE_ROWS[:1]),
        relative_path,
        get_tokenizer_path(BYTE_TOKENIZER),
        0,
    )
    assert sorted(path.name for path in output_dir.iterdir()) == ["index", "shards"]
    assert read_token_files(spark, f"file:{output_dir}").count() == 1


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), 0
    )
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == len(read_ids(spark, str(tmp_path), 0, 5))
        == 0
    )


def test_sample_token_files_match_reference_tokenizer(spark):
    docs = sorted(sample(), key=lambda doc: doc["doc_id"])
    ids = reference_token_ids(BYTE_TOKENIZER, [doc["text"] for doc in docs], 0)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids)
    expected = zip(accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    actual = collect_by_key(
        queries.token_file_contents(spark, data_dir("sf0.01")),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == dict(zip((doc["doc_id"] for doc in docs), expected))
