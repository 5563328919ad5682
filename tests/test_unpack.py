"""Malformed input must never crash a task or silently yield a partial archive. Corruption is randomly generated."""

import io
import os
import random
import tracemalloc
import zipfile
from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from ledgerloom.sources import byte_ranges, records
from ledgerloom.sources.landed import REGISTRY, SHARES, STATEMENTS, TICKERS
from tests.builders import SHARE_HEADER, STATEMENT_HEADER, make_zip

LINE = "A;1;ÚLTIMO;1;x;5;MIL"
MEMBERS = {
    f"dfp_cia_aberta_{doc}_con_2020.csv": f"{STATEMENT_HEADER}\n{LINE}"
    for doc in ("BPA", "DRE")
}


def delivered(feed, content=None, address=None):
    file_row = {
        "file_id": 1,
        "file_path": f"{feed.packaging.archive}_2020.zip",
        "file_bytes": content,
        "file_uri": address,
    }
    return [pa.RecordBatch.from_pylist([file_row])]


def batches_to_rows(batches):
    return [row for batch in batches for row in batch.to_pylist()]


def unpack_by_range(feed, path):
    return feed.packaging.inflate(
        feed.packaging.list_members(delivered(feed, address=f"file:{path}"))
    )


@pytest.fixture(params=["at once", "by member", "by range"])
def unpacked(request, tmp_path):
    """Return a function that unpacks file bytes into blocks, parametrized over the three read strategies."""

    def unpack_blocks(feed, content):
        if request.param == "by range":
            (tmp_path / "a file #1?").write_bytes(bytes(content))
            return batches_to_rows(unpack_by_range(feed, tmp_path / "a file #1?"))
        packaging = (
            feed.packaging
            if request.param == "at once"
            else replace(feed.packaging, small_bytes=-1)
        )
        batches = list(packaging.open_files(delivered(feed, bytes(content))))
        return batches_to_rows(
            packaging.inflate(batches)
            if batches_to_rows(batches)[0]["waiting"]
            else batches
        )

    return unpack_blocks


def test_archive_truncated_at_any_offset_is_unreadable(unpacked):
    zip_bytes = make_zip(MEMBERS)
    for length in range(len(zip_bytes)):
        (block,) = unpacked(STATEMENTS, zip_bytes[:length])
        assert block["problem"] == "UNREADABLE" and not block["text"]


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archive_yields_original_lines_or_is_marked_unreadable(
    unpacked, method
):
    rng = random.Random(method)
    zip_bytes = make_zip(MEMBERS, method)
    for _ in range(1500):
        corrupt_bytes = bytearray(zip_bytes)
        corrupt_bytes[rng.randrange(len(zip_bytes))] = rng.randrange(256)
        blocks = unpacked(STATEMENTS, corrupt_bytes)
        if not any(block["problem"] == "UNREADABLE" for block in blocks):
            assert [(block["header"], block["text"]) for block in blocks] == [
                (STATEMENT_HEADER, LINE)
            ] * 2


def test_each_member_is_decompressed_once(unpacked, monkeypatch):
    chunk_sizes = []
    original_update_crc = zipfile.ZipExtFile._update_crc
    zip_bytes = make_zip(MEMBERS | {"readme.txt": "unwanted"})

    def spy_update_crc(member, data):
        chunk_sizes.append(len(data))
        original_update_crc(member, data)

    monkeypatch.setattr(zipfile.ZipExtFile, "_update_crc", spy_update_crc)
    assert len(unpacked(STATEMENTS, zip_bytes)) == 2
    assert sum(chunk_sizes) == sum(map(len, MEMBERS.values())) + len("unwanted")


@pytest.mark.parametrize("feed", [REGISTRY, TICKERS])
def test_arbitrary_bytes_can_be_read_as_quoted_text(unpacked, feed):
    rng = random.Random(1)
    for _ in range(1000):
        assert (
            len(
                unpacked(feed, rng.choices(b'a;"\r\n\x00\xe7\xff', k=rng.randrange(30)))
            )
            == 1
        )


def test_byte_order_mark_is_stripped_from_quoted_header(unpacked):
    (block,) = unpacked(TICKERS, '\ufeff"a\nb";c\n1;2\n'.encode())
    assert (block["header"], block["text"]) == ('"a\nb";c', "\n1;2\n")


def test_unterminated_quote_is_reported_when_record_exceeds_size_limit(
    unpacked, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 1 << 20)
    text = f'{SHARE_HEADER}\nA;1;"Capital;5\n' + "B;1;Capital;5\n" * 200_000
    last_block = unpacked(
        SHARES, make_zip({"fre_cia_aberta_capital_social_2020.csv": text})
    )[-1]
    assert (
        last_block["problem"] == "UNREADABLE"
        and "a record goes on" in last_block["detail"]
    )


def test_large_multiline_header_keeps_output_size_bounded(unpacked):
    header = 'CNPJ_Companhia;"Versao' + "\nA;1" * 50_000 + '"'
    body = "\nB;2" * 500_000
    blocks = unpacked(
        SHARES, make_zip({"fre_cia_aberta_capital_social_2020.csv": header + body})
    )
    assert {block["header"] for block in blocks} == {header} and "".join(
        block["text"] for block in blocks
    ) == body
    assert len(blocks) <= len(body) // len(header) + 2


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_highly_compressed_member_is_decompressed_incrementally(tmp_path, method):
    size = 40 << 20
    (tmp_path / "archive").write_bytes(
        make_zip({"dfp_cia_aberta_BPA_con_2020.csv": "header\n" + "\n" * size}, method)
    )
    tracemalloc.start()
    chars_read = sum(
        len(block["text"])
        for batch in unpack_by_range(STATEMENTS, tmp_path / "archive")
        for block in batches_to_rows([batch])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert chars_read == size and peak_bytes < size / 2


def test_zip_directory_is_read_without_fetching_members(tmp_path, monkeypatch):
    (tmp_path / "archive").write_bytes(
        make_zip(dict.fromkeys(MEMBERS, "x" * 5_000_000), zipfile.ZIP_STORED)
    )
    read_sizes = []
    original_readinto = byte_ranges.ByteRangeReader.readinto

    def spy_readinto(reader, buffer):
        read_sizes.append(original_readinto(reader, buffer))
        return read_sizes[-1]

    monkeypatch.setattr(byte_ranges.ByteRangeReader, "readinto", spy_readinto)
    members = batches_to_rows(
        STATEMENTS.packaging.list_members(
            delivered(STATEMENTS, address=f"file://{tmp_path}/archive")
        )
    )
    assert [(member["size"], member["content"]) for member in members] == [
        (5_000_000, None)
    ] * 2
    assert sum(read_sizes) < 20 * io.DEFAULT_BUFFER_SIZE


@pytest.mark.parametrize(
    ("feed", "member", "record"),
    [
        (STATEMENTS, "dfp_cia_aberta_BPA_con_2020.csv", LINE),
        (
            SHARES,
            "fre_cia_aberta_capital_social_2020.csv",
            f'A;1;"{"two words " * 20}\nand a line";5',
        ),
    ],
)
def test_large_member_is_streamed_in_bounded_memory(tmp_path, feed, member, record):
    chunk = f"{record}\n".encode("latin-1") * (1_000_000 // len(record))
    with zipfile.ZipFile(
        tmp_path / "archive", "w", zipfile.ZIP_DEFLATED
    ) as archive, archive.open(member, "w") as member_file:
        member_file.write(b"header\n")
        for _ in range(100):
            member_file.write(chunk)
    tracemalloc.start()
    count = sum(
        text.count(record)
        for batch in unpack_by_range(feed, tmp_path / "archive")
        for text in batch["text"].tolist()
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 100 * (1_000_000 // len(record)) and peak_bytes < 12_000_000


@pytest.mark.parametrize(
    "address",
    ["file:/no/such/archive.zip", "unknown://host/archive.zip", "/no/scheme.zip"],
)
def test_unreachable_file_raises_storage_error(address):
    with pytest.raises(byte_ranges.StorageError):
        batches_to_rows(
            STATEMENTS.packaging.list_members(delivered(STATEMENTS, address=address))
        )


@pytest.mark.parametrize(
    ("feed", "old", "new"),
    [
        (
            STATEMENTS,
            make_zip(MEMBERS),
            make_zip({"readme.txt": "now first"} | MEMBERS),
        ),
        (TICKERS, b"a;b\n1;2\n", b"a;b\n1;2345\n"),
        (TICKERS, b"a;b\n1;2\n", b"a;b\n3;4\n"),
    ],
    ids=["moved members", "longer text", "same size"],
)
def test_file_replaced_after_listing_raises_storage_error_and_succeeds_on_retry(
    tmp_path, feed, old, new
):
    path = tmp_path / "file"
    path.write_bytes(old)
    os.utime(path, (1, 1))
    members = list(feed.packaging.list_members(delivered(feed, address=f"file:{path}")))
    path.write_bytes(new)
    with pytest.raises(byte_ranges.StorageError, match="has changed"):
        batches_to_rows(feed.packaging.inflate(members))
    assert not any(
        block["problem"] for block in batches_to_rows(unpack_by_range(feed, path))
    )


def test_file_growing_during_zip_directory_lookup_raises_storage_error(
    tmp_path, monkeypatch
):
    path = tmp_path / "archive"
    zip_bytes = make_zip(MEMBERS)
    original_readinto = byte_ranges.ByteRangeReader.readinto
    path.write_bytes(zip_bytes[:100])

    def finish_download_and_read(reader, buffer):
        path.write_bytes(zip_bytes)
        return original_readinto(reader, buffer)

    monkeypatch.setattr(
        byte_ranges.ByteRangeReader, "readinto", finish_download_and_read
    )
    with pytest.raises(byte_ranges.StorageError, match="has changed"):
        batches_to_rows(unpack_by_range(STATEMENTS, path))


# These remote stores are fake; each is mocked with a local directory.
@pytest.mark.parametrize(
    ("store", "connection", "root"),
    [
        ("s3a://bucket", "s3://bucket/", "bucket"),
        ("gs://bucket", "gs://bucket/", "bucket"),
        ("hdfs://names:8020", "hdfs://names:8020/", "/"),
        ("abfss://box@account.example", "abfss://box@account.example/", "box/"),
    ],
)
def test_task_connects_to_remote_store_once_and_resolves_paths(
    tmp_path, monkeypatch, store, connection, root
):
    path = tmp_path / root.strip("/") / "folder #1" / "100%.zip"
    path.parent.mkdir(parents=True)
    path.write_bytes(make_zip(MEMBERS))
    mock_from_uri = Mock(
        return_value=(SubTreeFileSystem(str(tmp_path), LocalFileSystem()), root)
    )
    monkeypatch.setattr(byte_ranges, "FileSystem", Mock(from_uri=mock_from_uri))
    members = list(
        STATEMENTS.packaging.list_members(
            delivered(STATEMENTS, address=f"{store}/folder #1/100%.zip")
        )
    )
    mock_from_uri.reset_mock()
    assert [
        block["text"]
        for block in batches_to_rows(STATEMENTS.packaging.inflate(members))
    ] == [LINE] * 2
    mock_from_uri.assert_called_once_with(connection)
