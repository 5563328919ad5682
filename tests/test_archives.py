"""Tests for file version pruning and for reading large archives by member and byte range. All files are synthetic."""

import csv
import io
import random
import zipfile
from collections import defaultdict
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs import ingest
from ledgerloom.plans.ingestion import queries
from ledgerloom.sources import deliveries
from ledgerloom.sources import landed as reader
from ledgerloom.sources.landed import SHARES, STATEMENTS
from ledgerloom.sources.records import (
    split_fields_expr,
    iter_record_blocks,
    split_records_expr,
)
from ledgerloom.sources.tables import read_table
from tests.builders import (
    SHARE_HEADER,
    STATEMENT_HEADER,
    make_arrow_table,
    create_data_folder,
    make_landed_file,
    read_sample_rows,
    make_statement_archive,
    table,
    make_zip,
)
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    list_files,
    make_df,
    get_shuffled_columns,
)
from tests.test_ingestion import EDGE_CASE_FILES, SHARE_MEMBER


def make_mixed_uri_table(spark, files, folder):
    """Build a landed_files DataFrame in which every other row has a URI under `folder` instead of inline bytes."""
    for file in files[::2]:
        (folder / str(file["file_id"])).write_bytes(file["file_bytes"] or b"")
    is_external = f"file_id IN ({', '.join(str(file['file_id']) for file in files[::2])}) AND file_bytes IS NOT NULL"
    return table(spark, "landed_files", files).selectExpr(
        "* EXCEPT (file_bytes)",
        f"IF({is_external}, NULL, file_bytes) AS file_bytes",
        f"IF({is_external}, 'file:{folder}/' || file_id, NULL) AS file_uri",
    )


def count_scanned_rows(df):
    """Return the output row count of the DataFrame's only Parquet scan. The DataFrame must be collected first."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("feed", reader.FEEDS, ids=lambda feed: feed.dataset)
def test_member_and_byte_range_reads_match_small_file_reads(spark, tmp_path, feed):
    files = read_sample_rows("landed_files") + EDGE_CASE_FILES
    unpacked_small = reader.Unpacked(table(spark, "landed_files", files), feed)
    large_file_feed = replace(feed, packaging=replace(feed.packaging, small_bytes=-1))
    unpacked_large = reader.Unpacked(
        make_mixed_uri_table(spark, files, tmp_path), large_file_feed
    )
    assert_same_rows(unpacked_large.lines().collect(), unpacked_small.lines().collect())
    assert_same_rows(
        unpacked_large.findings().collect(), unpacked_small.findings().collect()
    )


def test_superseded_versions_are_pruned_from_scan_and_output(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    single_version_files = [
        make_statement_archive(i, folder=f"old{i}") for i in range(20)
    ]
    multi_version_files = [
        make_statement_archive(20 + i, folder=str(i % 20)) for i in range(11 * 20 + 3)
    ]
    pq.write_table(
        make_arrow_table("landed_files", single_version_files + multi_version_files),
        tmp_path / "landed_files.parquet",
        20,
    )
    files_df = read_table(spark, str(tmp_path), "landed_files")
    selected_df = reader.get_files_to_read(
        files_df, STATEMENTS, reader.get_latest_deliveries(files_df, STATEMENTS)
    )
    assert sorted(row.file_id for row in selected_df.collect()) == [
        *range(20),
        *range(223, 243),
    ]
    assert count_scanned_rows(selected_df) == 43


def test_superseded_file_is_never_opened(spark, warehouse, tmp_path):
    files_df = table(
        spark,
        "landed_files",
        [make_statement_archive(file_id, amount=file_id) for file_id in range(11)],
    )
    only_latest_readable_df = files_df.selectExpr(
        "* EXCEPT (file_bytes)",
        "IF(file_id = 10, file_bytes, NULL) AS file_bytes",
        f"'file:{tmp_path}/no' AS file_uri",
    )
    checkpoint_files_before = list_files(spark.conf.get("spark.checkpoint.dir"))
    ingest.ingest_statements(only_latest_readable_df, warehouse)
    assert collect_by_key(warehouse.filings.read(), "year", "amount") == {2020: 10}
    assert list_files(spark.conf.get("spark.checkpoint.dir")) <= checkpoint_files_before


@pytest.mark.parametrize("max_listed", [3, 100])
def test_select_copies_returns_same_ids_above_and_below_max_listed(
    spark, cluster_plans, max_listed
):
    ids = [-(2**63), 2**63 - 1, *range(0, 200, 3)]
    files_df = make_df(
        spark, "file_id bigint", [(file_id,) for file_id in {*ids, *range(200)}]
    )
    selected_df = deliveries.select_copies(
        files_df,
        make_df(spark, "file_id bigint", [(file_id,) for file_id in ids]),
        max_listed,
    )
    assert sorted(row.file_id for row in selected_df.collect()) == sorted(ids)


@pytest.mark.parametrize(("words", "content_moves"), [(200, False), (1, True)])
def test_select_copies_above_max_listed_shuffles_bytes_only_if_prefilter_is_saturated(
    spark, cluster_plans, monkeypatch, words, content_moves
):
    files_df = make_df(
        spark,
        "file_id bigint, file_bytes binary",
        [(file_id, b"zip") for file_id in range(-11_000, 11_000)],
    )
    ids_df = make_df(
        spark, "file_id int", [(file_id,) for file_id in range(-11_000, 11_000, 11)]
    )
    monkeypatch.setattr(deliveries, "sieved", partial(deliveries.sieved, words=words))
    assert deliveries.sieved(files_df, ids_df, "file_id").count() > ids_df.count()
    selected_df = deliveries.select_copies(files_df, ids_df, max_listed=1_900)
    assert sorted(selected_df.collect()) == [
        (file_id, b"zip") for file_id in range(-11_000, 11_000, 11)
    ]
    assert ("file_bytes" in get_shuffled_columns(selected_df)) == content_moves


def test_covering_ranges_exclude_largest_gaps():
    ids = np.array([5, 6, 7, 9, 100, 2**63 - 1, -(2**63)])
    assert deliveries.compute_covering_ranges(ids, 4) == [
        (-(2**63),) * 2,
        (5, 9),
        (100, 100),
        (2**63 - 1,) * 2,
    ]
    assert deliveries.compute_covering_ranges(ids[:3]) == [(5, 7)]


@pytest.mark.parametrize("block_bytes", [1, 5, 1_000])
def test_quoted_text_parsing_matches_csv_module_for_any_block_size(spark, block_bytes):
    rng = random.Random(block_bytes)
    texts = [
        "".join(rng.choices('aé;;"""\r\n\n\\ ', k=rng.randrange(40)))
        for _ in range(3_000)
    ]
    blocks = [
        (text_id, header.decode(), block.decode())
        for text_id, text in enumerate(texts)
        for header, block in iter_record_blocks(
            io.BytesIO(text.encode()), True, block_bytes=block_bytes
        )
    ]
    records_expr = f"transform({split_records_expr('text', True)}, record -> {split_fields_expr('record', True)})"
    blocks_df = make_df(spark, "number int, header string, text string", blocks).filter(
        "header != ''"
    )
    actual = {}
    for text_id, column_names, rows in blocks_df.selectExpr(
        "number", split_fields_expr("header", True), records_expr
    ).collect():
        actual.setdefault(text_id, [column_names]).extend(rows)
    for text_id, text in enumerate(texts):
        assert actual.get(text_id, []) == list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        )


def test_ingests_archive_over_4gb_from_landing_folder(spark, warehouse, tmp_path):
    members = [
        (
            STATEMENTS,
            "dfp_cia_aberta_BPA_con_2020.csv",
            f"{STATEMENT_HEADER}\nA;1;ÚLTIMO;1;Ativo;7;MIL\n",
        ),
        (
            SHARES,
            SHARE_MEMBER,
            f'Nota;{SHARE_HEADER}\n"one;\r\ntwo";A;1;Capital Emitido;9\n',
        ),
    ]
    for feed, name, text in members:
        path = (
            tmp_path
            / "landing"
            / feed.dataset
            / "folder #1 ação"
            / f"{feed.packaging.archive}_2020.zip"
        )
        path.parent.mkdir(parents=True)
        with path.open("wb") as file:
            # A sparse file puts the member at an offset that requires ZIP64 without using the disk space.
            file.seek(5 << 30)
            with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
                archive.writestr(name, text.encode("latin-1"))
    files_df = deliveries.read_landing_folder(spark, str(tmp_path / "landing"))
    ingest.ingest_statements(files_df, warehouse)
    ingest.ingest_shares(files_df, warehouse)
    for path in (tmp_path / "landing").rglob("*.zip"):
        path.unlink()
    assert collect_by_key(warehouse.filings.read(), "company_id", "amount") == {
        "A": 7_000
    }
    assert collect_by_key(warehouse.shares.read(), "company_id", "shares") == {"A": 9}


def test_read_landing_folder_loads_bytes_inline_when_range_reads_are_disabled(
    spark, tmp_path
):
    file = make_statement_archive(1)
    (tmp_path / file["file_path"]).parent.mkdir(parents=True)
    (tmp_path / file["file_path"]).write_bytes(file["file_bytes"])
    files_df = deliveries.read_landing_folder(spark, str(tmp_path), by_range=False)
    assert collect_by_key(files_df, "file_path", "file_bytes", "file_uri") == {
        file["file_path"]: (file["file_bytes"], None)
    }


def test_large_member_is_parsed_by_multiple_tasks(spark):
    rng, num_lines = random.Random(1), 20_000
    text = "".join(
        f"A;1;ÚLTIMO;{n};{rng.randbytes(500).hex()};{n};MIL\n" for n in range(num_lines)
    )
    content = make_zip(
        {"dfp_cia_aberta_BPA_con_2020.csv": f"{STATEMENT_HEADER}\n{text}"},
        zipfile.ZIP_STORED,
    )
    files_df = table(
        spark,
        "landed_files",
        [make_landed_file(1, "statements/x/dfp_cia_aberta_2020.zip", content)],
    )
    lines_df = (
        reader.read_latest(files_df, STATEMENTS)
        .lines()
        .selectExpr("amount", "spark_partition_id() AS task")
    )
    num_tasks, total = lines_df.selectExpr(
        "count(DISTINCT task)", "sum(bigint(amount))"
    ).first()
    assert num_tasks > 1 and total == sum(range(num_lines))


def test_repartition_by_size_isolates_large_members_first_and_balances_small_ones(
    spark, cluster_plans
):
    large_members = [(1, 0, 90_000), (1, 5, 40_000), (2, 0, 40_000), (3, 7, 30_000)]
    small_members = [(i // 10 + 4, i, 100) for i in range(800)] + [
        (0, None, None),
        (0, 3, 1),
        (0, 3, 1),
    ]
    repartitioned_df = reader.repartition_by_size(
        make_df(
            spark,
            "file_id bigint, start bigint, size bigint",
            small_members + large_members,
        )
    )
    partitions = defaultdict(list)
    for *member, partition_id in repartitioned_df.selectExpr(
        "*", "spark_partition_id()"
    ).collect():
        partitions[partition_id].append(tuple(member))
    assert [
        partitions.pop(partition_id) for partition_id in range(len(large_members))
    ] == [[member] for member in large_members]
    assert_same_rows(
        [member for members in partitions.values() for member in members], small_members
    )
    assert len(partitions) == 8 and max(map(len, partitions.values())) < 140


@pytest.mark.parametrize("small_bytes", [-1, 1 << 20])
def test_excluded_statement_types_yield_no_lines_but_are_still_validated(
    spark, small_bytes
):
    def make_archive(**texts):
        return make_zip(
            {
                f"dfp_cia_aberta_{doc_type}_con_2020.csv": text
                for doc_type, text in texts.items()
            },
            zipfile.ZIP_STORED,
        )

    short_csv, long_csv = (
        f"{STATEMENT_HEADER}\n" + "A;1;ÚLTIMO;1;Ativo;7;MIL\n" * num_lines
        for num_lines in (1, 5_000)
    )
    contents = make_archive(
        BPA=short_csv, DVA=long_csv, DFC_MI=long_csv, DMPL="VERSAO\n1"
    ), make_archive(BPA=short_csv, DVA=f"{long_csv}last")
    files = [
        make_landed_file(
            file_id,
            f"statements/{file_id}/dfp_cia_aberta_2020.zip",
            content.replace(b"last", b"lost"),
        )
        for file_id, content in enumerate(contents)
    ]
    feed = reader.build_statements_feed(["BPA", "DFC"])
    feed = replace(feed, packaging=replace(feed.packaging, small_bytes=small_bytes))
    unpacked = reader.Unpacked(table(spark, "landed_files", files), feed)
    assert collect_by_key(unpacked.lines(), "file_id", "source_file") == {
        0: "dfp_cia_aberta_BPA_con_2020.csv"
    }
    assert collect_by_key(unpacked.findings(), "file_id", "reason") == {
        0: "MISSING_COLUMNS",
        1: "UNREADABLE",
    }


def read_reference_directory(file):
    try:
        return zipfile.ZipFile(io.BytesIO(file["file_bytes"] or b"")).infolist()
    except zipfile.BadZipFile:
        return None


def test_inventory_reports_correct_byte_range_for_each_member(spark, tmp_path):
    files = [
        file
        for file in read_sample_rows("landed_files", "sf0.01")
        if file["dataset"] in ("statements", "shares")
    ]
    inventory_rows = queries.archive_inventory(spark, data_dir("sf0.01")).collect()
    expected = [
        (file["file_id"], "", None, None, None)
        for file in files
        if read_reference_directory(file) is None
    ]
    for file in files:
        for entry in read_reference_directory(file) or ():
            start = entry.header_offset + len(entry.FileHeader())
            expected.append(
                (file["file_id"], entry.filename, start, entry.file_size, entry.CRC)
            )
    assert_same_rows(
        [
            (row.file_id, row.member, row.start, row.size, row.crc)
            for row in inventory_rows
        ],
        expected,
    )
    share_file_ids = {file["file_id"] for file in files if file["dataset"] == "shares"}
    mixed_uri_rows = reader.inventory(
        make_mixed_uri_table(spark, files, tmp_path), SHARES
    ).collect()
    assert_same_rows(
        mixed_uri_rows, [row for row in inventory_rows if row.file_id in share_file_ids]
    )


def test_republished_members_detects_changes_in_decompressed_content(spark, tmp_path):
    path = "shares/repacked/fre_cia_aberta_2020.zip"
    files = read_sample_rows("landed_files", "sf0.01") + [
        make_landed_file(-4, path, make_zip({"same": "a", "gone": "b", "edited": "c"})),
        make_landed_file(-3, path, b"cut off"),
        make_landed_file(
            -2,
            path,
            make_zip({"new": "b", "edited": "d", "same": "a"}, zipfile.ZIP_STORED),
        ),
        make_landed_file(-1, path, make_zip({})),
    ]
    versions_by_path, expected = defaultdict(list), []
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        if read_reference_directory(file) is not None:
            archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
            versions_by_path[file["file_path"]].append(
                (file["file_id"], {n: archive.read(n) for n in archive.namelist()})
            )
    for (old_id, old), (new_id, new) in (
        pair for versions in versions_by_path.values() for pair in pairwise(versions)
    ):
        changes = {
            name: "UNCHANGED" if old[name] == new[name] else "CHANGED"
            for name in old.keys() & new
        }
        changes = dict.fromkeys(old, "REMOVED") | dict.fromkeys(new, "ADDED") | changes
        expected += [(new_id, old_id, *change) for change in changes.items()]
    result_df = queries.republished_members(
        spark, create_data_folder(tmp_path, landed_files=files)
    )
    assert_same_rows(
        result_df.select("file_id", "previous_file_id", "member", "change").collect(),
        expected,
    )
