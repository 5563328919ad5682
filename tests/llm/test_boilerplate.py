import re
from collections import Counter

from ledgerloom.llm import boilerplate, queries, sql
from ledgerloom.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.helpers import collect_by_key
from tests.llm.corpus import EDGE_CASE_ROWS, assert_sample_matches_sql, documents

PAGES = [
    (1, "Cookies?\nFirst story\n\nHome", "en", "a"),
    (2, "Second story\r\n  Cookies?\r\n\nHome\nCookies?", "en", "b"),
    (3, "Cookies?", "en", "c"),
    (4, "\nHome\nCookies?\ncookies?", "en", None),
    *((n, "Home\nMotto of one site", "en", "a") for n in range(5, 50)),
]


def test_removes_only_lines_shared_by_enough_distinct_sites(spark):
    cleaned = collect_by_key(
        remove_boilerplate(documents(spark, PAGES), min_sites=3),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    )
    assert [cleaned[n] for n in range(1, 6)] == [
        ("First story\n\nHome", 4, 1),
        ("Second story\r\n\nHome", 5, 2),
        ("", 1, 1),
        ("\nHome\ncookies?", 4, 1),
        ("Home\nMotto of one site", 2, 0),
    ]


def test_keep_first_preserves_boilerplate_in_first_document(spark):
    cleaned = remove_boilerplate(
        documents(spark, PAGES[:4]), min_sites=3, keep_first=True
    )
    assert collect_by_key(cleaned, "doc_id", "n_removed") == {1: 0, 2: 2, 3: 1, 4: 1}


def test_exact_counts_replace_sketch_estimates_near_threshold(spark):
    site_counts = [3, *range(190, 211), 900]
    rows = [
        (site, "\n".join("x" * n for n in site_counts if site < n), "en", str(site))
        for site in range(900)
    ]
    boilerplate_lines = find_boilerplate_lines(
        extract_line_occurrences(documents(spark, rows)), min_sites=200, sketch_bits=7
    )
    counts = collect_by_key(boilerplate_lines, "line_bytes", "sites", "is_exact")
    assert counts.pop(900)[1] is False
    assert counts == {n: (n, True) for n in range(200, 211)}


def test_cleans_long_text_and_preserves_edge_case_rows_and_extra_columns(spark):
    content_lines = [f"line {n}" for n in range(100_000)]
    boilerplate_rows = [
        (20, "\nMenu\n".join(content_lines), "en", "a"),
        (None, "Menu\nx", "en", "b"),
    ]
    boilerplate_rows += [(None, "y\nMenu", "en", "c")] * 2
    docs = documents(spark, EDGE_CASE_ROWS + boilerplate_rows)
    cleaned = remove_boilerplate(docs, min_sites=3).where(
        "text IS DISTINCT FROM 'Menu'"
    )
    expected = [
        (20, "\n".join(content_lines), "en", "a"),
        (None, "x", "en", "b"),
        *[(None, "y", "en", "c")] * 2,
        *EDGE_CASE_ROWS,
    ]
    assert cleaned.columns == docs.columns
    assert Counter((*row[:4], row.lost) for row in cleaned.collect()) == Counter(
        (*row, "extra") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_plan_uses_hll_sketch_without_python_udfs_or_cross_joins(spark, monkeypatch):
    monkeypatch.setattr(boilerplate, "materialise", lambda df: df)
    plan = (
        remove_boilerplate(documents(spark, PAGES))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "partial_hll_sketch_agg" in plan and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan
    )


def test_sample_matches_exact_sql(spark):
    assert_sample_matches_sql(
        spark, queries.boilerplate_free_texts, "documents", sql.BOILERPLATE_FREE_TEXTS
    )
