from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_packing import expected_pieces, fills

FOOTER = "Subscribe to our newsletter."
SYNTHETIC_ROWS = [
    *(
        (100 + n, f"{prose(100 + n)}\n{FOOTER}", "en", f"site{n % 6}")
        for n in range(60)
    ),
    *((200 + n, prose(200), "en", f"site{n}") for n in range(6)),
    (300, prose(101) + " Postscript.", "en", "site0"),
    (301, prose(301).replace(" ", "### "), "en", "site0"),
]


def make_documents_with_lengths(spark, rows):
    return documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")


def run_pipeline(spark, folder, rows):
    make_documents_with_lengths(spark, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(folder))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the rows written by each stage, keyed by stage name."""
    write_stage = corpus_pipeline.written
    stage_outputs = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "written",
            lambda df, name: stage_outputs.setdefault(name, write_stage(df, name)),
        )
        run_pipeline(
            spark, tmp_path_factory.mktemp("corpus"), EDGE_CASE_ROWS + SYNTHETIC_ROWS
        )
    return {name: df.collect() for name, df in stage_outputs.items()}


def ids(rows):
    return Counter(row[0] for row in rows)


def test_intermediate_stages_output_document_columns_with_correct_lengths(results):
    assert list(results) == [name for name, _ in corpus_pipeline.STAGES]
    for rows in list(results.values())[:-1]:
        assert all(
            tuple(row.asDict()) == corpus_pipeline.COLUMNS
            and row.n_chars == len(row.text)
            for row in rows
        )


def test_each_filter_drops_only_expected_documents(results):
    after_quality, after_line_dedup, after_jaccard = (
        ids(results[name]) for name in ("quality_rules", "line_dedup", "jaccard_join")
    )
    assert ids(EDGE_CASE_ROWS + SYNTHETIC_ROWS) - after_quality == Counter(
        [2, 3, 4, -8, None, 301]
    )
    assert after_quality - after_line_dedup == Counter(range(201, 206))
    assert after_line_dedup - after_jaccard == Counter([6, 7, 300])
    assert {
        row.doc_id
        for row in results["line_dedup"]
        if FOOTER in row.text or row.text == prose(200)
    } == {100, 200}


def test_mixing_upsamples_documents_and_packing_separates_duplicates(results):
    mixed = results["source_mixing"]
    pieces = results["packing"]
    assert (
        set(mixed) <= set(results["jaccard_join"]) and max(Counter(mixed).values()) == 2
    )
    expected = expected_pieces(
        [row.doc_id for row in mixed], [row.text for row in mixed], 2048
    )
    assert (
        Counter(
            (piece.doc_id, piece.start, piece.ids, piece.doc_tokens) for piece in pieces
        )
        == expected
    )
    assert len({(piece.ids, piece.sequence_id) for piece in pieces}) == len(pieces)
    assert sum(fills(pieces, 2048)) == sum(piece.length for piece in pieces)


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    def count_output_rows(stage):
        df = stage(spark, make_documents_with_lengths(spark, EDGE_CASE_ROWS), "unused")
        assert tuple(df.columns) == corpus_pipeline.COLUMNS
        return Counter(row[:4] for row in df.collect())

    assert count_output_rows(corpus_pipeline.strip_boilerplate) == Counter(
        EDGE_CASE_ROWS
    )
    assert count_output_rows(corpus_pipeline.drop_copies) == Counter(
        {row for row in EDGE_CASE_ROWS if row[0] != 7}
    )
    assert (
        Counter(EDGE_CASE_ROWS)
        <= count_output_rows(corpus_pipeline.mix)
        <= Counter(EDGE_CASE_ROWS * 2)
    )
    pieces = corpus_pipeline.pack(
        spark, make_documents_with_lengths(spark, EDGE_CASE_ROWS), "unused"
    )
    assert ids(pieces.filter("start = 0").collect()) == ids(EDGE_CASE_ROWS)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
