import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.language import NgramHasher, fit_language_model, identify_languages
from tests.helpers import collect_by_key, data_dir
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample, documents_from_texts

TRAINING_ROWS = [
    (1, "The cat, the hat!", "en", None),
    (1, "The cat, the hat!", "en", None),
    (None, "Der Hut; DIE Tür 42", "de", None),
    (3, "кот и шляпа", "ru", None),
    (4, "unlabelled words", None, None),
    (5, None, "fr", None),
    (6, "1234", "es", None),
]


def ngrams(text):
    normalized = (
        " "
        + " ".join(
            "".join(char if char.isalpha() else " " for char in text.lower()).split()
        )
        + " "
    )
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS),
        NgramHasher(longest=3, bucket_bits=21),
        smoothing=1e-4,
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, model):
    def compute_likelihood(text, ngram_counts):
        probabilities = {
            gram: (ngram_counts[gram] + 1e-4) / (ngram_counts.total() + 1e-4 * 2**21)
            for gram in ngrams(text)
        }
        return math.prod(
            probabilities[gram] ** (count / 3) for gram, count in ngrams(text).items()
        )

    counts = {
        lang: sum(
            (ngrams(row[1]) for row in TRAINING_ROWS if row[2] == lang), Counter()
        )
        for lang in model.languages
    }
    texts = ["hut", "t", "ДОМ и", "the tür", "…ha?"]
    expected = {}
    for doc_id, text in enumerate(texts):
        scores = {
            lang: (2 if lang == "en" else 1) * compute_likelihood(text, ngram_counts)
            for lang, ngram_counts in counts.items()
        }
        expected[doc_id] = (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values()) / sum(scores.values()), abs=1e-5),
        )
    assert model.languages == ("de", "en", "ru")
    assert (
        collect_by_key(
            identify_languages(documents_from_texts(spark, texts), model),
            "doc_id",
            "lang_pred",
            "score",
        )
        == expected
    )


def test_scores_all_edge_case_rows_and_marks_text_without_letters_undetermined(
    spark, model
):
    mixed_language_row = (9, "кот " * 1000 + "the hat " * 200_000, "ru", "web")
    rows = identify_languages(
        documents(
            spark, [*EDGE_CASE_ROWS, (8, "12 ½ 😀", "en", "web"), mixed_language_row]
        ),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"] == [
        (n, 0) for n in (2, 3, 4, None, 8)
    ]
    assert rows[-1].lang_pred == "en"


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    buckets, counts, offsets = NgramHasher().count(
        ["abc", "x", "", "Some text", "more"]
    )
    expected = NgramHasher().count(["Some text"])
    assert np.array_equal(
        [buckets[offsets[3] : offsets[4]], counts[offsets[3] : offsets[4]]],
        expected[:2],
    )


@pytest.mark.parametrize("window", [1, 2, 7])
def test_ngram_counts_are_independent_of_window_size(window):
    for text in ("The cat,  the hat!", "12 ДОМ...   и a", "a b c d e", "!?!?!?!? x"):
        assert all(
            map(
                np.array_equal,
                NgramHasher().count([text], window),
                NgramHasher().count([text]),
            )
        )


def test_fits_300_languages_with_scores_independent_of_band_size(spark):
    docs = documents(
        spark, [(n, f"a {chr(0x4E00 + n) * 2}", f"l{n:03d}", None) for n in range(300)]
    ).coalesce(1)
    large_model = fit_language_model(docs)
    banded, unbanded = (
        identify_languages(docs, large_model, max_cells).collect()
        for max_cells in (1 << 24, 1 << 26)
    )
    assert sorted(row[:2] for row in banded) == [(n, f"l{n:03d}") for n in range(300)]
    assert [row.score for row in sorted(banded)] == pytest.approx(
        [row.score for row in sorted(unbanded)]
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz", None), (2, "same", "aa", None)])
    assert {
        row[1:] for row in identify_languages(docs, fit_language_model(docs)).collect()
    } == {("aa", 0.5)}


def test_handles_empty_training_and_scoring_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(
        documents_from_texts(spark, ["words"]), empty_model
    ).first() == (0, "und", 0)
    assert identify_languages(documents(spark, []), empty_model).count() == 0


def test_identifies_languages_of_held_out_sample_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample()}
    rows = queries.document_languages(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )
