import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerloom.llm import quality, queries
from ledgerloom.llm.quality import (
    COUNT_COLUMNS,
    SIGNALS,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import collect_by_key, data_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    sample,
    documents_from_texts,
    words,
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "B",
        "é#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1f",
        "\xa0",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n % 40)), "en", "web")
        for n in range(100, 700)
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert Counter((*row[:6], row.base_failed) for row in results) == Counter(
        (r[0], *reference_counts(r[1])) for r in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_windowed_counts_match_whole_text_counts(spark):
    rng, fragments = random.Random(2), [
        "a",
        "B",
        "é#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x1f",
    ]
    for text in ("".join(rng.choices(fragments, k=size)) for size in range(1, 200)):
        whole, windowed = quality._compute_text_counts(
            pa.array([text])
        ), quality._compute_long_text_counts(memoryview(text.encode()), 5)
        assert [whole[name] for name in COUNT_COLUMNS] == [
            windowed[name] for name in COUNT_COLUMNS
        ]
    long_text = f"{prose(1, 200_000)}\n{prose(1, 6_000)}"
    assert (
        evaluate_quality(documents_from_texts(spark, [long_text])).first()[1:6]
        == reference_counts(long_text)[:5]
    )


def test_base_rules_fail_just_past_thresholds(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        prose(0, 49),
        prose(0, 50),
        half_repeated,
        f"{prose(1, 15)} {prose(2, 29)} {prose(1, 15)}",
    ]
    verdicts_df = evaluate_quality(documents_from_texts(spark, texts))
    assert collect_by_key(verdicts_df, "doc_id", "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_outlier_thresholds_are_per_language_and_source_except_for_small_groups(spark):
    def make_symbol_text(seed):
        return prose(seed).replace(" ", "* ", 25)

    def make_long_word_text(seed):
        return " ".join(word + "schaft" for word in words(prose(seed)))

    groups = [
        (prose, "en", "web", 3_000, ""),
        (make_symbol_text, "en", "wiki", 900, ""),
        (make_long_word_text, "de", "web", 900, ""),
        (make_symbol_text, "en", "web", 600, "symbols"),
        (make_long_word_text, "en", "web", 5, "word_length"),
        (lambda seed: prose(seed).upper(), "en", "web", 5, "capitals"),
        (make_symbol_text, "en", "tiny", 3, "symbols"),
        (prose, None, None, 1, ""),
    ]
    cases = [
        (make_text, lang, source, outliers)
        for make_text, lang, source, size, outliers in groups
        for _ in range(size)
    ]
    docs = documents(
        spark,
        [
            (n, make_text(n), lang, source)
            for n, (make_text, lang, source, _) in enumerate(cases)
        ],
    )
    assert collect_by_key(evaluate_quality(docs), "doc_id", "outliers", "kept") == {
        n: (outliers, not outliers) for n, (*_, outliers) in enumerate(cases)
    }


def test_filter_preserves_valid_rows_that_share_an_id_with_rejected_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "too short", "en", "web")])
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter((*row[:4], row.kept) for row in filtered_df.collect()) == Counter(
        (*row, "extra") for row in EDGE_CASE_ROWS if len(words(row[1])) >= 50
    )


def test_handles_empty_and_fully_rejected_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert collect_by_key(
        evaluate_quality(documents_from_texts(spark, [None, "a"])), "doc_id", "kept"
    ) == {0: False, 1: False}


def test_sample_verdicts_agree_with_labels(spark):
    rows = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, data_dir("sf0.01")).collect()
    }
    assert {n: row[1:7] for n, row in rows.items()} == {
        doc["doc_id"]: reference_counts(doc["text"]) for doc in sample()
    }
    labels = [
        label for label in sample("labels") if not rows[label["doc_id"]].base_failed
    ]
    confusion = Counter(
        (label["quality"], rows[label["doc_id"]].kept) for label in labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_sample_verdicts_match_exact_quartile_reference(spark):
    docs = [doc for doc in sample() if not reference_counts(doc["text"])[-1]]
    counts = quality._compute_text_counts(pa.array([doc["text"] for doc in docs]))
    languages, sources = (
        np.array([doc[name] for doc in docs]) for name in ("lang", "source")
    )
    rejected_ids = set()
    for signal in SIGNALS:
        values = counts[signal.numerator] / counts[signal.denominator]
        for doc, value in zip(docs, values):
            language_mask = languages == doc["lang"]
            quartiles = np.quantile(values, (0.25, 0.5, 0.75), method="inverted_cdf")
            for group_values in (
                values[language_mask],
                values[language_mask & (sources == doc["source"])],
            ):
                group_quartiles = np.quantile(
                    group_values, (0.25, 0.5, 0.75), method="inverted_cdf"
                )
                quartiles = (len(group_values) * group_quartiles + 100 * quartiles) / (
                    len(group_values) + 100
                )
            distance = (value - quartiles[1]) / max(
                np.diff(quartiles).min(), signal.least_spread
            )
            if (
                signal.high_is_bad
                and distance > 7
                or signal.low_is_bad
                and distance < -7
            ):
                rejected_ids.add(doc["doc_id"])
    accepted_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, data_dir("sf0.01"))
        .filter("kept")
        .collect()
    }
    assert (
        rejected_ids and accepted_ids == {doc["doc_id"] for doc in docs} - rejected_ids
    )
