"""Train the PII tagger on a bounded sample, and apply it and the regex patterns to each document's full text."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.llm.pii.examples import WORD_LISTS, generate_synthetic_examples
from ledgerloom.llm.pii.patterns import Span, find_pattern_spans
from ledgerloom.llm.pii.tagger import WINDOW_CHARACTERS, Tagger, train
from ledgerloom.llm.rows import doc_id, deterministic_uniform, sanitized_text
from ledgerloom.llm.tasks import map_texts

# Matches a run of whole words without digits or email addresses, for use as non-PII background text.
_PLAIN_WORDS_PATTERN = r"\s([^0-9@]+)\s"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SPANS_DDL = "array<struct<kind string, start bigint, end bigint>>"


def fit_tagger(
    labelled_df: DataFrame, max_examples: int = 2_000, max_characters: int = 5_000
) -> Tagger:
    """Train a tagger on rows with ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    Uses a deterministic random sample of at most ``max_examples`` rows with at most ``max_characters`` characters.
    Rows with null text or null spans are skipped as unlabelled. A tagger trained on no examples tags nothing.
    """
    valid_df = labelled_df.select("text", "spans").filter(
        F.col("spans").isNotNull() & (F.length("text") <= max_characters)
    )
    sample = _sample_distinct_rows(valid_df, max_examples, seed=0)
    return train(
        [
            (text, [Span(span.kind, span.start, span.end) for span in spans])
            for text, spans in sample
        ]
    )


def bootstrap_tagger(
    docs: DataFrame, examples: int = 2_000, passage_characters: int = 200, seed: int = 0
) -> Tagger:
    """Train a tagger for names, street addresses, telephone and account numbers, and secrets on synthetic data.

    ``generate_synthetic_examples`` injects PII into a deterministic random sample of at most ``examples``
    passages. Each has at most ``passage_characters`` characters and starts at a random offset in one of the ``docs``.
    """
    start_expr = f"1 + int(pmod(xxhash64(doc_id, {seed}), greatest(length(text) - {passage_characters}, 1)))"
    excerpt = F.expr(
        f"substring(' ' || text || ' ', {start_expr}, {passage_characters})"
    )
    passages_df = docs.select(
        F.regexp_extract(excerpt, _PLAIN_WORDS_PATTERN, 1).alias("passage"), "doc_id"
    )
    sample = _sample_distinct_rows(passages_df.filter("passage != ''"), examples, seed)
    return train(
        generate_synthetic_examples([row.passage for row in sample], examples, seed),
        WORD_LISTS,
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, redact: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and two arrays of (kind, start, end) PII spans found in its full ``text``.

    ``matched`` contains the emails, IP addresses, card numbers and international phone numbers found by the
    regex patterns. ``tagged`` contains additional spans found by the tagger, sorted by kind and start. If
    ``redact`` is set, ``redacted`` contains the text with each span replaced by its kind, such as ``[EMAIL]``.

    Null text is treated as empty and has no spans. Rows are processed independently, so null ids and duplicate
    rows are allowed. Label ties resolve to non-PII, then to the first kind. Long texts are tagged in windows,
    with skip edges crossing window boundaries. Other columns are ignored regardless of name.
    Empty input produces no rows. No shuffle is required.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = f"doc_id bigint, matched {_SPANS_DDL}, tagged {_SPANS_DDL}" + (
        ", redacted string" if redact else ""
    )
    scan_batch = partial(_scan, shared=broadcast_tagger, redact=redact)
    return map_texts(
        docs.select(doc_id(), sanitized_text()), scan_batch, schema, WINDOW_CHARACTERS
    )


def _sample_distinct_rows(df: DataFrame, size: int, seed: int) -> list[Row]:
    """Sample at most ``size`` distinct rows. The prefilter keeps about twice that many, regardless of task count."""
    sample_key = deterministic_uniform(*df.columns, seed=seed)
    return (
        df.filter(sample_key * df.count() <= 2 * size)
        .distinct()
        .orderBy(sample_key)
        .take(size)
    )


def _scan(docs: pa.RecordBatch, shared: Broadcast, redact: bool) -> pa.RecordBatch:
    texts = docs["text"].to_pylist()
    matched = [find_pattern_spans(text) for text in texts]
    tagged = [
        sorted(_filter_uncovered_spans(*spans))
        for spans in zip(shared.value.tag(texts), matched)
    ]
    columns = {
        "doc_id": docs["doc_id"],
        "matched": pa.array(matched, _SPANS_ARROW_TYPE),
        "tagged": pa.array(tagged, _SPANS_ARROW_TYPE),
    }
    if redact:
        redacted = [
            _redact_spans(text, matched_spans + tagged_spans)
            for text, matched_spans, tagged_spans in zip(texts, matched, tagged)
        ]
        columns["redacted"] = pa.array(redacted, pa.string())
    return pa.record_batch(columns)


def _filter_uncovered_spans(
    spans: list[Span], existing_spans: Sequence[Span]
) -> list[Span]:
    """Return the spans that are not fully covered by ``existing_spans``."""
    if not spans or not existing_spans:
        return spans
    covered = np.zeros(max(span.end for span in spans), bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with ``[KIND]`` placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
