"""From raw documents to packed training sequences, in five stages that hand on their result as Parquet.

Every stage processes full texts of any length, accepts nulls in any column, drops columns other than
``COLUMNS``, and returns an empty output for an empty input. See the operators' docstrings for tie-breaking rules.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.boilerplate import remove_boilerplate
from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from ledgerloom.llm.quality import filter_by_quality
from ledgerloom.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    RECIPE,
    SEQUENCE_LENGTH,
    read_corpus_table,
)
from ledgerloom.llm.rows import WORD_PATTERN
from ledgerloom.llm.tokens import get_vocabulary_path
from ledgerloom.session import build_session, written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(docs.select(*COLUMNS))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except from their first document, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Documents with no lines removed, including null or empty
    ones, pass through unchanged. Duplicate rows are treated identically.
    """
    cleaned = remove_boilerplate(docs.select(*COLUMNS), keep_first=True)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Identical rows collapse to one. Texts without words and rows with a null id are never considered duplicates.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears twice with the same id.

    A null source is treated as its own source, a null text has no words, and duplicate rows are sampled together.
    The output is unordered, since packing shuffles it.
    """
    return mix_sources(docs.select(*COLUMNS), RECIPE, in_order=False).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and assign each chunk of token ids a sequence and offset.

    The two copies of a document never share a sequence, and sequences are numbered in shuffled order.
    A null or empty text yields one chunk containing only the end token id.
    """
    chunks = tokenize_and_split(
        docs, get_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH, RECIPE.max_epochs).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one padded row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    sequences = assemble_sequences(
        run(build_session(), args.data), SEQUENCE_LENGTH, PACKING_END_ID
    )
    sequences.write.parquet(args.out, compression="zstd")


if __name__ == "__main__":
    main()
