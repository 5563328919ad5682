"""Remove boilerplate lines shared by many sites, using only built-in Spark functions.

Line frequency is a poor signal, since one site may repeat a line on every page, so we count distinct
sites per line instead. Counts are estimated with HyperLogLog sketches, which are built map-side and stay
small even for the most frequent line, and computed exactly when the estimate is too close to the threshold.
Counting shuffles only line hashes; the texts are shuffled once, to join with the line numbers to remove.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.llm.rows import row_key, unwrap_rows, wrap_rows
from ledgerloom.rules import require
from ledgerloom.session import materialise

_LINE_KEY = ["line_hash", "line_bytes"]
_WHITESPACE_CHARS = " \t\v\f\r"
# Estimates within this many standard errors of the threshold are recounted exactly.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from each document's full ``text``.

    Texts are split on line feeds, and lines are trimmed for comparison. Blank lines are kept and line
    order is preserved. Every row is returned with all its columns, plus ``n_lines`` and ``n_removed``,
    which overwrite existing columns of the same name. A null text stays null and has zero lines; a text
    with all lines removed becomes empty. Null sites are not counted, but their rows are still cleaned.
    Ids may be null or duplicated, and duplicate rows get the same result. Empty input gives empty output.

    Args:
        site_col: The column that identifies a row's site.
        keep_first: Keep each boilerplate line in the document with the smallest ``doc_id``, so that one
            complete copy of a widely syndicated article is retained.
        sketch_bits: The base-2 logarithm of the number of sketch registers, from 4 to 21.
    """
    require(min_sites > 1, "a shared line has at least two sites")
    occurrences = materialise(extract_line_occurrences(docs, site_col))
    matches = skew_join(
        occurrences,
        find_boilerplate_lines(occurrences, min_sites, sketch_bits),
        _LINE_KEY,
    )
    lines_to_remove = matches.filter("key != first_key") if keep_first else matches
    removals_by_doc = lines_to_remove.groupBy("key").agg(
        F.collect_set("number").alias("lost")
    )
    joined = skew_join(
        wrap_rows(docs, row_key("text")), removals_by_doc, ["key"], "left"
    )
    # Bind the lines to a lambda argument so the text is split once. A column might be re-evaluated for each line.
    cleaned_text_sql = r"""transform(array(split(row.text, '\n')), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), lost), number -> lines[number]), '\n'))[0]"""
    return unwrap_rows(
        joined,
        text=F.expr(f"IF(lost IS NULL, row.text, {cleaned_text_sql})"),
        n_lines=F.expr(r"bigint(coalesce(array_size(split(row.text, '\n')), 0))"),
        n_removed=F.expr("bigint(coalesce(array_size(lost), 0))"),
    )


def extract_line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line: document ``key``, line ``number``, line hash, byte length and site hash."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site")
    # Compute the key in a separate projection. Next to posexplode, the whole text would be rehashed for every line.
    keyed = docs.select(
        row_key("text"), site_hash, F.split("text", "\n").alias("lines")
    )
    lines = keyed.select("key", "site", F.posexplode("lines").alias("number", "line"))
    trimmed = lines.withColumn(
        "line", F.btrim("line", F.lit(_WHITESPACE_CHARS))
    ).filter("line != ''")
    return trimmed.selectExpr(
        "* EXCEPT (line)",
        "xxhash64(line) AS line_hash",
        "octet_length(line) AS line_bytes",
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return lines found on at least ``min_sites`` sites, with a ``sites`` count, ``is_exact`` flag and ``first_key``."""
    margin = 1 + _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimates = occurrences.groupBy(*_LINE_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("key").alias("first_key"),
    )
    candidates = materialise(estimates.filter(F.col("sites") >= min_sites - margin))
    is_above_margin = F.col("sites") > min_sites + margin
    borderline = skew_join(occurrences, candidates.filter(~is_above_margin), _LINE_KEY)
    exact_counts = borderline.groupBy(*_LINE_KEY, "first_key").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed)
    )
