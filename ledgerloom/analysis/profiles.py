"""Single-pass data profiling for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_select_exprs, array_literal, to_named_columns
from ledgerloom.functions.text import normalise_text, strip_whitespace
from ledgerloom.session import materialise

# 2^14 HyperLogLog registers give a standard error under 1%, using at most 8 KB per sketch.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def filing_profile(lines: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct counts of companies, codes and descriptions, per source file and overall.

    The overall row merges the per-file sketches, so the input is scanned only once.
    """
    value_exprs = {
        "companies": strip_whitespace("company_id"),
        "codes": strip_whitespace("account_code"),
        "descriptions": normalise_text("account_desc"),
    }
    sketch_exprs = {
        name: f"hll_sketch_agg(nullif({name}, ''), {_SKETCH_BITS})"
        for name in value_exprs
    }
    by_file = lines.selectExpr("source_file", *to_select_exprs(value_exprs)).groupBy(
        "source_file"
    )
    file_stats = materialise(
        by_file.agg(*to_named_columns(line_count="count(*)", **sketch_exprs))
    )
    merge_exprs = {name: f"hll_union_agg({name})" for name in value_exprs}
    overall_stats = file_stats.agg(
        *to_named_columns(
            source_file="'*'",
            line_count="coalesce(sum(line_count), 0)",
            **merge_exprs,
            overall="true",
        )
    )
    all_stats = file_stats.selectExpr("*", "false AS overall").unionByName(
        overall_stats
    )
    # Union each sketch with itself: a merged sketch is estimated from its registers alone, so row order has no effect.
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union({name}, {name}))" for name in value_exprs
    }
    return all_stats.selectExpr(
        "overall", "source_file", "line_count", *to_select_exprs(estimate_exprs)
    )


def frequent_descriptions(lines: DataFrame, one_in: int = 200) -> DataFrame:
    """Return exact counts of the normalised descriptions found on at least ``1 / one_in`` of lines with a description.

    Raw descriptions are aggregated first, so normalisation runs once per distinct value rather than once per line.
    """
    raw_counts = lines.groupBy("account_desc").agg(
        *to_named_columns(line_count="count(*)")
    )
    by_description = raw_counts.selectExpr(
        f"{normalise_text('account_desc')} AS description", "line_count"
    ).groupBy("description")
    counts = by_description.agg(
        *to_named_columns(line_count="sum(IF(description = '', 0, line_count))")
    ).filter("line_count > 0")
    return counts.filter(
        F.col("line_count") * one_in >= counts.agg(F.sum("line_count")).scalar()
    )


def ratio_quantiles(panel: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute five approximate quantiles of each metric per category and year, using mergeable sketches."""
    group_key = ["category", "year", "metric"]
    values = panel.unpivot(group_key[:2], list(metrics), "metric", "value").filter(
        "value IS NOT NULL"
    )
    percentile_expr = f"percentile_approx(value, {array_literal(_QUANTILES.values())}, {_QUANTILE_ACCURACY})"
    distributions = values.groupBy(*group_key).agg(
        *to_named_columns(observations="count(*)", quantiles=percentile_expr)
    )
    quantile_exprs = {
        name: f"quantiles[{index}]" for index, name in enumerate(_QUANTILES)
    }
    return distributions.selectExpr(
        *group_key, "observations", *to_select_exprs(quantile_exprs)
    )
