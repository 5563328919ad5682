"""Outlier detection by iterative sigma clipping, for ratios where extreme values mask smaller outliers."""

from dataclasses import asdict, dataclass, field
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_named_columns
from ledgerloom.session import materialise

_GROUP_KEY = ["category", "year"]
_CLIP_BOUNDS_SCHEMA = pa.schema(
    {
        "category": pa.string(),
        "year": pa.int32(),
        "lows": pa.list_(pa.float64()),
        "highs": pa.list_(pa.float64()),
        "final_mean": pa.float64(),
        "final_deviation": pa.float64(),
    }
)


@dataclass
class _ClipBounds:
    """Nested clipping intervals for one group. Entry ``n`` bounds the values remaining after iteration ``n``."""

    category: str
    year: int
    lows: list[float] = field(default_factory=lambda: [-inf])
    highs: list[float] = field(default_factory=lambda: [inf])
    final_mean: float | None = None
    final_deviation: float | None = None


def clipped_roe_outliers(indicators: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the ROE outliers found by iterative sigma clipping within each category and year.

    Values more than ``num_stddevs`` standard deviations from the group mean are removed until convergence.
    A group's remaining values always form an interval, so each iteration is one aggregation over the same data.
    Only the interval bounds are held on the driver, for at most three categories times 100 years.
    """
    spark = indicators.sparkSession
    values = materialise(
        indicators.select("company_id", "year", "category", "roe").filter(
            "roe IS NOT NULL"
        )
    )
    stats_cols = to_named_columns(
        mean="avg(roe)", deviation="stddev_samp(roe)", least="min(roe)", most="max(roe)"
    )
    bounds_by_group: dict[tuple[str, int], _ClipBounds] = {}
    remaining = values
    while True:
        unconverged = []
        for category, year, mean, stddev, min_roe, max_roe in (
            remaining.groupBy(*_GROUP_KEY).agg(*stats_cols).collect()
        ):
            bounds = bounds_by_group.setdefault(
                (category, year), _ClipBounds(category, year)
            )
            bounds.final_mean, bounds.final_deviation = mean, stddev
            if min_roe == max_roe:
                continue
            low = mean - num_stddevs * stddev
            high = mean + num_stddevs * stddev
            if min_roe < low or max_roe > high:
                bounds.lows.append(max(low, bounds.lows[-1]))
                bounds.highs.append(min(high, bounds.highs[-1]))
                unconverged.append(bounds)
        if not unconverged:
            break
        with_bounds = values.join(
            _broadcast_clip_bounds(spark, unconverged), _GROUP_KEY
        )
        remaining = with_bounds.filter(
            "roe BETWEEN element_at(lows, -1) AND element_at(highs, -1)"
        )
    out_of_bounds = "zip_with(lows, highs, (low, high) -> roe < low OR roe > high)"
    flagged = values.join(
        _broadcast_clip_bounds(spark, list(bounds_by_group.values())), _GROUP_KEY
    ).selectExpr(
        *values.columns,
        f"int(array_position({out_of_bounds}, true)) - 1 AS removed_in",
        "final_mean",
        "final_deviation",
    )
    return flagged.filter("removed_in > 0")


def _broadcast_clip_bounds(spark: SparkSession, bounds: list[_ClipBounds]) -> DataFrame:
    return F.broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, bounds)), _CLIP_BOUNDS_SCHEMA)
        )
    )
