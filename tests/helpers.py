"""Helpers for building small test inputs and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.plans.expected import load_expected_sql
from ledgerloom.sources.commits import CommitLog
from ledgerloom.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its value or tuple of values. Assert that keys are unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


def list_files(folder: str | Path) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash_before_commit(table: str) -> AbstractContextManager:
    """Simulate a crash after a table's files are written but before they are committed."""
    original_commit = CommitLog.commit

    def crash_or_commit(self: CommitLog, record: dict, after: int) -> None:
        if self.root.endswith(table):
            raise SimulatedCrash
        original_commit(self, record, after)

    return patch.object(CommitLog, "commit", crash_or_commit)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def get_expected_rows(folder: str, query_name: str) -> list[dict]:
    relation = connect_duckdb(folder).sql(load_expected_sql(query_name))
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_matches_sql(actual: DataFrame, folder: str, query_name: str) -> None:
    relation = connect_duckdb(folder).sql(load_expected_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert actual.dtypes == list(zip(relation.columns, expected_types))
    assert_same_rows(actual.collect(), relation.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point differences from summation order."""
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert (
            not mismatches
        ), f"(column, actual, expected) {mismatches} in {tuple(actual_row)[:5]}"


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray
) -> None:
    """Assert that a k-means result is valid and nearly converged.

    Expect six non-empty clusters (fewer if there are fewer distinct points), correct centroid distances,
    and a cost at most 5% above the best of ten reference runs.
    """
    unique_points = np.unique(points, axis=0)
    k = min(6, len(unique_points))
    assert set(labels) == set(range(k))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        unique_points
    )
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(points)), labels], rtol=0, atol=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.98
    ref_costs = []
    for seed in range(10):
        ref_centroids = np.random.default_rng(seed).choice(
            unique_points, k, replace=False
        )
        for _ in range(100):
            ref_labels = np.linalg.norm(points[:, None] - ref_centroids, axis=2).argmin(
                axis=1
            )
            ref_centroids = np.array(
                [
                    points[ref_labels == cluster].mean(axis=0)
                    for cluster in np.unique(ref_labels)
                ]
            )
        ref_costs.append(
            (
                np.linalg.norm(points[:, None] - ref_centroids, axis=2).min(axis=1) ** 2
            ).sum()
        )
    assert (distances**2).sum() <= 1.05 * min(ref_costs) + 1e-12
