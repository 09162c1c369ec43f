"""Test helpers for building small input tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweave.sources.schemas import SCHEMAS

at = datetime.fromisoformat


class TableWriter:
    """Writes test tables to a data directory, appending one Parquet file per ``add`` call."""

    def __init__(self, data_dir: Path):
        self.folder = data_dir
        self.dir = str(data_dir)

    def add(self, table_name: str, rows) -> None:
        """Append rows given as dicts (missing columns are null) or as tuples in schema order."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        # Write to a temp file and rename atomically, since a stream may be watching the directory.
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_arriving")
        (table_dir / "_arriving").rename(path)


def session(session_id, *events, **overrides) -> dict:
    """Build a phone session row with an impression on 2024-03-10, applying any column overrides."""
    return {
        "session_id": str(session_id),
        "user_id": "u1",
        "dst": "T1",
        "d": 20240310,
        "campaign_id": "c1",
        "line_item_id": "1",
        "app_bundle_id": "app",
        "device_type": "Phone",
        "operating_system": "Android",
        "bid_request_time": at("2024-03-10 12:00:00"),
        "impression_time": at("2024-03-10 12:00:01"),
        "win_price_micros": 1_000,
        "rpm_micros": 2_000_000,
        "ad_events": list(events),
    } | overrides


def event(event_type, time="2024-03-10 12:01:00", parameters=None) -> dict:
    return {
        "ad_event_type": event_type,
        "ad_event_time": time and at(time),
        "ad_event_parameters": parameters,
    }


def history(user_id, apps=(), dates=None, impressions=1, installs=0) -> tuple:
    serialized_apps = (
        apps if apps is None or isinstance(apps, str) else f"[{', '.join(apps)}]"
    )
    return str(user_id), serialized_apps, dates, impressions, installs


def _sort_key(value):
    if isinstance(value, tuple | list):
        # Compare non-float fields first so that floating-point error cannot reorder rows.
        fields = sorted(value, key=lambda field: isinstance(field, float))
        return (1, "list", [_sort_key(field) for field in fields])
    if isinstance(value, float):
        return (1, "float", round(value, 7))
    return (0, "", 0) if value is None else (1, type(value).__name__, value)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, with 1e-9 float tolerance."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def read_data_file_lines(directory: Path) -> list[list[str]]:
    """Return the lines of each part file under ``directory``, ordered by file path."""
    return [path.read_text().splitlines() for path in sorted(directory.rglob("part-*"))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_roc_auc(scores, labels) -> float:
    scores, labels = np.array(scores), np.array(labels, dtype=bool)
    negative_scores = np.sort(scores[~labels])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / 2 / len(negative_scores)
