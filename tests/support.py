"""Shared test helpers."""

import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.operators.skew import HOT_ROWS_SETTING
from linkloom.plans import analyses
from linkloom.sources.collection import SCHEMAS

# Force small inputs through the large-data code paths: hot-key handling and no auto broadcast.
LARGE_DATA_SETTINGS = {HOT_ROWS_SETTING: 8, "spark.sql.autoBroadcastJoinThreshold": -1}

ANALYSES = analyses()
STATEMENTS = {
    name: statement
    for name, analysis in ANALYSES.items()
    if (
        statement := getattr(
            sys.modules[analysis.__module__], f"{name.upper()}_SQL", None
        )
    )
}


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a collection table name."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, converting arrays to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def collect_by_key(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_tuples(result)
    rows_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables are equal as multisets of rows, with a tolerance for float columns."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    actual_rows, expected_rows = (
        collect_tuples(table.select(exact_cols)) for table in (actual, expected)
    )
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not (
        extra or missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"
    for name in float_cols:
        expected_by_key = dict(
            zip(expected_rows, expected[name].to_pylist(), strict=True)
        )
        for key, value in zip(actual_rows, actual[name].to_pylist(), strict=True):
            assert value == expected_by_key[key] or math.isclose(
                value, expected_by_key[key], abs_tol=1e-12
            ), key


def read_part_files(directory: Path) -> str:
    """Read and concatenate a directory's part files in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(directory.glob("part-*"))
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local session while ``action`` runs."""

    def get_total_shuffle_write() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
