"""Helpers that build small test datasets and compare results."""

import json
import math
import os
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from macroledger.expected import build_query
from macroledger.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

CATALOG = [
    ("ipc_variacion_mensual", "IPC", "monthly_rate", "ipc_mensual"),
    ("uf_diario", "UF", "daily_unit", "uf_diario"),
    ("dolar_observado", "USD", "daily_price", "dolar_diario"),
    ("imacec_mensual", "ACT", "monthly_index", "imacec_mensual"),
    ("ipc_indice", "IDX", "monthly_index", None),
    ("desempleo_trimestral", "JOB", None, "desempleo_trimestral"),
]

# File streams process files in modification-time order, so each new file is stamped one second later.
_delivery_times = count(int(time.time()))


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_date_range(start_date: str, num_days: int) -> list[date]:
    return [day(start_date) + timedelta(days=offset) for offset in range(num_days)]


def months(start_year: int, num_months: int) -> list[date]:
    return [
        date(start_year + offset // 12, offset % 12 + 1, 1)
        for offset in range(num_months)
    ]


def body(points: Iterable[tuple[date, float]]) -> str:
    observations = [
        {"indexDateString": f"{d:%d-%m-%Y}", "value": str(value).replace(".", ",")}
        for d, value in points
    ]
    return json.dumps({"Series": {"Obs": observations}})


def download(
    entity: str, indicator: str, downloaded_at: str, points: Iterable[tuple]
) -> list[tuple]:
    """Build the observations table rows for one download."""
    return [
        (entity, fecha, valor, "CODE", at(downloaded_at), indicator)
        for fecha, valor in points
    ]


def make_monthly_downloads(
    indicator: str, values_by_entity: dict[str, Iterable[float]]
) -> list[tuple]:
    """Build one download per entity, with monthly values starting in January 2021."""
    series = {
        entity: zip(months(2021, 48), values)
        for entity, values in values_by_entity.items()
    }
    return [
        row
        for entity, points in series.items()
        for row in download(entity, indicator, "2025-01-01", points)
    ]


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def deliver(data_dir: Path, **tables: Iterable[tuple] | pa.Table) -> str:
    """Append one Parquet file to each named table and return the data directory path."""
    for name, rows in tables.items():
        mtime = next(_delivery_times)
        path = data_dir / f"{name}.parquet" / f"part-{mtime}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows if isinstance(rows, pa.Table) else arrow_table(name, rows), path
        )
        os.utime(path, (mtime, mtime))
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def pivot_monthly_values(data_dir: str, indicator: str) -> pd.DataFrame:
    """Compute an indicator's monthly values in DuckDB and pivot to one row per entity and one column per month."""
    values = query_duckdb(
        data_dir,
        f"FROM ({build_query('monthly_values')}) WHERE indicador = '{indicator}'",
    ).to_pandas()
    return values.pivot(index="entity", columns="fecha", values="valor").reindex(
        columns=months(2015, 121)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first. Timestamps are in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, value)
        return (0,) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_equal(
                    *pair
                ), f"{name}: {actual.take([i]).to_pylist()} != {expected.take([i]).to_pylist()}"


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that a result matches the output of the named reference query."""
    assert_same_rows(result_df, query_duckdb(data_dir, build_query(query_name)))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession, losses: int = 12) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_output() -> None:
        for _ in range(losses):
            if stop_event.wait(0.7):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
