"""Helpers for building small test inputs and comparing results."""

import datetime
import json
import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartage.definitions import load_definition
from cartage.schemas import RAW_TABLES


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp that is assumed to be in UTC."""
    return datetime.datetime.fromisoformat(text)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, treating naive timestamps as UTC."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        _to_arrow_table(to_arrow_schema(spark_schema), rows), spark_schema
    )


def write_raw_table(
    data_dir: Path, table_name: str, rows: Iterable[Sequence], part: int = 0
) -> None:
    """Write rows as one Parquet part file of a raw table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(
            to_arrow_schema(RAW_TABLES[table_name], timestamp_utc=False), rows
        ),
        table_dir / f"{part}.parquet",
    )


def read_raw_table(data_dir: str, table_name: str) -> pa.Table:
    """Read a raw table from ``data_dir`` with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run the named reference query against ``data_dir`` and return its rows."""
    return collect_dicts(run_sql(load_definition(query_name), data_dir))


def get_file_mtimes(root_dir: Path | str) -> dict[Path, int]:
    """Map every file under ``root_dir`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def delete_last_commit(lake_dir: Path | str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    last_commit = max(
        Path(lake_dir).glob("checkpoints/*/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def stopping_after(
    monkeypatch: pytest.MonkeyPatch, owner: object, function: str, calls: int
) -> Iterator[None]:
    """Simulate a crash: allow ``calls`` calls to a function, fail the next, and expect the block to raise."""
    original = getattr(owner, function)
    remaining_calls = iter(range(calls))

    def call_or_raise(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise InterruptedError
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, function, call_or_raise)
        yield


def make_topic_records(*payloads: dict, first_offset: int = 0) -> list[tuple]:
    """Build topic records from payloads. The arrival time is ``arrived`` if present, otherwise ``timestamp``."""
    return [
        (
            offset,
            0,
            parse_utc(payload.get("arrived", payload["timestamp"])),
            json.dumps(payload),
        )
        for offset, payload in enumerate(payloads, first_offset)
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignoring: Collection[str] = ()
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual, ignoring), _sort_rows(expected, ignoring), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _to_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime.datetime) and value.tzinfo
    return value.astimezone(datetime.UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_rows(rows: list[dict], ignoring: Collection[str]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_float_reprs = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_reprs, [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        ({name: row[name] for name in row if name not in ignoring} for row in rows),
        key=sort_key,
    )


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return mine == theirs and type(mine) is type(theirs)
