"""Helpers for building small input tables in tests."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidwright.sources.inputs import resolve_locations
from bidwright.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 2, 29, 23, 0)
DATA_SETS = ("awkward", "huge", "empty", "sf0.001", "sf0.01", "sf0.1")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def parametrize_data(*defaults, also=DATA_SETS):
    """Parametrize the `data` fixture with `defaults`, plus the remaining datasets in `also` marked as `thorough`."""
    thorough_params = [
        pytest.param(name, marks=pytest.mark.thorough)
        for name in also
        if name not in defaults
    ]
    return pytest.mark.parametrize("data", [*defaults, *thorough_params], indirect=True)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables under `folder`. Unspecified tables are written empty."""
    for table_name in resolve_locations(str(folder)):
        add_rows(folder, table_name, rows_by_table.get(table_name, []))
    return str(folder)


def add_rows(folder: Path | str, table_name: str, rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    schema = pa.schema(
        [
            (column.split()[0], _ARROW_TYPES[column.split()[1]])
            for column in TABLE_SCHEMAS[table_name].split(", ")
        ]
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".draft"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        staging_path,
    )
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def vec(*components: float) -> list[float]:
    """Return the given components as a vector, zero-padded to 10 dimensions."""
    return [float(x) for x in components] + [0.0] * (10 - len(components))


def line(name: str, vector: list[float], separator: str = " ") -> str:
    return separator.join([name, *map(str, vector)])


def compact(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"))


def message(seconds: float, uid, words, state="qa") -> str:
    return compact(
        timeStamp=at(seconds).isoformat(), userId=uid, state=state, tweet=words
    )


def make_bid_payload(seconds: float, pid, price) -> str:
    return compact(timeStamp=at(seconds).isoformat(), productId=pid, bidPrice=price)


def make_event_payload(seconds: float, uid, scores) -> str:
    return compact(timeStamp=at(seconds).isoformat(" "), uid=uid, score=scores)


def tick(
    msg_id: int, arrival_seconds: float, event_seconds: float, uid, vector
) -> tuple:
    return (
        msg_id,
        at(arrival_seconds),
        at(event_seconds).isoformat(),
        uid,
        "1.0",
        vector,
    )
