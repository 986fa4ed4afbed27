"""Factories for test input rows. Unspecified columns are null or take a default value."""

import datetime as dt
import itertools
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import SCHEMAS, History

FIRST_DAY = dt.date(2026, 3, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_ids = itertools.count(1)


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + dt.timedelta(days=offset)


def at(day_offset: int, hour: float = 0) -> dt.datetime:
    """Return the timestamp ``hour`` hours after midnight on ``day(day_offset)``."""
    return dt.datetime.combine(day(day_offset), dt.time()) + dt.timedelta(hours=hour)


def record(netuid: int, fetched_at: dt.datetime, **columns: object) -> dict:
    """Return a row for any history table, with an auto-incrementing ``record_id``."""
    return {
        "record_id": next(_ids),
        "netuid": netuid,
        "fetched_at": fetched_at,
    } | columns


def pool(
    netuid: int, timestamp: dt.datetime, price: float | None, **columns: object
) -> dict:
    return (
        record(netuid, timestamp, snapshot_at=timestamp, alpha_price_tao=price)
        | columns
    )


def flow(
    netuid: int, timestamp: dt.datetime, net_flow: float | None, **columns: object
) -> dict:
    return record(netuid, timestamp, flow_at=timestamp, net_flow_tao=net_flow) | columns


def transfer(
    sender: str | None,
    receiver: str | None,
    timestamp: dt.datetime,
    amount_rao: int | None,
) -> dict:
    return {
        "transfer_id": next(_ids),
        "transferred_at": timestamp,
        "block_number": 1,
        "from_coldkey": sender,
        "to_coldkey": receiver,
        "amount_rao": amount_rao,
    }


def endpoint(name: str, cadence: str = "daily", **columns: object) -> dict:
    default_flags = {"paginated": True, "enabled": True}
    return (
        {"endpoint_name": name, "path": f"/{name}", "cadence": cadence}
        | default_flags
        | columns
    )


def run(run_id: str, cadence: str = "daily", **columns: object) -> dict:
    return {"run_id": run_id, "started_at": at(0, 5), "cadence": cadence} | columns


def response(
    run_id: str, name: str, page: int, payload: str | None, **columns: object
) -> dict:
    request = {"run_id": run_id, "endpoint_name": name, "page": page, "attempt": 1}
    return (
        request | {"status": 200, "received_at": at(0, 6), "payload": payload} | columns
    )


def make_page_payload(records: object, next_page: int | None = None) -> str:
    """Return the standard JSON payload for one page of an API response."""
    return json.dumps({"pagination": {"next_page": next_page}, "data": records})


def envelope(
    records: list, fetched_at: dt.datetime | None = at(0), **fields: object
) -> str:
    """Return the JSON body of a bronze file."""
    header = {
        "fetched_at": fetched_at and fetched_at.isoformat(),
        "row_count": len(records),
    }
    return json.dumps(header | {"data": records} | fields)


def bronze_file(endpoint_name: str, name: str, body: str, day_offset: int = 0) -> dict:
    return {
        "object_key": f"bronze/{endpoint_name}/dt={day(day_offset)}/{name}.json",
        "endpoint_name": endpoint_name,
        "dt": day(day_offset),
        "landed_at": at(day_offset, 7),
        "body": body,
    }


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return rows as a DataFrame with the schema of the input table ``name``."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def history(
    spark: SparkSession,
    pools: Iterable[dict] = (),
    flows: Iterable[dict] = (),
    attributes: Iterable[dict] = (),
) -> History:
    return History(
        table(spark, "pool_snapshots", pools),
        table(spark, "flow_records", flows),
        table(spark, "subnet_snapshots", attributes),
    )


def append_rows(data_dir: Path, name: str, rows: Iterable[dict]) -> Path:
    """Append rows to the input table ``name`` under ``data_dir`` as a new Parquet part file."""
    part_file = data_dir / f"{name}.parquet" / f"part-{next(_ids)}.parquet"
    part_file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), part_file)
    return part_file


def write_bronze(lake_root: Path, files: Iterable[dict]) -> str:
    """Write :func:`bronze_file` rows to disk as files and return the bronze root path."""
    for file in files:
        path = lake_root / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"], encoding="utf-8")
    return str(lake_root / "bronze")


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = [declaration.split() for declaration in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)
