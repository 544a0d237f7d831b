"""Row builders for the source tables. Tests specify only the columns they care about."""

import json
import os
import uuid
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.days import datetime_to_epoch
from tallyhouse.plans.schemas import SOURCE_SCHEMAS


def jan(day: int) -> date:
    """Return a date in January 2025."""
    return date(2025, 1, day)


def utc(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> datetime:
    """Return a naive UTC datetime in January 2025."""
    return datetime(2025, 1, day, hour, minute, second)


def epoch(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> int:
    """Return the result of :func:`utc` in epoch seconds."""
    return datetime_to_epoch(utc(day, hour, minute, second))


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = _arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


class SourceTables:
    """A source directory initialized with an empty Parquet file for every source table."""

    def __init__(self, source_dir: Path) -> None:
        self.dir = str(source_dir)
        for table in SOURCE_SCHEMAS:
            self.add(table)

    def add(self, table: str, *rows: dict) -> Path:
        """Append ``rows`` to ``table`` as a new file; omitted columns are null."""
        table_dir = Path(self.dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        return self.replace(table_dir / f"{uuid.uuid4().hex}.parquet", *rows)

    def replace(self, file: Path, *rows: dict) -> Path:
        """Overwrite a source file with ``rows``."""
        schema = _arrow_schema(SOURCE_SCHEMAS[file.parent.stem])
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file)
        return file

    def make_unreadable(self, table: str) -> None:
        """Zero out the table's existing files so reads fail, preserving size and mtime."""
        for file in Path(self.dir, f"{table}.parquet").iterdir():
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def bump_mtime(file: Path) -> None:
    """Advance a file's modification time to simulate copying it again."""
    new_mtime = file.stat().st_mtime + 5
    os.utime(file, (new_mtime, new_mtime))


def _make_cdc_metadata(commit_ts: int, pos: int, deleted: bool) -> dict:
    return {
        "__ts_ms": commit_ts * 1000,
        "__file": "log.1",
        "__pos": str(pos),
        "__deleted": str(deleted).lower(),
    }


def order(
    order_id: int, day: int = 10, pos: int = 1, deleted: bool = False, **columns
) -> dict:
    """Build a CDC record for a ride order placed and paid at noon."""
    milestones = ["take_time", "wait_time", "pickup_time", "arrive_time", "finish_time"]
    return {
        "id": order_id,
        "user_id": 100,
        "driver_id": 200,
        "city_id": 1001,
        "serv_type": 1,
        "driver_serv_type": 1,
        "status": 5,
        "cancel_role": 0,
        "price": Decimal(10),
        "create_time": epoch(day),
        **dict.fromkeys([*milestones, "cancel_time"], 0),
        "updated_at": f"{utc(day).isoformat()}Z",
        "landed_hour": utc(day),
        **_make_cdc_metadata(epoch(day), pos, deleted),
        **columns,
    }


def user(
    user_id: int, day: int = 1, pos: int = 1, deleted: bool = False, **columns
) -> dict:
    """Build a CDC record for a customer."""
    return {
        "user_id": user_id,
        "user_role": "customer",
        "register_time": utc(1),
        "update_time": utc(day),
        **_make_cdc_metadata(epoch(day), pos, deleted),
        **columns,
    }


def make_payment(order_no: str, day: int = 10, **columns) -> dict:
    """Build one version of the wallet record for a successful transfer."""
    return {
        "order_no": order_no,
        "record_type": "transfer",
        "originator_id": 100,
        "originator_type": "USER",
        "amount": 1000,
        "order_status": "SUCCESS",
        "create_time": utc(day),
        "update_time": utc(day),
        **columns,
    }


def make_sale(
    order_no: str, day: int, buyer: int | None, merchant: int = 8, **columns
) -> dict:
    """Build one version of the wallet record for a successful payment to a merchant."""
    parties = {
        "originator_id": buyer,
        "affiliate_id": merchant,
        "affiliate_type": "MERCHANT",
    }
    return make_payment(order_no, day, **parties, **columns)


def make_staff(staff_id: int, day: int, job_level: int = 6, leader_id: int = 0) -> dict:
    """Build a daily snapshot row for a member of the sales staff."""
    return {
        "staff_id": staff_id,
        "dt": jan(day),
        "job_level": job_level,
        "leader_id": leader_id,
    }


def make_upload(user_id: str, received_at: datetime, *events: dict, **common) -> dict:
    """Build an event upload from the passenger app."""
    return {
        "received_at": received_at,
        "common": {"user_id": user_id, "app_name": "passenger", **common},
        "event_list": list(events),
    }


def message(name: str, logged_at: datetime, **fields) -> dict:
    """Build a server log record."""
    return {
        "logged_at": logged_at,
        "event_name": name,
        "event_values": json.dumps(fields),
    }


def make_app_event(name: str, event_ts: int, tid: str | None = None, **fields) -> dict:
    """Build an event for an upload's ``event_list``."""
    return {
        "event_name": name,
        "event_time": str(event_ts),
        "tid": tid,
        "event_value": json.dumps(fields),
    }


def driver(driver_id: int, day: int = 10, **columns) -> dict:
    """Build a daily snapshot row for a driver who has not reached any sign-up stage."""
    stages = dict.fromkeys(
        ["signup_time", "documents_time", "training_time", "register_time"], 0
    )
    state = {"city_id": 1001, "serv_type": 1, "serv_mode": 0, "serv_status": 0}
    return {"driver_id": driver_id, "dt": jan(day), **state, **stages, **columns}


def make_purchase(order_id: int, created: int, **columns) -> dict:
    """Build a row for a completed shop order."""
    parties = {"shop_id": 9, "user_id": 100, "city_id": 1001}
    state = {
        "order_status": 8,
        "pay_status": 1,
        "refund_status": 0,
        "amount": Decimal(10),
    }
    return {"order_id": order_id, "create_time": created, **parties, **state, **columns}


def city(city_id: int, **columns) -> dict:
    """Build a row for a city in the default local time zone (UTC+1)."""
    return {
        "city_id": city_id,
        "city_name": f"City {city_id}",
        "utc_offset": 1,
        **columns,
    }
