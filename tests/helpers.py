"""Builders of small inputs for tests."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from orgpulse.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
AS_OF = 1706659200


def post_json(**fields) -> bytes:
    base = {"title": None, "score": None, "id": None, "url": None, "comms_num": None,
            "created_utc": None, "selftext": None}
    base.update(fields)
    return json.dumps(base).encode("utf-8")


def messages(spark, values, start=T0, partition=0, topic="investing"):
    """Posts-topic records (key NULL) with increasing offsets and send times."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            v, part, off, ts = v
        else:
            part, off, ts = partition, i, start + dt.timedelta(seconds=i)
        rows.append((None, v, topic, part, off, ts, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_dir(), scale)


def arrow_rows(scale: str, table: str) -> list:
    return pq.read_table(os.path.join(sf_dir(scale), f"{table}.parquet")).to_pylist()
