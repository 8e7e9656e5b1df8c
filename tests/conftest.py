"""Shared fixtures: one local SparkSession, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pytest

from meterflow.schemas import TABLES
from meterflow.session import build_session

PLANS = Path(__file__).resolve().parent.parent / "meterflow" / "plans"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="meterflow-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="meterflow-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir.parent / "odd") if (data_dir.parent / "odd").exists() else str(data_dir / "odd")


def duck_rows(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def plan_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return ("v", v)
    if hasattr(v, "__float__"):
        return ("f", float(v))
    return ("v", v)


def _sort_key(row):
    return tuple((t, ("" if x is None else str(round(x, 3)) if t == "f" else str(x))) for t, x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6):
    """Order-insensitive comparison; doubles compare with a small tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for (ta, va), (te, ve) in zip(ra, re_):
            if ta == "f" or te == "f":
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
