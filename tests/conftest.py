import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillshare import schemas
from tillshare.sources.tables import Inputs


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tillshare-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillshare-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillshare-test-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in (*schemas.TABLE_NAMES, "messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


class Approx(float):
    """A double that equals another within a relative 1e-9 (summation order differs by engine)."""

    def __eq__(self, other):
        return isinstance(other, float) and abs(self - other) <= 1e-9 * max(1.0, abs(self), abs(other))

    def __hash__(self):
        return 0

    def __repr__(self):
        return "~"


def _fix(v):
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, list):
        return tuple(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(_fix(x) for x in r) for r in rows), key=repr)


D = dt.date


def day(s):
    return dt.date.fromisoformat(s)


# Edge-case inputs, made up for the tests: each row exercises one rule of the report.
EDGE_SALES = [
    ("k1", "2019-08-04", "h1", "999.00"),  # day before the period
    ("k1", "2019-08-05", "h1", "10.00"),  # first day
    ("k2", "2019-08-11", "h2", "70.00"),  # last day
    ("k2", "2019-08-12", "h2", "999.00"),  # day after
    ("k3", "2019-08-07", "h1", "5.00"),
    ("k3", "2019-08-07", "h2", "-5.00"),  # nets to zero in South/chain
    ("k4", "2019-08-06", "h3", "20.00"),
    ("k4", "2019-08-06", "h9", "999.00"),  # product without a brand row
    ("k5", "2019-08-08", "h1", "30.00"),
    ("k5", "2019-08-08", "h2", None),  # group of only NULL amounts
    ("k6", "2019-08-09", "h2", "40.00"),  # inactive register
    ("k7", "2019-08-06", "h1", "3.00"),  # doubled by two activity rows
    ("k8", "2019-08-10", "h2", "1.00"),  # register missing from kkt_info
]
EDGE_PRODUCTS = [("h1", "alpha"), ("h2", "beta"), ("h3", "alpha")]
EDGE_CATEGORIES = [
    ("k1", "FMCG", 1), ("k1", "HoReCa", 2),  # left FMCG, still matches
    ("k2", "HoReCa", 1), ("k2", "FMCG", 2),
    ("k4", "FMCG", 1), ("k4", "FMCG", 1),  # a tie must not double sales
    ("k5", "Pharma", 1), ("k7", "fmcg", 1),  # matching is case-sensitive
]
EDGE_INFO = [
    ("k1", "A", 1, "North"), ("k2", "A", 2, "North"), ("k3", "A", 3, "South"),
    ("k4", "B", 7, "North"),  # one shop, yet a chain
    ("k5", "C", 1, "South"), ("k6", "C", 2, "South"),
    ("k7", "D", 1, None),
]
EDGE_ACTIVITY = [
    ("k1", "2019-07-01", "2019-08-05"),  # touches the first day
    ("k2", "2019-08-11", "2019-09-01"),  # touches the last day
    ("k3", "2019-01-01", "2019-12-31"),
    ("k4", "2019-08-06", "2019-08-07"),
    ("k5", "2019-01-01", "2019-12-31"),
    ("k6", "2019-01-01", None),  # NULL bound never overlaps
    ("k7", "2019-08-01", "2019-08-06"),
    ("k7", "2019-08-08", "2019-08-20"),
    ("k8", "2019-01-01", "2019-08-04"),  # ends too early
    ("k9", "2019-08-12", "2019-12-31"),  # starts too late
]


def edge_inputs(spark) -> Inputs:
    ts = dt.datetime(2019, 8, 12, tzinfo=dt.timezone.utc)
    sales = spark.createDataFrame(
        [(k, i, day(d), h, None if a is None else Decimal(a), ts) for i, (k, d, h, a) in enumerate(EDGE_SALES)],
        schemas.SCHEMAS[schemas.RECEIPT_LINES],
    )
    products = spark.createDataFrame([(h, f"name {h}", b) for h, b in EDGE_PRODUCTS], schemas.SCHEMAS[schemas.PRODUCT_BRANDS])
    cats = spark.createDataFrame(EDGE_CATEGORIES, schemas.SCHEMAS[schemas.KKT_CATEGORIES])
    info = spark.createDataFrame(EDGE_INFO, schemas.SCHEMAS[schemas.KKT_INFO])
    act = spark.createDataFrame(
        [(k, day(a), None if b is None else day(b)) for k, a, b in EDGE_ACTIVITY], schemas.SCHEMAS[schemas.KKT_ACTIVITY]
    )
    return Inputs(
        spark, receipt_lines=sales, product_brands=products, kkt_categories=cats, kkt_info=info, kkt_activity=act
    )
