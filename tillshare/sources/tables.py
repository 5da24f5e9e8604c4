"""Opening the five inputs from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillshare import schemas


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table, its columns selected and typed as in :mod:`tillshare.schemas`."""
    return schemas.conform(spark.read.parquet(table_path(data_dir, table)), table)


class Inputs:
    """The inputs of a job, opened lazily so a report reads only the tables it needs."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(schemas.TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown inputs {sorted(unknown)}")
        self.spark = spark
        self.data_dir = data_dir
        self._frames = dict(frames)
        self.opened: list[str] = []

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"input {table} was not given")
            self._frames[table] = read_table(self.spark, self.data_dir, table)
            self.opened.append(table)
        return self._frames[table]

    def require(self, tables: Iterable[str]) -> "Inputs":
        for t in tables:
            self[t]
        return self

    @property
    def lines(self) -> DataFrame:
        return self[schemas.RECEIPT_LINES]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCT_BRANDS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.KKT_CATEGORIES]

    @property
    def info(self) -> DataFrame:
        return self[schemas.KKT_INFO]

    @property
    def activity(self) -> DataFrame:
        return self[schemas.KKT_ACTIVITY]
