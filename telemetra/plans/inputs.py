"""Lazily read the tables of one folder with their fixed schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.decode import Registry
from telemetra.session import configure
from telemetra.sources.tables import read_table


class Tables:
    """The hub's tables in ``tables_dir``; each is read once, on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def messages(self) -> DataFrame:
        return self.read("messages")

    @cached_property
    def things(self) -> DataFrame:
        return self.read("things")

    @cached_property
    def channels(self) -> DataFrame:
        return self.read("channels")

    @cached_property
    def connections(self) -> DataFrame:
        return self.read("connections")

    @cached_property
    def sensors(self) -> DataFrame:
        return self.read("sensors")

    @cached_property
    def sensor_units(self) -> DataFrame:
        return self.read("sensor_units")

    @cached_property
    def registry(self) -> Registry:
        return Registry(self.things, self.channels)
