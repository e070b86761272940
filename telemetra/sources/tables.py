"""Read the registry, catalog, connection and message tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemetra import schemas


class SchemaMismatch(ValueError):
    """A landed file whose columns or types differ from the fixed schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found, expected, where: str) -> None:
    """Raise :class:`SchemaMismatch` listing every missing or retyped column."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema.

    With ``verify`` the file footer is compared with the schema first, so a file
    of another shape is reported rather than coerced.
    """
    expected = schemas.TABLES[name]
    path = table_path(tables_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, expected, path)
    return spark.read.schema(expected).parquet(path)


def read_load_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A load file of table ``name``: it may omit any column but ``id``, and those it has must fit the schema."""
    path = table_path(tables_dir, name)
    found = spark.read.parquet(path)
    given = StructType([f for f in schemas.TABLES[name].fields if f.name == "id" or f.name in found.columns])
    check_schema(found.schema, given, path)
    return found.select(*given.names)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
