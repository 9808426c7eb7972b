"""Reading the source tables with their declared schemas.

Every table lives in ``{data_dir}/{name}.parquet``.  A read first compares the
file's own schema (a footer read, no data) with the declaration and fails on a
missing column or a type mismatch, then scans with the declared schema so the
Parquet reader prunes columns and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Typed scan of one source table."""
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The source tables of one data folder, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, data_dir: str, check: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in TABLE_NAMES}
