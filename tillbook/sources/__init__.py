"""Typed reads of the point-of-sale tables and writers for their new versions."""

from tillbook.sources.schemas import SCHEMAS, TABLE_NAMES
from tillbook.sources.tables import Tables, read_table, check_schema

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "check_schema"]
