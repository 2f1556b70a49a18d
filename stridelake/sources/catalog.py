"""Register directories and lake tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.operators.columns import sql_string_literal, quoted
from stridelake.session import configured
from stridelake.sources.files import Folder

if TYPE_CHECKING:
    from stridelake.sources.tables import Table

log = logging.getLogger(__name__)

_ANSI_QUOTING_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
# Catalog table property that records the path, format and schema of the backing lake table.
_LAYOUT_PROPERTY = "stridelake.layout"


def _properties_clause(properties: Mapping[str, str] | None) -> str:
    pairs = ", ".join(
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in (properties or {}).items()
    )
    return f" TBLPROPERTIES ({pairs})" if pairs else ""


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a SQL literal; the catalog resolves relative paths against the database."""
    return sql_string_literal(Folder(spark, path).full_path())


def _layout_and_location(source: Table) -> tuple[str, str]:
    manifest = source.manifest()
    load_dirs = manifest["folders"]
    schema_str = StructType.fromJson(manifest["schema"]).simpleString()
    path = Folder(source.spark, source.path).full_path()
    layout = f"{path} {manifest['format']} {manifest['partition_by']} {schema_str}"
    return layout, f"{source.path}/" + (
        load_dirs[0] if len(load_dirs) == 1 else "{" + ",".join(load_dirs) + "}"
    )


def update_table_location(name: str, source: Table) -> bool:
    """Point a catalog table at a lake table's current data. Return False if it is missing or its layout differs."""
    spark, (layout, location) = source.spark, _layout_and_location(source)
    if not spark.catalog.tableExists(name):
        return False
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} ({sql_string_literal(_LAYOUT_PROPERTY)})")
        .first()
        .value
        != layout
    ):
        log.warning(
            "%s is not laid out like %s and can't follow it; drop and register it again",
            name,
            source.path,
        )
        return False
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_qualify_path(spark, location)}")
    return True


class Database:
    """A database in the current catalog, created at `location` if it does not exist.

    All tables are external, so dropping one does not delete its files.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.catalog = spark.catalog.currentCatalog()
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_qualify_path(spark, location)}"
        )

    def _qualified(self, table: str) -> str:
        return ".".join(map(quoted, (self.catalog, self.name, table)))

    def define(
        self,
        table: str,
        schema: StructType,
        location: str,
        file_format: str = "json",
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create an external table at `location` if it does not already exist."""
        columns_ddl = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self._qualified(table)} ({columns_ddl}) "
            f"USING {quoted(file_format)} LOCATION {_qualify_path(self.spark, location)}{_properties_clause(properties)}"
        )

    def point_at(self, table: str, source: Table) -> None:
        """Point a catalog table at a lake table, creating it if needed, and keep it in sync on every commit.

        An existing table with a different format, schema or source is left unchanged and raises ValueError.
        """
        manifest = source.manifest()
        name = self._qualified(table)
        if manifest["partition_by"]:
            raise ValueError(
                f"{source.path} is partitioned; only undivided tables can be registered"
            )
        if not self.spark.catalog.tableExists(name):
            layout, location = _layout_and_location(source)
            self.define(
                table,
                StructType.fromJson(manifest["schema"]),
                location,
                manifest["format"],
                {_LAYOUT_PROPERTY: layout},
            )
        elif not update_table_location(name, source):
            raise ValueError(f"{name} exists and is not laid out like {source.path}")
        source.register(name)

    def define_view(
        self, view: str, query: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create a persistent view if it does not already exist."""
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._qualified(view)}{_properties_clause(properties)} AS {query}"
        )

    def refresh(self, table: str) -> None:
        """Refresh a table's cached file listing to pick up newly landed files."""
        self.spark.catalog.refreshTable(self._qualified(table))

    def drop(self, table: str) -> None:
        name = self._qualified(table)
        catalog = self.spark.catalog
        is_view = (
            catalog.tableExists(name) and catalog.getTable(name).tableType == "VIEW"
        )
        self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {name}")

    def sql(self, statement: str) -> DataFrame:
        """Run SQL with this as the current database and with double-quoted identifiers enabled."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(quoted(self.name))
        try:
            with configured(self.spark, _ANSI_QUOTING_CONF):
                return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def scan_by_plain_name(self, table: str) -> DataFrame:
        """Read a table by its unqualified name, or by its qualified name if a temporary view shadows it."""
        name, catalog = quoted(table), self.spark.catalog
        is_shadowed = catalog.tableExists(name) and catalog.getTable(name).isTemporary
        return self.scan(table) if is_shadowed else self.sql(f"SELECT * FROM {name}")

    def scan(self, table: str) -> DataFrame:
        """Read a table by its quoted three-part name."""
        parts = (part.replace('"', '""') for part in (self.catalog, self.name, table))
        return self.sql("SELECT * FROM " + ".".join(f'"{part}"' for part in parts))
