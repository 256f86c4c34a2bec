"""Qualified table names and SQL quoting for catalog statements."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from orderloom.functions.columns import quote


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableName:
    """A fully qualified ``catalog.schema.table`` name."""

    catalog: str
    schema: str
    table: str

    @classmethod
    def resolve(
        cls,
        spark: SparkSession,
        name: str,
        catalog: str | None = None,
        schema: str | None = None,
    ) -> "TableName":
        """Qualify a one- to three-part name using the arguments, falling back to the session."""
        parts = [part.strip("`") for part in name.split(".")]
        if len(parts) > 3 or not all(parts):
            raise ValueError(f"not a table name: {name!r}")
        defaults = [
            catalog or spark.catalog.currentCatalog(),
            schema or spark.catalog.currentDatabase(),
        ]
        return cls(*defaults[: 3 - len(parts)], *parts)

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.table}"

    @property
    def sql(self) -> str:
        """The fully qualified name with each part quoted."""
        return f"{quote(self.catalog)}.{quote(self.schema)}.{quote(self.table)}"

    @property
    def in_catalog(self) -> str:
        """The quoted ``schema.table`` name, as required for the target of ``RENAME TO``."""
        return f"{quote(self.schema)}.{quote(self.table)}"

    def with_suffix(self, suffix: str) -> "TableName":
        """Return a name in the same schema with ``suffix`` appended to the table name."""
        return replace(self, table=self.table + suffix)

    def location(self, spark: SparkSession) -> str:
        """Return the table's storage path under its schema's location."""
        schema = spark.catalog.getDatabase(
            f"{quote(self.catalog)}.{quote(self.schema)}"
        )
        return f"{schema.locationUri}/{self.table.lower()}"
