"""Access to a deployment's tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from tickmood.schemas import (
    POSTS,
    QUOTES,
    REJECTED_POSTS,
    REJECTED_QUOTES,
    TREND,
    TableSpec,
)
from tickmood.sources.database import DEFAULT_CONNECTIONS, DatabaseTable
from tickmood.sources.tables import ParquetTable, Table


class Store:
    """The quote, post, trend and quarantine tables at ``location``, which is a directory or a ``jdbc:`` URL.

    ``table_names`` maps default table names to those used in an existing store. Database reads and writes use at
    most ``connections`` connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database_options: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        self.spark = spark
        self._location = location
        self._database_options = database_options
        self._connections = connections
        self._table_names = table_names or {}
        self.quotes = self.table(QUOTES)
        self.posts = self.table(POSTS)
        self.trend = self.table(TREND)
        self.rejected_quotes = self.table(REJECTED_QUOTES)
        self.rejected_posts = self.table(REJECTED_POSTS)

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table for ``spec``, whether or not it exists yet."""
        spec = replace(spec, name=self._table_names.get(spec.name, spec.name))
        if self._location.startswith("jdbc:"):
            return DatabaseTable(
                self.spark,
                self._location,
                spec,
                self._database_options,
                self._connections,
            )
        return ParquetTable(self.spark, self._location, spec)

    def tables(self) -> list[Table]:
        """Return the tables that the live service writes to."""
        return [
            self.quotes,
            self.posts,
            self.trend,
            self.rejected_quotes,
            self.rejected_posts,
        ]

    def create(self) -> "Store":
        """Create any missing tables."""
        for table in self.tables():
            table.create()
        return self
