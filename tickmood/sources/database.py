"""JDBC-backed tables for relational databases."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tickmood.functions import times
from tickmood.schemas import LONG, MAX_SYMBOL_LENGTH, TableSpec
from tickmood.session import create_empty_df, materialize
from tickmood.sources.tables import Table

logger = logging.getLogger(__name__)

# Map Spark types to standard SQL types, with overrides for the supported dialects.
_STANDARD_TYPES = {
    "bigint": "BIGINT",
    "binary": "BLOB",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "string": "CLOB",
    "timestamp": "TIMESTAMP",
}
_DIALECT_TYPES = {
    "postgresql": {"binary": "BYTEA", "string": "TEXT", "timestamp": "TIMESTAMPTZ"}
}

DEFAULT_CONNECTIONS = 8

_WRITE_ATTEMPTS = 3


def build_create_table_sql(spec: TableSpec, url: str) -> str:
    """Build the CREATE TABLE statement for ``spec``, including constraints, in the SQL dialect of ``url``."""
    type_mapping = {**_STANDARD_TYPES, **_DIALECT_TYPES.get(url.split(":")[1], {})}
    column_defs = []
    for field in spec.schema:
        sql_type = (
            f"VARCHAR({MAX_SYMBOL_LENGTH})"
            if field.name == "symbol"
            else type_mapping[field.dataType.simpleString()]
        )
        column_defs.append(
            f'"{field.name}" {sql_type}'
            + ("" if field.name in spec.optional else " NOT NULL")
        )
    primary_key = ", ".join(f'"{name}"' for name in spec.key)
    return f"CREATE TABLE {spec.name} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


class DatabaseTable(Table):
    """A JDBC table at ``url``, read and written using at most ``connections`` connections.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``, for which no defaults are provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        spec: TableSpec,
        options: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        super().__init__(spark, spec)
        self._url = url
        self._options = dict(options or {})
        self._connections = connections

    def create(self) -> "DatabaseTable":
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_name = (
                self.spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.spec.name
            )
            if not metadata.getTables(
                None, connection.getSchema(), table_name, None
            ).next():
                connection.createStatement().execute(
                    build_create_table_sql(self.spec, self._url)
                )
        return self

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read in parallel, partitioning the rows into evenly sized primary key ranges, one per connection."""
        row_count, boundaries = self._key_quantiles(start, end)
        if not row_count:
            return create_empty_df(self.spark, self.spec.schema)
        lower_bounds = [
            "1 = 1",
            *(self._key_bound(boundary, ">=") for boundary in boundaries),
        ]
        upper_bounds = [
            *(self._key_bound(boundary, "<") for boundary in boundaries),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        options = {"fetchsize": "10000", **self._options}
        df = self.spark.read.jdbc(
            self._url, self.spec.name, predicates=predicates, properties=options
        )
        return df.filter(times.in_time_range(self.spec.time, start, end)).select(
            self.spec.schema.names
        )

    def read_days(self, days: Collection[str]) -> DataFrame:
        if not days:
            return create_empty_df(self.spark, self.spec.schema)
        return self.read(
            times.utc(min(days)), times.utc(max(days)) + (times.DAY - times.MICROSECOND)
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, using one transaction per task.

        If a task is lost after committing, Spark reruns it and causes a primary key violation. The append is then
        retried with only the rows that are still missing.
        """
        pending_df = df
        for attempts_left in reversed(range(_WRITE_ATTEMPTS)):
            writer = (
                self._conform(pending_df)
                .repartition(self._connections, *self.spec.key)
                .write.format("jdbc")
            )
            try:
                writer.options(
                    url=self._url, dbtable=self.spec.name, **self._options
                ).mode("append").save()
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise
                logger.warning(
                    "an append to %s failed; retrying with the rows still missing",
                    self.spec.name,
                )
                pending_df = self._missing(df)

    def _missing(self, df: DataFrame, max_stored: int | None = None) -> DataFrame:
        # Materialize before the first insert so that retried tasks never read the table while it is being modified.
        return materialize(super()._missing(df, max_stored))

    def _key_quantiles(
        self, start: datetime | None, end: datetime | None
    ) -> tuple[int, list[list[str]]]:
        """Return a time range's row count and the keys that split it evenly, as SQL literals. Scans only the index."""
        key_cols, schema = self.spec.key, self.spec.schema
        time_bounds = {
            op: times.utc(bound)
            for op, bound in ((">=", start), ("<=", end))
            if bound is not None
        }
        conditions = ["1 = 1", *(f'"{self.spec.time}" {op} ?' for op in time_bounds)]
        source_sql = f"FROM {self.spec.name} WHERE {' AND '.join(conditions)}"
        key_sql = ", ".join(f'"{name}"' for name in key_cols)
        java = self.spark._jvm.java

        with self._connection() as connection:

            def fetch_first_row(sql: str, num_columns: int) -> list[str]:
                statement = connection.prepareStatement(sql)
                for index, bound in enumerate(time_bounds.values(), 1):
                    instant = java.time.OffsetDateTime.parse(
                        bound.isoformat()
                    ).toInstant()
                    statement.setTimestamp(
                        index, getattr(java.sql.Timestamp, "from")(instant)
                    )
                result = statement.executeQuery()
                values = (
                    [result.getString(index + 1) for index in range(num_columns)]
                    if result.next()
                    else []
                )
                statement.close()
                return values

            row_count = int(fetch_first_row(f"SELECT COUNT(*) {source_sql}", 1)[0])
            boundaries = []
            offset_sql = f"ORDER BY {key_sql} OFFSET {-(-row_count // self._connections)} ROWS FETCH FIRST 1 ROW ONLY"
            while row_count and len(boundaries) < self._connections - 1:
                seek_sql = (
                    f"AND {self._key_bound(boundaries[-1], '>=')}" if boundaries else ""
                )
                if not (
                    values := fetch_first_row(
                        f"SELECT {key_sql} {source_sql} {seek_sql} {offset_sql}",
                        len(key_cols),
                    )
                ):
                    break
                typed_values = zip(values, (schema[name].dataType for name in key_cols))
                boundaries.append(
                    [
                        value if data_type == LONG else _quote_sql_literal(value)
                        for value, data_type in typed_values
                    ]
                )
        return row_count, boundaries

    def _key_bound(self, literals: list[str], op: str) -> str:
        """Build a predicate comparing the key to ``literals`` with ``>=`` or ``<``, in a form that allows an index seek."""
        *leading_pairs, (last_col, literal) = zip(self.spec.key, literals)
        condition = f'"{last_col}" {op} {literal}'
        for name, literal in reversed(leading_pairs):
            condition = f'"{name}" {op[0]}= {literal} AND ("{name}" {op[0]} {literal} OR {condition})'
        return condition

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a raw JDBC connection, needed because Spark's writer cannot declare a primary key."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jvm.PythonUtils.toScalaMap(
            {"url": self._url, "dbtable": self.spec.name, **self._options}
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        connection = dialect.createConnectionFactory(jdbc.JDBCOptions(options)).apply(
            -1
        )
        try:
            yield connection
        finally:
            connection.close()
