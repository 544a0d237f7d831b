"""JDBC databases as sources and serving targets. All row data is transferred by executors."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, encode, octet_length, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.session import is_local_mode
from tallyhouse.sources.filesystem import ScratchFolder

_ALL_ROWS_PREDICATE = "1 = 1"
_BATCH_SIZE = "10000"
_DRIVER_REGISTRY_CLASS = (
    "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
)
_DERBY_LOG_PROPERTY = "derby.stream.error.file"
# The standard SQLSTATE, plus Derby's code for a LOCK TABLE that deadlocks or times out.
_DEADLOCK_STATES = ("40001", "X0X02")
_MAX_TRANSACTION_ATTEMPTS = 5

# Databases where Spark maps strings to CLOB, which does not support comparison.
_CLOB_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")
_MAX_VARCHAR_LENGTH = 32_672
_STRING_KEY_TYPE = "varchar(255)"
# Databases that can lock a table with one statement. Others rely on their own concurrency control.
_TABLE_LOCK_URL_PREFIXES = (
    "jdbc:derby:",
    "jdbc:db2:",
    "jdbc:oracle:",
    "jdbc:postgresql:",
)


def _sql_type(column: StructField) -> str:
    return (
        _STRING_KEY_TYPE
        if isinstance(column.dataType, StringType)
        else column.dataType.simpleString()
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits the concurrent connections per read or write."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 12

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database in the driver JVM, for local testing."""
        if not is_local_mode(spark):
            raise ValueError(
                "executors cannot reach an in-process database; give a JDBC address"
            )
        system = spark._jvm.System
        if system.getProperty(_DERBY_LOG_PROPERTY) is None:
            log_dir = ScratchFolder(spark).path.removeprefix("file:")
            system.setProperty(_DERBY_LOG_PROPERTY, f"{log_dir}/derby.log")
        url = f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"
        return cls(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})

    def read(
        self, table: str, split_by: str | None = None, where: str = _ALL_ROWS_PREDICATE
    ) -> DataFrame:
        """Read ``table``, pushing the SQL predicate ``where`` down to the database.

        ``split_by`` is a numeric or date column used to range-partition the read. The first and
        last ranges are unbounded and nulls go to the first, so every row is read exactly once.
        """
        from_clause = f"FROM {table} WHERE {where}"
        reader = self._reader().option("dbtable", f"(SELECT * {from_clause}) wanted")
        if split_by:
            column = self._quote(split_by)
            lower_bound, upper_bound = self._first_row(
                f"SELECT MIN({column}) lo, MAX({column}) hi {from_clause}"
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.load()

    def any_on_days(
        self, columns: Sequence[str], days: DayRange, time_suffix: str = ""
    ) -> str:
        """Build a SQL predicate that matches when any of the date ``columns`` is within ``days``.

        For timestamp columns, ``time_suffix`` is the midnight time appended to each date literal.
        """
        bounds = {">=": days.first, "<": days.widen(after=1).last}
        comparisons = [
            f"{op} '{day}{time_suffix}'" for op, day in bounds.items() if day
        ]
        if not comparisons:
            return _ALL_ROWS_PREDICATE
        predicates = (
            " AND ".join(f"{self._quote(c)} {comparison}" for comparison in comparisons)
            for c in columns
        )
        return " OR ".join(f"({predicate})" for predicate in predicates)

    def count(self, table: str) -> int:
        """Return the row count, computed in the database."""
        return self._first_row(f"SELECT COUNT(*) AS n FROM {table}")[0]

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` exists under its given, uppercase or lowercase name."""
        schema, _, name = table.rpartition(".")
        with self._connection() as connection:
            catalog = connection.getCatalog()
            metadata = connection.getMetaData()
            pattern = name.replace("_", f"{metadata.getSearchStringEscape()}_")
            return any(
                metadata.getTables(
                    catalog, convert_case(schema) or None, convert_case(pattern), None
                ).next()
                for convert_case in (str, str.upper, str.lower)
            )

    def create(self, table: str, df: DataFrame) -> None:
        """Create ``table`` and load ``df`` into it."""
        writer = df.write.options(batchsize=_BATCH_SIZE, numPartitions=self.connections)
        writer.jdbc(self.url, table, "errorifexists", dict(self.properties))

    def export(
        self, table: str, report_df: DataFrame, days: DayRange = ALL_DAYS
    ) -> None:
        """Overwrite ``days`` (all by default) in a serving table from a report with unique keys.

        A missing table is created and loaded with the full report. Executors write to a staging
        table, then a single transaction swaps the rows, so readers never see a partial day and a
        failed export is safe to retry. Strings too long for the database to compare raise an error.
        """
        if not self.has_table(table):
            self.create(table, report_df.limit(0))
        if self.read(table).isEmpty():
            days = ALL_DAYS
        with self._staged(table, report_df.filter(days.has_date())) as staging_table:
            self.execute(
                f"DELETE FROM {table} WHERE {self.any_on_days(['dt'], days)}",
                self._copy_once(staging_table, table, report_df.schema),
            )

    def create_keyed(self, table: str, schema: StructType, keys: Sequence[str]) -> None:
        """Create a metrics table for :meth:`upsert`, with ``keys`` as its primary key."""
        column_defs = ", ".join(
            f"{self._quote(f.name)} {_sql_type(f)} NOT NULL" for f in schema
        )
        self.execute(
            f"CREATE TABLE {table} ({column_defs}, PRIMARY KEY ({self._list(keys)}))"
        )

    def upsert(
        self,
        table: str,
        metrics_df: DataFrame,
        keys: Sequence[str],
        where: str = _ALL_ROWS_PREDICATE,
    ) -> None:
        """Upsert one feed's columns into a metrics table, leaving other feeds' columns unchanged.

        ``metrics_df`` must have one row per key and be the feed's complete data for the SQL
        predicate ``where``. Within that scope, its columns are reset to 0 for missing keys, and
        all-zero rows are deleted. Executors stage only the changed rows, and a single ``MERGE``
        applies them. The operation is idempotent, and feeds can be applied in any order.
        """
        existing_df = self.read(table, where=where)
        metric_cols = [name for name in metrics_df.columns if name not in keys]
        other_cols = [
            name for name in existing_df.columns if name not in metrics_df.columns
        ]
        previous_df = existing_df.select(
            *keys, *(col(name).alias(f"old_{name}") for name in metric_cols)
        )
        has_changed = " OR ".join(f"{name} <> old_{name}" for name in metric_cols)
        changes_df = (
            combine_summaries(keys, metrics_df, previous_df)
            .filter(has_changed)
            .select(*keys, *metric_cols)
        )

        merge_condition = self._list(keys, "t.{0} = s.{0}", " AND ")
        has_nonzero_metrics = self._list(metric_cols, "s.{0} <> 0", " OR ")
        retain_condition = " OR ".join(
            [
                has_nonzero_metrics,
                *(f"t.{self._quote(name)} <> 0" for name in other_cols),
            ]
        )
        # Cast explicitly: Derby's MERGE fails on a zero of a different type, even a column default.
        typed_zeros = (
            f"CAST(0 AS {_sql_type(existing_df.schema[name])})" for name in other_cols
        )
        insert_values = ", ".join(
            [self._list(changes_df.columns, "s.{0}"), *typed_zeros]
        )
        # Without a lock, concurrent feeds could race to insert the same missing key.
        lock_statements = [
            f"LOCK TABLE {table} IN EXCLUSIVE MODE"
        ] * self.url.startswith(_TABLE_LOCK_URL_PREFIXES)
        with self._staged(table, changes_df) as raw_table, self._temporary(
            table
        ) as staging_table:
            self.create_keyed(staging_table, changes_df.schema, keys)
            self.execute(
                self._copy_once(raw_table, staging_table, changes_df.schema),
                *lock_statements,
                f"MERGE INTO {table} t USING {staging_table} s ON ({merge_condition}) "
                f"WHEN MATCHED AND NOT ({retain_condition}) THEN DELETE "
                f"WHEN MATCHED THEN UPDATE SET {self._list(metric_cols, '{0} = s.{0}')} "
                f"WHEN NOT MATCHED AND ({has_nonzero_metrics}) "
                f"THEN INSERT ({self._list([*changes_df.columns, *other_cols])}) VALUES ({insert_values})",
            )

    def any_within(self, column: str, ranges: Sequence[tuple[int, int]]) -> str:
        """Build a SQL predicate matching ``column`` to any of the disjoint, half-open ``ranges``."""
        starts, ends = (set(bounds) for bounds in zip(*ranges))
        merged_ranges = zip(sorted(starts - ends), sorted(ends - starts))
        name = self._quote(column)
        return " OR ".join(
            f"({name} >= {start} AND {name} < {end})" for start, end in merged_ranges
        )

    def has_figures(self, table: str, columns: Sequence[str]) -> bool:
        """Return whether any row has a nonzero value in any of ``columns``."""
        return not self.read(
            table, where=self._list(columns, "{0} <> 0", " OR ")
        ).isEmpty()

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction, retrying on deadlock."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            for attempts_left in reversed(range(_MAX_TRANSACTION_ATTEMPTS)):
                try:
                    for statement in statements:
                        connection.createStatement().executeUpdate(statement)
                    connection.commit()
                    return
                except BaseException as error:
                    connection.rollback()
                    if not (attempts_left and self._is_deadlock(error)):
                        raise

    def _is_deadlock(self, error: BaseException) -> bool:
        gateway = self.spark.sparkContext._gateway
        return (
            isinstance(error, Py4JJavaError)
            and is_instance_of(gateway, error.java_exception, "java.sql.SQLException")
            and error.java_exception.getSQLState() in _DEADLOCK_STATES
        )

    @contextmanager
    def _temporary(self, table: str) -> Iterator[str]:
        """Yield a unique table name prefixed with ``table``, and drop that table on exit."""
        temp_table = f"{table}_{uuid.uuid4().hex[:12]}"
        try:
            yield temp_table
        finally:
            if self.has_table(temp_table):
                self.execute(f"DROP TABLE {temp_table}")

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        with self._temporary(table) as staging_table:
            self.create(staging_table, df.select(*map(self._whole, df.schema)))
            yield staging_table

    def _copy_once(self, staging_table: str, table: str, schema: StructType) -> str:
        """Build a deduplicating INSERT, since a task retried after its commit stages rows twice."""
        columns = self._list(schema.names)
        values = ", ".join(map(self._comparable, schema))
        return f"INSERT INTO {table} ({columns}) SELECT DISTINCT {values} FROM {staging_table}"

    def _list(
        self, columns: Sequence[str], template: str = "{0}", separator: str = ", "
    ) -> str:
        return separator.join(
            template.format(self._quote(column)) for column in columns
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url,
            fetchsize=_BATCH_SIZE,
            preferTimestampNTZ="true",
            **self.properties,
        )

    def _first_row(self, query: str) -> tuple:
        return tuple(self._reader().option("query", query).load().first())

    def _is_clob(self, column: StructField) -> bool:
        return isinstance(column.dataType, StringType) and self.url.startswith(
            _CLOB_URL_PREFIXES
        )

    def _comparable(self, column: StructField) -> str:
        name = self._quote(column.name)
        return (
            f"CAST({name} AS VARCHAR({_MAX_VARCHAR_LENGTH}))"
            if self._is_clob(column)
            else name
        )

    def _whole(self, column: StructField) -> Column:
        """Return the column, failing on values that :meth:`_comparable` would silently truncate."""
        value = col(f"`{column.name}`")
        if not self._is_clob(column):
            return value
        is_too_long = octet_length(encode(value, "UTF-16BE")) > 2 * _MAX_VARCHAR_LENGTH
        error = raise_error(
            f"{column.name} holds a text of over {_MAX_VARCHAR_LENGTH} characters"
        )
        return when(is_too_long, error).otherwise(value).alias(column.name)

    def _quote(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        if driver_class := self.properties.get("driver"):
            getattr(self.spark._jvm, _DRIVER_REGISTRY_CLASS).register(driver_class)
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
