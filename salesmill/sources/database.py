"""Read and write data layers in a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from salesmill.session import make_scratch_path, is_local_mode

# Session settings under this prefix are JDBC options: url, driver, user, password, numPartitions and so on.
JDBC_CONFIG_PREFIX = "spark.salesmill.jdbc."

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_DERBY_PROPERTIES = {
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
}


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC options. ``numPartitions`` limits the number of concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the session, or None if no JDBC URL is set."""
        options = {
            key.removeprefix(JDBC_CONFIG_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONFIG_PREFIX)
        }
        return cls(spark, options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a Derby database in the driver JVM for testing. It opens no port, so no other process can connect."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {JDBC_CONFIG_PREFIX}url."
            )
        location = urlparse(make_scratch_path(spark, "database"), scheme="file")
        if location.scheme != "file":
            raise RuntimeError(
                f"An embedded database needs a shared folder on a disk; set {JDBC_CONFIG_PREFIX}url."
            )
        for name, value in {
            **_DERBY_PROPERTIES,
            "derby.stream.error.file": f"{location.path}.log",
        }.items():
            spark._jvm.System.setProperty(name, value)
        return cls(spark, {"url": f"jdbc:derby:{location.path};create=true"})

    def replace(
        self, table: str, df: DataFrame, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Create or overwrite ``table`` with ``df``, keeping its types unless overridden in ``column_types``.

        Executors write to the staging table ``<table>_load``, then a single INSERT copies the rows atomically.
        """
        column_types, staging_table = column_types or {}, f"{table}_load"
        quote_identifier = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier
        column_types_ddl = ", ".join(
            f"`{name}` {data_type}" for name, data_type in column_types.items()
        )
        select_exprs = (
            (
                f"CAST({quote_identifier(name)} AS {column_types[name]})"
                if name in column_types
                else quote_identifier(name)
            )
            for name in df.columns
        )
        self._save(df.limit(0), "overwrite", dbtable=staging_table)
        try:
            self._save(df, "append", dbtable=staging_table)
            self._save(
                df.limit(0),
                "overwrite",
                dbtable=table,
                createTableColumnTypes=column_types_ddl,
            )
            self._execute(
                f"INSERT INTO {table} SELECT {', '.join(select_exprs)} FROM {staging_table}"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read ``table``, optionally in parallel by range partitioning on the numeric or date column ``split_by``."""
        partition_options = {}
        if split_by:
            bounds_query = f'SELECT min("{split_by}") AS lowest, max("{split_by}") AS highest FROM {table}'
            lower_bound, upper_bound = self._load(query=bounds_query).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                }
        return self._load(dbtable=table, **partition_options)

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        non_empty_options = {name: value for name, value in options.items() if value}
        df.write.format("jdbc").options(**self._options(**non_empty_options)).mode(
            mode
        ).save()

    def _execute(self, statement: str) -> None:
        jvm = self.spark._jvm
        jdbc_options_cls = (
            jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions
        )
        properties = jdbc_options_cls(
            jvm.PythonUtils.toScalaMap(self._options(dbtable="any"))
        ).asConnectionProperties()
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options(**options)).load()

    def _options(self, **options: str) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, **options}
