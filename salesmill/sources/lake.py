"""Data lake tables, stored as Parquet directories under one root on any file system that Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmill.schema import (
    BRONZE_SCHEMA,
    GOLD_HISTORY_SCHEMA,
    GOLD_SCHEMA,
    METRICS_SCHEMA,
    SILVER_SCHEMA,
)
from salesmill.session import make_scratch_path
from salesmill.sources.files import JsonStateFile, find_first_match, glob_paths

_SAFE_NAME_PATTERN = re.compile(r"\w[\w.-]*", re.ASCII)

# Number of salt buckets per output partition. The rebalance coalesces small buckets and splits large ones further.
_WRITERS_PER_PARTITION = 4


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. It reads as empty until its ``completion`` marker is written."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    completion: JsonStateFile

    @property
    def name(self) -> str:
        """The last segment of the table path."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a write to the table has completed."""
        return (
            self.completion.read() is not None
            and find_first_match(self.spark, self.path) is not None
        )

    def has_rows(self) -> bool:
        """Return whether the table is fully written and non-empty."""
        return self.exists() and not self.read().isEmpty()

    def has_months(self) -> bool:
        """Return whether any month partition has been written, without opening data files."""
        return (
            self.exists()
            and find_first_match(self.spark, f"{self.path}/period_key=[1-9]*")
            is not None
        )

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return _read_parquet(
            self.spark, self.schema, self.path, [self.path] if self.exists() else []
        )

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the given months from a month-partitioned table, without listing files in other partitions."""
        partition_paths = (
            glob_paths(self.spark, f"{self.path}/{_month_partition_glob(months)}")
            if self.exists()
            else []
        )
        return _read_parquet(self.spark, self.schema, self.path, partition_paths)

    def partition(self, value: str | int) -> Table:
        """Return the top-level partition for ``value`` as its own table."""
        column, *subpartition_columns = self.partition_by
        schema = StructType([field for field in self.schema if field.name != column])
        return Table(
            self.spark,
            f"{self.path}/{column}={_validate_path_segment(column, value)}",
            schema,
            tuple(subpartition_columns),
            self.completion,
        )

    def replace(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the entire table with ``df``. A write that fails midway leaves the table empty.

        Set ``clustered`` to skip the shuffle when each task already holds rows for only a few output partitions.
        """
        try:
            self._write(df, "static", clustered)
        except Exception:
            if not self.exists():
                self.clear()
            raise
        self._finish()

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[int] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any in ``partition_values`` that receive no rows.

        All other partitions are left untouched. ``df`` may be derived from this table.
        """
        if not self.exists():
            self.replace(df, clustered=clustered)
            return
        partitions = [self.partition(value) for value in partition_values]
        old_files = [
            find_first_match(self.spark, f"{partition.path}/*.parquet")
            for partition in partitions
        ]
        self._write(df, "dynamic", clustered)
        # If an old file survived the dynamic overwrite, its partition received no new rows.
        for partition, old_file in zip(partitions, old_files):
            if old_file and find_first_match(self.spark, old_file):
                partition.clear()

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._write(_create_empty_df(self.spark, self.schema), "static", clustered=True)
        self._finish()

    def _write(self, df: DataFrame, overwrite_mode: str, clustered: bool) -> None:
        df = df.selectExpr(*(f"`{name}`" for name in self.schema.names))
        if self.partition_by and not clustered:
            salted_df = df.withColumn(
                "_salt", F.spark_partition_id() % _WRITERS_PER_PARTITION
            )
            df = salted_df.hint("rebalance", *self.partition_by, "_salt").drop("_salt")
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _finish(self) -> None:
        """Write the completion marker.

        If a partitioned table has no partitions, add an empty one so that SQL readers can infer the schema.
        """
        if self.partition_by and not find_first_match(
            self.spark, f"{self.path}/{self.partition_by[0]}=*"
        ):
            self.partition(0).clear()
        if self.completion.read() is None:
            self.completion.write({})


@dataclass(frozen=True)
class DeliveryPartitionedTable:
    """A table partitioned by delivery. A delivery's rows become visible once the entire delivery is committed."""

    lake: Lake
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The base directory that contains the delivery partitions."""
        return self.lake.path(self.name)

    def partition(self, delivery: str) -> Table:
        """Return one delivery's partition as a table, whether or not the delivery is committed."""
        schema = StructType(
            [field for field in self.schema if field.name != "delivery"]
        )
        return self.lake.table(
            f"{self.name}/delivery={_validate_path_segment('delivery', delivery)}",
            schema,
            *self.partition_by,
        )

    def has_rows(self) -> bool:
        """Return whether any committed delivery contains rows."""
        return bool(self.lake.deliveries()) and not self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read all committed deliveries."""
        return self._read_recorded("")

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the given months from all committed deliveries, without listing files for other months."""
        return self._read_recorded(f"/{_month_partition_glob(months)}")

    def _read_recorded(self, subpartition_glob: str) -> DataFrame:
        committed_deliveries = self.lake.deliveries()
        partition_paths = [
            path
            for path in glob_paths(
                self.lake.spark, f"{self.path}/delivery=*{subpartition_glob}"
            )
            if path.rpartition("/delivery=")[2].partition("/")[0]
            in committed_deliveries
        ]
        return _read_parquet(self.lake.spark, self.schema, self.path, partition_paths)


class Lake:
    """The bronze, silver and gold layers of a sales dataset, and the tables derived from them.

    All layers are partitioned by sale month. The sale date is part of the business key, so duplicates always fall in
    the same month, and a late delivery reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = self.delivered_table("bronze", BRONZE_SCHEMA, "period_key")
        self.silver = self.table("silver", SILVER_SCHEMA, "period_key")
        self.gold = self.table("gold", GOLD_SCHEMA, "period_key")
        self.gold_history = self.table(
            "gold_history", GOLD_HISTORY_SCHEMA, "period_key"
        )
        self.ml_metrics = self.table("ml_metrics", METRICS_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared directory."""
        return cls(spark, make_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path of the table, model or streaming checkpoint ``name``."""
        return f"{self.root}/{name}"

    def record(self, name: str) -> JsonStateFile:
        """Return the state file ``name``, which may not exist yet."""
        return JsonStateFile(self.spark, self.path(name))

    def delivery(self, name: str) -> JsonStateFile:
        """Return the commit marker for delivery ``name``, which is written after all of its tables."""
        return self.record(f"deliveries/{_validate_path_segment('delivery', name)}")

    def superseded_by(self, delivery: str) -> JsonStateFile:
        """Return the state file listing the deliveries that have a file superseded by ``delivery``."""
        return self.record(
            f"replacements/{_validate_path_segment('delivery', delivery)}"
        )

    def deliveries(self) -> set[str]:
        """Return the names of all committed deliveries."""
        return {
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, self.path("deliveries/*"))
        }

    def table(self, name: str, schema: StructType | str, *partition_by: str) -> Table:
        """Return the table ``name``, which may not exist yet."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(
            self.spark,
            self.path(name),
            schema,
            partition_by,
            self.record(f"{name}/_COMPLETE"),
        )

    def delivered_table(
        self, name: str, schema: str, *partition_by: str
    ) -> DeliveryPartitionedTable:
        """Return the table ``name``, partitioned by delivery and then by ``partition_by``."""
        return DeliveryPartitionedTable(
            self, name, StructType.fromDDL(schema), partition_by
        )

    def read(self, name: str) -> DataFrame:
        """Read the existing table ``name``, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()


def _read_parquet(
    spark: SparkSession, schema: StructType, table_path: str, paths: list[str]
) -> DataFrame:
    if not paths:
        return _create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(*paths)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs)


def _month_partition_glob(months: Collection[int]) -> str:
    return "period_key={" + ",".join(map(str, months)) + "}"


def _validate_path_segment(field_name: str, value: str | int) -> str:
    if not _SAFE_NAME_PATTERN.fullmatch(str(value)):
        raise ValueError(
            f"{field_name} may hold only letters, digits, '_', '.' and '-', not {value!r}"
        )
    return str(value)
