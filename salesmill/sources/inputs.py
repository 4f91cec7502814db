"""Input table readers. Each table is a Parquet file or directory named ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from salesmill.schema import CSV_RECORD_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA

SCHEMAS = {
    "raw_sales": RAW_SCHEMA,
    "raw_sales_late": RAW_SCHEMA,
    "sales_csv": CSV_RECORD_SCHEMA,
    "sales_ledger": LEDGER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition ``df`` across all cores if at least half would otherwise be idle. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *by)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_raw_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw sales rows, repartitioning for parallel parsing if needed."""
    return spread(spark.read.schema(RAW_SCHEMA).parquet(path), "row_id")


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per CSV record, repartitioning for parallel parsing if needed."""
    return spread(spark.read.schema(CSV_RECORD_SCHEMA).parquet(path), "file_name")


def read_typed_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of sales that are already typed and validated."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed sales extract."""
    return read_raw_rows(spark, table_path(data_dir, "raw_sales"))


def read_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving sales delivered after ``raw_sales``."""
    return read_raw_rows(spark, table_path(data_dir, "raw_sales_late"))


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the delivered CSV files."""
    return read_record_table(spark, table_path(data_dir, "sales_csv"))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sales history from prior years."""
    return read_typed_sales(spark, table_path(data_dir, "sales_ledger"))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_tables(
    spark: SparkSession, data_dir: str, *names: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one or more input tables with the same schema as a single file stream."""
    reader = create_file_stream_reader(spark).schema(SCHEMAS[names[0]])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. A glob works whether the table is a file or a directory.
    return reader.parquet(table_path(data_dir, "{" + ",".join(names) + "}"))
