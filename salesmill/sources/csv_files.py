"""Read delivered CSV files as numbered records, using multiple tasks per file.

Quoted fields may contain newlines, and in multiline mode Spark's CSV source reads each file in a single task. This
module uses the text source instead, which splits files into blocks. Most lines are complete records and stay in their
input partition. Multiline records are detected from their quotes, and only their lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from salesmill.operators.lookup import Lookup

UNCLOSED_QUOTE = "unclosed_quote"

# Matches a line through its last closing quote: an odd-length run of quotes that is not at the start of a field.
_THROUGH_LAST_CLOSING_QUOTE = r'(?s)^.*[^,"](?:"")*+"(?!")'


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path`` as lines, each with its file path, block offset and block length."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_length",
        "value AS line",
    )


def read_records(
    spark: SparkSession, path: str, max_field_lines: int | None = None
) -> DataFrame:
    """Read the CSV files at ``path`` as numbered records. See ``to_records`` for the output columns."""
    return to_records(read_lines(spark.read, path), max_field_lines)


def to_records(lines_df: DataFrame, max_field_lines: int | None = None) -> DataFrame:
    """Assemble lines into CSV records with the columns ``file_name``, ``record_no``, ``csv_text`` and ``fault``.

    ``lines_df`` must be the unshuffled output of ``read_lines``. Each record is numbered by its first line, so the
    header is record 0. If a quote is still open at the end of the file, its line is flagged ``UNCLOSED_QUOTE`` and the
    following lines are treated as separate records. A field may span any number of lines unless ``max_field_lines``
    is set, in which case longer fields are treated as unclosed.
    """
    numbered_df = _add_line_numbers(lines_df)
    is_closed = F.col("last_line").isNotNull()
    if max_field_lines is not None:
        is_closed &= F.col("last_line") - F.col("line_no") < max_field_lines
    record_lines_df = _find_multiline_records(numbered_df).select(
        "file_name",
        F.col("line_no").alias("record_no"),
        F.when(~is_closed, UNCLOSED_QUOTE).alias("fault"),
        F.explode(
            F.sequence(
                "line_no",
                F.when(is_closed, F.col("last_line")).otherwise(F.col("line_no")),
            )
        ),
    )
    record_lookup = Lookup(
        record_lines_df.withColumnRenamed("col", "line_no"), ["file_name", "line_no"]
    )
    multiline_df, single_line_df = record_lookup.split(numbered_df.drop("block"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    assembled_df = (
        record_lookup.join(multiline_df, "inner")
        .groupBy("file_name", "record_no", "fault")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records_df = single_line_df.selectExpr(
        "file_name", "line_no AS record_no", "string(NULL) AS fault", "line"
    ).union(assembled_df)
    return records_df.select(
        "file_name",
        "record_no",
        F.regexp_replace("line", r"\r\z", "").alias("csv_text"),
        "fault",
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines using per-block line counts. Every later scan must produce the same file splits."""
    block_key = ["file_name", "block", "block_length"]
    lines_df = lines_df.withColumn("line_id", F.monotonically_increasing_id())
    block_stats_df = (
        lines_df.groupBy(*block_key)
        .agg(F.min("line_id").alias("first_id"), F.count("*").alias("size"))
        .withColumn(
            "end", F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
        )
    )
    line_no_expr = """CASE WHEN line_id - first_id BETWEEN 0 AND size - 1 THEN `end` - size + line_id - first_id
                 ELSE raise_error(file_name || ' changed, or was cut anew: fix spark.sql.files.minPartitionNum') END"""
    return (
        Lookup(block_stats_df, block_key)
        .join(lines_df, "left")
        .selectExpr("file_name", "block", f"{line_no_expr} AS line_no", "line")
    )


def _find_multiline_records(numbered_df: DataFrame) -> DataFrame:
    """Return the first line of each multiline record with its ``last_line``, which is null if the quote is unclosed.

    A closing quote resets the quote state (``closes``), and an odd number of remaining quotes toggles it (``flips``).
    Only toggling lines are therefore needed, plus the first closing line after a toggle or in a block.
    """
    line_suffix = F.regexp_replace("line", _THROUGH_LAST_CLOSING_QUOTE, "")
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    toggle_count = F.sum("flips").over(file_window)
    toggles_before_reset = F.zeroifnull(
        F.max(F.when(F.col("closes"), toggle_count - F.col("flips"))).over(file_window)
    )
    return (
        numbered_df.filter(F.col("line").contains('"'))
        .withColumns(
            {
                "closes": line_suffix != F.col("line"),
                "flips": F.regexp_count(line_suffix, F.lit('"')) % 2,
            }
        )
        .filter("closes OR flips = 1")
        .withColumn("follows_flip", F.lag("flips", 1, 1).over(block_window))
        .filter("flips = 1 OR follows_flip = 1")
        .withColumn("is_open", (toggle_count - toggles_before_reset) % 2 == 1)
        .withColumn("was_open", F.lag("is_open", 1, False).over(file_window))
        .filter("is_open != was_open")
        .withColumn("last_line", F.lead("line_no").over(file_window))
        .filter("is_open")
    )
