"""Tests for CSV ingestion. The data is synthetic, and some of it is deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable
from itertools import accumulate, groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmill.functions.csv_fields import split_record, unquote
from salesmill.operators.csv_records import ValidatedFiles, validate_headers
from salesmill.plans import bronze
from salesmill.queries.layers_sql import BRONZE_FROM_CSV, CSV_REJECTED_RECORDS
from salesmill.sources import csv_files
from salesmill.sources.inputs import read_csv_records
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows

HEADER = samples.csv_text(samples.HEADER)


def read_record_texts(spark, path: Path) -> list[str]:
    rows = sorted(
        csv_files.read_records(spark, str(path))
        .select("record_no", "csv_text")
        .collect()
    )
    assert [row.record_no for row in rows] == start_line_numbers(
        row.csv_text for row in rows
    )
    return [row.csv_text for row in rows]


def start_line_numbers(texts: Iterable[str]) -> list[int]:
    return [0, *accumulate(text.count("\n") + 1 for text in texts)][:-1]


def test_fields_round_trip_through_python_csv_writer(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a,"\n\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(400)
    ]
    rows.append(['x"' * 50_000, ""])
    records_df = samples.make_records_df(
        spark, {"a": [samples.csv_text(row) for row in rows]}
    )
    assert [
        row[0]
        for row in records_df.select(
            F.transform(split_record(F.col("csv_text")), unquote)
        ).collect()
    ] == rows


def test_header_validation_reports_missing_columns(spark):
    files = {
        "good": [
            HEADER.replace("Nombre Categoría", "Nombre_Categoria") + ",Extra",
            "a",
            "",
            "b",
        ],
        "half_renamed": [
            HEADER.replace("Nombre Categoría", "Nombre_Categoría").replace(
                "Nit", " Nit"
            )
        ],
        "headless": [None, "a"],
    }
    assert_same_rows(
        validate_headers(samples.make_records_df(spark, files)),
        [
            ("good", 19, "", True, 2),
            ("half_renamed", 18, "Nit,Nombre Categoría", False, 0),
            ("headless", 0, HEADER, False, 1),
        ],
    )


def test_loads_short_records_and_rejects_records_with_extra_fields(spark):
    sale = samples.make_csv_sale(customer_id="007")
    texts = {"a": [HEADER, sale, sale + ",", "", '1/2/2024," NA "'], "b": ["x", "y"]}
    files = ValidatedFiles(samples.make_records_df(spark, texts))
    bronze_df = files.bronze_rows().select("row_id", "customer_id", "sale_amount")
    assert_same_rows(bronze_df, [(1, "007", "1,200.00"), (4, "NA", None)])
    assert_same_rows(
        files.rejected_records(),
        [("a", 2, "too_many_fields", sale + ","), ("b", 1, "bad_header", "y")],
    )


def test_edge_case_files_match_sql_with_either_join_strategy(
    spark, odd_dir, either_join
):
    files = ValidatedFiles(read_csv_records(spark, odd_dir))
    assert_matches_sql(files.bronze_rows().drop("row_id"), BRONZE_FROM_CSV, odd_dir)
    assert_matches_sql(files.rejected_records(), CSV_REJECTED_RECORDS, odd_dir)


def test_records_round_trip_through_files(spark, data_dir, tmp_path, set_conf):
    expected = []
    for name, rows in groupby(
        sorted(read_csv_records(spark, data_dir).collect()), lambda row: row.file_name
    ):
        texts = [row.csv_text for row in rows]
        (tmp_path / name).write_bytes("".join(f"{text}\n" for text in texts).encode())
        expected += [
            (name, line_no, text)
            for line_no, text in zip(start_line_numbers(texts), texts)
        ]
    set_conf("spark.sql.files.maxPartitionBytes", 30_000)
    records_df = csv_files.read_records(spark, str(tmp_path)).withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    assert_same_rows(
        records_df,
        [
            (name, n, text if n else text.removeprefix(bom), None)
            for name, n, text in expected
        ],
    )


@pytest.mark.parametrize("block_bytes", [61, 1_000_000])
def test_record_boundaries_match_python_csv_reader_for_any_partition_size(
    spark, tmp_path, set_conf, block_bytes
):
    text = "".join(random.Random(2).choices('aaa,,"\n', k=3000)) + 'a"\n'
    lines = text.split("\n")
    reader = csv.reader(io.StringIO(text, newline=""))
    boundaries = [0, *(reader.line_num for _ in reader)]
    (tmp_path / "a.csv").write_text(text)
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    assert read_record_texts(spark, tmp_path) == [
        "\n".join(lines[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]


def test_handles_crlf_and_quotes_in_unquoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'h\r\nnail 5",2\r\n"two\r\nlines",3\r\nlast')
    assert read_record_texts(spark, tmp_path) == [
        "h",
        'nail 5",2',
        '"two\r\nlines",3',
        "last",
    ]


@pytest.mark.parametrize("block_bytes", [2_000, 1_000_000])
def test_rejects_only_the_line_with_unclosed_quote(
    spark, lake, tmp_path, set_conf, block_bytes
):
    sales = [
        samples.make_csv_sale(quantity=str(n), sale_amount="1200") for n in range(100)
    ]
    malformed_line = '1/2/2024,"ANA'
    for name, lines in {
        "good": sales,
        "broken": [*sales[:10], malformed_line, *sales[10:]],
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([HEADER, *lines]), encoding="utf-8"
        )
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    assert (
        bronze.build(
            lake, lambda: csv_files.read_records(spark, f"{tmp_path}/*.csv")
        ).row_count
        == 200
    )
    rejected_df = (
        bronze.rejected_records(lake).read().select("record_no", "reason", "csv_text")
    )
    assert rejected_df.collect() == [(11, "unclosed_quote", malformed_line)]


def test_reads_long_multiline_field_spanning_partitions(spark, tmp_path, set_conf):
    texts = ["h", '1,"' + "line\n" * 25_000 + 'end",2', "last"]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    set_conf("spark.sql.files.maxPartitionBytes", 30_000)
    assert read_record_texts(spark, tmp_path) == texts


def test_field_exceeding_max_field_lines_is_flagged_as_unclosed_quote(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\n"a\nb\nc"\n"d\ne"')
    records_df = csv_files.read_records(
        spark, str(tmp_path), max_field_lines=2
    ).orderBy("record_no")
    expected = [
        ("h", None),
        ('"a', "unclosed_quote"),
        ("b", None),
        ('c"', None),
        ('"d\ne"', None),
    ]
    assert records_df.select("csv_text", "fault").collect() == expected


def test_complete_records_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('h\n"two\nlines"\none line')
    csv_files.read_records(spark, str(tmp_path)).explain()
    plan_above_scan, _, _ = capsys.readouterr().out.partition("FileScan text")
    assert "Union" in plan_above_scan and "Exchange" not in plan_above_scan
