"""Small test corpora. All prose is synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "start end row rank count bucket fingerprint node slot shard score kept line_no first_lines piece group license"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, "a " + generate_text(5, 50)),
    (5, "z " + generate_text(6, 50)),
    (None, generate_text(7, 60)),
    (6, generate_text(8, 70)),
    (7, generate_text(8, 70)),
    (-8, "Ünï cödé  中文。 😀\x00 İstanbul ΟΔΟΣ <|endoftext|>\r\nsecond\x0bline ."),
    (2**62, "\n".join(generate_text(100 + line, 40) for line in range(600))),
    (9, "x" * 5000),
]

# Expected text per document ID after the corpus cleaning rules are applied to EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_corpus(spark: SparkSession, texts: Mapping[int, str]) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(list(texts), pa.int64()),
            "text": pa.array(list(texts.values()), pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_corpus(
    spark: SparkSession, extra_texts: Mapping[int, str] | None = None
) -> DataFrame:
    """Build a corpus from ``EDGE_CASE_ROWS`` and any ``extra_texts``.

    It includes extra columns that contain nulls and whose names collide with those used by the operators.
    """
    ids, texts = zip(*EDGE_CASE_ROWS, *(extra_texts or {}).items())
    extra_columns = {
        name: [None if i % 3 == 0 else name for i in range(len(ids))]
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def read_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    ids, texts = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return dict(zip(ids.to_pylist(), texts.to_pylist()))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
