"""Row-level streams for deduplication and segment scoring."""

from __future__ import annotations

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmill.ml.kmeans import assign
from salesmill.ml.scaling import Scaler
from salesmill.operators.parsing import clean_raw, parse_bronze
from salesmill.schema import BUSINESS_COLUMNS
from salesmill.sources.lake import Lake
from salesmill.streaming.runner import append_to_table

DISTINCT_ROWS = "distinct_rows"
SEGMENTED_SALES = "segmented_sales"

_NUM_SALT_BUCKETS = 256


def drop_duplicates(raw_df: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append each distinct cleaned row to the ``DISTINCT_ROWS`` table once, however late its duplicates arrive.

    Rows are first deduplicated within salt buckets, so that a hot key is not processed by a single task. The state
    holds a SHA-256 digest per distinct row and grows without bound, so start the stream within ``state_on_disk``.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*BUSINESS_COLUMNS)), 256))
    salted_df = clean_raw(raw_df).withColumns(
        {
            "digest": digest,
            "salt": F.pmod(F.xxhash64("row_id"), F.lit(_NUM_SALT_BUCKETS)),
        }
    )
    distinct_df = salted_df.dropDuplicates(["digest", "salt"]).dropDuplicates(
        ["digest"]
    )
    return append_to_table(distinct_df.select(*BUSINESS_COLUMNS), lake, DISTINCT_ROWS)


def score_segments(
    raw_df: DataFrame, lake: Lake, scaler: Scaler, centroids: ArrayLike
) -> DataStreamWriter:
    """Append each raw row's nearest centroid to ``SEGMENTED_SALES``, using a scaler fitted on historical sales."""
    scored_df = assign(scaler.transform(parse_bronze(clean_raw(raw_df))), centroids)
    return append_to_table(
        scored_df.select("row_id", "cluster", "distance"), lake, SEGMENTED_SALES
    )
