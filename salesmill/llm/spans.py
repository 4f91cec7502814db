"""Remove spans from document text."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, split_batches
from salesmill.llm.corpus import checkpoint_and_cleanup

_SLICE_BYTES = 2**22
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the half-open ``[start, end)`` ranges in ``spans`` from each document's string or binary ``text``.

    Returns each document's original ``length``, the ``removed`` spans (in original offsets, with adjacent or
    overlapping spans merged), their total length ``n_removed``, and the remaining ``text``.
    """
    bounds_by_doc = spans.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("edges")
    )
    schema = f"""doc_id bigint, length bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>,
                 text {docs.schema["text"].dataType.simpleString()}"""
    return docs.join(
        checkpoint_and_cleanup(bounds_by_doc), "doc_id", "left"
    ).mapInArrow(_remove_spans_from_batches, schema)


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        original_texts = batch["text"].to_pylist()
        removed_spans = [
            _merge_spans(zip(bounds[::2], bounds[1::2])) if bounds else []
            for bounds in batch["edges"].to_pylist()
        ]
        remaining_texts = list(
            map(_remove_spans_from_text, original_texts, removed_spans)
        )
        result = {
            "doc_id": batch["doc_id"],
            "length": list(map(len, original_texts)),
            "n_removed": [
                len(before) - len(after)
                for before, after in zip(original_texts, remaining_texts)
            ],
            "removed": pa.array(removed_spans, _SPANS_TYPE),
            "text": pa.array(remaining_texts, batch["text"].type),
        }
        yield pa.record_batch(result)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans_from_text(
    text: str | bytes, spans: list[tuple[int, int]]
) -> str | bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
