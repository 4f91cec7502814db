"""Store a corpus as a single token id stream in ascending ``doc_id`` order, with one wavelet matrix per shard.

``shards/`` contains one Zstandard-compressed Parquet file per shard, with a single row holding the shard's bit planes,
alphabet and document boundaries. Files are written by Spark, so any file system is supported and task retries leave no
duplicates. Each task writes one range partition (a *part*) without knowing its global token offset. These offsets are
recorded in ``parts/``, which is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, group_bounds, split_batches
from salesmill.llm.corpus import select_texts
from salesmill.llm.tokenizing import (
    SLICE_BYTES,
    Encoder,
    serialize_token_ids,
    broadcast_encoder,
)
from salesmill.llm.wavelet import BitPlane, WaveletMatrix

SHARD_TOKENS = 2**22

_SHARD_SCHEMA = """start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_bounds array<bigint>,
            alphabet array<bigint>, planes array<binary>"""
_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}
_TOKENS_PER_BATCH = 2**18


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        doc_indices = np.searchsorted(self.doc_bounds, positions, "right") - 1
        offsets = positions - self.doc_bounds[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "offset": offsets,
        }

    def overlap(self, start: int, stop: int | None) -> tuple[int, int]:
        length = self.matrix.length
        return max(start - self.start, 0), (
            length if stop is None else min(stop - self.start, length)
        )


@dataclass(frozen=True)
class TokenStore:
    """A sharded token store at ``path``. Positions are zero-based offsets into the full token stream."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenize every text, append ``end_id`` to each, and write a new store at ``path``, which must not exist.

        A shard is flushed once it reaches ``shard_tokens`` tokens, and documents never span shards. The standard corpus
        rules apply to ``docs``: null or empty text is stored as just ``end_id``, rows with a null id are dropped, rows
        are deduplicated by id, and other columns are ignored. An empty corpus produces a store with no shards.
        """
        store = cls(docs.sparkSession, path.rstrip("/"))
        encoder = broadcast_encoder(store.spark, tokenizer_file)
        (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(
                partial(_build_shards, encoder, end_id, shard_tokens), _SHARD_SCHEMA
            )
            .withColumn("part", F.spark_partition_id())
            .write.options(**_FILE_OPTIONS)
            .parquet(f"{store.path}/shards")
        )
        part_sizes_df = (
            store._files().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        tokens_before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes_df.select("part", tokens_before.alias("part_start")).write.parquet(
            f"{store.path}/parts"
        )
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``start`` position, ``n_tokens`` and ``ids`` (serialized as little-endian uint32)."""

        def read_documents(shard: _Shard) -> Iterator[dict]:
            ids = shard.matrix.decode()
            for doc_start, doc_stop in pairwise(
                group_bounds(shard.doc_bounds[1:] // _TOKENS_PER_BATCH)
            ):
                bounds = shard.doc_bounds[doc_start : doc_stop + 1]
                yield {
                    "doc_id": shard.doc_ids[doc_start:doc_stop],
                    "start": shard.start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": serialize_token_ids(ids, bounds),
                }

        return self._scan(
            read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id``, ``doc_id`` and offset within the document for each position in ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            local_start, local_stop = shard.overlap(start, stop)
            for batch_start in range(local_start, local_stop, _TOKENS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_stop)
                )
                yield shard.locate(positions) | {
                    "token_id": shard.matrix.access(positions).astype(np.int64)
                }

        return self._scan(
            read_tokens,
            "position bigint, doc_id bigint, offset bigint, token_id bigint",
            start,
            stop,
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Count the occurrences of each of ``token_ids`` in ``[start, stop)``, which defaults to the full stream."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            token_counts = [
                shard.matrix.count(token_id, *shard.overlap(start, stop))
                for token_id in unique_ids
            ]
            yield {
                "token_id": unique_ids,
                "occurrences": np.array(token_counts, np.int64),
            }

        shard_counts_df = self._scan(
            count_tokens, "token_id bigint, occurrences bigint", start, stop
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every position of ``token_id``, with its ``doc_id`` and offset within the document."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            return map(shard.locate, shard.matrix.positions_of(token_id))

        return self._scan(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{self.path}/shards"
        )

    def _scan(
        self,
        shard_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        start: int = 0,
        stop: int | None = None,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard that overlaps ``[start, stop)``. ``parts/`` has one row per writer task."""
        parts_df = self.spark.read.schema("part int, part_start bigint").parquet(
            f"{self.path}/parts"
        )
        shards_df = (
            self._files()
            .join(F.broadcast(parts_df), "part")
            .selectExpr("*", "part_start + start_in_part AS start")
        )
        if stop is not None:
            # The predicate on part is pushed down to the Parquet statistics, so other parts' planes are not read.
            bounds = max(start, 0), stop
            part_bounds = (
                F.max(F.when(F.col("part_start") <= position, F.col("part")))
                for position in bounds
            )
            shards_df = shards_df.filter(
                F.col("part").between(*parts_df.agg(*part_bounds).first())
                & (F.col("start") < stop)
            )

        def process_shards(batches: Batches) -> Batches:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield from map(
                        pa.record_batch, shard_fn(_deserialize_shard(batch, row_idx))
                    )

        return shards_df.filter(F.col("start") + F.col("n_tokens") > start).mapInArrow(
            process_shards, schema
        )


def _build_shards(
    encoder: Callable[[], Encoder], end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    shard_start = tokens_seen = 0
    for batch in split_batches(batches, min(SLICE_BYTES, shard_tokens)):
        ids, bounds = encoder().encode(batch["text"], end_id)
        buffer.append((batch["doc_id"].to_numpy().copy(), np.diff(bounds), ids))
        tokens_seen += len(ids)
        if tokens_seen - shard_start >= shard_tokens:
            yield _flush_shard(shard_start, buffer)
            shard_start = tokens_seen
    if buffer:
        yield _flush_shard(shard_start, buffer)


def _flush_shard(
    start_in_part: int, buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Build a shard row from the buffered documents and clear the buffer."""
    doc_ids, lengths, ids = map(np.concatenate, zip(*buffer))
    buffer.clear()
    matrix = WaveletMatrix.of(ids)
    row = {
        "start_in_part": [start_in_part],
        "n_tokens": [matrix.length],
        "doc_ids": [doc_ids],
        "doc_bounds": [np.r_[0, np.cumsum(lengths)]],
        "alphabet": [matrix.alphabet.astype(np.int64)],
        "planes": pa.array(
            [[plane.packed for plane in matrix.planes]], pa.list_(pa.binary())
        ),
    }
    return pa.record_batch(row)


def _deserialize_shard(batch: pa.RecordBatch, row_idx: int) -> _Shard:
    doc_ids, bounds, alphabet = (
        batch[name][row_idx].values.to_numpy()
        for name in ("doc_ids", "doc_bounds", "alphabet")
    )
    planes = [BitPlane(packed) for packed in batch["planes"][row_idx].as_py()]
    matrix = WaveletMatrix(
        batch["n_tokens"][row_idx].as_py(), alphabet.astype(np.uint32), planes
    )
    return _Shard(batch["start"][row_idx].as_py(), doc_ids, bounds, matrix)
