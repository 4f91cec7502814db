"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import Batches, split_batches
from salesmill.llm.components import connected_components
from salesmill.llm.corpus import checkpoint_and_cleanup, select_texts, exclude_documents
from salesmill.llm.pigeonring import find_near_duplicate_edges

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SLICE_BYTES = 2**22
_SHINGLES_PER_BATCH = 2**16 - 1


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint`` as the strict bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A-Z are lowercased, and shingles are weighted by frequency. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated first, so
    exact duplicates add no search cost. The standard corpus input rules apply to ``docs``: null and empty texts have
    fingerprint 0 and are matched like any other, rows with a null id are dropped, rows sharing an id produce one row,
    other columns are ignored, and an empty corpus returns no rows.
    """
    fingerprints = checkpoint_and_cleanup(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint_and_cleanup(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    nodes_with_root = nodes.join(
        connected_components(find_near_duplicate_edges(nodes, max_distance)),
        "node",
        "left",
    )
    component_ids = checkpoint_and_cleanup(
        nodes_with_root.selectExpr("fingerprint", "nvl(root, node) AS component_id")
    )
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    duplicates = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return exclude_documents(docs, duplicates.select("doc_id"))


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": np.frombuffer(fingerprints, ">i8").astype(np.int64),
            }
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while block := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
