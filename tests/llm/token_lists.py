"""Test helpers for computing reference token IDs and checking that sequences are packed without gaps."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from tokenizers import Tokenizer

from salesmill.llm.queries import get_tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def tokenize_texts(
    texts: dict[int, str], tokenizer_name: str, end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return {
        key: [*tokenizer.encode(texts[key], add_special_tokens=False).ids, end_id]
        for key in sorted(texts)
    }


def assert_contiguous_packing(chunks, capacity: int) -> int:
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    return len(spans_by_sequence)
