"""Words of many texts at once, split with Arrow over the texts' own bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_map(separators: bytes = b"") -> np.ndarray:
    """What each byte becomes before texts are split: A-Z lower-cased, ``separators`` blank, others as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[list(separators)] = ord(" ")
    table[ord("A"):ord("Z") + 1] += 32
    return table


def slices(batch: pa.RecordBatch, column: str, most_bytes: int, most_rows: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows; only a single long text makes a run larger than ``most_bytes``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = np.cumsum(sizes) // most_bytes
    first = 0
    for k in range(1, len(sizes) + 1):
        if k == len(sizes) or run[k] != run[first] or k - first == most_rows:
            yield batch.slice(first, k - first)
            first = k


def split_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts between white space: their numbers, the distinct words and each word's text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    mapped = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(table[data]))
    parts = pc.ascii_split_whitespace(mapped)
    owners = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    coded = parts.values.dictionary_encode()
    numbers, kinds = coded.indices.to_numpy(), coded.dictionary
    empty = pc.index_in(pa.scalar("", kinds.type), value_set=kinds).as_py()
    real = numbers != (-1 if empty is None else empty)
    return numbers[real], kinds, owners[real]
