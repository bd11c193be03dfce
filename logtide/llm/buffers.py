"""Views of Arrow text columns as plain numpy bytes, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy step works on; temporaries are a small multiple of this.
CHUNK_BYTES = 2 << 20


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column between rows into pieces of about ``chunk_bytes``.

    Yields the UTF-8 bytes of some rows and the offsets at which each row
    begins, with the end of the last one. A null is an empty text. A row
    longer than a piece is a piece of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    raw = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
    if not len(raw):
        return
    _, offsets, data = raw.buffers()
    at = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(raw))
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each row; a row without values gives 0."""
    total = np.concatenate([np.zeros(1, np.float64), np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]
