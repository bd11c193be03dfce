"""Words of texts: as columns, with Spark's own functions, and piece by piece inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, in order: runs of digits, letters and all characters beyond ASCII.

    Only A-Z become lower case. A null has no words.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN), "")


#: For each byte of UTF-8 text, what it counts as in a word; a space ends words. ``words`` splits in the same way.
PLAIN = bytes(b + 32 if chr(b) in _UPPER else b if b >= 128 or chr(b) in _LOWER + "0123456789" else 32 for b in range(256))
#: The same for words that end at white space only.
SPACED = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def split_words(text: bytes, table: bytes = PLAIN, piece_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in lists of bounded size, so that a very long text never becomes one list."""
    text, at = text.translate(table), 0
    while at < len(text):
        end = text.find(b" ", at + piece_bytes)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each text of an Arrow column; a null is an empty text."""
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column)
