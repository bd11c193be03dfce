"""Column expressions over binlog file names and positions.

A binlog file is ``<base>.<digits>``; the base names the server's log and the
digits are a sequence number that may widen from 6 to 7 digits, so suffixes
are always compared as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_NAME_PATTERN = r"^(.+)\.([0-9]+)$"

# Order keys pack (file suffix, byte offset) into one long: offsets are u32.
POSITION_BITS = 32


def log_base(filename: Column | str) -> Column:
    """The part of a binlog file name before its last dot (the server's log)."""
    c = F.col(filename) if isinstance(filename, str) else filename
    return F.regexp_extract(c, FILE_NAME_PATTERN, 1)


def file_suffix(filename: Column | str) -> Column:
    """The numeric suffix of a binlog file name, as a long."""
    c = F.col(filename) if isinstance(filename, str) else filename
    return F.regexp_extract(c, FILE_NAME_PATTERN, 2).try_cast("bigint")


def order_key(file_seq: Column | str, position: Column | str) -> Column:
    """A single long ordering events by (file suffix, offset)."""
    s = F.col(file_seq) if isinstance(file_seq, str) else file_seq
    p = F.col(position) if isinstance(position, str) else position
    return F.shiftleft(s.cast("bigint"), POSITION_BITS) + p.cast("bigint")


def last_path_segment(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def path_without_scheme(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "")


def parent_dirs(path: Column | str) -> Column:
    """Every ancestor folder of a file path, without scheme or trailing slash.

    ``file:/archive/db000/x.000001`` gives ``[/archive, /archive/db000]``, which
    lets "file lies under folder" become an equi-join on the folder.
    """
    p = path_without_scheme(path)
    parts = F.split(p, "/")
    n = F.size(parts)
    return F.filter(
        F.transform(
            F.sequence(F.lit(2), F.greatest(n - 1, F.lit(1))),
            lambda i: F.array_join(F.slice(parts, 1, i), "/"),
        ),
        lambda d: (d != "") & (F.size(parts) > 2),
    )


def normalized_dir(path: Column | str) -> Column:
    c = path_without_scheme(path)
    return F.regexp_replace(c, r"/+$", "")
