"""Arrow schemas for ``mapInArrow`` outputs, derived from Spark DDL on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

#: About how much of a batch is decoded at once.
PART_BYTES = 1 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema matching a Spark DDL schema string (call on the driver)."""
    return to_arrow_schema(_parse_datatype_string(ddl))


def batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=schema)


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in parts of about :data:`PART_BYTES`.

    Spark limits a batch by its rows, and decoded rows take many times their
    size, so a task that decodes whole batches needs much more memory.
    """
    for whole in batches:
        step = max(1, whole.num_rows * PART_BYTES // max(1, whole.nbytes))
        for start in range(0, whole.num_rows, step):
            yield whole.slice(start, step)
