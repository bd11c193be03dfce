"""Column expressions that reshape JSON row images without leaving the JVM.

Staged rows are JSON text. Images keep keys ``COLUMN_1..n``; renaming builds
a new object text from the cells. A cell's JSON text is recovered exactly:
strings are re-quoted from a variant (so escaping is right), numbers, booleans
and nested containers keep their source text (so nested key order survives),
and SQL nulls become ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Without these, text over 20 million characters would silently parse to null.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}
_RAW = "map<string,string>"
_TYPED = "map<string,variant>"


def parse_json(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind``, whatever its length; text that does not parse fails the job."""
    return F.from_json(text, kind, _JSON_OPTIONS)


def json_string(text: Column) -> Column:
    """``text`` as a quoted, escaped JSON string literal."""
    arr = F.to_json(F.array(text))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def image_cells(image: Column) -> tuple[Column, Column]:
    """Parse an image object into (raw text map, typed variant map)."""
    return parse_json(image, _RAW), parse_json(image, _TYPED)


def cell_json(raw: Column, typed: Column, key: Column) -> Column:
    """The JSON text of one cell of an image, ``null`` when absent or null."""
    v = F.element_at(typed, key)
    return F.when(v.isNull() | F.is_variant_null(v), F.lit("null")).when(
        F.schema_of_variant(v) == "STRING", F.to_json(v)
    ).otherwise(F.element_at(raw, key))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once.

    A lambda body is re-evaluated for every element it is applied to, and
    expressions inside it are not shared; passing ``value`` in as a bound
    variable (a one-element ``transform``) keeps a costly parse, such as an
    image's JSON, from being repeated for every cell read from it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def rename_image(image: Column, names: Column, ordinals: Column) -> Column:
    """Rekey an image from ``COLUMN_<ordinal>`` to the matching name.

    Keys follow ``names`` in order, each valued by cell ``COLUMN_<ordinals[i]>``;
    missing cells become null and surplus cells are dropped. A null image
    stays null. The image is parsed once, not once per column.
    """
    raw, typed = image_cells(image)

    def build(cells: Column) -> Column:
        pairs = F.transform(
            F.arrays_zip(names.alias("n"), ordinals.alias("o")),
            lambda z: F.concat(
                json_string(z["n"]),
                F.lit(":"),
                cell_json(cells["raw"], cells["typed"], F.concat(F.lit("COLUMN_"), z["o"].cast("string"))),
            ),
        )
        return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))

    return F.when(image.isNull(), F.lit(None)).otherwise(let(F.struct(raw.alias("raw"), typed.alias("typed")), build))


def positional_image(cells: Column) -> Column:
    """An array of JSON literal cells as an object keyed ``COLUMN_1..n``."""
    pairs = F.transform(
        cells,
        lambda c, i: F.concat(F.lit('"COLUMN_'), (i + 1).cast("string"), F.lit('":'), F.coalesce(c, F.lit("null"))),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def update_pair(before: Column, after: Column) -> Column:
    return F.concat(
        F.lit('{"before":'), F.coalesce(before, F.lit("null")), F.lit(',"after":'), F.coalesce(after, F.lit("null")), F.lit("}")
    )


def json_array(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))
