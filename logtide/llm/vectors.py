"""Near-duplicate embeddings: all pairs of vectors above a cosine, exactly.

On unit vectors, a cosine bound is a distance bound, so the pairs are those of
a range join in a metric space. A sample of the vectors serves as pivots and
each vector lives in the cell of its nearest pivot. A partner in another cell
can only exist within the wanted distance of the border between the two
pivots, which the triangle inequality tells from the distances to them; there
the vector is copied to the other cell. Then cells are joined independently,
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.graph import connected_components
from logtide.session import cut_lineage

#: Pivots at most, and the vectors that a join task compares at a time with as many others.
MAX_PIVOTS = 128
BLOCK_ROWS = 4096
_MEMBERS = "cell int, home boolean, id long, n long, v binary"
_FOUND = "a long, b long, links long"


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all its components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors as rows; all have one length."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares stay in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _spanning_links(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links ``near[i, j]`` between ids ``a[i]`` and ``b[j]`` as keep the same ids connected."""
    links, rows, columns = [], near.any(axis=1), near.any(axis=0)
    for first in np.flatnonzero(rows):
        if not rows[first]:
            continue
        rows[first], waiting = False, [(True, first)]
        while waiting:
            is_row, k = waiting.pop()
            rest = columns if is_row else rows
            more = np.flatnonzero((near[k] if is_row else near[:, k]) & rest)
            rest[more] = False
            own, other = (a[k], b) if is_row else (b[k], a)
            links += [(int(own), int(other[j])) for j in more]
            waiting += [(not is_row, j) for j in more]
    return links


def _join_block(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links between the two sides of a block: how many each id has, and enough of them to connect the ids."""
    sides = np.array(rows.column("side").to_pylist())
    ids, sizes = (rows.column(x).to_numpy() for x in ("id", "n"))
    vectors = np.frombuffer(b"".join(rows.column("v").to_pylist()), np.float64).reshape(len(ids), -1)
    same = not (sides == 1).any() and rows.column("same")[0].as_py()
    a, b = np.flatnonzero(sides == 0), np.flatnonzero(sides == (0 if same else 1))
    found = []
    if len(a) and len(b):
        near = np.empty((len(a), len(b)), bool)
        for first in range(0, len(a), 1024):
            near[first : first + 1024] = vectors[a[first : first + 1024]] @ vectors[b].T >= min_cosine
        if same:
            np.fill_diagonal(near, False)
        links = [(a, near @ sizes[b])] + ([] if same else [(b, sizes[a] @ near)])
        found = [(int(ids[k]), None, int(x)) for side, n in links for k, x in zip(side, n, strict=True) if x]
        if same:
            np.fill_diagonal(near, near.any(axis=1))
        found += [(x, y, 0) for x, y in _spanning_links(near, ids[a], ids[b])]
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table([pa.array(x, pa.int64()) for x in columns], ["a", "b", "links"])


def _range_join(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Join ``classes`` (``id``, ``n``, ``embedding`` of one length) with itself: the rows of ``_join_block``."""
    pivot_rows = classes.select("embedding").orderBy(F.xxhash64("embedding"), "id").limit(MAX_PIVOTS).toArrow()
    if not pivot_rows.num_rows:
        return classes.sparkSession.createDataFrame([], _FOUND)
    count = classes.count()
    pivots = _unit(pivot_rows.column(0).combine_chunks())[: max(1, min(MAX_PIVOTS, count // BLOCK_ROWS))]
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch.column("embedding"))
            cosine = x @ pivots.T
            home = cosine.argmax(axis=1)
            # Half the difference of the squared distances to two pivots is that of the cosines; over the
            # pivots' distance it is how far the border lies. One of two partners is enough, so only later cells.
            border = cosine[np.arange(len(x)), home][:, None] - cosine
            near = (border <= reach * apart[home] + 1e-9) & (np.arange(len(pivots)) > home[:, None])
            near[np.arange(len(x)), home] = True
            row, cell = np.nonzero(near)
            v = pa.array([y.tobytes() for y in x]).take(pa.array(row))
            columns = [pa.array(cell.astype(np.int32)), pa.array(home[row] == cell), batch.column("id").take(pa.array(row)), batch.column("n").take(pa.array(row)), v]
            yield pa.record_batch(columns, ["cell", "home", "id", "n", "v"])

    members = cut_lineage(classes.select("id", "n", "embedding").mapInArrow(assign, _MEMBERS))
    # A cell of any size becomes blocks: each part of its own vectors meets itself, later parts and all copies.
    sizes = members.groupBy("cell").agg(F.count_if("home").alias("own"), F.count_if(~F.col("home")).alias("copied"))
    parts = lambda c: F.ceil(F.col(c) / BLOCK_ROWS).cast("int")
    sizes = sizes.select("cell", parts("own").alias("own"), parts("copied").alias("copied"))
    placed = members.join(sizes, "cell").where("own > 0")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.when(F.col("home"), F.col("own")).otherwise(F.col("copied"))).cast("int"))
    meets = F.expr(
        "if(home, concat("
        "transform(sequence(0, own - 1), k -> struct(least(part, k) as p, greatest(part, k) as q, if(part <= k, 0, 1) as side)),"
        "if(copied > 0, transform(sequence(0, copied - 1), k -> struct(part as p, -1 - k as q, 0 as side)), array())),"
        "transform(sequence(0, own - 1), k -> struct(k as p, -1 - part as q, 1 as side)))"
    )
    blocks = placed.select("cell", "id", "n", "v", F.explode(meets).alias("m")).select("cell", "m.*", "id", "n", "v").withColumn("same", F.expr("p = q"))
    return blocks.groupBy("cell", "p", "q").applyInArrow(lambda rows: _join_block(rows, min_cosine), _FOUND)


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``min_cosine`` (above 0) or more.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and
    ``kept`` (whether that is the row itself). Equal vectors are compared once.
    Vectors that are null, zero, or hold null or non-finite components have no
    links, nor do vectors of different lengths. Rows that share a ``vec_id``
    share its links. A row without ``vec_id`` links nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("embedding", F.when(_usable(F.col("embedding")) & F.col("vec_id").isNotNull(), F.col("embedding")))
    classes = cut_lineage(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).withColumn("length", F.size("embedding"))
    )
    found = None
    for length in [x[0] for x in classes.select("length").distinct().collect()]:
        own = _range_join(classes.where(F.col("length") == length), min_cosine)
        found = own if found is None else found.union(own)
    result = rows.select("vec_id", "embedding")
    if found is None:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = cut_lineage(found)
    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    known = (
        classes.join(links, classes["id"] == links["a"], "left")
        .join(components, classes["id"] == components["node"], "left")
        .select(F.col("embedding").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    result = result.join(known, result["embedding"] == known["of"], "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, from a cosine of 0.95 on."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), min_cosine=0.95)
