"""Near-duplicate embeddings: all pairs with one label whose cosine reaches a threshold.

Vectors are turned onto their principal axes, so that the leading dimensions carry most of every
product. Tiles of vectors with neighbouring leading coordinates are compared a few dimensions at a
time; what the other dimensions can still add is bounded by the norms of the vectors' remainders,
and a comparison stops once no pair of it can reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.graph import connected_components
from lakeload.llm.stored import stored, table
from lakeload.llm.sums import summed

THRESHOLD = 0.98
TILE = 2048
_STRIP = 256
_FIRST_DIMENSIONS = 8
_ROUNDING = 1e-9


def _matrix(vectors: list[list[float]], dimensions: int) -> np.ndarray:
    out = np.zeros((len(vectors), dimensions))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(points: DataFrame, dimensions: int) -> np.ndarray:
    """Columns: the eigenvectors of the unit vectors' second moments, strongest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column(0).to_pylist(), dimensions))
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["values"])

    moments = summed(points.select("vector").mapInArrow(run, "values binary"), dimensions ** 2)
    return np.linalg.eigh(moments.reshape(dimensions, dimensions))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` (unit rows on principal axes) of all pairs with that cosine."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    products, done, ahead = np.zeros((len(a), len(b))), 0, _FIRST_DIMENSIONS
    while done < a.shape[1]:
        upto = min(a.shape[1], done + ahead)
        products = products + a[rows, done:upto] @ b[columns, done:upto].T
        rest = np.outer(np.linalg.norm(a[rows, upto:], axis=1), np.linalg.norm(b[columns, upto:], axis=1))
        open_ = products + rest >= threshold - _ROUNDING
        some_rows, some_columns = open_.any(axis=1), open_.any(axis=0)
        if not some_rows.any():
            return rows[:0], columns[:0]
        rows, columns = rows[some_rows], columns[some_columns]
        products = products[np.ix_(some_rows, some_columns)]
        done, ahead = upto, 2 * ahead
    found = np.nonzero(products >= threshold - _ROUNDING)
    return rows[found[0]], columns[found[1]]


def _compare(a: dict, b: dict, axes: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int]]:
    """``point, links, root`` for every point of two tiles with a link between them.

    ``links`` counts rows, copies included; ``root`` is a point that it is connected to.
    """
    load = lambda t: (np.frombuffer(t["points"], "<i8"), np.frombuffer(t["copies"], "<i8"), _unit(np.frombuffer(t["vectors"]).reshape(-1, len(axes))))
    (pa_, ca, ua), (pb, cb, ub) = load(a), load(b)
    same = a["tile"] == b["tile"]
    ra, rb = ua @ axes, ub @ axes
    links_a, links_b = np.zeros(len(pa_), np.int64), np.zeros(len(pb), np.int64)
    up = np.arange(len(pa_) + len(pb))

    def find(x: int) -> int:
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for at in range(0, len(ra), _STRIP):
        i, j = close_pairs(ra[at:at + _STRIP], rb, threshold)
        i = i + at
        if same:
            i, j = i[i < j], j[i < j]
        near = np.einsum("ij,ij->i", ua[i], ub[j]) >= threshold
        i, j = i[near], j[near]
        links_a += np.bincount(i, cb[j], len(pa_)).astype(np.int64)
        links_b += np.bincount(j, ca[i], len(pb)).astype(np.int64)
        shift = 0 if same else len(pa_)
        roots = np.fromiter(map(find, range(len(up))), np.int64, len(up))
        for x, y in zip(*np.divmod(np.unique(roots[i] * len(up) + roots[j + shift]), len(up))):
            x, y = find(x), find(y)
            up[max(x, y)] = min(x, y)
    points = np.concatenate([pa_, pb])
    for k, n in enumerate(links_a + links_b if same else np.concatenate([links_a, links_b])):
        if n:
            yield int(points[k]), int(n), int(points[find(k)])


def _tiles(points: DataFrame, axes: np.ndarray) -> DataFrame:
    """Points of one label with neighbouring leading coordinates, up to ``TILE`` in a row."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(3).to_pylist(), len(axes))
            at = _unit(rows) @ axes[:, 0] if len(rows) else rows[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(at), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             ["label", "point", "copies", "lead", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tile, held = TaskContext.get().partitionId() << 32, 0, []

        def row() -> pa.RecordBatch:
            packed = lambda name: np.array([r[name] for r in held], "<i8").tobytes()
            return pa.RecordBatch.from_pylist([{
                "label": held[0]["label"], "tile": task + tile, "low": held[0]["lead"], "high": held[-1]["lead"],
                "points": packed("point"), "copies": packed("copies"), "vectors": b"".join(r["vector"] for r in held)}])

        for batch in batches:
            for r in batch.to_pylist():
                if held and (len(held) == TILE or held[0]["label"] != r["label"]):
                    yield row()
                    tile, held = tile + 1, []
                held.append(r)
        if held:
            yield row()

    ordered = (points.select("label", "point", "copies", "vector")
               .mapInArrow(lead, "label string, point long, copies long, lead double, vector binary")
               .repartitionByRange("label", "lead").sortWithinPartitions("label", "lead"))
    return stored(ordered.mapInArrow(cut, "label string, tile long, low double, high double, points binary, copies binary, vectors binary"), "embedding-tiles")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """``id_col, n_links, component_id`` for every row of ``vectors``.

    Two rows are linked if their labels are equal and not null and their cosine, in double
    precision, is at least ``threshold``. Vectors that are null, zero, or hold a null or non-finite
    component link with nothing, and neither do rows with a null id. Exact copies are compared
    once and counted each. Shorter vectors count as if filled up with zeros. Rows that share an id
    are one node: links of either are links of both. ``component_id`` is the smallest id reachable.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fine = F.col("label").isNotNull() & F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    rows = stored(rows.select("*", F.coalesce(fine, F.lit(False)).alias("fine")), "embedding-rows")
    points = stored(rows.where("fine").groupBy("label", "vector").agg(F.min("id").alias("point"), F.count("*").alias("copies")), "embedding-points")
    named = rows.where("fine").join(points, ["label", "vector"]).select("id", "point", "copies")
    dimensions = points.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(points, dimensions)
    tiles = _tiles(points, axes)

    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + _ROUNDING
    outline = tiles.select("label", F.col("tile").alias("a"), "low", "high")
    other = tiles.select("label", F.col("tile").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    pairs = outline.join(other, "label").where((F.col("a") <= F.col("b")) & (F.col("low_b") - F.col("high") <= reach) & (F.col("low") - F.col("high_b") <= reach))
    content = lambda name: tiles.select(F.col("tile").alias(name), F.struct("tile", "points", "copies", "vectors").alias(f"tile_{name}"))
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = list(_compare(batch.column(0)[k].as_py(), batch.column(1)[k].as_py(), shared.value, threshold))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)], ["point", "links", "root"])

    compared = pairs.select("a", "b").join(content("a"), "a").join(content("b"), "b").select("tile_a", "tile_b")
    links = stored(compared.mapInArrow(run, "point long, links long, root long"), "embedding-links")
    first = named.groupBy("id").agg(F.min("point").alias("root"), F.max("point").alias("last")).where("root <> last")
    same_id = named.join(first, "id").select("point", "root").distinct()
    parts = connected_components(links.select("point", "root").union(same_id), "point", "root").withColumnRenamed("node", "point")
    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    linked = named.join(counts, "point", "left").join(parts, "point", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id"))
    alone = rows.where("NOT fine").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_col)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of links, its group, and whether it stays as the group's first."""
    found = near_duplicate_vectors(table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
