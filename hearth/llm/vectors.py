"""Links between similar vectors by an epsilon grid order join.

Equal vectors are joined first. The others are projected on their leading principal
directions, put in the order of the grid cells there, whose side is the largest distance of a
link, and cut into blocks of that sequence. Pairs of intervals of the sequence are then
divided again and again, down to pairs of blocks; a pair whose bounding boxes lie further
apart than a link can reach is dropped with all that it holds. The blocks that are left are
compared in full, so no link is lost and none is guessed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.sources.sinks import stored

COSINE = 0.9
#: Principal directions of the grid; vectors of a block; intervals that one is divided into.
AXES, BLOCK, PARTS = 8, 4096, 8
#: Rows of a block that are compared with another block at once.
SLICE = 512

USABLE = (
    "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    " AND exists(vector, x -> x <> 0)"
)


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # else squares may leave the range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading principal directions of all unit vectors, from sums that Spark adds up."""

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for rows in batches:
            unit = _unit(rows.column(0), width)
            total += np.vstack([unit.T @ unit, unit.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((width + 1) * width)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    squares, mean = np.split(total.reshape(width + 1, width), [width])
    count = max(np.trace(squares), 1)
    _, directions = np.linalg.eigh(squares - mean.T @ mean / count)
    return directions[:, ::-1][:, :AXES]


def _blocks(vectors: DataFrame, width: int, reach: float) -> DataFrame:
    """Blocks of the grid order: number, members and bounding box."""
    axes = _axes(vectors, width)
    size = axes.shape[1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            cells = np.floor(_unit(rows.column(2), width) @ axes / reach).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * size), pa.array(cells.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], ["id", "n", "vector", "cells"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            unit = _unit(rows["vector"].combine_chunks(), width)
            spots = unit @ axes
            members = [rows[c].to_numpy().astype(np.int64).tobytes() for c in ("id", "n")]
            values = [rows["cells"][0].as_py(), *members, unit.tobytes(), *spots.min(0), *spots.max(0)]
            kinds = [pa.list_(pa.int32()), *[pa.binary()] * 3, *[pa.float64()] * (2 * size)]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK:
                rows = pa.Table.from_batches(held)
                yield block(rows.slice(0, BLOCK))
                held = rows.slice(BLOCK).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    box = [f"{side}{k}" for side in ("low", "high") for k in range(size)]
    names = ["first", "ids", "counts", "unit", *box]
    ordered = vectors.mapInArrow(place, "id long, n long, vector array<double>, cells array<int>").repartitionByRange("cells", "id").sortWithinPartitions("cells", "id")
    blocks = stored(ordered.mapInArrow(cut, "first array<int>, ids binary, counts binary, unit binary, " + ", ".join(f"{b} double" for b in box)))
    number = blocks.select("first", F.xxhash64("ids").alias("mark")).withColumn("block", F.row_number().over(Window.orderBy("first", "mark")) - 1)
    return stored(blocks.withColumn("mark", F.xxhash64("ids")).join(number.drop("first"), "mark").drop("mark", "first"))


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs a <= b of blocks that may hold a link, by dividing pairs of intervals."""
    box = [c for c in blocks.columns if c.startswith(("low", "high"))]
    last = blocks.agg(F.max("block")).first()[0] or 0
    level = max(math.ceil(math.log(last + 1, PARTS)), 1)
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for depth in range(level - 1, -1, -1):
        number = F.floor(F.col("block") / PARTS**depth)
        nodes = blocks.groupBy(number.alias("node")).agg(*((F.min if c.startswith("low") else F.max)(c).alias(c) for c in box))
        nodes = nodes.withColumn("parent", F.floor(F.col("node") / PARTS))
        left = nodes.select(F.col("parent").alias("a"), F.col("node").alias("x"), *(F.col(c).alias(f"x{c}") for c in box))
        right = nodes.select(F.col("parent").alias("b"), F.col("node").alias("y"), *(F.col(c).alias(f"y{c}") for c in box))
        gaps = [F.greatest(F.lit(0.0), F.col(f"xlow{k}") - F.col(f"yhigh{k}"), F.col(f"ylow{k}") - F.col(f"xhigh{k}")) for k in range(len(box) // 2)]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach + 1e-9
        pairs = pairs.join(left, "a").join(right, "b").where(F.col("x") <= F.col("y")).where(near).select(F.col("x").alias("a"), F.col("y").alias("b"))
    return pairs


def _links(a: np.ndarray, b: np.ndarray, ids: tuple, counts: tuple, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Members with a link between two blocks, their number of links and a member tied to them.

    Ties connect just what the links connect, but there is one for each member alone.
    """
    for low in range(0, len(a), SLICE):
        linked = a[low : low + SLICE] @ b.T >= cosine
        if same:
            linked[np.arange(len(linked)), low + np.arange(len(linked))] = False
        i, j = np.nonzero(linked)
        if not len(i):
            continue
        left, right = ids[0][low : low + SLICE].copy(), ids[1].copy()
        while True:
            before = left.copy(), right.copy()
            np.minimum.at(right, j, left[i])
            np.minimum.at(left, i, right[j])
            if np.array_equal(before[0], left) and np.array_equal(before[1], right):
                break
        rows, columns = np.unique(i), np.unique(j)
        yield ids[0][low + rows], np.bincount(i, counts[1][j])[rows], left[rows]
        n = np.zeros(len(columns)) if same else np.bincount(j, counts[0][low + i])[columns]
        yield ids[1][columns], n, right[columns]


def link_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Columns key, n_links, component_id and kept: direct links and what they connect.

    Two rows are linked if their vectors' cosine, in double precision, is at least `cosine`.
    component_id is the smallest key of all rows that links connect; kept marks its row. Null,
    empty and zero vectors and those with a null or non-finite component link with nothing. A
    shorter vector counts as if zeros followed it. Keys are whole numbers.
    """
    reach = math.sqrt(2 - 2 * cosine)
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.where(USABLE)
    classes = stored(usable.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("n")).select("id", "n", "vector"))
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = _blocks(classes, width, reach)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for r in range(rows.num_rows):
                a, b, *data = (c[r].as_py() for c in rows.columns)
                ids, counts = ([np.frombuffer(x, np.int64) for x in pair] for pair in (data[:2], data[2:4]))
                unit = [np.frombuffer(x).reshape(-1, width) for x in data[4:]]
                for found in _links(*unit, ids, counts, a == b, cosine):
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["id", "links", "tie"])

    side = lambda own: blocks.select(F.col("block").alias(own), *(F.col(c).alias(f"{c}_{own}") for c in ("ids", "counts", "unit")))
    pairs = _near_blocks(blocks, reach).repartition("a", "b").join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.select("a", "b", *(f"{c}_{own}" for c in ("ids", "counts", "unit") for own in ("a", "b")))
    found = stored(pairs.mapInArrow(compare, "id long, links long, tie long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    tied = components(found.select(F.col("id").alias("a"), F.col("tie").alias("b")))
    known = classes.join(links, "id", "left").join(tied.withColumnRenamed("member", "id"), "id", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = usable.join(known, "vector").drop("vector").union(rows.where(f"NOT coalesce({USABLE}, false)").select("key", F.lit(0).cast("long"), "key"))
    return out.select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
