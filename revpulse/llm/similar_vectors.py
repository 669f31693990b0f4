"""Near-copies among embeddings, by cosine, without an index and without missing any.

Vectors are compared only within their label. Equal vectors are compared once, as one class.
Coordinates are turned to the principal axes of a sample, so that the first ones carry most of
a product. Two close unit vectors lie close along the first axis: vectors are dealt to slabs
along it, only equal and neighbouring slabs are compared, and full slabs are split into blocks.
For a pair of blocks, products are summed over the leading axes first; what the others can add
is bounded by the lengths of the remaining parts, and pairs that cannot reach the threshold are
dropped before the next axes are read. The cosines of the rest are computed in double precision
from the vectors as given.

Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
nor do those without a label or of different lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revpulse.llm.graph import components
from revpulse.llm.staging import Workspace

COSINE = 0.98
#: Vectors that the axes are fitted on; they steer only the order of the work.
AXES_SAMPLE = 4000
BLOCK_ROWS, TILE_ROWS, STEP_AXES = 4096, 1024, 8
SLACK = 1e-6


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes for each vector length, from a sample chosen by hash."""
    by_length: dict[int, list] = {}
    for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AXES_SAMPLE).select("embedding").collect():
        by_length.setdefault(len(r.embedding), []).append(r.embedding)
    axes = {}
    for length, rows in by_length.items():
        x = unit(np.array(rows, dtype=float))
        axes[length] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def turned(rows: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    x = unit(rows)
    return x @ axes[x.shape[1]] if x.shape[1] in axes else x


def slab_finder(axes: Broadcast, cosine: float):
    reach = np.sqrt(2 - 2 * cosine) + SLACK

    @F.arrow_udf("int")
    def slab(vectors: pa.Array) -> pa.Array:
        out = [int(np.floor(turned(np.array([v.as_py()], dtype=float), axes.value)[0, 0] / reach)) for v in vectors]
        return pa.array(out, pa.int32())

    return slab


def close_pairs(a: np.ndarray, b: np.ndarray, ta: np.ndarray, tb: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of ``a`` and ``b`` that reach the cosine; ``ta`` and ``tb`` are the
    turned unit vectors."""
    width = ta.shape[1]
    rest_a = np.sqrt(np.maximum(np.cumsum((ta**2)[:, ::-1], axis=1)[:, ::-1], 0))
    rest_b = np.sqrt(np.maximum(np.cumsum((tb**2)[:, ::-1], axis=1)[:, ::-1], 0))
    done = min(STEP_AXES, width)
    sums = ta[:, :done] @ tb[:, :done].T
    left = sums + (rest_a[:, done, None] * rest_b[None, :, done] if done < width else 0) >= cosine - SLACK
    i, j = np.nonzero(left)
    sums = sums[i, j]
    while done < width and len(i):
        upto = min(done + STEP_AXES, width)
        sums = sums + np.einsum("ij,ij->i", ta[i, done:upto], tb[j, done:upto])
        done = upto
        possible = sums + (rest_a[i, done] * rest_b[j, done] if done < width else 0) >= cosine - SLACK
        i, j, sums = i[possible], j[possible], sums[possible]
    exact = np.einsum("ij,ij->i", a[i], b[j]) / (np.linalg.norm(a[i], axis=1) * np.linalg.norm(b[j], axis=1))
    return i[exact >= cosine], j[exact >= cosine]


def linker(axes: Broadcast, cosine: float):
    """Links within one pair of blocks: for each vector its number of links and the smallest
    vector that it reaches there."""
    def link(table: pa.Table) -> pa.Table:
        ids, copies, right = (table[c].to_numpy() for c in ("vec_id", "copies", "right"))
        links = np.zeros(len(ids), dtype=np.int64)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.arange(len(ids))
        root = rank.copy()
        found = []
        one_block = table["slab1"][0] == table["slab2"][0] and table["part1"][0] == table["part2"][0]
        lengths = np.array([len(v) for v in table["embedding"].to_pylist()])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            x = np.array([table["embedding"][int(k)].as_py() for k in rows], dtype=float)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            t = turned(x, axes.value)
            left, other = (rows, rows) if one_block else (rows[~right[rows]], rows[right[rows]])
            at = {k: n for n, k in enumerate(rows.tolist())}
            left_at, other_at = (np.array([at[k] for k in part.tolist()], dtype=int) for part in (left, other))
            for u in range(0, len(left), TILE_ROWS):
                for v in range(u if one_block else 0, len(other), TILE_ROWS):
                    p, q = left_at[u:u + TILE_ROWS], other_at[v:v + TILE_ROWS]
                    i, j = close_pairs(x[p], x[q], t[p], t[q], cosine)
                    i, j = rows[p[i]], rows[q[j]]
                    if one_block:
                        i, j = i[i < j], j[i < j]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    if len(i):
                        found.append((i, j))
        linked = np.flatnonzero(links)
        settle(found, root)
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": ids[order[root[linked]]]})

    return link


def settle(found: list, root: np.ndarray) -> None:
    """Lower both ends of every link to the smaller rank until nothing changes."""
    if not found:
        return
    i, j = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        if (root == before).all():
            return


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row (vec_id, label, embedding): the number of vectors linked with it, the smallest
    vec_id that links lead to, and whether it is the one to keep."""
    spark = vectors.sparkSession
    work = Workspace(spark, "vectors")
    sound = vectors.select("vec_id", "label", "embedding").where(F.col("label").isNotNull() & usable("embedding"))
    sound = sound.withColumn("same", F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256))
    members = work.stage(sound.select("vec_id", "same"))
    classes = work.stage(sound.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
                                                   F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    axes = spark.sparkContext.broadcast(fit_axes(classes))
    placed = work.stage(classes.select("vec_id", "copies", "label", "embedding", slab_finder(axes, cosine)("embedding").alias("slab")))
    # Every slab of a label is cut into as many parts as its fullest one needs.
    parts = work.stage(placed.groupBy("label", "slab").agg(F.count(F.lit(1)).alias("n")).groupBy("label").agg(
        F.ceil(F.max("n") / block_rows).cast("int").alias("parts")))
    dealt = placed.join(parts, "label").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    every, own = F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")

    def tile(slab, part, other_slab, other_part, right):
        return F.struct(slab.alias("slab1"), part.alias("part1"), other_slab.alias("slab2"), other_part.alias("part2"), F.lit(right).alias("right"))

    slab = F.col("slab")
    tiles = F.concat(
        F.transform(F.filter(every, lambda o: o >= own), lambda o: tile(slab, own, slab, o, False)),
        F.transform(F.filter(every, lambda o: o < own), lambda o: tile(slab, o, slab, own, True)),
        F.transform(every, lambda o: tile(slab, own, slab + 1, o, False)), F.transform(every, lambda o: tile(slab - 1, o, slab, own, True)))
    tiled = dealt.select("vec_id", "copies", "label", "embedding", F.explode(tiles).alias("t")).select("*", "t.*").drop("t")
    found = work.stage(tiled.groupBy("label", "slab1", "part1", "slab2", "part2").applyInArrow(linker(axes, cosine), "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), work)
    result = work.stage(classes.select("same", "vec_id", "copies").join(links, "vec_id", "left")
                        .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    of_members = members.join(result, "same").select("vec_id", "n_links", "component_id")
    rest = vectors.where(~(F.col("label").isNotNull() & usable("embedding"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return of_members.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
