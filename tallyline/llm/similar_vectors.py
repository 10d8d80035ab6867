"""Links between similar vectors, found by lattice hashing.

Several random projections take each vector to eight dimensions, where it
falls into the cell of its nearest point of the E8 lattice. Similar vectors
fall into the same cell or neighbouring ones, so each vector is entered in its
own cell and in the nearest cells around it. Vectors that meet are compared by
the signs of further projections, and what passes is verified by cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.runs import links_within_runs, pack, packed_schema, unpack
from tallyline.llm.words import mix64
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

COSINE = 0.93
TABLES = 6
NEIGHBOUR_CELLS = 3
# Lattice cells per unit of the projection; larger cells find more and compare more.
CELL_SIZE = 1.2
SIGN_BITS = 64
# Similar vectors differ in few signs: at a cosine of 0.93, in 8 of 64 on average.
MOST_SIGNS = 21
ENTRIES_PER_TASK = 2_000_000
BLOCK_VECTORS = 1000


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    pairs = [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(pairs + halves, float)


_AROUND = _shortest()


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8 to each row of eight numbers."""
    best = None
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.round(y)
        odd = np.flatnonzero(point.sum(1) % 2)
        # An odd sum is mended where that costs least.
        off = y[odd] - point[odd]
        worst = np.abs(off).argmax(1)
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        point += shift
        if best is None:
            best = point
        else:
            closer = ((x - point) ** 2).sum(1) < ((x - best) ** 2).sum(1)
            best[closer] = point[closer]
    return best


def cells(unit: np.ndarray, tables: int = TABLES, neighbours: int = NEIGHBOUR_CELLS) -> np.ndarray:
    """64-bit names of the cells of every unit vector: its own and the nearest around it, for each table."""
    names = []
    for table in range(tables):
        random = np.random.default_rng([table, unit.shape[1]])
        x = unit @ random.standard_normal((unit.shape[1], 8)) / CELL_SIZE
        own = nearest_lattice_point(x)
        towards = (x - own) @ _AROUND.T
        near = np.argpartition(-towards, neighbours, axis=1)[:, :neighbours]
        for point in (own, *[own + _AROUND[near[:, k]] for k in range(neighbours)]):
            name = np.full(len(unit), table + 1, np.uint64)
            for c in (2 * point).astype(np.int64).T:
                name = mix64(name + c.view(np.uint64))
            names.append(name)
    return np.stack(names, 1)


def signs(unit: np.ndarray) -> np.ndarray:
    """Signs of SIGN_BITS random projections, as the bits of one number."""
    random = np.random.default_rng([999, unit.shape[1]])
    return np.packbits(unit @ random.standard_normal((unit.shape[1], SIGN_BITS)) >= 0, axis=1).view(np.uint64)[:, 0]


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with a usable vector, and their vectors scaled to length one, for each number of dimensions."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for width in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == width)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
        largest = np.abs(values).max(1)
        good = np.isfinite(largest) & (largest > 0)
        values = values[good] / largest[good, None]
        yield rows[good], values / np.sqrt((values ** 2).sum(1, keepdims=True))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of each vector (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors with equal labels are linked if their cosine is ``cosine`` or more.
    n_links counts the others linked directly, component_id is the smallest
    vec_id reachable by links, and kept marks that vector. Vectors without a
    label, null, zero, or with null or non-finite components have no links;
    so have vectors of different lengths with each other. Rows that repeat a
    vector are linked with each other. Other columns are ignored; steps are
    written to the session's shared folder.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "similar-vectors")
    label = F.when(F.col("label").isNotNull(), F.xxhash64("label")).alias("label")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", label)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").fill_null(0).to_numpy().view(np.uint64)
            known = batch.column("label").is_valid().to_numpy(zero_copy_only=False)
            names, valid = np.zeros(len(batch), np.uint64), np.zeros(len(batch), bool)
            units: list[list[float] | None] = [None] * len(batch)
            for at, unit in _unit_vectors(batch.column("embedding")):
                hashed = labels[at] + np.uint64(unit.shape[1])
                for c in unit.T:
                    hashed = mix64(hashed + np.ascontiguousarray(c).view(np.uint64))
                names[at], valid[at] = hashed, known[at]
                for i, u in zip(at.tolist(), unit):
                    units[i] = u
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(names.view(np.int64), mask=~valid), batch.column("label"), pa.array(units, pa.list_(pa.float64()))],
                ["vec_id", "name", "label", "unit"],
            )

    named = write_table(rows.mapInArrow(name, "vec_id long, name long, label long, unit array<double>"), f"{folder}/named")
    classes = write_table(
        named.where("name is not null").groupBy("name", "label").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("unit").alias("unit")),
        f"{folder}/classes",
    )
    tasks = max(1, math.ceil(classes.count() * TABLES * (1 + NEIGHBOUR_CELLS) / ENTRIES_PER_TASK))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, labels = batch.column("name").to_numpy(), batch.column("label").to_numpy().view(np.uint64)
            for at, unit in _unit_vectors(batch.column("unit")):
                found = cells(unit)
                keys = mix64(found + mix64(labels[at] + np.uint64(unit.shape[1]))[:, None]).ravel()
                each = np.repeat(np.arange(len(at)), found.shape[1])
                yield pack(np.stack((keys.view(np.int64), names[at][each], signs(unit).view(np.int64)[each])), tasks)

    def meet(packed: pa.Table) -> pa.Table:
        entries = unpack(packed)
        keys, names, sign = entries[:, np.lexsort((entries[1], entries[0]))]
        sign = sign.view(np.uint64)
        pairs = links_within_runs(keys, names, lambda a, b: np.bitwise_count(sign[a] ^ sign[b]) <= MOST_SIGNS)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    met = classes.select("name", "label", "unit").mapInArrow(spread, packed_schema(3)).groupBy("task").applyInArrow(meet, "a long, b long")
    clusters = connected_components(met, f"{folder}/clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    own = F.pmod(F.col("name"), F.col("blocks").cast("long")).cast("int")
    blocks = clusters.withColumnRenamed("node", "name").join(sizes, "component").join(classes, "name").select(
        "name", "component", "copies", "unit", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Links counted per vector, and a name that all connected vectors of these blocks share; each pair of blocks once."""
        names, first = np.unique(rows["name"].to_numpy(), return_index=True)
        own, copies = rows["own"].to_numpy()[first], rows["copies"].to_numpy()[first]
        unit = rows["unit"].combine_chunks().take(pa.array(first)).flatten().to_numpy().reshape(len(first), -1)
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        _, low, high = (k.as_py() for k in key)
        count = linked if low == high else linked & (own[:, None] != own)
        group = np.arange(len(names))
        while True:
            joined = np.minimum(group, np.where(linked, group, len(names)).min(1))
            joined = joined[joined]
            if (joined == group).all():
                break
            group = joined
        return pa.table({"name": names, "links": count @ copies, "shared": names[group]})

    pairs = blocks.groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    compared = write_table(pairs.applyInArrow(compare, "name long, links long, shared long"), f"{folder}/compared")
    linked = connected_components(compared.select(F.col("name").alias("a"), F.col("shared").alias("b")), f"{folder}/linked")
    groups = linked.join(classes.select(F.col("name").alias("node"), "first_id"), "node")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = (
        classes.select("name", "copies", "first_id")
        .join(compared.groupBy("name").agg(F.sum("links").alias("links")), "name", "left")
        .join(groups.select(F.col("node").alias("name"), "component").join(smallest, "component"), "name", "left")
        .select("name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    )
    result = named.select("vec_id", "name").join(found, "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
