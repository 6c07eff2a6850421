"""Near-duplicate documents by SimHash and a forest of vantage-point trees.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents link when their fingerprints differ in
few bits, and groups of documents that reach each other by links are duplicates.

Finding the links: the bits are cut into parts so that two linked fingerprints
differ in at most one bit within some part. For every part there is a
vantage-point tree over the distances within it. Each fingerprint lives in one
leaf; as a query it also visits the leaves that the triangle inequality can't
rule out. A task then has a leaf's residents and visitors, divides them further
in the same way, and compares the rest on all bits, so every link is found.

The tree is fitted on a bounded sample, all fingerprints pass through it, and a
crowded leaf is divided into cells of bounded size that together hold every pair.
Copies share a fingerprint and enter once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import components
from orderstar.llm.words import pieces, split_words, with_results
from orderstar.session import stored

#: Fingerprints in a leaf, about; a cell of a crowded leaf holds no more than twice as many.
LEAF = 16384
#: Sampled fingerprints for each leaf, and the most leaves of a tree: the sample never exceeds their product.
SAMPLE, MOST_LEAVES = 64, 2048
#: Points below which a task compares all rather than dividing further.
SMALL = 192
SEED = 42


def fingerprint(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of every text over its shingles, repeats included; 0 without words."""
    text = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(text.starts, pa.int32()), text.words), " ")
    data = memoryview(joined.buffers()[2] or b"")
    lengths = pc.binary_length(text.words).to_numpy(zero_copy_only=False).astype(np.int64)
    n_words = np.diff(text.starts)
    # Words of all texts are in one buffer, with a blank after each word but a text's last.
    ends = np.cumsum(lengths + 1) - 1 - np.repeat(np.cumsum(n_words > 0) - (n_words > 0), n_words)
    begins = ends - lengths
    count = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    stops = np.concatenate(([0], np.cumsum(count)))
    first = np.repeat(text.starts[:-1] - stops[:-1], count) + np.arange(stops[-1])
    last = np.minimum(first + shingle, np.repeat(text.starts[1:], count)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(begins[first].tolist(), ends[last].tolist())), np.uint64, stops[-1])
    prints = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, stops[some], axis=0, dtype=np.int64)
        prints[some] = np.packbits(2 * ones > count[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return prints.view(np.int64)


class Node(NamedTuple):
    vantage: np.uint64
    cut: int  # points within this distance of the vantage point are near
    near: Node | None
    far: Node | None


def distance(points: np.ndarray, to: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ to) & mask)


def choose(points: np.ndarray, mask: np.uint64, draw: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and a distance that divide the points well, if any do."""
    some = points[draw.integers(len(points), size=min(len(points), 256))]
    best = None
    for vantage in some[:4]:
        spread = distance(some, vantage, mask)
        cut = int(np.sort(spread)[(len(spread) - 1) // 2])
        smaller = min(np.count_nonzero(spread <= cut), np.count_nonzero(spread > cut))
        if smaller and (best is None or smaller > best[0]):
            best = smaller, vantage, cut
    return best[1:] if best else None


def plant(points: np.ndarray, mask: np.uint64, depth: int, draw: np.random.Generator) -> Node | None:
    if depth == 0 or len(points) < 2 or not (split := choose(points, mask, draw)):
        return None
    near = distance(points, split[0], mask) <= split[1]
    return Node(*split, plant(points[near], mask, depth - 1, draw), plant(points[~near], mask, depth - 1, draw))


def route(node: Node | None, points: np.ndarray, at: np.ndarray, home: np.ndarray, mask: np.uint64, radius: int, leaf: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every leaf, the points it concerns and whether each lives there."""
    if not len(at):
        return
    if node is None:
        yield leaf, at, home
        return
    apart = distance(points[at], node.vantage, mask).astype(np.int16)
    near = apart <= node.cut
    for child, lives, visits in ((node.near, near, apart - radius <= node.cut), (node.far, ~near, apart + radius > node.cut)):
        yield from route(child, points, at[visits], (home & lives)[visits], mask, radius, 2 * leaf + (child is node.far))


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Makes linked points share the smallest root among them."""
    while True:
        # Only a point that is its own root may be overwritten, or the link it holds is lost.
        while ((above := root[root]) != root).any():
            root[:] = above
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if not (apart := low != high).any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])


def compare(points: np.ndarray, lives: np.ndarray, others: np.ndarray, most: int, root: np.ndarray) -> None:
    """Links residents to all points within ``most`` bits, comparing block by block."""
    for start in range(0, len(others), 1024):
        block = others[start : start + 1024]
        for begin in range(0, len(lives), 1024):
            part = lives[begin : begin + 1024]
            i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[part][None, :]) <= most)
            if len(i):
                join_up(root, block[i], part[j])


def search(points: np.ndarray, at: np.ndarray, home: np.ndarray, mask: np.uint64, radius: int, most: int, root: np.ndarray, draw: np.random.Generator) -> None:
    """Links all pairs of a resident and another point, dividing by vantage points first."""
    lives = at[home]
    if not len(lives) or len(at) < 2:
        return
    split = choose(points[lives], mask, draw) if len(lives) > SMALL else None
    if split is None:
        compare(points, lives, at, most, root)
        return
    for _, part, resident in route(Node(*split, None, None), points, at, home, mask, radius):
        search(points, part, resident, mask, radius, most, root, draw)


def links(points: DataFrame, max_bits: int, leaf: int = LEAF) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``points`` holds distinct values in its column ``fingerprint``. Of many links
    among few points only enough to connect them are returned."""
    count = points.count()
    depth = int(np.ceil(np.log2(min(max(count / leaf, 1), MOST_LEAVES))))
    share = min(1.0, SAMPLE * 2**depth / max(count, 1))
    sampled = points.sample(share, seed=SEED).limit(2 * SAMPLE * MOST_LEAVES) if depth else points.limit(0)
    sample = np.array([row.fingerprint for row in sampled.collect()], np.int64).view(np.uint64)
    parts = max_bits // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    radius = max_bits // parts
    trees = [plant(sample, mask, depth, np.random.default_rng(SEED)) for mask in masks]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for part, (tree, mask) in enumerate(zip(trees, masks)):
                for number, at, home in route(tree, values, np.arange(len(values)), np.ones(len(values), bool), mask, radius):
                    yield part, number, values[at], home

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, number, values, _ in routed(batches):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "leaf": pa.array([number], pa.int32()), "n": pa.array([len(values)], pa.int64())})

    held = points.mapInArrow(sizes, "part int, leaf int, n long").groupBy("part", "leaf").agg(F.sum("n").alias("n"))
    slices = {(row.part, row.leaf): -(-row.n // (8 * leaf)) for row in held.where(F.col("n") > 8 * leaf).collect()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cell (i, j) of a leaf holds the residents of its slice i and all points of slice j."""

        def rows(part: int, number: int, i: np.ndarray, j: np.ndarray, values: np.ndarray, home: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
            columns = [np.full(len(values), part), np.full(len(values), number), np.broadcast_to(i, len(values)), np.broadcast_to(j, len(values)), values.view(np.int64), home]
            return pa.RecordBatch.from_arrays([pa.array(c[chosen], f.type) for c, f in zip(columns, cell_schema)], schema=cell_schema)

        for part, number, values, home in routed(batches):
            n = slices.get((part, number), 1)
            own = ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % n
            for other in range(n):
                yield rows(part, number, own, other, values, home, home | (own == other))
                if n > 1:
                    yield rows(part, number, other, own, values, np.zeros(len(values), bool), own != other)

    cell_schema = pa.schema([("part", pa.int32()), ("leaf", pa.int32()), ("i", pa.int64()), ("j", pa.int64()), ("fingerprint", pa.int64()), ("home", pa.bool_())])

    def link(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        values = cell["fingerprint"].to_numpy().view(np.uint64)
        everyone, root = np.arange(len(values)), np.arange(len(values))
        search(values, everyone, cell["home"].to_numpy(), masks[key[0].as_py()], radius, max_bits, root, np.random.default_rng(SEED))
        while (root[root] != root).any():
            root = root[root]
        linked = values[root] != values
        return pa.table({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    cells = points.mapInArrow(place, "part int, leaf int, i long, j long, fingerprint long, home boolean")
    return cells.groupBy("part", "leaf", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that a row reaches over links of at most
    ``max_bits`` differing bits, its own included. A null or empty text has
    fingerprint 0 and links like any other; a text with fewer words than a
    shingle is one shingle. Repeated rows share a fingerprint and so a component;
    a null id never names a component unless all its ids are null."""
    prints = stored(with_results(docs, lambda texts: [fingerprint(texts, shingle)], "fingerprint long", text, (id_column,)), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "distinct-fingerprints")
    roots = components(links(points.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(linked.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
