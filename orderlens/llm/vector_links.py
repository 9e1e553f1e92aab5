"""Near-duplicate vectors, found with a navigable small-world graph per shard.

Vectors are dealt out to shards by a hash, and each shard builds a hierarchical
graph of near neighbours.  When a shard is built, its recall is audited: it is
searched for some of its vectors and for slightly turned copies of them, and the
answers are compared with brute force.  Beams are widened until the audit passes,
in the end to the whole shard.  As every copy has a link, the audit also works
where the vectors have none.

Every two shards then meet once, and one is searched for the other's vectors with
a beam that follows the graph.  A beam that holds nothing but links is widened
until it does not.  Every link is confirmed in double precision.

A task returns how many links each vector has and one link that connects it to
its group, never a group's pairs.  Equal vectors are searched for once.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components

_log = logging.getLogger(__name__)

_NEAREST = 12  # links that a node chooses; as many again may point back at it
_THINNING = 16  # a layer has this many times the nodes of the layer above
_EXACT = 512  # layers up to this size link their true nearest neighbours


class Graph:
    """Layers of links between unit vectors; layer k holds the first nodes only, fewer the higher it lies."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, beam: int = 32):
        self.vectors = vectors
        self.layers = layers or []  # from the top
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > _EXACT:
                sizes.append(sizes[-1] // _THINNING)
            for size in reversed(sizes):
                self._add_layer(size, beam)

    def _add_layer(self, size: int, beam: int) -> None:
        links = np.full((size, 2 * _NEAREST), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + (min(done, 2048) or _EXACT)))
            queries = self.vectors[new]
            similar = queries @ queries.T
            np.fill_diagonal(similar, -2)
            near = np.argsort(-similar, axis=1)[:, :_NEAREST]
            found, score = new[near], np.take_along_axis(similar, near, 1)
            if done:
                old, old_score = self._beam(links, queries, self._enter(queries), beam)
                found, score = np.hstack([found, old]), np.hstack([score, old_score])
            order = np.argsort(-score, axis=1)
            found = np.where(np.take_along_axis(score, order, 1) > -2, np.take_along_axis(found, order, 1), -1)
            links[new, : min(_NEAREST, found.shape[1])] = self._diverse(queries, found)[:, :_NEAREST]
            self._point_back(links, new)
            done = int(new[-1]) + 1
        self.layers.append(links)

    def _diverse(self, queries: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Candidates that are nearer to the query than to a better candidate first, then the others."""
        found = found[:, : 3 * _NEAREST]
        vectors = self.vectors[found]
        between = np.einsum("qid,qjd->qij", vectors, vectors)
        own = np.einsum("qd,qid->qi", queries, vectors)
        covered = np.zeros(found.shape, bool)
        for i in range(1, found.shape[1]):
            covered[:, i] = ((between[:, i, :i] > own[:, i, None]) & ~covered[:, :i]).any(axis=1)
        order = np.argsort(covered + 2 * (found < 0), axis=1, kind="stable")
        return np.take_along_axis(found, order, 1)

    def _point_back(self, links: np.ndarray, new: np.ndarray) -> None:
        target, source = links[new, :_NEAREST].ravel(), np.repeat(new, _NEAREST)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        first = np.searchsorted(target, target)
        used = (links[:, _NEAREST:] >= 0).sum(axis=1)
        # A full row gives up its oldest places.
        slot = (used[target] + np.arange(len(target)) - first) % _NEAREST
        links[target, _NEAREST + slot] = source

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """The nearest nodes found in the layers above, to start from; none at the top."""
        at = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            at = self._beam(links, queries, at, 4)[0]
        return at

    def _beam(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` nodes that a search from ``start`` meets, and their similarities (-2: no node)."""
        parts = max(1, len(queries) * len(links) // (1 << 25))
        if parts > 1:
            cut = [self._beam(links, q, s, width) for q, s in zip(np.array_split(queries, parts), np.array_split(start, parts), strict=True) if len(q)]
            return np.vstack([c[0] for c in cut]), np.vstack([c[1] for c in cut])
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        rows = np.arange(len(queries))
        ids = np.full((len(queries), width), -1, np.int64)
        score = np.full((len(queries), width), -2, np.float32)
        open_ = np.zeros((len(queries), width), bool)
        fresh = start
        while len(rows):
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[rows[:, None], fresh]] = -1
            seen[rows[:, None], fresh] = True
            near = np.einsum("qd,qid->qi", queries[rows], self.vectors[fresh])
            near[fresh < 0] = -2
            all_ids, all_score = np.hstack([ids[rows], fresh]), np.hstack([score[rows], near])
            best = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
            ids[rows], score[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_score, best, 1)
            open_[rows] = np.take_along_axis(np.hstack([open_[rows], near > -2]), best, 1)
            rows = rows[open_[rows].any(axis=1)]
            if not len(rows):
                break
            next_ = np.argsort(np.where(open_[rows], -score[rows], 3), axis=1)[:, :3]
            going = open_[rows[:, None], next_]
            open_[rows[:, None], next_] = False
            fresh = np.where(going[:, :, None], links[ids[rows[:, None], next_]], -1).reshape(len(rows), -1).astype(np.int64)
        return ids, score

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:-1]:
            at = self._beam(links, queries, at, 4)[0]
        return self._beam(self.layers[-1], queries, at, min(width, len(self.vectors)))


_CELLS = 1 << 22  # a search holds about this many similarities at once


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # keeps the squares of very small or large numbers in range
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def find_links(graph: Graph, exact: np.ndarray, queries: np.ndarray, least: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, node) for the pairs with cosine ``least`` or more, some queries at a time.

    ``exact`` holds the nodes' unit vectors in double precision.  A beam as wide
    as the shard is a comparison with every node.
    """
    left = np.arange(len(queries))
    while len(left):
        full, step = [left[:0]], max(1, _CELLS // min(width, len(exact)))
        for part in (left[i : i + step] for i in range(0, len(left), step)):
            if width >= len(exact):
                row, node = np.nonzero(queries[part] @ exact.T >= least)
                yield part[row], node
                continue
            ids, score = graph.search(queries[part].astype(np.float32), width)
            near = score >= least - 1e-4
            only_links = near.all(axis=1)
            full.append(part[only_links])
            row, place = np.nonzero(near & ~only_links[:, None])
            query, node = part[row], ids[row, place]
            cosine = [(queries[query[i : i + 100_000]] * exact[node[i : i + 100_000]]).sum(axis=1) for i in range(0, len(query), 100_000)]
            linked = np.concatenate([np.zeros(0), *cosine]) >= least
            yield query[linked], node[linked]
        left, width = np.concatenate(full), 4 * width
        if 2 * _NEAREST * width >= len(exact):  # such a beam would meet about every node
            width = len(exact)


def audited_width(graph: Graph, exact: np.ndarray, least: float, width: int, audit: int, recall: float) -> tuple[int, float]:
    """The beam width, ``width`` or more, that finds a share of ``recall`` of the true links, and the share found.

    The queries are ``audit`` nodes and a copy of each, turned away from it by no
    more than a link allows.  Both the share of all links and the mean share per
    query count, so that neither large groups nor single links are overlooked.
    """
    rng = np.random.default_rng(len(exact))
    picked = rng.permutation(len(exact))[:audit]
    nodes = exact[picked]
    aside = rng.normal(size=nodes.shape)
    aside -= (aside * nodes).sum(axis=1, keepdims=True) * nodes
    aside /= np.maximum(np.sqrt((aside * aside).sum(axis=1, keepdims=True)), 1e-300)
    cosine = rng.uniform(least, 1, (len(nodes), 1))
    queries = np.vstack([nodes, _unit(cosine * nodes + np.sqrt(1 - cosine**2) * aside)])
    own = np.concatenate([picked, np.full(len(picked), -1)])  # a node's link with itself measures nothing

    def links_met(width: int) -> np.ndarray:
        met = np.zeros(len(queries), np.int64)
        for query, node in find_links(graph, exact, queries, least, width):
            met += np.bincount(query[node != own[query]], minlength=len(queries))
        return met

    true = links_met(len(exact))
    some = true > 0
    while width < len(exact):
        met = links_met(width)
        share = min(met.sum() / true.sum(), (met[some] / true[some]).mean())
        if share >= recall:
            return width, float(share)
        width *= 2
    return len(exact), 1.0


def _groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its group) for the groups that the links a-b form, without the smallest themselves."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            own = label != np.arange(len(nodes))
            return nodes[own], nodes[label[own]]


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _layers(graph: dict[str, np.ndarray]) -> list[np.ndarray]:
    return [graph[f"layer_{i}"] for i in range(len(graph))]


def build_shards(vectors: DataFrame, shards: int, least: float, width: int, audit: int, recall: float) -> DataFrame:
    """One row per shard and vector length: size, shard, width and recall of its audit, points and graph (both packed arrays).

    ``vectors`` has first (an id), copies and vector, which is finite and not zero.
    """

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("first")
        ids, copies = group.column("first").to_numpy(), group.column("copies").to_numpy()
        given = np.array(group.column("vector").combine_chunks().flatten(), np.float32 if pa.types.is_float32(group.schema.field("vector").type.value_type) else np.float64)
        given = given.reshape(len(ids), -1)
        order = np.random.default_rng(1).permutation(len(ids))
        exact = _unit(given[order])
        graph = Graph(exact.astype(np.float32))
        wide, share = audited_width(graph, exact, least, width, audit, recall)
        points = _pack(ids=ids[order], copies=copies[order], vectors=given[order])
        layers = _pack(**{f"layer_{i}": x for i, x in enumerate(graph.layers)})
        packed = {"points": pa.array([points], pa.binary()), "graph": pa.array([layers], pa.binary())}
        return pa.table({"size": group.column("size")[:1], "shard": group.column("shard")[:1], "width": pa.array([wide], pa.int32()), "recall": [share], **packed})

    place = [F.size("vector").alias("size"), F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int").alias("shard")]
    schema = "size int, shard int, width int, recall double, points binary, graph binary"
    return vectors.select("first", "copies", "vector", *place).groupBy("size", "shard").applyInArrow(build, schema)


def linked_vectors(
    vectors: DataFrame,
    least: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = 32,
    audit: int = 400,
    recall: float = 0.98,
    shards: int = 6,
    rows_per_shard: int = 50_000,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest id reachable by links) and kept.

    Vectors link at a cosine of ``least`` or more.  Null, empty and zero vectors
    and those with a null or non-finite component link with nothing; vectors of
    different lengths do not link.  Rows without an id are left out.  There are
    ``shards`` shards, or more where these would exceed ``rows_per_shard``.  Rows
    that share an id are vectors of their own but count as one in groups.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")).where("vec_id IS NOT NULL")
    sound = F.expr("coalesce(exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')), false)")
    keys = [F.xxhash64(F.lit(i), "vector").alias(f"key_{i}") for i in (1, 2)]
    rows = rows.select("vec_id", F.when(sound, F.col("vector")).alias("vector")).select("*", *keys).checkpoint()
    distinct = rows.where("vector IS NOT NULL").groupBy("key_1", "key_2")
    distinct = distinct.agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")).checkpoint()
    shards = max(shards, -(-distinct.count() // rows_per_shard))
    built = build_shards(distinct, shards, least, width, audit, recall).checkpoint()
    audits = built.agg(F.count(F.lit(1)), F.min("recall"), F.max("width")).first()
    _log.info("searching %s shards; lowest recall %s, widest beam %s", *audits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, asked, points, graph, wide in zip(*batch.columns, strict=True):
                same, wide = same.as_py(), wide.as_py()
                own, other, layers = (dict(np.load(io.BytesIO(x.as_py()))) for x in (asked, points, graph))
                exact = _unit(other["vectors"])
                queries = exact if same else _unit(own["vectors"])
                links, links_back = np.zeros(len(queries)), np.zeros(len(exact))
                a = b = np.zeros(0, np.int64)
                for query, node in find_links(Graph(exact.astype(np.float32), _layers(layers)), exact, queries, least, wide):
                    if same:
                        query, node = query[query != node], node[query != node]
                    else:
                        links_back += np.bincount(node, own["copies"][query], minlength=len(exact))
                    links += np.bincount(query, other["copies"][node], minlength=len(queries))
                    a, b = _groups(np.concatenate([a, own["ids"][query]]), np.concatenate([b, other["ids"][node]]))
                ids, links = np.concatenate([own["ids"], other["ids"]]), np.concatenate([links, links_back]).astype(np.int64)
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[some], a])),
                        pa.array(np.concatenate([links[some], np.zeros(len(a), np.int64)])),
                        pa.array([None] * int(some.sum()) + b.tolist(), pa.int64()),
                    ],
                    names=["a", "links", "b"],
                )

    later = F.explode(F.sequence("shard", F.lit(shards - 1))).alias("shard")
    asked = built.select("size", F.col("shard").alias("asking"), F.col("points").alias("asked"), later)
    pairs = asked.join(built, ["size", "shard"]).select((F.col("asking") == F.col("shard")).alias("same"), "asked", "points", "graph", "width")
    met = pairs.repartition(shards * (shards + 1) // 2).mapInArrow(search, "a bigint, links bigint, b bigint").checkpoint()
    counts = met.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "first")
    groups = components(met.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first")
    named = distinct.drop("vector").join(counts, "first", "left").join(groups, "first", "left")
    named = named.select("key_1", "key_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    # The exchange of its own lets Spark split the join where one vector fills a partition.
    found = rows.where("vector IS NOT NULL").drop("vector").join(named.hint("rebalance"), ["key_1", "key_2"])
    alone = rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component"))
    result = found.select("vec_id", "n_links", "component").unionByName(alone)
    return result.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
