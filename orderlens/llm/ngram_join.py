"""Groups documents whose word n-gram sets overlap, by a blocked sparse matrix product.

The matrix has a row for each document and a column for each n-gram.  Two
documents link when their sets' Jaccard similarity reaches a threshold.

1.  The columns are dealt out in blocks.  Each block tells every document how
    many of its n-grams occur in another text.  A document with fewer of these
    than the threshold allows for its size links with nothing and drops out;
    in most corpora that is nearly all of them.
2.  Two linked documents share one of their rarest n-grams, so many of them as
    the sizes allow.  These n-grams split the remaining rows into clusters.
3.  Within a cluster the product of row blocks gives the overlap counts, and
    pairs below the bound that their sizes set are discarded.  Each block
    walks its links breadth first and returns one link per document, so a
    group of copies gives a tree of links and never all of its pairs.

Nothing is sampled or capped: every pair at or above the threshold ends in one
group.  Documents with equal sets count as one row of the matrix throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import broadcast_if_small, packed, spread_keys, text_slices, unpacked
from orderlens.llm.components import components
from orderlens.llm.shingles import mix, shingle_sets



def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    count = len(next(iter(columns.values())))
    arrays = {name: c if isinstance(c, pa.Array) else pa.array(c, schema.field(name).type) for name, c in columns.items()}
    return pa.RecordBatch.from_arrays([arrays.get(f.name, pa.nulls(count, f.type)) for f in schema], schema=schema)


def _signature(members: np.ndarray) -> tuple[int, int]:
    return (
        int(mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)),
        int(mix(members + np.uint64(0x14057B7EF767814F)).sum(dtype=np.uint64).astype(np.int64)),
    )


_ASKED = pa.schema(
    [
        ("to", pa.int64()), ("sender", pa.int64()), ("owners", pa.binary()), ("counts", pa.binary()), ("columns", pa.binary()),
        ("places", pa.binary()), ("docs", pa.binary()), ("known", pa.binary()),
    ]
)
_ASKED_SQL = "to bigint, sender bigint, owners binary, counts binary, columns binary, places binary, docs binary, known binary"


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, repeated) for ``docs`` (doc_id, text).

    set_a and set_b are equal for equal sets.  repeated counts the document's
    shingles that occur in a document with another set.
    """
    keys = np.array(spread_keys(docs.sparkSession, "bigint"), np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for step, (ids, texts) in enumerate(text_slices(batches)):
            sets = shingle_sets(texts, width)
            sizes = np.array([len(s) for s in sets], np.int64)
            signatures = np.array([_signature(s) for s in sets], np.int64).reshape(-1, 2)
            sender = (task << 32) | step  # no two slices share a number
            columns = np.concatenate(sets)
            owner = np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(columns)
            columns, owner = columns[order], owner[order]
            first = np.flatnonzero(np.concatenate(([True], columns[1:] != columns[:-1]))) if len(columns) else np.zeros(0, int)
            lengths = np.diff(np.append(first, len(columns)))
            kind = signatures[owner, 0]
            shared = np.zeros(len(first), bool)  # columns that two different sets of this slice have
            if len(first):
                shared = np.minimum.reduceat(kind, first) != np.maximum.reduceat(kind, first)
            local = np.repeat(shared, lengths)
            known = np.bincount(owner[local], minlength=len(ids)).astype(np.uint32)
            # A column that is known to be repeated is sent once, without an owner: nobody waits for an answer.
            owner[local] = -1
            sent = ~local
            sent[first[shared]] = True
            columns, owner = columns[sent], owner[sent]
            block = (columns >> np.uint64(32)) % np.uint64(len(keys))
            order = np.lexsort((owner, block))
            columns, owner, block = columns[order], owner[order], block[order]
            edges = np.searchsorted(block, np.arange(len(keys) + 1, dtype=np.uint64))
            about = np.rec.fromarrays([np.array(ids, np.int64), sizes, signatures[:, 0], signatures[:, 1]], names="doc,size,a,b")
            yield _rows(_ASKED, to=[sender], sender=[-1], docs=[about.tobytes()], known=[known.tobytes()])
            asked = np.flatnonzero(np.diff(edges))
            if not len(asked):
                continue
            # One batch for all blocks: their number grows with the corpus, and a batch costs far more than a row.
            run = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (block[1:] != block[:-1]))))
            places, counts = owner[run], np.diff(np.append(run, len(owner)))
            edges = edges[np.append(asked, len(keys))]
            runs = np.searchsorted(run, edges)
            yield _rows(
                _ASKED, to=keys[asked], sender=np.full(len(asked), sender), owners=packed(np.where(places < 0, 0, signatures[places, 0]), runs),
                counts=packed(counts.astype(np.uint32), runs), columns=packed(columns.astype(np.uint32), edges), places=packed(places.astype(np.int32), runs),
            )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            head = pc.equal(batch.column("sender"), -1)
            yield batch.filter(head)
            asked.append(batch.filter(pc.invert(head)))
        if not sum(b.num_rows for b in asked):
            return
        columns = np.concatenate([unpacked(b.column("columns"), np.uint32)[0] for b in asked])
        counts = np.concatenate([unpacked(b.column("counts"), np.uint32)[0] for b in asked]).astype(np.int64)
        kinds = np.repeat(np.concatenate([unpacked(b.column("owners"), np.int64)[0] for b in asked]), counts)
        order = np.argsort(columns)
        columns = columns[order]
        first = np.flatnonzero(np.concatenate(([True], columns[1:] != columns[:-1])))
        kind = kinds[order]
        many = np.minimum.reduceat(kind, first) != np.maximum.reduceat(kind, first)
        repeated = np.zeros(len(columns), np.uint32)
        repeated[order] = np.repeat(many | (kind[first] == 0), np.diff(np.append(first, len(columns))))
        sums = np.add.reduceat(repeated, np.cumsum(counts) - counts).astype(np.uint32)
        at = 0
        for b in asked:
            edges = unpacked(b.column("places"), np.int32)[1]
            found = packed(sums[at : at + edges[-1]], edges)
            at += edges[-1]
            yield _rows(_ASKED, to=b.column("sender"), sender=b.column("to"), places=b.column("places"), counts=found)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("doc", np.int64), ("size", np.int64), ("a", np.int64), ("b", np.int64)])
        senders, starts, docs, repeated, answers = [], [], [np.zeros(0, kind)], [np.zeros(0, np.int64)], []
        held = 0
        for batch in batches:
            head = pc.equal(batch.column("sender"), -1)
            answers.append(batch.filter(pc.invert(head)).select(["to", "places", "counts"]))
            heads = batch.filter(head)
            about, edges = unpacked(heads.column("docs"), kind)
            senders.extend(heads.column("to").to_pylist())
            starts.extend((held + edges[:-1]).tolist())
            docs.append(about)
            repeated.append(unpacked(heads.column("known"), np.uint32)[0].astype(np.int64))
            held += len(about)
        docs, repeated = np.concatenate(docs), np.concatenate(repeated)
        order = np.argsort(np.array(senders, np.int64))
        senders, starts = np.array(senders, np.int64)[order], np.array(starts, np.int64)[order]
        for batch in answers:
            places, edges = unpacked(batch.column("places"), np.int32)
            counts, _ = unpacked(batch.column("counts"), np.uint32)
            own = places >= 0
            start = np.repeat(starts[np.searchsorted(senders, batch.column("to").to_numpy())], np.diff(edges))
            np.add.at(repeated, (start + places)[own], counts[own].astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(x)) for x in (docs["doc"], docs["size"], docs["a"], docs["b"], repeated)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "repeated"],
        )

    return (
        docs.mapInArrow(ask, _ASKED_SQL)
        .repartition("to")
        .mapInArrow(answer, _ASKED_SQL)
        .repartition("to")
        .mapInArrow(gather, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, repeated bigint")
    )


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap with which a set of this size can reach the threshold."""
    return -(-size * percent // 100)


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, doc_id): of each set its rarest shingles, enough that any two linked sets share one.

    ``sets`` has doc_id and members (sorted 64-bit numbers).  Shingles that no
    other set has use up their places and are not returned.
    """
    keys = np.array(spread_keys(sets.sparkSession), np.int32)
    schema = pa.schema([("to", pa.int32()), ("entries", pa.binary())])
    kind = np.dtype([("doc", np.int64), ("size", np.int64), ("shingle", np.uint64), ("found", np.int64)])

    def deal(entries: np.ndarray, by: np.ndarray) -> Iterator[pa.RecordBatch]:
        block = by % np.uint64(len(keys))
        order = np.argsort(block, kind="stable")
        entries, edges = entries[order], np.searchsorted(block[order], np.arange(len(keys) + 1, dtype=np.uint64))
        dealt = np.flatnonzero(np.diff(edges))
        yield _rows(schema, to=keys[dealt], entries=packed(entries, edges[np.append(dealt, len(keys))]))

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                docs, members = (c.to_pylist() for c in batch.slice(at, 500).columns)
                members = [np.frombuffer(m, np.uint64) for m in members]
                sizes = np.array([len(m) for m in members])
                entries = np.zeros(sizes.sum(), kind)
                entries["doc"], entries["size"] = np.repeat(np.array(docs, np.int64), sizes), np.repeat(sizes, sizes)
                entries["shingle"] = np.concatenate(members)
                yield from deal(entries, entries["shingle"] >> np.uint64(32))

    def read(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        parts = [unpacked(b.column(1), kind)[0] for b in batches]
        return np.concatenate(parts) if parts else np.zeros(0, kind)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = read(batches)
        _, which, found = np.unique(entries["shingle"], return_inverse=True, return_counts=True)
        entries["found"] = found[which]
        entries = entries[entries["found"] > 1]
        yield from deal(entries, mix(entries["doc"].astype(np.uint64)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = read(batches)
        entries = entries[np.lexsort((entries["shingle"], entries["found"], entries["doc"]))]
        first = np.flatnonzero(np.concatenate(([True], entries["doc"][1:] != entries["doc"][:-1]))) if len(entries) else []
        counts = np.diff(np.append(first, len(entries)).astype(np.int64))
        rank = np.arange(len(entries)) - np.repeat(first, counts) + entries["size"] - np.repeat(counts, counts)
        chosen = entries[rank <= entries["size"] - _needed(entries["size"], percent)] if len(entries) else entries
        yield pa.RecordBatch.from_arrays(
            [pa.array(chosen["shingle"].astype(np.int64)), pa.array(np.ascontiguousarray(chosen["doc"]))],
            names=["shingle", "doc_id"],
        )

    return (
        sets.select("doc_id", "members")
        .mapInArrow(by_shingle, "to int, entries binary")
        .repartition("to")
        .mapInArrow(by_document, "to int, entries binary")
        .repartition("to")
        .mapInArrow(choose, "shingle bigint, doc_id bigint")
    )


def linked_trees(members: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its linked group, found breadth first.

    A step multiplies one row with the rows not yet reached, which soon are few
    where most rows are near copies of one another.
    """
    sizes = np.array([len(m) for m in members], np.int64)
    columns = np.unique(np.concatenate(members), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    root = np.full(len(members), -1)

    def by_column(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        open_ = np.repeat(rows, sizes)
        order = np.argsort(columns[open_], kind="stable")
        return np.repeat(np.arange(len(sizes)), sizes)[open_][order], np.searchsorted(
            columns[open_][order], np.arange(columns.max(initial=-1) + 2)
        )

    left, indexed = len(members), len(members)
    owners, edges = by_column(root < 0)
    for seed in range(len(members)):
        if root[seed] >= 0:
            continue
        root[seed], left, queue = seed, left - 1, [seed]
        while queue and left:
            row = queue.pop()
            if left < 0.7 * indexed:
                (owners, edges), indexed = by_column(root < 0), left
            own = columns[starts[row] : starts[row + 1]]
            counts = edges[own + 1] - edges[own]
            total = int(counts.sum())
            if not total:
                continue
            at = np.repeat(edges[own] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(total)
            overlap = np.bincount(owners[at], minlength=len(members))
            near = np.flatnonzero(
                (root < 0) & (overlap > 0) & (100 * overlap >= percent * (sizes + sizes[row] - overlap))
            )
            root[near] = seed
            left -= len(near)
            queue.extend(near.tolist())
    return root


def similar_groups(
    docs: DataFrame,
    width: int = 4,
    percent: int = 85,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_block: int = 4000,
    shingles_per_block: int = 2_000_000,
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` hundredths.  A text with fewer words is
    one shingle.  Null, empty and blank texts have no shingles and link with
    nothing.  Ids are integers; rows without an id are left out, and texts with
    the same id belong to one group.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    rows = document_sets(texts, width).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    distinct = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("repeated").alias("repeated"))
    distinct = distinct.checkpoint()
    live = distinct.where(100 * F.col("repeated") >= percent * F.col("n_shingles")).select(F.col("first").alias("doc_id"))
    live = broadcast_if_small(live, 1_000_000)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(part, width)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["doc_id", "members"])

    sets = texts.join(live, "doc_id").mapInArrow(members, "doc_id bigint, members binary").checkpoint()
    links = components(_product_links(sets, percent, rows_per_block, shingles_per_block))
    named = distinct.join(links, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    # The exchange of its own lets Spark split the join where one text fills a partition.
    return rows.join(named.hint("rebalance"), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest id; all columns stay.

    Rows without an id are kept.
    """
    groups = similar_groups(docs, width, percent, id_col, text_col)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct().checkpoint()
    return docs.join(broadcast_if_small(dropped, 1_000_000), docs[id_col].cast("bigint") == dropped["_dropped"], "left_anti")


def _product_links(sets: DataFrame, percent: int, rows_per_block: int, shingles_per_block: int) -> DataFrame:
    """(a, b): links that connect every group of similar sets."""
    rare = rare_shingles(sets, percent).checkpoint()
    firsts = rare.groupBy("shingle").agg(F.min("doc_id").alias("b")).hint("rebalance")
    clusters = components(rare.join(firsts, "shingle").select(F.col("doc_id").alias("a"), "b")).checkpoint()
    sized = sets.join(clusters, F.col("doc_id") == F.col("node"))
    blocks = (
        sized.groupBy("component")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length("members") / 8).alias("shingles"))
        .select(
            "component",
            F.greatest(F.ceil(F.col("rows") / rows_per_block), F.ceil(F.col("shingles") / shingles_per_block)).alias("blocks"),
        )
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = (
        sized.join(blocks.hint("rebalance"), "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "members")
    )

    def product(group: pa.Table) -> pa.Table:
        docs = group.column("doc_id").to_numpy()
        root = linked_trees([np.frombuffer(m, np.uint64) for m in group.column("members").to_pylist()], percent)
        own = root != np.arange(len(root))
        return pa.table({"a": docs[own], "b": docs[root[own]]})

    # One key of its own: grouping by the columns would leave all blocks of a cluster in the join's partition.
    return placed.groupBy(F.struct("component", "i", "j").alias("block")).applyInArrow(product, "a bigint, b bigint")
