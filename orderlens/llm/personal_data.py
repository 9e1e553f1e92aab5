"""Finds personal data in whole texts: by format, and by the words that tend to stand before it.

E-mail and IP addresses, card and phone numbers in their usual formats are
found first.  They are the seeds of a bootstrapped search: the two words before
an identifier are a pattern, patterns and identifiers form a graph, and scores
pass along its edges for a few rounds.  A pattern's score is the share of all
its occurrences that precede a known identifier; a pattern that scores high
marks the unknown numbers, codes and addresses after it, which then count as known.

Texts are never shuffled.  The graph holds identifiers with their patterns,
and how often a pattern occurs at all is counted in the tasks, for patterns
that pass a bitmap of fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import broadcast_if_small, text_slices
from orderlens.llm.shingles import mix, word_hashes

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; possessive steps keep long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_START = r"(?<![^\s:=#(\[\"'])"
_CODE = re.compile(_START + r"[A-Za-z]{0,4}[0-9][0-9A-Za-z/_-]{4,}+")
# Groups of digits with one space, dot or hyphen between them, or brackets around one; an IBAN also has groups with letters.
_JOINT = r"[ \u00a0\u202f.\u2010-\u2013-]"
_GROUP = r"[0-9](?:[0-9A-Za-z/_-]*[0-9])?+(?![0-9A-Za-z])"
_RUN = re.compile(
    rf"{_START}(?:[A-Z]{{2}}[0-9]{{2}}(?:[ -](?:[A-Z]{{4}}(?=[ -][A-Z]*[0-9])|(?=[A-Z]*[0-9])[0-9A-Z]{{1,4}}(?![0-9A-Za-z]))){{2,}}+"
    rf"|\+?(?:\([0-9]++\){_JOINT}?)?[A-Za-z]{{0,4}}[0-9][0-9A-Za-z/_-]*+(?:(?:{_JOINT}?\([0-9]++\){_JOINT}?|{_JOINT}){_GROUP})*+)"
)
# The sign of an address, also spelled out, and the host after it.
_AT = re.compile(r"@|\s?[(\[{]\s?at\s?[)\]}]\s?|\sat\s(?=[\w-]++\sdot\s)", re.IGNORECASE)
_HOST = re.compile(r"[\w-]++(?:(?:\.|\s?[(\[{]\s?dot\s?[)\]}]\s?|\sdot\s)[\w-]++)*+", re.IGNORECASE)
_BEFORE = 80
_BITS = 1 << 23
_DOC = """doc_id bigint, spans array<struct<start:int,rank:int,end:int>>,
found array<struct<context:bigint,instance:bigint,rank:int,start:int,end:int>>"""


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            last = match.end()
            yield start, last
        else:
            last = at + 1  # no address can reach across this sign
        at = text.find("@", last)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of every identifier in a known format, in order.

    Matches are leftmost and do not overlap others of their kind.  A match with
    a part over 255, a wrong number of digits or a wrong check digit is dropped.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]  # Python refuses numbers of thousands of digits
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _contexts(words: np.ndarray) -> np.ndarray:
    """A number for each two neighbouring words."""
    return mix(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:]).astype(np.int64)


def _gaps(spans: list[tuple[int, int, int]], size: int) -> Iterator[tuple[int, int]]:
    """The parts of a text of this size that no span covers."""
    last = 0
    for start, _, end in [*sorted(spans), (size, 0, size)]:
        if start > last:
            yield last, start
        last = max(last, end)


def _addresses(text: str, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """What looks like an address between two places, such as ``name@host`` or ``name (at) host``."""
    last = low
    for m in _AT.finditer(text, low, high):
        start = m.start()
        while start > last and (text[start - 1].isalnum() or text[start - 1] in _LOCAL):
            start -= 1
        host = _HOST.match(text, m.end(), high) if last <= start < m.start() else None
        last = host.end() if host else max(last, m.end())
        if host:
            yield start, -1, last


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Addresses, and whole runs of groups with five digits or more, outside the known spans.

    A code within a run is one of its own too: the groups before it may be
    words of a pattern, as in "open 24 555-72011".
    """
    found = [a for gap in _gaps(known, len(text)) for a in _addresses(text, *gap)]
    for low, high in list(_gaps(known + found, len(text))):
        numbers = {}
        for expression in (_CODE, _RUN):  # of two with the same start the run stays
            for m in expression.finditer(text, low, high):
                if sum(map(str.isdigit, m[0])) >= 5:
                    numbers[m.start()] = m.end()
        found += [(start, -1, end) for start, end in numbers.items()]
    return found


def _identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int, int, int]]:
    """(words before, identifier, rank or -1, start, end): the known ones and all candidates."""
    spans = known + _candidates(text, known)
    for start, rank, end in spans:
        before = text[max(0, start - _BEFORE) : start]
        words = before.split()
        if start > _BEFORE and words and not before[0].isspace() and not text[start - _BEFORE - 1].isspace():
            words = words[1:]  # the window cuts this word
        if len(words) >= 2:
            yield " ".join(words[-2:]), text[start:end], rank, start, end


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): spans in known formats, and all identifiers with their pattern (``_DOC``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["context", "instance", "rank", "start", "end"]
        for ids, texts in text_slices(batches):
            spans, found, before, own = [], [], [], []
            for text in texts:
                known = find_formats(text or "")
                spans.append([dict(zip(("start", "rank", "end"), s, strict=True)) for s in known])
                rows = list(_identifiers(text or "", known))
                before += [r[0] for r in rows]
                own += [re.sub(r"\s", "", r[1]) for r in rows]
                found.append(rows)
            pairs = word_hashes(np.frombuffer("\n".join(before).encode("utf-8", "replace"), np.uint8))[0]
            contexts = _contexts(pairs)[::2].tolist() if len(before) == len(pairs) // 2 else [None] * len(before)
            instances = word_hashes(np.frombuffer("\n".join(own).encode("utf-8", "replace"), np.uint8))[0].astype(np.int64).tolist()
            keys = iter(zip(contexts, instances, strict=True))
            found = [[dict(zip(names, (*next(keys), *r[2:]), strict=True)) for r in rows] for rows in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "rank", "end")]))),
                    pa.array(found, pa.list_(pa.struct([(n, pa.int64() if n in names[:2] else pa.int32()) for n in names]))),
                ],
                names=["doc_id", "spans", "found"],
            )

    return docs.mapInArrow(find, _DOC)


def count_patterns(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, total): how often each of ``contexts`` stands before any word of ``docs`` (doc_id, text).

    The bitmap that goes to the tasks has 2**23 bits at any input size.  Other
    patterns that happen to pass it are counted too and fall out when joined.
    """
    bit = F.pmod("context", F.lit(_BITS))
    words = contexts.groupBy(F.floor(bit / 32).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(context, {_BITS}) % 32))")).alias("mask"))
    bitmap = np.zeros(_BITS // 32, np.uint32)
    for row in words.collect():
        bitmap[row["word"]] = row["mask"]
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for _, texts in text_slices(batches):
            raw = [(t or "").encode("utf-8", "replace") for t in texts]
            hashes, starts = word_hashes(np.frombuffer(b" ".join(raw), np.uint8))
            if len(hashes) < 3:
                continue
            document = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, "right")
            pairs = _contexts(hashes)[:-1][document[2:] == document[:-2]]
            keys, counts = np.unique(pairs[wanted[pairs % _BITS]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int64))], names=["context", "total"])

    return docs.mapInArrow(count, "context bigint, total bigint").groupBy("context").agg(F.sum("total").alias("total"))


def score_patterns(edges: DataFrame, totals: DataFrame, rounds: int, min_score: float, min_instances: int) -> DataFrame:
    """(context, rank, score) of the patterns to trust.

    ``edges`` has a row per pattern and identifier: context, instance, rank (the
    kind, or -1 where unknown) and uses.  Each round scores patterns by the
    identifiers known so far, then identifiers by their best trusted pattern.
    """
    known = edges.where("rank >= 0").groupBy("instance").agg(F.min("rank").alias("kind"), F.lit(1.0).alias("belief"))
    weighed = edges.groupBy("context", "instance").agg(F.sum("uses").alias("uses")).join(totals, "context", "left").checkpoint()
    trusted = None
    for _ in range(rounds):
        scored = (
            weighed.join(known, "instance", "left")
            .groupBy("context", "kind")
            .agg(F.sum(F.col("belief") * F.col("uses")).alias("good"), F.count("belief").alias("instances"), F.sum("uses").alias("uses"), F.max("total").alias("total"))
            .groupBy("context")
            .agg(
                F.max(F.struct(F.coalesce("good", F.lit(0.0)).alias("good"), F.col("instances"), F.col("kind"))).alias("best"),
                F.greatest(F.sum("uses"), F.coalesce(F.max("total"), F.lit(0))).alias("total"),
            )
        )
        before = trusted
        trusted = (
            scored.select("context", F.col("best.kind").alias("rank"), (F.col("best.good") / F.col("total")).alias("score"), "best.instances")
            .where((F.col("score") >= min_score) & (F.col("instances") >= min_instances))
            .checkpoint()
        )
        if trusted.count() == (before.count() if before is not None else 0):
            break
        found = weighed.join(trusted, "context").groupBy("instance").agg(F.max(F.struct("score", "rank")).alias("by"))
        known = (
            known.join(found, "instance", "full")
            .select("instance", F.coalesce("kind", "by.rank").alias("kind"), F.coalesce("belief", "by.score").alias("belief"))
            .checkpoint()
        )
    return trusted.select("context", "rank", "score")


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 4,
    min_score: float = 0.6,
    min_instances: int = 3,
) -> DataFrame:
    """One row per document: doc_id, spans (in known formats) and learned (found by patterns).

    Both are arrays of (start, rank, end): code points, end exclusive, rank the
    place in ``KINDS``.  Null and empty texts have none.  A pattern is trusted
    when at least ``min_instances`` different identifiers follow it and
    ``min_score`` of its occurrences precede one.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows = find_identifiers(texts).checkpoint()
    found = rows.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*").where("context IS NOT NULL")
    edges = found.groupBy("context", "instance", "rank").agg(F.count(F.lit(1)).alias("uses"))
    often = edges.groupBy("context", "instance").agg(F.max("rank").alias("rank")).groupBy("context")
    often = often.agg(F.count(F.lit(1)).alias("instances")).where(F.col("instances") >= min_instances).select("context").checkpoint()
    edges = edges.join(often, "context", "left_semi").checkpoint()
    trusted = score_patterns(edges, count_patterns(texts, often).join(often, "context", "left_semi"), rounds, min_score, min_instances)
    learned = (
        found.where("rank = -1")
        .drop("rank")
        .join(trusted, "context")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "end"))).alias("learned"))
    )
    return rows.select("doc_id", "spans").join(learned, "doc_id", "left").withColumn("learned", F.coalesce("learned", F.expr("slice(spans, 1, 0)")))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in square brackets; columns stay as they are.

    Where spans overlap, they are replaced together under the first one's kind.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))  # also tells apart texts with a null or repeated id
    found = find_personal_data(docs.select(key.alias("doc_id"), F.col(text_col).alias("text")), **options)
    spans = F.sort_array(F.concat("spans", "learned"))
    # Few texts hold any; only these are joined and rewritten.
    free = "_" * max(map(len, docs.columns))  # names longer than any of the table's own
    own_key, own_spans = f"{free}key", f"{free}spans"
    found = found.select(F.col("doc_id").alias(own_key), spans.alias(own_spans)).where(F.size(own_spans) > 0)
    found = found.dropDuplicates([own_key]).checkpoint()

    @F.pandas_udf("string")
    def masked(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None or s is None else _mask(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)

    joined = docs.join(broadcast_if_small(found), key == F.col(own_key), "left")
    changed = masked(F.when(F.col(own_key).isNotNull(), F.col(text_col)), F.col(own_spans))
    texts = F.coalesce(changed, F.col(text_col)).alias(text_col)
    return joined.select(*[texts if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def _mask(text: str, spans: list[dict]) -> str:
    parts, last = [], 0
    for s in spans:
        if s["start"] >= last:
            parts += [text[last : s["start"]], f"[{KINDS[s['rank']]}]"]
        last = max(last, s["end"])
    return "".join([*parts, text[last:]])
