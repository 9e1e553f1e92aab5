"""The best segmentations of whole texts into the pieces of a SentencePiece vocabulary, and back.

A segmentation's score is the sum of its pieces' scores.  For each word, a
forward Viterbi pass finds the best score of every prefix.  These are exact
estimates of what is still missing for an A* search that runs backward from the
word's end, so the search meets the segmentations in order of their score.

Pieces do not reach over the space before a word, so a text's next best
segmentation changes the words that lose least by it.  A pass over all new words
at once finds each word's best segmentation and what its second best loses; the
search is left to the few words of a text that lose least.  The alternatives are
returned as changes to the best segmentation; ``expand`` gives their full ids.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import text_slices

_WORDS_KEPT = 500_000
_LONG_WORD = 60  # characters; longer words are rare and searched one by one
# A run of spaces with what follows up to the next space; the vocabulary writes a space as U+2581.
_WORD = re.compile("▁+[^▁]*|[^▁]+")
SEGMENTED = "doc_id bigint, ids array<int>, score double, others array<struct<score:double,changes:array<struct<start:int,length:int,ids:array<int>>>>>, text_sha256 string"
_CHANGE = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
_KIND = pa.schema(
    [
        ("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("score", pa.float64()),
        ("others", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))),
        ("text_sha256", pa.string()),
    ]
)


class Pieces:
    """A vocabulary of scored pieces; characters it lacks are spelled as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        plain = [i for i in range(size) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): (i, self.model.get_score(i)) for i in plain}
        self.beginnings = {piece[:i] for piece in self.ids for i in range(1, len(piece) + 1)}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = min(score for _, score in self.ids.values()) - 10.0  # for each byte, worse than any piece
        # The beginnings as a tree, for lookups of many at once: a table for ASCII characters, and for the others
        # (node, next character) as one sorted number -> next node.
        nodes = {"": 0} | {part: i for i, part in enumerate(sorted(self.beginnings), 1)}
        steps = np.array(sorted((nodes[part[:-1]] << 21 | ord(part[-1]), i) for part, i in nodes.items() if part))
        ascii_steps = steps[steps[:, 0] & 0x1FFFFF < 128]
        self.ascii = np.zeros((len(nodes), 128), np.int32)
        self.ascii[ascii_steps[:, 0] >> 21, ascii_steps[:, 0] & 127] = ascii_steps[:, 1]
        self.steps, self.next_node = steps.T.copy()
        self.piece_at, self.score_at = np.full(len(nodes), -1), np.zeros(len(nodes))
        for piece, (i, score) in self.ids.items():
            self.piece_at[nodes[piece]], self.score_at[nodes[piece]] = i, score

    def _follow(self, node: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The nodes one character further; 0 where no piece goes on so."""
        wide = np.flatnonzero(chars >= 128)
        following = self.ascii[node, chars & 127].astype(np.int64)
        steps = node[wide] << 21 | chars[wide]
        i = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
        following[wide] = np.where(self.steps[i] == steps, self.next_node[i], 0)
        return following

    def _arcs(self, chars: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, length, score, piece) of every piece in ``chars``; a character to spell has -1 - its code as piece."""
        found, at, node, length = [], places, np.zeros(len(places), np.int64), 0
        while len(at):
            node = self._follow(node, chars[at + length])
            length += 1
            whole = self.piece_at[node] >= 0
            found.append((at[whole], np.full(whole.sum(), length), self.score_at[node[whole]], self.piece_at[node[whole]]))
            if length == 1:
                spell = at[~whole]
                codes = chars[spell]
                size = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
                found.append((spell, np.ones(len(spell), np.int64), self.spelled * size, -1 - codes))
            at, node = at[node > 0], node[node > 0]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def best(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """Each word's best segmentation as 32-bit ids, its score, and what the second best loses (infinite without one)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4").astype(np.int64)  # no piece holds "\0"
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        inside = np.ones(len(chars), bool)
        inside[ends] = False
        start, length, score, piece = self._arcs(chars, np.flatnonzero(inside))
        # By end within the word, then length: each group has at most one arc per word, and all that it builds on is done.
        reach = start + length - np.repeat(begins, sizes + 1)[start]
        group = reach * (_LONG_WORD + 1) + length
        order = np.argsort(group, kind="stable")
        start, length, score, piece = start[order], length[order], score[order], piece[order]
        first, second = np.full(len(chars), -np.inf), np.full(len(chars), -np.inf)
        first[begins] = 0.0
        via = np.zeros(len(chars), np.int64)
        edges = [0, *(np.flatnonzero(np.diff(group[order])) + 1).tolist(), len(order)]
        for a, b in zip(edges, edges[1:]):
            source = start[a:b]
            end = source + length[a]
            new, old = first[source] + score[a:b], first[end]
            second[end] = np.maximum(np.minimum(old, new), np.maximum(second[end], second[source] + score[a:b]))
            first[end] = np.maximum(old, new)
            better = new > old
            via[end[better]] = np.arange(a, b)[better]
        # All words backward at once, one piece a step.
        word, at, walked = np.arange(len(words)), ends, []
        while len(word):
            arc = via[at]
            walked.append((word, piece[arc]))
            at = start[arc]
            more = at > begins[word]
            word, at = word[more], at[more]
        owner, pieces = (np.concatenate(column) for column in zip(*reversed(walked), strict=True))
        order = np.argsort(owner, kind="stable")
        pieces, cuts = pieces[order], np.cumsum(np.bincount(owner, minlength=len(words)))
        data, cuts = pieces.astype("<i4").tobytes(), (4 * cuts).tolist()
        ids = [data[a:b] for a, b in zip([0, *cuts], cuts)]
        for i in np.unique(owner[order][pieces < 0]).tolist():
            ids[i] = np.array([x for p in np.frombuffer(ids[i], "<i4").tolist() for x in ([p] if p >= 0 else self.spell(chr(-1 - p)))], "<i4").tobytes()
        top = first[ends]
        return list(zip(ids, top.tolist(), (top - second[ends]).tolist(), strict=True))

    def spell(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in character.encode("utf-8", "replace"))

    def word(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first.

        A path in the queue is a piece and the rest of the path, and its cost is
        that of the best segmentation with this ending.  So of all paths met only
        the ``n`` cheapest can matter, and memory grows with the word alone.
        """
        size, get, beginnings = len(word), self.ids.get, self.beginnings
        best, longest = [0.0] + [-math.inf] * size, 1
        for start in range(size):
            before, end = best[start], start + 1
            part = word[start]
            if part not in self.ids:
                best[end] = max(best[end], before + self.spelled * len(self.spell(part)))
            while part in beginnings:
                piece = get(part)
                if piece is not None:
                    longest = max(longest, end - start)
                    best[end] = max(best[end], before + piece[1])
                if end == size:
                    break
                end += 1
                part = word[start:end]
        found: list[tuple[float, tuple[int, ...]]] = []
        queue: list[tuple[float, int, tuple, int, float]] = [(-best[-1], 0, (), size, 0.0)]
        cheapest, met = [best[-1]], 0
        while queue and len(found) < n:
            cost, _, path, at, tail = heapq.heappop(queue)
            while at:
                # The best way to go on keeps the cost that the path was popped with.
                ways = []
                for start in range(max(0, at - longest), at):
                    piece = get(word[start:at])
                    if piece is not None:
                        ways.append((best[start] + piece[1], start, piece[1], piece[:1]))
                    elif start == at - 1:
                        spelled = self.spell(word[start])
                        ways.append((best[start] + self.spelled * len(spelled), start, self.spelled * len(spelled), spelled))
                ways.sort(reverse=True)
                for score, start, own, ids in ways[1:]:
                    total = -(score + tail)
                    if len(cheapest) < n:
                        heapq.heappush(cheapest, -total)
                    elif -total > cheapest[0]:
                        heapq.heapreplace(cheapest, -total)
                    else:
                        break
                    met += 1
                    heapq.heappush(queue, (total, met, (ids, path), start, own + tail))
                _, at, own, ids = ways[0]
                path, tail = (ids, path), own + tail
            pieces: list[int] = []
            while path:
                pieces += path[0]
                path = path[1]
            found.append((-cost, tuple(pieces)))
        return found


class Segmenter:
    """Segments texts ``n`` ways; keeps the words already seen, up to a bound."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.searched: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    def learn(self, words: set[str]) -> None:
        """Finds the best segmentation of every word not known yet."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > _WORDS_KEPT:
            self.known.clear()
            self.searched.clear()
            new = words
        short = [word for word in new if len(word) <= _LONG_WORD]
        for i in range(0, len(short), 50_000):
            part = short[i : i + 50_000]
            self.known.update(zip(part, self.pieces.best(part), strict=True))
        for word in new:
            if len(word) > _LONG_WORD:
                (score, ids), *others = self.pieces.word(word, 2)
                self.known[word] = np.array(ids, "<i4").tobytes(), score, score - others[0][0] if others else math.inf

    def ways(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The word's ``n`` best segmentations, the one in ``known`` first."""
        if word not in self.searched:
            data, score, _ = self.known[word]
            ids = tuple(np.frombuffer(data, "<i4").tolist())
            others = [way for way in self.pieces.word(word, self.n) if way[1] != ids]
            self.searched[word] = [(score, ids), *others[: self.n - 1]]
        return self.searched[word]

    def segment(self, words: list[str]) -> tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """(ids, score, others) of a text's words, all of them known."""
        if not words:
            return np.zeros(0, "<i4"), 0.0, []
        parts, scores, losses = zip(*map(self.known.__getitem__, words), strict=True)
        total = math.fsum(scores)
        # A word can change in one of the n - 1 best others only if it is among the n - 1 that lose least.
        least = range(len(words)) if len(words) < self.n else np.argpartition(losses, self.n - 1)[: self.n - 1].tolist()
        loses = [i for i in least if losses[i] < math.inf]
        combined: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for i in loses:
            lost = [way[0] for way in self.ways(words[i])]
            combined = heapq.nsmallest(
                self.n, ((loss + lost[0] - s, (*changes, (i, k)) if k else changes) for loss, changes in combined for k, s in enumerate(lost))
            )
        starts = {i: sum(map(len, parts[:i])) // 4 for i in loses}
        others = [
            (total - loss, [(starts[i], len(parts[i]) // 4, self.ways(words[i])[k][1]) for i, k in sorted(changes)])
            for loss, changes in combined[1:]
        ]
        return np.frombuffer(b"".join(parts), "<i4"), total, others


@functools.lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


@functools.lru_cache(maxsize=2)
def load_segmenter(model: bytes, n: int) -> Segmenter:
    return Segmenter(load_pieces(model), n)


def segment(texts: list[str], model: bytes, n: int) -> Iterator[tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]]:
    """(ids, score, others) of each text: its best segmentation, and the next ``n - 1`` as (score, changes to it)."""
    segmenter = load_segmenter(model, n)
    split = [_WORD.findall(segmenter.pieces.model.normalize(text)) for text in texts]
    segmenter.learn(set().union(*split))
    return map(segmenter.segment, split)


def expand(ids: list[int], changes: list[tuple[int, int, tuple[int, ...]]]) -> list[int]:
    """The full ids of another segmentation, from the best one's and the changes to it."""
    out = list(ids)
    for start, length, new in reversed(changes):
        out[start : start + length] = new
    return out


def segment_documents(docs: DataFrame, model: bytes, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``n`` best segmentations of every whole text: doc_id, ids, score, others and text_sha256 (``SEGMENTED``).

    Null and empty texts have no ids, a score of 0 and no others.  There are
    fewer than ``n - 1`` others where a text has no more segmentations.
    text_sha256 is the digest of the text that the ids decode to.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_pieces(model).model.decode
        for ids, texts in text_slices(batches):
            rows = []
            for doc, (best, score, others) in zip(ids, segment([text or "" for text in texts], model, n), strict=True):
                changed = [{"score": s, "changes": [dict(zip(("start", "length", "ids"), c, strict=True)) for c in cs]} for s, cs in others]
                text = decode(best.tolist()) if len(best) else ""
                rows.append((doc, best, score, changed, hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _KIND, strict=True)], schema=_KIND)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(cut, SEGMENTED)


def decode_documents(segmented: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from doc_id and ids: the text as the vocabulary's normaliser left it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            texts = [pieces.model.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return segmented.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")
