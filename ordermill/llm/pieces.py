"""N-best SentencePiece segmentation, and decoding, with a given piece model.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives the
best score of every prefix.  A backward A* search from the end uses these scores as
its estimate; since they are exact, segmentations leave the queue from best to worst.

No piece reaches from a word into the next, so a text's lattice is a chain of small
ones.  The forward pass runs over all new words of a batch at once, and also tells what
a word loses by its second-best segmentation.  Only the N - 1 words of a text that lose
least can differ among its N best segmentations, so the backward search runs on these.

Every byte is a piece too, with the worst score, hence every text decodes to itself.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textscan
from ordermill.llm.common import bound_batches

SPACE = "▁"  # how piece models write a space
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose segmentations a worker remembers.
REMEMBERED = 300_000
#: Longer words are segmented one by one.
LONG_WORD = 40

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Kinds of characters by first byte: spaces, breaks, Latin letters (to U+024F), others, and the further bytes of a character.
BLANK, BREAK, LETTER, OTHER, INSIDE = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[32], KINDS[[9, 10]] = BLANK, BREAK
KINDS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = LETTER
KINDS[0x80:0xC0] = INSIDE


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: runs of one kind of character with the spaces before them; a break stands alone."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    chars = np.flatnonzero((KINDS[data] != INSIDE) | edge[:-1])
    kind = KINDS[data[chars]]
    new = np.ones(len(chars), bool)
    new[1:] = ((kind[1:] != kind[:-1]) & (kind[:-1] != BLANK)) | (kind[1:] == BREAK) | (kind[:-1] == BREAK)
    return chars[new | edge[chars]]


class PieceTable:
    """Pieces with scores, as plain data that is sent to workers once."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int], texts: list[bytes]):
        for text in pieces:
            if len(word_starts(np.frombuffer(text, np.uint8), np.array([0]))) > 1:
                raise ValueError(f"piece {text!r} reaches across words")
        worst = min(score for _, score in pieces.values()) - 10
        self.pieces = {bytes([b]): (i, worst) for b, i in enumerate(byte_ids)} | pieces
        self.texts = texts
        self.longest = max(map(len, self.pieces))

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a SentencePiece model that has byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.vocab_size())
        scores = [model.get_score(i) for i in numbers]
        # A merge-based model has ranks for scores; by Zipf's law they tell log probabilities.
        ranked = all(s == int(s) for s in scores)
        texts, pieces, byte_ids = [b""] * len(scores), {}, [0] * 256
        for i in numbers:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                byte_ids[value], texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
                pieces[texts[i]] = (i, -math.log(10 - scores[i]) if ranked else scores[i])
        if len(set(byte_ids)) < 256:
            raise ValueError(f"{path} lacks byte pieces")
        return cls(pieces, byte_ids, texts)

    def forward(self, word: bytes) -> tuple[list[float], float, list[int]]:
        """Best score of each prefix, the second-best of the whole word, and the best ids."""
        best, second, back = [0.0], [-math.inf], [(0, 0)]
        for j in range(1, len(word) + 1):
            ways = []
            for i in range(max(0, j - self.longest), j):
                if piece := self.pieces.get(word[i:j]):
                    ways += [(best[i] + piece[1], i, piece[0]), (second[i] + piece[1], -1, -1)]
            ways.sort(reverse=True)
            best.append(ways[0][0])
            second.append(ways[1][0])
            back.append(ways[0][1:])
        ids, at = [], len(word)
        while at:
            at, number = back[at]
            ids.append(number)
        return best, second[-1], ids[::-1]

    def n_best(self, word: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``word`` with their scores, best first."""
        best = self.forward(word)[0]
        queue, out, order = [(-best[-1], 0, len(word), 0.0, None)], [], 0
        while queue and len(out) < n:
            _, _, at, after, path = heapq.heappop(queue)
            if not at:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                out.append((after, ids))
                continue
            for i in range(max(0, at - self.longest), at):
                if piece := self.pieces.get(word[i:at]):
                    order += 1
                    heapq.heappush(queue, (-(best[i] + piece[1] + after), order, i, after + piece[1], (piece[0], path)))
        return out


class Encoder:
    """Segments batches of texts and remembers words: where their ids are, best score and least loss."""

    def __init__(self, table: PieceTable, n: int):
        self.table, self.n = table, n
        self.powers = np.array([pow(int(_BASE), k, 1 << 64) for k in range(LONG_WORD + 1)], np.uint64)
        hashes = np.array([self._hash(text) for text in table.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.numbers = np.array([i for i, _ in table.pieces.values()], np.int32)[order]
        self.scores = np.array([s for _, s in table.pieces.values()])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
        self.lengths = sorted({len(t) for t in table.pieces})
        self._forget()

    @staticmethod
    def _hash(text: bytes) -> int:
        code = 0
        for b in text:
            code = (code * int(_BASE) + b + 1) % (1 << 64)
        return code

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.options: dict[bytes, list] = {}
        self.first, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.best, self.loss = np.empty(0), np.empty(0)

    def _forward_many(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``PieceTable.forward`` for words of one length, the rows of a byte matrix."""
        n, size = words.shape
        sums = np.zeros((size + 1, n), np.uint64)
        for j in range(size):
            sums[j + 1] = sums[j] * _BASE + words[:, j] + np.uint64(1)
        best, second = np.full((size + 1, n), -np.inf), np.full((size + 1, n), -np.inf)
        step, number = np.zeros((size + 1, n), np.int64), np.zeros((size + 1, n), np.int32)
        best[0] = 0
        for j in range(1, size + 1):
            for length in self.lengths:
                if length > j:
                    break
                codes = sums[j] - sums[j - length] * self.powers[length]
                rows = np.flatnonzero(self.maybe[(codes >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.hashes, codes[rows]), len(self.hashes) - 1)
                fits = self.hashes[at] == codes[rows]
                rows, at = rows[fits], at[fits]
                score = best[j - length, rows] + self.scores[at]
                old = best[j, rows]
                better = score > old
                second[j, rows] = np.maximum(np.minimum(score, old), np.maximum(second[j, rows], second[j - length, rows] + self.scores[at]))
                rows = rows[better]
                best[j, rows], step[j, rows], number[j, rows] = score[better], length, self.numbers[at[better]]
        at, each, ids = np.full(n, size), np.arange(n), []
        while at.any():
            ids.append(np.where(at > 0, number[at, each], -1))
            at = at - step[at, each]
        ids = np.stack(ids[::-1], axis=1)
        return best[size], best[size] - second[size], ids[ids >= 0], (ids >= 0).sum(axis=1)

    def _learn(self, data: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Segment new words and remember them."""
        if len(self.known) > REMEMBERED or len(self.options) > REMEMBERED // 10:
            self._forget()
        new = np.flatnonzero([c not in self.known for c in codes.tolist()])
        found = []
        sizes = ends[new] - starts[new]
        for size in np.unique(sizes[sizes <= LONG_WORD]).tolist():
            own = new[sizes == size]
            found.append((own, *self._forward_many(data[starts[own][:, None] + np.arange(size)])))
        for k in new[sizes > LONG_WORD].tolist():
            best, second, ids = self.table.forward(data[starts[k] : ends[k]].tobytes())
            found.append(([k], [best[-1]], [best[-1] - second], ids, [len(ids)]))
        if not found:
            return
        own, best, loss, ids, sizes = (np.concatenate([f[k] for f in found]) for k in range(5))
        self.known.update(zip(codes[own].tolist(), range(len(self.best), len(self.best) + len(own)), strict=True))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(sizes)))
        self.best, self.loss = np.concatenate((self.best, best)), np.concatenate((self.loss, loss))
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))

    def encode(self, texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        """Ids of the best segmentations, where each text's begin, and the N best as a score and the changes to it.

        Texts begin with the space that stands before a first word; an empty text has none.
        """
        data = texts.data
        starts = word_starts(data, texts.offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        codes, some, which = np.unique(textscan.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self._learn(data, codes, starts[some], ends[some])
        entry = np.fromiter(map(self.known.__getitem__, codes.tolist()), np.int64, len(codes))[which]

        sizes = self.first[entry + 1] - self.first[entry]
        begins = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.first[entry] - begins[:-1], sizes) + np.arange(begins[-1])]
        scores, losses = np.concatenate(([0], np.cumsum(self.best[entry]))), self.loss[entry]
        first = np.searchsorted(starts, texts.offsets)
        ranked = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            few = range(a, b)
            if b - a >= self.n:
                few = sorted((a + np.argpartition(losses[a:b], self.n - 1)[: self.n - 1]).tolist())
            top = [(0.0, ())] if b > a else []
            for k in few:
                word = data[starts[k] : ends[k]].tobytes()
                if word not in self.options:
                    self.options[word] = self.table.n_best(word, self.n)
                options = self.options[word]
                top = sorted((loss + options[0][0] - score, changes + (((k, other),) if rank else ()))
                             for loss, changes in top for rank, (score, other) in enumerate(options))[: self.n]
            ranked.append([{"score": float(scores[b] - scores[a] - loss), "changes": [
                {"at": int(begins[k] - begins[a]), "n": int(sizes[k]), "ids": other} for k, other in changes]} for loss, changes in top])
        return ids, begins[first], ranked


def apply_changes(ids: list[int], changes: list[dict]) -> list[int]:
    """The ids of another of the N best segmentations; ``changes`` are in order of position."""
    out = list(ids)
    for change in reversed(changes):
        out[change["at"] : change["at"] + change["n"]] = change["ids"]
    return out


def decode(table: PieceTable, ids: list[int]) -> str:
    """The text that ids stand for, without the space put before the first word."""
    return b"".join(map(table.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_path: str | None = None, n_best: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segment whole texts: ``id_col, n_tokens, ids, best, same`` per row.

    ``best`` lists the ``n_best`` best segmentations, each with its ``score`` and its
    ``changes`` to ``ids``, the best one.  ``same`` tells whether the ids decode to the
    very text.  Null and empty texts have no ids and an empty list.  Repeated rows give
    repeated results; an empty table gives none.  ``model_path`` defaults to the model in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    bound_batches(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(  # as large as the vocabulary, whatever the corpus
        PieceTable.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    ways = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(
        pa.struct([("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value, n_best)  # gone with the task, so that workers give its memory back
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            for begin, end, part in textscan.slices(spaced):
                ids, first, best = encoder.encode(part)
                same = [decode(encoder.table, ids[a:b].tolist()) == t for a, b, t in zip(
                    first[:-1].tolist(), first[1:].tolist(), texts.slice(begin, end - begin).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids)), pa.array(best, ways), pa.array(same)],
                    names=[id_col, "n_tokens", "ids", "best", "same"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        encode, f"`{id_col}` {id_type}, n_tokens bigint, ids array<int>, "
        "best array<struct<score:double,changes:array<struct<at:int,n:int,ids:array<int>>>>>, same boolean")
