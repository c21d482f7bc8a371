"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The corpus' frequent words and their ids are compiled into a minimal acyclic transducer:
words that end alike share states, and every arc has a number to add up.  A word's sum is
its place in the list of ids.  The lexicon is one file that each executor fetches once and
its workers map into memory.  Words that it lacks are merged pair by pair, so ids are
those of the tokenizer whatever the lexicon holds.

A batch is cut into words as one byte buffer, and each distinct word is looked up once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textscan
from ordermill.session import bound_batches, filesystem, work_dir

MODEL_FILE = "byte_bpe_50k.json"
#: Words in the lexicon, and the bytes of the longest; others are merged when they are met.
LEXICON_WORDS, LONGEST = 50_000, 64
#: A task reports the words that make up at least one in so many of its own; rarer ones are not worth a place.
ONE_IN = 200_000
#: A task forgets rare words when it has counted so many distinct ones, and merged words when it remembers so many.
COUNTED, REMEMBERED = 200_000, 150_000

LETTER, NUMBER, BLANK, OTHER = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def character_kinds() -> np.ndarray:
    """Kind of every code point.

    Which ones are letters, numbers or white space depends on the Unicode version, so the
    splitter that comes with the tokenizer is asked: it joins characters of one kind.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    kinds = np.full(0x110000, BLANK, np.uint8)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for low in range(0, 0x110000, 0x800):
        if 0xD800 <= low < 0xE000:
            continue  # surrogates are no characters
        for _, (begin, end) in split("".join(map(chr, range(low, low + 0x800)))):
            for kind, mate in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
                if len(split(mate + chr(low + end - 1))) == 1:
                    kinds[low + begin : low + end] = kind
    kinds[32] = BLANK  # a space goes with what follows it
    return kinds


class Vocabulary:
    """A tokenizer's ids and merges as plain data; its size doesn't depend on the corpus."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        # Files write the bytes that can't be printed as characters from U+0100 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}
        numbers = model["model"]["vocab"]
        self.added = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        self.texts = [b""] * (1 + max([*numbers.values(), *self.added.values()]))
        for text, number in numbers.items():
            self.texts[number] = bytes(map(byte_of.__getitem__, text))
        for text, number in self.added.items():
            self.texts[number] = text
        self.bytes = {self.texts[n][0]: n for n in numbers.values() if len(self.texts[n]) == 1}
        self.merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[numbers[left], numbers[right]] = (rank, numbers[left + right])
        self.kinds = character_kinds()

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: of all neighbours the pair with the least rank is merged, the leftmost first."""
        if word in self.added:
            return [self.added[word]]
        ids = [self.bytes[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], k) for k, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, new, k = heapq.heappop(queue)
            other = after[k]
            if ids[k] < 0 or other == len(ids) or self.merges.get((ids[k], ids[other]), (0, -1))[1] != new:
                continue  # one of the two was merged before
            ids[k], ids[other] = new, -1
            after[k] = after[other]
            if after[k] < len(ids):
                before[after[k]] = k
                if found := self.merges.get((new, ids[after[k]])):
                    heapq.heappush(queue, (*found, k))
            if before[k] >= 0 and (found := self.merges.get((ids[before[k]], new))):
                heapq.heappush(queue, (*found, before[k]))
        return [i for i in ids if i >= 0]

    def split(self, texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of words: runs of one kind with the space before them, contractions, and white space."""
        data, bounds, whole = texts.data, texts.offsets, []
        raw = data.tobytes()
        if any(token in raw for token in self.added):
            pattern = b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True))
            for low, high in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True):
                whole += [m.span() for m in re.compile(pattern).finditer(raw, low, high)]
            bounds = np.unique(np.concatenate((bounds, np.array(whole, np.int64).ravel())))
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        n = len(chars)
        first = data[chars]
        code = first.astype(np.int32)
        for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
            some = np.flatnonzero((first >= low) & ((first < low + (0x20 >> (size - 2))) if size < 4 else True))
            value = (first[some] & mask).astype(np.int32)
            for k in range(1, size):
                value = (value << 6) | (data[chars[some] + k] & 0x3F)
            code[some] = value
        kind, border = self.kinds[code], edge[chars]
        start = border.copy()
        start[1:] |= kind[1:] != kind[:-1]
        # Of white space before a word, the last character stands alone; if it is a space, it goes with the word.
        last = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~border[1:]) if n else np.empty(0, np.int64)
        start[last] = True
        start[last[code[last] == 32] + 1] = False
        quotes = np.flatnonzero(start & (code == 39))
        ahead = np.concatenate((code, [0, 0, 0]))
        beyond = np.concatenate((border, [True, True, True]))
        for form in CONTRACTIONS:
            fits = np.ones(len(quotes), bool)
            for k, letter in enumerate(form[1:], 1):
                fits &= (ahead[quotes + k] == ord(letter)) & ~beyond[quotes + k]
            at = quotes[fits]
            start[at + 1] = False
            at = at[at + len(form) < n] + len(form)
            start[at] = True
        starts = chars[start]
        if whole:
            begins, ends = np.array(whole).T
            inside = np.searchsorted(begins, starts, "right") - 1
            starts = starts[(inside < 0) | (starts == begins[inside]) | (starts >= ends[inside])]
        return starts, np.append(starts[1:], len(data))[: len(starts)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer as one array of 32-bit numbers: sizes, arcs, final states, and the ids of each word."""
    words = sorted(entries)
    states: dict[tuple, int] = {}
    held: list[int] = []  # words that can be read from a state on

    def state(low: int, high: int, depth: int) -> int:
        """The state from which the rests of ``words[low:high]`` are read, the same one for equal rests."""
        final = low < high and len(words[low]) == depth
        at, arcs = low + final, []
        while at < high:
            end = at + 1
            while end < high and words[end][depth] == words[at][depth]:
                end += 1
            arcs.append((words[at][depth], state(at, end, depth + 1), at - low))
            at = end
        key = (final, tuple(arcs))
        if key not in states:
            states[key] = len(states)
            held.append(high - low)
        return states[key]

    root = state(0, len(words), 0)
    arcs = sorted((number * 256 + byte, to, skip) for (_, own), number in states.items() for byte, to, skip in own)
    arcs = np.array(arcs, np.int32).reshape(-1, 3)
    first = np.cumsum([0, *(len(entries[w]) for w in words)])
    parts = [[root, len(arcs), len(states), len(words)], *arcs.T, [final for final, _ in states], first, [i for w in words for i in entries[w]]]
    return np.concatenate([np.asarray(p, np.int32) for p in parts])


class Lexicon:
    """Looks words up in a compiled lexicon, which may be a file mapped into memory."""

    def __init__(self, data: np.ndarray):
        self.root, n_arcs, n_states, n_words = data[:4].tolist()
        self.arcs, self.to, self.skip, self.final, self.first, self.ids = np.split(
            data[4:], np.cumsum([n_arcs, n_arcs, n_arcs, n_states, n_words + 1]))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for those that the lexicon lacks."""
        state, number = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        rows = np.arange(len(starts)) if len(self.arcs) else np.empty(0, np.int64)
        number[ends - starts > (LONGEST if len(self.arcs) else -1)] = -1
        rows = rows[number[rows] >= 0]
        for k in range(LONGEST):
            rows = rows[starts[rows] + k < ends[rows]]
            if not rows.size:
                break
            key = state[rows] * 256 + data[starts[rows] + k]
            at = np.minimum(np.searchsorted(self.arcs, key.astype(np.int32)), len(self.arcs) - 1)
            known = self.arcs[at] == key
            number[rows[~known]] = -1
            rows, at = rows[known], at[known]
            state[rows] = self.to[at]
            number[rows] += self.skip[at]
        number[(number >= 0) & (self.final[state] == 0)] = -1
        return number


def frequent_words(docs: DataFrame, vocabulary, text_col: str = "text", most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, at most ``most`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        total = 0
        for batch in batches:
            for _, _, texts in textscan.slices(batch.column(0)):
                starts, ends = vocabulary.value.split(texts)
                total += len(starts)
                short = ends - starts <= LONGEST
                starts, ends = starts[short], ends[short]
                _, some, times = np.unique(textscan.span_hashes(texts.data, starts, ends), return_index=True, return_counts=True)
                raw = texts.data.tobytes()
                for a, b, n in zip(starts[some].tolist(), ends[some].tolist(), times.tolist(), strict=True):
                    counts[raw[a:b]] = counts.get(raw[a:b], 0) + n
                if len(counts) > COUNTED:
                    counts = {w: n for w, n in counts.items() if n * ONE_IN >= total}
        some = {w: n for w, n in counts.items() if n * ONE_IN >= total}
        yield pa.RecordBatch.from_arrays([pa.array(some.keys(), pa.binary()), pa.array(some.values(), pa.int64())], names=["word", "n"])

    top = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [bytes(r["word"]) for r in top.collect()]


def encode_texts(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: ``id_col, ids`` per row, with the ids that the tokenizer file stands for.

    ``ids`` is packed as training jobs read it: little-endian 32-bit numbers without a gap.

    Special tokens are recognised in texts, and none are added.  Null and empty texts have
    no ids.  A text of any length is encoded whole.  Repeated rows give repeated results,
    an empty table none; other columns are ignored.  ``model_path`` is a ``tokenizer.json`` of a
    byte-level BPE model; it defaults to one in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(model_path))
    words = frequent_words(docs, vocabulary, text_col)
    # The executors fetch the file from the shared folder, also those that join later.
    name, folder = f"lexicon-{uuid.uuid4().hex}.bin", work_dir(spark, "lexicon")
    store, path = filesystem(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(compile_lexicon({w: vocabulary.value.merge(w) for w in words}).tobytes())
    spark.sparkContext.addFile(f"{folder}/{name}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        lexicon = Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r"))
        merged: dict[bytes, list[int]] = {}
        for batch in batches:
            for begin, end, texts in textscan.slices(batch.column(1)):
                starts, ends = own.split(texts)
                _, some, which = np.unique(textscan.span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
                number = lexicon.find(texts.data, starts[some], ends[some])
                new, extra = np.flatnonzero(number < 0), []
                if len(merged) > REMEMBERED:
                    merged = {}
                for a, b in zip(starts[some[new]].tolist(), ends[some[new]].tolist(), strict=True):
                    word = texts.data[a:b].tobytes()
                    if word not in merged:
                        merged[word] = own.merge(word)
                    extra.append(merged[word])
                # Ids of the slice's distinct words: where they begin in the lexicon's list, or after it.
                size, at = lexicon.first[number + 1] - lexicon.first[number], lexicon.first[number].astype(np.int64)
                size[new] = [len(x) for x in extra]
                at[new] = len(lexicon.ids) + np.cumsum([0, *size[new]])[:-1]
                flat = np.concatenate((lexicon.ids, np.array([i for x in extra for i in x], np.int32)))
                sizes = size[which].astype(np.int64)
                begins = np.concatenate(([0], np.cumsum(sizes)))
                ids = flat[np.repeat(at[which] - begins[:-1], sizes) + np.arange(begins[-1])]
                first = 4 * begins[np.searchsorted(starts, texts.offsets)]
                packed = [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.Array.from_buffers(pa.large_binary(), end - begin, packed).cast(pa.binary())], names=[id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, f"`{id_col}` {id_type}, ids binary")


def decode_texts(encoded: DataFrame, model_path: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Turn ids back into texts: ``id_col, ids, text`` per row.  Null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.value.decode(np.frombuffer(ids.as_buffer() or b"", "<u4")) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_col, "ids", "text"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {id_type}, ids binary, text string")


@cache
def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    return Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
