"""Byte-pair encoding against the tokenizer library, on texts made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermill.llm import byte_pairs, textscan

PARTS = ["a", "B", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "don", "1", "٣", "é", "訂", "😀", "\xa0", "　", "!", "..", "<|endoftext|>", "<|endof", "\x1c", "́", "the", "'S"]


def test_ids_and_texts_equal_those_of_the_library(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)] + ["x" * 70_000, "ab" * 9000, ""]
    rows = [*enumerate(texts), (9999, None), (None, "no id"), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS word").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MODEL_FILE))
    want = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows)
    got = byte_pairs.decode_texts(byte_pairs.encode_texts(docs)).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got) == want
    assert byte_pairs.decode_texts(byte_pairs.encode_texts(docs.limit(0))).count() == 0


def test_lexicon_finds_its_words_only_and_shares_their_ends():
    words = {w.encode(): [k, k + 1] for k, w in enumerate(["talking", "walking", "talks", "walks", "a", "é", "talk"])}
    data = byte_pairs.compile_lexicon(words)
    lexicon = byte_pairs.Lexicon(data)
    tried = [*words, b"walk", b"walkings", b"", b"b", b"a" * 99]
    ends = np.cumsum([len(w) for w in tried])
    found = lexicon.find(np.frombuffer(b"".join(tried), np.uint8), np.concatenate(([0], ends[:-1])), ends)
    assert [lexicon.ids[lexicon.first[n] : lexicon.first[n + 1]].tolist() if n >= 0 else None for n in found] == [*words.values(), *[None] * 5]
    assert len(lexicon.final) < len({w[:k] for w in words for k in range(len(w) + 1)})


def test_words_keep_the_space_before_them():
    own = byte_pairs.load_vocabulary()
    texts = next(textscan.slices(pa.array(["Don't stop  now,\n it's 12 o'clock"])))[2]
    starts, ends = own.split(texts)
    assert b"|".join(texts.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)) == b"Don|'t| stop| | now|,|\n| it|'s| 12| o|'|clock"
