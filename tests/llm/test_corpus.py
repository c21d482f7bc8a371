"""Corpus operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import (
    chat_roles, decontaminate, katz, licenses, near_duplicates, personal_data, pieces, quality, warc, weak_labels,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
#: Made-up texts: null, empty, blank, one word, odd white space, non-Latin, and repeated rows.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "a\x0bb\x0cc  d\r\ne"), (6, "訂單 ü ñ 😀 ▁x"), (6, "訂單 ü ñ 😀 ▁x"), (None, "no id here"), (None, None)]


def docs(spark, rows):
    """A documents table with an extra column whose name operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("slots", F.lit(1)).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    rows = list(ODD)
    for g in range(12):
        base = prose(g, rng.choice([3, 12, 60, 300])).split()
        for k in range(rng.choice([1, 2, 9])):
            words = [w if rng.random() > 0.012 * k else "new" for w in base]
            rows.append((100 + len(rows), " ".join(words).replace("a", "A")))

    def shingles(text):
        w = WORD.findall(lower(text))
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    named = [(i, shingles(t)) for i, t in rows if i is not None]
    label = {i: i for i, _ in named}
    for _ in named:
        for i, a in named:
            for j, b in named:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs(spark, rows), 3, 85).filter("doc_id IS NOT NULL").collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in named}
    stay = near_duplicates.drop_near_duplicates(docs(spark, rows), 3, 85)
    assert stay.columns == ["doc_id", "text", "id", "slots"]
    assert Counter(r.doc_id for r in stay.filter("doc_id IS NOT NULL").collect()) == Counter({i for i in label if label[i] == i})


def test_no_pair_is_lost_among_documents_with_common_text(spark):
    common, rows = prose(1, 600), []
    for k in range(300):
        both = prose(3000 + k, 44)
        rows += [(2 * k + j, f"{common} {both} {prose(5000 + 2 * k + j, 46)}") for j in (0, 1)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs(spark, rows), 3, 85).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_template_pages_too_different_to_link_are_not_paired(spark, monkeypatch):
    compared = []
    confirm = near_duplicates._confirm
    monkeypatch.setattr(near_duplicates, "_confirm", lambda pairs, *a: compared.append(pairs.count()) or confirm(pairs, *a))
    common = prose(1, 400)
    for n in (100, 200):
        compared.append("|")
        rows = [(k, f"{common} {prose(9000 + k, 42)}") for k in range(n)]
        assert near_duplicates.near_duplicates(docs(spark, rows), 3, 85).filter("kept").count() == n
    few, many = (sum(map(int, part.split())) for part in " ".join(map(str, compared)).split("|")[1:])
    assert many <= 3 * few < 100 * 99 / 2


STAGES = {
    "quality": quality.keep_good, "near": near_duplicates.drop_near_duplicates, "personal": personal_data.redact,
    "benchmark": lambda d: decontaminate.drop_contaminated(d, d.limit(0).withColumn("item_id", F.lit(1))),
}


@pytest.mark.parametrize("name", STAGES)
def test_columns_named_like_helpers_are_kept(spark, name):
    own = {c: k for k, c in enumerate(["row", "id", "code", "label", "_text", "_quality", "_spans", "_found", "_counts", "_kept", "_new", "_votes", "_base", "a b", "x.y"])}
    table = spark.createDataFrame([(k, prose(k, 60) + ".") for k in range(30)], "doc_id long, text string").select("*", *(F.lit(v).alias(c) for c, v in own.items()))
    out = STAGES[name](table)
    assert out.columns == table.columns
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, table.collect()))


def test_quality_counts_equal_plain_ones_and_votes_decide(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["ab ", "AB\n", "#", "|", "é", "\n", "c d e f g h i j\n"], k=rng.randint(0, 60))) for _ in range(300)]
    rows = list(enumerate(texts))
    judged = {r.doc_id: r for r in quality.judge_quality(docs(spark, rows)).collect()}
    for i, text in rows:
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        want = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]
        assert list(judged[i]._counts)[:5] == want
    good = [(k, prose(k, 80) + ".") for k in range(200)]
    junk = [(200 + k, " ".join(w + "***" for w in prose(k, 60).split())) for k in range(30)]
    kept = quality.keep_good(docs(spark, good + junk))
    assert kept.columns == ["doc_id", "text", "id", "slots"]
    assert {r.doc_id for r in kept.collect()} == set(range(200))


def test_labelers_reliabilities_are_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.7
    right = [0.95, 0.8, 0.7]
    votes = np.stack([np.where(rng.random(len(truth)) < 0.3, 2, np.where(rng.random(len(truth)) < p, ~truth, truth)) for p in right], axis=1).astype(int)
    seen, weight = np.unique(votes, axis=0, return_counts=True)
    share, rates = weak_labels.estimate(seen, weight.astype(float), 0.1 + 0.8 * ((seen == 0).sum(1) > (seen == 1).sum(1)))
    assert abs(share - 0.7) < 0.05
    for rate, p in zip(rates, right, strict=True):
        assert abs(rate[0, 0] / (rate[0, 0] + rate[0, 1]) - p) < 0.05


def test_personal_spans_equal_plain_patterns():
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": "[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def plain(text):
        for kind, rule in rules.items():
            for m in re.finditer(rule, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))) or (kind == "phone" and 8 <= len(digits) <= 15)
                        or (kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits))):
                    yield f"{kind}:{m.start()}:{m.end()}"

    rng = random.Random(6)
    for _ in range(5000):  # made-up fragments
        text = "".join(rng.choices(["a", "@", ".", "1", "4", "255", "+", "-", " ", "_", "b.c", "é", "4111111111111111", "("], k=rng.randint(0, 24)))
        assert personal_data.find_spans(text)[0] == ",".join(plain(text))


def test_personal_data_is_redacted_and_secrets_are_learnt(spark):
    # The addresses, numbers and tokens are made up for the test.
    rows = [(k, f"{prose(k, 9)} token = \"{hashlib.sha1(bytes([k])).hexdigest()}\" ok") for k in range(60)]
    rows += [(100 + k, prose(k, 12)) for k in range(60)] + [(200, "write to a.b@example.com or +1 (202) 555-0134.")]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs(spark, rows)).collect()}
    assert clean[200] == "write to <email> or <phone>."
    assert all('token = "<secret>" ok' in clean[k] for k in range(60))
    assert all(clean[i] == t for i, t in rows if 100 <= i < 200)


def test_numbers_grouped_by_spaces_are_redacted(spark):
    # The numbers are made up for the test.
    numbers = ["555 123 4567", "3782 822463 10005", "123-45-6789"]
    rows = [(k, f"{prose(k, 5)} my card or phone: {numbers[k % 3]} {prose(k, 3)}") for k in range(90)] + [(100 + k, prose(k, 12)) for k in range(30)]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs(spark, rows)).collect()}
    assert clean == {i: t.replace(numbers[i % 3], "<number>") for i, t in rows}


@pytest.mark.parametrize("text, want", [
    ("room 12 555 123 4567 now", ["555 123 4567"]), ("2024 378282246310005", ["378282246310005"]), ("id 1234 5678 90", ["1234 5678 90"]),
    ("10.0.0.1 1234567", ["1234567"]), ("2024 1234567abcdefabcdefabcdef", ["1234567abcdefabcdefabcdef"])])
def test_a_number_is_a_candidate_beside_others(text, want):
    assert [text[c["start"] : c["end"]] for c in personal_data.find_spans(text)[1]] == want


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [(k, prose(1000 + k, 30)) for k in range(20)] + [(50, "just six short words of text"), (51, None)]
    rows = [(k, prose(k, 40)) for k in range(20)]
    for k, text in items[:20]:
        words = text.upper().split()
        words[7] = words[19] = "other"
        rows.append((100 + k, f"{prose(k, 33)} {' '.join(words)} {prose(k + 1, 5)}"))
    rows.append((200, "well: just six short words of text and more"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item): r for r in decontaminate.contaminated(docs(spark, [*rows, (300, "just six short words of text")]), benchmark).collect()}
    assert set(found) == {(100 + k, k) for k in range(20)} | {(300, 50), (200, 50)}
    assert (found[105, 5].first_word, found[105, 5].n_words, found[105, 5].n_equal) == (33, 30, 28)
    assert decontaminate.drop_contaminated(docs(spark, rows), benchmark).count() == 20


def test_no_item_with_a_fifth_of_its_words_replaced_is_missed(spark):
    rng = random.Random(8)
    items = [(k, prose(2000 + k, rng.choice([5, 9, 12, 15, 20, 30, 61]))) for k in range(60)]
    rows = []
    for k, text in items * 5:
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 5):
            words[at] = "other"
        rows.append((len(rows), f"{prose(k, 20)} {' '.join(words)} {prose(k + 1, 5)}"))
    found = decontaminate.contaminated(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item) for r in found) == [(i, i % 60) for i, _ in rows]
    assert all(r.n_equal == len(items[r.item][1].split()) - len(items[r.item][1].split()) // 5 for r in found)


def test_every_licence_sentence_is_found_however_it_is_wrapped(spark):
    rows, want = [], {}
    for name, sentence in licenses.SENTENCES.items():
        words = sentence.split()
        for text in (sentence, "\n".join(words), *(" ".join(words[:k]) + "\n * " + " ".join(words[k:]) for k in range(1, len(words)))):
            want[len(rows)] = [name]
            rows.append((len(rows), f"/* Some program.\n * {text}\n\n */ int main"))
    want[len(rows)] = []
    rows.append((len(rows), "Nothing here was ever licensed under the MIT License."))
    got = {r.doc_id: r for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert {i: r._sentences for i, r in got.items()} == want
    alone = {parts[0]: name for name, parts in reversed(licenses.RULES) if len(parts) == 1}
    assert all(got[i]._licenses == [alone[n[0]]] for i, n in want.items() if n and n[0] in alone)


def test_licences_follow_the_order_of_rules(spark):
    s = licenses.SENTENCES
    bsd = "\n * ".join(["/*", s["GrantBSD"], "1. " + s["SourceBSD"], "2. " + s["BinaryBSD"]])
    rows = [(1, f"Some text.\n{s['NameApache2']}"), (2, bsd), (3, f"{bsd}\n * 3. {s['EndorseBSD']}"),
            (4, s["GrantMIT"].replace("rights to use", "rights\nto use") + "\n\n" + s["NoticeMIT"]), (5, s["NoticeMIT"] + " " + s["GrantMIT"]),
            (6, f"{s['NameMIT']} {s['NameGPL3']}"), (7, "no licence here"), (8, None)]
    got = {r.doc_id: (r._licenses, r._sentences) for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert {i: g[0] for i, g in got.items()} == {
        1: ["Apache-2.0"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: ["MIT"], 5: [], 6: ["MIT", "GPL-3.0-only"], 7: [], 8: []}
    assert got[5][1] == ["NoticeMIT", "GrantMIT"]


def test_pages_read_back_from_the_archive(spark, tmp_path):
    long = "<p>" + "ü" * 600 + "\r\n\r\n</p>"
    rows = [(1, "http://a/ü x", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "http://f\r\nX: y", ""), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archive(pages, str(tmp_path / "archive"))
    got = {r.page: r for r in warc.read_archive(index, str(tmp_path / "archive")).collect()}
    for page, _, html in rows:
        r, data = got[str(page) if page else None], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        again = html == long and page != 2
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "2", None) if again else ("response", None, data))
    assert warc.read_archive(index.filter("page = '3'"), str(tmp_path / "archive")).count() == 1


def test_pieces_match_every_segmentation(spark):
    table = pieces.PieceTable.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))

    def every(word):
        if not word:
            yield 0.0, ()
        for k in range(1, len(word) + 1):
            if word[:k] in table.pieces:
                number, score = table.pieces[word[:k]]
                yield from ((score + s, (number, *ids)) for s, ids in every(word[k:]))

    rows = [*ODD, (7, "the order of"), (8, "x" * 90 + " \n\n  end "), (9, "don't stop_here, (now)")]
    got = {r.doc_id: r for r in pieces.encode_texts(docs(spark, rows)).collect()}
    for i, text in (r for r in rows if r[0]):
        assert got[i].same
        ways = [pieces.apply_changes(got[i].ids, w.changes) for w in got[i].best]
        assert all(pieces.decode(table, w) == text for w in ways) and (not text or ways[0] == got[i].ids)
    best = sorted(every(b" the order of"), reverse=True)[:3]
    assert [round(s, 6) for s, _ in best] == [round(w.score, 6) for w in got[7].best]


def test_katz_scores_equal_plain_ones_and_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 40)
    rows = [(i, " ".join(f"{'Ab' if (i * k) % 3 else 'cD'}{(i * k * k) % 7}" for k in range(i % 13))) for i in range(60)] + [(61, "new words here"), (None, None), (3, "")]
    tokens = {n: [*WORD.findall(lower(t)), "</>"] for n, (_, t) in enumerate(rows)}
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    train = [tokens[n] for n in tokens if not held[n]]
    one, two = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["</>", *t], t, strict=False))
    total = sum(one.values())
    keep = [katz.discounts(np.array([sum(v == r for v in c.values()) for r in range(1, 7)])) for c in (one, two)]
    word = {w: keep[0][min(c, 6)] * c / (total + 0.5) for w, c in one.items()}
    unknown = 1 - sum(word.values())

    def pair(h, w):
        return keep[1][min(two[h, w], 6)] * two[h, w] / (one[h] + 0.5)

    def chance(w, h):
        if two[h, w]:
            return pair(h, w)
        seen = [x for x in one if two[h, x]]
        return (1 - sum(pair(h, x) for x in seen)) / (1 - sum(word[x] for x in seen)) * word.get(w, unknown)

    for h in one:
        assert math.isclose(sum(chance(w, h) for w in [*one, "?"]), 1)
    want = sorted((str(i), held[n], len(tokens[n]), round(sum(math.log10(chance(w, h)) for h, w in zip(["</>", *tokens[n]], tokens[n], strict=False)), 6),
                   round(sum(math.log10((one[w] + 0.5) / (total + 0.5 * (len(one) + 1))) for w in tokens[n]), 6)) for n, (i, _) in enumerate(rows))
    got = sorted((str(r.doc_id), r.held_out, r.n_tokens, round(r.score, 6), round(r.base_score, 6)) for r in katz.katz_scores(docs(spark, rows)).collect())
    assert got == want


def legal(roles):
    if roles[:1] == ["system"]:
        roles = roles[1:]
    return all(r == ("user", "assistant")[k % 2] for k, r in enumerate(roles))


def test_chats_become_legal_at_the_least_cost(spark):
    # Turns are made up for the test.
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["system", "User", "assistant", "gpt", None]), f"c{c}t{t}") for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(99, t, ("user", "assistant")[t % 2], f"long {t}") for t in range(900)] + [(99, 900, "assistant", "<|im_end|>"), (None, None, None, None), rows[0]]
    out = chat_roles.repair_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("part", F.lit(1))).collect()
    assert len(out) == len(rows) - 1
    for conv in {r.conv_id for r in out}:
        own = sorted((r for r in out if r.conv_id == conv), key=lambda r: r.place)
        text = "".join(r.rendered for r in own)
        turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
        assert "".join(f"<|im_start|>{a}\n{b}<|im_end|>\n" for a, b in turns) == text
        assert legal([a for a, _ in turns])
    assert {r.action for r in out if r.conv_id == 99 and r.turn < 900} == {"keep"}

    def least(roles, state=0):
        return min((chat_roles.WAYS[state][roles[0]][to][0] + least(roles[1:], to) for to in chat_roles.WAYS[state][roles[0]]), default=0) if roles else 0

    for _ in range(200):
        roles = rng.choices(range(4), k=rng.randint(1, 6))
        cut, state, cost = rng.randint(0, len(roles)), 0, 0.0
        for role, (to, _, _) in zip(roles, chat_roles.repair(roles), strict=True):
            cost, state = cost + chat_roles.WAYS[state][role][to][0], to
        joined = (chat_roles.stretch_costs(roles[:cut])[0][:, None] + chat_roles.stretch_costs(roles[cut:])).min()
        assert cost == least(roles) == joined
