import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.functions.similarity import NameIndex, Prepared, _partial_one_way, lcs_length, match_score, score

# Scores of recorded name pairs: (written name, catalog name, rounded score).
KNOWN = [
    ("薑泥", "薑泥", 1.0),
    ("鲨魚煙", "鯊魚煙", 0.67),
    ("蒿", "茼蒿", 0.9),
    ("青絲", "青蔥絲", 0.8),
    ("猪肉片", "火鍋豬肉片", 0.72),
    ("高\\冬菜", "茼萵\\冬蚵菜", 0.68),
    ("五花肉塊/控肉在薄一點 17", "五花肉塊/控肉在薄一點", 0.95),
]


@pytest.mark.parametrize("a,b,expected", KNOWN)
def test_known_scores(a, b, expected):
    assert match_score(score(a, b)) == expected


def test_rounding_follows_binary_value():
    assert match_score(85.5) == 0.85
    assert match_score(67.5) == 0.68


def test_empty_and_null_score_zero():
    assert score("", "abc") == 0.0
    assert score(None, "abc") == 0.0


def _brute_lcs(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            dp[i + 1][j + 1] = dp[i][j] + 1 if x == y else max(dp[i][j + 1], dp[i + 1][j])
    return dp[-1][-1]


def _brute_partial(short, long):
    ls, ll = len(short), len(long)
    best = 0.0
    for j in range(1, ls):
        best = max(best, 200 * _brute_lcs(short, long[:j]) / (ls + j))
    for i in range(ll - ls + 1):
        best = max(best, 200 * _brute_lcs(short, long[i:i + ls]) / (2 * ls))
    for i in range(ll - ls + 1, ll):
        best = max(best, 200 * _brute_lcs(short, long[i:]) / (ls + ll - i))
    return best


text = st.text(alphabet="ab c菜豆(", max_size=12)


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == _brute_lcs(a, b)


@settings(max_examples=300, deadline=None)
@given(text, text)
def test_partial_windows_match_brute_force(a, b):
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    if short:
        assert abs(_partial_one_way(short, long) - _brute_partial(short, long)) < 1e-9


def test_pruned_search_equals_scoring_every_pair():
    rng = random.Random(7)
    alphabet = "大小白菜豆干紅蘿蔔(包) ab"
    names = list(dict.fromkeys("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 10))) for _ in range(300)))
    index = NameIndex(names)
    for _ in range(200):
        q = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
        scores = [score(q, n) for n in names]
        ub = index.upper_bounds(Prepared(q))
        assert all(s <= u + 1e-9 for s, u in zip(scores, ub))
        want = sorted(range(len(names)), key=lambda i: (-scores[i], i))[:3]
        assert [p for p, _ in index.top(q, 3)] == want
        assert sorted(p for p, _ in index.at_least(q, 60)) == [i for i, s in enumerate(scores) if s >= 60]
