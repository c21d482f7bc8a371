"""Weighted string similarity (0-100) and a pruned best-candidate search.

The score of two names ``a`` and ``b`` (lengths in code points, no case folding):

* ``ratio(x, y) = 200 * LCS(x, y) / (|x| + |y|)``
* ``partial``: best ratio of the shorter string against every window of its
  length in the longer one, windows cut off at either end included (both
  directions when the lengths are equal)
* ``token_sort``: ratio of the white-space tokens sorted and joined by ' '
* ``token_set``: ``max(ratio(I, I+A), ratio(I, I+B), ratio(I+A, I+B))`` with
  ``I`` the shared distinct tokens and ``A``, ``B`` the rest of each side
* ``partial_token``: 100 if a token is shared, else the partial ratio of the
  sorted distinct tokens
* ``k = longer / shorter``; ``k < 1.5``: ``max(ratio, .95 token_sort, .95 token_set)``;
  otherwise ``max(ratio, s partial, .95 s partial_token)`` with ``s = .9`` if
  ``k <= 8`` else ``.6``.  An empty side scores 0.

The match score is ``round(score / 100, 2)`` taken from the exact binary value
(85.5 gives 0.85), which is what Python's ``round`` does.

:class:`NameIndex` finds the best candidates without scoring every pair: an
upper bound of the score, computed for all candidates at once with numpy from
shared-character counts, lengths and shared tokens, orders the candidates, and
exact scoring stops as soon as no remaining bound can reach the current best.
The search is exact: it returns what scoring every pair would return.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

_EPS = 1e-7
#: Longest candidate name held in the vectorised LCS matrix.
MATRIX_WIDTH = 96


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, one word per char)."""
    if not a or not b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    masks: dict = {}
    bit = 1
    for ch in a:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = bit - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


def _partial_short(short: str, long: str) -> float:
    """Best window ratio for a short pattern, skipping windows that cannot win.

    A window whose last character (for prefix and full windows) or first
    character (for suffix windows) does not occur in ``short`` is dominated:
    dropping that character keeps the LCS and shortens the window, or
    shifting the window keeps its length and cannot lose a match.  Skipping
    such windows therefore leaves the maximum unchanged.
    """
    ls, ll = len(short), len(long)
    masks: dict = {}
    bit = 1
    for ch in short:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = bit - 1
    get = masks.get
    best = 0.0
    starts = []
    for j in range(1, ls):
        if get(long[j - 1]):
            starts.append((0, j))
    for i in range(0, ll - ls + 1):
        if get(long[i + ls - 1]):
            starts.append((i, i + ls))
    for i in range(ll - ls + 1, ll):
        if get(long[i]):
            starts.append((i, ll))
    for start, stop in starts:
        v = full
        for ch in long[start:stop]:
            m = get(ch)
            if m:
                u = v & m
                v = ((v + u) | (v - u)) & full
        r = 200.0 * (ls - v.bit_count()) / (ls + stop - start)
        if r > best:
            best = r
            if best >= 100.0:
                return best
    return best


def _partial_one_way(short: str, long: str) -> float:
    """Best ratio of ``short`` against every window of ``long`` (cut windows included).

    Windows are scored in descending order of an upper bound (shared
    characters, kept incrementally while sliding), and scoring stops once no
    remaining window can beat the best, so the result is exact.
    """
    ls, ll = len(short), len(long)
    if ls == 0 or ll == 0:
        return 0.0
    if ls <= 16:
        return _partial_short(short, long)
    masks: dict = {}
    need: dict = {}
    bit = 1
    for ch in short:
        masks[ch] = masks.get(ch, 0) | bit
        need[ch] = need.get(ch, 0) + 1
        bit <<= 1
    full = bit - 1

    windows = []  # (bound, start, stop)
    have: dict = {}
    shared = 0

    def add(ch):
        nonlocal shared
        n = need.get(ch)
        if n:
            h = have.get(ch, 0)
            if h < n:
                shared += 1
            have[ch] = h + 1

    def drop(ch):
        nonlocal shared
        n = need.get(ch)
        if n:
            h = have[ch] - 1
            have[ch] = h
            if h < n:
                shared -= 1

    # Prefix windows long[:j] for j < ls, then full windows, sliding right.
    for j in range(1, min(ls, ll + 1)):
        add(long[j - 1])
        windows.append((200.0 * shared / (ls + j), 0, j))
    if ll >= ls:
        add(long[ls - 1])
        windows.append((200.0 * shared / (ls + ls), 0, ls))
        for i in range(1, ll - ls + 1):
            drop(long[i - 1])
            add(long[i + ls - 1])
            windows.append((200.0 * shared / (ls + ls), i, i + ls))
        # Suffix windows long[i:] shorter than ls.
        for i in range(ll - ls + 1, ll):
            drop(long[i - 1])
            width = ll - i
            windows.append((200.0 * shared / (ls + width), i, ll))
    windows.sort(key=lambda w: -w[0])
    best = 0.0
    for bound, start, stop in windows:
        if bound <= best:
            break
        v = full
        for ch in long[start:stop]:
            m = masks.get(ch)
            if m:
                u = v & m
                v = ((v + u) | (v - u)) & full
        r = 200.0 * (ls - v.bit_count()) / (ls + stop - start)
        if r > best:
            best = r
            if best >= 100.0:
                break
    return best


def partial_ratio(a: str, b: str) -> float:
    if len(a) < len(b):
        return _partial_one_way(a, b)
    if len(a) > len(b):
        return _partial_one_way(b, a)
    return max(_partial_one_way(a, b), _partial_one_way(b, a))


class Prepared:
    """Per-string facts reused across many comparisons."""

    __slots__ = ("text", "length", "ws", "chars", "tokens", "token_set", "sorted_join", "set_join")

    def __init__(self, text: str):
        self.text = text
        self.length = len(text)
        toks = text.split()
        self.tokens = toks
        self.token_set = frozenset(toks)
        self.sorted_join = " ".join(sorted(toks))
        self.set_join = " ".join(sorted(self.token_set))
        nonspace = [ch for ch in text if not ch.isspace()]
        self.ws = self.length - len(nonspace)
        self.chars = Counter(nonspace)


def _join(*parts: str) -> str:
    return " ".join(p for p in parts if p)


def score_prepared(pa: Prepared, pb: Prepared) -> float:
    """The weighted similarity of two prepared strings."""
    la, lb = pa.length, pb.length
    if la == 0 or lb == 0:
        return 0.0
    a, b = pa.text, pb.text
    k = la / lb if la > lb else lb / la
    base = ratio(a, b)
    if pa.ws == 0 and pb.ws == 0 and a != b:
        # Single tokens on both sides: the token terms compare the same two
        # strings with a smaller weight, so only ratio and partial can win.
        if k < 1.5:
            return base
        p = partial_ratio(a, b) * (0.9 if k <= 8 else 0.6)
        return p if p > base else base
    if k < 1.5:
        best = base
        ts = ratio(pa.sorted_join, pb.sorted_join) * 0.95
        if ts > best:
            best = ts
        if pa.token_set and pb.token_set:
            shared = pa.token_set & pb.token_set
            i_s = " ".join(sorted(shared))
            a_s = " ".join(sorted(pa.token_set - shared))
            b_s = " ".join(sorted(pb.token_set - shared))
            ia, ib = _join(i_s, a_s), _join(i_s, b_s)
            tset = max(ratio(i_s, ia), ratio(i_s, ib), ratio(ia, ib)) * 0.95
            if tset > best:
                best = tset
        return best
    s = 0.9 if k <= 8 else 0.6
    best = base
    p = partial_ratio(a, b) * s
    if p > best:
        best = p
    if pa.token_set and pb.token_set:
        if pa.token_set & pb.token_set:
            pt = 100.0
        else:
            pt = partial_ratio(pa.set_join, pb.set_join)
        pt = pt * 0.95 * s
        if pt > best:
            best = pt
    return best


def score(a, b) -> float:
    """Similarity of two strings from 0 to 100; null or empty gives 0."""
    if a is None or b is None:
        return 0.0
    return score_prepared(Prepared(a), Prepared(b))


def match_score(raw: float) -> float:
    """Score / 100 rounded to two decimals from its exact binary value."""
    return round(raw / 100.0, 2)


class NameIndex:
    """Candidate names (in tie-break order) with the arrays the score bound needs."""

    def __init__(self, names):
        self.names = list(names)
        self.prepared = [Prepared(n) for n in self.names]
        n = len(self.names)
        self.n = n
        self.length = np.array([p.length for p in self.prepared], dtype=np.float64)
        self.ws = np.array([p.ws for p in self.prepared], dtype=np.float64)
        self.ntok = np.array([len(p.tokens) for p in self.prepared], dtype=np.float64)
        self.ndist = np.array([len(p.token_set) for p in self.prepared], dtype=np.float64)
        self.sort_len = np.array([len(p.sorted_join) for p in self.prepared], dtype=np.float64)
        self.set_len = np.array([len(p.set_join) for p in self.prepared], dtype=np.float64)
        postings: dict = {}
        token_index: dict = {}
        for i, p in enumerate(self.prepared):
            for ch, c in p.chars.items():
                postings.setdefault(ch, ([], []))
                postings[ch][0].append(i)
                postings[ch][1].append(c)
            for tok in p.token_set:
                token_index.setdefault(tok, []).append(i)
        self.postings = {ch: (np.array(ix, dtype=np.int64), np.array(cn, dtype=np.float64))
                         for ch, (ix, cn) in postings.items()}
        self.token_index = {t: np.array(ix, dtype=np.int64) for t, ix in token_index.items()}
        # Character codes of the names up to MATRIX_WIDTH characters, for the
        # vectorised LCS; longer names are left to the bound and exact scoring.
        self.char_id = {}
        for name in self.names:
            for ch in name:
                if ch not in self.char_id:
                    self.char_id[ch] = len(self.char_id)
        pad = len(self.char_id)
        rows = [i for i, p in enumerate(self.prepared) if p.length <= MATRIX_WIDTH]
        rows.sort(key=lambda i: -self.prepared[i].length)
        self.matrix_rows = np.array(rows, dtype=np.int64)
        width = self.prepared[rows[0]].length if rows else 0
        codes = np.full((len(rows), width), pad, dtype=np.int32)
        for r, i in enumerate(rows):
            codes[r, :len(self.names[i])] = [self.char_id[ch] for ch in self.names[i]]
        self.codes_t = np.ascontiguousarray(codes.T)
        lengths = np.array([self.prepared[i].length for i in rows], dtype=np.int64)
        self.active = [int(np.count_nonzero(lengths > t)) for t in range(width)]
        self.no_ws = self.ws == 0

    def _lcs_all(self, q: Prepared) -> np.ndarray | None:
        """LCS(q, name) for every name held in the matrix (NaN for longer names).

        Bit-parallel over uint64 lanes, one lane per name; column ``t`` only
        touches names longer than ``t``.  None when the query has more than 63
        characters.
        """
        la = q.length
        if la == 0 or la > 63:
            return None
        lut = np.zeros(len(self.char_id) + 1, dtype=np.uint64)
        for i, ch in enumerate(q.text):
            cid = self.char_id.get(ch)
            if cid is not None:
                lut[cid] |= np.uint64(1 << i)
        full = np.uint64((1 << la) - 1)
        v = np.full(len(self.matrix_rows), full, dtype=np.uint64)
        for t, active in enumerate(self.active):
            m = lut[self.codes_t[t, :active]]
            head = v[:active]
            u = head & m
            v[:active] = ((head + u) | (head - u)) & full
        out = np.full(self.n, np.nan)
        out[self.matrix_rows] = la - np.bitwise_count(v).astype(np.float64)
        return out

    def bounds(self, q: Prepared) -> tuple[np.ndarray, np.ndarray]:
        """(bound, known): an upper bound of score(q, name) for every name, and
        where that bound is the exact score.

        Every term of the score is bounded: ratio and partial by the exact LCS
        (a window's LCS never exceeds the whole name's) where it is known, else
        by shared characters; token terms by shared characters and tokens.  A
        pair without white space and with length ratio below 1.5 scores
        exactly its ratio.
        """
        n = self.n
        shared_chars = np.zeros(n, dtype=np.float64)
        for ch, c in q.chars.items():
            post = self.postings.get(ch)
            if post is not None:
                idx, cnt = post
                shared_chars[idx] += np.minimum(cnt, c)
        shared_tok = np.zeros(n, dtype=bool)
        for tok in q.token_set:
            idx = self.token_index.get(tok)
            if idx is not None:
                shared_tok[idx] = True
        la = float(q.length)
        L = self.length
        lo = np.minimum(L, la)
        hi = np.maximum(L, la)
        valid = lo > 0
        k = hi / np.where(valid, lo, 1.0)
        m_raw = np.minimum(shared_chars + np.minimum(self.ws, q.ws), lo)
        lcs = self._lcs_all(q)
        if lcs is not None:
            has = ~np.isnan(lcs)
            m_raw = np.where(has, np.nan_to_num(lcs), m_raw)
        else:
            has = np.zeros(n, dtype=bool)
        ratio_ub = 200.0 * m_raw / np.maximum(L + la, 1.0)
        p_ub = np.where(m_raw > 0, 200.0 * m_raw / np.maximum(lo + m_raw, 1.0), 0.0)
        m_sort = shared_chars + np.maximum(0.0, np.minimum(len(q.tokens) - 1.0, self.ntok - 1.0))
        qs = float(len(q.sorted_join))
        den = qs + self.sort_len
        ts_ub = np.where(den > 0, 200.0 * np.minimum(m_sort, np.minimum(qs, self.sort_len)) / np.maximum(den, 1.0), 0.0)
        m_set = shared_chars + np.maximum(0.0, np.minimum(len(q.token_set) - 1.0, self.ndist - 1.0))
        qd = float(len(q.set_join))
        den_set = qd + self.set_len
        set_ratio_ub = np.where(den_set > 0, 200.0 * np.minimum(m_set, np.minimum(qd, self.set_len)) / np.maximum(den_set, 1.0), 0.0)
        tset_ub = np.where(shared_tok, 100.0, set_ratio_ub)
        ls2 = np.minimum(qd, self.set_len)
        mp2 = np.minimum(m_set, ls2)
        pt_ub = np.where(shared_tok, 100.0, np.where(mp2 > 0, 200.0 * mp2 / np.maximum(ls2 + mp2, 1.0), 0.0))
        s = np.where(k <= 8.0, 0.9, 0.6)
        simple = has & self.no_ws & (q.ws == 0)
        short_ub = np.where(simple, ratio_ub, np.maximum(ratio_ub, 0.95 * np.maximum(ts_ub, tset_ub)))
        long_ub = np.maximum(ratio_ub, s * p_ub)
        long_ub = np.where(simple, long_ub, np.maximum(long_ub, 0.95 * s * pt_ub))
        ub = np.where(k < 1.5, short_ub, long_ub)
        ub = np.where(valid, ub, 0.0)
        known = simple & (k < 1.5) & valid
        return ub, known

    def upper_bounds(self, q: Prepared) -> np.ndarray:
        """An upper bound of score(q, name) for every name, never below the true score."""
        return self.bounds(q)[0]

    def top(self, query: str, k: int = 1) -> list[tuple[int, float]]:
        """The ``k`` best candidates as (position, score): score desc, then position."""
        if self.n == 0:
            return []
        q = Prepared(query)
        if q.length == 0:
            return [(i, 0.0) for i in range(min(k, self.n))]
        ub, known = self.bounds(q)
        order = np.lexsort((np.arange(self.n), -ub))
        best: list[tuple[float, int]] = []
        for pos in order:
            bound = ub[pos]
            if len(best) >= k:
                worst_score, worst_pos = best[-1]
                if bound + _EPS < worst_score:
                    break
            sc = float(bound) if known[pos] else score_prepared(q, self.prepared[pos])
            entry = (sc, int(pos))
            if len(best) < k or (sc > best[-1][0]) or (sc == best[-1][0] and pos < best[-1][1]):
                best.append(entry)
                best.sort(key=lambda e: (-e[0], e[1]))
                del best[k:]
        if len(best) < k:
            # Candidates never scored have bound 0, so they score 0 as well.
            seen = {p for _, p in best}
            for pos in range(self.n):
                if len(best) >= k:
                    break
                if pos not in seen:
                    best.append((0.0, pos))
            best.sort(key=lambda e: (-e[0], e[1]))
        return [(p, s) for s, p in best]

    def at_least(self, query: str, threshold: float) -> list[tuple[int, float]]:
        """Every candidate scoring at least ``threshold``, as (position, score)."""
        if self.n == 0:
            return []
        q = Prepared(query)
        if q.length == 0:
            return []
        ub, known = self.bounds(q)
        out = []
        for pos in np.nonzero(ub + _EPS >= threshold)[0]:
            sc = float(ub[pos]) if known[pos] else score_prepared(q, self.prepared[pos])
            if sc >= threshold:
                out.append((int(pos), sc))
        return out
