"""The fuzzy join on a made-up catalog equals scoring every pair."""

from ordermill.functions.similarity import match_score, score
from ordermill.operators import matching as M
from ordermill.schema import CATALOG_ROWS


def test_match_lines_equals_brute_force(spark):
    names = ["白菜", "豆干", "紅蘿蔔", "紅蘿蔔絲", "青江菜(大)", "白菜", None, "鯊魚煙", "茼蒿"]
    catalog_rows = spark.createDataFrame(
        [("C1", i, f"A{i:06d}", n) for i, n in enumerate(names)] + [("C2", 0, "B000001", "x")], CATALOG_ROWS
    )
    written = ["白菜", "白菜", "紅萝蔔", "蒿", "鲨魚煙", "青江菜", "", None, "zzz"]
    lines = spark.createDataFrame(
        [("D", i, "C1", w) for i, w in enumerate(written)] + [("E", 0, "C3", "白菜")],
        "doc_id string, line_pos int, catalog_id string, item_name string",
    )
    out = {(r.doc_id, r.line_pos): r for r in M.match_lines(lines, M.distinct_catalog(catalog_rows), target=2).collect()}
    distinct = list(dict.fromkeys(n for n in names if n is not None))
    for i, w in enumerate(written):
        r = out[("D", i)]
        if w is None:
            assert r.matched_name is None and r.match_score == 0.0 and r.needs_review
            continue
        scores = [score(w, n) for n in distinct]
        best = max(range(len(distinct)), key=lambda j: (scores[j], -j))
        assert r.matched_name == distinct[best]
        assert r.match_score == match_score(scores[best])
        assert r.needs_review == (scores[best] < 80)
    assert out[("E", 0)].matched_name is None
    assert len(out) == len(written) + 1


def test_result_does_not_depend_on_partitioning(spark):
    catalog_rows = spark.createDataFrame([("C", i, f"A{i:06d}", n) for i, n in enumerate(["白菜", "豆干", "菜干"])], CATALOG_ROWS)
    lines = spark.createDataFrame([("D", i, "C", n) for i, n in enumerate(["白", "干", "菜干豆", "白菜干"] * 5)],
                                  "doc_id string, line_pos int, catalog_id string, item_name string")
    a = sorted(M.match_lines(lines, M.distinct_catalog(catalog_rows), target=1).collect())
    b = sorted(M.match_lines(lines.repartition(7), M.distinct_catalog(catalog_rows), target=1000).collect())
    assert a == b


def test_large_catalog_is_searched_in_parts(spark):
    names = [a + b + c for a in "白青紅黃" for b in "菜豆魚肉瓜" for c in "絲片塊丁乾"]
    candidates = M.candidates_of(M.distinct_catalog(spark.createDataFrame(
        [("C", i, f"A{i:06d}", n) for i, n in enumerate(names)], CATALOG_ROWS)))
    written = ["白菜", "魚片", "黃瓜絲乾", "", "zzz", "青豆"]
    inputs = spark.createDataFrame([("C", w) for w in written], "catalog_id string, input string")
    held = M._grouped(inputs, candidates, 2, 10)[1].groupBy("part", "bucket").count().collect()
    assert len({r.part for r in held}) == 10 and max(r["count"] for r in held) < 30
    found = M.search(inputs, candidates, k=3, target=2, names_at_once=10).collect()
    for w in written:
        best = sorted(range(len(names)), key=lambda i: (-score(w, names[i]), i))[:3]
        rows = sorted((r.rank, r.matched_name, r.score) for r in found if r.input == w)
        assert rows == [(i + 1, names[j], score(w, names[j])) for i, j in enumerate(best)]


def test_route_thresholds(spark):
    df = spark.createDataFrame([(0.6,), (0.61,), (0.8,), (0.0,)], "match_score double")
    assert [r[0] for r in df.select(M.route()).collect()] == ["review", "accepted", "accepted", "review"]


def test_code_conflicts_flags_only_disagreeing_codes(spark):
    from ordermill.plans.matching import code_conflicts

    catalog_rows = spark.createDataFrame(
        [("C", 0, "A000001", "白菜"), ("C", 1, "A000002", "豆干"), ("C", 2, "A000002", "豆干絲")], CATALOG_ROWS
    )
    matched = spark.createDataFrame(
        [
            ("D", 0, "C", "A000001", "白菜", "白菜", "A000001", 1.0),
            ("D", 1, "C", "A000001", "豆干", "豆干", "A000002", 1.0),
            ("D", 2, "C", "A000002", "豆干絲", "豆干絲", "A000002", 1.0),
            ("D", 3, "C", "Z999999", "豆干", "豆干", "A000002", 1.0),
            ("D", 4, "C", "a000001", "豆干", "豆干", "A000002", 1.0),
        ],
        "doc_id string, line_pos int, catalog_id string, item_code string, item_name string, "
        "matched_name string, product_id string, match_score double",
    )
    out = code_conflicts(matched, catalog_rows).collect()
    assert [(r.line_pos, r.code_name, r.code_name_score) for r in out] == [(1, "白菜", 0.0)]
