"""Network jobs against brute-force answers on small graphs."""

import random

from kgloom.operators import network


def _components_brute(pairs):
    adj = {}
    for a, b in pairs:
        if a is None or b is None:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = {}
    for v in adj:
        if v in out:
            continue
        seen, stack = {v}, [v]
        while stack:
            u = stack.pop()
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        root = min(seen)
        for u in seen:
            out[u] = (root, len(seen))
    return out


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    ids = [f"p{i:03d}" for i in range(120)]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(90)]
    pairs += [("z1", "z1"), ("chain0", "chain1"), ("chain1", "chain2"), ("chain2", "chain3"), (None, "p000")]
    pairs += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.protein_id: (r.component, r.size) for r in network.connected_components(df).collect()}
    assert got == _components_brute(pairs)


def test_degrees_match_brute_force(spark):
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("a", "a"), ("a", "c"), ("d", None), ("e", "e")]
    got = {r.protein_id: (r.degree, r.self_loop, r.rows) for r in network.degrees(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got == {"a": (2, True, 5), "b": (1, False, 3), "c": (1, False, 1), "e": (0, True, 1)}


def test_top_by_degree_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("b", 3, False, 3), ("a", 3, False, 3), ("c", 5, False, 5)], "protein_id string, degree bigint, self_loop boolean, rows bigint")
    assert [(r["rank"], r.protein_id) for r in network.top_by_degree(df, 2).collect()] == [(1, "c"), (2, "a")]


def test_ancestors_with_cycle(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b"), (None, "x")]
    got = {(r.disorder_id, r.ancestor_id): r.depth for r in network.ancestors(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got[("a", "b")] == 1 and got[("a", "c")] == 2 and got[("a", "a")] == 3 and got[("a", "d")] == 3
    assert got[("c", "d")] == 1 and ("d", "a") not in got
    assert len(got) == 12


def test_degree_quantiles(spark):
    df = spark.createDataFrame([(f"p{i}", i, False, i) for i in range(1, 1001)], "protein_id string, degree bigint, self_loop boolean, rows bigint")
    got = {r.q: r.degree_at_q for r in network.degree_quantiles(df).collect()}
    assert got[1.0] == 1000
    assert abs(got[0.5] - 500) <= 10 and abs(got[0.99] - 990) <= 10


def _ancestors_brute(pairs):
    up = {}
    for a, b in pairs:
        if a is not None and b is not None:
            up.setdefault(a, set()).add(b)
    out = {}
    for start in up:
        depth, frontier, seen = 0, {start}, {}
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for m in up.get(n, ()):
                    if m not in seen:
                        seen[m] = depth
                        nxt.add(m)
            frontier = nxt
        for m, d in seen.items():
            out[(start, m)] = d
    return out


def test_ancestors_match_brute_force_when_rounds_are_compacted(spark):
    # A chain of twelve links, a repeated link, a null end and a three-node cycle.
    pairs = [(f"d{i:02d}", f"d{i + 1:02d}") for i in range(12)]
    pairs += [("d00", "d01"), (None, "d03"), ("x", "y"), ("y", "z"), ("z", "x")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {(r.disorder_id, r.ancestor_id): r.depth for r in network.ancestors(df, compact_every=2).collect()}
    assert got == _ancestors_brute(pairs)
