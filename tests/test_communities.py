"""Network communities and module expansion against plain versions."""

import itertools
import math
import random
from collections import Counter, defaultdict

from kgloom.operators import communities as steps
from kgloom.operators.communities import communities
from kgloom.plans.disorders import expand_module


def modularity(links, home):
    total, inside = Counter(), Counter(home[a] for a, b in links if home[a] == home[b])
    for a, b in links:
        total[home[a]] += 1
        total[home[b]] += 1
    m = len(links)
    return sum(inside[c] / m - (d / (2 * m)) ** 2 for c, d in total.items())


def test_communities_cannot_be_bettered(spark):
    rng = random.Random(8)
    groups = [[f"{g}{i}" for i in range(8)] for g in "abcd"]
    links = {p for g in groups for p in itertools.combinations(g, 2) if rng.random() < 0.8}
    nodes = sorted(itertools.chain(*groups))
    links |= {tuple(sorted(rng.sample(nodes, 2))) for _ in range(12)} | {("a0", n) for n in nodes[1::3]} | {("x", "y")}
    rows = sorted(links)
    found = communities(spark.createDataFrame(rows, "a string, b string"), unsettled=0.0).collect()
    home = {r["node"]: r["community"] for r in found}
    members = defaultdict(set)
    for n, c in home.items():
        members[c].add(n)
    assert set(home) == {n for link in links for n in link} and len(found) == len(home)
    assert all(c == min(members[c]) for c in members) and all(r["size"] == len(members[r["community"]]) for r in found)
    for group in members.values():
        seen = {min(group)}
        while more := {n for link in links if seen & set(link) for n in link if n in group} - seen:
            seen |= more
        assert seen == group
    best = modularity(links, home) + 1e-12
    for one, other in itertools.combinations(members, 2):
        assert modularity(links, {n: one if c == other else c for n, c in home.items()}) <= best
    for n, c in itertools.product(home, [*members, "new"]):
        assert modularity(links, home | {n: c}) <= best
    rng.shuffle(rows)
    again = communities(spark.createDataFrame(rows, "a string, b string").repartition(5), unsettled=0.0)
    assert sorted(again.collect()) == sorted(found)


def test_communities_seldom_join_all_links_with_all_nodes(spark, monkeypatch):
    rng, joins, moves = random.Random(5), [], steps._moves
    monkeypatch.setattr(steps, "_moves", lambda *args: joins.append(1) or moves(*args))
    links = sorted({tuple(sorted(rng.sample(range(400), 2))) for _ in range(3000)})
    found = communities(spark.createDataFrame([(f"n{a}", f"n{b}") for a, b in links], "a string, b string"), unsettled=0.05).collect()
    home = {int(r["node"][1:]): r["community"] for r in found}
    assert modularity(links, home) > 0.15 and len(joins) <= 12


def test_communities_of_no_links(spark):
    assert communities(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_expansion(links, seeds, add):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    module, out = set(seeds) & set(near), []
    while len(out) < add:
        chances = {}
        for n in set(near) - module:
            k, into, size = len(near[n]), len(near[n] & module), len(module)
            if into:
                ways = sum(math.comb(size, i) * math.comb(len(near) - size, k - i) for i in range(into, min(k, size) + 1))
                chances[n] = ways / math.comb(len(near), k)
        if not chances:
            return out
        least = min(chances.values())
        best = min(n for n, p in chances.items() if p <= least * (1 + 1e-9))
        out.append((len(out) + 1, best, len(near[best] & module), chances[best]))
        module.add(best)
    return out


def test_expansion_adds_the_least_explained_protein_each_time(spark):
    rng = random.Random(3)
    links = sorted({tuple(sorted(rng.sample([f"p{i:02}" for i in range(40)], 2))) for _ in range(90)} | {("q1", "q2")})
    seeds = ["p01", "p02", "p03", "p03", "unlinked"]
    df, start = spark.createDataFrame(links, "a string, b string"), spark.createDataFrame([(s,) for s in seeds], "node string")
    want, got = plain_expansion(links, seeds, 23), expand_module(df, start, 23).collect()
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert all(math.isclose(r["p_value"], w[3], rel_tol=1e-9) for r, w in zip(got, want, strict=True))
    assert expand_module(df, start.limit(0)).count() == 0
