"""Mentions, structures, explanations and homologs against plain versions."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir
from kgloom.functions.molecules import atom_chains
from kgloom.operators import network, paths
from kgloom.operators.mentions import find_mentions
from kgloom.operators.structures import likely_pairs, similar_sets
from kgloom.plans import analytics, discovery

TEXTS = [
    (1, "Gout,  GOUT\tand\nred  gout; goutte"),
    (2, "x-red gout 2gout gout́ дgout"),
    (3, None),
    (4, ""),
    (4, "red red gout"),
    (4, "red red gout"),
]
NAMES = [("a", "Gout"), ("b", " red\n gout "), ("c", "gout"), ("c", None), ("d", " "), ("e", "red red"), ("e", "red red")]


def plain_mentions(texts, names):
    def flat(t):
        return re.sub(r"\s+", " ", t.lower())

    found = set()
    for (i, text), (j, name) in itertools.product(texts, names):
        if text and name and flat(name).strip():
            t, n = flat(text), flat(name).strip()
            for k in range(len(t) - len(n) + 1):
                around = t[k - 1 : k] + t[k + len(n) : k + len(n) + 1]
                if t.startswith(n, k) and not any(c.isalpha() or c.isdecimal() for c in around):
                    found.add((i, j, n, k + 1))
    return found


@pytest.mark.parametrize("block_bytes", [8 << 20, 4])
def test_mentions_match_a_plain_search(spark, block_bytes):
    texts, names = (spark.createDataFrame(r, s) for r, s in ((TEXTS, "text_id int, text string"), (NAMES, "name_id string, name string")))
    got = [tuple(r) for r in find_mentions(texts, names, block_bytes).collect()]
    assert set(got) == plain_mentions(TEXTS, NAMES) and len(got) == len(set(got)) > 5
    assert find_mentions(texts, names.limit(0)).count() == find_mentions(texts.limit(0), names).count() == 0


def test_structures_are_read_by_their_grammar():
    assert atom_chains("OCC") == atom_chains("C(O)C") == ["C", "C-C", "C-C-O", "C-O", "O"]
    assert atom_chains("C1CC1") == atom_chains("C%12CC%12") == ["C", "C-C", "C-C-C"]
    assert atom_chains("c1ccccc1", 3) == ["c", "c:c", "c:c:c"]
    assert atom_chains("F/C=C/F") == atom_chains("FC=CF") == atom_chains("[19F]\\C=[CH]\\F extra")
    assert atom_chains("C=1CC1") == atom_chains("C1CC=1") == atom_chains("C=1CC=1")
    assert atom_chains("[H]O[H]") == ["O"] and atom_chains("[Na+].[Cl-]") == ["Cl", "Na"]
    assert "C:O" not in atom_chains("c1ccccc1-c1ccccc1") and "c-c" in atom_chains("c1ccccc1-c1ccccc1")
    for bad in ("", "(C)C", "C(", "C)", "C()C", "C1CC", "C11", "C12CC12", "C=", "=C", "C==C", "C=1CC-1", "C(C)1CC1", "[Xx]", "[C", "C..C", "Q"):
        assert atom_chains(bad) is None, bad


def test_similar_sets_match_all_pairs(spark):
    rng = random.Random(5)
    sets = {f"s{i}": set(rng.sample("abcdefghijkl", rng.randint(1, 7))) for i in range(60)}
    sets |= {f"t{i}": {"a", "b"} for i in range(5)}
    rows = [(i, f) for i, s in sets.items() for f in s]
    for least in (0.5, 0.6, 1.0):
        want = set()
        for a, b in itertools.combinations(sorted(sets), 2):
            share = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if share >= least:
                want.add((a, b, share))
        got = [tuple(r) for r in similar_sets(spark.createDataFrame(rows, "id string, feature string"), least).collect()]
        assert set(got) == want and len(got) == len(want) > 0


def test_sets_with_common_features_are_not_paired_for_them(spark):
    rng = random.Random(7)
    sets = [set(rng.sample(range(100), 30)) for _ in range(300)]
    sets += [s - set(rng.sample(sorted(s), 5)) for s in sets[:50]]
    table = spark.createDataFrame([(i, [f"f{x}" for x in s]) for i, s in enumerate(sets)], "number long, features array<string>")
    got = [tuple(sorted(r)) for r in likely_pairs(table, 0.5).collect()]
    pairs = list(itertools.combinations(range(len(sets)), 2))
    similar = {(i, j) for i, j in pairs if 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])}
    # Nearly all of the 61,000 pairs share some feature.
    assert similar <= set(got) and len(got) == len(set(got)) < len(similar) + 600


def plain_paths(a, b, first, links, last):
    """All shortest paths, one step longer in each try."""
    near = defaultdict(set)
    for x, y in links:
        near[x].add(y)
        near[y].add(x)
    walks, seen = [(a, n) for x, n in first if x == a], set()
    while walks:
        ends = [(*w, via, b) for w in walks for n, via, z in last if z == b and n == w[-1]]
        if ends:
            return sorted(set(ends))
        seen |= {w[-1] for w in walks}
        walks = [(*w, n) for w in walks for n in near[w[-1]] if n not in seen]
    return []


def test_explanations_match_a_plain_search(spark):
    rng = random.Random(2)
    nodes = [f"p{i:02}" for i in range(40)]
    links = {tuple(sorted(rng.sample(nodes[:30], 2))) for _ in range(26)} | {(nodes[i], nodes[i + 1]) for i in range(30, 39)}
    first = [(f"a{i}", rng.choice(nodes)) for i in range(12) for _ in range(2)] + [("a0", "p30"), ("a12", "lone")]
    last = [(rng.choice(nodes), f"g{rng.randint(0, 4)}", f"b{i}") for i in range(6) for _ in range(3)] + [("p39", "g9", "b6")]
    pairs = [(f"a{i}", f"b{j}") for i in range(14) for j in range(8)]
    tables = [
        spark.createDataFrame(rows, schema)
        for rows, schema in (
            (pairs + pairs[:3], "a string, b string"),
            (first, "a string, node string"),
            (sorted(links), "a string, b string"),
            (last, "node string, via string, b string"),
        )
    ]
    want = {p: plain_paths(*p, first, links, last) for p in pairs}
    assert max(len(w[0]) for w in want.values() if w) >= 12  # b6 lies at the end of a long chain
    got = {(r["a"], r["b"]): (r["steps"], r["paths"], r["path"]) for r in paths.explain_pairs(*tables).collect()}
    assert got == {p: (len(w[0]) - 1, len(w), list(w[0])) if w else (None, 0, None) for p, w in want.items()}
    every = sorted(tuple(r["path"]) for r in paths.all_shortest_paths(*tables).collect())
    assert every == sorted(itertools.chain(*want.values()))


def test_discovery_jobs_on_odd_tables(spark):
    folder = data_dir("odd")
    found = discovery.indication_paths(spark, folder)
    rows = found.collect()
    assert len({(r["drug_id"], r["disorder_id"]) for r in rows}) == len(rows) > 0
    some = next(r for r in rows if r["paths"] > 1)
    every = discovery.drug_disorder_paths(spark, folder, some["drug_id"], some["disorder_id"]).collect()
    assert len(every) == some["paths"] and min(r["path"] for r in every) == some["path"]
    mentions = discovery.disorder_mentions(spark, folder)
    assert mentions.count() == mentions.distinct().count() > 0
    assert discovery.drug_structure_similarity(spark, folder, 0.3).where("drug_a >= drug_b").count() == 0


def test_drugs_that_share_targets_are_counted_once_at_hubs_and_elsewhere(spark, tmp_path):
    rng = random.Random(3)
    rows = {(f"drugbank.DB{d:05d}", f"uniprot.P{int(40 * rng.random() ** 3):05d}") for d in range(60) for _ in range(rng.randint(1, 4))}
    rows |= {("drugbank.DB00099", "uniprot.P99999")}
    columns = "sourceDomainId string, targetDomainId string, type string"
    spark.createDataFrame([(*r, "DrugHasTarget") for r in rows], columns).write.parquet(str(tmp_path / "drug_has_target.parquet"))
    held = defaultdict(set)
    for drug, protein in rows:
        held[drug.replace(".", ":")].add(protein)
    want = {a: sum(a != b and not held[a].isdisjoint(held[b]) for b in held) for a in held}
    for most in (0, 5, 1000):  # every protein is a hub, some are, none is
        got = [tuple(r) for r in analytics.drug_target_overlap(spark, str(tmp_path), cell_drugs=16, hub_drugs=most).collect()]
        assert dict(got) == want and len(got) == len(want)


def test_searches_hold_numbers_that_sort_like_the_ids(spark):
    ids = ["b", "a", "Z", "é", "zz", "z", "\U0001f9ec", "\uffee", "a-1"]
    pairs = spark.createDataFrame(list(zip(ids, reversed(ids), strict=True)), "a string, b string")
    names, (table,) = paths.numbered(network.Rounds(spark, "test"), [pairs])
    number = {r["name"]: r["number"] for r in names.collect()}
    assert sorted(number, key=number.get) == sorted(ids)
    assert {tuple(r) for r in table.collect()} == {(number[a], number[b]) for a, b in pairs.collect()}


def test_path_search_reads_each_table_once_for_a_result(spark, monkeypatch):
    """Tables of ids, links and nodes reached are the large ones; no plan may scan one for each column or direction."""
    plans, keep = [], network.Rounds.__call__

    def spied(self, df):
        plans.append((df.columns, df._jdf.queryExecution().optimizedPlan().collectLeaves().size()))
        return keep(self, df)

    monkeypatch.setattr(network.Rounds, "__call__", spied)
    rows = {"a string, b string": [("a", "b")], "a string, node string": [("a", "p")], "node string, via string, b string": [("r", "g", "b")]}
    pairs, first, last = (spark.createDataFrame(r, s) for s, r in rows.items())
    links = spark.createDataFrame([("p", "q"), ("q", "r")], "a string, b string")
    found = paths.explain_pairs(pairs, first, links, last).collect()
    assert [tuple(r) for r in found] == [("a", "b", 5, 1, ["a", "p", "q", "r", "g", "b"])]
    assert next(n for columns, n in plans if columns == ["name"]) == 4  # the tables with ids
    numbered = next(i for i, (columns, _) in enumerate(plans) if columns == ["name", "number"]) + 1
    assert plans[numbered][1] == 3  # the links, and the numbers of either end
