"""Disorder analytics against direct computations over the same edges."""

from collections import defaultdict
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from conftest import data_dir

from kgloom.plans import disorders
from kgloom.plans.inputs import GraphInputs
from kgloom.presets.biomedical import SCHEMA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def graph(spark, request):
    folder = data_dir(request.param)
    g = GraphInputs(spark, folder, SCHEMA)

    def pairs(cls):
        rows = g.edges(cls).select("src", "dst").collect()
        return {(r["src"], r["dst"]) for r in rows if r["src"] is not None and r["dst"] is not None}

    encoded = defaultdict(set)
    for protein, gene in pairs("protein_encoded_by"):
        encoded[gene].add(protein)
    own = defaultdict(set)
    for gene, disorder in pairs("gene_associated_with_disorder"):
        own[disorder] |= encoded[gene]
    return folder, pairs, encoded, {d: p for d, p in own.items() if p}


def _group_sizes(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    left, sizes = set(nodes), []
    while left:
        todo, seen = [left.pop()], 1
        while todo:
            new = near[todo.pop()] & left
            left -= new
            seen += len(new)
            todo += new
        sizes.append(seen)
    return sizes


def test_disorder_modules(spark, graph):
    folder, pairs, _, own = graph
    links = {(min(p), max(p)) for p in pairs("protein_interacts_with_protein") if p[0] != p[1]}
    want = {}
    for d, proteins in own.items():
        inner = [p for p in links if p[0] in proteins and p[1] in proteins]
        want[d] = (len(proteins), len(inner), max(_group_sizes(proteins, inner)))
    got = {r[0]: tuple(r)[1:] for r in disorders.disorder_modules(spark, folder).collect()}
    assert got == want and any(w[2] > 1 for w in want.values())


def test_pathway_enrichment(spark, graph):
    folder, pairs, _, own = graph
    pathways = defaultdict(set)
    for protein, pathway in pairs("protein_in_pathway"):
        pathways[pathway].add(protein)
    background = set().union(*pathways.values())
    n = len(background)
    want = {}
    for d, proteins in own.items():
        proteins = proteins & background
        rows = {}
        for w, members in pathways.items():
            if k := len(proteins & members):
                ways = sum(comb(len(members), i) * comb(n - len(members), len(proteins) - i) for i in range(k, len(proteins) + 1))
                rows[w] = (k, len(proteins), len(members), Fraction(ways, comb(n, len(proteins))))
        chances = sorted(r[3] for r in rows.values())
        for w, r in rows.items():
            q = min(p * len(rows) / np.searchsorted(chances, p, "right").item() for p in chances if p >= r[3])
            want[d, w] = (*r[:3], float(r[3]), float(q))
    got = {(r[0], r[1]): tuple(r)[2:] for r in disorders.pathway_enrichment(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-6), key


def test_overlap_chance_of_large_sets():
    exact = Fraction(sum(comb(9000, i) * comb(11000, 8000 - i) for i in range(3700, 8001)), comb(20000, 8000))
    assert disorders.overlap_chance(20000, 9000, 8000, 3700) == pytest.approx(float(exact), rel=1e-6)
    assert disorders.overlap_chance(10, 10, 4, 4) == pytest.approx(1)


def test_repurposing_candidates(spark, graph):
    folder, pairs, encoded, _ = graph
    drugs = defaultdict(set)
    for drug, protein in pairs("drug_has_target"):
        drugs[protein].add(drug)
    genes = defaultdict(set)
    for gene, disorder in pairs("gene_associated_with_disorder"):
        for protein in encoded[gene]:
            for drug in drugs[protein]:
                genes[disorder, drug].add(gene)
    known = {(d, drug) for c in ("drug_has_indication", "drug_has_contraindication") for drug, d in pairs(c)}
    ranked = defaultdict(list)
    for (disorder, drug), g in genes.items():
        if (disorder, drug) not in known:
            ranked[disorder].append((-len(g), drug))
    want = {(d, i, drug, -n) for d, rows in ranked.items() for i, (n, drug) in enumerate(sorted(rows)[:20], 1)}
    assert {tuple(r) for r in disorders.repurposing_candidates(spark, folder).collect()} == want


def test_drug_network_rank(spark, graph):
    folder, pairs, _, own = graph
    links = {frozenset((("p", a), ("p", b))) for a, b in pairs("protein_interacts_with_protein") if a != b}
    links |= {frozenset((("d", a), ("p", b))) for a, b in pairs("drug_has_target")}
    place = {n: i for i, n in enumerate(sorted(set().union(*links)))}
    step = np.zeros((len(place), len(place)))
    for a, b in links:
        step[place[a], place[b]] = step[place[b], place[a]] = 1
    step /= step.sum(axis=0)
    seeds = {d: [place["p", p] for p in proteins if ("p", p) in place] for d, proteins in own.items()}
    chosen = min(seeds, key=lambda d: (-len(seeds[d]), d))
    jump = np.zeros(len(place))
    jump[seeds[chosen]] = 0.15 / len(seeds[chosen])
    share = np.linalg.solve(np.eye(len(place)) - 0.85 * step, jump)
    got = {r["drug_id"]: r["score"] for r in disorders.drug_network_rank(spark, folder).collect()}
    want = {n[1]: share[i] for n, i in place.items() if n[0] == "d"}
    assert got.keys() == want.keys()
    for drug, score in want.items():
        assert got[drug] == pytest.approx(score, rel=1e-3, abs=1e-15)
