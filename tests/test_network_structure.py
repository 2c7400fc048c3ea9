"""Cores, triangles, hierarchy faults, disorder similarity and linked edge streams against plain versions."""

import itertools
import math
import os
import random
from collections import defaultdict

import pytest
from conftest import data_dir

from kgloom.operators import network
from kgloom.plans import analytics, streams
from kgloom.plans.inputs import GraphInputs
from kgloom.presets.biomedical import SCHEMA
from kgloom.streaming.jobs import waiting_edges


def neighbours(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    return near


def plain_cores(near):
    """Peel off the nodes with fewer than k links left, for growing k."""
    left, core = {n: set(x) for n, x in near.items()}, {}
    for k in itertools.count(1):
        while weak := [n for n, x in left.items() if len(x) < k]:
            for n in weak:
                core[n] = k - 1
                for other in left.pop(n):
                    if other in left:
                        left[other].discard(n)
        if not left:
            return core


def test_cores_and_triangles_match_plain_versions(spark):
    rng = random.Random(4)
    links = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)} | {(0, i) for i in range(1, 60)}
    links |= set(itertools.combinations(range(100, 109), 2)) | {(200, 201)}
    df, near = spark.createDataFrame(sorted(links), "a int, b int"), neighbours(links)
    assert {r["node"]: r["core"] for r in network.core_numbers(df).collect()} == plain_cores(near)
    want = {n: sum(b in near[a] for a, b in itertools.combinations(x, 2)) for n, x in near.items()}
    assert {r["node"]: r["triangles"] for r in network.triangle_counts(df).collect()} == {n: t for n, t in want.items() if t}
    assert network.core_numbers(df.limit(0)).count() == network.triangle_counts(df.limit(0)).count() == 0


def test_triangles_gather_no_table_to_broadcast_it(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "a int, b int")
    plan = network.triangle_counts(links)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def reached(links):
    up = defaultdict(set)
    for a, b in links:
        up[a].add(b)
    out = {}
    for n in {x for link in links for x in link}:
        seen, todo = set(), [n]
        while todo:
            for m in up[todo.pop()] - seen:
                seen.add(m)
                todo.append(m)
        out[n] = seen
    return out


def test_hierarchy_faults_match_their_definition(spark):
    rng = random.Random(6)
    links = {(a, rng.randint(0, a)) for a in range(1, 40) for _ in range(2)} | {(3, 30), (50, 50), (51, 52), (52, 51), (52, 53), (51, 53)}
    rows = [*links, *list(links)[:3], (None, 1), (1, None)]
    got = {(r["src"], r["dst"]): r["fault"] for r in network.hierarchy_faults(spark.createDataFrame(rows, "src int, dst int")).collect()}
    up = reached(links)
    want = {}
    for a, b in links:
        between = any(b in up[z] and a not in up[z] and z not in up[b] for z in up[a] - {a, b})
        want[a, b] = "loop" if a in up[b] or a == b else "redundant" if between else None
    assert got == want and set(want.values()) == {"loop", "redundant", None}
    assert reached({k for k, v in got.items() if v != "redundant"}) == up


@pytest.mark.parametrize("scale", ["odd"])
def test_disorder_similarity_matches_its_definition(spark, scale):
    g = GraphInputs(spark, data_dir(scale), SCHEMA)
    genes, links = defaultdict(set), set()
    for r in g.edges("gene_associated_with_disorder").select("src", "dst").collect():
        if None not in tuple(r):
            genes[r["dst"]].add(r["src"])
    for r in g.edges("disorder_is_subtype_of_disorder").select("src", "dst").collect():
        if None not in tuple(r):
            links.add(tuple(r))
    up = reached(links)
    cover = {d: up.get(d, set()) | {d} for d in genes}
    below = defaultdict(set)
    for d, tops in cover.items():
        for t in tops:
            below[t] |= genes[d]
    total = len(set().union(*genes.values()))
    weight = {d: math.log(total / len(x)) for d, x in below.items()}
    want = {}
    for a, b in itertools.combinations(sorted(genes), 2):
        if genes[a] & genes[b]:
            top = min(((len(below[t]), t) for t in cover[a] & cover[b]), default=(0, None))[1]
            whole = weight[a] + weight[b]
            want[a, b] = (top, 2 * weight[top] / whole if top and whole else 0.0)
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.disorder_similarity(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(got[p][0] == want[p][0] and got[p][1] == pytest.approx(want[p][1], abs=1e-12) for p in want)


def test_late_nodes_release_their_edges_once(spark, scratch):
    """Made-up drugs and proteins that arrive in three parts, with a restart before each."""
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    kinds = {"drug": "drug", "protein": "protein", "drug_has_target": "edge"}
    tables = {t: spark.read.parquet(f"{data_dir('odd')}/{t}.parquet").schema for t in kinds}

    def arrive(table, rows):
        schema = tables[table]
        first = "sourceDomainId" if kinds[table] == "edge" else "primaryDomainId"
        full = [{**dict.fromkeys(schema.names), "label": "x", first: r[0], **({"targetDomainId": r[1], "type": r[2]} if len(r) > 1 else {})} for r in rows]
        data = [tuple(r[c] for c in schema.names) for r in full]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")

    d1, d2, p1, p2 = "drugbank.DB1", "drugbank.DB2", "uniprot.P1", "uniprot.P2"
    arrive("drug", [(d1,), (d1,), (None,)])
    arrive("protein", [(p2,)])
    arrive("drug_has_target", [(d1, p1, "t"), (d1, p1, "t"), (d1, p2, None), (d2, p2, "t"), (None, p1, "t"), (d1, "uniprot.none", "t")])

    def released():
        found = streams.streamed_linked_targets(spark, source, out)
        return sorted((r["src"][-1] + r["dst"][-1], r["label"]) for r in found.collect())

    assert released() == [("12", None)]
    arrive("protein", [(p1,), (p2,)])
    arrive("drug_has_target", [(d1, p2, None), (d1, p1, "t")])
    assert released() == [("11", "t"), ("12", None)]
    arrive("drug", [(d2,), (d1,)])
    assert released() == [("11", "t"), ("12", None), ("22", "t")] == released()
    edges = GraphInputs(spark, source, SCHEMA).edges("drug_has_target")
    left = waiting_edges(edges, spark.read.parquet(f"{out}/table")).collect()
    assert [r["dst"] for r in left] == ["uniprot:none"]
