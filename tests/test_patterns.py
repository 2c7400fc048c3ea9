"""A small interaction graph covering required, optional, reverse, undirected and fan-out paths."""

from conftest import data_dir
from pyspark.sql import functions as F

from kgloom.operators import patterns
from kgloom.plans import interactions

NODES = [
    ("n1", ["GraphBinaryInteractionEvidence"], None, None, None),
    ("n2", ["GraphBinaryInteractionEvidence"], None, None, None),
    ("x1", ["GraphXref"], None, None, None),
    ("x2", ["GraphXref"], None, None, None),
    ("db", ["GraphCvTerm"], "intact", "MI:0469", None),
    ("t", ["GraphCvTerm"], "protein", "MI:0326", None),
    ("a1", ["GraphInteractor"], None, None, None),
    ("a2", ["GraphInteractor"], None, None, None),
    ("org", ["GraphOrganism"], None, None, None),
    ("c1", ["GraphClusteredInteraction"], None, None, 0.7),
    ("e1", ["GraphExperiment"], None, None, None),
    ("p1", ["GraphPublication"], None, None, None),
    ("ap", ["GraphEntity"], None, None, None),
    ("m1", ["GraphCvTerm"], "m1", None, None),
    ("m2", ["GraphCvTerm"], "m2", None, None),
]
EDGES = [
    ("n1", "x1", "identifiers"), ("n1", "x2", "identifiers"), ("x1", "db", "database"), ("x2", "db", "database"),
    ("n1", "a1", "interactorA"), ("a1", "t", "interactorType"), ("n2", "a2", "interactorA"),
    ("n1", "c1", "interactions"), ("c1", "n1", "interactions"),
    ("a1", "org", "organism"), ("a2", "t", "organism"),
    ("n1", "e1", "experiment"), ("p1", "e1", "PUB_EXP"), ("e1", "p1", "PUB_EXP"),
    ("n1", "ap", "BIE_PARTICIPANTA"), ("ap", "m1", "identificationMethods"), ("ap", "m2", "identificationMethods"),
    ("a1", "x1", "preferredIdentifier"), ("a2", "x2", "preferredIdentifier"),
]


def _graph(spark):
    nodes = spark.createDataFrame(NODES, "id string, labels array<string>, shortName string, mIIdentifier string, miscore double")
    edges = spark.createDataFrame(EDGES, "src string, dst string, label string")
    return nodes, edges


def test_required_path_fans_out_and_drops_unmatched(spark):
    nodes, edges = _graph(spark)
    rows = patterns.required_identifier_sources(nodes, edges, patterns.with_label(nodes, "GraphBinaryInteractionEvidence")).collect()
    assert sorted((r.n, r.x, r.source) for r in rows) == [("n1", "x1", "intact"), ("n1", "x2", "intact")]


def test_optional_hop_label_test(spark):
    nodes, edges = _graph(spark)
    rows = patterns.optional_organism(nodes, edges, patterns.with_label(nodes, "GraphInteractor")).collect()
    assert sorted((r.n, r.o) for r in rows) == [("a1", "org"), ("a2", None)]


def test_reverse_and_undirected(spark):
    nodes, edges = _graph(spark)
    rev = patterns.incoming_publications(nodes, edges, patterns.with_label(nodes, "GraphExperiment")).collect()
    assert [(r.e, r.p) for r in rev] == [("e1", "p1")]
    und = patterns.clusters_either_way(nodes, edges, patterns.with_label(nodes, "GraphBinaryInteractionEvidence")).collect()
    assert sorted((r.n, r.c, r.mi_score) for r in und if r.c) == [("n1", "c1", 0.7), ("n1", "c1", 0.7)]
    assert [(r.n, r.c) for r in und if r.n == "n2"] == [("n2", None)]


def test_interaction_evidence_counts_combinations(spark, scratch):
    rows = patterns.interaction_evidence(patterns.edges_by_label(*_graph(spark), f"{scratch}/graph")).collect()
    # n1: 2 identifiers x 2 cluster links x 2 methods on participant A; n2 has no identifiers.
    assert len(rows) == 8
    assert {r.n for r in rows} == {"n1"}
    assert {(r.a, r.typ_a, r.src_a, r.e, r.p) for r in rows} == {("a1", "protein", "intact", "e1", "p1")}
    assert {r.idm_a for r in rows} == {"m1", "m2"}
    assert all(r.b is None and r.role_a is None for r in rows)


def test_interactor_context_requires_type(spark, scratch):
    nodes, edges = _graph(spark)
    rows = patterns.interactor_context(nodes, patterns.edges_by_label(nodes, edges, f"{scratch}/graph")).collect()
    assert [(r.n, r.o, r.typ, r.src) for r in rows] == [("a1", "org", "protein", "intact")]


def test_hops_over_described_edges_match_joins_with_the_nodes(spark, scratch):
    """Also where nodes repeat, have no labels or do not exist."""
    nodes, edges = (spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("mi_nodes", "mi_edges"))
    nodes = nodes.unionByName(nodes.where("hash(id) % 3 = 0")).unionByName(nodes.where("hash(id) % 7 = 0").withColumn("shortName", F.lit("other")))
    described = patterns.edges_by_label(nodes, edges, f"{scratch}/graph", ["database", "interactorA"])
    for label, src_label, dst_label in (("database", "GraphXref", "GraphCvTerm"), ("interactorA", None, "GraphInteractor"), ("database", None, None)):
        names = patterns.node_property(nodes, "shortName", "b", "name")
        want = patterns.labelled_hop(nodes, edges, label, "a", "b", src_label, dst_label).select("a", "b")
        got = patterns.described_hop(described, label, "a", "b", src_label, dst_label)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []
        got = patterns.described_hop(described, label, "a", "b", src_label, dst_label, name="shortName")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.join(names, "b").select("a", "b", "name").collect()))


def test_evidence_looks_up_no_node_after_its_edges_are_written(spark):
    files = interactions.interaction_evidence(spark, data_dir("odd")).inputFiles()
    assert files and all("/edges/label=" in f for f in files)


def test_a_self_loop_is_one_link(spark):
    nodes = spark.createDataFrame([("n", ["GraphClusteredInteraction"], 0.5)], "id string, labels array<string>, miscore double")
    edges = spark.createDataFrame([("n", "n", "interactions")], "src string, dst string, label string")
    assert [tuple(r) for r in patterns.clusters_either_way(nodes, edges, nodes).collect()] == [("n", "n", 0.5)]
