"""Headers, CSV scans, field selection, dedupe properties, upsert and plan shape."""

import os

import pytest

from kgloom.operators.dedupe import dedupe_node_records, keep_first, record_text_map
from kgloom.operators.records import PROVENANCE, build_edges, build_nodes
from kgloom.operators.upsert import upsert_nodes
from kgloom.presets.biomedical import LICENCES, REGISTRY, SCHEMA
from kgloom.sources.catalog import header_name, normalize_headers
from kgloom.sources.csv import scan_csv


@pytest.mark.parametrize(
    "raw, name",
    [("primaryDomainId:ID", "primaryDomainId"), ("synonyms:string[]", "synonyms"), ("blast12.evalue:double", "blast12_evalue"),
     ("a:b.c", "a"), (":LABEL", ""), ("plain", "plain")],
)
def test_header_name(raw, name):
    assert header_name(raw) == name


def test_normalize_headers_drops_empty_and_fails_on_collision(spark):
    df = spark.createDataFrame([("1", "2", "3")], ["id:ID", "blast12.evalue:double", ":LABEL"])
    assert normalize_headers(df).columns == ["id", "blast12_evalue"]
    clash = spark.createDataFrame([("1", "2")], ["Name:string", "name"])
    with pytest.raises(ValueError, match="ignoring case"):
        normalize_headers(clash, "t")


def test_scan_csv_multiline_round_trip(spark, scratch):
    # Made-up drug rows with newlines, quotes, commas, tabs and pipes.
    rows = [("drugbank.DB1", 'a "quoted", name', "line1\nline2"), ("drugbank.DB2", "", None), ("drugbank.DB3", "tab\there|pipe", "x")]
    df = spark.createDataFrame(rows, "primaryDomainId string, displayName string, description string")
    path = os.path.join(scratch, "drug_csv")
    df.write.option("header", True).option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    back = scan_csv(spark, path, multiline_quoted=True)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(rows, key=repr)
    assert all(t == "string" for _, t in back.dtypes)
    assert scan_csv(spark, path).count() > len(rows)


def test_select_fields(spark):
    raw = spark.createDataFrame([("entrez.1", "n", "SYM", "a|b", "x")], "primaryDomainId string, displayName string, approvedSymbol string, symbols string, geneType string")
    out = build_nodes(raw, SCHEMA.node("gene"), REGISTRY, LICENCES, ["symbols", "displayName", "notAField"])
    assert out.columns == ["id", "label", "displayName", "symbols", "version", "source", "licence"]
    with pytest.raises(ValueError):
        build_nodes(raw, SCHEMA.node("gene"), REGISTRY, LICENCES, ["notAField"])


PROTEINS = [
    ("uniprot.P1", "b", "SEQ2", None, None, None, "1"),
    ("uniprot.P1", "a", "SEQ9", None, None, None, "2"),
    ("UNIPROT.P1", None, "SEQ1", None, None, None, "3"),
    ("uniprot.P2", "x", "S", "s1|s2", None, None, "9606"),
    ("uniprot.P2", "x", "S", "s1|s2", None, None, "9606"),
    ("uniprot.p1", "z", "Q", None, None, None, None),
]
PCOLS = "primaryDomainId string, displayName string, sequence string, synonyms string, comments string, geneName string, taxid string"


def test_dedupe_survivor_and_idempotence(spark):
    nodes = build_nodes(spark.createDataFrame(PROTEINS, PCOLS), SCHEMA.node("protein"), REGISTRY, LICENCES)
    once = dedupe_node_records(nodes, SCHEMA.node("protein"))
    got = {r.id: (r.displayName, r.taxid) for r in once.collect()}
    assert got == {"uniprot:P1": ("a", 2), "uniprot:P2": ("x", 9606), "uniprot:p1": ("z", None)}
    twice = dedupe_node_records(once, SCHEMA.node("protein"))
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    # Different partitionings give the same survivors.
    spread = dedupe_node_records(nodes.repartition(5), SCHEMA.node("protein"))
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_keep_first_orders_nulls_last_and_counts(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "b", 2), ("k", "a", 3), (None, "z", 4), (None, "y", 5)], "k string, v string, n int")
    got = {r.k: (r.v, r.n, r.c) for r in keep_first(df, ["k"], ["v", "n"], count_as="c").collect()}
    assert got == {"k": ("a", 3, 3), None: ("y", 5, 2)}


def test_upsert_replaces_keeps_and_is_idempotent(spark, scratch):
    spec = SCHEMA.node("protein")
    table = os.path.join(scratch, "proteins")

    def as_map(rows):
        d = dedupe_node_records(build_nodes(spark.createDataFrame(rows, PCOLS), spec, REGISTRY, LICENCES), spec)
        return d.select("id", "label", record_text_map(d, spec, PROVENANCE).alias("properties"))

    old = [("uniprot.P1", "old", "S", None, None, None, "1"), ("uniprot.P7", "keep", "S", None, None, None, "1")]
    new = [("uniprot.P1", "new", "S", None, None, None, "1"), ("uniprot.P8", "added", "S", None, None, None, "1")]
    upsert_nodes(spark, table, as_map(old))
    merged = {r.id: (r.properties["displayName"], r.changed) for r in upsert_nodes(spark, table, as_map(new)).collect()}
    assert merged == {"uniprot:P1": ("new", True), "uniprot:P7": ("keep", False), "uniprot:P8": ("added", True)}
    again = upsert_nodes(spark, table, as_map(new)).collect()
    assert {r.id: r.properties["displayName"] for r in again} == {k: v[0] for k, v in merged.items()}
    assert not any(r.changed for r in again)


def test_builders_have_no_shuffle_and_no_python(spark):
    raw = spark.createDataFrame(PROTEINS, PCOLS)
    plans = [
        build_nodes(raw, SCHEMA.node("protein"), REGISTRY, LICENCES)._jdf.queryExecution().executedPlan().toString(),
        build_edges(
            spark.createDataFrame([("a.b", "c.d", "t")], "sourceDomainId string, targetDomainId string, type string"),
            SCHEMA.edge("drug_has_target"), REGISTRY, LICENCES,
        )._jdf.queryExecution().executedPlan().toString(),
    ]
    for plan in plans:
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_approximate_key_counts_stay_within_five_percent(spark):
    from conftest import data_dir

    from kgloom.plans import records

    folder = data_dir("odd")
    for r in records.approximate_key_counts(spark, folder).collect():
        if r["kind"] == "node":
            df, key = records.class_nodes(spark, folder, r["class"]), ["id"]
        else:
            df, key = records.class_edges(spark, folder, r["class"]), ["label", "src", "dst"]
        exact = df.select(*key).dropna().distinct().count()  # a key with a null part is no key
        assert r["rows"] == df.count()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, (r["class"], r["approx_distinct"], exact)


def test_cluster_settings_size_partitions_to_the_input():
    from kgloom.session import cluster_settings

    big = cluster_settings(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 204800
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = cluster_settings(1 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    with pytest.raises(ValueError):
        cluster_settings(1, 0)


def test_nodes_from_typed_csv_headers_equal_nodes_from_parquet(spark, scratch):
    from kgloom.plans.inputs import GraphInputs

    # Made-up protein rows; the CSV carries typed headers and an unnamed class column.
    rows = [("uniprot.P1", "one", "MKV", "a|b", None, "G1", "9606", "Protein"), ("UNIPROT.P2", "", "MA", "", "c", "G2", "9606.0", "Protein")]
    plain = spark.createDataFrame(rows, "primaryDomainId string, displayName string, sequence string, synonyms string, comments string, geneName string, taxid string, label string")
    typed = plain.toDF("primaryDomainId:ID", "displayName:string", "sequence:string", "synonyms:string[]", "comments:string", "geneName:string", "taxid:long", ":LABEL")
    typed.write.option("header", True).csv(os.path.join(scratch, "protein.csv"))
    from_csv = GraphInputs(spark, scratch, SCHEMA, fmt="csv").nodes("protein")
    from_frame = GraphInputs(spark, None, SCHEMA, overrides={"protein": plain.drop("label")}).nodes("protein")
    assert from_csv.columns == from_frame.columns
    assert sorted(map(tuple, from_csv.collect()), key=repr) == sorted(map(tuple, from_frame.collect()), key=repr)


def test_an_unfinished_version_is_passed_over(spark, scratch):
    from kgloom.operators.upsert import latest_version, upsert_nodes

    fresh = spark.createDataFrame([("a", "Drug", {"x": "1"})], "id string, label string, properties map<string,string>")
    upsert_nodes(spark, scratch, fresh)
    os.mkdir(f"{scratch}/version=2")  # as a merge leaves it that fails at once
    again = upsert_nodes(spark, scratch, fresh)
    assert [r["changed"] for r in again.collect()] == [False]
    assert latest_version(spark, scratch) == 3


def test_best_similarity_partner_is_the_smallest_evalue_either_way(spark, scratch):
    from kgloom.plans.analytics import best_similarity_partner
    from kgloom.presets.biomedical import SCHEMA

    columns = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/protein_similarity_protein.parquet").columns
    assert SCHEMA.edge("protein_similarity_protein")
    pairs = [("a", "b", "1e-5", None), ("c", "a", "0.5", "1e-9"), ("a", "a", "0", "0"), ("b", "c", None, None), ("d", None, "0", "0"), ("e", "b", "1e-5", "1")]
    rows = [
        {"memberOne": f"uniprot.{a}", "memberTwo": b and f"uniprot.{b}", "blast12_evalue": x, "blast21_evalue": y}
        for a, b, x, y in pairs
    ]
    table = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))
    table.write.parquet(f"{scratch}/protein_similarity_protein.parquet")
    got = {r["protein_id"][8:]: (r["partner_id"][8:], r["evalue"]) for r in best_similarity_partner(spark, scratch).collect()}
    assert got == {"a": ("c", 1e-9), "b": ("a", 1e-5), "c": ("a", 1e-9), "e": ("b", 1e-5)}
