"""Hand-derived cases for id normalisation, labels, namespaces, licences and typed parsing."""

import pytest
from pyspark.sql import functions as F

from kgloom.functions import force_namespace, infer_label, licence_lookup, normalize_id, parse_double, parse_long, split_list
from kgloom.presets.biomedical import LICENCES, REGISTRY

CASES = [
    # raw, id, label
    ("drugbank.DB00007", "drugbank:DB00007", "drugbank"),
    ("MONDO.0000012", "mondo:0000012", "mondo"),
    ("DRUGBANK.DB00042", "drugbank:DB00042", "drugbank"),
    ("entrez.42", "ncbigene:42", "entrez"),
    ("nosuch.1", None, "nosuch"),
    (" drugbank.DB1", None, " drugbank"),
    ("mondo:12", "mondo:12", None),
    ("DB00042", "DB00042", None),
    ("uniprot.P0A1B2-2", "uniprot:P0A1B2-2", "uniprot"),
    ("reactome.R-HSA-1.2", "reactome:R-HSA-1.2", "reactome"),
    ("", None, None),
    (None, None, None),
]


def test_normalize_and_label(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in CASES], "raw string")
    got = df.select("raw", normalize_id(F.col("raw"), REGISTRY).alias("id"), infer_label("raw").alias("label")).collect()
    assert [(r.raw, r.id, r.label) for r in got] == CASES


def test_force_namespace(spark):
    rows = [("pfam.PF00001.3", "prosite:PF00001"), ("uniprot.P0A1B2", "prosite:P0A1B2"), ("PS00001", None), ("", None), (None, None)]
    df = spark.createDataFrame([(r,) for r, _ in rows], "raw string")
    got = [r.id for r in df.select(force_namespace(F.col("raw"), "prosite", REGISTRY).alias("id")).collect()]
    assert got == [i for _, i in rows]


def test_licence_lookup_is_case_sensitive_with_default(spark):
    rows = [("disgenet", "edge", "CC BY-NC-SA 4.0"), ("DisGeNET", "edge", "Unknown"), ("", "edge", "Unknown"),
            ("drugbank", "node", "CC BY-NC 4.0"), ("NA", "edge", "Unknown"), ("biogrid", "edge", "MIT")]
    df = spark.createDataFrame([(s, k) for s, k, _ in rows], "s string, k string")
    got = [r.l for r in df.select(licence_lookup(F.col("s"), F.col("k"), LICENCES).alias("l")).collect()]
    assert got == [l for _, _, l in rows]


@pytest.mark.parametrize(
    "text, value",
    [("0.5", 0.5), (" 0.25 ", 0.25), ("1e-200", 1e-200), ("0", 0.0), ("-3.5E+2", -350.0), (".5", 0.5),
     ("NaN", None), ("n/a", None), ("NA", None), ("-", None), ("null", None), ("", None), ("0,5", None), (None, None)],
)
def test_parse_double(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_double("t").alias("v")).first().v
    assert got == value


@pytest.mark.parametrize(
    "text, strict, loose",
    [("9606", 9606, 9606), (" 9606 ", 9606, 9606), ("+7", 7, 7), ("-3", -3, -3), ("9606.0", None, 9606),
     ("123.", None, 123), ("12.5", None, None), ("word", None, None), ("", None, None),
     ("99999999999999999999", None, None)],
)
def test_parse_long(spark, text, strict, loose):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_long("t").alias("a"), parse_long("t", allow_zero_fraction=True).alias("b")).first()
    assert (row.a, row.b) == (strict, loose)


def test_split_list_keeps_empty_elements(spark):
    rows = [("a|b", ["a", "b"]), ("a||b", ["a", "", "b"]), ("a|", ["a", ""]), ("|", ["", ""]), ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    assert [r.v for r in df.select(split_list("t").alias("v")).collect()] == [v for _, v in rows]
