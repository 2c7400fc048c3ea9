"""Catalog, table statistics, header report, preview and conformance against answers read with pyarrow."""

import re

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from kgloom.plans import records

NODE_TABLES = ["drug", "disorder", "gene", "protein"]
ALL_TABLES = NODE_TABLES + [
    "drug_has_target",
    "protein_encoded_by",
    "gene_associated_with_disorder",
    "protein_interacts_with_protein",
    "protein_similarity_protein",
]


def _arrow(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet")


def _plain(name):
    return name.split(":", 1)[0].replace(".", "_")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_and_table_stats_match_the_files(spark, scale):
    folder = data_dir(scale)
    want = {}
    for t in ALL_TABLES:
        arrow = _arrow(folder, t)
        want[t] = ([_plain(c) for c in arrow.column_names if _plain(c)], arrow.num_rows)
    got = {r["table"]: (list(r["columns"]), r["rows"]) for r in records.catalog(spark, folder).collect()}
    assert got == want
    stats = {r["table"]: (list(r["columns"]), r["rows"]) for r in records.node_table_stats(spark, folder).collect()}
    assert stats == {t: want[t] for t in NODE_TABLES}


def test_header_report_lists_every_stored_column(spark):
    folder = data_dir("odd")
    got = [(r["table"], r["position"], r["raw"], r["name"], r["kept"]) for r in records.header_names(spark, folder).collect()]
    want = []
    for t in ("protein_similarity_protein", "protein", "drug"):
        for i, c in enumerate(_arrow(folder, t).column_names, start=1):
            want.append((t, i, c, _plain(c), _plain(c) != ""))
    assert sorted(got) == sorted(want)


def test_preview_shows_the_smallest_id_row_cut_to_fifty(spark):
    folder = data_dir("odd")
    got = {(r["table"], r["column"]): r["value"] for r in records.table_preview(spark, folder).collect()}
    for t in NODE_TABLES:
        rows = _arrow(folder, t).to_pylist()
        cols = ["primaryDomainId"] + [c for c in rows[0] if c != "primaryDomainId"]
        # Smallest id first (nulls last), ties broken by the other columns in order, nulls last.
        first = min(rows, key=lambda r: [(r[c] is None, r[c] or "") for c in cols])
        for c in cols:
            v = first[c]
            assert got[(t, c)] == (None if v is None else v[:50]), (t, c)


def _long_ok(text):
    return re.fullmatch(r"[+-]?\d+(\.0+)?", text.strip()) is not None


def _double_ok(text):
    return re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) is not None


def test_conformance_failures_match_a_direct_check(spark):
    folder = data_dir("odd")
    got = sorted((r["class"], r["property"], r["raw"]) for r in records.schema_conformance(spark, folder).collect())
    longs = {"taxid"} | {f"{b}_{p}" for b in ("blast12", "blast21") for p in ("queryStart", "queryEnd", "hitStart", "hitEnd", "mismatches", "gaps")}
    doubles = {"score"} | {f"{b}_{p}" for b in ("blast12", "blast21") for p in ("bitscore", "evalue", "identity", "queryCover", "hitCover")}
    want = []
    for cls in ("protein", "gene_associated_with_disorder", "protein_similarity_protein"):
        for row in _arrow(folder, cls).to_pylist():
            if cls == "protein":
                pid = row["primaryDomainId"]
                if pid is None or pid == "" or ("." in pid and pid.split(".", 1)[0].lower() not in ("drugbank", "mondo", "uniprot", "reactome", "prosite", "entrez")):
                    continue
            for prop, value in row.items():
                if value is None or value == "":
                    continue
                if prop in longs and not _long_ok(value):
                    want.append((cls, prop, value))
                if prop in doubles and not _double_ok(value):
                    want.append((cls, prop, value))
    assert got == sorted(want)
