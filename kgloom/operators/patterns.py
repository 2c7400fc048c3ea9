"""Fixed-length graph patterns over a generic property graph.

The graph is two frames: ``nodes(id, labels, <properties>)`` and
``edges(src, dst, label)``. A required hop is an inner join, an optional hop
a left join applied after the required parts, and a label test is a semi
join against the nodes carrying that label. Each edge label is filtered
first, so every join reads only the edges it needs, and no ``distinct`` is
added: repeated edges give repeated rows, as a pattern match does.
Patterns of many hops take edges that ``edges_by_label`` has written with the
labels and properties of both ends, and join no nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Label of the interactions that evidence is gathered for.
_SEED = "GraphBinaryInteractionEvidence"
#: Node properties that patterns of many hops return.
_VALUES = ["shortName", "mIIdentifier", "miscore"]


def describe_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id: the labels of all its rows, and its distinct property values with their number of rows."""
    rows = nodes.groupBy("id", "labels", *_VALUES).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return rows.groupBy("id").agg(
        F.flatten(F.collect_list("labels")).alias("labels"), F.collect_list(F.struct(*_VALUES, "copies")).alias("values")
    )


def edges_by_label(nodes: DataFrame, edges: DataFrame, folder: str, labels: list[str] | None = None) -> DataFrame:
    """The edges with labels and properties of both ends, written once under ``folder`` and read back.

    A pattern with many hops reads the edges once per hop. Over this table,
    which is partitioned by label, each hop reads its own label's folder and
    looks up no node. ``labels`` keeps only the labels the caller's patterns
    use. The described nodes are written first, so that the joins shuffle
    plain tables and adaptive execution can split the rows of a hub. Rows are
    spread by label and a hash of the ends into at most
    ``spark.sql.shuffle.partitions`` tasks, a few buckets per label, so a
    label holding most edges is written by several tasks and each task writes
    few files.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = edges.select("src", "dst", "label")
    if labels is not None:
        kept = kept.where(F.col("label").isin(list(labels)))
    describe_nodes(nodes).write.mode("errorifexists").parquet(f"{folder}/nodes")
    known = spark.read.parquet(f"{folder}/nodes")
    for end in ("src", "dst"):
        kept = kept.join(known.toDF(end, f"{end}_labels", f"{end}_values"), end, "left")
    buckets = max(1, parts // max(1, len(labels) if labels else 16))
    bucket = F.pmod(F.xxhash64("src", "dst"), F.lit(buckets))
    kept.repartition(parts, "label", bucket).write.mode("errorifexists").partitionBy("label").parquet(f"{folder}/edges")
    return spark.read.schema(kept.schema).parquet(f"{folder}/edges")


def described_hop(
    edges: DataFrame,
    label: str,
    src_as: str,
    dst_as: str,
    src_label: str | None = None,
    dst_label: str | None = None,
    **values: str,
) -> DataFrame:
    """``labelled_hop`` over the table of ``edges_by_label``, without a join.

    ``values`` name properties of the far end to return, one row for each row
    of that node and none if it has none, as a join with the nodes gives.
    """
    out = edges.where(F.col("label") == F.lit(label))
    if src_label:
        out = out.where(F.array_contains("src_labels", src_label))
    if dst_label:
        out = out.where(F.array_contains("dst_labels", dst_label))
    ends = [F.col("src").alias(src_as), F.col("dst").alias(dst_as)]
    if not values:
        return out.select(*ends)
    rows = F.flatten(F.transform("dst_values", lambda v: F.array_repeat(v, v["copies"])))
    found = out.select(*ends, F.explode(rows).alias("_value"))
    return found.select(src_as, dst_as, *[F.col(f"_value.{v}").alias(name) for name, v in values.items()])


def with_label(nodes: DataFrame, label: str) -> DataFrame:
    """Ids of nodes whose label list contains ``label``."""
    return nodes.where(F.array_contains("labels", label)).select("id")


def hop(edges: DataFrame, label: str, src_as: str, dst_as: str) -> DataFrame:
    """Edges of one label as (src_as, dst_as)."""
    return edges.where(F.col("label") == F.lit(label)).select(F.col("src").alias(src_as), F.col("dst").alias(dst_as))


def labelled_hop(
    nodes: DataFrame,
    edges: DataFrame,
    label: str,
    src_as: str,
    dst_as: str,
    src_label: str | None = None,
    dst_label: str | None = None,
) -> DataFrame:
    """Edges of one label whose ends carry the given node labels."""
    out = hop(edges, label, src_as, dst_as)
    if src_label:
        out = out.join(with_label(nodes, src_label).withColumnRenamed("id", src_as), src_as, "left_semi")
    if dst_label:
        out = out.join(with_label(nodes, dst_label).withColumnRenamed("id", dst_as), dst_as, "left_semi")
    return out


def node_property(nodes: DataFrame, prop: str, id_as: str, value_as: str) -> DataFrame:
    return nodes.select(F.col("id").alias(id_as), F.col(prop).alias(value_as))


def nodes_by_ids(nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """Nodes whose id is in ``ids`` (a set: repeats count once)."""
    return nodes.join(ids.select("id").distinct(), "id", "left_semi")


def database_path(
    nodes: DataFrame, edges: DataFrame, first: str, start_as: str, db_as: str, name_as: str, labelled: bool
) -> DataFrame:
    """start -first-> x -database-> d, with d's shortName.

    With ``labelled`` x must be a GraphXref and d a GraphCvTerm; otherwise any
    existing nodes qualify.
    """
    x_label, d_label = ("GraphXref", "GraphCvTerm") if labelled else (None, None)
    step1 = labelled_hop(nodes, edges, first, start_as, "_x", dst_label=x_label)
    step2 = labelled_hop(nodes, edges, "database", "_x", db_as, src_label=x_label, dst_label=d_label)
    names = node_property(nodes, "shortName", db_as, name_as)
    return step1.join(step2, "_x").join(names, db_as)


def required_identifier_sources(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed's identifiers-database paths: n, x, d and d's shortName as source."""
    step1 = labelled_hop(nodes, edges, "identifiers", "n", "x", dst_label="GraphXref").join(
        seeds.select(F.col("id").alias("n")), "n", "left_semi"
    )
    step2 = labelled_hop(nodes, edges, "database", "x", "d", src_label="GraphXref", dst_label="GraphCvTerm")
    names = node_property(nodes, "shortName", "d", "source")
    return step1.join(step2, "x").join(names, "d").select("n", "x", "d", "source")


def optional_organism(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed with the GraphOrganism its organism edge points at, null where none."""
    orgs = labelled_hop(nodes, edges, "organism", "n", "o", dst_label="GraphOrganism")
    return seeds.select(F.col("id").alias("n")).join(orgs, "n", "left")


def optional_database_path(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed with the end of a complete preferredIdentifier-database path, else nulls."""
    paths = database_path(nodes, edges, "preferredIdentifier", "n", "d", "src", labelled=False).select("n", "d", "src")
    return seeds.select(F.col("id").alias("n")).join(paths, "n", "left")


def incoming_publications(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each experiment with the publications whose PUB_EXP edge points at it."""
    pubs = labelled_hop(nodes, edges, "PUB_EXP", "p", "e", src_label="GraphPublication")
    return seeds.select(F.col("id").alias("e")).join(pubs, "e", "left").select("e", "p")


def undirected_neighbours(nodes: DataFrame, edges: DataFrame, label: str, other_label: str, a: str, b: str) -> DataFrame:
    """Edges of ``label`` read both ways, as (a, b) with b carrying ``other_label``."""
    forward = hop(edges, label, a, b)
    backward = hop(edges, label, b, a).select(a, b).where(F.col(a) != F.col(b))  # a self-loop is one link
    both = forward.unionByName(backward)
    return both.join(with_label(nodes, other_label).withColumnRenamed("id", b), b, "left_semi")


def clusters_either_way(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each interaction with the clustered interactions linked either way, and their score."""
    links = undirected_neighbours(nodes, edges, "interactions", "GraphClusteredInteraction", "n", "c")
    scores = node_property(nodes, "miscore", "c", "mi_score")
    return seeds.select(F.col("id").alias("n")).join(links.join(scores, "c"), "n", "left").select("n", "c", "mi_score")


def interactor_context(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each interactor with its type (required), organism and source database (optional).

    ``edges`` come from ``edges_by_label``, as in all patterns below.
    """
    seeds = with_label(nodes, "GraphInteractor").withColumnRenamed("id", "n")
    types = described_hop(edges, "interactorType", "n", "_t", typ="shortName").drop("_t")
    orgs = described_hop(edges, "organism", "n", "o", dst_label="GraphOrganism")
    identifiers = described_hop(edges, "preferredIdentifier", "n", "_x")
    dbs = identifiers.join(described_hop(edges, "database", "_x", "_d", src="shortName"), "_x").select("n", "src")
    return seeds.join(types, "n").join(orgs, "n", "left").join(dbs, "n", "left").select("n", "o", "typ", "src")


def _databases(edges: DataFrame, first: str, start_as: str, name_as: str, start_label: str | None = None) -> DataFrame:
    """start -first-> GraphXref -database-> GraphCvTerm, as the start and the database's name."""
    refs = described_hop(edges, first, start_as, "_x", start_label, "GraphXref")
    names = described_hop(edges, "database", "_x", "_d", "GraphXref", "GraphCvTerm", **{name_as: "shortName"})
    return refs.join(names, "_x").select(start_as, name_as)


def _cluster_scores(edges: DataFrame) -> DataFrame:
    """n with the score of each clustered interaction linked either way; a self-loop is one link."""
    links = edges.where(F.col("label") == "interactions")
    other = {"src": "dst", "dst": "src"}
    swapped = [F.col(other[c[:3]] + c[3:]).alias(c) if c[:3] in other else F.col(c) for c in links.columns]
    both = links.unionByName(links.where(F.col("src") != F.col("dst")).select(*swapped))
    scores = described_hop(both, "interactions", "n", "_c", _SEED, "GraphClusteredInteraction", mi_score="miscore")
    return scores.select("n", "mi_score")


def _bound_interactors(edges: DataFrame, side: str) -> DataFrame:
    """n, interactor and its type name for one side (A or B).

    The interactor binds only together with its interactorType term.
    """
    who = side.lower()
    rel = described_hop(edges, f"interactor{side}", "n", who, dst_label="GraphInteractor")
    types = described_hop(edges, "interactorType", who, "_t", dst_label="GraphCvTerm", **{f"typ_{who}": "shortName"})
    return rel.join(types, who).select("n", who, f"typ_{who}")


def _interactors_with_source(edges: DataFrame, side: str) -> DataFrame:
    who = side.lower()
    return _bound_interactors(edges, side).join(_databases(edges, "preferredIdentifier", who, f"src_{who}"), who, "left")


def _participants(edges: DataFrame, side: str) -> DataFrame:
    """n with its participant's biological role name and identification methods."""
    who = side.lower()
    rel = described_hop(edges, f"BIE_PARTICIPANT{side}", "n", "_p", dst_label="GraphEntity")
    roles = described_hop(edges, "biologicalRole", "_p", "_r", dst_label="GraphCvTerm", **{f"role_{who}": "shortName"})
    methods = described_hop(edges, "identificationMethods", "_p", f"idm_{who}", dst_label="GraphCvTerm")
    return rel.join(roles, "_p", "left").join(methods, "_p", "left").select("n", f"role_{who}", f"idm_{who}")


def _experiments(edges: DataFrame) -> DataFrame:
    """n with its experiment and the experiment's publication, host organism and method."""
    rel = described_hop(edges, "experiment", "n", "e", dst_label="GraphExperiment")
    pubs = described_hop(edges, "PUB_EXP", "p", "e", src_label="GraphPublication")
    hosts = described_hop(edges, "hostOrganism", "e", "o", dst_label="GraphOrganism")
    methods = described_hop(edges, "interactionDetectionMethod", "e", "d", dst_label="GraphCvTerm")
    return rel.join(pubs, "e", "left").join(hosts, "e", "left").join(methods, "e", "left")


def interaction_evidence(edges: DataFrame) -> DataFrame:
    """Each binary interaction flattened with its interactors, participants, experiment and sources.

    The required identifier path is joined first; every optional part is
    computed per interaction (or per interactor, participant, experiment) and
    left-joined once, so no input is rescanned per path. One row per
    combination of matches.
    """
    nt = described_hop(edges, "interactionType", "n", "nt", dst_label="GraphCvTerm")
    names = {"expansion": "shortName", "expansion_id": "mIIdentifier"}
    expansion = described_hop(edges, "complexExpansion", "n", "_ce", dst_label="GraphCvTerm", **names)
    out = (
        _databases(edges, "identifiers", "n", "source", _SEED)
        .join(nt, "n", "left")
        .join(_cluster_scores(edges), "n", "left")
        .join(expansion, "n", "left")
        .join(_interactors_with_source(edges, "A"), "n", "left")
        .join(_participants(edges, "A"), "n", "left")
        .join(_interactors_with_source(edges, "B"), "n", "left")
        .join(_participants(edges, "B"), "n", "left")
        .join(_experiments(edges), "n", "left")
    )
    return out.select(
        "n", "source", "nt", "mi_score", "expansion", "expansion_id",
        "a", "src_a", "typ_a", "role_a", "idm_a",
        "b", "src_b", "typ_b", "role_b", "idm_b",
        "e", "p", "o", "d",
    )


def interaction_summary(edges: DataFrame) -> DataFrame:
    """Distinct interactions and interactor pairs per source database and interaction type.

    The counts depend only on each interaction's sources, type names, bound
    interactor pairs and cluster scores, so those small per-interaction sets
    are joined instead of the full fan-out of the evidence rows.
    """
    sources = _databases(edges, "identifiers", "n", "source", _SEED).distinct()
    names = described_hop(edges, "interactionType", "n", "_nt", dst_label="GraphCvTerm", interaction_type="shortName")
    groups = sources.join(names.select("n", "interaction_type").distinct(), "n", "left")
    a = _bound_interactors(edges, "A").select("n", "a")
    b = _bound_interactors(edges, "B").select("n", "b")
    pairs = a.join(b, "n").distinct()
    scores = _cluster_scores(edges).groupBy("n").agg(F.max("mi_score").alias("_max"))
    per_group_n = groups.join(scores, "n", "left")
    counts = per_group_n.groupBy("source", "interaction_type").agg(
        F.count_distinct("n").alias("interactions"), F.max("_max").alias("max_mi_score")
    )
    pair_counts = (
        groups.join(pairs, "n")
        .select("source", "interaction_type", "a", "b")
        .distinct()
        .groupBy("source", "interaction_type")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    keys = ["source", "interaction_type"]
    joined = counts.join(
        pair_counts,
        [counts[k].eqNullSafe(pair_counts[k]) for k in keys],
        "left",
    )
    return joined.select(
        counts["source"], counts["interaction_type"], "interactions",
        F.coalesce(pair_counts["pairs"], F.lit(0)).cast("bigint").alias("pairs"), "max_mi_score",
    )
