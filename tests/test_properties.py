"""Properties of dedupe, the duplicate report and number texts on generated rows."""

import random
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kgloom.operators.dedupe import shortest_double_text
from kgloom.plans.inputs import GraphInputs
from kgloom.presets.biomedical import SCHEMA

RAW = "sourceDomainId string, targetDomainId string, type string"

ends = st.sampled_from(["drugbank.DB00001", "drugbank.DB00002", "DRUGBANK.DB00002", "uniprot.P1", "", None])
labels = st.sampled_from(["DrugHasTarget", "DrugHasTarget ", "", None])
rows = st.lists(st.tuples(ends, ends, labels), min_size=0, max_size=40)


def test_doubles_become_their_shortest_text(spark):
    rng = random.Random(5)
    values = [0.0, -0.0, 0.5, 1e-200, -1.5e300, 1e16, 9999999999999998.0, 1e-4, 9.999e-5, 123.0, 2e-3, float("inf")]
    values += [rng.random() for _ in range(2000)] + [rng.uniform(1, 10) * 10 ** rng.randint(-300, 15) for _ in range(2000)]
    df = spark.createDataFrame([(v, repr(v)) for v in values] + [(None, None), (float("nan"), None)], "v double, text string")
    wrong = df.select("text", shortest_double_text(F.col("v")).alias("got")).where(~F.col("got").eqNullSafe(F.col("text")))
    assert wrong.collect() == []
