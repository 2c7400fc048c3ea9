"""Similar sets of features: an exact Tanimoto join, and the features of molecules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.functions.molecules import atom_chains
from kgloom.operators.network import Rounds

#: Length of a set's fingerprint.
_BITS = 1024
#: Sets compared at once, and those in a block at most.
_TILE = 2048
_BLOCK = 1 << 15
#: Blocks made, if there are sets enough, so that there is work for many tasks.
_LEAST_BLOCKS = 12


def structure_features(molecules: DataFrame) -> DataFrame:
    """``id`` and ``feature``: each atom chain of any structure text of an id, once. Malformed texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                chains = [atom_chains(t) or [] for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chains, pa.list_(pa.string()))], ["id", "features"])

    texts = molecules.where(F.col("structure") != "").select("id", "structure").distinct()
    return texts.mapInArrow(run, "id string, features array<string>").select("id", F.explode("features").alias("feature")).distinct()


def _fingerprints(sets: DataFrame) -> DataFrame:
    """``number``, ``size`` and ``bits`` of each set: every feature sets one of ``_BITS`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1)
            bits = np.zeros((batch.num_rows, _BITS), bool)
            row = np.repeat(np.arange(batch.num_rows), features.value_lengths().to_numpy())
            bits[row, features.flatten().to_numpy() % _BITS] = True
            packed = pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), features.value_lengths(), packed], ["number", "size", "bits"])

    hashed = F.transform("features", lambda f: F.crc32(f.cast("binary")))
    return sets.select("number", hashed.alias("features")).mapInArrow(run, "number bigint, size int, bits binary")


def _close(least: float) -> Callable[[pa.Table], pa.Table]:
    """Finds in two blocks of fingerprints the pairs of sets that may have the similarity ``least``."""

    def side(block: pa.Table) -> tuple[np.ndarray, ...]:
        block = block.sort_by("size")
        packed = np.frombuffer(b"".join(block["bits"].to_pylist()), np.uint8).reshape(-1, _BITS // 8)
        return block["number"].to_numpy(), block["size"].to_numpy().astype(np.float32), packed

    def run(block: pa.Table) -> pa.Table:
        left = side(block.filter(pc.equal(block["block"], block["low"])))
        right = side(block.filter(pc.equal(block["block"], block["high"])))
        found = [np.zeros((2, 0), np.int64)]
        for i in range(0, len(left[0]), _TILE):
            number, size, packed = (x[i : i + _TILE] for x in left)
            bits = np.unpackbits(packed, axis=1).astype(np.float32)
            spare = size - bits.sum(axis=1)
            # Sets of too different sizes cannot be similar.
            first, last = np.searchsorted(right[1], [size[0] * least - 0.5, size[-1] / least + 0.5])
            for j in range(first, last, _TILE):
                number2, size2, packed2 = (x[j : min(j + _TILE, last)] for x in right)
                bits2 = np.unpackbits(packed2, axis=1).astype(np.float32)
                # Each bit that only one of the sets has stands for a feature that the other lacks.
                shared = bits @ bits2.T + np.minimum(spare[:, None], size2 - bits2.sum(axis=1))
                # The margin keeps rounding from leaving out a pair.
                a, b = np.nonzero(shared >= (size[:, None] + size2) * (least / (1 + least)) - 0.01)
                found.append(np.stack((number[a], number2[b])))
        first, second = np.concatenate(found, axis=1)
        if block["low"][0] == block["high"][0]:  # a block with itself has each pair twice
            first, second = first[first < second], second[first < second]
        return pa.table({"first": first, "second": second})

    return run


def likely_pairs(sets: DataFrame, least: float) -> DataFrame:
    """``first`` and ``second`` of all pairs of sets that may have the similarity ``least``, and of few others.

    ``sets``, a written table, has ``number`` and the distinct ``features`` of each.
    """
    count = sets.count()
    blocks = max(min(-(-count // _TILE), _LEAST_BLOCKS), -(-count // _BLOCK), 1)
    block = F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int").alias("block")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = _fingerprints(sets).select("*", block).select("*", other)
    dealt = dealt.select("number", "size", "bits", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    # As many tasks as pairs of blocks: each is much work on few bytes.
    dealt = dealt.repartition(blocks * (blocks + 1) // 2, "low", "high")
    return dealt.groupBy("low", "high").applyInArrow(_close(least), "first bigint, second bigint")


def similar_sets(features: DataFrame, least: float = 0.5) -> DataFrame:
    """``a``, ``b`` and ``similarity`` of all pairs of ids that share enough of their distinct features, a < b.

    The similarity is the number of shared features by that of all features of
    the two. Sets are dealt into blocks, and every two blocks are compared by short fingerprints, which
    bound from above what two sets can share. Only pairs that may be similar
    by that bound leave their task, to be compared feature by feature, so no similar pair is lost and
    features that very many sets hold cost nothing more. Equal sets are compared once.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    keep = Rounds(features.sparkSession, "similar-sets")
    sets = keep(features.groupBy("id").agg(F.array_sort(F.collect_list("feature")).alias("features")))
    # Equal sets meet by a digest of their features, which keeps the keys short.
    digest = F.sha2(F.to_json("features"), 256)
    members = keep(sets.select("id", digest.alias("digest")))
    firsts = members.groupBy("digest").agg(F.min("id").alias("id")).withColumn("number", F.monotonically_increasing_id())
    firsts = keep(firsts)
    groups = keep(sets.join(firsts, "id").select("number", "features"))
    pairs = keep(likely_pairs(groups, least))
    pairs = pairs.join(groups.select(F.col("number").alias("first"), "features"), "first")
    pairs = pairs.join(groups.select(F.col("number").alias("second"), F.col("features").alias("others")), "second")
    shared = F.size(F.array_intersect("features", "others"))
    similarity = shared / (F.size("features") + F.size("others") - shared)
    alike = pairs.select("first", "second", similarity.alias("similarity")).where(F.col("similarity") >= least)
    members = keep(members.join(firsts.select("digest", F.col("number").alias("first")), "digest").select("first", "id"))
    others = members.select(F.col("first").alias("second"), F.col("id").alias("id2"))
    between = alike.join(members, "first").join(others, "second").select("id", "id2", "similarity")
    within = members.join(others, F.col("first") == F.col("second")).where(F.col("id") < F.col("id2"))
    both = between.unionByName(within.select("id", "id2", F.lit(1.0).alias("similarity")))
    return both.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"), "similarity")
