"""A good first split of a network into communities, from moves that many nodes make at once.

Nodes are dealt into blocks and known by their place there. The links from one
block to another are one row of packed places, so a round moves a few bytes for
each link, and numpy finds the best moves of a block's nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgloom.operators.network import Rounds

#: Link ends in a block, on average, and the fewest blocks. Both are fixed, since the split depends on the blocks.
_BLOCK_ENDS, _BLOCKS = 3_000_000, 12
#: A network of communities with no more links and nodes than this is finished in one task.
_SMALL = 1_000_000
#: Rounds without fewer moves than ever before, after which more rounds are of no use.
_STALLED = 12
#: Smaller rises of modularity are rounding.
_LEAST = 1e-12

#: Links from the nodes ``places`` of a block, ordered by where they lead: ``counts`` of them to each of the nodes ``into``.
_TILES = "source int, target int, places binary, into binary, counts binary, weights binary"
#: A block's nodes: their link ends and the numbers of their communities. ``moved`` counts the last moves.
_STATE = "block int, degree binary, home binary, moved bigint"
#: The communities ``ids[labels]`` that links bring to a block's nodes, or in one row what the block knows of its own nodes.
_NEWS = "target int, into binary, counts binary, labels binary, weights binary, ids binary, totals binary, degree binary, home binary"


def _longs(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int64)


def _ints(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int32)


def _row(schema: str, **values) -> dict:
    """A row of the schema with arrays packed and nulls for what is missing."""
    names = [column.split()[0] for column in schema.split(", ")]
    return {n: v.tobytes() if isinstance(v := values.get(n), np.ndarray) else v for n in names}


def _table(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[kind]) for n, kind in (column.split() for column in schema.split(", "))]))


def _tile(links: pa.Table) -> pa.Table:
    """Pack the links from one block to another."""
    place, to, weight = (links[c].to_numpy() for c in ("place", "to_place", "weight"))
    order = np.lexsort((place, to))
    into, counts = np.unique(to, return_counts=True)
    packed = {"places": place[order].astype(np.int32), "into": into.astype(np.int32), "counts": counts.astype(np.int32), "weights": weight[order]}
    return _table(_TILES, [_row(_TILES, source=links["source"][0].as_py(), target=links["target"][0].as_py(), **packed)])


def _start(nodes: pa.Table) -> pa.Table:
    """Pack the nodes of one block. Places without a node stay empty."""
    place = nodes["place"].to_numpy()
    degree, home = np.zeros((2, place.max() + 1), np.int64)
    degree[place], home[place] = nodes["degree"].to_numpy(), nodes["home"].to_numpy()
    return _table(_STATE, [_row(_STATE, block=nodes["block"][0].as_py(), degree=degree, home=home, moved=0)])


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block``, ``id`` and ``total``: the link ends that each community has in a block."""
    for batch in batches:
        for block, degree, home in zip(batch["block"].to_pylist(), batch["degree"], batch["home"], strict=True):
            degree, home = _longs(degree), _longs(home)
            ids, label = np.unique(home[degree > 0], return_inverse=True)
            total = np.zeros(len(ids), np.int64)
            np.add.at(total, label, degree[degree > 0])
            columns = [pa.array(np.full(len(ids), block, np.int32)), pa.array(ids), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "id", "total"])


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and ``home`` of every node, by number."""
    for batch in batches:
        for block, degree, home in zip(batch["block"].to_pylist(), batch["degree"], batch["home"], strict=True):
            place = np.flatnonzero(_longs(degree))
            yield pa.RecordBatch.from_arrays([pa.array((block << 32) + place), pa.array(_longs(home)[place])], ["node", "home"])


def _has_turn(numbers: np.ndarray, turn: int) -> np.ndarray:
    """One random half of the nodes in every even turn, the other half in the next."""
    mixed = numbers.astype(np.uint64) + np.uint64((turn // 2 + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(40)) % np.uint64(2) == turn % 2


def _tell(turn: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Tell the neighbours of one block's nodes, if they have their turn, where these nodes are."""

    def run(tiles: pa.Table, known: pa.Table) -> pa.Table:
        own = known.filter(pc.is_valid(known["home"]))
        shares = known.filter(pc.is_valid(known["id"])).sort_by("id")
        ids, totals = shares["id"].to_numpy(), shares["total"].to_numpy()
        block, degree, home = own["block"][0].as_py(), _longs(own["degree"][0]), _longs(own["home"][0])
        label = np.minimum(np.searchsorted(ids, home), len(ids) - 1)
        news = [_row(_NEWS, target=block, degree=degree, home=home, totals=totals[label])]
        for tile in range(tiles.num_rows):
            target = tiles["target"][tile].as_py()
            places, into, counts = (_ints(tiles[c][tile]) for c in ("places", "into", "counts"))
            asked = np.ones(len(into), bool) if turn is None else _has_turn((target << 32) + into.astype(np.int64), turn)
            links = np.repeat(asked, counts)
            used, labels = np.unique(label[places[links]], return_inverse=True)
            told = {"labels": labels.astype(np.int32), "weights": _longs(tiles["weights"][tile])[links], "ids": ids[used], "totals": totals[used]}
            news.append(_row(_NEWS, target=target, into=into[asked], counts=counts[asked], **told))
        return _table(_NEWS, news)

    return run


def _summed(node: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each ``node`` and ``label`` once, in order, with the sum of their weights."""
    if not len(node):
        return node, label, weight
    width = int(label.max()) + 1
    pair = node.astype(np.int64) * width + label
    order = np.argsort(pair)
    pair = pair[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    return pair[first] // width, pair[first] % width, np.add.reduceat(weight[order], first)


def _near(news: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a block knows of its own nodes, and the ``node``, ``id``, ``total`` and ``weight`` of each node's links to each community."""
    mine = pc.is_valid(news["home"])
    own, told = news.filter(mine), news.filter(pc.invert(mine))
    if not told.num_rows:
        return own, *np.zeros((4, 0), np.int64)
    ids, first = np.unique(np.concatenate([_longs(v) for v in told["ids"]]), return_index=True)
    totals = np.concatenate([_longs(v) for v in told["totals"]])[first]
    node = np.concatenate([np.repeat(_ints(i), _ints(c)) for i, c in zip(told["into"], told["counts"], strict=True)])
    label = np.concatenate([np.searchsorted(ids, _longs(i))[_ints(v)] for i, v in zip(told["ids"], told["labels"], strict=True)])
    node, label, weight = _summed(node, label, np.concatenate([_longs(v) for v in told["weights"]]))
    return own, node, ids[label], totals[label], weight


def _best_homes(ends: int, degree: np.ndarray, home: np.ndarray, total: np.ndarray, near: tuple[np.ndarray, ...]) -> tuple[np.ndarray, int]:
    """The communities of the nodes after each one's best move, if that raises modularity, and the number of moves.

    ``near`` has the ``node``, ``id``, ``total`` and ``weight`` of each node's links to each community; ``total`` is that of its own.
    """
    node, ids, totals, weight = near
    if not len(node):
        return home, 0
    inside = ids == home[node]
    kept = np.zeros(len(home))
    kept[node[inside]] = weight[inside]
    given_up = 2.0 * kept / ends - 2.0 * degree * (total - degree) / ends / ends
    pull = np.where(inside, -np.inf, 2.0 * weight / ends - 2.0 * degree[node] * totals / ends / ends)
    first = np.flatnonzero(np.diff(node, prepend=-1))
    best = np.full(len(home), -np.inf)
    best[node[first]] = np.maximum.reduceat(pull, first)
    moves = (pull == best[node]) & (pull - given_up[node] > _LEAST)
    after = home.copy()
    after[node[moves]] = ids[moves]
    return after, int(np.count_nonzero(after != home))


def _decide(ends: int) -> Callable[[pa.Table], pa.Table]:
    """Make the best moves of the nodes of one block that have their turn."""

    def run(news: pa.Table) -> pa.Table:
        own, *near = _near(news)
        degree, home, total = (_longs(own[c][0]) for c in ("degree", "home", "totals"))
        home, moved = _best_homes(ends, degree, home, total, near)
        return _table(_STATE, [_row(_STATE, block=own["target"][0].as_py(), degree=degree, home=home, moved=moved)])

    return run


def _finish(ends: int, share: float, rounds: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Move the communities of a small network, and theirs, until none joins another."""

    def run(links: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        names, degree = members["node"].to_numpy(), members["degree"].to_numpy()
        a, b, weight = np.searchsorted(names, links["a"].to_numpy()), np.searchsorted(names, links["b"].to_numpy()), links["weight"].to_numpy()
        homes = np.arange(len(names))
        while True:
            home, last = np.arange(len(degree)), np.inf
            for turn in range(rounds):
                asked = _has_turn(a, turn)
                total = np.zeros(len(degree), np.int64)
                np.add.at(total, home, degree)
                node, ids, summed = _summed(a[asked], home[b[asked]], weight[asked])
                home, moved = _best_homes(ends, degree, home, total[home], (node, ids, total[ids], summed))
                if moved + last <= share * len(degree):
                    break
                last = moved
            left, home = np.unique(home, return_inverse=True)
            homes, joined = home[homes], np.zeros(len(left), np.int64)
            np.add.at(joined, home, degree)
            apart = home[a] != home[b]
            a, b, weight = _summed(home[a[apart]], home[b[apart]], weight[apart])
            if len(left) == len(degree) or not len(a):
                first = np.unique(homes, return_index=True)[1]
                return pa.table({"node": names, "home": names[first][homes]})
            degree = joined

    return run


def _merge(news: pa.Table) -> pa.Table:
    """The links between communities that one block's nodes have."""
    own, node, ids, _, weight = _near(news)
    home = _longs(own["home"][0])[node]
    return pa.table({"a": home, "b": ids, "weight": weight}).filter(pa.array(home != ids)).group_by(["a", "b"]).aggregate([("weight", "sum")]).rename_columns(["a", "b", "weight"])


def _news(tiles: DataFrame, state: DataFrame, turn: int | None) -> DataFrame:
    """What all blocks tell each other, with the communities' sums of link ends."""
    shares = state.mapInArrow(_shares, "block int, id bigint, total bigint")
    totals = shares.select("block", "id", F.sum("total").over(Window.partitionBy("id")).alias("total"))
    known = state.select("block", "degree", "home").unionByName(totals, allowMissingColumns=True)
    return tiles.groupBy("source").cogroup(known.groupBy("block")).applyInArrow(_tell(turn), _NEWS).groupBy("target")


def _packed(keep: Rounds, both: DataFrame) -> DataFrame:
    block, place = (lambda c: F.shiftright(c, 32).cast("int")), (lambda c: F.col(c).bitwiseAND((1 << 32) - 1))
    links = both.select(block("a").alias("source"), block("b").alias("target"), place("a").alias("place"), place("b").alias("to_place"), "weight")
    return keep(links.groupBy("source", "target").applyInArrow(_tile, _TILES))


def _settled(keep: Rounds, tiles: DataFrame, nodes: DataFrame, ends: int, share: float, rounds: int) -> DataFrame:
    """The packed nodes (``node``, ``degree``, ``home``) once no more than the share of them moves, moves get no fewer, or after so many rounds."""
    place = F.col("node").bitwiseAND((1 << 32) - 1).alias("place")
    rows = nodes.select(F.shiftright("node", 32).cast("int").alias("block"), place, "degree", "home")
    state, count, last = keep(rows.groupBy("block").applyInArrow(_start, _STATE)), nodes.count(), float("inf")
    fewest, since = float("inf"), 0
    for turn in range(rounds):
        after = keep(_news(tiles, state, turn).applyInArrow(_decide(ends), _STATE))
        keep.remove(state)
        state, moved = after, after.agg(F.sum("moved")).first()[0] or 0
        fewest, since = (moved + last, turn) if moved + last < fewest else (fewest, since)
        if moved + last <= share * count or turn - since >= _STALLED:
            break
        last = moved
    return state


def numbered_nodes(keep: Rounds, links: DataFrame) -> DataFrame:
    """``node`` and ``number`` of the ends of the links ``a``, ``b``: the number of its block and, in the low 32 bits, its place there."""
    blocks = max(_BLOCKS, -(-2 * links.count() // _BLOCK_ENDS))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    place = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    return keep(nodes.withColumn("block", block).select("node", (F.shiftleft("block", 32) + place).alias("number")))


def first_split(keep: Rounds, both: DataFrame, nodes: DataFrame, ends: int, share: float, rough: float = 0.1) -> DataFrame:
    """``node`` and ``home`` for the ``nodes`` (``node``, ``degree``) of the links ``both`` ways, all by number.

    Nodes start alone. In each round, half of them move to the neighbouring community that raises modularity most,
    until few still do; then whole communities move in the same way, and theirs. At last single nodes
    move again, until no more than the share of them does. Moves made at once can spoil each other, so rounds are limited.
    """
    tiles = _packed(keep, both)
    homes = members = keep(nodes.select("node", "degree", F.col("node").alias("home")))
    level, small = tiles, False
    while not small:
        state = _settled(keep, level, members, ends, rough, 10)
        moved = keep(state.mapInArrow(_homes, "node bigint, home bigint"))
        homes = _followed(keep, homes, moved)
        links = _news(level, state, None).applyInArrow(_merge, "a bigint, b bigint, weight bigint")
        links = keep(links.groupBy("a", "b").agg(F.sum("weight").alias("weight")))
        joined = moved.join(members.select("node", "degree"), "node").groupBy("home").agg(F.sum("degree").alias("degree"))
        before, members = members.count(), keep(joined.select(F.col("home").alias("node"), "degree", "home"))
        small = links.count() <= _SMALL and members.count() <= _SMALL
        if not small:
            if members.count() == before:
                break
            level = _packed(keep, links)
    if small:
        rest = links.withColumn("all", F.lit(0)).groupBy("all").cogroup(members.withColumn("all", F.lit(0)).groupBy("all"))
        homes = _followed(keep, homes, keep(rest.applyInArrow(_finish(ends, rough, 10), "node bigint, home bigint")))
    state = _settled(keep, tiles, homes.join(nodes, "node"), ends, share, 100)
    return keep(state.mapInArrow(_homes, "node bigint, home bigint"))


def _followed(keep: Rounds, homes: DataFrame, moved: DataFrame) -> DataFrame:
    """The nodes' communities after these have moved (``node``, ``home``) themselves."""
    return keep(homes.join(moved.select(F.col("node").alias("home"), F.col("home").alias("next")), "home").select("node", F.col("next").alias("home")))
