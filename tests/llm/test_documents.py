"""Document operators against plain versions, on odd rows and on an empty table."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm.corpora import ODD_DOCS, SPACED, lower, odd_table, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kgloom.llm import contamination, packing, quality, scoring, secrets, shards, similar
from kgloom.llm.differencing import balance
from kgloom.llm.spans import replace_spans


@pytest.fixture(scope="module")
def docs(spark):
    return odd_table(spark)


@pytest.fixture(scope="module")
def empty(spark):
    return odd_table(spark, [])


def key(row):
    return tuple((v is not None, v) for v in row)


def test_contamination_matches_a_plain_search(spark, docs, empty):
    items = [("a", prose(4, 300)[40:300]), ("b", "two words"), ("c", None), (None, "x" * 300_000), ("d", "!?")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = words.findall(lower(text))
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    want = []
    for doc, text in ODD_DOCS:
        w, hit, found = words.findall(lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want.append((doc, len(w), len(hit), sorted(x for x in found if x)))
    hits = F.col("hits")
    for block_bytes in (8 << 20, 100_000):  # in one block and in many
        got = contamination.find_contamination(docs, bench, ["doc_id"], block_bytes=block_bytes).select(
            "doc_id", "n_words", contamination.hit_words(hits), contamination.hit_items(hits)
        )
        assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert contamination.find_contamination(empty, bench, ["doc_id"]).count() == 0
    assert contamination.find_contamination(docs, bench.limit(0), ["doc_id"]).where("size(hits) > 0").count() == 0


def test_contaminated_span_is_cut_from_the_text(spark):
    passage = prose(1, 16)
    docs = spark.createDataFrame([(1, f"é before {passage} after"), (2, "clean")], "doc_id int, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id int, text string")
    found = contamination.find_contamination(docs, bench, ["doc_id", "text"])
    cut = {r[0]: r[1] for r in found.select("doc_id", replace_spans(F.col("text"), F.col("hits"), "*")).collect()}
    assert cut == {1: "é before * after", 2: "clean"}


def shingles(text):
    w = SPACED.findall(lower(text))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def plain_classes(rows):
    """Per row: set size, links and smallest id reachable, comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {}
    for r, (doc, _) in zip(root, rows, strict=True):
        smallest[r] = min((x for x in (smallest.get(r), doc) if x is not None), default=None)
    return [(doc, len(s), n, smallest[r]) for (doc, _), s, n, r in zip(rows, sets, links, root, strict=True)]


def test_similar_documents_match_all_pairs(spark, docs, empty):
    got = similar.similar_documents(docs).collect()
    assert sorted(map(tuple, got), key=key) == sorted(plain_classes(ODD_DOCS), key=key)
    assert similar.similar_documents(empty).count() == 0


@pytest.mark.parametrize("most", [1, 50, 1 << 18])
def test_sets_are_compared_alike_in_any_number_of_steps(most):
    rng = random.Random(4)
    sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(30)] + [{1000}]
    sets += [s - {min(s)} or {2000} for s in sets[:20]]
    copies = [rng.randint(1, 3) for _ in sets]
    table = pa.table({
        "set_id": pa.array(range(len(sets)), pa.int64()),
        "copies": pa.array(copies, pa.int64()),
        "side": pa.array([-1] * len(sets), pa.int32()),
        "shingles": [np.array(sorted(s), "<u8").tobytes() for s in sets],
    })
    got = similar._compare(80, most)(table).to_pydict()
    near = [[j for j, t in enumerate(sets) if i != j and 100 * len(s & t) >= 80 * len(s | t)] for i, s in enumerate(sets)]
    assert got["links"] == [sum(copies[j] for j in n) for n in near] and sum(got["links"]) > 20
    assert all(got["dst"][i] == got["dst"][j] for i, n in enumerate(near) for j in n)


def test_similarity_at_the_limit_and_in_chains(spark, monkeypatch):
    """Small and large sets, each changed step by step, so that many pairs lie around the limit."""
    rows = []
    for size in (5, 8, 9, 10, 14, 25, 60, 150):
        words = prose(size, size).split()
        for step in range(12):
            rows.append((len(rows), " ".join(words)))
            if step % 3 == 2:
                words = [*words, f"more{step}"]
            else:
                words = [*words[1:], f"next{step}"]
    monkeypatch.setattr(similar, "_BLOCK", 7)  # compare groups in several blocks
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), bucket_keys=200).collect()
    assert sorted(map(tuple, got)) == sorted(plain_classes(rows))
    assert len({r["component_id"] for r in got}) < len(rows)


def test_size_boundary_follows_cost():
    assert similar.size_boundary({}, 80) == 0
    assert 10 < similar.size_boundary({10: 1000, 600: 5}, 80) < 600
    assert similar.size_boundary({600: 5000}, 80) == 0


def test_quality_ledger_measures_like_a_plain_version(docs, empty):
    m = F.col("ledger")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.with_ledger(docs)
    assert judged.columns == [*(c for c in docs.columns if c != "ledger"), "ledger"]
    got = judged.select("doc_id", *[m[f] for f in fields], quality.accepted(m, "base"))
    want = []
    for doc, text in ODD_DOCS:
        text = text or ""
        w = SPACED.findall(text)
        n = Counter(zip(w, w[1:], w[2:], strict=False))
        twice = {j for i in range(len(w) - 2) if n[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        bad = len(w) < 50 or 2 * len(twice) > len(w)
        symbols = sum(c in "#*$%&|<>" for c in text)
        want.append((doc, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(twice), not bad))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert quality.with_ledger(empty).count() == 0


def test_ablation_counts_what_a_rule_alone_rejects(spark):
    good, few = prose(1, 200), prose(2, 20)
    texts = [good, few, "# " * 30, good + " idiot scum" * 10]  # insults made up for the test
    judged = quality.with_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = {r["rule"]: (r["rejects"], r["alone_rejects"]) for r in quality.ablation(judged, "2").collect()}
    assert got["few_words"] == (2, 1)
    assert got["symbols"] == (1, 0)
    assert got["abuse"] == (1, 1)


def test_abuse_is_learned_for_every_labelled_language(spark):
    """The languages and their insults are made up for the test: one has a single stem, the other ten words."""
    words = {"xa": ["grumbelix", "grumbelo", "grumbelast"], "xb": [f"жук{c}ор" for c in "абвгдежзик"]}
    rows = []
    for i in range(400):
        lang, toxic = ("xa", "xb")[i % 2], int(i % 8 < 2)
        text = prose(i, 150).split(" ")
        if toxic:
            for j in range(6):
                text.insert(20 * j, words[lang][(i // 8 + j) % len(words[lang])])
        rows.append((i, " ".join(text), lang, toxic))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    insults = quality.learn_insults(docs.drop("toxic"), docs.where("doc_id < 200").select("doc_id", "toxic"))
    held_out = quality.with_ledger(docs.where("doc_id >= 200"), insults=insults)
    failed = F.col("ledger.failures").bitwiseAND(F.lit(quality.rule_mask(["abuse"]))) != 0
    assert held_out.where(failed != (F.col("toxic") == 1)).count() == 0
    assert quality.learn_insults(docs.drop("toxic"), docs.limit(0)) == []


def test_secret_spans_and_learned_formats(spark, docs, empty):
    rng = np.random.default_rng(3)

    def code(n, letters="0123456789abcdef"):
        return "".join(rng.choice(list(letters), n))

    capital = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    # All credentials here are made up for the test.
    known = [f"{prose(i, 9)} API-Key Token = '{code(24, capital + 'abcdefghijklmnop')}' {code(32)} AKIA{code(16, capital)}" for i in range(300)]
    new = [code(24, capital + "abcdefghijklmnop") for _ in range(100)]
    plain = [f"{a}{b}.example" for a, b in zip(prose(5, 400).split(), prose(6, 400).split(), strict=False)][:100]
    train = spark.createDataFrame([(i, f"{t} {prose(i + 900, 40).replace(' ', '')}") for i, t in enumerate(known)], "doc_id int, text string")
    formats = secrets.learn_formats(train)
    assert sum(map(formats.is_credential, new)) >= 90
    assert sum(map(formats.is_credential, plain)) <= 2
    text = f"é password: {code(12)} secret=short {'f' * 16}"
    one = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string"), ["doc_id"], formats=formats)
    assert [tuple(s) for s in one.first()["secrets"]] == [("assign", 2, 24), ("hex", 38, 54)]
    assert secrets.find_secrets(docs, ["doc_id"]).count() == len(ODD_DOCS)
    assert secrets.find_secrets(empty, ["doc_id"]).count() == 0


def test_bare_credentials_among_the_examples_do_not_hide_others():
    """A hundredth of the unlabelled examples are credentials, all made up for the test."""
    rng = np.random.default_rng(4)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnop")
    codes = ["".join(rng.choice(letters, 24)) for _ in range(430)]
    plain = [f"{a}{b}.example" for a, b in zip(prose(5, 5000).split(), prose(6, 5000).split(), strict=False)]
    plain = [p for p in plain if len(p) >= 12]
    formats = secrets.FormatScorer(codes[:300], plain[:2970] + codes[300:330])
    assert sum(map(formats.is_credential, codes[330:])) >= 90
    assert sum(map(formats.is_credential, plain[2970:3970])) <= 10


def test_scores_are_probabilities_and_beat_word_frequencies(spark, docs, empty):
    got = scoring.score_texts(docs, F.col("doc_id") != 5, ["doc_id"], frequent_words=64, frequent_strings=500)
    rows = {r["doc_id"]: r for r in got.collect()}
    tokens = {doc: [*SPACED.findall(lower(text)), "\n"] for doc, text in ODD_DOCS}
    seen = Counter(t for doc, text in ODD_DOCS if doc not in (None, 5) for t in tokens[doc])
    total = sum(seen.values())
    for doc, row in rows.items():
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in tokens[doc])
        assert (row["n_tokens"], row["n_known"]) == (len(tokens[doc]), sum(t in seen for t in tokens[doc]))
        assert row["train_tokens"] == total
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
        assert row["bits_per_byte"] == pytest.approx(-row["score"] * math.log2(10) / len(" ".join(tokens[doc]).replace(" \n", "\n").encode()))
    assert rows[5]["score"] > rows[5]["base_score"] * 2
    assert scoring.score_texts(empty, F.lit(True), ["doc_id"]).count() == 0
    untrained = scoring.score_texts(spark.createDataFrame([(1, "ab")], "doc_id int, text string"), F.lit(False), ["doc_id"])
    assert untrained.first()["score"] == pytest.approx(24 * math.log10(0.5))


class PlainTree:
    """Weighs contexts of up to three bytes one by one, straight from the definition."""

    def __init__(self, texts):
        self.seen, self.children, self.known = {}, {}, {}
        for text in texts:
            padded = b"\n\n\n" + text
            for i in range(3, len(padded)):
                for j in range(8):
                    bits, bit = padded[i] >> (8 - j) | 1 << j, padded[i] >> (7 - j) & 1
                    for n in range(4):
                        node = padded[i - n : i], bits
                        self.seen.setdefault(node, [0, 0])[bit] += 1
                        if n:
                            self.children.setdefault((padded[i - n + 1 : i], bits), set()).add(node)

    def weights(self, node):
        """Log probability of the node's bits by its own estimate and by the mixture."""
        if node not in self.known:
            a, b = self.seen[node]
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            mixed = own
            if len(node[0]) < 3:
                longer = sum(self.weights(child)[1] for child in self.children[node])
                mixed = np.logaddexp(own, longer) - math.log(2)
            self.known[node] = own, mixed
        return self.known[node]

    def log10(self, text):
        total, padded = 0.0, b"\n\n\n" + text
        for i in range(3, len(padded)):
            for j in range(8):
                bits, bit, one = padded[i] >> (8 - j) | 1 << j, padded[i] >> (7 - j) & 1, None
                for n in range(3, -1, -1):
                    node = padded[i - n : i], bits
                    if node in self.seen:
                        a, b = self.seen[node]
                        own, mixed = self.weights(node)
                        stop = 1 if n == 3 else math.exp(own - math.log(2) - mixed)
                        estimate = (b + 0.5) / (a + b + 1)
                        one = estimate if one is None else stop * estimate + (1 - stop) * one
                one = 0.5 if one is None else one
                total += math.log10(one if bit else 1 - one)
        return total


def test_scores_match_a_plain_tree_however_they_are_spread(spark):
    texts = [prose(i, 40) for i in range(12)] + ["", "é ü 漢字 " * 5 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    written = [" ".join(t.split()).encode() + b"\n" for t in texts]
    tree = PlainTree(t for i, t in enumerate(written) if i % 3)
    want = [tree.log10(t) for t in written]
    buckets = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, frequent in ((buckets, 1 << 20), ("3", 0), ("50", 100)):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = scoring.score_texts(
                docs, F.col("doc_id") % 3 != 0, ["doc_id"], depth=3, frequent_words=frequent, frequent_strings=frequent
            )
            assert [r["score"] for r in got.orderBy("doc_id").collect()] == pytest.approx(want, rel=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", buckets)


def test_shards_are_even_gapless_and_keep_copies_together(spark, empty):
    rows = [(i, prose(i % 700, 5 + i % 90)) for i in range(2000)] + [(None, None), (None, ""), (3, "again")]
    got = shards.balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4, bucket_groups=150).collect()
    assert len(got) == len(rows)
    size, slots, groups = Counter(), {}, {}
    for r in got:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert max(size.values()) - min(size.values()) <= 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    assert shards.balanced_shards(empty).count() == 0


def test_differencing_balances_better_than_largest_first():
    sizes = np.random.default_rng(1).integers(1, 1000, 200)
    parts = balance(sizes, 8)
    sums = np.bincount(parts, sizes, 8)
    greedy = np.zeros(8)
    for s in np.sort(sizes)[::-1]:
        greedy[greedy.argmin()] += s
    assert np.ptp(sums) <= np.ptp(greedy)
    assert len(balance(np.zeros(0, int), 3)) == 0


def test_ids_equal_those_of_the_reference_tokeniser():
    """Texts with white space of every length, which the tokeniser takes as one piece."""
    ours = packing.load_tokenizer(packing.default_tokenizer())
    theirs = Tokenizer.from_file(packing.default_tokenizer().replace(".tiktoken", ".json"))
    long = ["a" + " " * 20_000 + "b", "\t " * 9000 + "\n", "\n" * 12_000 + "é" + "\u3000" * 12_000 + "<|endoftext|>", "\xa0" * 9_999 + "x"]
    for text in [*long, *(t or "" for _, t in ODD_DOCS), "it's 12  x\r\n!!"]:
        assert ours.encode(text) == theirs.encode(text, add_special_tokens=False).ids
    for space in " \t\n":
        assert len(ours.encode(space * 2_000_000 + "x")) > 1


def test_packed_pieces_put_every_text_back_together(docs, empty):
    path = packing.default_tokenizer()
    encode = packing.load_tokenizer(path)
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, ["doc_id"]).collect()
    pieces, windows = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in ODD_DOCS:
        if doc is not None:
            parts = sorted(pieces[doc], key=lambda r: r["start"])
            ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist()
            assert ids[-1] == 0 and encode.decode(ids[:-1]) == (text or "")
            assert [p["start"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
            assert all(p["doc_tokens"] == len(ids) for p in parts)
    used = 0
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 1024
        used += end
    assert used > 0.99 * 1024 * (len(windows) - 4)  # the last window of each task
    assert packing.pack_documents(empty, path, ["doc_id"]).count() == 0


def test_crc_of_ids_is_that_of_little_endian_words(spark):
    row = packing.pack_documents(spark.createDataFrame([(1, "")], "doc_id int, text string"), packing.default_tokenizer(), ["doc_id"])
    assert row.select(F.crc32("ids")).first()[0] == zlib.crc32(b"\0\0\0\0")
