"""Quality rules as a ledger of failure bits, and policies over it.

Every rule is evaluated once. A document's ledger entry keeps its measurements
and one bit for each failed rule. A policy is a version name and a mask of the
rules that reject, so changing a policy, or asking what a rule alone removes,
reads the ledger and never the texts.

Only built-in column functions are used, and nothing is shuffled to fill the ledger.
Abusive words are known for English. Those of other languages are learned from
documents that are labelled as toxic or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_LETTERS = r"\p{L}+"

#: English insults that mark a text as abusive when they are frequent.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]


def _rules(m: Column) -> dict[str, Column]:
    """Each rule's name and failure condition, in bit order. New rules go last."""
    n = m["n_words"]
    return {
        "few_words": n < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * n,
        "symbols": 10 * m["n_symbols"] > n,
        "repeated_lines": 100 * m["n_dup_lines"] > 40 * m["n_lines"],
        "short_words": m["word_chars"] < 3 * n,
        "long_words": m["word_chars"] > 10 * n,
        "abuse": (m["n_insults"] >= 2) & (200 * m["n_insults"] > n),
    }


RULES = ["few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words", "abuse"]

#: Rules that reject a document, by policy version.
POLICIES = {"base": ["few_words", "repeated_words"], "2": RULES}


def rule_mask(rules: Sequence[str]) -> int:
    """The bits of some rules."""
    return sum(1 << RULES.index(r) for r in set(rules))


def learn_insults(docs: DataFrame, labels: DataFrame, sample: int = 500) -> list[str]:
    """Beginnings of words that mark a text as abusive, from the ``toxic`` labels (1 or 0) of some documents.

    ``docs`` have ``doc_id``, ``text`` and ``lang``. Of each language about ``sample`` toxic and as many
    other documents are read, chosen by the hash of their ids, so the cost does not grow with the labels.
    A beginning of four to eight letters is taken if a tenth of a language's toxic documents
    have it, or have it as often as the rule asks, far more than chance allows, and in no
    language more than a fiftieth of the others do.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = docs.select("doc_id", lang).join(known, "doc_id")
    sizes = marked.groupBy("lang", "toxic").agg(F.count(F.lit(1)).alias("n"))
    chosen = marked.join(F.broadcast(sizes), ["lang", "toxic"]).where(F.pmod(F.xxhash64("doc_id"), "n") < sample)
    chosen = chosen.select("doc_id", "lang", "toxic").distinct()
    texts = docs.select("doc_id", lang, F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])

    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    read = chosen.groupBy("lang").agg(toxic.alias("all_toxic"), clean.alias("all_clean"))
    # Counted before the words are exploded, or the text would be split again for each of them.
    texts = texts.select("doc_id", "lang", "toxic", F.size(F.split("text", _SPACE)).alias("n"), F.lower("text").alias("text"))
    words = texts.select("doc_id", "lang", "toxic", "n", F.explode(F.regexp_extract_all("text", F.lit(_LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= 4).groupBy("doc_id", "lang", "toxic", "n", "word").agg(F.count(F.lit(1)).alias("times"))
    stems = words.withColumn("size", F.explode(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(8)))))
    stems = stems.groupBy("doc_id", "lang", "toxic", "n", F.expr("substring(word, 1, size)").alias("stem")).agg(F.sum("times").alias("times"))
    kinds = F.when((F.col("times") >= 2) & (200 * F.col("times") > F.col("n")), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    counts = stems.select("lang", "toxic", "stem", F.explode(kinds).alias("often")).groupBy("lang", "stem", "often")
    counts = counts.agg(toxic.alias("t"), clean.alias("c")).join(F.broadcast(read), "lang")
    chance = F.col("all_toxic") * (F.col("c") + 1) / (F.col("all_clean") + 2)
    surprise = F.col("t") * F.log(F.col("t") / chance) - F.col("t") + chance
    marks = (F.col("t") > chance) & (10 * F.col("t") >= F.col("all_toxic")) & (surprise > F.when(F.col("often"), 7.5).otherwise(10))
    false_hits = F.max(F.when(F.col("c") > 1, F.col("c") / F.col("all_clean")).otherwise(0))
    found = counts.groupBy("stem", "often").agg(F.max(F.when(marks, F.col("t"))).alias("t"), false_hits.alias("false_hits"))
    support = {r["stem"]: r["t"] for r in found.where("t > 0 and false_hits <= 0.02").groupBy("stem").agg(F.max("t").alias("t")).collect()}
    # Of beginnings that the same documents have, the longest says most; it stands for all that begin with it.
    best = [s for s, t in support.items() if not any(o != s and o.startswith(s) and 10 * n >= 9 * t for o, n in support.items())]
    new = [s for s in best if not any(w.startswith(s) for w in INSULTS)]
    return sorted(s for s in new if not any(o != s and s.startswith(o) for o in new))


def _insults(stems: Sequence[str]) -> str:
    """A pattern for the known insults and for all words that begin with one of the stems."""
    known = rf"\b(?i:{'|'.join(INSULTS)})\b"
    return rf"{known}|(?<!\p{{L}})(?iu:{'|'.join(stems)})\p{{L}}*+" if stems else known


def with_ledger(docs: DataFrame, text: str = "text", insults: Sequence[str] = ()) -> DataFrame:
    """The documents with a ``ledger`` column: measurements and ``failures``, a bit for each failed rule.

    ``insults`` are beginnings of abusive words, besides the English ones that are always known.

    An input column named ``ledger`` is replaced. A null or blank text has no
    words and fails ``few_words``. Repeated rows are each judged alone.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "ledger"]).alias("doc")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    df = docs.select(kept, whole.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD))
    df = df.withColumns({"words": F.array_remove(F.split("text", _SPACE), ""), "lines": lines})
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    df = df.withColumn("windows", windows)
    again = F.size("windows") > F.size(F.array_distinct("windows"))
    measures = F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(again, _repeated(F.col("windows"))).otherwise(0).cast("bigint").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(_insults(insults))).cast("bigint").alias("n_insults"),
    )
    # A generator keeps later filters on the ledger above it; pushed down, they would compute all of this again.
    df = df.select("doc", F.inline(F.array(F.struct(measures.alias("m")))))
    rules = _rules(F.col("m"))
    failures = sum((F.when(rules[r], 1 << i).otherwise(0) for i, r in enumerate(RULES)), F.lit(0))
    return df.select("doc.*", F.struct("m.*", failures.cast("bigint").alias("failures")).alias("ledger"))


def _repeated(windows: Column) -> Column:
    """Words inside a three-word window that the text has more than once."""
    placed = F.array_sort(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

    def same(s: Column, i: Column, x: Column) -> Column:
        return F.coalesce(F.get(s, i)["key"] == x["key"], F.lit(False))

    found = _let(placed, lambda s: F.filter(s, lambda x, i: same(s, i + 1, x) | ((i > 0) & same(s, i - 1, x))))
    starts = F.array_sort(F.transform(found, lambda x: x["at"]))
    new_words = _let(
        starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3))))
    )
    return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def accepted(ledger: Column, policy: str) -> Column:
    """True where a document fails none of the policy's rules."""
    return ledger["failures"].bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, documents it ``rejects``, and those it ``alone_rejects``.

    The ledger is first counted by failure bits, so what is compared with the
    rules has at most one row for each combination of bits.
    """
    mask = rule_mask(POLICIES[policy])
    bits = F.col("ledger")["failures"].bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit")) for r in POLICIES[policy]])
    rows = counts.select("bits", "n", F.inline(names))
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejects"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("alone_rejects"),
    )
