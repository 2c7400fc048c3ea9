"""Small invented texts and plain reference versions for the corpus operators."""

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    """Random lines of made-up words with some function words."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        out.append(rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.3 else "".join(rng.choices("bdaeiomnrst", k=rng.randint(3, 9))))
        if i % 17 == 16:
            out.append("\n")
    return " ".join(out)


def lower(text: str | None) -> str:
    """A-Z in lower case and nothing else."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


#: (doc_id, text): null, empty, blank and very long texts, repeated rows, a missing id, a near copy.
ODD_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, prose(4, 300)),
    (4, prose(4, 300)),
    (5, prose(4, 300) + " one more ending"),
    (None, prose(6, 80)),
    (7, "Two words"),
    (8, "two\vWORDS"),
    (9, prose(9, 120_000)),
    (10, "é ü " * 60),
    (11, "x" * 300_000),
]

#: Other columns of the input, named like columns that the operators add.
CLASHING = {"n_words": "int", "hits": "int", "ledger": "int", "row": "string", "shard": "int", "size": "int", "secrets": "int", "kind": "int"}


def odd_table(spark, rows=ODD_DOCS):
    """The documents with extra columns of clashing names."""
    names = ["doc_id bigint", "text string", *(f"{c} {t}" for c, t in CLASHING.items())]
    return spark.createDataFrame([(*r, *[None] * len(CLASHING)) for r in rows], ", ".join(names))
