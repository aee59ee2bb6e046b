"""Small document tables for the tests. All texts are made up here."""

import random

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def words(n, seed):
    """n made-up words, all different with near certainty over 1,000 seeds."""
    pick = random.Random(seed)
    return [f"{pick.choice(WORDS)}{pick.randrange(10**6)}" for _ in range(n)]


def documents(spark, texts, extra=True):
    """A table of documents with these texts and ids 0, 1, ...; `extra` adds
    columns whose names clash with results."""
    rows = [(at, text, "en", f"src{at % 3}", len(text or ""), "x") for at, text in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    if not extra:
        return spark.createDataFrame([row[:-1] for row in rows], schema)
    return spark.createDataFrame([(*row, "y") for row in rows], schema + ", score string, kept string")


ODD = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one",
    " é ß\t日本 語\r\n#*$ x",
    " ".join(["again"] * 120),
    "a\nb\na\n \nA b\na",
    "word " * 40_000,
]
