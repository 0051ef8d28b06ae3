"""Small corpora made up for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, kept string, n_words string, text_key string, node string"


def prose(seed: int, words: int) -> str:
    """Invented words in short lines."""
    r = random.Random(seed)
    made = ["".join(r.choice(["ta", "mo", "ri", "sel", "Én", "u"]) for _ in range(r.randint(1, 4))) for _ in range(words)]
    return " ".join(w + r.choice(["", "", "", ".\n", ","]) for w in made)


def corpus() -> list[str | None]:
    """Ordinary, null, empty, blank, one-word, repeated, nearly equal and very long texts."""
    base = prose(1, 200)
    words = base.split(" ")
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (20, 90, 150)]
    shared = prose(2, 60)
    texts = [None, "", " \t\n\x0b ", "one", "One two", "one TWO", base, base, *near, base.upper()]
    texts += [prose(10, 80) + " " + shared, shared + " " + prose(11, 90), prose(12, 40) + " " + shared + " " + shared]
    texts += ["same words all over " * 50, prose(13, 30_000), "x" * 100_000, "a b c \x1c d\x85e", "tab\tand  two spaces \n end "]
    return texts + [prose(20 + i, 30 + i) for i in range(12)]


def documents(spark, texts=None):
    """The corpus with columns whose names operators use for themselves."""
    texts = corpus() if texts is None else texts
    rows = [(i, t, f"host{i % 3}", "own", None, "key", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
