"""Made-up documents for the tests, odd rows included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score int, label string"


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def documents(spark, count=120, seed=5, edit=0.03):
    """Invented texts: fresh ones, exact copies and copies with some words
    replaced, then null, empty, blank, very short and very long ones and a
    repeated row. The columns size, score and label clash with names that
    operators use."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        if texts and rng.random() < 0.4:
            old = rng.choice(texts).split(" ")
            texts.append(" ".join(w if rng.random() > edit * rng.random() else "new" for w in old))
        else:
            texts.append(" ".join(words(rng, rng.randint(3, 120))).capitalize() + ".\nA line that many documents have in common.")
    texts += [None, "", " \n\t ", "one", "One two", "one TWO", "é ü\x0b𝒜 ñ", " ".join(words(rng, 60_000))]
    rows = [(n, t, ("en", "de", None)[n % 3], ("a", "b", "C", None)[n % 4], len(t or ""), "x", n, None)
            for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
