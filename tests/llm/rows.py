"""Small documents with odd rows, shared by the tests. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"

ODD_TEXTS = [None, "", " \t\n", "word", "a b\n\na b\n a b", "Ünï cödé  text\r\nof bytes", "x" * 5000, "one two three four five six seven eight nine ten"]


def odd_documents(spark, seed: int = 3, n: int = 60):
    """Random short texts with copies, nulls in every column, a repeated row and columns named like results."""
    draw = random.Random(seed)
    words = ["ash", "birch", "cedar", "date", "elm", "fir", "gum", "hazel"]
    rows = []
    for i in range(n):
        text = draw.choice(ODD_TEXTS) if i % 4 == 0 else " ".join(draw.choices(words, k=draw.randint(1, 90)))
        if i % 7 == 3:
            text = rows[-1][1]
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", None]), draw.choice([None, 5]), "clash", None))
    rows += [(None, "no id here", None, None, None, None, None), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def as_dict(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
