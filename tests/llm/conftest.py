import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n_words: int, letters: str = "abcdefghij") -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(n_words))


@pytest.fixture(scope="session")
def docs(spark):
    """Invented documents: copies, near copies, shared lines, and odd rows."""
    base, line = prose(1, 300), "A line that several documents share."
    edited = base.split(" ")
    edited[100], edited[200] = "changed", "again"
    texts = [
        base, base, " ".join(edited), base + "\n" + line, prose(2, 200) + "\n" + line, line.upper() + " \n" + prose(3, 90) + "\n" + line,
        prose(4, 4000), prose(5, 60) + "\n" + base[300:1100], "ab cd " * 300, "x" * 5000, "one two three", "Ünïcode wörds here, ÉÉ éé", "", None, " \n\t\n", "!!! 123 ... $$$", None,
    ]
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 6 == 5 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
