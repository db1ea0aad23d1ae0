"""Small document tables made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, row string, part int, node long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


def odd_texts() -> list:
    """Texts with copies, near copies, nulls, empty, blank and very long ones."""
    base, other = words(1, 120), words(2, 300)
    near = [*base[:60], "changed", *base[61:]]
    return [" ".join(base), " ".join(near), "\n".join(base), " ".join(base), None, "", " \t\n", "one two", "ONE  Two", "one two three",
            " ".join(other), " ".join(other[:150] + words(3, 150)), " ".join(words(4, 30_000)), "Été à la plage. 漢字 ok", None]


def document_rows(texts: list) -> list[tuple]:
    """Rows whose extra columns bear names that operators use themselves. One
    row is repeated whole, one has no id and one no source."""
    rows = [(i * 3, text, "en", f"s{i % 3}", "x", 1, 2) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, texts[0], None, None, None, None, None), (999, "last one of all", "en", None, "x", 1, 2)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)
