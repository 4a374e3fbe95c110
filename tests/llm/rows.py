"""Small tables for the tests: made-up texts with copies, nulls and other odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, n long"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """Invented words; made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Empty, tiny, long, repeated and nearly repeated texts; made up for the tests."""
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "other"
    passage = prose(2, 90, "ijklmné")
    return [
        None, "", " ", "one", "One", "two words", "\n\n", base, base, " ".join(changed), base.upper(), base + " tail",
        f"{prose(3, 40)} {passage} {prose(4, 30)}", f"{prose(5, 20)} {passage}", passage[:-9] + prose(6, 50), "a" * 1500, "ab" * 700 + "c" * 500,
        prose(7, 20_000), prose(8, 300), "日本語のテキスト " * 40, "x y　z  \t q\r\n" * 60,
    ]


def documents(spark, texts: list[str | None]):
    """A table of documents with columns whose names operators use themselves, some ids and values null."""
    rows = [(i * 3 + 1, t, None if i % 4 == 0 else "en", [None, "a", "b", "a"][i % 4], None if t is None else len(t), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def repeated(spark, texts: list[str | None]):
    """The same table with every fifth row twice."""
    table = documents(spark, texts)
    return table.union(table.where("doc_id % 5 = 0"))
