"""Small made-up documents for the tests: repeats, near copies, odd characters, nulls."""

import random


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(2, 7))) for _ in range(words))


def made_up_documents() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    base = [sentence(rng, 60) for _ in range(6)]
    passage = sentence(rng, 50)
    docs: list[str | None] = [None, "", " \n\t ", "one", "One  ONE", "x" * 900, "ab " * 300]
    for text in base:
        words = text.split()
        docs += [text, text, text.upper(), text.replace(" ", "  "), "\n".join(text.split(" ", 30))]
        for _ in range(4):
            changed = list(words)
            changed[rng.randrange(60)] = "new"
            docs.append(" ".join(changed))
        docs.append(sentence(rng, 20) + "\n" + passage + "\n" + sentence(rng, 15))
    return list(enumerate(docs))


def table(spark, rows=None):
    """The documents with columns beside them whose names an operator might use itself."""
    rows = made_up_documents() if rows is None else rows
    return spark.createDataFrame([(i, t, 1, "z", "k") for i, t in rows], "doc_id long, text string, n long, key string, kept string").repartition(3)
