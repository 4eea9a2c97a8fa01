import random

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near-copies, shared passages, NULLs, empty and long texts, repeated rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(80)
    texts = [None, "", " \n\t ", "one", "one", "One", "two words", prose(3000), "a" * 500]
    for i in range(40):
        text = prose(draw.randint(20, 200))
        near = text.split(" ")
        near[draw.randrange(len(near))] = "changed"
        texts += [text, text if i % 3 else " ".join(near), f"{prose(30)}\n{passage}\n{prose(20)}", f"{prose(9)} {passage[:150]} é {prose(5)}"]
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}", -1, "extra") for i, text in enumerate(texts)]
    rows += [(None, "no key, but a text of more than a few words", "en", "s1", -1, "extra"), rows[12]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, node string")
