"""Small made-up documents for the tests: ordinary prose, repeats, and odd rows."""

import random

VOCABULARY = "alder birch cedar dogwood elm fir ginkgo hazel ironwood juniper katsura larch maple nutmeg oak pine quince rowan spruce tamarack".split()

ODD = [None, "", " \n\t ", "one", "\n\n", "é ü \x0b x", "A|B", "." * 3000, "word " * 400, "Zeile\r\nzwei\r\n", "\U0001f332 tree \U0001f332"]


def prose(seed: int, words: int = 120, line: int = 12) -> str:
    """Made-up sentences of random tree names and numbers, one a line."""
    draw = random.Random(seed)
    text = [draw.choice(VOCABULARY) + (str(draw.randrange(60)) if draw.random() < 0.7 else "") for _ in range(words)]
    return "\n".join(" ".join(text[i : i + line]).capitalize() + "." for i in range(0, words, line))


def frame(spark, texts, first=0):
    """A table of documents with ids from ``first`` on."""
    return spark.createDataFrame([(first + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
