import os
import random

import pytest
from tokenizers import Tokenizer

from orderstar.llm import bpe
from tests.llm.texts import ODD, frame, prose

FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def test_equals_the_library(spark, path):
    letters = "aab'sStTdDlL.,!?0123 \n\t\x0b\x00\x1c\x85\xa0 　éÉßΣσςİıÄöé日本語한글🌲👩‍👩‍👧<|>​́"
    draw = random.Random(3)
    texts = [*ODD, "ΟΔΟΣ ΣΑΣ", "x<|endoftext|>Y <|ENDOFTEXT|> <|startoftext|><|endoftext|>'s", "a" * 5001, "ha" * 3000, "I'LL we've don'T", prose(4)]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(200))) for _ in range(300)]
    rows = bpe.encode_documents(frame(spark, texts), bpe.load(path)).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == expected, repr(texts[row.doc_id])
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_empty_table_and_clashing_columns(spark, path):
    model = bpe.load(path)
    assert bpe.encode_documents(frame(spark, []), model).count() == 0
    docs = frame(spark, ["a tree", "a tree"]).selectExpr("doc_id", "text", "1 AS tokens")
    out = bpe.encode_documents(docs, model, carry=("doc_id", "tokens", "text")).collect()
    assert [(r.text, len(r.tokens)) for r in out] == [("a tree", 2)] * 2
