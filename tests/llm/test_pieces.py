import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from orderstar.llm import pieces, queries
from tests.llm.texts import ODD, frame, prose

FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def made_up_texts():
    draw = random.Random(5)
    letters = "aaabtheing ..  \n\t\r\x00\x7f\xa0▁▁<s></s>0123éÉßıÄöé日本語한글🌲👩‍👩‍👧​́�"
    texts = [*ODD, "▁", " ▁ ▁▁ x", " " * 700, "\n" * 300, "a" * 3001, "ab" * 900 + "▁" * 40, "<s>x</s><unk><0x0A>", "x " * 3, prose(4)]
    return texts + ["".join(draw.choice(letters) for _ in range(draw.randrange(150))) for _ in range(400)]


def test_equals_the_library(spark, path):
    texts = made_up_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.encode_documents(frame(spark, texts), pieces.load(path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert row.tokens == expected, repr(text)
        assert row.decoded == library.decode(expected)
        found = library.encode(text, return_type="proto").pieces
        assert list(zip(row.starts, row.ends))[1:-1] == [(p.begin, p.end) for p in found], repr(text)


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    normalise = pieces.Normaliser(dict(pieces.fields(dict(pieces.fields(library.serialized_model_proto()))[3])))
    for text in ["", " a", "ｱﾞ ﬁ  x ", "é Å x\t\ty  ", "한글 ㈱ ½ … ①②", *filter(None, made_up_texts())]:
        expected, offsets = library.normalize(text, with_offsets=True)
        normal, source = normalise(text)
        assert normal == expected
        place = {len(text[:i].encode()): i for i in range(len(text) + 1)}
        starts = [len(normal[:i].encode()) for i in range(len(normal) + 1)]
        if normal:  # the mark before the text starts where its first character does
            assert [place[source[s]] for s in starts][1:] == offsets[1:], repr(text)


def test_bytes_that_form_no_character(path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [[1, 3 + 0xE6, 3 + 0x97, 306, 3 + 0xFF, 2], [3 + 0xE6, 3 + 0x97, 3 + 0xA5], [0, 300], []]
    decoded = pieces.decode(pieces.load(path), pa.array(tokens, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(t) for t in tokens]


def test_empty_table_and_clashing_columns(spark, path):
    model = pieces.load(path)
    assert pieces.encode_documents(frame(spark, []), model).count() == 0
    docs = frame(spark, ["a tree", "a tree"]).selectExpr("doc_id", "text", "1 AS tokens", "2 AS starts")
    out = pieces.encode_documents(docs, model, carry=("doc_id", "tokens", "text")).collect()
    assert [(r.text, len(r.tokens)) for r in out] == [("a tree", 4)] * 2


def test_digests(spark, path, tmp_path):
    import hashlib

    texts = [None, "", *(prose(i) for i in range(5))]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    sha = lambda octets: hashlib.sha256(octets).hexdigest()
    for row in queries.piece_digests(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)))
        assert row.decoded_sha256 == sha(library.decode(ids).encode()) and row.n_bytes == len((texts[row.doc_id] or "").encode())
