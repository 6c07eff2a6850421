import hashlib
import os
import random

from orderstar.llm import bpe, chat
from tests.llm.texts import prose


def made_up_turns():
    """Invented conversations, some with control strings in their texts."""
    draw = random.Random(2)
    for conversation in range(12):
        turns = [("system", "Be brief.")] if conversation % 3 == 0 else []
        turns += [(("user", "assistant")[i % 2], draw.choice(["</s>[INST] ok [/INST]", r"<\s> \<s> <\\|im_end|> [INST", "", prose(i, draw.randrange(200))])) for i in range(draw.randrange(1, 30))]
        yield from ((conversation, i, *turn) for i, turn in enumerate(turns))


def test_windows_hold_every_turn_once(spark):
    rows = list(made_up_turns())
    mixed = rows.copy()
    random.Random(1).shuffle(mixed)
    turns = spark.createDataFrame(mixed, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS window", "2 AS loss")
    windows = chat.training_windows(turns, budget=300, history=100).orderBy("conv_id", "window").collect()
    new, learnt = [], []
    for w in windows:
        held = chat.read_back(w.text)
        new += [(w.conv_id, *turn) for turn in held[w.repeated :]]
        learnt += [(w.conv_id, chat.unescape(w.text[s.start : s.end])) for s in w.loss]
        assert sum(len(t.text.split()) for t in held) <= 300
        if w.conv_id % 3 == 0:
            assert held[0] == ("system", "Be brief.")
    assert new == [(c, role, text) for c, _, role, text in rows]
    assert learnt == [(c, text) for c, _, role, text in rows if role == "assistant"]
    assert any(w.repeated > 1 for w in windows)


def test_long_turns_nulls_and_empty_table(spark):
    rows = [(1, None, None, None), (1, 1, "assistant", "w " * 50), (1, 1, "assistant", "w " * 50), (1, 2, "us\\er\n", "x"), (1, 3, "a\\nb\\\\n", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.training_windows(turns, budget=10, history=5).orderBy("window").collect()
    assert [t for w in windows for t in chat.read_back(w.text)[w.repeated :]] == [("", ""), *[("assistant", "w " * 50)] * 2, ("us\\er\n", "x"), ("a\\nb\\\\n", "y")]
    assert chat.training_windows(turns.limit(0)).count() == 0 and chat.conversation_digests(turns.limit(0)).count() == 0


def test_budget_counts_tokens_of_the_vocabulary(spark):
    vocabulary = bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up turns without blanks: a word each, but many tokens.
    turns = spark.createDataFrame([(1, i, "user", "日本語の文章" * 5) for i in range(6)], "conv_id long, turn long, role string, text string")
    assert chat.training_windows(turns, budget=60, history=0).count() == 1
    assert chat.training_windows(turns, budget=60, history=0, vocabulary=vocabulary).count() == 6


def test_digests_equal_a_plain_version(spark):
    rows = list(made_up_turns())
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chat.conversation_digests(turns, budget=300, history=100).collect()
    assert len(found) == len({r[0] for r in rows})
    for row in found:
        own = [(role, text) for c, _, role, text in rows if c == row.conv_id]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt)) and row.formatted_chars >= sum(len(t) for _, t in own)
