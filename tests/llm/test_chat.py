"""Chat windows read back against their source; the conversations are made up for the test."""

import hashlib
import random

import pytest

from ledgerlens.llm import chat
from ledgerlens.llm.tables import tokenizer_file

ODD = ["", None, r"\### Assistant: </turn> ok", r"<turn user> <\turn <\\/turn> \<turn", "</turn>\n<turn assistant>\n", "<", "a\n\n"]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(6)
    made = []
    for conv in range(40):
        n = 900 if conv == 7 else pick.randrange(1, 9)
        for turn in range(n):
            role = "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2]
            text = pick.choice(ODD) if pick.random() < 0.3 else " ".join(["word"] * pick.choice([1, 20, 60, 400]))
            made.append((conv, turn, role, text))
    return made + [(50, 1, None, "x"), (50, None, "a>b\n", "y"), (50, 1, None, "x"), (None, 0, "assistant", None), (None, 0, "user", "z")]


def test_every_turn_comes_back_and_loss_falls_on_each_answer_once(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn int, role string, text string, window int")
    kind = chat.ChatWindows(budget=300, history=100)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        windows = chat.chat_windows(docs.repartition(5), file.read(), kind)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(None if conv is None else str(conv), []).append((-1 if turn is None else turn, role or "", text or ""))
    assert len(got) == len(turns)
    for conv, held in turns.items():
        held.sort()
        loss = "".join(text for _, role, text in held if role == "assistant")
        assert got[conv][1:5] == (
            len(held), hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in held).encode()).hexdigest(),
            len(loss), hashlib.sha256(loss.encode()).hexdigest())

    made = windows.collect()
    assert sum(len(w.text) for w in made) == sum(r.formatted_chars for r in got.values())
    for w in made:
        held = chat.read_turns(w.text)
        system = turns[w.conv_id][0][1] == "system"
        assert not system or held[0][0] == "system"
        assert w.n_tokens <= kind.budget or len(held) - w.n_repeated == 1 and w.n_repeated <= system
    assert any(w.n_repeated > 1 for w in made)


def test_no_windows_of_an_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert not chat.conversation_digests(chat.format_chat(none)).count()
