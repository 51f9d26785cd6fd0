"""Conversations as training text, in windows within a token budget.

Each turn is written as ``<turn role>``, its text and ``</turn>``.  A text that
holds such a mark gets one more backslash behind its ``<``, which reading takes
away again, so no text can end its turn or begin another.

Sums of the turns' tokens say how many whole turns fit a window.  The next one
begins with the system turn and as many of the latest turns as fit ``history``
tokens, then goes on with new ones.  Loss falls on the texts of assistant
turns, and only where they are new: a repeated turn is context.  A turn is
never cut, so one beyond the budget has a window of its own, with the system
turn before it.

Turns lie in the order of ``turn``, role and text, nulls first.  A null text or
role is empty.  Repeated rows are turns of their own, and rows without conv_id
form one conversation.  A task reads conversations turn by turn and holds one
window, so they may be of any length.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import tokenizer_file
from ledgerlens.llm.word_bpe import worker_tokenizer

_MARK = re.compile(r"<(?=\\*/?turn)")
_ESCAPED = re.compile(r"<\\(?=\\*/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.S)

WINDOWS = "conv_id string, window long, text string, n_tokens long, n_repeated long, loss array<array<long>>"


@dataclass(frozen=True)
class ChatWindows:
    """Tokens in a window, and tokens of earlier turns repeated at its start."""
    budget: int = 2048
    history: int = 512


def escape(text: str) -> str:
    return _MARK.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def write_turn(role: str, text: str) -> str:
    return f"<turn {quote(role, safe=' ')}>\n{escape(text)}</turn>\n"


def read_turns(window: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a window."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(window)]


class Window:
    """The turns of one conversation that wait to be written."""

    def __init__(self, conv_id: str | None, kind: ChatWindows):
        self.conv_id, self.kind, self.number = conv_id, kind, 0
        self.system, self.turns, self.repeated = [], [], 0  # (role, text as written, tokens)

    def _tokens(self, turns: list) -> int:
        return sum(tokens for _, _, tokens in turns)

    def add(self, role: str, text: str, tokens: int) -> tuple | None:
        """Take one more turn; the window that it no longer fits is returned."""
        done = None
        if len(self.turns) > self.repeated and self._tokens(self.turns) + tokens > self.kind.budget:
            done = self.written()
            self.number += 1
            room = min(self.kind.history, self.kind.budget - tokens - self._tokens(self.system))
            latest = self.turns[len(self.system):]
            # Sums from the latest turn back: those within the room stay.
            sums = list(accumulate(tokens for _, _, tokens in reversed(latest)))
            kept = bisect_left(sums, room + 1)
            self.turns = self.system + latest[len(latest) - kept:]
            self.repeated = len(self.turns)
        elif not self.turns and role == "system":
            self.system = [(role, text, tokens)]
        self.turns.append((role, text, tokens))
        return done

    def written(self) -> tuple:
        loss, at = [], 0
        for i, (role, text, _) in enumerate(self.turns):
            start, end = at + text.index("\n") + 1, at + len(text) - len("</turn>\n")
            if role == "assistant" and i >= self.repeated and end > start:
                loss.append([start, end])
            at += len(text)
        return (self.conv_id, self.number, "".join(text for _, text, _ in self.turns), self._tokens(self.turns),
                self.repeated, loss)


def chat_windows(conversations: DataFrame, definition: str, kind: ChatWindows = ChatWindows()) -> DataFrame:
    """Windows of all conversations: conv_id, window, text, n_tokens, n_repeated (turns), loss ([start, end) in text).

    ``definition`` is that of a tokenizer whose tokens never hold white space.
    The windows of a conversation lie next to each other, in order.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(definition)

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, window = worker_tokenizer(shared.value), None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if window is None or window.conv_id != conv_id:
                    if window:
                        done.append(window.written())
                    window = Window(conv_id, kind)
                turn = write_turn(role, text)
                done.append(window.add(role, turn, len(tokenizer.encode(turn)) // 4))
            yield pd.DataFrame([row for row in done if row], columns=[c.split()[0] for c in WINDOWS.split(", ")])
        if window:
            yield pd.DataFrame([window.written()], columns=[c.split()[0] for c in WINDOWS.split(", ")])

    empty = F.lit("")
    order = ["conv_id", "turn", "role", "text"]
    return (conversations.select(F.col("conv_id").cast("string"), "turn", F.coalesce("role", empty).alias("role"),
                                 F.coalesce("text", empty).alias("text"))
            .repartition("conv_id").sortWithinPartitions(*order).mapInPandas(form, WINDOWS))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold when read back, to check them against their source.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end of each turn once), loss_chars and loss_sha256 (all
    text that loss falls on, as it was before escaping), formatted_chars.  ``windows`` come as ``chat_windows`` leaves them.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held = None, None

        def row() -> tuple:
            n, turns, chars, loss, formatted = held
            return at, n, turns.hexdigest(), chars, loss.hexdigest(), formatted

        for batch in batches:
            done = []
            for conv_id, window, text, repeated, loss in zip(*(batch[c] for c in (
                    "conv_id", "window", "text", "n_repeated", "loss"))):
                if window == 0:
                    if held:
                        done.append(row())
                    at, held = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text)[repeated:]:
                    held[0] += 1
                    held[1].update(f"{role}\n{said}\n".encode())
                for start, end in loss:
                    said = unescape(text[start:end])
                    held[2] += len(said)
                    held[3].update(said.encode())
                held[4] += len(text)
            yield pd.DataFrame(done, columns=columns)
        if held:
            yield pd.DataFrame([row()], columns=columns)

    return windows.mapInPandas(read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def format_chat(conversations: DataFrame) -> DataFrame:
    """Windows of all conversations by the word tokenizer."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return chat_windows(conversations, file.read())
