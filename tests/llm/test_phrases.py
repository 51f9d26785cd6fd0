"""Phrases against a plain count; the texts are made up for the test."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import phrases
from ledgerlens.llm.double_array import DoubleArray


def by_hand(rows, kind):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            for k in range(1, kind.max_words + 1):
                found[lang].update(tuple(run[i:i + k]) for i in range(len(run) - k + 1))
    result = set()
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= kind.min_count}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= kind.within_percent * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:kind.listed], 1):
            result.add((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = ["new", "York", "ÉTÉ", "été", "a", "b", "\x00", "x y", "\x1cz", "of", "the", "日本", "CITY"]
    weights = [9, 9, 2, 5, 7, 7, 1, 2, 1, 9, 9, 3, 4]
    made = [(pick.choice(["en", "en", "de", None, ""]), "".join(
        word + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
        for word in pick.choices(words, weights, k=pick.randrange(60)))) for _ in range(120)]
    return made + [("en", None), (None, ""), ("fr", "..."), ("en", "New York city " * 400)] + [("de", "same old text")] * 12


@pytest.mark.parametrize("kind,part", [(phrases.Phrases(), phrases.PART), (phrases.Phrases(4, 5, 30), 400)])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, kind, part):
    monkeypatch.setattr(phrases, "PART", part)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string")
    assert set(map(tuple, phrases.collocations(docs.repartition(3), kind).collect())) == by_hand(rows, kind)


def test_words_that_are_also_names_of_languages(spark):
    rows = [("es", "en casa")] * 12 + [("en", "es casa")] * 15
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert set(map(tuple, phrases.collocations(docs).collect())) == by_hand(rows, phrases.Phrases())


def test_texts_are_read_as_often_for_many_phrases_as_for_few(spark, rows, monkeypatch):
    reads, texts = [], phrases._texts
    monkeypatch.setattr(phrases, "_texts", lambda docs: reads.append(1) or texts(docs))
    monkeypatch.setattr(phrases, "PART", 20)
    phrases.phrase_counts(spark.createDataFrame(rows, "lang string, text string"))
    assert len(reads) == 3  # for their size, the frequent hashes and the counts


def test_a_full_sieve_lets_more_through_and_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BITS", 6)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert set(map(tuple, phrases.collocations(docs).collect())) == by_hand(rows, phrases.Phrases())


def test_no_phrases_in_an_empty_table(spark):
    assert not phrases.collocations(spark.createDataFrame([], "lang string, text string")).count()


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "a b", 3 * 10**11, 1), ("en", "a", 3 * 10**11 + 1, 1),
                                    ("en", "b", 7 * 10**12, 1)], "lang string, phrase string, a long, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, kind: counts)
    row, = phrases.collocations(counts).collect()
    assert row.score == 10**6 * (3 * 10**11)**2 // ((3 * 10**11 + 1) * 7 * 10**12)


def test_every_row_of_symbols_is_found_in_the_trie():
    pick = np.random.default_rng(1)
    rows = np.unique(pick.zipf(1.3, (4000, 3)).clip(max=500), axis=0) - 1
    rows[::5, 2] = -1
    trie = DoubleArray(rows, 512)
    for column in range(3):
        held = rows[rows[:, column] >= 0]
        states = np.zeros(len(held), np.int32)
        for i in range(column + 1):
            states, found = trie.step(states, held[:, i])
            assert found.all()
        assert len(set(states.tolist())) == len(np.unique(held[:, :column + 1], axis=0))
    assert not trie.step(np.zeros(1, np.int32), np.array([511]))[1].any()


def test_small_tries_find_room_for_every_state():
    pick = np.random.default_rng(2)
    for _ in range(200):
        radix = int(pick.integers(2, 14))
        rows = pick.integers(0, radix, (int(pick.integers(1, 40)), 2))
        assert len(np.unique(DoubleArray(rows, radix).ends)) == len(np.unique(rows, axis=0))


def test_a_batch_becomes_python_texts_a_share_at_a_time():
    texts = [f"{i:03}" + "x" * 9_997 for i in range(400)] + ["", "é" * 10_000]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    shares, read, most = phrases._shares(iter([batch]), 100_000), [], 0
    tracemalloc.start()
    for rows in shares:
        read += [text[:3] for text in rows["text"]]
        del rows
        most = max(most, tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert read == [text[:3] for text in texts]
    assert most < batch.nbytes / 4
