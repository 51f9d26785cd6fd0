"""Spelling variants against all pairs of words; the words are made up for the test."""

import random
import re
from collections import Counter

from ledgerlens.llm import spelling
from ledgerlens.session import written


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(texts, kind):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= kind.min_letters and n >= kind.min_count}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, found in others.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= kind.ratio * counts[w] else None
    rows = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, form, root, counts[w], len(others[w]), counts.get(form)))
    return rows


def test_variants_equal_all_pairs(spark):
    pick = random.Random(3)
    words = set()
    while len(words) < 400:
        word = "".join(pick.choice("abé") for _ in range(pick.randrange(4, 10)))
        words |= {word, word + pick.choice("abÿ"), pick.choice("abÿ") + word, word[:3] + word[4:]}
    # Counts in steps of five and more give chains of forms.
    texts = [" ".join([word.capitalize() if word[0] < "z" else word] * pick.choice([4, 5, 5, 25, 30, 150, 800]))
             for word in sorted(words)] + [None, "", "12 %", "aaaaaa" * 900, "É" * 8]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, word string, n long").repartition(3)
    want = by_all_pairs(texts, spelling.Spelling())
    assert any(form and form != root for _, form, root, *_ in want)
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == want
    assert not spelling.spelling_variants(docs.where("false")).count()


def test_parts_of_words_are_not_sent_whole_to_every_task(spark, capsys):
    words = written(spark.createDataFrame([("abcdef", 9), ("abcdeg", 5)], "word string, n long"), "words")
    found = spelling.near_words(words)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert set(map(tuple, found.collect())) == {("abcdef", "abcdeg", 5), ("abcdeg", "abcdef", 9)}
