"""Quality rules: word counts, repetition, and a log-likelihood ratio against trusted text.

Every text is cut into runs of letters or digits and runs of punctuation.
Their single runs and neighbouring pairs are hashed into a fixed number of
bins, which gives two multinomials: one over all documents, one over trusted
documents.  A text's score is the mean over its n-grams of log P(trusted) -
log P(all), so length does not move it; text much less like the trusted
documents than the corpus as a whole falls below ``MIN_SCORE`` and is rejected.

A null or empty text has no words and fails the word minimum.  Repeated rows
are judged one by one, each alike.  Without trusted documents every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, texts
from ledgerlens.llm.words import shingles, token_hashes, word_hashes

BINS = 1 << 15
MIN_SCORE = -0.3
# N-grams that each bin is taken to have beforehand, as many as the corpus lets expect, so rare bins say little.
PRIOR = 10
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The model of trusted text is fitted on at most this many trusted documents.
MAX_TRUSTED = 20_000
SYMBOLS = b"#*$%&|<>"
WHITE = " \t\n\v\f\r"

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            base_failed boolean, kept boolean, score double"""


def ngram_bins(body: bytes) -> np.ndarray:
    """The bins of a text's single and paired runs."""
    runs = token_hashes(body)
    pairs = shingles(runs, 2) if len(runs) > 1 else runs[:0]
    return (np.concatenate((runs, pairs)) % BINS).astype(np.int64)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a 3-word window found twice or more in the text."""
    if len(words) < 4:
        return 0
    windows = shingles(words, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(windows) + i] |= found
    return int(covered.sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    body = text.encode()
    words = word_hashes(body)
    white = len(body) - len(body.translate(None, WHITE.encode()))
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words), len(text) - white, len(body) - len(body.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _trusted_ids(labels: DataFrame) -> np.ndarray:
    """Up to MAX_TRUSTED documents labelled good, picked by a hash of the id."""
    picked = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED).collect())
    return np.array(sorted(r.doc_id for r in picked), np.int64)


def fit_ratio(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Per bin, log P(trusted) - log P(all): counts over every document, BINS numbers in all."""
    trusted = _trusted_ids(labels)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BINS), np.int64)
        for batch in batches:
            good = np.isin(batch["doc_id"], trusted)
            for text, chosen in zip(batch["text"], good):
                bins = np.bincount(ngram_bins(text.encode()), minlength=BINS)
                totals[0] += bins
                if chosen:
                    totals[1] += bins
        used = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bin": used, "n_all": totals[0][used], "n_trusted": totals[1][used]})

    counts = (texts(docs).mapInPandas(count, "bin long, n_all long, n_trusted long")
              .groupBy("bin").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted")).toPandas())
    if not counts["n_trusted"].sum():
        return np.zeros(BINS)
    everything, good = np.zeros((2, BINS))
    everything[counts["bin"]], good[counts["bin"]] = counts["n_all"], counts["n_trusted"]
    expected = everything * good.sum() / everything.sum()
    return np.log((good + PRIOR) / (expected + PRIOR))


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document: doc_id, the base measures, base_failed, kept, score."""
    ratio = fit_ratio(docs, labels)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n_words, chars, symbols, lines, repeated = measure(text)
                failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
                bins = ngram_bins(text.encode())
                score = float(ratio[bins].mean()) if len(bins) else 0.0
                rows.append((doc_id, n_words, chars, symbols, lines, repeated, failed,
                             not failed and score >= MIN_SCORE, score))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(",")])

    return texts(docs).mapInPandas(judge, SCHEMA)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns, that pass the quality rules."""
    ratio = fit_ratio(docs, labels)

    def passes(text: str) -> bool:
        n_words, _, _, _, repeated = measure(text)
        if n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words:
            return False
        return float(ratio[ngram_bins(text.encode())].mean()) >= MIN_SCORE

    @F.pandas_udf("boolean")
    def good(column: pd.Series) -> pd.Series:
        return column.map(lambda text: text is not None and passes(text)).astype(bool)

    return docs.where(good("text"))


def judge_documents(spark, folder: str) -> DataFrame:
    """The quality measures and verdict of every document in ``folder``."""
    return quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
