"""Groups of words that are spelt almost alike, by asymmetric chunks.

Words are runs of Latin letters, A-Z lower-cased.  Two words are near if one
letter put in, taken out or replaced makes them the same.  Cut a word in two
chunks of half its length, one at each end: a single edit leaves one of them
whole.  So one word of a pair contributes its two chunks, and the other the
grams of that length at the places where such a chunk can stand, which the
edit shifts by one at most.

Many words share a chunk.  To meet only words that can be near, the join also
takes what is left of each word beside the chunk, without the edited letter.
Then a meeting holds no more words than one edit can make.  The pairs are
checked by their edit distance in the end.  Words make many more parts than
their small table suggests, so the joins are merged, never sent whole to every
task.

A word's form is its most frequent near word, if that is ``ratio`` times as
frequent, and its root is where its forms lead.  A null text has no words, and
repeated rows count each time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import texts
from ledgerlens.session import job_path, run_id

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Different words that a task counts before it passes them on.
COUNTED = 200_000

# (chunk, the rest of the word, which end) for a chunk length of q.
_ENDS = """array(struct(left(word, q) chunk, substr(word, q + 1) rest, 'start' side),
                 struct(right(word, q) chunk, left(word, length(word) - q) rest, 'end' side))"""
_REPLACED = "transform(sequence(1, length(rest)), i -> overlay(rest placing '*' from i for 1))"
_TAKEN_OUT = "transform(sequence(1, length(rest)), i -> overlay(rest placing '' from i for 1))"


@dataclass(frozen=True)
class Spelling:
    """Which words take part, and how much more frequent a word's form is."""
    min_letters: int = 6
    min_count: int = 5
    ratio: int = 5


def word_counts(docs: DataFrame, kind: Spelling = Spelling()) -> DataFrame:
    """(word, n): words long and frequent enough."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(LETTERS.findall(text.encode().lower().decode()))
                if len(found) > COUNTED:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found = Counter()
        if found:
            yield pd.DataFrame(found.items(), columns=["word", "n"])

    return (texts(docs).select("text").mapInPandas(count, "word string, n long")
            .where(f"length(word) >= {kind.min_letters}").groupBy("word").agg(F.sum("n").alias("n"))
            .where(f"n >= {kind.min_count}"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n): every word of (word, n) with each of its near words; words have two letters or more."""
    def ends(length: str) -> DataFrame:
        return words.withColumn("q", F.expr(f"{length} div 2")).select("word", "n", F.explode(F.expr(_ENDS)).alias("end")).select(
            "word", "n", "end.*")

    def parts(df: DataFrame, rests: str) -> DataFrame:
        return df.select("word", "n", "side", "chunk", F.explode(F.expr(rests)).alias("rest")).select(
            "word", "n", F.xxhash64("side", "chunk", "rest").alias("key"))

    chunks = parts(ends("length(word)"), f"concat(array(rest), {_REPLACED})")
    grams = parts(ends("length(word)"), _REPLACED).union(parts(ends("(length(word) - 1)"), _TAKEN_OUT))
    met = (chunks.hint("merge").join(grams.toDF("other", "other_n", "key").hint("merge"), "key")
           .where("(length(word) < length(other) or word < other) and levenshtein(word, other) = 1"))
    both = met.select("word", "other", "other_n").union(met.select("other", "word", "n"))
    return both.groupBy("word", "other").agg(F.first("other_n").alias("other_n"))


def spelling_variants(docs: DataFrame, kind: Spelling = Spelling()) -> DataFrame:
    """Per word: word, form, root, n, n_near (its near words) and form_n."""
    spark = docs.sparkSession
    path = job_path(spark, "spelling", run_id())

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    words = written(word_counts(docs, kind), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    near = written(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr(f"if(-best.less >= {kind.ratio} * n, best.other, null)").alias("form"),
        F.expr(f"if(-best.less >= {kind.ratio} * n, -best.less, null)").alias("form_n")), "near")

    # Counts grow by the ratio with each form, so chains are short; every turn doubles how far a root reaches.
    most = near.agg(F.max("n")).first()[0] or 1
    roots, reach = near.where("form is not null").select("word", F.col("form").alias("root")), 1
    while reach <= math.log(most, kind.ratio):
        further = roots.toDF("root", "further")
        roots = written(roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), f"roots-{reach}")
        reach *= 2
    return near.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
