"""Winnowed document fingerprints in plain DataFrame expressions.

Every run of ``GRAM`` words gets a rolling hash.  From each ``WINDOW``
neighbouring runs the smallest hash is kept, the rightmost one on ties, with
its place.  Two texts that share ``GRAM + WINDOW - 1`` words in a row are sure
to share a kept hash.  Words are runs of letters, marks and digits; case
counts.  A text with fewer runs or windows keeps what it has, so any text with
a word has a fingerprint; a null, empty or wordless text has an empty one.

Kept hashes are long integers, hash above and place below; the place is stored
counted down, so that the smaller number is the one further right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerlens.llm.tables import read_table, texts
from ledgerlens.session import shuffle_partitions

GRAM = 3
WINDOW = 4
WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"

_PLACES = 1 << 30
_PRIME = (1 << 31) - 1
_BASE = 48_271


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the kept hashes of the column ``text``, in text order."""
    # Each step is a column of its own, so that the next one reads it and does not compute it again.
    words = df.withColumn("_words", F.array_remove(F.split(text, WORD_BREAK), ""))
    hashed = words.withColumn("_hashes", F.expr(f"transform(_words, w -> pmod(xxhash64(w), {_PRIME}))")).drop("_words")
    terms = " + ".join(f"coalesce(get(_hashes, i + {j}), 0L) * {pow(_BASE, GRAM - 1 - j, _PRIME)}L % {_PRIME}"
                       for j in range(GRAM))
    grams = hashed.withColumn("_grams", F.expr(
        f"""transform(slice(_hashes, 1, greatest(size(_hashes) - {GRAM - 1}, least(size(_hashes), 1))),
                      (h, i) -> ({terms}) * {_BASE}L % {_PRIME} * {_PLACES}L + {_PLACES - 1}L - i)""")).drop("_hashes")
    nearby = ", ".join(f"get(_grams, i + {j})" for j in range(1, WINDOW))
    return grams.withColumn(name, F.expr(
        f"""array_distinct(transform(slice(_grams, 1, greatest(size(_grams) - {WINDOW - 1}, least(size(_grams), 1))),
                                     (g, i) -> least(g, {nearby})))""")).drop("_grams")


def with_likeness(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add ``name``: the share of kept hashes that two fingerprints have in common, from 0 to 1."""
    def hashes(column: str) -> Column:
        return F.expr(f"array_distinct(transform({column}, g -> shiftright(g, 30)))")

    found = df.withColumn("_a", hashes(a)).withColumn("_b", hashes(b))
    both = F.size(F.array_intersect("_a", "_b"))
    return found.withColumn(name, F.coalesce(F.try_divide(2.0 * both, F.size("_a") + F.size("_b")), F.lit(0.0))
                            ).drop("_a", "_b")


def _written(fingerprint: str) -> Column:
    return F.array_join(F.col(fingerprint).cast("array<string>"), " ")


def _in_order() -> WindowSpec:
    return Window.partitionBy("stretch").orderBy("guest", "doc_id", "size")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next doc_id, for the last one that of the first.

    Ids are cut into stretches at some of their values.  The document at each
    cut is also sent, as a guest, to the end of the stretch before it, and the
    first of all to the end of the last.  So every document meets its successor
    in one shuffle.  Guests stay in the result, with no next text of their own.
    """
    count = 8 * shuffle_partitions(docs.sparkSession)
    shares = [i / count for i in range(count)]
    cuts = docs.select(F.percentile_approx("doc_id", shares, 100 * count), F.min("doc_id")).first()
    cuts = sorted({*(cuts[0] or [0]), cuts[1] or 0})
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    bounds = F.lit(cuts).cast("array<long>")
    # Binary search for the last cut at or below the id.
    own = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step) <= F.col("doc_id"), at + step).otherwise(at))
    seat = "named_struct('stretch', {}, 'guest', {})".format
    home, before = seat("_own", "false"), seat(f"pmod(_own - 1, {len(cuts)})", "true")
    seats = F.expr(f"if(doc_id <=> _cut, array({home}, {before}), array({home}))")
    seated = (docs.withColumn("_own", own).withColumn("_cut", F.get(bounds, F.col("_own")))
              .select("doc_id", "text", F.length("text").alias("size"), F.inline(seats)))
    return seated.withColumn("next_text", F.lead("text").over(_in_order()))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edit, and their likeness.

    The edit puts the start of the next document in place of a text's second
    half.  ``near_edited`` and ``near_next`` compare the text's fingerprint
    with the edit's and with the next document's.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    edited = with_next_text(texts(docs)).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("size") - half),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))).drop("next_text")
    both = with_fingerprint(with_fingerprint(edited, "text", "own"), "edited", "other")
    compared = (both.select("stretch", "guest", "doc_id", "size", F.sha2("edited", 256).alias("edited_sha256"),
                            "own", "other")
                .withColumn("following", F.lead("own").over(_in_order())).where("not guest"))
    near = with_likeness(with_likeness(compared, "own", "other", "near_edited"), "own", "following", "near_next")
    return near.select("doc_id", F.col("size").cast("long").alias("n_chars"), "edited_sha256",
                       _written("own").alias("fingerprint"), _written("other").alias("edited_fingerprint"),
                       "near_edited", "near_next")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document in ``folder``."""
    return fingerprints(read_table(spark, folder, "documents"))
