"""The register of students: who each card belonged to, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.text import without_spaces
from ledgerlens.operators.skew import HOT, mark_hot

DETAILS = ("name", "major", "grade")


def _changes(value: str, in_time) -> Column:
    """1 where ``value`` is not that of the row before, the first row included."""
    same = F.struct(value).eqNullSafe(F.lag(F.struct(value)).over(in_time))
    return F.when(same, 0).otherwise(1)


def student_register(transactions: DataFrame) -> DataFrame:
    """Each student's name, major and grade over time, one row per version.

    A version begins where any of the three differs from the row before in more than white space.  It shows the spelling
    that most of its rows have, on ties the lowest by code point.  The last version of a student has no ``valid_to``.
    """
    # Cards with very many rows are read day by day; a day's rows shrink to its different spellings before days are joined.
    rows = mark_hot(transactions.select("id", "student_id", "ts", *DETAILS), ["student_id"]).select(
        "student_id", F.when(F.col(HOT), day(F.col("ts"))).alias("_day"), F.struct("ts", "id").alias("_at"), *DETAILS,
        F.struct(*[without_spaces(F.col(c)).alias(c) for c in DETAILS]).alias("_details"))
    in_day = Window.partitionBy("student_id", "_day").orderBy("_at")
    spellings = (rows.withColumn("_new", _changes("_details", in_day)).withColumn("_piece", F.sum("_new").over(in_day))
                 .groupBy("student_id", "_day", "_piece", "_details", *DETAILS)
                 .agg(F.min("_at").alias("_at"), F.count(F.lit(1)).alias("rows")))
    in_time = Window.partitionBy("student_id").orderBy("_day", "_piece", "_at")
    versions = (spellings.withColumn("_new", _changes("_details", in_time))
                .withColumn("version", F.sum("_new").over(in_time).cast("int")))

    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in DETAILS]))
    counted = (versions.select("student_id", "version", "_at", "rows", fields.alias("_f"))
               .groupBy("student_id", "version", "_f").agg(F.min("_at").alias("_at"), F.sum("rows").alias("rows")))
    most_first = F.struct(-F.col("rows"), F.col("_f.value"))
    usual = [F.min_by("_f.value", F.when(F.col("_f.field") == c, most_first)).alias(c) for c in DETAILS]
    out = counted.groupBy("student_id", "version").agg(
        *usual, F.min("_at.ts").alias("valid_from"), F.sum(F.when(F.col("_f.field") == DETAILS[0], F.col("rows"))).alias("rows"))
    following = F.lead("valid_from").over(Window.partitionBy("student_id").orderBy("version"))
    return out.select("student_id", "version", *DETAILS, "valid_from", following.alias("valid_to"), "rows")


STUDENT_REGISTER_SQL = r"""
WITH t AS (
  SELECT id, student_id, ts, name, major, grade,
         [regexp_replace(c, '[\s\p{Z}\x{85}\x{1c}-\x{1f}]+', '', 'g') FOR c IN [name, major, grade]] AS details
  FROM (SELECT * FROM legacy_txn UNION ALL BY NAME SELECT * FROM card_txn)),
n AS (SELECT *, CASE WHEN details IS DISTINCT FROM LAG(details) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS new
      FROM t WINDOW w AS (PARTITION BY student_id ORDER BY ts, id)),
v AS (SELECT *, CAST(SUM(new) OVER (PARTITION BY student_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
      FROM n),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY student_id, version, name) AS names,
             COUNT(*) OVER (PARTITION BY student_id, version, major) AS majors,
             COUNT(*) OVER (PARTITION BY student_id, version, grade) AS grades FROM v)
SELECT student_id, version, arg_min(name, (-names, name)) AS name, arg_min(major, (-majors, major)) AS major,
       arg_min(grade, (-grades, grade)) AS grade, MIN(ts) AS valid_from,
       LEAD(MIN(ts)) OVER (PARTITION BY student_id ORDER BY version) AS valid_to, COUNT(*) AS rows
FROM c GROUP BY student_id, version
"""
