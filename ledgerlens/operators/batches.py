"""Applying form edit batches in order, as one set-based pass.

Changes apply one at a time in (batch_id, change_id) order to the ledger as
it then stands.  Because ids are never reused, the effect on each id can be
computed without replaying: an id exists from the start (stored row) or from
its insert; the first delete after that ends it for good; the saves between
are the ones that act, and the last of them gives the final fields.  Every
other change does nothing.  All of this is aggregation per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_COLUMNS
from ledgerlens.functions.text import trim_unicode
from ledgerlens.operators.changes import FIELDS, replace_rows, stored_places, validate_records
from ledgerlens.operators.ids import assign_ids
from ledgerlens.session import ensure_checkpoint_dir

CONTENT = [c for c in FIELDS if c != "balance"]


def _order():
    return F.struct(F.col("batch_id"), F.col("change_id"))


def _acting_changes(ledger: DataFrame, changes: DataFrame, high_water: int) -> tuple[DataFrame, ...]:
    """The checked saves, the numbered inserts, the stored rows that changes name, and the changes that act.

    An acting change has its ``kind`` and its place ``_o``.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    checked = validate_records(changes).checkpoint()
    valid = checked.where("valid")
    inserts = assign_ids(valid.where(F.col("id").isNull()).drop("id"),
                         [F.col("batch_id").asc(), F.col("change_id").asc()], high_water + 1)
    deletes = (changes.where(trim_unicode(F.col("action")) == "delete")
               .select("change_id", "batch_id", "id", *[F.lit(None).cast(t).alias(c) for c, t in
                                                        [(c, ledger.schema[c].dataType) for c in FIELDS]]))
    ops = (inserts.select("change_id", "batch_id", "id", F.lit("insert").alias("kind"), *FIELDS)
           .unionByName(valid.where(F.col("id").isNotNull())
                        .select("change_id", "batch_id", "id", F.lit("save").alias("kind"), *FIELDS))
           .unionByName(deletes.withColumn("kind", F.lit("delete")))
           .withColumn("_o", _order())
           .checkpoint())  # changes-sized; fixes the plan before it is used several times

    stored = stored_places(ledger, ops.select("id").distinct()).checkpoint()
    start = (ops.groupBy("id").agg(F.min(F.when(F.col("kind") == "insert", F.col("_o"))).alias("_created"))
             .join(stored, "id", "left")
             .withColumn("_start", F.when(F.col("_old.student_id").isNotNull(),
                                          F.struct(F.lit(-1).cast("bigint").alias("batch_id"),
                                                   F.lit(-1).cast("bigint").alias("change_id")))
                                    .otherwise(F.col("_created"))))
    live = ops.join(start.select("id", "_start", "_old"), "id", "inner").where(F.col("_start").isNotNull())
    ends = live.groupBy("id").agg(
        F.min(F.when((F.col("kind") == "delete") & (F.col("_o") > F.col("_start")), F.col("_o"))).alias("_end"))
    live = live.join(ends, "id")
    acts = (((F.col("kind") == "insert") & (F.col("_o") == F.col("_start")))
            | ((F.col("kind") == "save") & (F.col("_o") > F.col("_start"))
               & (F.col("_end").isNull() | (F.col("_o") < F.col("_end"))))
            | ((F.col("kind") == "delete") & (F.col("_o") == F.col("_end"))))
    return checked, inserts, stored, live.where(acts).checkpoint()


def apply_changes(ledger: DataFrame, changes: DataFrame, high_water: int):
    """Apply ``changes`` to ``ledger``; new ids start after ``high_water``.

    Returns (new ledger, per-change outcome, greatest id issued).  The
    outcome table has change_id, batch_id, outcome (applied, skipped or
    ignored) and reason.
    """
    checked, inserts, stored, acting = _acting_changes(ledger, changes, high_water)
    final = (acting.where(F.col("kind") != "delete")
             .groupBy("id").agg(F.max_by(F.struct(*FIELDS), F.col("_o")).alias("_f"),
                                F.first("_end").alias("_end"))
             .where(F.col("_end").isNull())
             .select("id", *[F.col("_f")[c].alias(c) for c in FIELDS]))
    old = stored.join(acting.select("id").distinct(), "id", "left_semi")
    cards = (acting.where(F.col("kind") != "delete").select("student_id")
             .unionByName(acting.where(F.col("_old").isNotNull()).select("_old.student_id")))
    rebalanced = replace_rows(ledger, old, cards, final)

    outcome = (checked.select("change_id", "batch_id", "valid", "reason")
               .unionByName(changes.where(trim_unicode(F.col("action")) != "save")
                            .select("change_id", "batch_id", F.lit(True).alias("valid"),
                                    F.lit(None).cast("string").alias("reason")))
               .join(acting.select("change_id", F.lit(True).alias("_acted")), "change_id", "left")
               .select("change_id", "batch_id",
                       F.when(~F.col("valid"), F.lit("skipped"))
                        .when(F.col("_acted"), F.lit("applied")).otherwise(F.lit("ignored")).alias("outcome"),
                       "reason"))
    top = inserts.agg(F.max("id")).first()[0]
    return rebalanced, outcome, max(high_water, top or high_water)


def change_log(ledger: DataFrame, changes: DataFrame, high_water: int) -> DataFrame:
    """What each change did when applied in order, with the row's fields just before and just after it.

    outcome is rejected (a save that fails the checks), inserted, updated, deleted, or ignored (no such row then).
    Replaying the log forwards on ``ledger`` gives the changed ledger, balances aside; undoing it backwards restores it.
    """
    *_, acting = _acting_changes(ledger, changes, high_water)
    row = F.struct(*CONTENT)
    stored = ledger.select("id", row.alias("_stored")).join(acting.select("id").distinct(), "id", "left_semi")
    after = F.when(F.col("kind") != "delete", row)
    # A row's first change meets it as stored; later ones meet it as the change before left it.
    earlier = F.lag("after").over(Window.partitionBy("id").orderBy("_o"))
    done = (acting.withColumn("after", after).withColumn("_earlier", earlier).join(stored, "id", "left")
            .select("change_id", F.col("id").alias("_id"), "kind", F.coalesce("_earlier", "_stored").alias("before"), "after"))
    refused = validate_records(changes).where(~F.col("valid")).select("change_id", F.lit(True).alias("_refused"))
    outcome = (F.when(F.col("_refused"), "rejected").when(F.col("kind") == "insert", "inserted")
               .when(F.col("kind") == "save", "updated").when(F.col("kind") == "delete", "deleted").otherwise("ignored"))
    return (changes.select("change_id", "batch_id", "id").join(done, "change_id", "left").join(refused, "change_id", "left")
            .select("change_id", "batch_id", outcome.alias("outcome"), F.coalesce("_id", "id").alias("id"), "before", "after"))
