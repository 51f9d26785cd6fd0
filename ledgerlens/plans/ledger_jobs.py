"""Jobs that change, import or export the ledger.

Each function takes ``(spark, folder)``, reads its inputs from ``folder``
and returns the result DataFrame.  Jobs that keep state (imports, edit
batches) use a :class:`~ledgerlens.sources.store.LedgerStore` under the
shared work folder, keyed by the input folder, so a rerun resumes instead of
repeating work.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_COLUMNS
from ledgerlens.operators import audits, balances, changes, ids
from ledgerlens.operators.batches import apply_changes, change_log as log_changes
from ledgerlens.plans.analytics import ledger, write_table
from ledgerlens.session import job_path, run_id
from ledgerlens.sources import csv_export, csv_import
from ledgerlens.sources.ledger import conform_schema, read_legacy
from ledgerlens.sources.store import LedgerStore
from ledgerlens.sources.tables import (
    read_export_picks, read_import_files, read_ledger_changes, table_path,
)


def _store(spark: SparkSession, job: str, folder: str) -> LedgerStore:
    """The store of a job on the ledger in ``folder`` as its files stand; a changed ledger starts a new one."""
    files = spark.read.parquet(table_path(folder, "card_txn")).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0]
    key = hashlib.sha1(f"{folder.rstrip('/')} {state}".encode()).hexdigest()[:16]
    return LedgerStore(spark, job_path(spark, job, key))


def _changes(spark, folder):
    return read_ledger_changes(spark, table_path(folder, "ledger_changes"))


def _uploads(spark, folder):
    return read_import_files(spark, table_path(folder, "import_files"))


# --- whole-ledger rebalancing --------------------------------------------

def rebalance_ledger(spark, folder):
    """Recompute every stored balance and write the corrected ledger as a new table."""
    fixed = balances.running_balance(ledger(spark, folder)).select(*LEDGER_COLUMNS)
    return write_table(fixed, "rebalanced_ledger")


def migrate_legacy_ledger(spark, folder):
    """Merge the previous term into the ledger, recompute all balances, write the result."""
    merged = conform_schema(read_legacy(spark, table_path(folder, "legacy_txn")), ledger(spark, folder))
    return write_table(balances.running_balance(merged).select(*LEDGER_COLUMNS), "migrated_ledger")


# --- form edits ----------------------------------------------------------

def validate_records(spark, folder):
    return changes.validate_records(_changes(spark, folder))


def append_records(spark, folder):
    return changes.append_records(ledger(spark, folder), _changes(spark, folder))


def update_records(spark, folder):
    return changes.update_records(ledger(spark, folder), _changes(spark, folder))


def delete_records(spark, folder):
    return changes.delete_records(ledger(spark, folder), _changes(spark, folder))


def save_records(spark, folder):
    return changes.save_records(ledger(spark, folder), _changes(spark, folder))


def apply_batches(store: LedgerStore, base: DataFrame, edits: DataFrame,
                  batches_per_commit: int | None = None, max_commits: int | None = None) -> DataFrame:
    """Apply pending edit batches in batch order, committing whole batches as new versions.

    Batches already recorded in a committed version are never applied again,
    so a job stopped at any point resumes at the first uncommitted batch.
    Each commit also writes the skipped changes with reasons and per-batch
    applied/skipped/ignored counts beside the new version.
    """
    done = store.applied_batches()
    pending = sorted(r[0] for r in edits.select("batch_id").distinct().collect() if r[0] not in done)
    step = batches_per_commit or max(len(pending), 1)
    commits = 0
    for i in range(0, len(pending), step):
        if max_commits is not None and commits >= max_commits:
            break
        group = pending[i:i + step]
        cur = store.current()
        current = store.read(cur) if cur else base
        high = cur.max_id if cur else ids.next_id(base) - 1
        new, outcome, top = apply_changes(current, edits.where(F.col("batch_id").isin(group)), high)
        attempt = run_id()
        outcome.write.parquet(store.side_path("outcomes", attempt))
        counts = _batch_counts(store.spark.read.parquet(store.side_path("outcomes", attempt)))
        counts.write.parquet(store.side_path("batch_reports", attempt))
        store.commit(new, top, batches=group, attempt=attempt)
        commits += 1
    cur = store.current()
    return store.read(cur) if cur else base


def batch_report(store: LedgerStore) -> DataFrame:
    """Per batch: how many changes applied, were skipped (invalid) or did nothing."""
    return store.spark.read.parquet(*[
        store.side_path("batch_reports", v.data_path.rsplit("/", 1)[1]) for v in store.history() if v.batches])


def _batch_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("batch_id").agg(
        F.count_if(F.col("outcome") == "applied").alias("applied"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "ignored").alias("ignored"))


def apply_ledger_changes(spark, folder, batches_per_commit=None):
    store = _store(spark, "apply_ledger_changes", folder)
    return apply_batches(store, ledger(spark, folder), _changes(spark, folder), batches_per_commit)


def change_log(spark, folder):
    base = ledger(spark, folder)
    return write_table(log_changes(base, _changes(spark, folder), ids.next_id(base) - 1), "change_log")


# --- exports -------------------------------------------------------------

def _picks(spark, folder):
    return read_export_picks(spark, table_path(folder, "export_picks"))


def select_records(spark, folder):
    return csv_export.select_records(ledger(spark, folder), _picks(spark, folder))


def format_records(spark, folder):
    return csv_export.format_records(ledger(spark, folder))


def csv_export_job(spark, folder):
    """Write the CSV export of the ledger; return its records with rank and id."""
    ranked = csv_export.ranked_export(ledger(spark, folder))
    csv_export.write_csv_export(ranked, job_path(spark, "csv_export", run_id()))
    return ranked


def export_picked_rows(spark, folder):
    ranked = csv_export.picked_export(ledger(spark, folder), _picks(spark, folder))
    csv_export.write_picked_exports(ranked, _picks(spark, folder), job_path(spark, "picked_exports", run_id()))
    return ranked


# --- imports -------------------------------------------------------------

def csv_import_job(spark, folder):
    return csv_import.csv_import(_uploads(spark, folder))


def csv_rejects(spark, folder):
    return write_table(csv_import.csv_rejects(_uploads(spark, folder)), "quarantine")


def import_counts(spark, folder):
    files = _uploads(spark, folder)
    return csv_import.import_counts(files, csv_import.parse_uploads(files))


def upload_overlap(spark, folder):
    files = _uploads(spark, folder)
    parsed = write_table(csv_import.parse_uploads(files).drop("fields"), "parsed_uploads")
    return audits.upload_overlap(files, parsed, ledger(spark, folder))


def assign_ids(spark, folder, start=None):
    accepted = csv_import.parse_uploads(_uploads(spark, folder)).where(
        F.col("usable") & F.col("reason").isNull()).select("file_name", "uploaded_at", "record_no")
    first = start if start is not None else ids.next_id(ledger(spark, folder))
    return ids.assign_ids(accepted, ids.upload_order(), first).select("file_name", "record_no", "id")


def import_into_store(store: LedgerStore, base: DataFrame, uploads: DataFrame) -> DataFrame:
    """Import every upload not yet recorded: parse, quarantine, number, append, commit.

    Balances are taken as given (no recompute).  Parsed records are written
    once to a staging table, which the accepted rows, rejects and counts all
    read; file names are recorded in the commit, so a rerun skips them.
    """
    spark = store.spark
    cur = store.current()
    current = store.read(cur) if cur else base
    waiting = uploads.join(store.imported_files(), "file_name", "left_anti")
    attempt = run_id()
    staging = store.side_path("staging", attempt)
    csv_import.parse_uploads(waiting).write.parquet(staging)
    parsed = spark.read.parquet(staging)
    csv_import.rejected_records(parsed).write.parquet(store.side_path("quarantine", attempt))
    csv_import.import_counts(waiting, parsed).write.parquet(store.side_path("counts", attempt))
    if waiting.isEmpty():
        return current
    waiting.select("file_name").write.parquet(store.side_path("files", attempt))
    high = max(cur.max_id if cur else 0, ids.next_id(current) - 1)
    accepted = parsed.where(F.col("usable") & F.col("reason").isNull())
    numbered = ids.assign_ids(accepted, ids.upload_order(), high + 1)
    top = numbered.agg(F.max("id")).first()[0] or high
    new = current.unionByName(numbered.select(*LEDGER_COLUMNS))
    store.commit(new, top, imports=True, attempt=attempt)
    return store.read(store.current())


def import_uploads(spark, folder):
    store = _store(spark, "import_uploads", folder)
    return import_into_store(store, ledger(spark, folder), _uploads(spark, folder))


def maintain_ledger(spark, folder):
    """Import all waiting uploads, then apply all edit batches to the same ledger, imported rows included."""
    store = _store(spark, "maintain_ledger", folder)
    base = ledger(spark, folder)
    import_into_store(store, base, _uploads(spark, folder))
    return apply_batches(store, base, _changes(spark, folder))
