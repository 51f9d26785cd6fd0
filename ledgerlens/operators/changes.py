"""Ledger changes entered through the record form, applied as batch jobs.

Each job takes the ledger and a table of changes and returns the whole new
ledger.  Cards that gained, lost or changed a row are rebalanced over all
their rows (see :func:`rebalance_cards`); every other row keeps its stored
balance, null included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_COLUMNS, MONEY
from ledgerlens.functions.money import money_lit, parse_money
from ledgerlens.functions.text import trim_unicode
from ledgerlens.functions.timeparse import parse_timestamp
from ledgerlens.operators.balances import running_balance
from ledgerlens.operators.ids import assign_ids, next_id
from ledgerlens.session import ensure_checkpoint_dir

FIELDS = [c for c in LEDGER_COLUMNS if c != "id"]
TEXT = ["student_id", "name", "major", "grade", "merchant_type", "location", "tx_type"]
VALIDATED = ["change_id", "batch_id", "id", "valid", "reason", *FIELDS]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def validate_records(changes: DataFrame) -> DataFrame:
    """Check every ``save`` change: trim, require student id and amount, parse money and time.

    reason is the first failing check: missing_field, bad_amount, bad_balance,
    bad_timestamp.  Money rounds half up to cents; an empty balance is 0.00.
    Parsed fields are null when the change is not valid.
    """
    saves = changes.where(trim_unicode(F.col("action")) == "save")
    t = {c: trim_unicode(F.col(c)) for c in [*TEXT, "balance", "amount", "timestamp"]}
    amount = parse_money(t["amount"])
    balance = F.when(_blank(t["balance"]), money_lit("0")).otherwise(parse_money(t["balance"]))
    ts = parse_timestamp(t["timestamp"])
    reason = (F.when(_blank(t["student_id"]) | _blank(t["amount"]), F.lit("missing_field"))
               .when(amount.isNull(), F.lit("bad_amount"))
               .when(balance.isNull(), F.lit("bad_balance"))
               .when(ts.isNull(), F.lit("bad_timestamp")))
    checked = saves.select("change_id", "batch_id", "id", reason.alias("reason"),
                           *[t[c].alias(c) for c in TEXT],
                           balance.cast(MONEY).alias("balance"), ts.alias("ts"), amount.cast(MONEY).alias("amount"))
    valid = F.col("reason").isNull()
    return checked.select("change_id", "batch_id", "id", valid.alias("valid"), "reason",
                          *[F.when(valid, F.col(c)).alias(c) for c in FIELDS])


def rebalance_cards(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Recompute balances of the cards listed in ``cards`` (column student_id) only."""
    return running_balance(ledger, only=cards).select(*LEDGER_COLUMNS)


# What tells where a stored row stands and what it adds to its card.
PLACE = ["student_id", "ts", "amount", "tx_type"]


def stored_places(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """``edits`` (one row per id) that name a ledger row, each with that row's ``_old`` place.

    Each task holds its share of the edits and passes its share of the ledger by them, narrow and unsorted.
    """
    return ledger.select("id", F.struct(*PLACE).alias("_old")).join(edits.hint("shuffle_hash"), "id")


def replace_rows(ledger: DataFrame, old: DataFrame, cards: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """The ledger without the rows at ``old`` (id and ``_old``) and with the rows ``new``, ``cards`` rebalanced.

    ``old`` and ``new`` are read several times.  The ledger moves once, to the windows of its cards.
    """
    undone = [F.lit(u).cast("boolean").alias("_undone") for u in (False, True, None)]
    rows = (ledger.select(*LEDGER_COLUMNS, undone[0])
            .unionByName(old.select("id", "_old.*", undone[1]), allowMissingColumns=True))
    if new is not None:
        rows = rows.unionByName(new.select(*LEDGER_COLUMNS, undone[2]))
    return running_balance(rows, only=cards, undone="_undone").select(*LEDGER_COLUMNS)


def _inserts(valid_saves: DataFrame, start: int) -> DataFrame:
    new = valid_saves.where(F.col("id").isNull()).drop("id")
    return assign_ids(new, [F.col("change_id").asc()], start)


def _latest_updates(valid_saves: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per existing id, the fields of its greatest change_id, and the row's old place."""
    upd = (valid_saves.where(F.col("id").isNotNull())
           .groupBy("id").agg(F.max_by(F.struct(*FIELDS), F.col("change_id")).alias("_new"))
           .select("id", *[F.col("_new")[c].alias(c) for c in FIELDS]))
    # Changes-sized result used several times: checkpoint it to keep plans shallow.
    ensure_checkpoint_dir(ledger.sparkSession)
    return stored_places(ledger, upd).checkpoint()


def _cards(upd: DataFrame) -> DataFrame:
    return upd.select("student_id").unionByName(upd.select("_old.student_id"))


def append_records(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert valid id-less saves with new ids (greatest id + 1 up, change order), then rebalance."""
    valid = validate_records(changes).where("valid")
    new = _inserts(valid, next_id(ledger)).select(*LEDGER_COLUMNS)
    return rebalance_cards(ledger.unionByName(new), new)


def update_records(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the fields of existing rows by id (greatest change_id wins), then rebalance."""
    valid = validate_records(changes).where("valid")
    upd = _latest_updates(valid, ledger)
    return replace_rows(ledger, upd, _cards(upd), upd)


def delete_records(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove rows named by delete changes (unknown ids ignored), then rebalance."""
    ids = changes.where(trim_unicode(F.col("action")) == "delete").select("id").distinct()
    ensure_checkpoint_dir(ledger.sparkSession)
    gone = stored_places(ledger, ids).checkpoint()
    return replace_rows(ledger, gone, gone.select("_old.student_id"))


def save_records(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert valid saves in one pass: null id inserts, an id updates; one rebalance."""
    valid = validate_records(changes).where("valid")
    new = _inserts(valid, next_id(ledger)).select(*LEDGER_COLUMNS)
    upd = _latest_updates(valid, ledger)
    return replace_rows(ledger, upd, _cards(upd).unionByName(new.select("student_id")),
                        upd.select(*LEDGER_COLUMNS).unionByName(new))


_TRIM = r"regexp_replace({}, '^[\s\p{{Z}}\x{{85}}\x{{1c}}-\x{{1f}}]+|[\s\p{{Z}}\x{{85}}\x{{1c}}-\x{{1f}}]+$', '', 'g')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TS = r"'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"


def _validate_sql() -> str:
    t = {c: _TRIM.format(c) for c in [*TEXT, "balance", "amount", "timestamp", "action"]}
    ts_parts = [f"CAST(regexp_extract({t['timestamp']}, {_TS}, {i}) AS INTEGER)" for i in range(1, 7)]
    ts = (f"CASE WHEN regexp_matches({t['timestamp']}, {_TS}) AND {ts_parts[5]} < 60 AND {ts_parts[3]} < 24 "
          f"AND {ts_parts[4]} < 60 THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', "
          f"{', '.join(ts_parts)}) AS TIMESTAMP) END")
    amt = f"CASE WHEN regexp_matches({t['amount']}, {_NUM}) THEN try_cast({t['amount']} AS DECIMAL(18,2)) END"
    bal = (f"CASE WHEN COALESCE({t['balance']}, '') = '' THEN CAST(0 AS DECIMAL(18,2)) "
           f"WHEN regexp_matches({t['balance']}, {_NUM}) THEN try_cast({t['balance']} AS DECIMAL(18,2)) END")
    reason = (f"CASE WHEN COALESCE({t['student_id']}, '') = '' OR COALESCE({t['amount']}, '') = '' "
              f"THEN 'missing_field' WHEN ({amt}) IS NULL THEN 'bad_amount' WHEN ({bal}) IS NULL "
              f"THEN 'bad_balance' WHEN ({ts}) IS NULL THEN 'bad_timestamp' END")
    cols = ", ".join(
        [f"CASE WHEN r IS NULL THEN {t[c]} END AS {c}" for c in ["student_id", "name", "major", "grade"]]
        + [f"CASE WHEN r IS NULL THEN {bal} END AS balance", f"CASE WHEN r IS NULL THEN {ts} END AS ts",
           f"CASE WHEN r IS NULL THEN {amt} END AS amount"]
        + [f"CASE WHEN r IS NULL THEN {t[c]} END AS {c}" for c in ["merchant_type", "location", "tx_type"]])
    return f"""
SELECT change_id, batch_id, id, r IS NULL AS valid, r AS reason, {cols}
FROM (SELECT *, {reason} AS r FROM ledger_changes WHERE {t['action']} = 'save')
"""


VALIDATE_RECORDS_SQL = _validate_sql()

DELETE_RECORDS_SQL = """
WITH gone AS (SELECT DISTINCT id FROM ledger_changes WHERE trim(action) = 'delete' AND id IS NOT NULL),
kept AS (SELECT * FROM card_txn WHERE id NOT IN (SELECT id FROM gone)),
cards AS (SELECT DISTINCT student_id FROM card_txn WHERE id IN (SELECT id FROM gone))
SELECT id, student_id, name, major, grade,
       CASE WHEN student_id IN (SELECT student_id FROM cards)
            THEN CAST(500.00 + SUM(CASE WHEN tx_type IN ('充值', '退款') THEN amount ELSE -amount END)
                 OVER (PARTITION BY student_id ORDER BY ts, id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
            ELSE balance END AS balance,
       ts, amount, merchant_type, location, tx_type
FROM kept
"""
