"""A card shared by many people holds a large part of the ledger; no step may gather all of its rows in one task."""

import contextlib
import datetime as dt
import io
import re

import pytest

from ledgerlens.operators import batches, changes
from ledgerlens.sources.tables import CHANGE_TEXT_FIELDS
from tests.ledgers import ledger, row

SHARED = "2025001"
FIRST = dt.datetime(2025, 12, 1, 8)


@pytest.fixture
def large_tables(spark):
    """Spark joins as it does where no table is small enough to be sent whole."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def shared_ledger(spark):
    """200 purchases of 1.00 on the shared card, ten minutes apart, and one row of another card."""
    rows = [row(i, FIRST + dt.timedelta(minutes=10 * i), 1) for i in range(1, 201)]
    return ledger(spark, [*rows, row(201, FIRST, 5, student_id="2025002", balance=7)])


def saves(spark, *edits):
    """Form entries made up for the test: (change_id, id, amount) of the shared card, at its first purchase."""
    fields = {"student_id": SHARED, "timestamp": "2025-12-01 08:10:00", "tx_type": "消费"}
    return spark.createDataFrame(
        [(c, 1, "save", i, *[{**fields, "amount": amount}.get(f) for f in CHANGE_TEXT_FIELDS]) for c, i, amount in edits],
        "change_id bigint, batch_id bigint, action string, id bigint, " + ", ".join(f"{f} string" for f in CHANGE_TEXT_FIELDS))


def check_spread(changed, last_balance):
    """Whole rows are never gathered by card, the shared card's last balance is right and the other card is as it was."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        changed.explain("formatted")
    by_card = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(student_id#\d+, \d+\)", plan.getvalue())
    assert by_card and not any("location" in columns for columns in by_card)
    found = {r["id"]: r["balance"] for r in changed.select("id", "balance").collect()}
    assert (found[200], found[201]) == (last_balance, 7)


def test_updates_spread_a_shared_card(spark, large_tables):
    check_spread(changes.update_records(shared_ledger(spark), saves(spark, (1, 1, "11"))), 290)


def test_saved_forms_spread_a_shared_card(spark, large_tables):
    check_spread(changes.save_records(shared_ledger(spark), saves(spark, (1, 1, "11"), (2, None, "5"))), 285)


def test_edit_batches_spread_a_shared_card(spark, large_tables):
    check_spread(batches.apply_changes(shared_ledger(spark), saves(spark, (1, 1, "11"), (2, 1, "21")), 201)[0], 280)


def test_edits_move_whole_rows_once(spark, large_tables):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        changes.save_records(shared_ledger(spark), saves(spark, (1, 1, "11"), (2, None, "5"))).explain("formatted")
    shuffled = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: \w*partitioning\(", plan.getvalue())
    assert sum("location" in columns for columns in shuffled) == 1


def test_a_row_saved_in_its_place_is_kept(spark):
    """The new row has the card, time and id of the one it replaces; rows that share an id are all replaced."""
    stored = shared_ledger(spark)
    twice = stored.unionByName(stored.where("id = 2"))
    found = changes.save_records(twice, saves(spark, (1, 1, "11"))).where("id <= 2").select("id", "amount", "balance")
    assert sorted(map(tuple, found.collect())) == [(1, 11, 489), (2, 1, 487), (2, 1, 488)]
