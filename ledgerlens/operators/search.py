"""Saved searches: attribute terms, inclusive date bounds, and result order.

A search ANDs optional substring terms on student id, name, major and grade
(see :func:`ledgerlens.functions.text.contains_term`) with optional date
bounds; results are ordered by name, then time in the chosen direction, then
id.  Many searches run in one job.  Terms are matched against the distinct
holders (id, name, major and grade), which are far fewer than ledger rows, and
the holders found are joined back to their rows, where the dates are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import epoch_seconds
from ledgerlens.functions.text import blank_to_null, contains_term, fold_ascii, trim_unicode
from ledgerlens.functions.timeparse import parse_date_end, parse_date_start
from ledgerlens.operators.ranking import global_rank

TERM_FIELDS = ("student_id", "name", "major", "grade")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Trim terms and bounds; mark requests with an unparseable date invalid."""
    start = blank_to_null(F.col("start_date"))
    end = blank_to_null(F.col("end_date"))
    out = requests.select(
        "request_id",
        *[fold_ascii(blank_to_null(F.col(c))).alias(f"q_{c}") for c in TERM_FIELDS],
        start.alias("q_start_text"), end.alias("q_end_text"),
        F.coalesce(F.col("time_asc"), F.lit(False)).alias("q_time_asc"))
    out = (out.withColumn("q_start", parse_date_start(F.col("q_start_text")))
              .withColumn("q_end", parse_date_end(F.col("q_end_text"))))
    bad_start = F.col("q_start_text").isNotNull() & F.col("q_start").isNull()
    bad_end = F.col("q_end_text").isNotNull() & F.col("q_end").isNull()
    return (out.withColumn("valid", ~(bad_start | bad_end))
               .withColumn("reason", F.when(bad_start, F.lit("bad_start_date"))
                                      .when(bad_end, F.lit("bad_end_date"))))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests with an unparseable date bound, with the reason."""
    return (parse_requests(requests).where(~F.col("valid"))
            .select("request_id", "reason", F.col("q_start_text").alias("start_date"),
                    F.col("q_end_text").alias("end_date")))


def fold_terms(ledger: DataFrame) -> DataFrame:
    """Add ASCII-folded copies of the searchable columns, once per ledger row."""
    return ledger.select("*", *[fold_ascii(F.col(c)).alias(f"_f_{c}") for c in TERM_FIELDS])


def attribute_condition() -> Column:
    """Every non-null (already folded) term is contained in its folded column."""
    cond = F.lit(True)
    for c in TERM_FIELDS:
        term = F.col(f"q_{c}")
        cond = cond & (term.isNull() | contains_term(F.col(f"_f_{c}"), term, prefolded=True))
    return cond


def time_condition() -> Column:
    ts = F.col("ts")
    return (F.col("valid")
            & (F.col("q_start").isNull() | (ts >= F.col("q_start")))
            & (F.col("q_end").isNull() | (ts <= F.col("q_end"))))


def _matching_holders(ledger: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each search with every distinct holder that has all of its terms."""
    holders = fold_terms(ledger.select(*TERM_FIELDS).distinct())
    return (holders.join(parsed, attribute_condition())
            .select(*[F.col(c).alias(f"h_{c}") for c in TERM_FIELDS], *parsed.columns))


def _rows_of_holders(ledger: DataFrame, found: DataFrame) -> DataFrame:
    same = F.lit(True)
    for c in TERM_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"h_{c}"))
    return ledger.join(found, same)


def search_attributes(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, id) for rows matching every attribute term; dates ignored."""
    rows = ledger.select("id", *TERM_FIELDS)
    return _rows_of_holders(rows, _matching_holders(rows, parse_requests(requests))).select("request_id", "id")


def filter_time_range(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, id) for rows inside valid requests' inclusive bounds."""
    parsed = parse_requests(requests).where(F.col("valid")).select("request_id", "valid", "q_start", "q_end")
    return ledger.select("id", "ts").join(parsed, time_condition()).select("request_id", "id")


def search_matches(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Ledger rows of every valid request (all ledger columns plus request_id, q_time_asc)."""
    parsed = parse_requests(requests).where(F.col("valid"))
    joined = _rows_of_holders(ledger, _matching_holders(ledger, parsed)).where(time_condition())
    return joined.select(*ledger.columns, "request_id", "q_time_asc")


def record_order(time_asc: Column | bool = False):
    """Name ascending (code point order), time in the chosen direction, then id."""
    sec = epoch_seconds(F.col("ts"))
    asc = time_asc if isinstance(time_asc, Column) else F.lit(bool(time_asc))
    return [F.col("name").asc_nulls_first(), F.when(asc, sec).otherwise(-sec).asc_nulls_first(), F.col("id").asc()]


def sort_records(ledger: DataFrame, time_asc: bool = False) -> DataFrame:
    """(id, rank): each row's position in name-then-time order."""
    return global_rank(ledger.select("id", "name", "ts"), record_order(time_asc)).select("id", "rank")


def search_records(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, id, rank) for every valid request, rank restarting per request."""
    rows = (search_matches(ledger.select("id", *TERM_FIELDS, "ts"), requests)
            .select("request_id", "id", "name", "ts", "q_time_asc"))
    ranked = global_rank(rows, record_order(F.col("q_time_asc")), "rank", group_cols=["request_id"],
                         keep=["request_id", "id"])
    return ranked.select("request_id", "id", "rank")


def cohort_slice(ledger: DataFrame, field: str = "major", value: str = "工程") -> DataFrame:
    """Every row whose ``field`` contains ``value`` under the search rules, ignoring any search."""
    if field not in TERM_FIELDS:
        raise ValueError(f"field must be one of {TERM_FIELDS}, not {field!r}")
    term = trim_unicode(F.lit(value))
    return ledger.where(contains_term(F.col(field), term)).select("id")


_ASCII_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TRIM = r"regexp_replace({}, '^[\s\p{{Z}}\x1c-\x1f\x85]+|[\s\p{{Z}}\x1c-\x1f\x85]+$', '', 'g')"


def _term(c: str) -> str:
    return f"NULLIF({_TRIM.format(c)}, '')"


def _match(col: str, term: str) -> str:
    return f"({term} IS NULL OR {_ASCII_FOLD.format('c.' + col)} LIKE '%' || {_ASCII_FOLD.format(term)} || '%')"


_REQ = f"""
(SELECT request_id, {', '.join(_term(c) + ' AS q_' + c for c in TERM_FIELDS)},
        {_term('start_date')} AS s, {_term('end_date')} AS e, COALESCE(time_asc, false) AS time_asc,
        CASE WHEN regexp_full_match({_term('start_date')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
             THEN try_strptime({_term('start_date')}, '%Y-%m-%d') END AS qs,
        CASE WHEN regexp_full_match({_term('end_date')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
             THEN try_strptime({_term('end_date')}, '%Y-%m-%d') + INTERVAL '23:59:59' END AS qe
 FROM search_requests)
"""

SEARCH_ATTRIBUTES_SQL = f"""
SELECT r.request_id, c.id FROM card_txn c JOIN {_REQ} r
ON {' AND '.join(_match(c, 'r.q_' + c) for c in TERM_FIELDS)}
"""

FILTER_TIME_RANGE_SQL = f"""
SELECT r.request_id, c.id FROM card_txn c JOIN {_REQ} r
ON (r.s IS NULL OR r.qs IS NOT NULL) AND (r.e IS NULL OR r.qe IS NOT NULL)
   AND (r.qs IS NULL OR c.ts >= r.qs) AND (r.qe IS NULL OR c.ts <= r.qe)
"""

SEARCH_RECORDS_SQL = f"""
SELECT request_id, id,
       row_number() OVER (PARTITION BY request_id ORDER BY name,
                          CASE WHEN time_asc THEN epoch(ts) ELSE -epoch(ts) END, id) AS rank
FROM (SELECT r.request_id, r.time_asc, c.id, c.name, c.ts FROM card_txn c JOIN {_REQ} r
      ON {' AND '.join(_match(c, 'r.q_' + c) for c in TERM_FIELDS)}
         AND (r.s IS NULL OR r.qs IS NOT NULL) AND (r.e IS NULL OR r.qe IS NOT NULL)
         AND (r.qs IS NULL OR c.ts >= r.qs) AND (r.qe IS NULL OR c.ts <= r.qe))
"""

SORT_RECORDS_SQL = "SELECT id, row_number() OVER (ORDER BY name, ts DESC, id) AS rank FROM card_txn"

COHORT_SLICE_SQL = f"SELECT id FROM card_txn c WHERE {_match('major', chr(39) + '工程' + chr(39))}"
