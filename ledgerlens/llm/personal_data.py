"""Personal data in texts, found by anchor expansion.

An Aho-Corasick automaton finds the anchors of a text: at-signs, plus signs,
digits, schemes and cue words such as "password".  A small parser per kind
then expands from the anchor and checks what it finds:

* email: local part, at-sign, and a domain of two labels or more;
* ip: four numbers of at most 255 between dots;
* card: 13 to 19 digits, singly spaced or hyphenated, that pass the Luhn test;
* phone: a plus sign and 9 to 15 digits;
* login: user name and password before the host of a URL;
* secret: the value after a cue word and ``=`` or ``:``.  After a cue for keys and tokens it has 16 characters or more
  with a digit.  After one for passwords it is what stands in quotes, or else a run without white space that has a
  digit or a sign that prose does not use within words;
  A token after "Bearer", a private key between its BEGIN and END lines, and a cloud access key need no other cue;
* account: an IBAN, of its country's length and with valid check digits, in one piece or in groups; or the 6 to 20 digits
  after "account number";
* telephone: the phone number at the start of a longer run of numbers, such as one before an IP address.

Cue words count in any case, and their parts may be joined by nothing, a space, ``_`` or ``-``.

Finds of one kind never overlap; the leftmost wins, and one that fails its
check is dropped without a second try.  A null or empty text holds nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, texts

KINDS = ("email", "ip", "card", "phone", "login", "secret", "account", "telephone")
BASE_KINDS = KINDS[:4]
KEY_CUES = ("secret", "token", "api key", "access key", "secret key", "private key", "account key", "encryption key")
PASSWORD_CUES = ("password", "passwd", "pass word", "pass phrase", "pass code", "pwd")
ACCOUNT_CUES = ("account number", "account no", "acct no")

# Characters of an IBAN by country.
IBAN_LENGTHS = {country[:2]: int(country[2:]) for country in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24
    FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32
    LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24
    RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30""".split()}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#:@]+:[^\s/?#@]+)@")
_SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_+/=-]{16,})""")
_PASSWORD = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}(?!""|'')(?:
                               "((?:[^"\\\r\n]|\\.)+)"
                               |'((?:[^'\\\r\n]|\\.)+)'
                               |["']?(?=\S*?[0-9!@#$%^&*+?~])(\S{3,}[^\s.,;:"'])
                           )""", re.X)
_BEARER = re.compile(r"\s+(?=\S*[0-9])([A-Za-z0-9._~+/-]{16,}=*)")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----[^-]*(?:-(?!----END )[^-]*)*-----END [A-Z0-9 ]*-----")
_ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])")
_NUMBERED = re.compile(r"\.?\s{0,3}(?:is|[:#=])?\s{0,3}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])")
_IBANS = {country: re.compile(f"[A-Za-z]{{2}}[0-9]{{2}}(?:[ -]?[A-Za-z0-9]){{{n - 4}}}(?![A-Za-z0-9])")
          for country, n in IBAN_LENGTHS.items()}

Span = tuple[int, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "0123456789":
        automaton.add_word(sign, "digit")
    for sign, anchor in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        automaton.add_word(sign, anchor)
    for sign, anchor in (("bearer", "bearer"), ("-----begin", "block"), ("akia", "access"), ("asia", "access")):
        automaton.add_word(sign, anchor)
    for cues, anchor in ((KEY_CUES, "key"), (PASSWORD_CUES, "password"), (ACCOUNT_CUES, "numbered")):
        for cue in cues:
            for joint in ("", " ", "_", "-"):
                automaton.add_word(cue.replace(" ", joint), anchor)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def is_iban(account: str) -> bool:
    """Whether the check digits of an IBAN without spaces are right."""
    return int("".join(str(int(sign, 36)) for sign in account[4:] + account[:4])) % 97 == 1


def _telephone_end(run: str) -> int:
    """Where the longest phone number of whole groups at the start of ``run`` ends, or 0."""
    end = 0
    for place in [match.start() for match in re.finditer(" ", run)]:
        digits = sum(map(len, _DIGITS.findall(run, 0, place)))
        if digits > 15:
            break
        if digits >= 9 and run[place - 1].isdigit():
            end = place
    return end


def _local_start(text: str, at: int, least: int) -> int:
    """Where the run of local-part characters before ``at`` begins, not before ``least``."""
    start = at
    while start > least and _LOCAL.match(text, start - 1, start):
        start -= 1
    return start


def find_personal_data(text: str) -> list[Span]:
    """(kind's place in KINDS, start, end) of every find, by kind and start."""
    found: list[Span] = []
    after = [0] * len(KINDS)  # where the last match of each kind ended
    email, ip, card, phone, login, secret, account, telephone = range(len(KINDS))

    def add(kind: int, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            found.append((kind, start, end))

    # Of all letters only this one gets longer in lower case, which would shift the places.
    for last, anchor in _anchors().iter(text.replace("\u0130", "I").lower()):
        if anchor == "digit":
            if last > 1 and text[last - 1] > "9" and (iban := _IBANS.get(text[last - 2:last].upper())):
                if last - 2 >= after[account] and not (last > 2 and text[last - 3].isalnum()):
                    if match := iban.match(text, last - 2):
                        valid = is_iban(match[0].replace(" ", "").replace("-", ""))
                        add(account, last - 2, match.end() if valid else last, valid)
            if last >= after[ip] and (last == after[ip] or not "0" <= text[last - 1] <= "9"):
                if match := _IP.match(text, last):
                    parts = [part.lstrip("0") or "0" for part in match.groups()]
                    add(ip, last, match.end(), all(len(part) < 4 and int(part) < 256 for part in parts))
            if last >= after[card] and (match := _CARD.match(text, last)):
                digits = "".join(_DIGITS.findall(match[0]))
                add(card, last, match.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = _local_start(text, last, after[email])
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                add(email, start, match.end(), True)
        elif anchor == "plus":
            if last >= after[phone] and (match := _PHONE.match(text, last)):
                digits = sum(map(len, _DIGITS.findall(match[0])))
                add(phone, last, match.end(), 9 <= digits <= 15)
                if digits > 15 and (end := _telephone_end(match[0])):
                    add(telephone, last, last + end, True)
        elif anchor == "scheme":
            if match := _LOGIN.match(text, last - 2):
                add(login, *match.span(1), True)
        elif anchor == "numbered":
            if last >= after[account] and (match := _NUMBERED.match(text, last + 1)):
                add(account, *match.span(1), True)
        elif last < after[secret]:
            continue
        elif anchor == "block":
            if match := _KEY_BLOCK.match(text, last - 9):
                add(secret, *match.span(), True)
        elif anchor == "access":
            if match := _ACCESS_KEY.match(text, last - 3):
                add(secret, *match.span(), True)
        elif anchor == "bearer":
            if match := _BEARER.match(text, last + 1):
                add(secret, *match.span(1), True)
        elif anchor == "password":
            if match := _PASSWORD.match(text, last + 1):
                add(secret, *match.span(match.lastindex), True)
        elif match := _SECRET.match(text, last + 1):
            if _DIGITS.search(match[1]):
                add(secret, *match.span(1), True)
    return sorted(found)


def span_text(spans: list[Span]) -> str:
    """Spans written as kind:start:end, comma-joined; code points, end exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def mask(text: str) -> str:
    """The text with every find replaced by its kind in angle brackets; overlapping finds become one."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_personal_data(text)):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: finds of each base kind, a digest of the base spans, and all spans."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                spans = find_personal_data(text)
                base = [span for span in spans if span[0] < len(BASE_KINDS)]
                counts = [sum(span[0] == kind for span in base) for kind in range(len(BASE_KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(span_text(base).encode()).hexdigest(), span_text(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    return texts(docs).mapInPandas(scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                         "base_sha256 string, spans string")


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with personal data in ``text`` masked; a null text stays null."""
    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        return column.map(mask, na_action="ignore")

    return docs.select(*[masked("text").alias("text") if name == "text" else docs[name] for name in docs.columns])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``."""
    return personal_data(read_table(spark, folder, "documents"))
