"""Personal data in texts, found from anchors outwards.

An Aho-Corasick automaton runs over each text once and stops at anchors: at
signs, plus signs, digits, address schemes and words that announce an account.
From each anchor a small parser walks to the borders of the address or number
and validates it, so that the rest of the text is never looked at again.

Kinds of spans:

- ``email``, ``ip``, ``card`` (12 to 19 digits passing the Luhn check) and
  ``phone`` (international, 9 to 15 digits);
- ``url``: an address after ``http://``, ``https://`` or ``ftp://``;
- ``account``: an identifier of 6 to 34 letters and digits, four digits at
  least, that follows a cue such as ``IBAN`` or ``account number``. An IBAN with
  right check digits has exactly its country's length.

Spans count code points from 0, the end excluded. Spans of one kind never
overlap; spans of different kinds may.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

DIGITS = frozenset("0123456789")
ALNUM = DIGITS | frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
MAILBOX = ALNUM | frozenset("._%+-")
HOST = ALNUM | frozenset("-")
PHONE = DIGITS | frozenset(" ().-")
URL_ENDS = frozenset(" \t\r\n\v\f\"'<>`")
SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("iban", "account number", "account no", "acct", "passport no", "passport number", "ssn", "tax id")
# Letters and digits of an IBAN, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

Span = tuple[int, int]


@cache
def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for text, parser in (("@", "email"), ("+", "phone"), *((d, "digit") for d in DIGITS), *((s, "url") for s in SCHEMES)):
        anchors.add_word(text, (parser, len(text)))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            anchors.add_word(form, ("account", len(form)))
    anchors.make_automaton()
    return anchors


def _run(text: str, at: int, allowed: frozenset[str]) -> int:
    """End of the run of allowed characters that starts at ``at``."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _email(text: str, at: int, free: int) -> Span | None:
    """The address around the at sign at ``at``; ``free``: where the last address ended."""
    start = at
    while start > free and text[start - 1] in MAILBOX:
        start -= 1
    end = _run(text, at + 1, HOST)
    if start == at or end == at + 1:
        return None
    labels = 0
    while end < len(text) and text[end] == "." and (after := _run(text, end + 1, HOST)) > end + 1:
        end, labels = after, labels + 1
    return (start, end) if labels else None


def _phone(text: str, at: int) -> Span | None:
    """The number after the plus sign at ``at``: digits, brackets, dots, blanks and hyphens, ending in a digit."""
    if at + 1 >= len(text) or text[at + 1] not in DIGITS:
        return None
    end = _run(text, at + 2, PHONE)
    while text[end - 1] not in DIGITS:
        end -= 1
    return (at, end) if end >= at + 4 and 9 <= sum(c in DIGITS for c in text[at:end]) <= 15 else None


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that the others call for."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _chains(runs: list[Span], joined: Callable[[Span, Span], bool]) -> Iterator[list[Span]]:
    """Runs of digits in groups whose neighbours are joined."""
    chain: list[Span] = []
    for run in runs:
        if chain and not joined(chain[-1], run):
            yield chain
            chain = []
        chain.append(run)
    if chain:
        yield chain


def _ips(text: str, runs: list[Span]) -> Iterator[Span]:
    """Each four dotted numbers in a row; the four are used up even if one is too large."""
    for chain in _chains(runs, lambda a, b: b[0] == a[1] + 1 and text[a[1]] == "."):
        for i in range(0, len(chain) - 3, 4):
            if all(len(part := text[a:b].lstrip("0")) <= 3 and int(part or 0) <= 255 for a, b in chain[i : i + 4]):
                yield chain[i][0], chain[i + 3][1]


def _cards(text: str, runs: list[Span]) -> Iterator[Span]:
    """Digits with at most one blank or hyphen between neighbours, taken as far as they go."""
    for chain in _chains(runs, lambda a, b: b[0] == a[1] + 1 and text[a[1]] in " -"):
        if 12 <= sum(b - a for a, b in chain) <= 19 and luhn("".join(text[a:b] for a, b in chain)):
            yield chain[0][0], chain[-1][1]


def _iban(text: str, at: int) -> int | None:
    """End of the IBAN that starts at ``at``, printed in groups or not; none if its check digits are wrong."""
    left = IBAN_LENGTHS.get(text[at : at + 2].upper(), 0)
    body, end = "", at
    while left and end < len(text):
        if text[end] in ALNUM:
            body, left = body + text[end], left - 1
        elif text[end] not in " -" or text[end - 1] not in ALNUM:
            return None
        end += 1
    if not body or left or (end < len(text) and text[end] in ALNUM) or not DIGITS.issuperset(body[2:4]):
        return None
    return end if int("".join(str(int(c, 36)) for c in body[4:] + body[:4])) % 97 == 1 else None


def _account(text: str, at: int) -> Span | None:
    """The identifier after a cue that ends at ``at``: an IBAN, or else letters and digits with further groups.

    Groups count while they hold a digit and the whole is no longer than an
    identifier can be. The bank's letters may follow the first four characters.
    """
    if at < len(text) and text[at] in ALNUM:
        return None
    while at < len(text) and text[at] in " .:#":
        at += 1
    if end := _iban(text, at):
        return at, end
    found, after = None, _run(text, at, ALNUM)
    end, size, digits = at, 0, 0
    while True:
        group = text[end:after].lstrip(" -")
        more = sum(c in DIGITS for c in group)
        bank = end == at + 4 and text[at : at + 2].isalpha() and len(group) == 4 and group.isupper()
        size, digits = size + len(group), digits + more
        if size > 34 or not (more or bank or end == at):
            return found
        end = after
        if size >= 6 and digits >= 4 and more:
            found = at, end
        if after >= len(text) or text[after] not in " -":
            return found
        after = _run(text, after + 1, ALNUM)


def find(text: str) -> list[tuple[int, int, str]]:
    """All spans of personal data as (start, end, kind), by start and then in the order of ``KINDS``."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    runs: list[Span] = []
    for last, (parser, length) in _automaton().iter(text):
        if parser == "digit":
            if runs and runs[-1][1] == last:
                runs[-1] = (runs[-1][0], last + 1)
            else:
                runs.append((last, last + 1))
            continue
        free = found[parser][-1][1] if found[parser] else 0
        start = last + 1 - length
        if parser == "email":
            span = _email(text, last, free)
        elif parser == "phone":
            span = _phone(text, last)
        elif start < free:
            continue
        elif parser == "url":
            end = last + 1
            while end < len(text) and text[end] not in URL_ENDS:
                end += 1
            while text[end - 1] in ".,;:!?)":
                end -= 1
            span = (start, end) if end > last + 1 else None
        else:
            span = _account(text, last + 1) if not start or text[start - 1] not in ALNUM else None
        if span:
            found[parser].append(span)
    found["ip"] += _ips(text, runs)
    found["card"] += _cards(text, runs)
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(((a, b, k) for k, spans in found.items() for a, b in spans), key=lambda s: (s[0], order[s[2]]))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one, named for the first."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of every row: (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans).

    ``spans`` lists kind:start:end, comma-joined; ``base_sha256`` is the digest
    of the same list without urls and accounts. A null text counts as empty and has no
    spans. Every row gives one row, repeated rows and null ids included.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find(text.as_py() or "")
                said = lambda kinds, spans=spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans if k in kinds)
                counts = [sum(k == kind for *_, k in spans) for kind in BASE_KINDS]
                rows.append((*counts, hashlib.sha256(said(BASE_KINDS).encode()).hexdigest(), said(KINDS)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_documents(docs: DataFrame, text_column: str = "text", length_column: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; texts without any, nulls included, stay as they are.

    ``length_column`` is brought up to date where the text changes. All other columns pass through unread.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else mask(t, find(t)) for t in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    names = [f"c{i}" if c != text_column else "text" for i, c in enumerate(docs.columns)]
    masked = docs.toDF(*names).mapInArrow(of_batches, docs.toDF(*names).schema).toDF(*docs.columns)
    if length_column in docs.columns:
        masked = masked.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType))
    return masked


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return scan_documents(table(spark, folder, "documents"))
