"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier. At each anchor a
small parser grows the match to its boundaries and validates it, so the cost
follows the number of anchors and no pattern is tried at every position.

Kinds, in output order:

- ``email``: local part, at-sign and a domain with at least one dot
- ``ip``: four numbers of at most 255 joined by dots
- ``card``: 13 to 19 digits with single blanks or hyphens between, passing the Luhn check
- ``phone``: a plus sign and 9 to 15 digits with the usual separators
- ``url``: an address with a scheme
- ``account``: an IBAN with valid check digits after the word IBAN, or a number of 6 to 17 digits after a word for account
- ``secret``: a value of 16 or more characters assigned to a token, password or key

Within a kind, matches are leftmost and do not overlap; a match that fails its
validation is dropped and not retried from inside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")

_SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_ACCOUNT_WORDS = ("account", "acct", "konto", "compte", "cuenta")
_SECRET_WORDS = ("token", "password", "passwd", "secret", "api_key", "apikey", "api-key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s\"'<>]+")
_IBAN = re.compile(r"[\s:#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number|num))?[\s:#.]{1,3}([0-9]{6,17})(?![0-9])", re.IGNORECASE)
_SECRET = re.compile(r"\s{0,2}[:=]\s{0,2}[\"']?([A-Za-z0-9_+/=.-]{16,})")

Span = tuple[str, int, int]


def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "email", "+": "phone"} | dict.fromkeys("0123456789", "digit") | dict.fromkeys(_SCHEMES, "url")
    for words, kind in ((("iban",), "iban"), (_ACCOUNT_WORDS, "account"), (_SECRET_WORDS, "secret")):
        for word in words:
            anchors |= {word: kind, word.capitalize(): kind, word.upper(): kind}
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


_ANCHORS = _automaton()


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def _valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def find(text: str) -> list[Span]:
    """All spans of a text as (kind, start, end), by kind and then start, in code points."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys((*KINDS, "digit"), 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (anchor, length) in _ANCHORS.iter(text):
        at, after = last - length + 1, last + 1
        if anchor == "digit":
            if at < done["digit"]:
                continue
            done["digit"] = _DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(map(_small, m.groups())))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 13 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, after)):
                take("email", start, m.end())
        elif at < done.get(anchor, 0):
            continue
        elif anchor == "phone":
            if m := _PHONE.match(text, at):
                take("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "url":
            if m := _URL.match(text, after):
                take("url", at, after + max(1, len(m[0].rstrip(".,;:!?)]}"))))
        elif anchor == "iban":
            if after > done["account"] and (m := _IBAN.match(text, after)):
                take("account", m.start(1), m.end(1), _valid_iban(m[1]))
        elif m := (_ACCOUNT if anchor == "account" else _SECRET).match(text, after):
            take(anchor, m.start(1), m.end(1))
    return [span for kind in KINDS for span in found[kind]]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start and end in code points, end exclusive) of every document.

    One row per row of ``documents``; a NULL or empty text has no spans.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find(text.as_py() or "")] for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(of, "doc_id long, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redacted(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named for the first."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find(text)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(documents: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """Documents with personal data replaced in ``text`` and ``length``, if there is one, counted anew; other columns stay."""

    @F.arrow_udf("string")
    def without(texts: pa.Array) -> pa.Array:
        return pa.array([None if value is None else redacted(value) for value in texts.to_pylist()], pa.string())

    changed = documents.withColumn(text, without(F.col(text).cast("string")))
    return changed.withColumn(length, F.length(text).cast(documents.schema[length].dataType)) if length in documents.columns else changed

