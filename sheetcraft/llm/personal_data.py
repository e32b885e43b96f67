"""Find and mask personal data in whole texts.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, schemes and
cues such as ``iban`` or ``password``.  A local parser expands each anchor to
the boundaries of an email, number, address or account and validates it, so
no pattern is searched over the whole text.

Kinds, in the order they are reported:

* ``email``, ``ip`` (four parts up to 255), ``card`` (16 to 19 digits that
  pass the Luhn check), ``phone`` (a plus sign and 8 to 15 digits);
* ``login``: an address with user and host after a scheme, ``ssh://ann@host``;
* ``account``: an international bank account number with a valid check number,
  after a cue;
* ``secret``: a value of 16 or more characters assigned to a cue like ``token``.

Spans of one kind never overlap; a candidate that fails its check is dropped
and its characters are not tried again for that kind.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.plans.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
#: Between a cue and its value may stand the rest of the cue's word and, for accounts, a few more words.
ACCOUNT = re.compile(r"[\w-]{0,12}(?: [a-z]{1,10}\b){0,3}\W{0,3}\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
SECRET = re.compile(r"""[\w-]{0,12}["']?\s{0,2}[=:]\s{0,2}["']?([A-Za-z0-9_+/.=-]{16,})""")
ACCOUNT_CUES = ("iban", "account", "konto", "cuenta", "compte")
SECRET_CUES = ("token", "password", "passwd", "secret", "apikey", "api_key", "api-key", "access_key")

Span = tuple[int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton; each entry tells what kind of anchor was met."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("@", "at")
    found.add_word("+", "plus")
    found.add_word("://", "scheme")
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(form, kind)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def valid_account(text: str) -> bool:
    """The check number of an international account: the rearranged number leaves 1 modulo 97."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_personal_data(text: str | None) -> dict[str, list[Span]]:
    """Spans of each kind in code points, end exclusive; none for a null or empty text."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    tried = dict.fromkeys(KINDS, 0)  # up to here the text is used up for the kind
    digit = -2
    for end, anchor in anchors().iter(text or ""):
        if anchor == "digit":
            starts_run, digit = end != digit + 1, end
            if not starts_run:
                continue
            if end >= tried["card"] and (match := CARD.match(text, end)):
                tried["card"] = match.end()
                digits = digits_of(match[0])
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(match.span())
            if end >= tried["ip"] and (match := IP.match(text, end)):
                tried["ip"] = match.end()
                parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
                if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    spans["ip"].append(match.span())
        elif anchor == "at":
            start = end
            while start > tried["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < end and (match := DOMAIN.match(text, end + 1)):
                tried["email"] = match.end()
                spans["email"].append((start, match.end()))
        elif anchor == "plus":
            if end >= tried["phone"] and (match := PHONE.match(text, end)):
                tried["phone"] = match.end()
                if 8 <= len(digits_of(match[0])) <= 15:
                    spans["phone"].append(match.span())
        elif anchor == "scheme":
            if match := LOGIN.match(text, end - 2):
                spans["login"].append((match.start() + 3, match.end()))
        elif end >= tried[anchor]:
            match = (ACCOUNT if anchor == "account" else SECRET).match(text, end + 1)
            if match and (valid_account(match[1]) if anchor == "account" else bool(digits_of(match[1]))):
                tried[anchor] = match.end()
                spans[anchor].append(match.span(1))
    return spans


def listed(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_<base kind> ..., base_sha256, spans)`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lists = [], [], []
            for text in batch.column(1):
                spans = find_personal_data(text.as_py())
                counts.append([len(spans[kind]) for kind in BASE_KINDS])
                digests.append(hashlib.sha256(listed(spans, BASE_KINDS).encode()).hexdigest())
                lists.append(listed(spans, KINDS))
            columns = np.array(counts, np.int64).reshape(-1, len(BASE_KINDS)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, {counts}, base_sha256 string, spans string")


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    found = sorted((*span, kind) for kind, spans in find_personal_data(text).items() for span in spans)
    if not found:
        return text
    parts, done = [], 0
    for start, end, kind in found:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """All rows and columns, with personal data masked in the text; ``length_col``, if given, is counted anew."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            yield batch.set_column(place, batch.schema.field(place),
                                   pa.array([masked(text.as_py()) for text in column], column.type))

    docs = docs.mapInArrow(run, docs.schema)
    if length_col:
        kind = docs.schema[length_col].dataType
        docs = docs.withColumn(length_col, F.length(text_col).cast(kind))
    return docs


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the basic kinds and all spans."""
    return scan(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
