"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. Loose generators propose more spans, which may overlap:
addresses that are written out, with or without brackets, numbers of 7 to 15 digits in any grouping,
and card numbers and IP addresses with unusual separators.
Boosted trees judge each proposal by its format and the words around it.

The trees learn from the documents themselves. What the strict patterns accept in a bounded sample
of documents is right, also when it is rewritten in the loose forms; proposals that fail the strict
checks are wrong. Part of the sample is held out to set each kind's threshold at a stated precision.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import boosting

KINDS = ("email", "ip", "card", "phone")
#: The trees learn from about so many documents, so many finds of each, and so many finds in all.
SAMPLE_DOCUMENTS, FINDS_EACH, FINDS = 5000, 50, 20_000
#: Characters before a find that the trees see.
AROUND = 24
#: Share of right spans among the held-out ones from each kind's threshold on.
PRECISION = 0.99

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Loose forms by kind. Written-out addresses are found by their "at" and completed to both sides.
_AT = re.compile(r"\s?[\[({]\s?(?:at|AT|@)\s?[\])}]\s?|\s(?:at|AT|@)\s")
_REST = re.compile(
    r"[A-Za-z0-9-]+(?:(?:\.|\s?[\[({]\s?(?:dot|DOT|\.)\s?[\])}]\s?|\s(?:dot|DOT)\s)[A-Za-z0-9-]+)+"
)
_LOOSE = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,4}(?:\s?[.\[\]]{1,3}\s?[0-9]{1,4}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ._/\xa0-]?[0-9]{3,6}){2,4}(?![0-9])"),
}
#: Groups of digits with up to two separators between them, and the digits that a phone number has.
_GROUPS = re.compile(r"(?<![0-9+])\(?[0-9]++(?:[ ()./\xa0-]{1,2}[0-9]++)*+")
_GROUP = re.compile(r"\(?[0-9]+")
PHONE_DIGITS = range(7, 16)
_HINTS = re.compile(r"(?i)mail|phone|tel|call|fax|mobile|card|visa|credit|\bip\b|host|contact")
_AGAINST = re.compile(r"(?i)order|invoice|isbn|version|release|serial|part no|id\b|no\.|#")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _valid(kind: str, span: str) -> bool:
    """Whether an IP address has no part above 255, or a card number the right check digit."""
    if kind == "ip":
        return all(int(x) <= 255 for x in re.findall(r"[0-9]{1,4}", span))
    return 13 <= len(digits := _digits(span)) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Certain finds by kind, from left to right; ends are exclusive."""
    found: dict[str, list[tuple[int, int]]] = {"email": list(_emails(text)) if "@" in text else []}
    found["ip"] = [
        m.span() for m in _IP.finditer(text)
        if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))
    ]
    found["card"] = [
        m.span() for m in _CARD.finditer(text)
        if m.end() - m.start() >= 13 and 13 <= len(x := _digits(m[0])) <= 19 and luhn(x)
    ]
    phones = _PHONE.finditer(text) if "+" in text else ()
    found["phone"] = [m.span() for m in phones if 9 <= len(_digits(m[0])) <= 15]
    return found


class _Taken:
    """Places of a text that are taken, in order, so that a look-up takes few steps in long texts."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        """Take a span that meets no other."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def _phones(text: str) -> Iterator[tuple[int, int]]:
    """Numbers of 7 to 15 digits in any grouping; of longer rows of groups, each part of that length."""
    for row in _GROUPS.finditer(text):
        if row.end() - row.start() < PHONE_DIGITS[0]:
            continue
        if len(_digits(row[0])) in PHONE_DIGITS:
            yield row.span()
            continue
        groups = [(m.start(), m.end(), len(m[0].lstrip("("))) for m in _GROUP.finditer(text, *row.span())]
        for k, (start, _, _) in enumerate(groups):
            size = 0
            for _, end, digits in islice(groups, k, k + PHONE_DIGITS[-1]):
                size += digits
                if size > PHONE_DIGITS[-1]:
                    break
                if size in PHONE_DIGITS:
                    yield start, end


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that may be personal data, by loose forms; they may overlap."""
    for at in _AT.finditer(text):
        local = _LOCAL.search(text[max(0, at.start() - 64) : at.start()])
        rest = _REST.match(text, at.end())
        if local and rest:
            yield "email", at.start() - len(local[0]), rest.end()
    for kind, form in _LOOSE.items():
        for found in form.finditer(text):
            if _valid(kind, found[0]):
                yield kind, *found.span()
    for span in _phones(text):
        yield "phone", *span


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format of a span and hints in the words around it."""
    span = text[start:end]
    digits = _digits(span) if kind != "email" else ""  # addresses may be of any length, with digits or without
    before = text[max(0, start - AROUND) : start]
    parts = [int(x) for x in re.findall(r"[0-9]{1,9}", span)]
    return [
        KINDS.index(kind),
        len(digits),
        float(kind == "card" and luhn(digits or "1")),
        max(parts, default=0) if kind == "ip" else 0,
        len(set(digits)),
        sum(not c.isalnum() for c in span) if digits else 0,
        len({c for c in span if not c.isalnum()}),
        float("(" in span),
        float(bool(_HINTS.search(before))),
        float(bool(_AGAINST.search(before))),
        float(before[-1:].isalnum() or text[end : end + 1].isalnum()),
        max(map(len, re.findall(r"[0-9]+", span)), default=0) if digits else 0,
        float(span.lstrip("(").startswith("0")),
        float("." in span.split()[-1]),
    ]


def _rewritten(kind: str, span: str) -> list[str]:
    """A certain find in loose forms."""
    if kind == "email":
        return [span.replace("@", a).replace(".", b) for a, b in ((" [at] ", " [dot] "), (" [at] ", "."), (" at ", " dot "))]
    if kind == "phone":
        national = re.sub(r"^\+[0-9]{1,3} ?", "", span)
        digits = _digits(national)
        if len(digits) + 1 not in PHONE_DIGITS:
            return [national]
        pairs = " ".join(re.findall("..?", "0" + digits))
        threes = " ".join(re.findall("[0-9]{3}(?:[0-9](?![0-9]))?|[0-9]+", digits))
        return [national, digits, pairs, threes, f"0{digits[:2]} {digits[2:6]} {digits[6:]}".strip(), f"0{digits[:2]} {digits[2:]}"]
    return [re.sub(r"[ -]", "", span) if kind == "card" else span.replace(".", "[.]")]


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Features and label of the finds in a text: certain ones, also rewritten, and failed ones."""
    strict = strict_spans(text)
    taken = _Taken(x for spans in strict.values() for x in spans)
    for kind, spans in strict.items():
        for start, end in spans:
            before = text[max(0, start - AROUND) : start]
            for form in _rewritten(kind, text[start:end]):
                loose = before + form
                yield features(kind, loose + text[end : end + 2], len(before), len(loose)), 1
            if kind == "phone":  # its own grouping tells it also where no word does
                own = _rewritten(kind, text[start:end])[0]
                yield features(kind, own + text[end : end + 2], 0, len(own)), 1
            if kind == "email":  # a site that is named after "at" is no address
                site = before + "look at " + text[start:end].partition("@")[2]
                yield features(kind, site + text[end : end + 2], len(before), len(site)), 0
    for kind, start, end in proposals(text):
        if not taken.meets(start, end):
            row = features(kind, text, start, end)
            if row[9] or (kind == "phone" and not row[8]):  # else it may be right
                yield row, 0
    for found in re.finditer(r"[0-9][0-9 .()/-]{5,30}[0-9]", text):
        start, end = found.span()
        if not taken.meets(start, end) and len(_digits(found[0])) > 12:
            yield features("card", text, start, end), 0


@dataclass
class Model:
    """Boosted trees and each kind's threshold."""

    trees: list[boosting.Tree]
    thresholds: dict[str, float]

    def more_spans(self, text: str, strict: dict[str, list[tuple[int, int]]]) -> list[tuple[str, int, int]]:
        """Proposals above their threshold, best first, that overlap no certain or better one."""
        taken = _Taken(x for spans in strict.values() for x in spans)
        found = [x for x in proposals(text) if not taken.meets(*x[1:])]
        if not found:
            return []
        scores = boosting.score(self.trees, np.array([features(k, text, a, b) for k, a, b in found]))
        chosen = []
        for k in np.argsort(-scores, kind="stable"):
            kind, start, end = found[k]
            if scores[k] >= self.thresholds[kind] and not taken.meets(start, end):
                taken.add(start, end)
                chosen.append(found[k])
        return chosen


def drawn(text: Column, share: float) -> Column:
    """Whether a text is in a sample of about this share of all texts, by its hash in the full range."""
    return F.xxhash64(text, F.lit(1)).cast("double") / 2.0**64 + 0.5 < share


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> Model:
    """A model from about ``sample`` documents, chosen by a hash of their text.

    Without any example, the model adds nothing to the certain finds.
    """

    @F.arrow_udf("array<struct<x:array<double>,y:int>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("x", pa.list_(pa.float64())), ("y", pa.int32())]))
        rows = ([{"x": x, "y": y} for x, y in islice(examples(t.as_py() or ""), FINDS_EACH)] for t in texts)
        return pa.array(rows, kind)

    body = F.col(f"`{text}`")
    share = min(1.0, sample / max(docs.count(), 1))
    rows = docs.where(drawn(body, share) & body.rlike("[0-9@]")).select(F.explode(found(body)).alias("e"))
    rows = rows.select("e.*").orderBy(F.xxhash64("x", "y")).limit(FINDS).collect()
    if not rows:
        return Model([], dict.fromkeys(KINDS, np.inf))
    x, y = np.array([r.x for r in rows]), np.array([r.y for r in rows])
    keys = [hashlib.blake2b(row.tobytes(), digest_size=8).digest() + bytes([v]) for row, v in zip(x, y, strict=True)]
    order = np.array(sorted(range(len(rows)), key=lambda k: keys[k]))  # whatever order Spark gives
    held = np.arange(len(order)) % 4 == 0
    fitted, checked = order[~held], order[held]
    trees = boosting.fit(x[fitted], y[fitted])
    scores = boosting.score(trees, x[checked])
    limits = {}
    for k, kind in enumerate(KINDS):
        own = x[checked][:, 0] == k
        limits[kind] = max(0.0, boosting.threshold(scores[own], y[checked][own], PRECISION))
    return Model(trees, limits)


_SPANS = "array<struct<kind:string,start:int,end:int,certain:boolean>>"


def spans(text: Column, model: Model) -> Column:
    """ARRAY<STRUCT<kind, start, end, certain>> of each text, by kind as in KINDS, then by start.

    Positions count characters. ``certain`` marks finds of the strict patterns, which always stay.
    Null and empty texts have none.
    """

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())]
        rows = []
        for value in texts:
            body = value.as_py() or ""
            strict = strict_spans(body)
            found = [(k, a, b, True) for k, own in strict.items() for a, b in own]
            found += [(*x, False) for x in model.more_spans(body, strict)]
            found.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
            rows.append([dict(zip(("kind", "start", "end", "certain"), x, strict=True)) for x in found])
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find(text)


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets, such as ``<email>``.

    Spans that overlap are replaced together, by the kind of the first. A null text stays null.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, spans_of: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(texts, spans_of, strict=True):
            body, parts, at = value.as_py(), [], 0
            for span in sorted(own.as_py() or (), key=lambda x: (x["start"], x["end"])) if body else ():
                if span["start"] >= at:
                    parts += [body[at : span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            rows.append("".join(parts) + body[at:] if body else body)
        return pa.array(rows, pa.string())

    return redacted(text, found)
