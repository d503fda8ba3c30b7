"""Finding personal data: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Email addresses, IP addresses, payment cards and international phone numbers
are always reported once their own checks hold. Bank accounts, national numbers
and phone numbers without a country code are ambiguous, so they must reach a
score from their checksum and from what stands around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow_text import slices

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"
CONTEXT_CHARS = 40
THRESHOLD = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_NEAR = {
    "iban": re.compile(r"(?i)\b(iban|account|konto|compte|cuenta|bank)"),
    "national_id": re.compile(r"(?i)\b(ssn|social security|tax id|national id)"),
    "local_phone": re.compile(r"(?i)\b(phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono)"),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` in code points, by kind in the order of ``KINDS``, then by start."""
    found = [("email", *span, 1.0) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span(), 1.0) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span(), 1.0) for m in _CARD.finditer(text)
              if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span(), 1.0) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    taken = [span[1:3] for span in found]
    for kind, pattern, base, check in (("iban", _IBAN, 0.2, mod97), ("national_id", _NATIONAL, 0.3, None),
                                       ("local_phone", _LOCAL_PHONE, 0.3, None)):
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(start < b and a < end for a, b in taken):
                continue
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = base + 0.5 * bool(check and check(m[0].replace(" ", ""))) + 0.3 * bool(_NEAR[kind].search(near))
            if score >= THRESHOLD:
                found.append((kind, start, end, score))
    return found


def find_personal_data(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` for every document.

    A span has its kind, start and exclusive end in code points, and a score from
    0 to 1. Null and empty texts have no spans. Texts are read whole.
    """
    def scan(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("score", pa.float64())]))
        names = ("kind", "start", "end", "score")
        for part in slices(batches, "text"):
            spans = [[dict(zip(names, span)) for span in find_spans(value)] if value else []
                     for value in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), documents[text].alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, spans {SPANS}")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise(found: DataFrame, kinds: tuple[str, ...] = KINDS[:4]) -> DataFrame:
    """Counts per kind, all spans as text, and a digest of the spans of ``kinds`` for comparing runs."""
    of = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(joined_spans(of(*kinds)), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
