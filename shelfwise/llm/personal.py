"""Find personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns give the base spans. A skip-chain conditional random field,
trained on the base spans of a bounded sample, then adds what the patterns miss
but the document supports: a phone number given once with its plus sign is also
found without it. Base spans always stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents
from shelfwise.llm.crf import ALIKE, OPEN, Graph, SkipChain, graph

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 256 << 20
SURE = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the first digit of a run, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_WORD_REST = re.compile(r"[^\s]*")
_CORE = re.compile(r"(?:\([0-9]+\)|[0-9A-Za-z+])(?:.*[0-9A-Za-z])?", re.DOTALL)
_NUMBER = re.compile(r"[0-9().-]*[0-9)]")
_PHONE_DIGITS = 15

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Domains first, then the longest local part before each: linear in the text."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then by kind."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def telling_words(text: str) -> list[tuple[int, int]]:
    """Places of the words that hold a digit or an at sign."""
    words, end = [], 0
    match = _TELLING.search(text)
    while match:
        start = match.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = _WORD_REST.match(text, match.start()).end()
        words.append((start, end))
        match = _TELLING.search(text, end)
    return words


def entities(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """Start, end and label of the base spans and of the number-like words outside them.

    Words that can be parts of one phone number are one entity. Those outside
    the base spans are open.
    """
    found, at, before = [], 0, None
    for start, end in telling_words(text):
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        core = _CORE.search(text, start, end)
        if at < len(spans) and spans[at][1] < end or not core:
            before = None
            continue
        digits = sum(map(str.isdigit, text[start:end])) if _NUMBER.match(text, start, end) else 0
        joins = before and digits and start - before[0] == 1 and text[start - 1] == " " and before[1] + digits <= _PHONE_DIGITS
        if joins:
            found[-1] = (found[-1][0], core.end(), OPEN)
        else:
            found.append((*core.span(), OPEN))
        whole = digits and _NUMBER.fullmatch(text, start, end)
        before = (end, digits + (before[1] if joins else 0)) if whole else None
    found += [(start, end, 1 + KINDS.index(kind)) for kind, start, end in spans]
    return sorted(found)


def _checked(shown: str) -> int:
    """Whether a number as long as a card's has a right check digit, and whether one has four parts as an IP address."""
    digits = [c for c in shown if "0" <= c <= "9"]
    if 14 <= len(digits) <= 19:
        return 1 + passes_luhn("".join(digits))
    return 3 if _IP.fullmatch(shown) else 0


def text_graph(text: str, places: list[tuple[int, int, int]]) -> Graph:
    found = graph(text, [place[:2] for place in places], [_checked(text[a:b]) for a, b, _ in places])
    found.known = [label for _, _, label in places]
    return found


def lesson(text: str) -> Graph:
    """The text's graph to learn from: what no base span is like is no personal data.

    What is like a base span, directly or through others, stays open.
    """
    found = text_graph(text, entities(text, base_spans(text)))
    like = [label != OPEN for label in found.known]
    alike = [(a, b) for a, b, kind in found.links if kind == ALIKE]
    # Each entity has one such link to an earlier one: first up to all roots, then down again.
    for a, b in reversed(alike):
        like[a] |= like[b]
    for a, b in alike:
        like[b] |= like[a]
    found.known = [label if linked else 0 for label, linked in zip(found.known, like, strict=True)]
    return found


def added_spans(text: str, spans: list[Span], model: SkipChain) -> list[Span]:
    """Entities outside the base spans that the model surely gives a kind."""
    places = entities(text, spans)
    if all(label != OPEN for _, _, label in places):
        return []
    added = []
    for (start, end, label), chance in zip(places, model.infer(text_graph(text, places)), strict=True):
        best = int(chance.argmax())
        if label == OPEN and best and chance[best] >= SURE:
            added.append((KINDS[best - 1], start, end))
    return added


def train(docs: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 11) -> SkipChain:
    """Learn from the base spans of about ``rows`` distinct texts that hold a digit.

    Where texts are long there are fewer, about ``SAMPLE_BYTES`` in all.
    """
    docs = docs.where(F.col("text").rlike("[0-9]")).select("text")
    total, length = docs.agg(F.approx_count_distinct(F.xxhash64("text")), F.avg(F.octet_length("text"))).first()
    share = min(rows, SAMPLE_BYTES / (length or 1)) / max(total, 1)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(2**53)
    texts = sorted(row.text for row in docs.where(chance < min(1.0, share)).distinct().collect())
    model = SkipChain(1 + len(KINDS))
    model.fit([lesson(text) for text in texts])
    return model


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Per document the number of base spans of each kind, their digest, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by
    commas. A null or empty text has none. Repeated rows each give a row.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = base_spans(text or "")
            every = base + added_spans(text or "", base, shared.value)
            every.sort(key=lambda span: (span[1], KINDS.index(span[0])))
            kinds = [span[0] for span in base]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            rows.append((*map(kinds.count, KINDS), digest, _joined(every)))
        return pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    return docs.select("doc_id", search("text").alias("_found")).select("doc_id", "_found.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``."""
    docs = read_documents(spark, folder)
    return find(docs, train(docs))
