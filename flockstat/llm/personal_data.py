"""Personal data in texts: fixed formats, and a semi-Markov conditional random field.

Emails, IP addresses, card and phone numbers in their fixed formats are found by rule and always
stay.  The field adds what the rules miss: secrets, and emails, cards and phones written
otherwise.  It looks at stretches of words around digits, @ signs, their spelt-out forms and names of secrets, scores whole candidate spans of
up to ``SPAN_WORDS`` words by features of the span, and picks boundaries and kinds together by
dynamic programming.  It is trained by maximum likelihood on invented sentences.

Null texts count as empty.  Positions are code points, ends are exclusive.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, slices
from flockstat.session import ship_package

#: Kinds of spans, in the order they are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

SPAN_WORDS = 5

#: Words on either side of a digit, @ sign or its like that the field looks at.
CONTEXT_WORDS = 4

#: Characters before a span in which the name of a secret is looked for.
NAME_CHARS = 100

#: Words of a stretch, at most; a longer one is read in parts that overlap.
STRETCH_WORDS = 64

Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the digits end in their checksum."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[Span]:
    """Spans in the fixed formats: per kind leftmost and not overlapping."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            spans.append(("email", start, match.end()))
            end = match.end()
        at = text.find("@", max(at + 1, end))
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [("card", m.start(), m.end()) for m in _CARD.finditer(text) if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


_WORD = re.compile(r"[^\s|]+")
_EDGES = "\"'`.,;:!?*$%&#()[]{}<>="
_NAMES = r"(?i:token|secret|passw|api.?key|access.?key|credential|bearer)"
_SECRET_NAMES, _ASSIGNED = re.compile(_NAMES), re.compile(_NAMES + r"\w*\s*[:=]\s*$")
_SEPARATORS = re.compile(r"[\s\[\]()]+")
_TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]| dot |" + _NAMES)


def is_address(span: str) -> bool:
    """Whether a lower-case span is an email address, also one with its signs spelt out."""
    local, _, host = span.partition("@")
    if local and "." in host[1:-1] and " " not in span:
        return True
    words = [word for word in _SEPARATORS.split(span.replace("@", " @ ")) if word]
    return len(words) >= 5 and len(words) % 2 == 1 and words[1] in ("@", "at") and set(words[3::2]) == {"dot"}


def _features(span: str, before: str, n_words: int) -> list[float]:
    """What the field looks at in a candidate span and the word before it."""
    digits, letters = sum("0" <= c <= "9" for c in span), sum(c.isalpha() for c in span)
    bare = span.replace(" ", "")
    solid = n_words == 1 and bare.isalnum() and bare.isascii()
    plain = not letters and all(c in "0123456789 ()+-./" for c in span)
    return [
        1.0, n_words - 1, float("@" in span), float(is_address(span.lower())),
        float(plain and 9 <= digits <= 12 and span[0] in "+(0123456789"), float(plain and 13 <= digits <= 19 and luhn(_digits(span))),
        float(plain and 13 <= digits <= 19), float(bool(re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", span))),
        float(solid and digits > 0 and letters > 0 and len(bare) >= 20), float(solid and letters > 0 and digits > 0 and len(bare) < 20),
        float(bool(_SECRET_NAMES.search(before))), float(digits == 0), float(plain and digits < 9),
        float(plain and any(len(part) in (2, 3, 4) for part in re.split(r"\D+", span)) and 9 <= digits <= 11), float(letters > digits),
        float(n_words == 1 and bool(_ASSIGNED.search(before))),
    ]


def _candidates(text: str, words: list[tuple[int, int]]) -> tuple[list[tuple[int, int, int, int]], list[list[float]]]:
    """Spans of up to ``SPAN_WORDS`` words: first word, end word, start, end; and their features."""
    found, rows = [], []
    for first in range(len(words)):
        before = text[max(words[max(0, first - 2)][0], words[first][0] - NAME_CHARS):words[first][0]]
        for last in range(first, min(len(words), first + SPAN_WORDS)):
            start, end = words[first][0], words[last][1]
            while start < end and text[start] in _EDGES and text[start] != "(":
                start += 1
            while start < end and text[end - 1] in _EDGES and text[end - 1] != ")":
                end -= 1
            if start < end:
                # A name and a sign glued to the value, as in token="...", are context.
                found.append((first, last + 1, start, end))
                rows.append(_features(text[start:end], before, last + 1 - first))
    return found, rows


class SpanField:
    """Semi-Markov conditional random field: segments are entities of a kind or single other words."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def gradient(self, n: int, found: list[tuple[int, int, int, int]], rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """Gradient of the log-likelihood; ``truth`` is 1 at the true span and kind."""
        scores = rows @ self.weights
        mass = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
        ends, starts = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for i, (first, end, _, _) in enumerate(found):
            ends[end].append((first, mass[i]))
            starts[first].append((end, mass[i]))
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[first] + m for first, m in ends[j])])
        for j in range(n - 1, -1, -1):
            behind[j] = np.logaddexp.reduce([behind[j + 1], *(behind[end] + m for end, m in starts[j])])
        around = np.array([ahead[first] + behind[end] for first, end, _, _ in found])
        return rows.T @ (truth - np.exp(scores + around[:, None] - ahead[n]))

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation's entities."""
        found, rows = _candidates(text, words)
        if not found:
            return []
        scores = np.array(rows) @ self.weights
        kinds, most = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        best, back = [0.0] + [-np.inf] * len(words), [None] * (len(words) + 1)
        by_end: list[list[int]] = [[] for _ in range(len(words) + 1)]
        for i, (_, end, _, _) in enumerate(found):
            by_end[end].append(i)
        for j in range(1, len(words) + 1):
            best[j] = best[j - 1]
            for i in by_end[j]:
                if best[found[i][0]] + most[i] > best[j]:
                    best[j], back[j] = best[found[i][0]] + most[i], i
        spans, j = [], len(words)
        while j:
            i = back[j]
            if i is None:
                j -= 1
            else:
                spans.append((KINDS[kinds[i]], found[i][2], found[i][3]))
                j = found[i][0]
        return spans[::-1]

    def spans(self, text: str) -> list[Span]:
        """Entities around every digit, @ sign or its like."""
        spans, done = [], 0
        trigger = _TRIGGER.search(text)
        while trigger:
            # Context is bounded in words and may have been read before: ``done`` is as far back as it goes.
            start = trigger.start()
            for _ in range(CONTEXT_WORDS):
                start = max(done, text.rfind(" ", done, max(done, start - 1)) + 1)
            words, since = [], 0
            for word in _WORD.finditer(text, start):
                words.append(word.span())
                if word.end() <= trigger.start():
                    words = words[-CONTEXT_WORDS:]
                    continue
                since = 0 if word.start() < trigger.end() or word[0] == "dot" or _TRIGGER.search(word[0]) else since + 1
                if since > CONTEXT_WORDS or len(words) == STRETCH_WORDS:
                    break
            # Spans that may go on after a full stretch are left to the next one.
            after = words[-SPAN_WORDS][0] if len(words) == STRETCH_WORDS else words[-1][1]
            found = [span for span in self.decode(text, words) if span[1] < after]
            spans += found
            done = max(words[-2 * SPAN_WORDS:][0][0], found[-1][2] if found else 0)
            trigger = _TRIGGER.search(text, max(done, after))
        return spans


def invented_sentences(n: int = 400, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with made-up personal data, and the spans it has."""
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    name = lambda: "".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9)))

    def card() -> str:
        body = number(15)
        return body + next(d for d in "0123456789" if luhn(body + d))

    def entity() -> tuple[str, str, str]:
        kind, a, b = rng.choice(KINDS), name(), name()
        if kind == "email":
            return "", rng.choice([f"{a}.{number(2)}@{b}.com", f"{a}@{b}.org", f"{a} at {b} dot com", f"{a} [at] {b} [dot] com", f"{a}(at){b}(dot)net"]), kind
        if kind == "ip":
            return "", ".".join(str(rng.randint(1, 255)) for _ in range(4)), kind
        if kind == "card":
            digits = card()
            return "", rng.choice([digits, " ".join(digits[i:i + 4] for i in range(0, 16, 4)), ".".join(digits[i:i + 4] for i in range(0, 16, 4))]), kind
        if kind == "phone":
            return "", rng.choice([f"+1 ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"+{number(2)} {number(3)} {number(7)}"]), kind
        if rng.random() < 0.3:
            return rng.choice(["token = ", "secret: ", "password: ", "Password = "]), name() + name(), kind
        lead = rng.choice(["token = ", "api_key: ", "secret = ", "password: ", "access key "])
        return lead, "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))), kind

    sentences = []
    for _ in range(n):
        text, spans = name(), []
        for _ in range(rng.randint(1, 3)):
            text += "".join(" " + name() for _ in range(rng.randint(1, 4))) + " "
            if rng.random() < 0.6:
                lead, value, kind = entity()
                text += lead
                quote = '"' if kind == "secret" and rng.random() < 0.7 else ""
                spans.append((kind, len(text) + len(quote), len(text) + len(quote) + len(value)))
                text += quote + value + quote
            else:
                wrong = number(16)
                text += rng.choice([number(4), f"{number(2)}.{number(1)}", f"{number(4)}-{number(2)}-{number(2)}", f"{name()}{number(2)}", number(7),
                                    wrong if not luhn(wrong) else number(3), f"{number(2)}%", f"{number(1)},{number(3)}",
                                    f"{rng.choice(['secret', 'password', 'token'])} {name()}"])
        sentences.append((text + " " + name() + rng.choice([".", ""]), spans))
    return sentences


def train(sentences: list[tuple[str, list[Span]]], rounds: int = 60, rate: float = 0.5, shrink: float = 0.02) -> SpanField:
    """Fit a field to sentences with marked spans."""
    read = []
    for text, spans in sentences:
        words = [word.span() for word in _WORD.finditer(text)]
        found, rows = _candidates(text, words)
        truth = np.array([[float((kind, start, end) in spans) for kind in KINDS] for _, _, start, end in found])
        read.append((len(words), found, np.array(rows), truth))
    field = SpanField(np.zeros((len(read[0][2][0]), len(KINDS))))
    field.weights[0] = -3
    seen = np.full(field.weights.shape, 1e-6)
    for _ in range(rounds):
        step = -shrink * field.weights + sum(field.gradient(*own) for own in read)
        seen += step**2
        field.weights = field.weights + rate * step / np.sqrt(seen)
    return field


def find_spans(field: SpanField, text: str) -> tuple[list[Span], list[Span]]:
    """The fixed spans, and all spans with those of the field that touch none of them."""
    fixed = fixed_spans(text)
    taken = sorted((start, end) for _, start, end in fixed)
    starts = np.array([start for start, _ in taken], np.int64)
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else np.zeros(0, np.int64)
    free = lambda start, end: not (i := int(np.searchsorted(starts, end))) or reach[i - 1] <= start
    added = [span for span in field.spans(text) if free(span[1], span[2])]
    return fixed, sorted(fixed + added, key=lambda span: (KINDS.index(span[0]), span[1]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Per row of ``docs``: counts of fixed spans, a digest of them, and all spans as text."""
    ship_package(docs.sparkSession)
    counted = KINDS[:4]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            rows = []
            for text in texts:
                fixed, spans = find_spans(field, text)
                rows.append([*(sum(kind == own for own, _, _ in fixed) for kind in counted), hashlib.sha256(listed(fixed).encode()).hexdigest(), listed(spans)])
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(f"n_{kind}" for kind in counted), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, root, "documents"), train(invented_sentences()))
