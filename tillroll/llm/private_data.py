"""Find e-mail addresses, IP addresses, card numbers and phone numbers in documents.

Fixed patterns find them where they stand alone.  Where several touch, a
pattern takes them for one long thing and drops it: two card numbers in a row,
or a phone number before an IP address.  There a conditional random field over
whole spans decides.  It scores every span that could be one of the four kinds
by features of the whole span, and chooses boundaries and kinds together so
that the sum is best.  What the patterns find in clear cases is its training
material, so it learns how such data look in the corpus at hand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import annotate

KINDS = ("email", "ip", "card", "phone")

#: The field learns from so many stretches of text at most, out of about so many documents.
TRAINING_STRETCHES = 4000
TRAINING_DOCUMENTS = 20_000
#: A span has at most so many tokens: words, numbers and single other characters.
MOST_TOKENS = 24
#: Longer stretches are searched but not learned from.
TRAINING_TOKENS = 60
EPOCHS = 150
#: A feature of fewer spans counts as unfamiliar and speaks against every kind.
RARE = 5
UNFAMILIAR = -4.0

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Chunks between spaces that hold a digit or an @, and only characters that a span can have.
CHUNK = r"[A-Za-z._%+()-]*+[0-9@][A-Za-z0-9._%+@()-]*+"
STRETCH = re.compile(rf"(?<![A-Za-z0-9._%+@()-]){CHUNK}(?: {CHUNK})*+")
TOKEN = re.compile(r"[A-Za-z0-9]+|.")
MAIL = re.compile(r"[^@ ()]+@[^@ ()]+\.[A-Za-z]{2,}")

FOUND = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("by_pattern", T.BooleanType()),
])))])

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is the right check digit."""
    doubled = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return doubled % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _small_parts(address: str) -> bool:
    return all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in address.split(".")))


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right.  Going back from each @ takes linear time, also in endless words."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the patterns find, as (start, number of the kind, end) in order, and
    the matches with more digits than one such thing has."""
    found = [(start, 0, end) for start, end in _mails(text)]
    long = []
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if _small_parts(m.group())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m.group())
            if len(digits) > 19:
                long.append(m.span())
            elif len(digits) >= 14 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        digits = len(_digits(m.group()))
        if digits > 15:
            long.append(m.span())
        elif digits >= 10:
            found.append((m.start(), 3, m.end()))
    return sorted(found), long


def _neighbour(char: str) -> str:
    return "word" if char.isalnum() else "end" if char.isspace() or not char else char


def candidates(stretch: str) -> tuple[list[int], list[tuple[int, int, tuple[str, ...]]]]:
    """Where the tokens of a stretch start (and the last ends), and the spans of
    tokens that could be private data, each with features of the whole span.

    Such a span starts and ends with a word or number, a plus or a bracket.
    It holds an @ and no space, or no letters, and either 7 to 19 digits or
    three dots.
    """
    tokens = TOKEN.findall(stretch)
    shapes = [re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "9", token)) for token in tokens]
    starts = [0]
    for token in tokens:
        starts.append(starts[-1] + len(token))
    around = ["end", *[_neighbour(token[-1]) for token in tokens], "end"]
    spans = []
    for i, token in enumerate(tokens):
        if not (token[0].isalnum() or token in "+("):
            continue
        before, plus = "before " + around[i], "plus" if token == "+" else "no plus"
        shape, digits, mail = "", "", False
        for j in range(i, min(i + MOST_TOKENS, len(tokens))):
            token = tokens[j]
            if mail and token in "@ ()" or len(digits) > 19 and not mail:
                break
            mail = mail or token == "@"
            shape += shapes[j]
            if not token[0].isalnum():
                if token != ")":
                    continue
            elif token.isdigit():
                digits += token
            after = "after " + around[j + 2]
            if mail:
                span = stretch[starts[i]:starts[j + 1]]
                spans.append((i, j + 1, (before, after, "mail" if MAIL.fullmatch(span) else "no mail")))
            elif "a" in shape:
                continue
            elif shape == "9.9.9.9":
                small = _small_parts(stretch[starts[i]:starts[j + 1]])
                spans.append((i, j + 1, ("no @", before, after, "shape " + shape, "small parts" if small else "large parts")))
            elif 7 <= len(digits) <= 19:
                check = "too short to check" if len(digits) < 14 else (
                    "check digit" if passes_luhn(digits) else "no check digit")
                spans.append((i, j + 1, ("no @", before, after, "shape " + shape, plus, f"{len(digits)} digits", check)))
    return starts, spans


class SpanField:
    """A semi-Markov conditional random field over spans of tokens.

    ``weights`` holds one row per feature and a column per kind; ``follows``
    says how well a kind follows the last one found before it (row 0: none).
    Tokens outside all spans score nothing.  The last row of ``weights`` stands
    for features that training hardly saw.
    """

    def __init__(self, features: dict[str, int], weights: np.ndarray, follows: np.ndarray):
        self.features, self.weights, self.follows = features, weights, follows
        self.scored: dict[tuple[str, ...], np.ndarray | None] = {}

    def scores(self, features: tuple[str, ...]) -> np.ndarray | None:
        """The score of each kind, or None if no kind could gain."""
        if features not in self.scored:
            if len(self.scored) > 1 << 16:
                self.scored.clear()
            found = self.weights[[self.features.get(f, -1) for f in features]].sum(0)
            self.scored[features] = found if (found + self.follows.max(0) > 0).any() else None
        return self.scored[features]

    def best_spans(self, stretch: str) -> list[Span]:
        """The set of spans with the highest sum, none overlapping."""
        starts, spans = candidates(stretch)
        ending: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i, j, features in spans:
            scores = self.scores(features)
            if scores is not None:
                ending.setdefault(j, []).append((i, scores))
        if not ending:
            return []
        best = [(0.0, *[-np.inf] * len(KINDS))]
        back: list[list] = [[None] * (len(KINDS) + 1)]
        for j in range(1, len(starts)):
            now, came = list(best[-1]), back[-1]
            for i, scores in ending.get(j, ()):
                ways = np.asarray(best[i])[:, None] + self.follows
                for kind, last in enumerate(ways.argmax(0)):
                    total = ways[last, kind] + scores[kind]
                    if total > now[kind + 1]:
                        if came is back[-1]:
                            came = list(came)
                        now[kind + 1], came[kind + 1] = total, (i, j, kind, int(last))
            best.append(tuple(now))
            back.append(came)
        found, state, at = [], int(np.argmax(best[-1])), back[-1]
        while at[state]:
            i, j, kind, state = at[state]
            found.append((starts[i], kind, starts[j]))
            at = back[i]
        return found[::-1]


def _examples(stretches: list[tuple[str, list[Span]]]) -> list[tuple[str, list[Span]]]:
    """The labelled stretches, and each again right before its successor."""
    joined = [(f"{a} {b}", [*spans, *[(s + len(a) + 1, k, e + len(a) + 1) for s, k, e in more]])
              for (a, spans), (b, more) in zip(stretches, stretches[1:])]
    return stretches + joined


def fit_field(stretches: list[tuple[str, list[Span]]], epochs: int = EPOCHS) -> SpanField:
    """Maximum likelihood (with a small penalty on weights) from stretches and their true spans."""
    rows, where, true, pairs = [], [], [], np.zeros((len(KINDS) + 1, len(KINDS)))
    n, size = 0, 1
    for stretch, spans in _examples(stretches):
        starts, possible = candidates(stretch)
        labels = {(s, e): kind for s, kind, e in spans}
        if len(starts) > 2 * TRAINING_TOKENS:
            continue
        for i, j, features in possible:
            rows.append(features)
            where.append((n, i, j))
            true.append(labels.get((starts[i], starts[j]), -1))
        last = 0
        for _, kind, _ in spans:
            pairs[last, kind] += 1
            last = kind + 1
        n, size = n + 1, max(size, len(starts))
    often = [f for f, count in Counter(f for row in rows for f in row).items() if count >= RARE]
    numbers = {f: i for i, f in enumerate(often)}
    # The last two rows don't change: for unfamiliar features and, always 0, for none.
    weights, follows = np.zeros((len(numbers) + 2, len(KINDS))), np.zeros((len(KINDS) + 1, len(KINDS)))
    weights[-2] = UNFAMILIAR
    if not rows:
        return SpanField(numbers, weights[:-1], follows)
    width = max(map(len, rows))
    used = np.array([[numbers.get(f, len(numbers)) for f in row] + [len(numbers) + 1] * (width - len(row)) for row in rows])
    example, start, end = np.array(where).T
    by_end = [np.flatnonzero(end == t) for t in range(size)]
    by_start = [np.flatnonzero(start == t) for t in range(size)]
    truth = np.eye(len(KINDS) + 1)[:, :-1][np.array(true)]
    state = [(np.zeros_like(a), np.zeros_like(a)) for a in (weights, follows)]
    for epoch in range(1, epochs + 1):
        # Sums over all ways to cut each example, from the left and from the right.
        odds, pair_odds = np.exp(weights[used].sum(1)), np.exp(follows)
        left = np.zeros((size, n, len(KINDS) + 1))
        left[0, :, 0] = 1
        for t in range(1, size):
            left[t] = left[t - 1]
            if len(at := by_end[t]):
                np.add.at(left[t][:, 1:], example[at], left[start[at], example[at]] @ pair_odds * odds[at])
        right = np.ones((size, n, len(KINDS) + 1))
        for t in range(size - 2, -1, -1):
            right[t] = right[t + 1]
            if len(at := by_start[t]):
                np.add.at(right[t], example[at], odds[at] * right[end[at], example[at]][:, 1:] @ pair_odds.T)
        before = left[start, example] / right[0, example, 0][:, None]
        after = odds * right[end, example][:, 1:]
        chance = before @ pair_odds * after
        slopes = np.zeros_like(weights)
        np.add.at(slopes, used, (truth - chance)[:, None, :])
        for moments, values, slope in zip(state, (weights, follows), (slopes, pairs - before.T @ after * pair_odds)):
            slope = slope / n - 1e-4 * values
            moments[0][:] = 0.9 * moments[0] + 0.1 * slope
            moments[1][:] = 0.99 * moments[1] + 0.01 * slope ** 2
            values += 0.1 * moments[0] / (1 - 0.9 ** epoch) / (np.sqrt(moments[1] / (1 - 0.99 ** epoch)) + 1e-8)
        weights[-2:] = [[UNFAMILIAR], [0]]
    return SpanField(numbers, weights[:-1], follows)


def clear_stretches(text: str) -> list[tuple[str, list[Span]]]:
    """Stretches whose private data the patterns find for certain, with their spans."""
    spans, long = pattern_spans(text)
    found = []
    for match in STRETCH.finditer(text):
        a, b = match.span()
        if b - a > 8 * TRAINING_TOKENS or any(s < b and e > a for s, e in long):
            continue
        starts, possible = candidates(match.group())
        inside = [(s - a, kind, e - a) for s, kind, e in spans if s < b and e > a]
        allowed = {(starts[i], starts[j]) for i, j, _ in possible}
        apart = all(x[2] <= y[0] for x, y in zip(inside, inside[1:]))
        if possible and apart and len(starts) <= TRAINING_TOKENS and all((s, e) in allowed for s, _, e in inside):
            found.append((match.group(), inside))
    return found


def train_field(docs: DataFrame) -> SpanField:
    """Learn from clear cases in a bounded sample, chosen by hashes so that reruns agree."""
    def clear(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = clear_stretches(text)
                yield pa.RecordBatch.from_arrays([
                    pa.array([s for s, _ in found], pa.string()),
                    pa.array([[list(span) for span in spans] for _, spans in found], pa.list_(pa.list_(pa.int32())))],
                    names=["stretch", "spans"])

    share = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1))) < TRAINING_DOCUMENTS
    texts = docs.select(F.col("text").cast("string").alias("text")).where(share & F.col("text").isNotNull())
    rows = texts.mapInArrow(clear, "stretch string, spans array<array<int>>").distinct()
    chosen = rows.orderBy(F.xxhash64("stretch"), "stretch").limit(TRAINING_STRETCHES).collect()
    return fit_field([(row.stretch, [tuple(span) for span in row.spans]) for row in chosen])


def find_spans(text: str, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """All private data of one text as (kind, start, end, found by a pattern), by start and kind.

    Positions are code points, the end exclusive.  Spans of the patterns are
    always kept; the field adds those that don't overlap them.
    """
    known, _ = pattern_spans(text)
    spans = [(start, kind, end, True) for start, kind, end in known]
    at = 0
    for match in STRETCH.finditer(text):
        a, b = match.span()
        while at < len(known) and known[at][2] <= a:
            at += 1
        if b - a < 7 or at < len(known) and known[at][0] <= a and known[at][2] >= b:
            continue
        for start, kind, end in field.best_spans(match.group()):
            while at < len(known) and known[at][2] <= a + start:
                at += 1
            if at == len(known) or known[at][0] >= a + end:
                spans.append((a + start, kind, a + end, False))
    return [(KINDS[kind], start, end, by) for start, kind, end, by in sorted(spans)]


def find_private_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """``document`` and ``result.spans``; missing and empty texts have no spans."""
    field = field or train_field(docs)

    def scan(texts):
        return [{"spans": [{"kind": k, "start": s, "end": e, "by_pattern": b}
                           for k, s, e, b in find_spans((text or b"").decode("utf-8", "replace"), field)]}
                for text in texts.to_pylist()]

    return annotate(docs, FOUND, scan)


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per document: pattern spans of each kind, their digest, and all spans.

    A span reads ``kind:start:end``; spans are joined by commas.
    """
    found = find_private_data(docs.select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("result.spans", lambda s: (s.kind == kind) & s.by_pattern)).cast("long")

    return found.select(
        "document.doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(F.filter("result.spans", lambda s: s.by_pattern)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("result.spans")).alias("spans"))
