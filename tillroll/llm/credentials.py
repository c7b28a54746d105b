"""Find passwords, access keys and other secrets in documents.

Three fixed patterns find assignments such as ``password = ...``, access key
ids and long hexadecimal strings.  Beyond them, a window slides over every
string without spaces; the Shannon entropy of its characters is kept by
counts that change by one character in and one out, and stretches that look
random for their character class are reported too, unless they are on an
allow list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import annotate

#: Kind, pattern, group whose length counts and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)

#: Character classes for the entropy test, narrowest first: name, whole-string
#: pattern and the least entropy (bits) of a window that counts as random.
CLASSES = (
    ("entropy_hex", re.compile(r"[0-9A-Fa-f]+"), 3.0),
    ("entropy_alnum", re.compile(r"[0-9A-Za-z]+"), 3.7),
    ("entropy_base64", re.compile(r"[0-9A-Za-z+/_=-]+"), 3.9),
)
WINDOW = 20
CANDIDATE = re.compile(r"[0-9A-Za-z+/_=-]{20,}")

#: Strings and path parts that are never secrets: placeholders and UUIDs.  Plain words and
#: paths need no entry; whether letters look random is for the entropy to say.
ALLOWED = (
    re.compile(r"(?i).*(example|placeholder|changeme|your[_-]?(api[_-]?)?key|xxxxx).*"),
    re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
)

FOUND = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
])))])

_WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(text: str, least_bits: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged windows of ``text`` whose character entropy reaches ``least_bits``.

    The sum of ``n*log2(n)`` over character counts gives the entropy; moving
    the window by one changes two counts.
    """
    counts: dict[str, int] = {}
    total, found = 0.0, []
    most = (log2(window) - least_bits) * window
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += _WEIGHT[n + 1] - _WEIGHT[n]
        counts[char] = n + 1
        start = i + 1 - window
        if start < 0:
            continue
        if total <= most + 1e-9:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
        n = counts[text[start]]
        total += _WEIGHT[n - 1] - _WEIGHT[n]
        counts[text[start]] = n - 1
    return found


def searched_parts(string: str) -> Iterator[tuple[int, str]]:
    """Start and text of what lies between the path parts of ``string`` that are on the allow list."""
    start = at = 0
    for part in string.split("/"):
        if any(allowed.fullmatch(part) for allowed in ALLOWED):
            if at > start:
                yield start, string[start:at - 1]
            start = at + len(part) + 1
        at += len(part) + 1
    if start < len(string):
        yield start, string[start:]


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end), by start and kind.

    Positions are code points, the end exclusive.  Spans of the fixed
    patterns are always kept; the allow list holds back entropy spans only.
    """
    spans = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                spans.append((match.start(), order, kind, match.end()))
    for match in CANDIDATE.finditer(text):
        for offset, part in searched_parts(match.group()):
            if len(part) < WINDOW:
                continue
            order, (kind, _, least_bits) = next(
                (i, c) for i, c in enumerate(CLASSES, len(PATTERNS)) if c[1].fullmatch(part))
            at = match.start() + offset
            spans.extend((at + start, order, kind, at + end) for start, end in random_stretches(part, least_bits))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def find_credentials(docs: DataFrame) -> DataFrame:
    """``document`` and ``result.spans``; missing and empty texts have no spans."""
    def scan(texts):
        return [{"spans": [{"kind": k, "start": s, "end": e}
                           for k, s, e in find_spans((text or b"").decode("utf-8", "replace"))]}
                for text in texts.to_pylist()]

    return annotate(docs, FOUND, scan)


def credentials_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed pattern, their digest, and all spans.

    A span reads ``kind:start:end``; spans are joined by commas.
    """
    found = find_credentials(docs.select("doc_id", "text"))
    base = [kind for kind, *_ in PATTERNS]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("result.spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "document.doc_id", *map(count, base),
        F.sha2(joined(F.filter("result.spans", lambda s: s.kind.isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("result.spans")).alias("spans"))
