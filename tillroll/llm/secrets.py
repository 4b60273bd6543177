"""Secret scanning: known credential formats, and strings whose characters are too random.

Candidate strings are searched with a window that slides over each run of characters of one
class.  The window's Shannon entropy is kept up to date by counting the character that enters and
the one that leaves; where it exceeds the class's threshold the string is reported, unless an
allow-list explains it.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Runs are matched whole, so a least length in the pattern drops the same ones as a later check.
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")

#: Character classes searched for random strings: pattern of a candidate, window, bits per character.
CLASSES = (
    (re.compile(r"[0-9A-F]{32,}"), 32, 3.0),
    (re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}"), 24, 4.0),
)

#: Strings that look random and are no secrets: content hashes behind their name, paths and words.
ALLOWED = (
    re.compile(r"^[A-Za-z]+$"),
    re.compile(r"^[0-9_+/-]+$"),
    re.compile(r"^(?:[A-Za-z]+[/_-])+[A-Za-z]*$"),
    re.compile(r"(?i)example|placeholder|x{6}"),
)


def entropy_peak(text: str, window: int) -> float:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row."""
    term = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total = peak = 0.0
    for at, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += term[n + 1] - term[n]
        if at >= window:
            n = counts[text[at - window]]
            counts[text[at - window]] = n - 1
            total += term[n - 1] - term[n]
        if at >= window - 1:
            peak = max(peak, math.log2(window) - total / window)
    return peak


def _joined(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The stretches of text that spans cover, in order."""
    covered: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if covered and start <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]))
        else:
            covered.append((start, end))
    return covered


def _uncovered(start: int, end: int, covered: list[tuple[int, int]], ends: list[int]) -> Iterator[tuple[int, int]]:
    """The parts of start to end outside ``covered``, whose ends are ``ends``."""
    at = bisect_right(ends, start)
    while at < len(covered) and covered[at][0] < end:
        if covered[at][0] > start:
            yield start, covered[at][0]
        start, at = covered[at][1], at + 1
    if start < end:
        yield start, end


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of KINDS."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    for pattern, window, least in CLASSES:
        covered = _joined(spans)
        ends = [end for _, end in covered]
        for m in pattern.finditer(text):
            if any(a.search(m[0]) for a in ALLOWED):
                continue
            for start, end in _uncovered(*m.span(), covered, ends):
                part = pattern.search(text, start, end)
                if part and not any(a.search(part[0]) for a in ALLOWED) and entropy_peak(part[0], window) >= least:
                    spans.append((*part.span(), "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts per known format, a digest of those, and all ``spans``.

    Spans are written ``kind:start:end`` in code points, end exclusive, joined by commas.
    Null texts count as empty; a document without secrets has counts of 0 and no spans.
    """

    def listed(spans: list[tuple[int, int, str]]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py() or "") for text in batch.column("text")]
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            known = (listed([s for s in spans if s[2] != "entropy"]) for spans in found)
            digests = pa.array([hashlib.sha256(k.encode()).hexdigest() for k in known])
            arrays = [batch.column("doc_id"), *counts[:3], digests, pa.array(map(listed, found), pa.string()), counts[3]]
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy"]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, schema)
