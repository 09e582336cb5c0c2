"""Find secrets in texts: keys of known forms, and values that are hard to guess.

Fixed patterns give the base spans, which always stay: assignments to a credential's name,
cloud access keys and long hexadecimal strings. Further spans are values that stand in a
credential's context (``passphrase is ...``, ``Bearer ...``, ``user:...@host``), in any
characters, if they would be hard to guess. How hard is the cost of the cheapest way to cut
the value into words, dates, repeats, keyboard walks and single characters, each with the
number of guesses it takes. So a real passphrase is reported, and ``token: changeme123``
or ``password: see the manual`` is not.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.bpe import RANK_FILE, read_ranks
from lotlens.llm.common import read

ASSIGN, ACCESS, HEX, GUESS = KINDS = ("assign", "access", "hex", "guess")
# Assigned values have 8 characters or more, access keys 16 and hexadecimal strings 32.
BASE = {
    ASSIGN: re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    ACCESS: re.compile(r"AKIA[A-Z0-9]{12,}"),
    HEX: re.compile(r"[0-9a-f]{32,}"),
}
LEAST_ASSIGNED = 8
# Names of credentials with what ties a value to them, and passwords within addresses.
CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|authorization|(?:api|private|access|client)[ _-]?key)["'`]?[ \t]*(?:=>|:?=|:|\bis\b)"""
    r"""(?:[ \t]*bearer\b)?|\bbearer\b)[ \t]*["'`]?([^\s"'`<>]+)|://[^\s/:@]{1,64}:([^\s/@]+)@""", re.I | re.A)
CLOSING = ".,;:!?)]}"
# One of these stands in every text that has an assignment or a context; finding them is much cheaper.
CUES = ("pass", "pwd", "secret", "token", "credential", "authorization", "key", "bearer", "://")
#: Bits of guessing from which a value counts as secret; about a trillion guesses.
LEAST_BITS = 40.0

DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d")
YEAR = re.compile(r"(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
YEARS = 120
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
# Letters that digits and signs commonly stand for.
LOOKS = str.maketrans("01345780@$!", "oleastbo" + "asi")
SIZES = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[^a-zA-Z0-9]"), 33))


def _neighbours() -> dict[str, str]:
    """For each key those beside it, in its row and the rows next to it."""
    at = {c: (x + y / 2, y) for y, row in enumerate(KEYBOARD) for x, c in enumerate(row) if c != " "}
    return {c: "".join(d for d, (u, v) in at.items() if d != c and abs(u - x) <= 1 and abs(v - y) <= 1) for c, (x, y) in at.items()}


NEXT_TO = _neighbours()


def _walk(value: str, start: int) -> int:
    """End of the run from ``start`` in which each key lies beside the last or follows it in order."""
    end = start + 1
    while end < len(value) and (value[end] in NEXT_TO.get(value[end - 1], "") or abs(ord(value[end]) - ord(value[end - 1])) == 1):
        end += 1
    return end


def read_words(spark: SparkSession, path: str) -> dict[str, int]:
    """Words of three letters or more and their place by frequency, from a tokenizer's rank file."""
    words: dict[str, int] = {}
    for token in sorted((ranks := read_ranks(spark, path)), key=ranks.get):
        word = token.decode("utf-8", "replace").strip().lower()
        if len(word) >= 3 and word.isalpha():
            words.setdefault(word, len(words) + 1)
    return words


def guess_bits(value: str, words: dict[str, int], enough: float = math.inf) -> float:
    """Bits of the cheapest segmentation of ``value``; ``enough`` if it costs that or more.

    Places in the value are settled in order of their cost, so the work ends as soon as
    every way on costs ``enough``, however long the value is. An empty value costs nothing.
    """
    lower = value.lower()
    lower = lower if len(lower) == len(value) else value
    plain, longest = lower.translate(LOOKS), max(map(len, words), default=0)
    single = math.log2(sum(n for form, n in SIZES if form.search(value)) or 1)
    open_, done = [(0.0, 0)], set()
    while open_:
        cost, i = heapq.heappop(open_)
        if cost >= enough:
            return enough
        if i == len(value):
            return cost
        if i in done:
            continue
        done.add(i)
        steps = [(single, i + 1)]
        for end in range(i + 3, min(len(value), i + longest) + 1):
            for form, extra in ((lower, 0), (plain, 2)):
                if rank := words.get(form[i:end]):
                    shape = value[i:end]
                    capitals = 0 if shape == lower[i:end] else 1 if shape[1:] == lower[i + 1:end] or shape.isupper() else end - i
                    steps.append((math.log2(rank + 1) + extra + capitals, end))
                    break
        if found := DATE.match(value, i):
            steps.append((math.log2(365 * YEARS) + 2 * bool(found[1] or found[2]), found.end()))
        if YEAR.match(value, i):
            steps.append((math.log2(YEARS), i + 4))
        if (end := _walk(lower, i)) - i >= 3:
            steps.append((math.log2(len(NEXT_TO) * (end - i)) + 2, end))
        if found := REPEAT.match(value, i):
            unit = found[1]
            bits = single if len(unit) == 1 else guess_bits(unit, words, enough)
            steps.append((bits + math.log2((found.end() - i) / len(unit)) + 1, found.end()))
        for bits, end in steps:
            heapq.heappush(open_, (cost + bits, end))
    return 0.0


def find_spans(text: str | None, words: dict[str, int], least_bits: float = LEAST_BITS) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in a text, by start and kind; NULL has none."""
    text = text or ""
    lower = text.lower()
    named = any(cue in lower for cue in CUES)
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS[:3]) if named or kind != ASSIGN
             for m in BASE[kind].finditer(text) if kind != ASSIGN or len(m[2]) >= LEAST_ASSIGNED]
    base = sorted((start, end) for start, _, end in spans)
    at, reach = 0, 0
    for m in CONTEXT.finditer(text) if named else ():
        start, end = m.span(m.lastindex)
        end = start + len(text[start:end].rstrip(CLOSING))
        while at < len(base) and base[at][0] < end:
            at, reach = at + 1, max(reach, base[at][1])
        if reach <= start and guess_bits(text[start:end], words, least_bits) >= least_bits:
            spans.append((start, len(KINDS) - 1, end))
    return [(KINDS[k], start, end) for start, k, end in sorted(spans)]


def secrets(text: Column, words: dict[str, int], least_bits: float = LEAST_BITS) -> Column:
    """Array of the secrets of a text column: kind, start and end (code points, end excluded)."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, words, least_bits)] for t in batch], dtype="object")

    return batches(text)


def find_secrets(docs: DataFrame, words: dict[str, int], id_col: str = "doc_id", text_col: str = "text", least_bits: float = LEAST_BITS) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, by start and kind.

    Further spans (kind ``guess``) never overlap base ones. NULL and empty texts have no
    spans; repeated rows each get a row; other columns are left out.
    """
    return docs.select(F.col(id_col), secrets(F.col(text_col), words, least_bits).alias("spans"))


def find_document_secrets(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets of every document: base spans counted by kind and digested, and all spans."""
    words = read_words(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    found = find_secrets(read(spark, tables, "documents"), words)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(text(F.filter("spans", lambda s: s["kind"] != GUESS)), 256).alias("base_sha256"), text("spans").alias("spans"))
