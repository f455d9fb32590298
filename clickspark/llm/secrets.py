"""Secret scans with a trigram index in front of the rules.

Each rule's regular expression is turned into a Boolean query of trigrams that
any match must contain. A block of documents gets postings for the trigrams
that the queries use; the query's answer, by intersecting and joining postings,
names the documents on which the expression itself has to run. A rule without a
mandatory trigram, such as a bare run of hex digits, scans every document.

Positions count code points, ends exclusive. A null text is searched like an
empty one and has no matches. Repeated rows are searched one by one.
"""

from __future__ import annotations

import re
import re._constants as sre
import re._parser as sre_parser
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm import words as W


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII
    #: Alternatives of lists of trigrams, all lower-case; one alternative must be there in full.
    query: tuple[frozenset[str], ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "query", trigram_query(self.pattern, self.flags))


def _literals(tokens) -> list[list[str]]:
    """Ways to match: each a list of literal strings that must occur. Unknown parts break a string in two."""
    ways: list[list[str]] = [[""]]

    def add(options: list[list[str]]) -> None:
        nonlocal ways
        if len(ways) * len(options) > 64:  # too many ways: forget what this part demands
            options = [["", ""]]
        ways = [way[:-1] + [way[-1] + option[0]] + option[1:] for way in ways for option in options]

    for op, value in tokens:
        if op is sre.LITERAL:
            add([[chr(value)]])
        elif op is sre.SUBPATTERN:
            add(_literals(value[3]))
        elif op is sre.BRANCH:
            add([way for branch in value[1] for way in _literals(branch)])
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in value) and len(value) <= 8:
            add([[chr(x)] for _, x in value])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[:2] == (0, 1):
            add([[""], *_literals(value[2])])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
            inner = _literals(value[2])
            add([way + [""] for way in inner] if value[1] > 1 else inner)
        elif op in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
            continue
        else:
            add([["", ""]])
    return ways


def trigram_query(pattern: str, flags: int = 0) -> tuple[frozenset[str], ...]:
    """Alternatives of trigrams that a match must contain; empty if some match needs none."""
    found = []
    for way in _literals(sre_parser.parse(pattern, flags)):
        grams = {s[i:i + 3].lower() for s in way for i in range(len(s) - 2) if s[i:i + 3].isascii()}
        if not grams:
            return ()
        found.append(frozenset(grams))
    return tuple(x for x in dict.fromkeys(found) if not any(y < x for y in found))


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              6, 2, re.ASCII | re.IGNORECASE)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
#: The base kinds come first; matches that begin at the same place are listed in this order.
RULES = (
    ASSIGN, ACCESS, HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


class TrigramIndex:
    """Postings of a block of texts for the trigrams that some rules ask for, upper and lower case alike."""

    def __init__(self, column: pa.Array, grams: set[str]):
        data, offsets = W.text_bytes(column)
        lower = np.frombuffer(data.tobytes().lower(), np.uint8)
        self.texts = len(column)
        self.postings = {gram: np.zeros(0, np.int64) for gram in grams}
        if len(lower) < 3 or not grams:
            return
        # A two-byte key first: few places are left to compare in full.
        pairs = lower[:-2].astype(np.uint16) << 8 | lower[1:-1]
        wanted = np.zeros(1 << 16, bool)
        wanted[[ord(g[0]) << 8 | ord(g[1]) for g in grams]] = True
        at = np.flatnonzero(wanted[pairs])
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + 3 <= offsets[text + 1]
        at, text = at[whole], text[whole]
        code = pairs[at].astype(np.int64) << 8 | lower[at + 2]
        for gram in grams:
            self.postings[gram] = np.unique(text[code == int.from_bytes(gram.encode(), "big")])

    def candidates(self, query: tuple[frozenset[str], ...]) -> np.ndarray:
        """Texts that can match; all of them for a rule without trigrams."""
        if not query:
            return np.arange(self.texts)
        found = np.zeros(self.texts, bool)
        for grams in query:
            held = np.zeros(self.texts, np.int64)
            for gram in grams:
                held[self.postings[gram]] += 1
            found |= held == len(grams)
        return np.flatnonzero(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to the documents: an array of ``(kind, start, end)`` by start, then in the order of the rules.

    Matches of one kind don't overlap; those of different kinds may. An
    existing column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    kind = "array<struct<kind: string, start: int, end: int>>"
    schema = docs.select("*", F.lit(None).cast(kind).alias("secrets")).schema
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches):
        ready = [(order, rule, re.compile(rule.pattern, rule.flags)) for order, rule in enumerate(rules)]
        grams = {gram for rule in rules for way in rule.query for gram in way}
        for batch in W.chunks(batches):
            index = TrigramIndex(batch["text"], grams)
            found: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            texts = batch["text"].to_pylist()
            for order, rule, pattern in ready:
                for i in index.candidates(rule.query):
                    for match in pattern.finditer(texts[i] or ""):
                        if len(match[rule.group]) >= rule.least:
                            found[i].append((match.start(), order, match.end()))
            column = pa.array([[{"kind": rules[order].kind, "start": start, "end": end}
                                for start, order, end in sorted(x)] for x in found], spans)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(search, schema)
