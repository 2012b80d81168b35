"""Finding and masking credentials in texts with one automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.llm.automaton import Automaton, compile_all
from gated_progress.llm.documents import read, replace_text


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like. Matches whose ``group`` has under ``shortest`` characters don't count.

    A secret of several lines has its first mark as ``pattern``. It runs to the next
    match of ``closing`` or, if the text or another such secret comes first, as far as ``body`` fits.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    closing: str = ""
    body: str = ""


#: What may stand between the lines of a key: blanks, escaped line breaks, and signs of quotes, comments and joined strings.
BETWEEN = r"""(?:\\+[nrt]|\+(?=\s)|[\s>#*|"',])++"""
#: Headers and base64 lines, the last of which may be short.
KEY_LINES = rf"(?:{BETWEEN}[A-Za-z]+-[A-Za-z-]+:[^\n]*)*(?:{BETWEEN}[A-Za-z0-9+/=]{{16,}}+)*(?:{BETWEEN}[A-Za-z0-9+/=]+(?=[\s\\\"']*(?:\n|\Z)))?"


#: The first three are the base kinds: assigned passwords and keys, cloud access keys, long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        shortest=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]{12,}", shortest=32),  # words hardly ever have 12 such letters in a row
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", closing=r"-----END [A-Z ]*PRIVATE KEY-----", body=KEY_LINES),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", shortest=40),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """Finds the spans of all rules in one pass over a text.

    The automaton tells where a rule's pattern completes. As no pattern matches
    across a line break, the match is then taken from that line: the leftmost one
    behind the rule's last match, if any is left there. Secrets of several lines
    are followed from there to their end.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.automaton = _compiled(tuple(rule.pattern for rule in rules))
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        self.marks = [re.compile(f"(?:{rule.pattern})|(?P<closing>{rule.closing})".encode()) if rule.closing else None for rule in rules]
        self.bodies = [re.compile(rule.body.encode()) for rule in rules]
        if any(re.compile(rule.pattern).search("\n") for rule in rules):
            raise ValueError("a rule matches a line break")

    def _end(self, number: int, data: bytes, end: int) -> int:
        """Where the secret ends whose pattern matched up to ``end``."""
        if not self.marks[number]:
            return end
        mark = self.marks[number].search(data, end)
        if mark and mark["closing"]:
            return mark.end()
        return self.bodies[number].match(data, end, mark.start() if mark else len(data)).end()

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, kind) in code points, end exclusive, by start and then by the rules' order."""
        data = (text or "").encode("ascii", "replace")  # one byte per code point; no rule accepts a question mark
        behind = [0] * len(self.rules)
        found = []
        moves, accepting, completes = self.automaton.moves, self.automaton.accepting, self.automaton.completes
        state = 0
        for at, column in enumerate(data.translate(self.automaton.columns)):
            state = moves[state + column]
            if state >= accepting:
                for number in completes[state]:
                    if at >= behind[number]:
                        line = data.rfind(b"\n", 0, at) + 1, (data.find(b"\n", at) + 1 or len(data) + 1) - 1
                        match = self.patterns[number].search(data, max(behind[number], line[0]), line[1])
                        behind[number] = self._end(number, data, match.end()) if match else line[1]
                        if match and len(match[self.rules[number].group]) >= self.rules[number].shortest:
                            found.append((match.start(), number, behind[number]))
        return [(start, end, self.rules[number].kind) for start, number, end in sorted(found)]


@cache
def _compiled(patterns: tuple[str, ...]) -> Automaton:
    return compile_all(list(patterns))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (start, end, kind) of the secrets in each document; none for null and empty texts."""

    def of_series(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules)
        for texts in batches:
            yield texts.map(scanner.spans)

    scan = F.pandas_udf(of_series, "array<struct<start: int, end: int, kind: string>>")
    return docs.select(F.col("doc_id").cast("bigint"), scan(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All documents, with each secret in their texts replaced by its kind in square brackets.

    Overlapping secrets are replaced together, under the kind of the first. Null texts stay null.
    """

    def of_series(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules)
        for texts in batches:
            yield texts.map(lambda text: None if text is None else masked(text, scanner.spans(text)))

    mask = F.pandas_udf(of_series, "string")
    packed = docs.select(F.struct(*docs.columns).alias("document"), mask(F.col("text")).alias("masked"))
    return replace_text(packed, "document", docs.columns, F.col("masked"))


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts, spans and a digest of the base kinds for every document."""
    found = find_secrets(read(spark, location, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
