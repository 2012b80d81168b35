"""Token counts per document without tokenizing whole texts.

No token of a byte-level BPE crosses from a visible character into white space,
so a text falls apart into units (white space, then visible characters) whose
counts add up, and so do those of the pre-tokens in an ASCII unit. Most of them
are vocabulary strings. Which of these encode alone as one token is established
once, by encoding the whole vocabulary; such strings count one without any
merging. Only the rest is merged, by the tokenizer itself, once per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gated_progress.llm.documents import read

#: Unicode's white space.
BLANK = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
#: How byte-level tokenizers split ASCII text before merging: endings after an apostrophe, letters, digits, signs, blanks.
PRE_TOKEN = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
#: Units remembered by one Python worker before it starts afresh; this bounds memory, not results.
UNITS_KEPT = 1_000_000


def single_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer, given nothing else, encodes as exactly one token."""
    tokenizer = Tokenizer.from_str(definition)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1)


class UnitCounts(dict):
    """Token counts by unit, filled in on demand."""

    def __init__(self, tokenizer: Tokenizer, single: frozenset[str]):
        super().__init__()
        self.tokenizer, self.single = tokenizer, single

    def __missing__(self, unit: str) -> int:
        parts = PRE_TOKEN.findall(unit) if unit.isascii() else []
        if unit in self.single:
            count = 1
        elif len(parts) > 1:
            count = sum(map(self.__getitem__, parts))
        else:
            count = len(self.tokenizer.encode(unit, add_special_tokens=False).ids)
        self[unit] = count
        return count


class TokenCounter:
    """Counts a text's tokens as the tokenizer of ``definition`` (JSON text) would."""

    def __init__(self, definition: str, single: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or rules.get("normalizer"):
            raise ValueError("needs a byte-level tokenizer without normalizer or added prefix space")
        self.added = [token["content"] for token in rules.get("added_tokens", [])]
        self.counts = UnitCounts(self.tokenizer, single)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if any(token in text for token in self.added):  # they cut a text anywhere, also inside a unit
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.counts) > UNITS_KEPT:
            self.counts.clear()
        return sum(map(self.counts.__getitem__, UNIT.findall(text)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, keep_text: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens) and, if kept, text; one row per document row.

    ``tokenizer_path`` names a byte-level BPE in the JSON format of the tokenizers
    library. It is read here and sent to the executors (a few MB, whatever the
    corpus). Null texts count as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    context = docs.sparkSession.sparkContext
    sent = context.broadcast((definition, single_tokens(definition)))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = TokenCounter(*sent.value)
        for batch in batches:
            tokens = pa.array([count(text.as_py()) for text in batch.column(2)], pa.int64())
            columns = {"doc_id": batch.column(0), "n_bytes": batch.column(1), "n_tokens": tokens} | ({"text": batch.column(2)} if keep_text else {})
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("bigint"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    counted = source.mapInArrow(of_batches, "doc_id bigint, n_bytes bigint, n_tokens bigint" + (", text string" if keep_text else ""))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of every document for the 50k byte-level vocabulary."""
    return count_tokens(read(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))
