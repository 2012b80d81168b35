"""Near-duplicate groups from 64-bit SimHash fingerprints, found through anchor points.

The anchors are the words of a covering code. Two halves of 23 fingerprint bits
each are covered by the perfect binary Golay code: every 23-bit word lies within
3 bits of exactly one of its 4,096 code words. A fingerprint's *home* is the pair
of code words nearest its halves. If two fingerprints differ in at most ``t``
bits, the home of one lies within 3 bits plus the other's share of ``t`` in each
half. So every fingerprint visits all anchors within that reach, and comparing
homes with visitors anchor by anchor finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gated_progress.llm.components import connected_components
from gated_progress.llm.documents import read, stored

SEED = 42
HALF_BITS = 23
COVERING_RADIUS = 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101
ROWS_AT_ONCE = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), ROWS_AT_ONCE):
        block = hashes[start : start + ROWS_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed bigint), one row per document row.

    A null text counts as empty. Word shingles keep repeats; a text shorter than
    a shingle is one shingle.
    """
    return _marked(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), shingle_words)


def _marked(source: DataFrame, shingle_words: int) -> DataFrame:
    """``source``, bigint columns and a text at the end, with the text's fingerprint in its place."""
    names = [*source.columns[:-1], "fingerprint"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.columns[-1]], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks.view(np.int64))], names)

    return source.mapInArrow(of_batches, ", ".join(f"{name} bigint" for name in names))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: equal for words that differ by a code word."""
    left = words.copy()
    for bit in range(HALF_BITS - 1, 10, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
    return left


class Anchors:
    """For each syndrome, the bit flips that lead to code words, by how far beyond the covering radius they lie."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.flips, self.starts, self.counts = [], [], []
        by_reach: list[list[int]] = [[] for _ in range(max_bits + 1)]
        for weight in range(COVERING_RADIUS + max_bits + 1):
            for bits in combinations(range(HALF_BITS), weight):
                by_reach[max(0, weight - COVERING_RADIUS)].append(sum(1 << b for b in bits))
        for flips in by_reach:
            flips = np.array(flips, np.int64)
            syndromes = _syndromes(flips)
            counts = np.bincount(syndromes, minlength=2048)
            self.flips.append(flips[np.argsort(syndromes, kind="stable")])
            self.counts.append(counts)
            self.starts.append(np.cumsum(counts) - counts)

    def near(self, marks: np.ndarray, reach: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """(row, anchor) for all anchors whose halves lie exactly ``reach`` bits beyond the covering radius."""
        halves = [marks & (2**HALF_BITS - 1), (marks >> HALF_BITS) & (2**HALF_BITS - 1)]
        syndromes = [_syndromes(h) for h in halves]
        counts = [self.counts[r][s] for r, s in zip(reach, syndromes)]
        total = counts[0] * counts[1]
        row = np.repeat(np.arange(len(marks)), total)
        step = np.arange(len(row)) - np.repeat(np.cumsum(total) - total, total)
        picks = [step // counts[1][row], step % counts[1][row]]
        ends = [h[row] ^ self.flips[r][self.starts[r][s][row] + p] for h, r, s, p in zip(halves, reach, syndromes, picks)]
        return row, ends[0] << HALF_BITS | ends[1]


def _placed(marks: DataFrame, max_bits: int, homes: bool) -> DataFrame:
    """Fingerprints at their home anchor alone, or at every anchor within reach."""
    reaches = [(a, b) for a in range(max_bits + 1) for b in range(max_bits + 1 - a)]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(0 if homes else max_bits)
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), ROWS_AT_ONCE):
                block = values[start : start + ROWS_AT_ONCE]
                for reach in reaches[:1] if homes else reaches:
                    row, anchor = anchors.near(block, reach)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(block[row])], ["anchor", "mark"])

    return marks.mapInArrow(of_batches, "anchor bigint, mark bigint")


def links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits, each once.

    ``marks`` has one bigint column of distinct fingerprints. Visitors are many
    times as many as fingerprints, which Spark's size estimates don't show, so
    the join is told to sort both sides instead of sending one to every executor.
    """
    homes = _placed(marks, max_bits, homes=True).select("anchor", F.col("mark").alias("a"))
    visitors = _placed(marks, max_bits, homes=False).select("anchor", F.col("mark").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return homes.join(visitors.hint("merge"), (homes.anchor == visitors.anchor) & (F.col("a") < F.col("b")) & close).select("a", "b")


def _grouped(firsts: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, first and component for distinct fingerprints with their ``first``."""
    groups = connected_components(links(firsts.select("fingerprint"), max_bits))
    return (
        firsts.join(groups, firsts.fingerprint == groups.node, "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint, component_id: the smallest doc_id reachable over links of at most ``max_bits`` bits.

    Only distinct fingerprints are compared, so exact copies cost one comparison
    however many there are. Rows without an id keep their place in a group but
    never name it; a group of such rows alone has a null component_id.
    """
    marked = stored(fingerprints(docs, shingle_words))
    named = _grouped(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select(F.col("fingerprint").alias("mark"), "component_id")
    return marked.join(classes, marked.fingerprint == classes.mark).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one left of each near-duplicate group: that of the smallest doc_id.

    Among rows of one doc_id, and in groups without any, a hash of the text
    decides. Repeated rows of one document count as copies.
    """
    text = F.col("text").cast("string")
    version = F.xxhash64(F.coalesce(text, F.lit("")))
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("bigint").alias("doc"), version.alias("version"))
    marked = stored(_marked(docs.select(F.col("doc_id").cast("bigint").alias("doc"), version.alias("version"), text.alias("text")), shingle_words))
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "version")
    named = _grouped(marked.groupBy("fingerprint").agg(F.min(place).alias("first")), max_bits)
    kept = named.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.doc").alias("kept_doc"), F.col("first.version").alias("kept_version"))
    same = F.col("doc").eqNullSafe(F.col("kept_doc")) & (F.col("version") == F.col("kept_version"))
    left = packed.join(kept, same, "left_semi").dropDuplicates(["doc", "version"])
    return left.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = near_duplicates(read(spark, location, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")
