"""Packing documents into padded batches whose length buckets waste the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, stored
from gated_progress.llm.token_counts import count_tokens, tokenizer_file

#: Longest row of a batch, in tokens. Longer documents continue in further rows.
CONTEXT = 8192
#: Padded tokens in a batch.
BUDGET = 65536
BUCKETS = 16
#: Bucket lengths are multiples of this.
STEP = 16
#: Rows that are numbered together; it changes who shares a batch, not how full batches are.
SHARD_ROWS = 1024


def best_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """The ascending bucket lengths that pad the fewest tokens.

    ``counts[i]`` rows need a length of ``i + 1`` units. ``cost[j]`` is the least
    padded total of all rows up to length ``j`` with the buckets so far.
    """
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    lengths = np.arange(len(rows))
    cost = np.where(rows > 0, np.inf, 0.0)
    choices = []
    for _ in range(buckets):
        best, cut = cost.copy(), lengths.copy()
        for end in range(1, len(rows)):
            totals = cost[:end] + (rows[end] - rows[:end]) * end
            at = int(totals.argmin())
            if totals[at] < best[end]:
                best[end], cut[end] = totals[at], at
        cost = best
        choices.append(cut)
    found, end = [], len(rows) - 1
    for cut in reversed(choices):
        if cut[end] < end:
            found.append(end)
            end = int(cut[end])
    return found[::-1]


def pack(
    docs: DataFrame, length: Column, context: int = CONTEXT, budget: int = BUDGET, buckets: int = BUCKETS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """doc_id, part, start, n_tokens, padded, batch: where each stretch of a document goes.

    ``length`` is a document's token count. Documents longer than ``context`` are
    cut into parts, so no token is lost. Each part goes to the shortest bucket
    (``padded`` tokens) that holds it, and batches of that bucket are filled to
    ``budget`` padded tokens; only the last one of a bucket may be underfull.
    Documents without tokens have one row with no bucket and no batch. Columns to
    ``keep``, such as the text, are on a document's first row and null on further ones.
    """
    if budget < context:
        raise ValueError("a batch must hold a row of full context")
    tokens = F.coalesce(length, F.lit(0)).cast("bigint")
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), tokens.alias("tokens"), *keep)
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(context).cast("bigint"))
    cut = sized.select("doc_id", "tokens", *keep, F.posexplode(starts).alias("part", "start"))
    n_tokens = F.least(F.col("tokens") - F.col("start"), F.lit(context)).alias("n_tokens")
    parts = stored(cut.select("doc_id", "part", "start", n_tokens, *[F.when(F.col("part") == 0, F.col(c)).alias(c) for c in keep]))
    full = parts.where("n_tokens > 0")

    units = F.ceil(F.col("n_tokens") / STEP).cast("int")
    histogram = full.groupBy(units.alias("units")).count().collect()  # context / STEP rows at most
    counts = np.zeros(-(-context // STEP), np.int64)
    for row in histogram:
        counts[row["units"] - 1] = row["count"]
    lengths = [min(context, STEP * n) for n in best_lengths(counts, buckets)] or [context]

    padded = F.lit(lengths[-1])
    for bound in reversed(lengths[:-1]):
        padded = F.when(F.col("n_tokens") <= bound, bound).otherwise(padded)
    shards = int(counts.sum()) // SHARD_ROWS + 1
    order = F.xxhash64("doc_id", "part")
    dealt = full.select("*", padded.alias("padded"), order.alias("order"), F.pmod(order, F.lit(shards)).alias("shard"))
    before = Window.partitionBy("padded").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("padded", "shard").count().select(
        F.col("padded").alias("of"), F.col("shard").alias("in"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("padded", "shard").orderBy("order", "doc_id", "part")
    numbered = dealt.withColumn("row", F.row_number().over(inside) - 1)
    placed = numbered.join(offsets, (F.col("padded") == F.col("of")) & (F.col("shard") == F.col("in")))
    batch = F.floor((F.col("offset") + F.col("row")) / F.floor(F.lit(budget) / F.col("padded"))).cast("bigint")
    empty = parts.where("n_tokens = 0").select("*", F.lit(None).cast("int").alias("padded"), F.lit(None).cast("bigint").alias("batch"))
    return placed.select("doc_id", "part", "start", "n_tokens", "padded", batch.alias("batch"), *keep).unionByName(empty)


def pack_tokens(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Batches of ``docs`` by their tokens in the 50k byte-level vocabulary, with the documents' texts if wanted."""
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), keep_text=with_text)
    return pack(counted, F.col("n_tokens"), keep=("text",) if with_text else ())


def document_batches(spark: SparkSession, location: str) -> DataFrame:
    """Batches of all documents."""
    return pack_tokens(read(spark, location, "documents"))
