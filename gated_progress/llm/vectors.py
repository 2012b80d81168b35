"""Nearest neighbours by inner product from balanced posting lists.

Centres are fitted on a bounded sample by halving it over and over, so lists come
out even. Every vector goes to the list of its nearest centre and, near a border,
to those of further centres that are almost as near. A query searches the graph
of centres for the nearest ones, keeps those within a ratio of the best distance,
and is compared with all vectors on their lists. How many lists that takes is
measured on a sample of the queries, whose true neighbours are found by brute force.

A sample of bounded size gives a bounded number of lists. In large tables each list
is therefore cut into parts around centres of its own, fitted where the list lies. The
parts stay equally long however large the table is, and take the place of the lists.

A further coordinate gives all vectors the same length; among such vectors the
largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, stored

#: Vectors that the centres are fitted on; every vector is indexed.
SAMPLE = 16_384
#: Vectors aimed at per list. Where that takes over SAMPLE / 8 lists, they are cut into parts of this size.
LIST_SIZE = 256
#: Sampled vectors that the centre of a list or part is fitted on.
PER_CENTRE = 8
#: Part p of list l is list l * PARTS + p.
PARTS = 1 << 32
COPIES = 4
COPY_RATIO = 1.15
#: Fewest lists searched; more are if the sampled queries need them to find RECALL of their neighbours.
LISTS_SEARCHED = 48
RECALL = 0.95
PROBES = 256
SEARCH_RATIO = 1.6
#: Vectors compared with a block of queries at once.
CHUNK = 4096


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of up to ``lists`` groups of even size, from halving along the line between two far points."""
    groups = [sample]
    while len(groups) < lists and max(map(len, groups)) > 1:
        halves = []
        for group in groups:
            if len(group) < 2:
                halves.append(group)
                continue
            one = group[np.square(group - group.mean(axis=0)).sum(axis=1).argmax()]
            other = group[np.square(group - one).sum(axis=1).argmax()]
            for _ in range(3):
                side = group @ (other - one)
                order = side.argsort(kind="stable")
                near, far = group[order[: len(order) // 2]], group[order[len(order) // 2 :]]
                one, other = near.mean(axis=0), far.mean(axis=0)
            halves += [near, far]
        groups = halves
    return np.array([group.mean(axis=0) for group in groups])


class CentreGraph:
    """Centres linked to their nearest ones and to a few far ones, searched from link to link."""

    def __init__(self, centres: np.ndarray, links: int = 24):
        self.centres = centres.astype(np.float32)
        self.squares = np.square(self.centres).sum(axis=1)
        links = min(links, len(centres))
        far = np.random.default_rng(0).integers(0, len(centres), (len(centres), 4))
        near = [self._distances(block, None).argpartition(links - 1, axis=1)[:, :links] for block in np.array_split(self.centres, len(centres) // 512 + 1)]
        self.links = np.concatenate([np.concatenate(near), far], axis=1)

    def _distances(self, points: np.ndarray, ids: np.ndarray | None) -> np.ndarray:
        if ids is None:
            return self.squares - 2 * points @ self.centres.T
        return self.squares[ids] - 2 * np.einsum("pd,pnd->pn", points, self.centres[ids])

    def nearest(self, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(centres, distances) for each point, nearest first.

        Keeps the best centres seen so far and looks at the links of the nearest
        ones not yet followed, until none of the kept ones is left to follow.
        """
        wanted = min(wanted, len(self.centres))
        if 8 * wanted >= len(self.centres):  # following links would visit nearly all
            distances = self._distances(points, None)
            kept = distances.argsort(axis=1)[:, :wanted]
            whole = np.take_along_axis(distances, kept, 1) + np.square(points).sum(axis=1, keepdims=True)
            return kept, np.sqrt(np.maximum(whole, 0))
        entry = np.linspace(0, len(self.centres) - 1, wanted).astype(np.int64)
        kept = np.tile(entry, (len(points), 1))
        distances = self._distances(points, kept)
        followed = np.zeros((len(points), len(self.centres)), bool)
        rows = np.arange(len(points))[:, None]
        while True:
            open_distances = np.where(followed[rows, kept], np.inf, distances)
            step = open_distances.argsort(axis=1)[:, :4]
            if np.isinf(open_distances[rows, step]).all():
                break
            chosen = kept[rows, step]
            followed[rows, chosen] = True
            seen = np.sort(np.concatenate([kept, self.links[chosen].reshape(len(points), -1)], axis=1), axis=1)
            reached = self._distances(points, seen)
            reached[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            best = reached.argsort(axis=1)[:, :wanted]
            kept, distances = seen[rows, best], reached[rows, best]
        whole = distances + np.square(points).sum(axis=1, keepdims=True)
        return kept, np.sqrt(np.maximum(whole, 0))


def _on_lists(vectors: DataFrame, graph, longest: float, lists: int, ratio: float, query: bool) -> DataFrame:
    """list, unit, vector: each vector on the lists of up to ``lists`` centres within ``ratio`` of the nearest."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres: CentreGraph = graph.value
        size = max(1, min(512, 512 * LISTS_SEARCHED // lists))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                points = _lifted(np.array(part.column(1).to_pylist()), longest, query)
                ids, distances = centres.nearest(points, max(lists, 8))
                near = (distances[:, :lists] <= ratio * distances[:, :1]) | (ratio == np.inf)
                row, column = near.nonzero()
                moved = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(ids[row, column]), *moved.columns], ["list", "unit", "vector"])

    return vectors.select("unit", "vector").mapInArrow(of_batches, "list bigint, unit bigint, vector array<float>")


def _lifted(points: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors with a further coordinate that makes them ``longest``; queries are scaled to that length instead."""
    lengths = np.linalg.norm(points, axis=1, keepdims=True)
    if query:
        return np.hstack([points * (longest / lengths), np.zeros_like(lengths)]).astype(np.float32)
    return np.hstack([points, np.sqrt(np.maximum(longest**2 - lengths**2, 0))]).astype(np.float32)


def _parts_of_lists(posted: DataFrame, graph, longest: float, list_size: int) -> DataFrame:
    """list, part, centre: centres within each list, one for about ``list_size`` of its vectors."""
    sampled = posted.where(F.pmod(F.xxhash64("unit"), F.lit(max(1, list_size // PER_CENTRE))) == 0)
    every = posted.sparkSession.range(len(graph.value.centres)).withColumnRenamed("id", "list")

    def fit(key: tuple, members: pd.DataFrame, _: pd.DataFrame) -> pd.DataFrame:
        centres = graph.value.centres[[key[0]]]
        if len(members):
            points = _lifted(np.stack(members.sort_values("unit")["vector"].to_numpy()), longest, query=False)
            centres = balanced_centres(points, max(1, len(points) // PER_CENTRE))
        return pd.DataFrame({"list": key[0], "part": range(len(centres)), "centre": list(centres)})

    return sampled.groupBy("list").cogroup(every.groupBy("list")).applyInPandas(fit, "list bigint, part bigint, centre array<float>")


def _on_parts(listed: DataFrame, parts: DataFrame, longest: float, wanted: int, ratio: float, query: bool) -> DataFrame:
    """list, unit, vector, distance: vectors on lists moved to the ``wanted`` nearest parts of all their lists.

    Only parts within ``ratio`` of the nearest count. A list's vectors are dealt to several tasks.
    """
    chunks = _chunks(listed)
    dealt = listed.join(chunks, F.col("list") == F.col("of")).select("list", _chunk(), "unit", "vector")
    centres = parts.join(chunks, F.col("list") == F.col("of")).select("list", _every_chunk(), "part", "centre")

    def nearest(key: tuple, vectors: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"list": [], "unit": [], "vector": [], "distance": []})]
        centres = np.stack(parts["centre"].to_numpy())
        for start in range(0, len(vectors), 512):
            some = vectors.iloc[start : start + 512]
            points = _lifted(np.stack(some["vector"].to_numpy()), longest, query)
            squares = np.square(points).sum(axis=1, keepdims=True) + np.square(centres).sum(axis=1) - 2 * points @ centres.T
            distances = np.sqrt(np.maximum(squares, 0))
            best = distances.argsort(axis=1, kind="stable")[:, :wanted]
            distances = np.take_along_axis(distances, best, 1)
            row, column = ((distances <= ratio * distances[:, :1]) | (ratio == np.inf)).nonzero()
            names = key[0] * PARTS + parts["part"].to_numpy()[best[row, column]]
            moved = some.iloc[row]
            found.append(pd.DataFrame({"list": names, "unit": moved["unit"].to_numpy(), "vector": moved["vector"].to_numpy(), "distance": distances[row, column]}))
        return pd.concat(found[1:] or found)

    offered = dealt.groupBy("list", "chunk").cogroup(centres.groupBy("list", "chunk"))
    offered = offered.applyInPandas(nearest, "list bigint, unit bigint, vector array<float>, distance double")
    of_unit = Window.partitionBy("unit")
    offered = offered.withColumn("place", F.row_number().over(of_unit.orderBy("distance", "list"))).where(F.col("place") <= wanted)
    near = offered.withColumn("least", F.min("distance").over(of_unit))
    return near.where((F.col("distance") <= F.col("least") * ratio) | F.lit(ratio == float("inf"))).drop("place", "least")


def _chunks(listed: DataFrame) -> DataFrame:
    """of, chunks: how many chunks of about CHUNK vectors each list has."""
    return listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")).withColumnRenamed("list", "of")


def _chunk() -> Column:
    return F.pmod(F.xxhash64("unit"), "chunks").alias("chunk")


def _every_chunk() -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks").cast("bigint") - 1)).alias("chunk")


def _true_neighbours(units: DataFrame, asked: np.ndarray, names: np.ndarray, count: int) -> DataFrame:
    """probe (place in ``asked``) and near: the ``count`` nearest other vectors, by comparing all."""
    sent = units.sparkSession.sparkContext.broadcast((asked, names))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, names = sent.value
        scores, found = np.empty((len(asked), 0)), np.empty((len(asked), 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                ids = part.column(0).to_numpy()
                new = asked @ part.column(1).flatten().to_numpy().reshape(len(part), -1).T.astype(np.float64)
                new[names[:, None] == ids] = -np.inf
                scores, found = np.hstack([scores, new]), np.hstack([found, np.tile(ids, (len(asked), 1))])
                best = (-scores).argsort(axis=1)[:, :count]
                scores, found = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)
        probe = np.repeat(np.arange(len(asked)), found.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(found.ravel()), pa.array(scores.ravel())], ["probe", "near", "score"])

    offered = units.select("unit", "vector").mapInArrow(nearest, "probe bigint, near bigint, score double").where(F.col("score") > float("-inf"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "near")
    return offered.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _enough(places: Collection[float], recall: float) -> float:
    """The place up to which ``recall`` of the neighbours are found, given the first place of each."""
    return sorted(places)[int(np.ceil(recall * len(places))) - 1]


def _lists_needed(true: DataFrame, posted: DataFrame, asked: np.ndarray, graph, longest: float, recall: float = RECALL) -> tuple[int, float]:
    """How many lists to search, and within which ratio, to find ``recall`` of the sampled queries' true neighbours."""
    on_lists = F.broadcast(true).join(posted.select("unit", "list"), F.col("near") == F.col("unit")).select("probe", "near", "list").collect()
    if not on_lists:
        return LISTS_SEARCHED, SEARCH_RATIO

    lists, distances = graph.value.nearest(_lifted(asked, longest, query=True), len(graph.value.centres))
    places = lists.argsort(axis=1)
    for ratio in (SEARCH_RATIO, float("inf")):
        needed: dict[tuple[int, int], float] = {}
        for probe, near, on in on_lists:
            place = places[probe, on]
            reached = place + 1 if ratio == np.inf or distances[probe, place] <= ratio * distances[probe, 0] else np.inf
            needed[probe, near] = min(reached, needed.get((probe, near), np.inf))
        enough = _enough(needed.values(), recall)
        if enough < np.inf:
            break
    return max(LISTS_SEARCHED, int(enough)), ratio


def _parts_needed(true: DataFrame, posted: DataFrame, offered: DataFrame) -> tuple[int, float]:
    """The same for parts; ``offered`` has all parts of the lists searched for each probe, with their distances."""
    of_probe = Window.partitionBy("unit")
    place = F.row_number().over(of_probe.orderBy("distance", "list")).alias("place")
    close = (F.col("distance") <= SEARCH_RATIO * F.min("distance").over(of_probe)).alias("close")
    ranked = offered.select(F.col("unit").alias("probe"), "list", place, close)
    held = posted.select("unit", "list").join(F.broadcast(true), F.col("near") == F.col("unit")).select("probe", "near", "list")
    first = held.join(ranked, ["probe", "list"], "left").groupBy("probe", "near").agg(F.min(F.when(F.col("close"), F.col("place"))), F.min("place"))
    places = np.array([row[2:] for row in first.collect()], float).reshape(-1, 2)
    places[np.isnan(places)] = np.inf
    for ratio, of_ratio in zip((SEARCH_RATIO, float("inf")), places.T):
        if len(places) and (enough := _enough(of_ratio, RECALL)) < np.inf:
            return max(LISTS_SEARCHED, int(enough)), ratio
    return np.iinfo(np.int32).max, float("inf")


def usable(vectors: DataFrame) -> DataFrame:
    """id and vector of the rows that take part: not null, not zero, all components finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, list_size: int = LIST_SIZE) -> DataFrame:
    """query_id, rank, vec_id, score: for each query row the ``count`` nearest other rows found.

    Both tables have ``id`` and ``vector`` (array<float>), all of one dimension;
    queries are rows of ``vectors`` too. Equal vectors are compared once and ties
    go to the smaller id, so of each vector the ``count`` + 1 smallest ids suffice.
    """
    first = Window.partitionBy("vector").orderBy("id")
    firsts = usable(vectors).withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
    units = stored(firsts.groupBy("vector").agg(F.min("id").alias("unit"), F.sort_array(F.collect_list("id")).alias("ids")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    n, longest = units.agg(F.count(F.lit(1)), F.max(length)).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)

    sample = units.orderBy(F.xxhash64("unit")).limit(SAMPLE).select("vector").collect()
    points = _lifted(np.array([row["vector"] for row in sample]), longest, query=False)
    graph = CentreGraph(balanced_centres(points, max(1, min(n // list_size, SAMPLE // PER_CENTRE))))
    graph = vectors.sparkSession.sparkContext.broadcast(graph)

    asked = usable(queries).join(units.select(F.col("vector").alias("same"), "unit"), F.col("vector") == F.col("same"))
    asked = stored(asked.select("id", "unit"))
    searching = units.join(asked.select("unit").distinct(), "unit", "left_semi")

    probes = searching.orderBy(F.xxhash64("unit")).limit(PROBES).collect()
    if not probes:
        return vectors.sparkSession.createDataFrame([], schema)
    probed = np.array([row["vector"] for row in probes])
    true = _true_neighbours(units, probed, np.array([row["unit"] for row in probes]), count)

    posted = stored(_on_lists(units, graph, longest, COPIES, COPY_RATIO, query=False))
    if n // list_size <= SAMPLE // PER_CENTRE:
        lists, ratio = _lists_needed(true, posted, probed, graph, longest)
        sought = _on_lists(searching, graph, longest, lists, ratio, query=True)
    else:
        true, parts = stored(true), stored(_parts_of_lists(posted, graph, longest, list_size))
        posted = stored(_on_parts(posted, parts, longest, COPIES, COPY_RATIO, query=False))
        whole = posted.select(F.floor(F.col("list") / PARTS).alias("list"), "unit").distinct()
        lists, ratio = _lists_needed(true, whole, probed, graph, longest, recall=(1 + RECALL) / 2)
        numbered = vectors.sparkSession.createDataFrame([(i, row["vector"]) for i, row in enumerate(probes)], "unit bigint, vector array<float>")
        offered = _on_parts(_on_lists(numbered, graph, longest, lists, ratio, query=True), parts, longest, np.iinfo(np.int32).max, float("inf"), query=True)
        wanted, part_ratio = _parts_needed(true, posted, offered)
        sought = _on_parts(_on_lists(searching, graph, longest, lists, ratio, query=True), parts, longest, wanted, part_ratio, query=True)
    chunks = _chunks(posted)
    dealt = posted.join(chunks, F.col("list") == F.col("of")).select("list", _chunk(), "unit", "vector")
    sought = sought.join(chunks, F.col("list") == F.col("of")).select("list", _every_chunk(), "unit", "vector")

    def compare(lists: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        lists = lists.sort_values("unit")
        ids, found = lists["unit"].to_numpy(), []
        if len(ids) and len(asking):
            candidates = np.stack(lists["vector"].to_numpy()).astype(np.float64)
            for start in range(0, len(asking), 512):
                part = asking.iloc[start : start + 512]
                scores = np.stack(part["vector"].to_numpy()).astype(np.float64) @ candidates.T
                best = (-scores).argsort(axis=1, kind="stable")[:, : count + 1]
                asked_units = np.repeat(part["unit"].to_numpy(), best.shape[1])
                found.append(pd.DataFrame({"query": asked_units, "unit": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "unit": [], "score": []})

    pairs = dealt.groupBy("list", "chunk").cogroup(sought.groupBy("list", "chunk")).applyInPandas(compare, "query bigint, unit bigint, score double")
    pairs = pairs.groupBy("query", "unit").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "unit")
    best = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    members = units.select(F.col("unit").alias("of"), "ids")
    offered = best.join(members, F.col("unit") == F.col("of")).select("query", "score", F.explode("ids").alias("vec_id"))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    shortlist = offered.withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= count + 1)
    lists = shortlist.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("key"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda row: row["vec_id"] != F.col("id")), 1, count)
    answered = asked.join(lists, F.col("unit") == F.col("query")).select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "row"))
    return answered.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "row.vec_id", (-F.col("row.key")).alias("score"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, location, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0))
