"""Sampling distinct segmentations of texts into the pieces of a SentencePiece vocabulary.

A text's segmentations form a lattice. To draw ``k`` of them without replacement,
each gets its log-probability plus Gumbel noise, and the ``k`` largest are wanted.
They are found without listing all: the largest value among a set of segmentations
is itself Gumbel distributed around the set's total probability, and the values of
its parts can be drawn below it. A best-first search over such sets always opens
the one with the largest value, so segmentations come out in falling order.

A segmentation is drawn from the text's end to its beginning, as a row of decisions
that each choose the last piece of what remains. Wherever a drawn segmentation
decided, the other choices form one of the sets that are left. Many texts are drawn
side by side; random numbers are hashes of a row's key and a place, so that a text's
segmentations do not depend on its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.llm.documents import read
from gated_progress.llm.token_counts import tokenizer_file

SPACE = "▁"
#: Latin letters with their accents.
LETTERS = "A-Za-zÀ-ɏ\u0300-\u036f"
#: No piece reaches beyond such a unit; this is checked for every vocabulary.
UNIT = re.compile(f"{SPACE}*(?:[{LETTERS}]+|[^{LETTERS}{SPACE}]+)|{SPACE}+")
#: Characters whose lattices are built together, which bounds a worker's memory.
CHARACTERS_AT_ONCE = 3_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)
BYTES = -1
#: Bits of a piece's hash that a quick test looks at before the exact search.
HASH_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log-probabilities, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    byte_score: float

    @classmethod
    def load(cls, path: str, sharpness: float = 1.0) -> Vocabulary:
        """Reads a model with byte fallback.

        Merge models rank their pieces but give no probabilities. These follow
        Zipf's law here: inverse to the rank, to the power ``sharpness``.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = [i for i in ids if model.is_byte(i)]
        plain = [i for i in ids if not model.is_byte(i)]
        if len(byte_ids) != 256 or not all(UNIT.fullmatch(model.id_to_piece(i)) for i in plain):
            raise ValueError("needs 256 byte pieces, and no piece of both Latin letters and other signs")
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        weights = (2.0 + np.arange(len(order) + 1)) ** -sharpness
        scores = np.log(weights / weights.sum())
        return cls({model.id_to_piece(i): (i, float(s)) for i, s in zip(order, scores)}, tuple(byte_ids), float(scores[-1]))

    @cached_property
    def tables(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the sorted hashes of the pieces with their ids and scores."""
        by_size: dict[int, list[str]] = {}
        for piece in self.pieces:
            by_size.setdefault(len(piece), []).append(piece)
        tables = {}
        for size, pieces in by_size.items():
            hashes = np.zeros(len(pieces), np.uint64)
            for codes in np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).reshape(-1, size).T:
                hashes = hashes * BASE + codes + np.uint64(1)
            order = hashes.argsort()
            ids, scores = np.array([self.pieces[p] for p in pieces]).T
            tables[size] = hashes[order], ids[order].astype(np.int32), scores[order]
        return tables

    @cached_property
    def hash_bits(self) -> np.ndarray:
        """Whether any piece's hash has these high bits."""
        bits = np.zeros(2**HASH_BITS, bool)
        for hashes, _, _ in self.tables.values():
            bits[_high_bits(hashes)] = True
        return bits


class Lattices:
    """The lattices of many units at once.

    A place is a unit's beginning of some length; ``first`` has its first choice,
    and its other choices follow. A choice is a piece that may end there: its size
    in characters, its id (BYTES for a character that only bytes can spell), the
    logarithms of its chance and of that of all other choices, and ``limit``, its
    chance again but infinite for a place's last choice.
    """

    def __init__(self, vocabulary: Vocabulary, units: np.ndarray):
        self.sizes = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(-self.sizes, kind="stable")
        self.ranks = np.empty(len(units), np.int64)
        self.ranks[order] = np.arange(len(units))
        # Places are numbered by length and then from the longest unit on, so those of one length are in a row.
        reaching = len(units) - np.cumsum(np.concatenate([[0], np.bincount(self.sizes, minlength=1)]))
        self.levels = np.concatenate([[0], np.cumsum(reaching[:-1])])
        sizes = self.sizes[order]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        codes = np.zeros(self.levels[-1], np.uint32)
        codes[self.levels[inside] + np.repeat(np.arange(len(units)), sizes)] = np.frombuffer("".join(units[order]).encode("utf-32-le"), np.uint32)

        found = self._pieces(vocabulary, codes)
        number = np.zeros(len(codes), np.int32)
        for _, here, *_ in found:
            number[here] += 1
        self.first = np.concatenate([[0], np.cumsum(number)]).astype(np.int32)
        count = self.first[-1]
        self.size, self.ids = np.empty(count, np.int8), np.empty(count, np.int32)
        scores, before = np.empty(count), np.empty(count, np.int32)
        free = self.first[:-1].copy()
        for size, here, back, ids, values in reversed(found):  # long pieces are the likeliest
            slots = free[here]
            free[here] += 1
            self.size[slots], before[slots], self.ids[slots], scores[slots] = size, back, ids, values
        self._weigh(scores, before, number)

    def _pieces(self, vocabulary: Vocabulary, codes: np.ndarray) -> list[tuple]:
        """By size: the places where pieces end, those where they begin, and the pieces' ids and scores."""
        widths = np.diff(self.levels)
        previous = (np.arange(len(codes)) - np.repeat(np.concatenate([[0], widths[:-1]]), widths)).astype(np.int32)
        found, low, back, hashes = [], 0, np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64)
        for size in range(1, min(max(vocabulary.tables) + 1, len(widths))):
            shorter = previous[self.levels[size] :] - low
            low = self.levels[size]
            back = back[shorter]
            hashes = hashes[shorter] * BASE + codes[low:] + np.uint64(1)
            if size in vocabulary.tables:
                known_hashes, ids, values = vocabulary.tables[size]
                likely = np.flatnonzero(vocabulary.hash_bits[_high_bits(hashes)])
                keys = hashes[likely]
                at = np.minimum(known_hashes.searchsorted(keys), len(known_hashes) - 1)
                known = known_hashes[at] == keys
                likely, at = likely[known], at[known]
                found.append((size, low + likely, back[likely], ids[at], values[at]))
        if found:
            unknown = np.ones(len(codes), bool)
            unknown[: self.levels[1]] = unknown[found[0][1]] = False
            here = np.flatnonzero(unknown)
            by_bytes = here, previous[here], np.full(len(here), BYTES, np.int32), vocabulary.byte_score * _utf8_sizes(codes[here])
            found[0] = (1, *map(np.concatenate, zip(found[0][1:], by_bytes)))
        return found

    def _weigh(self, scores: np.ndarray, before: np.ndarray, number: np.ndarray) -> None:
        """Sets the choices' chances, from the probabilities of all ways to reach a place."""
        total, chances = np.zeros(self.levels[-1]), np.empty(len(scores))
        for start, end in zip(self.levels[1:-1], self.levels[2:]):
            low, high = self.first[start], self.first[end]
            paths = scores[low:high] + total[before[low:high]]
            groups, counts = self.first[start:end] - low, number[start:end]
            best = np.maximum.reduceat(paths, groups)
            shares = np.exp(paths - np.repeat(best, counts))
            sums = np.add.reduceat(shares, groups)
            total[start:end] = best + np.log(sums)
            chances[low:high] = shares / np.repeat(sums, counts)
        with np.errstate(divide="ignore"):
            self.log_chance = np.log(chances)
            alone = np.repeat(number == 1, number)
            self.log_others = np.log(np.where(alone, 0, np.maximum(1 - chances, 1e-17)))
        self.limit = chances
        self.limit[self.first[1:][number > 0] - 1] = np.inf


def _high_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes * BASE) >> np.uint64(64 - HASH_BITS)


def _utf8_sizes(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from 64-bit keys, by the finishing steps of SplitMix64."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((keys ^ (keys >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def _below(bound: np.ndarray, location: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Largest values of sets with total log-probabilities ``location``, given that they are under ``bound``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(uniform)) - location)


@dataclass
class Draw:
    """One segmentation of each text. Decisions are in text order, those of text n from ``bounds[n]`` on.

    ``sets`` holds the largest value in the set that a decision left over, and
    ``before`` the log-probability of the decisions made before it.
    """

    by_character: np.ndarray
    places: np.ndarray
    choices: np.ndarray
    bounds: np.ndarray
    before: np.ndarray
    sets: np.ndarray
    scores: np.ndarray
    drawn: np.ndarray


class Sampler:
    """Draws distinct segmentations of texts, given as the numbers of their units in ``lattices``."""

    def __init__(self, lattices: Lattices, units: np.ndarray, counts: np.ndarray, keys: np.ndarray):
        self.lattices, self.keys = lattices, keys
        self.ranks, self.sizes, self.counts = lattices.ranks[units], lattices.sizes[units], counts
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.starts = ends[:-1]
        self.bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        self.text_of = np.repeat(np.arange(len(counts)), np.diff(self.bounds))

    def _keys(self, purpose: int) -> np.ndarray:
        """Keys of the texts for one purpose, far apart from those for others."""
        return (_uniform(self.keys + np.array([purpose], np.uint64) * STEP) * 2.0**52).astype(np.uint64) * BASE

    def _complete(self, by_character: np.ndarray, left: np.ndarray, purpose: int) -> None:
        """Decides on the first ``left`` characters of each unit."""
        lattices = self.lattices
        keys = np.repeat(self._keys(purpose), self.counts) + self.starts.astype(np.uint64) * STEP
        keys -= np.repeat(self.bounds[:-1].astype(np.uint64), self.counts) * STEP
        open_ = np.flatnonzero(left > 0)
        left, ranks, starts, keys = left[open_], self.ranks[open_], self.starts[open_], keys[open_]
        while len(left):
            choices, chance = lattices.first[lattices.levels[left] + ranks], _uniform(keys)
            above = np.flatnonzero(chance >= lattices.limit[choices])
            chance = chance[above]
            while len(above):
                chance = chance - lattices.limit[choices[above]]
                choices[above] += 1
                still = chance >= lattices.limit[choices[above]]
                above, chance = above[still], chance[still]
            by_character[starts + left - 1] = choices
            left = left - lattices.size[choices]
            more = np.flatnonzero(left > 0)
            left, ranks, starts, keys = left[more], ranks[more], starts[more], keys[more] + BASE

    def _draw(self, by_character: np.ndarray, values: np.ndarray, ends: np.ndarray, purpose: int) -> Draw:
        """Describes a segmentation with these ``values``; its own sets are those of decisions before ``ends``."""
        places = np.flatnonzero(by_character >= 0)
        choices = by_character[places]
        bounds, logs = places.searchsorted(self.bounds), self.lattices.log_chance[choices]
        before, scores = np.zeros(len(places)), np.zeros(len(values))
        for text, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                sums = logs[start:end][::-1].cumsum()
                before[start : end - 1], scores[text] = sums[-2::-1], sums[-1]
        texts = self.text_of[places]
        uniform = _uniform(self._keys(purpose)[texts] + (places - self.bounds[texts]).astype(np.uint64) * BASE)
        sets = _below(values[texts], before + self.lattices.log_others[choices], uniform)
        sets[places >= ends[texts]] = -np.inf
        return Draw(by_character, places, choices, bounds, before, sets, scores, np.isfinite(values))

    def draws(self, count: int) -> tuple[list[Draw], np.ndarray]:
        """Up to ``count`` distinct segmentations of each text, and the values that the next ones would have had."""
        by_character = np.full(self.bounds[-1], -1, np.int64)
        self._complete(by_character, self.sizes, 0)
        found = [self._draw(by_character, -np.log(-np.log(_uniform(self._keys(1)))), self.bounds[1:], 2)]
        taken: dict[tuple[int, int], list[int]] = {}
        tops = [self._tops(found[0])]
        while len(found) < count:
            purpose = 4 * len(found)
            sources, values = np.argmax(tops, axis=0), np.max(tops, axis=0)
            by_character, ends = np.full(self.bounds[-1], -1, np.int64), self.bounds[:-1] - 1
            sizes, uniform = np.zeros(len(values), np.int64), _uniform(self._keys(purpose + 3))
            for text in np.flatnonzero(np.isfinite(values)):
                source = int(sources[text])
                place, choice = self._other_choice(found[source], taken, source, text, values[text], uniform[text])
                stop = self.bounds[text + 1]
                by_character[place + 1 : stop] = found[source].by_character[place + 1 : stop]
                by_character[place], ends[text], sizes[text] = choice, place, self.lattices.size[choice]
                start, end = found[source].bounds[text : text + 2]
                tops[source][text] = found[source].sets[start:end].max()
            left = np.repeat(ends, self.counts) - self.starts + 1
            left = np.where(left > self.sizes, self.sizes, left - np.repeat(sizes, self.counts))
            self._complete(by_character, left, purpose)
            found.append(self._draw(by_character, values, ends, purpose + 2))
            tops.append(self._tops(found[-1]))
        return found, np.max(tops, axis=0)

    def _tops(self, draw: Draw) -> np.ndarray:
        """The largest value among each text's sets."""
        return np.array([draw.sets[a:b].max(initial=-np.inf) for a, b in zip(draw.bounds, draw.bounds[1:])])

    def _other_choice(self, parent: Draw, taken: dict, source: int, text: int, value: float, uniform: float) -> tuple[int, int]:
        """Opens the text's best set: decides otherwise at its place, and leaves the choices that remain there as a set."""
        start, end = parent.bounds[text : text + 2]
        decision = start + int(parent.sets[start:end].argmax())
        used = taken.setdefault((source, decision), [int(parent.choices[decision])])
        place = int(self.lattices.first.searchsorted(np.int32(used[0]), "right")) - 1
        first, following = self.lattices.first[place : place + 2]
        chances = np.exp(self.lattices.log_chance[first:following])
        chances[np.array(used) - first] = 0
        sums = chances.cumsum()
        choice = int(sums.searchsorted(uniform * sums[-1], "right"))
        used.append(int(first) + choice)
        chances[choice] = 0
        with np.errstate(divide="ignore"):
            left = parent.before[decision] + np.log(chances.sum())
        turn = np.array([len(used) << 40 | source << 32 | int(parent.places[decision] - self.bounds[text])], np.uint64)
        again = _uniform(self.keys[text] ^ turn * STEP)
        parent.sets[decision] = _below(value, left, again)[0]
        return int(parent.places[decision]), used[-1]


def _spelled(ids: np.ndarray, codes: np.ndarray, bounds: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces BYTES by the ids of the bytes of the character in ``codes``; returns ids and moved ``bounds``."""
    by_bytes = ids == BYTES
    if not by_bytes.any():
        return ids, bounds
    sizes = np.where(by_bytes, _utf8_sizes(codes), 1)
    data = codes[by_bytes].tobytes().decode("utf-32-le").encode()
    out = np.repeat(ids, sizes)
    out[np.repeat(by_bytes, sizes)] = byte_ids[np.frombuffer(data, np.uint8)]
    return out, np.concatenate([[0], np.cumsum(sizes)])[bounds]


def sample_segmentations(docs: DataFrame, model_path: str, count: int = 2, seed: int = 0) -> DataFrame:
    """doc_id, sample, ids, log_probability, inclusion: up to ``count`` distinct segmentations per document row.

    ``inclusion`` is the chance that a draw of this size holds the segmentation,
    given the value of the best one left out. Draws depend on doc_id and ``seed``
    alone (a null id counts as 0). Texts have one segmentation less than ``count``
    only if they have no more. Null and empty texts have a single one, without pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))
    schema = pa.schema({"doc_id": pa.int64(), "sample": pa.int32(), "ids": pa.list_(pa.int32()), "log_probability": pa.float64(), "inclusion": pa.float64()})

    def of_group(group: list[tuple[int | None, str]]) -> Iterator[pa.RecordBatch]:
        texts = [SPACE + text.replace(" ", SPACE) if text else "" for _, text in group]
        split = [UNIT.findall(text) for text in texts]
        numbers, units = pd.factorize(np.array([unit for text in split for unit in text], object))
        lattices = Lattices(vocabulary.value, units)
        keys = np.array([hash((seed, doc_id or 0)) % 2**64 for doc_id, _ in group], np.uint64)
        found, following = Sampler(lattices, numbers, np.array([len(text) for text in split]), keys).draws(count)
        codes, byte_ids = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.array(vocabulary.value.byte_ids, np.int32)
        doc_ids = pa.array([doc_id for doc_id, _ in group], pa.int64())
        for number, draw in enumerate(found):
            ids, bounds = _spelled(lattices.ids[draw.choices], codes[draw.places], draw.bounds, byte_ids)
            inclusion = -np.expm1(-np.exp(np.minimum(draw.scores - following, 50.0)))
            pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            columns = [doc_ids, pa.array(np.full(len(group), number, np.int32)), pieces, pa.array(draw.scores), pa.array(inclusion)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema).filter(pa.array(draw.drawn))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                group.append((doc_id.as_py(), text.as_py()))
                size += len(group[-1][1])
                if size >= CHARACTERS_AT_ONCE:
                    yield from of_group(group)
                    group, size = [], 0
        if group:
            yield from of_group(group)

    source = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return source.mapInArrow(of_batches, "doc_id bigint, sample int, ids array<int>, log_probability double, inclusion double")


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that piece ids spell; it has plain spaces where the original had the space mark."""
    spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in vocabulary.pieces.items()}
    spelled |= {i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids)}
    return b"".join(map(spelled.__getitem__, ids)).decode(errors="replace")[1:]


def sampled_documents(spark: SparkSession, location: str) -> DataFrame:
    """Two distinct segmentations of every document into a 32k vocabulary."""
    return sample_segmentations(read(spark, location, "documents"), tokenizer_file("piece_bpe_32k.model"))
