"""Periodic runs: stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words, as long as possible, whose smallest period is q: words q apart are equal.  Runs
of at least 24 words and three periods count.  Collapsing a text keeps a run's first q words.

Runs of every length up to a third of the text are found, without comparing all pairs of words.  Periods are
taken octave by octave.  For an octave that starts at B, the hashes of all B-word blocks are known; a run of
such a period holds a block that begins at a multiple of B and returns one period later.  Both ends are then
extended by blocks of halving lengths, which is a Z-function for just the places that matter.

Documents that fit into a tile are solved where they are read.  Longer ones are cut into overlapping tiles,
whose length grows with the octave, so that one document's tiles spread over many tasks.  Every stretch of
three periods lies whole in some tile.  The tiles' fragments meet by document and period and are joined where
they overlap.

Results for odd input: a null or empty text has no words and no runs, and collapses to an empty text; rows
with the same id are separate documents; texts of any length are searched whole; an empty table gives an
empty result; further columns of the documents, whatever their names, are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.session import new_work_dir

MIN_LENGTH, MIN_PERIODS = 24, 3
#: The first octave holds all periods below it; a run of 24 words has a block of 8 that returns.
FIRST_BLOCK = 8
#: Words of the smallest tile.  A tile has room for the stretches it must share with the next one:
#: ``MIN_PERIODS`` times the longest period that is searched in it, which is an eighth of its length.
#: Any power of two from 64 on gives the same runs.
TILE_WORDS = 4096
#: Words that are searched together.
WORDS_AT_ONCE = 1 << 18
#: By this size texts are taken to exceed a tile; nothing depends on it but where a text is searched.
BYTES_PER_WORD = 8

REPORT_SCHEMA = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                 "runs_sha256 string, collapsed_sha256 string")
FRAGMENT_SCHEMA = "text_key long, period long, start long, stop long"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them do not cancel out."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _prime_factors(n: int) -> tuple[int, ...]:
    found, divisor = [], 2
    while divisor * divisor <= n:
        if n % divisor == 0:
            found.append(divisor)
            while n % divisor == 0:
                n //= divisor
        divisor += 1
    return (*found, n) if n > 1 else tuple(found)


class Blocks:
    """Hashes of all blocks of 1, 2, 4, ... words of a word sequence; equal hashes stand for equal blocks."""

    def __init__(self, codes: np.ndarray):
        self.levels = [_mixed(codes)]

    def grow(self, n: int) -> np.ndarray:
        """Add the next level, for the first ``n`` words only."""
        below, half = self.levels[-1][:n], 1 << (len(self.levels) - 1)
        size = max(len(below) - half, 0)
        self.levels.append(_mixed(below[:size] * np.uint64(3) + below[half:half + size]))
        return self.levels[-1]

    def extend(self, at: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` and ``other`` on are equal, going on (1) or back (-1), if fewer than a top block."""
        length = np.zeros(len(at), np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            hashes, size = self.levels[level], 1 << level
            shift = length if step > 0 else -length - size
            low, high = np.minimum(at, other) + shift, np.maximum(at, other) + shift
            inside = (low >= 0) & (high < len(hashes))
            same = np.zeros(len(at), bool)
            same[inside] = hashes[low[inside]] == hashes[high[inside]]
            length += same * size
        return length


def find_runs(codes: np.ndarray, ends: np.ndarray, low: int = 1, high: int | None = None) -> np.ndarray:
    """Runs with a period from ``low`` up to, not including, ``high`` in several word sequences at once.

    ``codes`` holds a 64-bit code for every word, a code that occurs nowhere else after each sequence, and the
    longest sequence first; ``ends`` are the places of those separators.  The result has the columns period,
    start and stop, as places in ``codes``.
    """
    found = [np.zeros((0, 3), np.int64)]
    sizes = np.diff(ends, prepend=-1) - 1
    with np.errstate(over="ignore"):
        blocks = Blocks(codes)
        block = 1
        while True:
            block *= 2
            # sequences too short for this octave's periods are left behind
            room = int(np.searchsorted(-sizes, -max(MIN_LENGTH, MIN_PERIODS * (block if block > FIRST_BLOCK else 1)), "right"))
            if not room or (high is not None and block >= high and block > FIRST_BLOCK):
                break
            hashes = blocks.grow(int(ends[room - 1]) + 1)
            if block < FIRST_BLOCK or 2 * block <= low:
                continue
            if block == FIRST_BLOCK:
                found += [_octave(blocks, hashes, block, p, p + 1) for p in range(low, min(FIRST_BLOCK, high or FIRST_BLOCK))]
            found.append(_octave(blocks, hashes, block, max(block, low), min(2 * block, high or 2 * block)))
    return np.concatenate(found)


def _octave(blocks: Blocks, hashes: np.ndarray, block: int, low: int, high: int) -> np.ndarray:
    """Runs with a period from ``low`` up to ``high``, found by blocks that begin at multiples of ``block``."""
    nothing = np.zeros((0, 3), np.int64)
    if high - low == 1:
        first = np.arange(0, max(len(hashes) - low, 0), block)
        first = first[hashes[first] == hashes[first + low]]
        second = first + low
    else:  # compare each block at a multiple of its length with all those that begin within the next multiple
        later = hashes[block:]
        second = np.flatnonzero(later == np.repeat(hashes[::block], block)[:len(later)]) + block
        first = (second // block - 1) * block
    period = second - first
    wanted = (period >= low) & (period < high)
    first, period = first[wanted], period[wanted]
    if not len(first):
        return nothing
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    new = np.concatenate([[True], (np.diff(first) != block) | (np.diff(period) != 0)])
    last = first[np.append(np.flatnonzero(new)[1:], len(first)) - 1]
    first, period = first[new], period[new]
    least = np.maximum(MIN_LENGTH, MIN_PERIODS * period)
    wanted = last - first + 3 * block - 2 + period >= least
    first, last, period, least = first[wanted], last[wanted], period[wanted], least[wanted]
    start = first - blocks.extend(first, first + period, -1)
    stop = last + block + period + blocks.extend(last + block, last + block + period, 1)
    wanted = stop - start >= least
    start, stop, period = start[wanted], stop[wanted], period[wanted]
    # one stretch with two of these periods also has a smaller one
    _, place, count = np.unique(np.stack([start, stop]), axis=1, return_index=True, return_counts=True)
    rows = [(p, a, b) for p, a, b in np.stack([period, start, stop], 1)[place[count == 1]].tolist()
            if not any(_returns(hashes, a, p, p // factor, block) for factor in _prime_factors(p))]
    return np.array(rows, np.int64).reshape(-1, 3)


def _returns(hashes: np.ndarray, start: int, length: int, step: int, block: int) -> bool:
    """Whether ``length`` words from ``start`` on stand again ``step`` words later."""
    tail = start + max(length - block, 0)
    return hashes[start] == hashes[start + step] and hashes[tail] == hashes[tail + step]


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _search(parts: list[np.ndarray], low: int = 1, high: int | None = None) -> list[np.ndarray]:
    """The runs of each sequence of word codes, with places counted from its beginning."""
    order = sorted(range(len(parts)), key=lambda i: -len(parts[i]))
    ends = np.cumsum([len(parts[i]) + 1 for i in order]) - 1
    codes = np.zeros(ends[-1] + 1, np.uint64)
    separators = np.arange(len(order), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i, end, separator in zip(order, ends.tolist(), separators):
        codes[end - len(parts[i]):end] = parts[i]
        codes[end] = separator
    runs = find_runs(codes, ends, low, high)
    owner = np.searchsorted(ends, runs[:, 1], "right")
    runs[:, 1:] -= (ends[owner] - [len(parts[order[i]]) for i in owner.tolist()])[:, None].astype(np.int64) if len(runs) else 0
    out = [runs[:0]] * len(parts)
    for i in np.unique(owner).tolist():
        out[order[i]] = runs[owner == i]
    return out


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()  # ASCII white space only


def describe(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    """The columns of the report after ``doc_id``; ``runs`` holds start, length and period."""
    runs = sorted((int(s), int(n), int(p)) for s, n, p in runs)
    runs.sort(key=lambda r: (r[0], r[2]))
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept = words if not runs else [w for w, n in zip(words, np.cumsum(edges).tolist()) if not n]
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (len(runs), *(best or (None, None, None)), best and 1000 * best[1] // best[2],
            sha256(listed.encode()).hexdigest(), sha256(b" ".join(kept)).hexdigest())


def _report(doc_ids: pd.Series, rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    out = pd.DataFrame(rows, columns=names[1:], index=doc_ids.index)
    whole = {c: "Int64" for c in names[1:6]}
    return pd.concat([doc_ids.astype("Int64").rename("doc_id"), out.astype(whole)], axis=1)


def _solve_short(docs: DataFrame) -> DataFrame:
    """Documents of one tile: runs are searched in many of them at once, and need no joining."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [_words(t) for t in batch["text"]]
            rows, start = [], 0
            while start < len(words):
                stop, size = start, 0
                while stop < len(words) and size < WORDS_AT_ONCE:
                    size += len(words[stop])
                    stop += 1
                found = _search([_codes(w) for w in words[start:stop]])
                rows += [describe(w, [(s, e - s, p) for p, s, e in r.tolist()]) for w, r in zip(words[start:stop], found)]
                start = stop
            yield _report(batch["doc_id"], rows)

    return docs.select("doc_id", "text").mapInPandas(solve, REPORT_SCHEMA)


def _tiles(docs: DataFrame, tile_words: int) -> DataFrame:
    """``text_key, low, high, start, codes``: overlapping tiles of each document, longer ones for longer periods."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                words = _words(text)
                codes, n = _codes(words), len(words)
                low, high, length = 1, tile_words // 8, tile_words
                while low * MIN_PERIODS <= n:
                    step = length - MIN_PERIODS * high
                    for start in range(0, max(n - MIN_PERIODS * high, 0) + 1, step):
                        yield pd.DataFrame({"text_key": [key], "low": [low], "high": [high], "start": [start],
                                            "codes": [codes[start:start + length].tobytes()]})
                    low, high, length = high, 2 * high, 2 * length

    return docs.select("text_key", "text").mapInPandas(cut, "text_key long, low long, high long, start long, codes binary")


def _fragments(tiles: DataFrame) -> DataFrame:
    """What each tile holds of every run, on its own."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples(index=False):
                (runs,) = _search([np.frombuffer(tile.codes, np.uint64)], tile.low, tile.high)
                yield pd.DataFrame({"text_key": tile.text_key, "period": runs[:, 0], "start": runs[:, 1] + tile.start,
                                    "stop": runs[:, 2] + tile.start})

    return tiles.mapInPandas(solve, FRAGMENT_SCHEMA)


def join_fragments(fragments: DataFrame) -> DataFrame:
    """``text_key, runs``: fragments of one document and period that share a period's length are one run."""
    in_order = Window.partitionBy("text_key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(reached - F.col("start") < F.col("period"), F.lit(True))
    runs = (fragments.withColumn("opens", opens.cast("long")).withColumn("run", F.sum("opens").over(in_order))
                     .groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    return runs.groupBy("text_key").agg(F.collect_list(run).alias("runs"))


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and hashes of all runs and of the
    collapsed text."""
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= BYTES_PER_WORD * tile_words
    docs = docs.select("doc_id", "text")
    folder = new_work_dir(docs.sparkSession, "periodic-runs")
    # long texts are needed twice, under a key that no two of them share
    (docs.filter(~short).withColumn("text_key", F.monotonically_increasing_id())
         .write.option("compression", "zstd").parquet(f"{folder}/long"))
    long = docs.sparkSession.read.schema("doc_id long, text string, text_key long").parquet(f"{folder}/long")
    tiles = _tiles(long, tile_words).repartition("text_key", "low", "start")
    runs = join_fragments(_fragments(tiles))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [describe(_words(text), [] if found is None else [(r["start"], r["length"], r["period"]) for r in found])
                    for text, found in zip(batch["text"], batch["runs"])]
            yield _report(batch["doc_id"], rows)

    solved = long.join(runs, "text_key", "left").select("doc_id", "text", "runs").mapInPandas(report, REPORT_SCHEMA)
    return _solve_short(docs.filter(short)).unionByName(solved)
