"""Removal of long passages that occur earlier in the corpus, by blockwise suffix sorting.

Every 100 bytes of text are a suffix cut to its first 100 bytes; a passage repeats where two suffixes are
equal.  Sorting all suffixes of a corpus at once is out of reach, so they are sorted in buckets:

1. A suffix belongs to the bucket of the smallest fingerprint among the 44-byte strings that begin in its
   first 57 bytes, which equal suffixes share.  Neighbouring suffixes mostly share it too and travel as
   one run: its place, its bucket and a hash of its text.  Of runs with the same text only the first can
   be new; the others are repeats as a whole.  Buckets left with a single run need no sorting.
2. For the rest the text of the runs is fetched, and buckets are sorted one block at a time.  Suffixes
   are compared by their first 57 bytes.  Long ties are resolved by a difference cover: positions whose
   remainder by 57 is in ``COVER`` are ranked beforehand by the 44 bytes that follow, and any two suffixes
   reach such positions after the same number of bytes, fewer than 57.  So a comparison looks at one pair
   of ranks, and memory holds one block's text, keys and ranks, not a suffix array of the corpus.  Ranked
   strings end up to 56 bytes before the cut at 100 bytes, so equal ranks are confirmed on the last bytes.

Results for odd input: a null or empty text has no bytes and keeps none; texts below 100 bytes stay whole;
rows equal in doc_id and text are one document and are each reported; documents with the same doc_id and
different texts are ordered by a hash of the text; a null doc_id comes first; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.texts import read_documents
from layerflow.session import shared_dir

LENGTH = 100
PERIOD = 57
#: Every difference modulo 57 occurs between two of these.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
STRING = LENGTH - PERIOD + 1
#: Bytes of a text that are looked at together.
PIECE = 1 << 21
#: Text per share of the buckets, and suffixes that are sorted together.
BYTES_PER_SHARE, SUFFIXES_PER_BLOCK = 8_000_000, 1_000_000
#: Runs of a bucket beyond which it is divided further.
LARGE_BUCKET = 64
RUN = np.dtype([("bucket", "<u8"), ("text", "<u8"), ("doc", "<u4"), ("start", "<u4"), ("n", "<u4"), ("own", "u1")])

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_REACH = np.array([[next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)
                    for j in range(PERIOD)] for i in range(PERIOD)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any stretch of a text in constant time each."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                grown = np.full(max(2 * len(data), 1 << 16), base, np.uint64)
                grown[0] = 1
                _powers[k] = np.multiply.accumulate(grown)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_mixed(np.arange(1, 257, dtype=np.uint64))[data] * _powers[0][:len(data)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        found = self.sums[length:] - self.sums[:-length]
        return _mixed(found * _powers[1][:len(found)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def _sliding(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while 2 * width <= length:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = length - width
    return pick(values[:-rest], values[rest:]) if rest else values


def find_runs(data: np.ndarray, divide: bool = False) -> np.ndarray:
    """The runs of a text; ``own`` marks those that may repeat within themselves.

    ``divide`` also tells suffixes apart by their largest fingerprint, for buckets with too many runs.
    """
    if len(data) < LENGTH:
        return np.empty(0, RUN)
    hashes = Hashes(data)
    strings = hashes.all(STRING)
    low = _sliding(np.minimum, strings, PERIOD)
    keys = low ^ _mixed(_sliding(np.maximum, strings, PERIOD)) if divide else low
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    out = np.zeros(len(starts), RUN)
    out["start"], out["n"] = starts, np.diff(np.append(starts, len(keys)))
    out["bucket"] = keys[starts]
    out["text"] = hashes.of(starts, starts + out["n"] + (LENGTH - 1))
    if not divide:
        edge = np.zeros(PERIOD - 1, np.uint64)
        smallest = strings[strings == _sliding(np.maximum, np.concatenate([edge, low, edge]), PERIOD)]
        out["own"] = np.isin(out["bucket"], smallest[1:][smallest[1:] == smallest[:-1]])
    return out


def _whole_runs(text: bytes) -> np.ndarray:
    data, found = np.frombuffer(text, np.uint8), []
    for at in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        runs = find_runs(data[at:at + PIECE + LENGTH - 1])
        runs["start"] += at
        found.append(runs)
    return np.concatenate(found) if found else np.empty(0, RUN)


def _repeated_texts(runs: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs by bucket, text and place, and tell which are not the first with their text.

    Runs at the same place of rows equal in doc_id and text are one run.
    """
    runs = runs[np.lexsort([runs["start"], marks[runs["doc"]], ids[runs["doc"]], runs["text"], runs["bucket"]])]
    place = [runs["bucket"], runs["text"], ids[runs["doc"]], marks[runs["doc"]], runs["start"]]
    runs = runs[np.concatenate([[True], np.any([x[1:] != x[:-1] for x in place], axis=0)])[:len(runs)]]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs["bucket"][1:] == runs["bucket"][:-1]) & (runs["text"][1:] == runs["text"][:-1])
    return runs, again


def repeated_suffixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Those of the ascending ``suffixes`` whose first 100 bytes equal those of an earlier one."""
    hashes = Hashes(text)
    cover = np.flatnonzero(np.isin(np.arange(len(text) - STRING + 1) % PERIOD, COVER))
    rank = np.zeros(len(text), np.int32)
    rank[cover] = np.unique(hashes.all(STRING)[cover], return_inverse=True)[1]

    stretches = hashes.all(PERIOD)
    beginnings = stretches[suffixes]
    order = np.argsort(beginnings, kind="stable")
    left, keys, found = suffixes[order], beginnings[order], []
    while len(left) > 1:
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        leader = left[np.maximum.accumulate(np.where(first, np.arange(len(left)), 0))]
        reach = _REACH[leader % PERIOD, left % PERIOD]
        equal = rank[leader + reach] == rank[left + reach]
        equal[equal] = stretches[leader[equal] + (LENGTH - PERIOD)] == stretches[left[equal] + (LENGTH - PERIOD)]
        found.append(left[equal & ~first])
        left, keys = left[~equal], keys[~equal]  # tied on 57 bytes with the leader, but not on 100
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


def _spans(frame_ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, n: np.ndarray, kind: int | np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"_id": frame_ids, "_mark": marks, "start": starts.astype(np.int64), "n": n.astype(np.int64),
                         "kind": np.broadcast_to(kind, len(starts)).astype(np.int32)})


SPAN_SCHEMA = "_id long, _mark long, start long, n long, kind int"
REPEATED, TO_SORT, TO_DIVIDE = 0, 1, 2


def _known_runs(docs: DataFrame, shares: int) -> DataFrame:
    """Spans of suffixes that are repeats (``kind`` 0), or whose text has to be sorted (1, 2)."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, marks = batch["_id"].to_numpy(), batch["_mark"].to_numpy()
            found = []
            for number, text in enumerate(batch["data"]):
                runs = _whole_runs(text)
                runs["doc"] = number
                found.append(runs)
            runs, again = _repeated_texts(np.concatenate(found), ids, marks)
            runs["own"] |= again.astype(np.uint8) << 1
            share = (runs["bucket"] % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[order], np.arange(shares + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                some = runs[order[cuts[k]:cuts[k + 1]]]
                used, some["doc"] = np.unique(some["doc"], return_inverse=True)
                yield pd.DataFrame({"share": [k], "ids": [ids[used].tobytes()], "marks": [marks[used].tobytes()],
                                    # field by field, which compresses better
                                    "runs": [b"".join(some[f].tobytes() for f in RUN.names)]})

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        parts, ids, marks, at = [], [], [], 0
        for row in rows.itertuples(index=False):
            runs, offset = np.empty(len(row.runs) // RUN.itemsize, RUN), 0
            for field in RUN.names:
                size = RUN[field].itemsize * len(runs)
                runs[field] = np.frombuffer(row.runs[offset:offset + size], RUN[field])
                offset += size
            runs["doc"] += at
            ids.append(np.frombuffer(row.ids, np.int64))
            marks.append(np.frombuffer(row.marks, np.int64))
            at += len(ids[-1])
            parts.append(runs)
        ids, marks = np.concatenate(ids), np.concatenate(marks)
        runs, again = _repeated_texts(np.concatenate(parts), ids, marks)
        new = runs[~again]
        bucket_starts = np.flatnonzero(np.concatenate([[True], new["bucket"][1:] != new["bucket"][:-1]]))
        size = np.diff(np.append(bucket_starts, len(new)))
        size = np.repeat(size, size)
        asked = new[(size > 1) | (new["own"] & 1 > 0)]
        kinds = np.where(size > LARGE_BUCKET, TO_DIVIDE, TO_SORT)[(size > 1) | (new["own"] & 1 > 0)]
        every = np.concatenate([runs[again], asked])
        return _spans(ids[every["doc"]], marks[every["doc"]], every["start"], every["n"],
                      np.concatenate([np.full(int(again.sum()), REPEATED), kinds]))

    return (docs.mapInPandas(collect, "share int, ids binary, marks binary, runs binary")
                .groupBy("share").applyInPandas(settle, SPAN_SCHEMA))


def _sorted_runs(texts: DataFrame, spans: DataFrame, shares: int) -> DataFrame:
    """Spans of repeated suffixes among those whose text has to be sorted."""
    wanted = (spans.filter(F.col("kind") != REPEATED).groupBy("_id", "_mark")
                   .agg(F.collect_list(F.struct("start", "n", "kind")).alias("wanted")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, mark, text, runs in zip(batch["_id"], batch["_mark"], batch["data"], batch["wanted"]):
                for run in runs:
                    start, n, kind = run["start"], run["n"], run["kind"]
                    data = np.frombuffer(text, np.uint8, n + LENGTH - 1, start)
                    bucket = int(_sliding(np.minimum, Hashes(data[:LENGTH]).all(STRING), PERIOD)[0])
                    parts = find_runs(data, True) if kind == TO_DIVIDE else [{"start": 0, "n": n, "bucket": bucket}]
                    for part in parts:
                        at, size = int(part["start"]), int(part["n"])
                        rows.append((int(part["bucket"]) % shares, int(part["bucket"]) % (1 << 63), doc_id, mark,
                                     start + at, data[at:at + size + LENGTH - 1].tobytes()))
            yield pd.DataFrame(rows, columns=["share", "bucket", "_id", "_mark", "start", "data"])

    def sort(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket"], kind="stable")
        sizes = rows["data"].map(len).to_numpy() - (LENGTH - 1)
        # whole buckets go together, about as many suffixes at a time as a block may have
        bucket_ends = np.append(rows["bucket"].to_numpy()[1:] != rows["bucket"].to_numpy()[:-1], True)
        filled = np.cumsum(sizes) // SUFFIXES_PER_BLOCK
        block = np.concatenate([[0], np.maximum.accumulate(np.where(bucket_ends, filled, 0))[:-1]])
        found = []
        for _, part in rows.groupby(block, sort=False):
            part = part.sort_values(["_id", "_mark", "start"])
            lengths = part["data"].map(len).to_numpy()
            text = np.frombuffer(b"".join(part["data"]), np.uint8)
            begins = np.cumsum(lengths) - lengths
            usable = np.ones(len(text), bool)
            for k in range(LENGTH - 1):
                usable[begins + lengths - 1 - k] = False
            repeats = repeated_suffixes(text, np.flatnonzero(usable))
            row = np.searchsorted(begins, repeats, side="right") - 1
            new = np.concatenate([[True], (np.diff(repeats) != 1) | (np.diff(row) != 0)])[:len(repeats)]
            n = np.diff(np.append(np.flatnonzero(new), len(repeats)))
            row, at = row[new], repeats[new]
            found.append(_spans(part["_id"].to_numpy()[row], part["_mark"].to_numpy()[row],
                                part["start"].to_numpy()[row] + at - begins[row], n, REPEATED))
        return pd.concat(found)

    schema = "share int, bucket long, _id long, _mark long, start long, data binary"
    # the join has brought equal rows together, so keeping one of them moves no text
    return (texts.select("_id", "_mark", "data").join(wanted, ["_id", "_mark"]).dropDuplicates(["_id", "_mark"])
                 .mapInPandas(cut, schema)
                 .groupBy("share").applyInPandas(sort, SPAN_SCHEMA))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` is the remaining bytes.

    A byte is removed if it lies in 100 bytes that also begin earlier: in a document with a smaller
    doc_id, or before in the same one.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"),
                        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("_mark"),
                        F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("data"))
    size = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shares = 16 + int(size // BYTES_PER_SHARE)
    long_enough = texts.filter(F.octet_length("data") >= LENGTH)
    spans = _known_runs(long_enough.select("_id", "_mark", "data"), shares).checkpoint()
    repeats = (spans.filter(F.col("kind") == REPEATED).unionByName(_sorted_runs(texts, spans, shares))
                    .groupBy("_id", "_mark").agg(F.collect_list(F.struct("start", "n")).alias("spans")))

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["data"], batch["spans"]):
                if spans is None or not len(spans):
                    rows.append((len(text), 0, 0, text))
                    continue
                edges = np.zeros(len(text) + 1, np.int64)
                starts = np.array([s["start"] for s in spans])
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + np.array([s["n"] for s in spans]) + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), n_spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index)
            yield pd.concat([batch[["doc_id"]].astype("Int64"), out], axis=1)

    return (texts.join(repeats, ["_id", "_mark"], "left").select("doc_id", "data", "spans")
                 .mapInPandas(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return remove_repeats(read_documents(spark, source_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
