"""Token ids of a corpus in compressed binary files.

Documents are tokenized once, their ids counted over the whole corpus, and every id is written with a
canonical Huffman code of at most 16 bits.  A token folder holds two Parquet tables:

``codebook``  token, length: the code, which follows from the lengths alone
``segments``  part, seq: position of the segment in the corpus, which is in ascending doc_id order or in
              the order asked for;
              n_tokens; doc_ids, doc_tokens: little-endian int64 arrays, one entry per document;
              null_ids: little-endian int64 places, within the segment, of documents without an id;
              offsets: little-endian int64 bit offset of every 512th id; payload: the bit string

Each run of 512 ids can be decoded on its own from its offset.  Segments hold whole documents and about
256 thousand ids, so both writing and reading need memory for one segment (or one longer document).

Results for odd input: a null or empty text is only its end id; in doc_id order a null comes first; rows
with equal ids are all written; an empty table gives empty segments and an empty codebook.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.huffman import Codebook, code_lengths
from layerflow.llm.texts import read_documents
from layerflow.session import new_work_dir

END_ID = 2
TOKENS_PER_OFFSET = 512
TOKENS_PER_SEGMENT = 1 << 18
#: Signs around a word that form pieces of their own; an apostrophe may belong to the letters after it.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Distinct words whose ids a worker keeps; beyond it the store starts afresh.
WORDS_KEPT = 1_200_000
SEGMENT_SCHEMA = ("part int, seq int, n_tokens long, doc_ids binary, doc_tokens binary, null_ids binary, "
                  "offsets binary, payload binary")


class WordEncoder:
    """Token ids of texts for a tokenizer that ignores case, splits letters, digits and signs from each
    other and ends every such piece with a token of its own kind (``...</w>``).

    The ids of a text are those of its pieces one after the other, so a word that was met before need not
    be tokenized again, and new words of letters only can be tokenized together and told apart afterwards.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ends_piece = np.zeros(1 << 16, bool)
        self.ends_piece[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit integers."""
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        split, missing = [], set()
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            # special tokens are the one thing in which case matters; bytes.split knows ASCII white space only
            words = (data if b"<|" in data else data.lower()).split()
            ids = list(map(self.known.get, words))
            gaps, at = [], -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                gaps.append(at)
                missing.add(words[at])
            split.append((words, ids, gaps))
        self._learn(missing)
        for words, ids, gaps in split:
            for at in gaps:
                ids[at] = self.known[words[at]]
        return [b"".join(ids) for _, ids, _ in split]

    def _learn(self, words: set[bytes]) -> None:
        stems = {}
        for word in words:
            stem = word.strip(SIGNS)
            letters = stem.decode()
            # a letter whose lower case is two characters brings a sign along, which joins those around the word
            if letters.isalpha() and len(letters.lower()) == len(letters) and b"<|" not in word:
                stems[word] = stem
            else:
                self.known[word] = self._ids(word.decode()).tobytes()
        new = list(set(stems.values()).difference(self.known))
        for start in range(0, len(new), 2000):
            some = new[start:start + 2000]
            ids = self._ids(b" ".join(some).decode())
            ends = (np.flatnonzero(self.ends_piece[ids]) * 2 + 2).tolist()
            if len(ends) == len(some):
                raw = ids.tobytes()
                self.known.update(zip(some, [raw[a:b] for a, b in zip([0, *ends], ends)]))
            else:  # a letter whose lower case has a sign of its own
                self.known.update((w, self._ids(w.decode()).tobytes()) for w in some)
        for word, stem in stems.items():
            if word != stem:
                before, _, after = word.partition(stem)
                self.known[word] = self._sign_ids(before) + self.known[stem] + self._sign_ids(after)

    def _sign_ids(self, signs: bytes) -> bytes:
        if signs not in self.known:
            self.known[signs] = self._ids(signs.decode()).tobytes()
        return self.known[signs]


@cache
def _word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, so that later tasks find its known words."""
    return WordEncoder(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, ids``: each whole text's token ids and the end id, as little-endian 16-bit integers.

    The columns ``keep`` stand between the two.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, a few megabytes
    end = np.array([END_ID], "<u2").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _word_encoder(shared.value)
        for batch in batches:
            texts = batch.pop("text").tolist()
            batch["ids"] = [ids + end for i in range(0, len(texts), 100) for ids in encoder.encode(texts[i:i + 100])]
            yield batch

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep)
    return docs.select("doc_id", *keep, "text").mapInPandas(encode, kept.schema.add("ids", "binary"))


def count_tokens(tokens: DataFrame) -> pd.DataFrame:
    """Occurrences of each id in the corpus: at most one row per entry of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids, "<u2"), minlength=1 << 16) if len(ids) > 1 << 16 else 0
            short = b"".join(x for x in batch["ids"] if len(x) <= 1 << 16)
            total += np.bincount(np.frombuffer(short, "<u2"), minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"token": found, "n": total[found]})

    return (tokens.select("ids").mapInPandas(count, "token int, n long")
                  .groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas())


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, order: Sequence[str] = ("doc_id",)) -> None:
    """Write ``docs``, sorted by the columns ``order``, to the token folder ``folder``, which must not exist yet."""
    spark = docs.sparkSession
    scratch = f"{new_work_dir(spark, 'tokens')}/ids"
    tokenize(docs, tokenizer_path, [c for c in order if c != "doc_id"]).write.option("compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)
    counts = count_tokens(tokens)
    symbols = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(pd.DataFrame({"token": symbols.astype(np.int32), "length": lengths.astype(np.int32)}),
                          "token int, length int").coalesce(1).write.parquet(f"{folder}/codebook")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, part, seq = Codebook(symbols, lengths), TaskContext.get().partitionId(), 0

        def segment(ids: list[bytes], doc_ids: list) -> pd.DataFrame:
            values = np.frombuffer(b"".join(ids), "<u2")
            payload, offsets = book.pack(values, TOKENS_PER_OFFSET)
            known = pd.Series(doc_ids, dtype="Int64")
            return pd.DataFrame({
                "part": [part], "seq": [seq], "n_tokens": [len(values)],
                "doc_ids": [known.fillna(0).to_numpy("<i8").tobytes()],
                "doc_tokens": [np.array([len(x) // 2 for x in ids], "<i8").tobytes()],
                "null_ids": [np.flatnonzero(known.isna()).astype("<i8").tobytes()],
                "offsets": [offsets.astype("<i8").tobytes()], "payload": [payload]})

        ids, doc_ids, size = [], [], 0
        for batch in batches:
            for doc_id, null, coded in zip(batch["doc_id"], batch["no_id"], batch["ids"]):
                ids.append(coded)
                doc_ids.append(None if null else int(doc_id))
                size += len(coded) // 2
                if size >= TOKENS_PER_SEGMENT:
                    yield segment(ids, doc_ids)
                    ids, doc_ids, size, seq = [], [], 0, seq + 1
        if ids:
            yield segment(ids, doc_ids)

    (tokens.repartitionByRange(*order).sortWithinPartitions(*order)
           .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "ids")
           .mapInPandas(encode, SEGMENT_SCHEMA)
           .write.option("compression", "uncompressed").parquet(f"{folder}/segments"))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    """``part, seq, doc_id, _start, n_tokens, ids``: each document's ids and its place in its segment."""
    book = spark.read.parquet(f"{folder}/codebook").orderBy("token").toPandas()  # bounded by the vocabulary
    symbols, lengths = book["token"].to_numpy(np.int64), book["length"].to_numpy(np.uint8)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Codebook(symbols, lengths)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = table.unpack(row.payload, np.frombuffer(row.offsets, "<i8"), row.n_tokens, TOKENS_PER_OFFSET)
                ends = np.cumsum(np.frombuffer(row.doc_tokens, "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = pd.Series(np.frombuffer(row.doc_ids, "<i8")).astype("Int64")
                doc_ids[np.frombuffer(row.null_ids, "<i8")] = pd.NA
                yield pd.DataFrame({"part": row.part, "seq": row.seq, "doc_id": doc_ids, "_start": starts,
                                    "n_tokens": ends - starts,
                                    "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]})

    return (spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")
                 .mapInPandas(decode, "part int, seq int, doc_id long, _start long, n_tokens long, ids binary"))


def _with_start(documents: DataFrame, folder: str) -> DataFrame:
    """Replace the place in the segment by ``start``, the number of ids before the document in the corpus."""
    segments = documents.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
                     .select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_part_start")))
    before = F.col("_part_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    bases = segments.select("part", "seq", "n_tokens").join(parts, "part").select("part", "seq", before.alias("_base"))
    return (documents.join(bases, ["part", "seq"]).withColumn("start", F.col("_base") + F.col("_start"))
                     .drop("part", "seq", "_base", "_start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, start``: each document's ids (little-endian 32-bit) and where they start."""
    return _with_start(_decoded(spark, folder), folder)


def token_digest(docs: DataFrame, tokenizer_path: str | None = None, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Write the documents' token files and describe each document as read back from them."""
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{new_work_dir(spark, 'token-files')}/corpus"
    write_token_files(docs, path, folder, order)
    digests = _decoded(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return _with_start(digests, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_digest(read_documents(spark, source_dir))
