"""SentencePiece encoding and decoding: texts to the piece ids of a byte-pair model, and back.

Encoding works on many words at once.  Their characters lie in one flat array; in each round every word
finds its best pair of neighbours, all places of that pair merge from the left, and words without a pair
left are taken out.  The ids are those of the sentencepiece library for models that keep the text as it is,
put a blank before it, and spell unknown characters as bytes; other models are refused.

A blank opens a word, since no piece holds a blank after another character.  So each distinct word is
encoded once and looked up afterwards.

Results for odd input: a null or empty text has only its begin and end ids and decodes to an empty text;
repeated rows are each reported; very long texts and words are encoded whole; an empty table gives an empty
result; further columns of the documents, whatever their names, are neither read nor returned.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from layerflow.llm.texts import read_documents

BLANK = "▁"
NO_RANK = np.iinfo(np.int64).max
#: Characters that are encoded in one go; a longer word is encoded alone.
CHARS_AT_ONCE = 1 << 19
#: Characters of distinct words whose ids a worker keeps; beyond it the store starts afresh.
CHARS_KEPT = 8_000_000
REPORT_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted value, its place in the sorted ``keys`` and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PieceCodec:
    """Encodes and decodes with the vocabulary of one model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        vocabulary = SentencePieceProcessor(model_proto=model)
        if vocabulary.encode("²  a ", out_type=str)[-2:] != [BLANK + "a", BLANK] or vocabulary.is_unknown(
                vocabulary.piece_to_id("<0x00>")):
            raise ValueError("the model changes texts before encoding or has no byte pieces")
        self.begin, self.end = [vocabulary.bos_id()], [vocabulary.eos_id()]
        size = vocabulary.vocab_size()
        names = [vocabulary.id_to_piece(i) for i in range(size)]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) for i in range(size)]
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.bytes_of = [bytes([byte_of[i]]) if i in byte_of else b"" if vocabulary.is_control(i)
                         else " ⁇ ".encode() if vocabulary.is_unknown(i)
                         else names[i].replace(BLANK, " ").encode() for i in range(size)]
        pieces = {names[i]: i for i in range(size) if not special[i] and i not in byte_of}
        self.open_words = {i for p, i in pieces.items() if p.startswith(BLANK)}
        self._index_pairs(pieces, {p: -vocabulary.get_score(i) for p, i in pieces.items()}, size)
        self.known: dict[str, bytes] = {}
        self.chars_known = 0

    def _index_pairs(self, pieces: dict[str, int], rank: dict[str, float], size: int) -> None:
        """Which neighbours merge, how early, and into what.  Pieces of blanks only are left to ``_blanks``."""
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the model has pieces that cross a word's beginning")
        chars = sorted({c for p in pieces for c in p})
        symbols = {**{c: size + i for i, c in enumerate(chars)}, **pieces}
        self.symbol_of = np.arange(size + len(chars), size + len(chars) + 0x110000)  # characters in no piece
        self.symbol_of[[ord(c) for c in chars]] = [symbols[c] for c in chars]
        self.size, self.chars, self.base = size, chars, size + len(chars)
        self.blank_pieces = {len(p): i for p, i in pieces.items() if not p.strip(BLANK)}

        merged = sorted((p for p in pieces if len(p) > 1 and p.strip(BLANK)), key=rank.__getitem__)
        order = {p: i for i, p in enumerate(merged)}
        if len({rank[p] for p in merged}) < len(merged):
            raise ValueError("the model has pieces of equal rank")
        pairs, eager = {}, set()
        for piece in merged:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] << 32 | symbols[right]] = order[piece]
                    eager |= {part for part in (left, right) if order.get(part, -1) > order[piece]}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.result = np.array([pieces[p] for p in merged], np.int64)
        #: Pieces that can go on merging before their other places do: these merge one at a time.
        self.one_by_one = np.array([p in eager for p in merged])
        self.neighbours = np.array(sorted({ord(a) << 32 | ord(b) for p in merged for a, b in zip(p, p[1:])}), np.int64)
        alone = "".join(re.escape(chr(c)) for c in range(32) if chr(c) not in chars)
        self.words = re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, found = _find(self.pair_keys, left << 32 | right)
        return np.where(found, self.pair_ranks[at], NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the characters of each word until no pair is left.

        Returns the symbols of all words and the place of each one's first character.  Characters that stand
        beside each other in no piece part a word into spans that cannot affect one another.
        """
        codes = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le"), "<u4").astype(np.int64)
        places, symbols = np.arange(len(codes)), self.symbol_of[codes]
        joined = _find(self.neighbours, codes[:-1] << 32 | codes[1:])[1]
        joined[np.cumsum([len(w) for w in words[:-1]], dtype=np.int64) - 1] = False
        span = np.concatenate([[0], np.cumsum(~joined)])
        ranks = np.full(len(codes), NO_RANK)
        ranks[:-1][joined] = self._ranks(symbols[:-1][joined], symbols[1:][joined])
        done = []
        while True:
            first = np.flatnonzero(np.concatenate([[True], span[1:] != span[:-1]]))
            best = np.minimum.reduceat(ranks, first)
            lengths = np.diff(np.append(first, len(span)))
            best = np.repeat(best, lengths)
            active = best < NO_RANK
            if not active.all():
                done.append((symbols[~active], places[~active]))
                symbols, places, span, ranks, best = (x[active] for x in (symbols, places, span, ranks, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == best)
            new_run = np.concatenate([[True], np.diff(hits) > 1])
            run_start = hits[new_run][np.cumsum(new_run) - 1]
            taken = (hits - run_start) % 2 == 0
            single = self.one_by_one[best[hits]]
            if single.any():
                taken &= ~single | np.concatenate([[True], span[hits[1:]] != span[hits[:-1]]])
            hits = hits[taken]
            symbols[hits] = self.result[best[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            symbols, places, span, ranks, changed = (x[keep] for x in (symbols, places, span, ranks, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            inner = at[at < len(symbols) - 1]
            inner = inner[span[inner] == span[inner + 1]]
            ranks[at] = NO_RANK
            ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        symbols, places = map(np.concatenate, zip(*done))
        order = np.argsort(places)
        return symbols[order], places[order]

    @cache
    def _blanks(self, n: int) -> tuple[int, ...]:
        """Sizes of the pieces that ``n`` blanks in a row merge into: the leftmost two that fit, again and again."""
        sizes = [1] * n
        at = 0
        while at < len(sizes) - 1:
            if sizes[at] + sizes[at + 1] in self.blank_pieces:
                sizes[at:at + 2] = [sizes[at] + sizes[at + 1]]
                at = 0
            else:
                at += 1
        return tuple(sizes)

    def _blank_ids(self, n: int) -> list[int]:
        longest = max(self.blank_pieces)
        full, rest = divmod(n, longest)
        return [self.blank_pieces[longest]] * full + [self.blank_pieces[k] for k in self._blanks(rest)]

    def _spell(self, symbols: list[int]) -> list[int]:
        """Piece ids of merged symbols: blanks in a row come together, unknown characters become bytes."""
        blank = int(self.symbol_of[ord(BLANK)])
        ids, at = [], 0
        while at < len(symbols):
            symbol, end = symbols[at], at + 1
            if symbol == blank:
                while end < len(symbols) and symbols[end] == blank:
                    end += 1
                ids += self._blank_ids(end - at)
            elif symbol < self.size:
                ids.append(symbol)
            else:
                char = self.chars[symbol - self.size] if symbol < self.base else chr(symbol - self.base)
                ids += [self.byte_ids[b] for b in char.encode()]
            at = end
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and keep their ids."""
        symbols, places = self.merge(words)
        ends = np.searchsorted(places, np.cumsum([len(w) for w in words])).tolist()
        blank = int(self.symbol_of[ord(BLANK)])
        odd = np.concatenate([[0], np.cumsum((symbols >= self.size) | (symbols == blank))])[[0, *ends]].tolist()
        raw = symbols.astype("<u4").tobytes()
        start = 0
        for i, (word, end) in enumerate(zip(words, ends)):
            self.known[word] = (raw[4 * start:4 * end] if odd[i] == odd[i + 1]
                                else np.array(self._spell(symbols[start:end].tolist()), "<u4").tobytes())
            start = end

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text, with begin and end ids, as little-endian unsigned 32-bit integers."""
        if self.chars_known > CHARS_KEPT:
            self.known, self.chars_known = {}, 0
        split = [self.words.findall(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
        some, size = [], 0
        for word in {w for words in split for w in words}.difference(self.known):
            some.append(word)
            size += len(word)
            if size > CHARS_AT_ONCE:
                self._learn(some)
                self.chars_known += size
                some, size = [], 0
        if some:
            self._learn(some)
            self.chars_known += size
        begin, end = (np.array(x, "<u4").tobytes() for x in (self.begin, self.end))
        return [begin + b"".join(map(self.known.__getitem__, words)) + end for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids.  Control ids have none; each byte that is not valid UTF-8 gives U+FFFD."""
        ids = ids.tolist()
        data = memoryview(b"".join(map(self.bytes_of.__getitem__, ids)))
        first = next((i for i in ids if self.bytes_of[i]), None)
        if first in self.open_words:
            data = data[1:]  # the blank that encoding put there
        text = []
        while data:
            try:
                text.append(str(data, "utf-8"))
                break
            except UnicodeDecodeError as err:
                text += [str(data[:err.start], "utf-8"), "\ufffd"]
                data = data[err.start + 1:]
        return "".join(text)


@cache
def _codec(model: bytes) -> PieceCodec:
    """One codec for each worker process, so that later tasks find its known words."""
    return PieceCodec(model)


def piece_digest(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Each document's number of ids, and hashes of the ids and of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, unless a path is given.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, under a megabyte

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 100):
                for ids in codec.encode(batch["text"].iloc[start:start + 100]):
                    text = codec.decode(np.frombuffer(ids, "<u4"))
                    rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=batch.index)
            yield pd.concat([batch[["doc_id"]].astype("Int64"), out], axis=1)

    return docs.select("doc_id", "text").mapInPandas(digest, REPORT_SCHEMA)


def piece_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return piece_digest(read_documents(spark, source_dir))
