"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines.

Word sequences of several lengths are compared by 64-bit rolling hashes within each text; the characters
of every repeat after the first occurrence are counted once per length.  A text is dropped when such a
share exceeds its limit, when it has too few words, or when repeated 8-word sequences cover too much of it.

Results for odd input: a null or empty text has no words and fails the base rule; repeated rows are each
reported; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from layerflow.llm.texts import read_documents

MIN_WORDS = 20
#: Largest share of words, in percent, that 8-word sequences found twice or more may cover.
MAX_REPEAT_PERCENT = 30
BASE_LENGTH = 8
#: Published limits for web text: the share of characters within repeated sequences of so many words.
MAX_SEQUENCE_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Likewise, for lines that repeat an earlier line: the share of lines, and of characters within them.
MAX_LINE_SHARE, MAX_LINE_CHAR_SHARE = 0.30, 0.20

REPORT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, repeated_line_share double, repeated_sequence_share double")
BLANKS = " \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a sequence of ``length`` words that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_sequences(codes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ascending ``lengths``: the length, starts of all sequences that occur twice or more, and of
    those with an earlier occurrence.

    A sequence can only repeat where its shorter beginning does, so each length looks at what the
    previous one found.
    """
    n = len(codes)
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, n), out=sums[1:])
        back = _powers(_INVERSE, n)
        starts = np.arange(n)
        for length in lengths:
            starts = starts[starts <= n - length]
            hashes = (sums[starts + length] - sums[starts]) * back[starts]
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            again = np.concatenate([[False], same])[:len(starts)]
            repeated = again | np.concatenate([same, [False]])[:len(starts)]
            later = np.sort(starts[order[again]])
            starts = np.sort(starts[order[repeated]])
            yield length, starts, later


def describe(text: str | None) -> tuple:
    """The columns of the report after ``doc_id`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # ASCII white space only
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, BLANKS))
    n_symbols = sum(map(text.count, "#*$%&|<>"))

    seen, n_lines, n_dup_lines, dup_line_chars = set(), 0, 0, 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            n_lines += 1
            if line in seen:
                n_dup_lines += 1
                dup_line_chars += len(line) - sum(map(line.count, BLANKS))
            seen.add(line)

    codes = np.fromiter(map(hash, words), np.int64, n_words).astype(np.uint64)
    sizes = np.fromiter(map(len, words if text.isascii() else [w.decode() for w in words]), np.int64, n_words)
    n_repeat_words, over, largest = 0, False, 0.0
    for length, repeated, later in repeated_sequences(codes, sorted({*MAX_SEQUENCE_SHARES, BASE_LENGTH})):
        if not len(repeated):
            break
        if length == BASE_LENGTH:
            n_repeat_words = int(_covered(repeated, length, n_words).sum())
        if length in MAX_SEQUENCE_SHARES:
            share = sizes[_covered(later, length, n_words)].sum() / max(word_chars, 1)
            over |= bool(share > MAX_SEQUENCE_SHARES[length])
            largest = max(largest, float(share))

    failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    line_char_share = dup_line_chars / max(word_chars, 1)
    over |= n_dup_lines > MAX_LINE_SHARE * n_lines or line_char_share > MAX_LINE_CHAR_SHARE
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed, not failed and not over,
            line_char_share, largest)


def repetition_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, shares and verdict."""
    names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([describe(t) for t in batch["text"]], columns=names[1:], index=batch.index)
            yield pd.concat([batch[["doc_id"]].astype("Int64"), rows], axis=1)

    return docs.select("doc_id", "text").mapInPandas(rate, REPORT_SCHEMA)


def repetition_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return repetition_rules(read_documents(spark, source_dir))
