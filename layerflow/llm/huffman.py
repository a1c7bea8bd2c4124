"""Canonical, length-limited Huffman codes: lengths from counts, vectorized packing and table-driven unpacking."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has 2**MAX_BITS entries.
MAX_BITS = 16


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts, by the package-merge method."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes longer than {max_bits} bits")
    if n <= 1:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.float64)[order]
    packages = np.empty(0)
    from_package = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merged = np.argsort(weights, kind="stable")
        from_package.append(merged >= n)
        weights = weights[merged]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
    lengths = np.zeros(n, np.uint8)
    take = 2 * n - 2
    for flags in reversed(from_package):
        used_packages = int(flags[:take].sum())
        lengths[:take - used_packages] += 1
        take = 2 * used_packages
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in canonical order (by length, then symbol index)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    steps = np.left_shift(np.int64(1), MAX_BITS - lengths[order].astype(np.int64))
    starts = np.cumsum(steps) - steps
    codes = np.empty(len(lengths), np.int64)
    codes[order] = starts >> (MAX_BITS - lengths[order].astype(np.int64))
    return codes


class Codebook:
    """Encoding and decoding tables for the given symbols (token ids) and their code lengths."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        codes = canonical_codes(lengths)
        size = int(symbols.max()) + 1 if len(symbols) else 1
        self.length_of = np.zeros(size, np.int64)
        self.code_of = np.zeros(size, np.int64)
        self.length_of[symbols], self.code_of[symbols] = lengths, codes
        self.symbol_at = np.zeros(1 << MAX_BITS, np.uint32)
        self.length_at = np.ones(1 << MAX_BITS, np.uint8)
        order = np.argsort(codes << (MAX_BITS - lengths.astype(np.int64)), kind="stable")
        spans = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
        filled = int(spans.sum())
        self.symbol_at[:filled] = np.repeat(symbols[order], spans)
        self.length_at[:filled] = np.repeat(lengths[order], spans)

    def pack(self, ids: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The bit string of ``ids`` and the bit offset of every ``every``-th id."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        first, n_bytes = starts >> 3, (int(ends[-1]) + 7 >> 3) + 3 if len(ids) else 3
        # a code of up to 16 bits touches at most three bytes; codes do not overlap, so sums act as "or"
        window = self.code_of[ids] << (24 - lengths - (starts & 7))
        packed = np.zeros(n_bytes, np.float64)
        for k, shift in enumerate((16, 8, 0)):
            packed += np.bincount(first + k, weights=(window >> shift) & 255, minlength=n_bytes)
        return packed.astype(np.uint8).tobytes(), starts[::every].astype(np.int64)

    def unpack(self, payload: bytes, offsets: np.ndarray, n_ids: int, every: int) -> np.ndarray:
        """Decode all blocks side by side, one id of each block per step."""
        data = np.concatenate([np.frombuffer(payload, np.uint8), np.zeros(3, np.uint8)]).astype(np.uint32)
        words = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = offsets.astype(np.int64)
        out = np.empty((every, len(at)), np.uint32)
        last = len(words) - 1
        for step in range(every):
            window = (words[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
            out[step] = self.symbol_at[window]
            at += self.length_at[window]
        return out.T.reshape(-1)[:n_ids]
