"""Static range asymmetric numeral system over token ids, as array operations.

One frequency table serves a whole segment. Its tokens are dealt to independent
blocks, and each block interleaves several coder states, so a numpy operation
advances every state of every block at once. Each block keeps a checkpoint (the
states and word position to start from) and a checksum, and decodes alone.
"""

from __future__ import annotations

import json
import zlib

import numpy as np

MAGIC = b"RANS1\n"
SCALE_BITS = 18  # of the frequency table at least; more for segments with very many distinct ids
LANES = 64
STEPS = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class DamagedSegment(ValueError):
    """A checksum or length of an encoded segment does not hold."""


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The distinct ids, their frequencies, one at least, and the bits these sum to a power of two of."""
    if ids.max() < 1 << 22:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
    else:
        symbols, counts = np.unique(ids, return_counts=True)
    bits = max(SCALE_BITS, int(len(symbols)).bit_length() + 1)
    total = 1 << bits
    scaled = np.maximum(1, counts * total // counts.sum())
    scaled[np.argmax(scaled)] += max(0, total - scaled.sum())
    while (excess := scaled.sum() - total) > 0:
        large = np.argsort(-scaled, kind="stable")[:min(excess, np.count_nonzero(scaled > 1))]
        scaled[large] -= 1
    return symbols.astype("<u4"), scaled.astype("<u4"), bits


def encode(ids: np.ndarray) -> bytes:
    """One self-contained segment that holds ``ids`` (unsigned, 32 bits)."""
    n, size = len(ids), LANES * STEPS
    if not n:
        return _pack({"tokens": 0}, {})
    symbols, freq, scale = frequency_table(ids)
    start = np.cumsum(freq, dtype=np.uint64) - freq
    blocks = -(-n // size)
    at = np.full(blocks * size, np.argmax(freq), dtype=np.int64)  # the rest is filled with the commonest id
    if symbols[-1] < 1 << 22:
        place = np.zeros(int(symbols[-1]) + 1, dtype=np.int32)
        place[symbols] = np.arange(len(symbols))
        at[:n] = place[ids]
    else:
        at[:n] = np.searchsorted(symbols, ids)
    at = at.reshape(blocks, STEPS, LANES).swapaxes(0, 1)
    f, c = freq.astype(np.uint64), start
    state = np.full((blocks, LANES), _LOW)
    spilled = np.zeros((STEPS, blocks, LANES), dtype=bool)
    words = np.zeros((STEPS, blocks, LANES), dtype="<u4")
    shift, bits = np.uint64(63 - scale), np.uint64(scale)
    for step in range(STEPS - 1, -1, -1):
        own, base = f[at[step]], c[at[step]]
        full = state >= own << shift
        spilled[step] = full
        words[step] = state.astype("<u4")
        state = np.where(full, state >> _WORD, state)
        quotient, rest = np.divmod(state, own)
        state = (quotient << bits) + rest + base
    by_block = [words[:, b][spilled[:, b]] for b in range(blocks)]
    return _pack({"tokens": n, "scale_bits": scale}, {
        "symbols": symbols, "frequencies": freq, "states": state.astype("<u8").ravel(),
        "ends": np.cumsum([len(w) for w in by_block], dtype="<u8"),
        "checksums": np.array([zlib.crc32(ids[i:i + size].astype("<u4").tobytes())
                               for i in range(0, n, size)], dtype="<u4"),
        "words": np.concatenate(by_block)})


def decode(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of the blocks from ``first_block`` to before ``last_block``."""
    head, part = _unpack(data)
    n, size = head["tokens"], LANES * STEPS
    if not n:
        return np.zeros(0, dtype="<u4")
    freq = part["frequencies"].astype(np.uint64)
    start = np.cumsum(freq) - freq
    slot = np.repeat(np.arange(len(freq), dtype=np.int32), part["frequencies"])
    chosen = slice(first_block, last_block)
    state = part["states"].reshape(-1, LANES)[chosen].copy()
    ends = part["ends"].astype(np.int64)
    read = np.r_[0, ends][:-1][chosen].copy()
    words = np.r_[part["words"], np.zeros(1, "<u4")].astype(np.uint64)
    found = np.empty((STEPS, len(state), LANES), dtype="<u4")
    mask, bits = np.uint64((1 << head["scale_bits"]) - 1), np.uint64(head["scale_bits"])
    for step in range(STEPS):
        low = state & mask
        at = slot[low.astype(np.int64)]
        found[step] = part["symbols"][at]
        state = freq[at] * (state >> bits) + low - start[at]
        need = state < _LOW
        order = np.cumsum(need, axis=1)
        next_word = words[np.minimum(read[:, None] + order - 1, len(words) - 1)]
        state = np.where(need, state << _WORD | next_word, state)
        read += order[:, -1]
    ids = found.swapaxes(0, 1).ravel()[:n - first_block * size]
    for i, expected in enumerate(part["checksums"][chosen]):
        if zlib.crc32(ids[i * size:(i + 1) * size].tobytes()) != expected:
            raise DamagedSegment(f"block {first_block + i} does not match its checksum")
    return ids


def _pack(head: dict, parts: dict[str, np.ndarray]) -> bytes:
    head = head | {"parts": [[k, v.dtype.str, len(v)] for k, v in parts.items()]}
    text = json.dumps(head).encode()
    return b"".join([MAGIC, len(text).to_bytes(4, "little"), text, *[v.tobytes() for v in parts.values()]])


def _unpack(data: bytes) -> tuple[dict, dict[str, np.ndarray]]:
    if data[:len(MAGIC)] != MAGIC:
        raise DamagedSegment("not a segment of this format")
    at = len(MAGIC) + 4
    length = int.from_bytes(data[at - 4:at], "little")
    head, at, parts = json.loads(data[at:at + length]), at + length, {}
    for name, kind, count in head["parts"]:
        try:
            parts[name] = np.frombuffer(data, dtype=kind, count=count, offset=at)
        except ValueError as e:
            raise DamagedSegment(f"{name} is cut off") from e
        at += parts[name].nbytes
    return head, parts
