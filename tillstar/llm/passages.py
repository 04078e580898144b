"""Fingerprints of all fixed-length passages in blocks of text.

A passage's rank is built by doubling: every string of half the length has a fingerprint,
and a passage is the pair of fingerprints at its start and half a length further on.

Neighbouring passages mostly share the smallest half-length fingerprint within them, their
*anchor*.  Equal passages have equal anchors, so a passage whose anchor occurs in one text
only is unique.  A *run* is a stretch of passages with one anchor, short enough for three
half-length fingerprints to describe all its bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 17  # arrays over a block stay in the processor's cache
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(50).integers(0, 2**64, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One fingerprint for two in order."""
    return mix(a * BASE + b)


@functools.cache
def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Block:
    """Runs of passages in a few texts; all arrays but ``halves`` have an entry per run.

    ``text`` numbers the texts as they came, ``at`` is the first byte of a run in its text.
    """

    anchors: np.ndarray
    contents: np.ndarray
    text: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    halves: np.ndarray
    rest: int

    def passages(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, run and first byte of every passage in the chosen runs."""
        run = np.repeat(np.flatnonzero(chosen), self.sizes[chosen])
        within = count_up(self.sizes[chosen])
        place = self.starts[run] + within
        return pair(self.halves[place], self.halves[place + self.rest]), run, self.at[run] + within


def count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of the sizes, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def blocks(texts: Iterable[bytes], length: int) -> Iterator[Block]:
    """The passages of ``length`` bytes in each text; shorter texts have none.

    Long texts are cut into overlapping pieces, so a block stays small.
    """
    waiting: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for at in range(0, max(0, len(text) - length + 1), BLOCK_BYTES):
            piece = text[at : at + BLOCK_BYTES + length - 1]
            waiting.append((number, at, piece))
            size += len(piece)
            if size >= BLOCK_BYTES:
                yield _block(waiting, length)
                waiting, size = [], 0
    if waiting:
        yield _block(waiting, length)


def _block(pieces: list[tuple[int, int, bytes]], length: int) -> Block:
    half = length // 2
    data = np.frombuffer(b"".join(piece for _, _, piece in pieces), np.uint8)
    powers, inverse = (_powers(base, 2 * BLOCK_BYTES + length)[: len(data)] for base in (BASE, INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers)])
    halves = mix((sums[half:] - sums[:-half]) * inverse[: len(data) - half + 1])

    inside = length - half + 1  # half-length strings within a passage
    lowest, reach = halves, 1
    while reach < inside:
        step = min(reach, inside - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    numbers, offsets, lengths = (np.array(column) for column in zip(*((n, at, len(piece)) for n, at, piece in pieces)))
    first = np.cumsum(lengths) - lengths  # of each piece in the joined data
    fresh = np.zeros(len(data), bool)
    fresh[1 : len(lowest)] = lowest[1:] != lowest[:-1]
    fresh[first] = True
    starts = np.flatnonzero(fresh)
    piece = np.searchsorted(first, starts, "right") - 1
    # passages do not go on from one piece to the next
    sizes = np.minimum(np.append(starts[1:], len(data)), (first + lengths)[piece] - length + 1) - starts
    starts, piece, sizes = (values[sizes > 0] for values in (starts, piece, sizes))
    parts = -(-sizes // half)
    within = count_up(parts) * half
    starts, piece, sizes = (np.repeat(values, parts) for values in (starts, piece, sizes))
    starts, sizes = starts + within, np.minimum(sizes - within, half)
    rest = length - half
    last = halves[starts + sizes - 1 + rest]
    return Block(
        anchors=lowest[starts],
        contents=pair(halves[starts], pair(last, sizes.astype(np.uint64))),
        text=numbers[piece],
        at=offsets[piece] + starts - first[piece],
        starts=starts,
        sizes=sizes,
        halves=halves,
        rest=rest,
    )
