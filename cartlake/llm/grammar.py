"""Re-Pair grammar compression of integer sequences (Larsson and Moffat, 2000), with random access."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from cartlake.llm.arrays import lengths_to_offsets, run_start_mask

# A rule stores three numbers, so it only saves space when used at least four times.
MIN_USES = 4
_MIN_GAIN = 0.005
_HEADER = np.dtype([("count", "<u8"), ("bits", "u1")])


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols, with the rules that expand it.

    The lowest symbols map to the ids in ``terminals``. Every other symbol is a rule that produces
    the symbols ``left`` and ``right`` and fully expands to ``lengths`` ids.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
        """Build a grammar by repeatedly replacing frequent symbol pairs with rules until the gain is negligible.

        Each pass replaces many pairs at once: every occurrence that is more frequent than its two
        overlapping pairs, and so would be replaced before them in most-frequent-first order.
        """
        present = np.bincount(ids) > 0
        terminals = np.flatnonzero(present)
        sequence = (np.cumsum(present) - 1).astype(np.uint32)[ids]
        left = np.empty(0, np.uint32)
        right = np.empty(0, np.uint32)
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > min_uses:
            positions, use_counts = _frequent_pairs(sequence, len(lengths), min_uses)
            first_positions = positions[lengths_to_offsets(use_counts)[:-1]]
            new_left = sequence[first_positions]
            new_right = sequence[first_positions + 1]
            sequence[positions] = np.repeat(
                np.arange(len(use_counts), dtype=np.uint32) + len(lengths), use_counts
            )
            sequence = np.delete(sequence, positions + 1)
            left = np.append(left, new_left)
            right = np.append(right, new_right)
            lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
            if len(positions) <= _MIN_GAIN * len(sequence):
                break
        return cls(terminals, left, right, lengths[len(terminals) :], sequence)

    @classmethod
    def unpacked(cls, packed: dict[str, bytes]) -> Grammar:
        """Deserialize the output of :meth:`packed`, ignoring extra keys."""
        return cls(*[unpack(packed[field.name]) for field in fields(cls)])

    def packed(self) -> dict[str, bytes]:
        """Serialize each array with :func:`pack`, keyed by field name."""
        return {name: pack(values) for name, values in vars(self).items()}

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, expanding only the rules that overlap the range."""
        num_terminals = len(self.terminals)
        lengths = np.append(np.ones(num_terminals, np.int64), self.lengths)
        bounds = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        end = bounds[-1] if end is None else min(end, bounds[-1])
        ids = np.empty(max(end - start, 0), np.uint32)
        symbols = self.sequence.astype(np.int64)
        positions = bounds[:-1] - start
        while len(symbols):
            if len(ids) < bounds[-1]:
                overlaps = (positions < len(ids)) & (positions + lengths[symbols] > 0)
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            terminal_idx = np.flatnonzero(symbols < num_terminals)
            rule_idx = np.flatnonzero(symbols >= num_terminals)
            ids[positions[terminal_idx]] = self.terminals[symbols[terminal_idx]]
            rules = symbols[rule_idx] - num_terminals
            positions = positions[rule_idx]
            left = self.left[rules].astype(np.int64)
            symbols = np.append(left, self.right[rules])
            positions = np.append(positions, positions + lengths[left])
        return ids


def pack(values: np.ndarray) -> bytes:
    """Bit-pack unsigned 32-bit integers using the bit width of the largest value.

    The header holds the count (8 bytes, little-endian) and the bit width (1 byte). It is followed by one
    byte plane per whole byte, least significant first, and then one bit plane per remaining bit.
    """
    bit_width = int(values.max(initial=0)).bit_length()
    aligned_bits = bit_width - bit_width % 8
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, aligned_bits, 8)]
    planes += [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(aligned_bits, bit_width)
    ]
    return b"".join(
        part.tobytes()
        for part in (np.array((len(values), bit_width), _HEADER), *planes)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode an array serialized by :func:`pack`."""
    count, bit_width = np.frombuffer(packed, _HEADER, 1)[0].tolist()
    remaining = np.frombuffer(packed, np.uint8)[_HEADER.itemsize :]
    values = np.zeros(count, np.uint32)
    aligned_bits = bit_width - bit_width % 8
    for shift in range(0, aligned_bits, 8):
        plane, remaining = np.split(remaining, [count])
        values |= plane.astype(np.uint32) << shift
    for shift in range(aligned_bits, bit_width):
        plane, remaining = np.split(remaining, [-(-count // 8)])
        values |= np.unpackbits(plane, count=count).astype(np.uint32) << shift
    return values


def _frequent_pairs(
    sequence: np.ndarray, num_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping positions to replace in one pass, grouped by pair, and the size of each group."""
    positions, pairs = _sorted_pairs(sequence, num_symbols)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    counts = np.diff(run_starts, append=len(pairs))
    frequent = np.flatnonzero(counts >= min_uses)
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = 2 * np.arange(
        1, len(frequent) + 1
    )
    padded_priority = np.zeros(len(pairs) + 2, np.int32)
    priority = padded_priority[1:-1]
    priority[positions] = np.repeat(ranks, counts)
    # All pairs in a run of one symbol have equal rank; the lowest bit breaks ties to select alternate pairs.
    priority[::2] |= 1
    is_local_max = (
        (priority > padded_priority[:-2])
        & (priority > padded_priority[2:])
        & (priority > 1)
    )[positions]
    selected = np.flatnonzero(is_local_max)
    use_counts = np.diff(
        np.flatnonzero(run_start_mask(pairs[selected])), append=len(selected)
    )
    return (
        positions[selected[np.repeat(use_counts >= min_uses, use_counts)]],
        use_counts[use_counts >= min_uses],
    )


def _sorted_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sequence[:-1].astype(np.int64)
    pairs *= num_symbols
    pairs += sequence[1:]
    position_bits = len(pairs).bit_length()
    if (num_symbols**2).bit_length() + position_bits > 63:
        positions = np.argsort(pairs, kind="stable")
        return positions, pairs[positions]
    # Sorting values is several times faster than argsort, so pack the position into the low bits.
    pairs <<= position_bits
    pairs |= np.arange(len(pairs))
    pairs.sort()
    return pairs & ((1 << position_bits) - 1), pairs >> position_bits
