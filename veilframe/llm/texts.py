"""Vectorised word splitting, hashing and slicing of raw UTF-8 text batches within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. `positions` must be sorted."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. `positions` must be sorted."""
        return np.repeat(np.arange(len(self)), self.count(positions))

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_any_of(self, characters: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters)).take(self.data)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of True in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        unaligned = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        return unaligned[starts] & _LOW_BYTE_MASKS.take(np.minimum(lengths, 8))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
        lengths = ends - starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = places(n_blocks) << 3
        values = self.heads(
            starts.repeat(n_blocks) + block_offsets,
            lengths.repeat(n_blocks) - block_offsets,
        )
        mixed = mix(values + (block_offsets.view(np.uint64) + 1) * _GOLDEN_GAMMA)
        return np.add.reduceat(mixed, counts_to_offsets(n_blocks)[:-1]) + lengths.view(
            np.uint64
        )

    def take(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Copy the spans into a new `Texts`, one text per span."""
        lengths = ends - starts
        return Texts(
            self.data.take(starts.repeat(lengths) + places(lengths)),
            counts_to_offsets(lengths),
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        row_offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in group_bounds(row_offsets // target_bytes):
            yield batch.slice(start, end - start)


def slice_batches_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` into small batches without splitting a group."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, SLICE_BYTES // 4):
        last_group_start = np.flatnonzero(changes(batch[key].to_numpy()))[-1]
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def group_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each run of equal keys."""
    return pairwise([*np.flatnonzero(changes(keys)).tolist(), len(keys)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets followed by the total: [2, 3] gives [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group: sizes [2, 3] give [0, 1, 0, 1, 2]."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - offsets[:-1].repeat(counts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one span."""
    depth_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth_deltas[:size]) > 0


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        scaled = hashes[:-step] * _GOLDEN_GAMMA
        scaled ^= scaled >> 29
        hashes = np.add(scaled, hashes[step:], out=scaled)
        current_size += step
    return hashes


def ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word n-gram that does not cross a text boundary."""
    ngram_hashes = window_hashes(hashes, ngram_size)
    ngram_starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[ngram_size - 1 :]
    )
    return ngram_starts, ngram_hashes[ngram_starts]
