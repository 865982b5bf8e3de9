"""A run-length compressed Burrows-Wheeler transform (BWT) index over the texts of one task.

The BWT of a repetitive collection consists of few runs of equal bytes. The index stores a few
integers per run, including a suffix array sample at the end of the run, but neither the texts nor
the full suffix array (Gagie, Navarro and Prezza, 2020). That is enough to stream matching
statistics (Bannai, Gagie and I, 2020).
"""

from dataclasses import dataclass

import numpy as np

from veilframe.llm.texts import Texts, changes, counts_to_offsets


@dataclass(frozen=True)
class RunLengthIndex:
    """Index over concatenated texts, each followed by a terminator at its position in `ends`.

    For each run, it stores the first row (`heads`), that row's LF mapping (`targets`), the text
    position of the last row (`samples`), the run that LF-maps to just above its target (`above`),
    and the longest common prefix (LCP) length of the two rows at that boundary (`overlaps`).
    """

    ends: np.ndarray
    heads: np.ndarray
    targets: np.ndarray
    samples: np.ndarray
    above: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "RunLengthIndex":
        # Terminators are distinct and sort first, so no match crosses a text boundary.
        terminators = np.arange(len(texts))
        symbols = np.insert(
            texts.data.astype(np.int32) + len(texts), texts.bounds[1:], terminators
        )
        suffix_array = build_suffix_array(symbols)
        bwt = np.maximum(symbols[suffix_array - 1] - len(texts), -1).astype(np.int16)

        heads = np.flatnonzero(changes(bwt))
        run_lengths = np.diff(heads, append=len(symbols))
        symbol_order = np.argsort(bwt[heads], kind="stable")
        lf_targets, prev_runs = np.empty((2, len(heads)), np.int64)
        lf_targets[symbol_order] = counts_to_offsets(run_lengths[symbol_order])[:-1]
        prev_runs[symbol_order] = np.roll(symbol_order, 1)
        # Only the last terminator, cyclically before position 0, sorts directly above a byte's row.
        samples = suffix_array[heads + run_lengths - 1] * (bwt[heads] >= 0)
        lcp_lengths = _common_prefix_lengths(
            symbols, suffix_array[heads] - 1, samples[prev_runs] - 1
        )
        return cls(
            texts.bounds[1:] + terminators,
            heads,
            lf_targets,
            samples,
            prev_runs,
            lcp_lengths,
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each suffix, the match length and position of its lexicographic predecessor.

        A text trivially matches itself, so the nearest other suffix is used instead. All texts are
        traversed backwards through the index together. Within a run the match extends by one byte;
        at a run head it jumps to the sampled end of another run.
        """
        sizes = np.diff(self.ends, prepend=-1) - 1
        rows = np.argsort(-sizes, kind="stable")
        positions = self.ends[rows]
        match_pos = self.ends[rows - 1]
        match_len = np.zeros_like(rows)
        match_lengths, match_positions = np.zeros((2, self.ends[-1] + 1), np.int64)
        for n_active in np.searchsorted(-sizes[rows], -np.arange(sizes.max())):
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            run = np.searchsorted(self.heads, rows, side="right") - 1
            offset_in_run = rows - self.heads[run]
            match_len = np.where(
                offset_in_run, match_len[:n_active] + 1, self.overlaps[run]
            )
            match_pos = (
                np.where(
                    offset_in_run, match_pos[:n_active], self.samples[self.above[run]]
                )
                - 1
            )
            rows = self.targets[run] + offset_in_run
            match_lengths[positions], match_positions[positions] = match_len, match_pos
        return match_lengths, match_positions % len(match_positions)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling. The last symbol must occur only once.

    For faster sorting, each step packs a position and as many ranks as fit into one 64-bit key.
    """
    size = len(symbols)
    prefix_length = 1
    ranks = symbols.astype(np.int64)
    positions = np.arange(size)
    keys = np.empty(size, np.int64)
    position_bits = size.bit_length()
    while True:
        rank_bits = int(ranks.max()).bit_length() or 1
        ranks_per_key = (63 - position_bits) // rank_bits
        keys[:] = ranks
        for offset in range(
            prefix_length, prefix_length * max(ranks_per_key, 2), prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        if ranks_per_key >= 2:
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & (1 << position_bits) - 1
            keys >>= position_bits
        else:
            keys = keys[order := np.argsort(keys)]
        keys[:] = changes(keys)
        if np.cumsum(keys, out=keys)[-1] == size:
            return order
        ranks[order] = keys
        prefix_length *= max(ranks_per_key, 2)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions. Position -1 is the last terminator."""
    lengths, length = np.zeros(len(left), np.int64), 0
    active = np.flatnonzero(left != right)
    while len(
        active := active[
            symbols[left[active] + length] == symbols[right[active] + length]
        ]
    ):
        length += 1
        lengths[active] = length
    return lengths
