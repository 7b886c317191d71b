"""Re-Pair grammars over token ids (Larsson and Moffat, 2000), replacing many pairs per round."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pinpost.llm.batches import lengths_to_offsets, mix64, find_run_offsets
from pinpost.llm.tokens import TOKEN_ID_DTYPE

# A rule is stored as two symbols and a length, so it needs this many uses to save space.
_MIN_PAIR_COUNT = 4
# Each round selects pairs whose count is at least this fraction of the highest count.
_ROUND_FRACTION = 1 / 8
_MIN_GAIN = 0.01
_MAX_SYMBOLS = 2**16


@dataclass(frozen=True, eq=False)
class Grammar:
    """Symbols below ``len(alphabet)`` are terminals for its token ids; the rest index ``rules``."""

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the ids from ``start`` to ``end``, expanding only symbols that overlap them."""
        n_terminals, (lengths, offsets, left, right) = len(self.alphabet), self._tables
        end = offsets[-1] if end is None else min(end, offsets[-1])
        if start >= end:
            return np.empty(0, TOKEN_ID_DTYPE)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        expanded = np.empty(offsets[last] - offsets[first], self.sequence.dtype)
        while len(symbols):
            # A nonterminal is overwritten by its left child in the next iteration.
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols[nonterminal_idx] - n_terminals
            positions = positions[nonterminal_idx]
            symbols = np.concatenate((left[rule_ids], right[rule_ids]))
            positions = np.concatenate(
                (positions, positions + lengths[symbols[: len(rule_ids)]])
            )
        return self.alphabet[expanded[start - offsets[first] : end - offsets[first]]]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        """Decoding tables: symbol lengths, sequence offsets, and rules' left and right children."""
        lengths = np.concatenate((np.ones(len(self.alphabet), np.int64), self.lengths))
        return (
            lengths,
            lengths_to_offsets(lengths[self.sequence]),
            *np.ascontiguousarray(self.rules.T),
        )


def choose_symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return uint16, or uint32 if the alphabet needs more than half of the uint16 range."""
    return np.dtype("<u2" if 2 * alphabet_size <= _MAX_SYMBOLS else "<u4")


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols until the gain is too small or symbols run out."""
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present).astype(TOKEN_ID_DTYPE)
    dtype = choose_symbol_dtype(len(alphabet))
    sequence = _SymbolSequence(
        (np.cumsum(is_present) - 1).astype(dtype).take(token_ids), len(alphabet)
    )
    rules = [np.empty((0, 2), dtype)]

    while (
        n_free_symbols := min(2 ** (8 * dtype.itemsize), 2**24) - len(sequence.lengths)
    ) > 0:
        pair_ids, may_have_more = _select_frequent_pairs(
            sequence.counts, n_free_symbols
        )
        positions, pair_idx = sequence.occurrences(pair_ids)
        is_frequent = np.bincount(pair_idx, minlength=len(pair_ids)) >= _MIN_PAIR_COUNT
        if not is_frequent.any():
            break
        to_replace = np.flatnonzero(is_frequent[pair_idx])
        rules.append(sequence.sides[pair_ids[is_frequent]])
        sequence.replace(
            rules[-1],
            positions[to_replace],
            (np.cumsum(is_frequent) - 1)[pair_idx[to_replace]],
        )
        if not may_have_more and len(to_replace) < _MIN_GAIN * sequence.size:
            break
    lengths = sequence.lengths[len(alphabet) :].astype(TOKEN_ID_DTYPE)
    return Grammar(alphabet, np.concatenate(rules), lengths, sequence.remaining())


def _select_frequent_pairs(
    counts: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, bool]:
    """Return this round's pair ids, rarest first, and whether rarer pairs may still save space."""
    min_count = max(_MIN_PAIR_COUNT, int(counts.max() * _ROUND_FRACTION))
    frequent = np.flatnonzero(counts >= min_count)
    # Break ties by hash. If ranks increased along a passage, only its last pair would be replaced.
    tie_breaker = mix64(frequent.astype(np.uint64))
    return (
        frequent[np.lexsort((tie_breaker, counts[frequent]))][-max_pairs:],
        min_count > _MIN_PAIR_COUNT,
    )


class _SymbolSequence:
    """Symbols at fixed positions, with an index of each pair's ``sides``, ``counts`` and positions.

    A replacement affects only adjacent pairs, so a round reads only the positions of its selected
    pairs. A pair never gains occurrences, and pairs initially too rare to save space share id 0.
    A symbol is stored at both ends of its span, so its length locates either neighbour.
    """

    def __init__(self, symbols: np.ndarray, n_terminals: int):
        self.size = len(symbols)
        self.lengths = np.ones(n_terminals, np.intp)
        self.sides = np.zeros((1, 2), symbols.dtype)
        self.counts = np.zeros(1, np.int64)
        self._symbols, self._is_first = symbols, np.ones(self.size, bool)
        self._pair_at = np.zeros(self.size, np.int32)
        # Positions grouped by pair. Each replacement creates at most two new pairs.
        self._listed = np.empty(3 * self.size, np.int32)
        self._bounds = np.zeros(2, np.int64)
        self._add_pairs(
            np.arange(self.size - 1, dtype=np.int32), symbols[:-1], symbols[1:]
        )

    def remaining(self) -> np.ndarray:
        return self._symbols.compress(self._is_first)

    def occurrences(self, pair_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted positions of non-overlapping occurrences and their indices in ``pair_ids``.

        Where occurrences overlap, the pair listed later in ``pair_ids`` takes precedence.
        """
        starts = self._bounds[pair_ids]
        candidates = self._listed.take(
            _concat_ranges(starts, self._bounds[pair_ids + 1] - starts)
        )
        positions = np.sort(candidates).astype(np.intp)
        rank_by_pair = np.zeros(len(self.counts), np.int32)
        rank_by_pair[pair_ids] = np.arange(1, len(pair_ids) + 1)
        ranks = rank_by_pair.take(self._pair_at.take(positions))
        # Drop stale and duplicate entries, since a position stays indexed under its former pairs.
        is_current = ranks > 0
        is_current[1:] &= positions[1:] != positions[:-1]
        current = np.flatnonzero(is_current)
        positions = positions.take(current)
        ranks = ranks.take(current)
        left_lengths = self.lengths[self.sides[pair_ids, 0]]
        overlaps = left_lengths.take(ranks[:-1] - 1) == np.diff(positions)

        # In a run of one symbol, drop every second pair because it overlaps the previous one.
        self_overlaps = np.flatnonzero(overlaps & (ranks[:-1] == ranks[1:]))
        run_offsets = find_run_offsets(self_overlaps - np.arange(len(self_overlaps)))
        idx_in_run = np.arange(len(self_overlaps)) - np.repeat(
            run_offsets[:-1], np.diff(run_offsets)
        )
        ranks[self_overlaps[idx_in_run % 2 == 0] + 1] = 0

        is_selected = ranks > 0
        is_selected[:-1] &= ~overlaps | (ranks[:-1] > ranks[1:])
        is_selected[1:] &= ~overlaps | (ranks[1:] > ranks[:-1])
        selected = np.flatnonzero(is_selected)
        return positions[selected], ranks[selected].astype(np.intp) - 1

    def replace(
        self, rules: np.ndarray, positions: np.ndarray, rule_idx: np.ndarray
    ) -> None:
        """Add a symbol per rule and apply ``rules[rule_idx]`` at non-overlapping ``positions``."""
        symbols = (len(self.lengths) + rule_idx).astype(self._symbols.dtype)
        child_lengths = self.lengths[rules]
        self.lengths = np.concatenate((self.lengths, child_lengths.sum(axis=1)))
        right_starts = positions + child_lengths[:, 0].take(rule_idx)
        ends = positions + child_lengths.sum(axis=1).take(rule_idx)
        # When two replacements are adjacent, the first one handles the pair between them.
        non_adjacent = np.flatnonzero(positions > np.append(0, ends[:-1]))
        prev_symbols = self._symbols.take(positions[non_adjacent] - 1)
        prev_starts = positions[non_adjacent] - self.lengths.take(prev_symbols)
        invalidated = np.concatenate((prev_starts, positions, right_starts))
        self.counts[1:] -= np.bincount(
            self._pair_at.take(invalidated), minlength=len(self.counts)
        )[1:]
        self._pair_at[invalidated] = 0

        self._symbols[positions] = self._symbols[ends - 1] = symbols
        self._is_first[right_starts] = False
        self.size -= len(positions)
        with_successor = slice(len(positions) - (ends[-1] == len(self._symbols)))
        self._add_pairs(
            np.concatenate((prev_starts, positions[with_successor])),
            np.concatenate((prev_symbols, symbols[with_successor])),
            np.concatenate(
                (symbols[non_adjacent], self._symbols.take(ends[with_successor]))
            ),
        )

    def _add_pairs(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> None:
        """Assign ids to the pairs at ``positions`` and index them. Every pair must be new."""
        bits = int(right.max(initial=0)).bit_length()
        keys = left.astype(np.int64)
        keys <<= bits
        keys |= right
        keys, positions = _sort_by_key(keys, positions)
        offsets = find_run_offsets(keys)
        frequent = np.flatnonzero(np.diff(offsets) >= _MIN_PAIR_COUNT)
        starts = offsets[frequent]
        counts = offsets[frequent + 1] - offsets[frequent]
        keys = keys[starts]
        positions = positions.take(_concat_ranges(starts, counts))

        pair_ids = len(self.counts) + np.arange(len(counts), dtype=np.int32)
        self._pair_at[positions] = np.repeat(pair_ids, counts)
        self._listed[self._bounds[-1] :][: len(positions)] = positions
        self._bounds = np.concatenate(
            (self._bounds, self._bounds[-1] + np.cumsum(counts))
        )
        pair_symbols = np.stack((keys >> bits, keys & (2**bits - 1)), axis=1).astype(
            self.sides.dtype
        )
        self.sides = np.concatenate((self.sides, pair_symbols))
        self.counts = np.concatenate((self.counts, counts))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = lengths_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both arrays sorted by key. May overwrite ``keys``.

    Each key and position are packed into one integer when they fit, which sorts much faster.
    """
    bits = int(positions.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    keys <<= bits
    keys |= positions
    keys.sort()
    positions = keys & (2**bits - 1)
    keys >>= bits
    return keys, positions
