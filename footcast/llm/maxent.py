"""A hashed maximum-entropy model for next-symbol prediction, with a hierarchical softmax (Mikolov et al., 2011).

A symbol is predicted as a path of decisions through a class tree, each a softmax over ``WIDTH`` branches. Each context
feature is hashed together with the current class to select one weight row for the next decision.
The weights are added to log priors derived from symbol frequencies, so zero weights give the unigram model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np

from footcast.llm.arrays import hash_columns, lengths_to_offsets, ranges, run_starts

WIDTH = 32

# Lags of the context symbols in each feature: a bigram, a trigram and two skip-grams.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,), (3,))

LEARNING_RATE = 0.5

_START_PADDING = -1
_BATCH_SIZE = 2048
_HASH_BATCH_SIZE = 8 * _BATCH_SIZE
_CACHED_ROWS = 1024
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))
_STEP_DTYPE = np.dtype(
    [("class", np.uint64), ("prior", np.int32), ("branch", np.int32)]
)
_ONES = np.ones(WIDTH, np.float32)
_MAX_LOGIT = np.float32(60)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Flattened symbols, per-text offsets, and optional per-symbol attributes, each of which adds a bigram feature.
Sequences = tuple[np.ndarray, ...]

# A run of consecutive nodes: (frequency per node, first node, run length).
_Run = tuple[float, int, int]


@dataclass(frozen=True)
class ClassTree:
    """One Huffman tree per symbol group, joined by a top-level Huffman tree. Symbols are numbered before classes.

    Nodes of equal frequency are run-length encoded, so size scales with distinct frequencies rather than symbols.
    ``starts`` holds each run's first node. Adding a run's entry in ``shifts`` to one of its nodes gives that node's
    index in the flattened branches of all classes. ``priors`` holds the branch log probabilities per run of classes.
    """

    n_symbols: int
    starts: np.ndarray
    shifts: np.ndarray
    priors: np.ndarray

    @classmethod
    def from_runs(
        cls, frequencies: np.ndarray, run_lengths: np.ndarray, groups: np.ndarray
    ) -> ClassTree:
        *run_offsets, n_symbols = lengths_to_offsets(run_lengths).tolist()
        shifts, classes, n_nodes = {}, [], n_symbols

        def build_subtree(runs: list[_Run]) -> _Run:
            """Merge the least frequent nodes into classes until one remains. Unused branches pad the first class."""
            nonlocal n_nodes
            heap, pending = sorted(runs), [0.0] * (
                (1 - sum(size for *_, size in runs)) % (WIDTH - 1)
            )
            while pending or len(heap) > 1 or heap[0][2] > 1:
                frequency, first_node, n_remaining = heappop(heap)
                shifts[first_node] = (
                    (n_nodes - n_symbols) * WIDTH + len(pending) - first_node
                )
                while n_remaining >= (free_slots := WIDTH - len(pending)):
                    n_classes = 1 if pending else n_remaining // WIDTH
                    classes.append(pending + [frequency] * free_slots)
                    heappush(heap, (sum(classes[-1]), n_nodes, n_classes))
                    pending, n_remaining, n_nodes = (
                        [],
                        n_remaining - n_classes * free_slots,
                        n_nodes + n_classes,
                    )
                pending += [frequency] * n_remaining
            return heap[0]

        runs_by_group = defaultdict(list)
        for group, run in zip(
            groups.tolist(),
            zip(frequencies.tolist(), run_offsets, run_lengths.tolist()),
        ):
            runs_by_group[group].append(run)
        _, root, _ = build_subtree(
            [build_subtree(runs) for runs in runs_by_group.values()]
        )
        shifts[root] = 0
        branch_frequencies = np.maximum(classes, 1e-30)
        priors = np.log(
            branch_frequencies / branch_frequencies.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        return cls(n_symbols, *map(np.array, zip(*sorted(shifts.items()))), priors)

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each symbol's path offset and length, and the flattened steps as (class, prior row, branch)."""
        levels = []
        symbol_indices = np.arange(len(symbols))
        nodes = symbols
        root = self.starts[-1]
        runs = self.starts.searchsorted(nodes, "right") - 1
        depths = np.empty(len(symbols), np.int64)
        while len(nodes):
            positions = nodes + self.shifts.take(runs)
            classes = positions // WIDTH
            nodes = classes + self.n_symbols
            runs = self.starts.searchsorted(nodes, "right") - 1
            levels.append(
                (
                    symbol_indices,
                    classes,
                    runs - (len(self.starts) - len(self.priors)),
                    positions - classes * WIDTH,
                )
            )
            depths[symbol_indices], non_root = len(levels), np.flatnonzero(
                nodes != root
            )
            symbol_indices = symbol_indices.take(non_root)
            nodes = nodes.take(non_root)
            runs = runs.take(non_root)
        path_offsets = lengths_to_offsets(depths)
        steps = np.empty(path_offsets[-1], _STEP_DTYPE)
        for level, (symbol_indices, *columns) in enumerate(levels):
            positions = path_offsets.take(symbol_indices) + level
            for name, column in zip(_STEP_DTYPE.names, columns):
                steps[name][positions] = column.astype(_STEP_DTYPE[name])
        return path_offsets[:-1], depths, steps


@dataclass(frozen=True)
class MaxentModel:
    """A model with one row of ``weights`` per hash bucket. ``seen`` counts each bucket's occurrences in training."""

    tree: ClassTree
    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def from_frequencies(
        cls,
        frequencies: np.ndarray,
        hash_bits: int,
        run_lengths: np.ndarray | int = 1,
        groups: np.ndarray | int = 0,
    ) -> MaxentModel:
        """Build a unigram model over two or more symbols.

        Each frequency and group applies to ``run_lengths`` consecutive symbols.
        """
        tree = ClassTree.from_runs(
            *np.broadcast_arrays(frequencies, run_lengths, groups)
        )
        return cls(
            tree,
            np.zeros((2**hash_bits, WIDTH), np.float32),
            np.zeros(2**hash_bits, np.float32),
        )

    def aligned(self) -> MaxentModel:
        """Return a copy with cache-line-aligned weight rows, since random row access dominates the runtime."""
        weights = _allocate_aligned_rows(len(self.weights))
        weights[:] = self.weights
        return replace(self, weights=weights)

    def log_probabilities(self, sequences: Sequences) -> np.ndarray:
        """Return the natural log probability of each symbol given the preceding symbols in its text."""
        log_probs = []
        for symbol_indices, features, prior_rows, targets in self._steps(sequences):
            target_odds, normalizers = np.empty((2, len(targets)), np.float32)
            for block, odds, sums in self._odds(features, prior_rows):
                target_odds[block], normalizers[block] = odds.take(targets[block]), sums
            log_probs.append(
                np.bincount(
                    symbol_indices,
                    np.log(np.divide(target_odds, normalizers, dtype=float)),
                )
            )
        return np.concatenate(log_probs)

    def local_update(self, batches: Iterable[Sequences]) -> np.ndarray:
        """Run SGD on a copy. Return the weight deltas scaled by feature count, with the counts as the last column."""
        # Store the local weights in the result buffer so that a task does not hold a third copy.
        update = _allocate_aligned_rows(len(self.weights), WIDTH + 1)
        seen = self.seen.astype(np.int64)
        local_model = replace(
            self,
            weights=update.ravel()[: self.weights.size].reshape(self.weights.shape),
        )
        local_model.weights[:] = self.weights
        packed_rows = local_model.weights.view(_ROW_DTYPE).ravel()
        for _, features, prior_rows, targets in (
            step for sequences in batches for step in self._steps(sequences)
        ):
            gradients = _allocate_aligned_rows(len(targets) + 1)
            gradients[-1] = 0
            for block, odds, normalizers in local_model._odds(features, prior_rows):
                block_view = np.multiply(
                    odds.ravel(),
                    (-1 / normalizers).repeat(WIDTH),
                    out=gradients[block].ravel(),
                )
                block_view[targets[block]] += 1
            rows, row_counts, row_offsets, decisions = _group_decisions_by_row(features)
            seen[rows] = total_counts = seen.take(rows) + row_counts
            # The learning rate decays with feature count. A feature that dominates the batch moves by at most its mean gradient.
            learning_rates = 1 / (
                np.sqrt(total_counts.astype(np.float32) + 4) / LEARNING_RATE
                + row_counts.astype(np.float32)
            )
            for block, sums in _sum_gradients_by_row(
                gradients, row_counts, row_offsets, decisions
            ):
                new_weights = sums.ravel()
                block_view = rows[block]
                new_weights *= learning_rates[block].repeat(WIDTH)
                new_weights += packed_rows.take(block_view).view(np.float32)
                packed_rows.put(block_view, new_weights.view(_ROW_DTYPE))
        counts = (seen - self.seen).astype(np.float32)[:, None]
        # Iterate in reverse so that the wider result rows only overwrite weights that have already been read.
        for start in reversed(range(0, len(counts), _CACHED_ROWS)):
            block = slice(start, start + _CACHED_ROWS)
            update[block] = np.hstack(
                [
                    (local_model.weights[block] - self.weights[block]) * counts[block],
                    counts[block],
                ]
            )
        return update

    def mixed(self, updates: np.ndarray) -> MaxentModel:
        """Return a new model with summed ``local_update`` results applied as a count-weighted mean of the deltas."""
        weights = updates[:, :-1] / np.maximum(updates[:, -1:], 1)
        weights += self.weights
        return replace(self, weights=weights, seen=self.seen + updates[:, -1])

    def _steps(self, sequences: Sequences) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sparse batches of decisions as (symbol indices, feature rows, prior rows, targets).

        A target is the flat index of the correct branch within its ``_odds`` block.
        """
        shift = 65 - len(self.seen).bit_length()
        unique_symbols, inverse = _unique_with_inverse(sequences[0])
        path_offsets, depths, path_steps = self.tree.paths(unique_symbols)
        path_offsets = path_offsets.take(inverse)
        depths = depths.take(inverse)
        positions = np.arange(_BATCH_SIZE * depths.max())
        row_starts = positions % _CACHED_ROWS * WIDTH
        for start, contexts in _iter_context_hashes(sequences):
            batch = slice(start, start + _BATCH_SIZE)
            ends = depths[batch].cumsum()
            symbol_indices = np.bincount(ends)[:-1].cumsum()
            steps = path_steps.take(
                (path_offsets[batch] + depths[batch] - ends).take(symbol_indices)
                + positions[: len(symbol_indices)]
            )
            keys = contexts.take(symbol_indices, axis=1, mode="clip")
            keys ^= steps["class"].copy()
            keys *= _HASH_MULTIPLIER
            keys >>= shift
            yield symbol_indices, keys.view(np.int64), steps["prior"].astype(
                np.intp
            ), row_starts[: len(symbol_indices)] + steps["branch"]

    def _odds(
        self, features: np.ndarray, prior_rows: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice, exponentiated logits, softmax normalizers) for blocks of decisions that fit the CPU cache.

        The logits buffer is reused, so each block overwrites the previous one.
        """
        logits_buffer = _allocate_aligned_rows(_CACHED_ROWS)
        weights_buffer = _allocate_aligned_rows(_CACHED_ROWS)
        for start in range(0, len(prior_rows), _CACHED_ROWS):
            block = slice(start, min(start + _CACHED_ROWS, len(prior_rows)))
            logits = _gather_rows(self.tree.priors, prior_rows[block], logits_buffer)
            for rows in features[:, block]:
                logits += _gather_rows(self.weights, rows, weights_buffer)
            odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
            yield block, odds, odds.dot(_ONES)


def _allocate_aligned_rows(n_rows: int, width: int = WIDTH) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned float32 matrix. With ``WIDTH`` columns, every row is aligned."""
    buffer = np.empty(n_rows * width + WIDTH, np.float32)
    return np.ndarray(
        (n_rows, width), np.float32, buffer, -buffer.ctypes.data % _ROW_DTYPE.itemsize
    )


def _gather_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Copy the given rows to the start of ``out``. Clip mode avoids the extra buffer ``take`` uses by default."""
    return table.take(rows, axis=0, out=out[: len(rows)], mode="clip")


def _unique_with_inverse(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique symbols and the inverse indices that reconstruct the input."""
    sorted_symbols, sort_indices = _sort_with_indices(symbols)
    starts = run_starts(sorted_symbols)
    inverse = np.empty(len(symbols), np.int32)
    inverse[sort_indices] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(symbols))
    )
    return sorted_symbols.take(starts).astype(np.int64), inverse


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, sorted values and their original indices along the last axis.

    Each value and index is packed into a single narrow integer to speed up the sort.
    """
    index_bits = values.shape[-1].bit_length()
    packed = values.astype(
        np.promote_types(
            np.uint32, np.min_scalar_type((int(values.max()) + 1) << index_bits)
        )
    )
    packed <<= index_bits
    packed |= np.arange(values.shape[-1], dtype=packed.dtype)
    packed = packed.ravel()
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def _iter_context_hashes(sequences: Sequences) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and context hashes of each batch of symbols, with one row of hashes per template."""
    symbols, offsets, *attributes = sequences

    def get_lagged(values: np.ndarray, lag: int, chunk_start: int) -> np.ndarray:
        overlap = min(lag, chunk_start)
        lagged = np.roll(
            values[chunk_start - overlap : chunk_start + _HASH_BATCH_SIZE].astype(
                np.int64, copy=False
            ),
            lag,
        )[overlap:]
        pad_indices = (
            offsets + np.arange(-chunk_start, lag - chunk_start)[:, None]
        ).ravel()
        lagged[pad_indices[(pad_indices >= 0) & (pad_indices < len(lagged))]] = (
            _START_PADDING
        )
        return lagged.view(np.uint64)

    templates = [(symbols, template) for template in CONTEXT_TEMPLATES] + [
        (attribute, (1,)) for attribute in attributes
    ]
    for chunk_start in range(0, len(symbols), _HASH_BATCH_SIZE):
        template_columns = (
            [get_lagged(values, lag, chunk_start) for lag in template]
            for values, template in templates
        )
        hashes = np.stack(
            [
                hash_columns(np.array([n]), *columns)
                for n, columns in enumerate(template_columns)
            ]
        )
        for start in range(0, hashes.shape[1], _BATCH_SIZE):
            yield chunk_start + start, hashes[:, start : start + _BATCH_SIZE]


def _group_decisions_by_row(features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group a batch's decisions by weight row, returning (rows, counts, offsets, decisions).

    Rows are distinct and sorted by ascending count. Each offset marks where that row's entries start in ``decisions``,
    which holds the decision index of every occurrence.
    """
    rows, decisions = _sort_with_indices(features)
    bounds = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1], [True]]))
    row_counts = bounds[1:] - bounds[:-1]
    # Most rows are used once, so only the others are sorted.
    is_shared = row_counts > 1
    shared_indices = np.flatnonzero(is_shared)
    order = np.concatenate(
        [
            np.flatnonzero(~is_shared),
            np.sort(row_counts.take(shared_indices) << 32 | shared_indices)
            & (2**32 - 1),
        ]
    )
    row_offsets = bounds.take(order)
    return (
        rows.take(row_offsets).astype(np.intp),
        row_counts.take(order),
        row_offsets,
        decisions,
    )


def _sum_gradients_by_row(
    gradients: np.ndarray,
    row_counts: np.ndarray,
    row_offsets: np.ndarray,
    decisions: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield blocks of the rows from ``_group_decisions_by_row``, with the summed gradients of each row.

    ``gradients`` must end with a row of zeros. It pads rows with similar counts to the same length, so each block is
    summed in one vectorized operation.
    """
    start = int(row_counts.searchsorted(2))
    singleton_decisions = decisions.take(row_offsets[:start]).astype(np.intp)
    for block_start in range(0, start, _CACHED_ROWS):
        block = slice(block_start, min(block_start + _CACHED_ROWS, start))
        yield block, gradients.take(singleton_decisions[block], axis=0)
    while start < len(row_counts):
        min_count = int(row_counts[start])
        block = slice(
            start,
            min(
                int(row_counts.searchsorted(2 * min_count - 1)),
                start + 2 * _CACHED_ROWS // min_count + 1,
            ),
        )
        positions = np.arange(row_counts[block.stop - 1])[:, None]
        gradient_indices = decisions.take(row_offsets[block] + positions, mode="clip")
        gradient_indices[min_count:][positions[min_count:] >= row_counts[block]] = (
            len(gradients) - 1
        )
        yield block, gradients.take(gradient_indices, axis=0).sum(axis=0)
        start = block.stop
