"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND.

Posting lists are split into blocks aligned on document ID ranges, and each block stores its maximum weight
(Dimopoulos, Nepomnyachiy and Suel, "Optimizing Top-k Document Retrieval Strategies for Block-Max
Indexes"). A range is pruned if its score upper bound is below the threshold. WAND runs on the
remaining ranges, with cursor updates vectorized across queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from quayside.llm.batches import concat_ranges, run_start_mask

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Number of (query, range) cells whose score upper bounds are computed per batch.
_CELLS_PER_BATCH = 1 << 14
# Keeps floating-point rounding from pushing an upper bound below the actual score.
_SCORE_TOLERANCE = 1e-6

Hit = tuple[int, int, float]


def inverse_document_frequency(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class BlockMaxIndex:
    """An inverted index over `docs`, each a non-empty array of term IDs.

    A document's BM25 score for a query is normalized by its score against itself. Scores range from 0 to 1,
    so one threshold works for both short and long documents.
    """

    def __init__(
        self,
        docs: Sequence[np.ndarray],
        idf: np.ndarray,
        mean_length: float,
        block_size: int = 8,
    ):
        self._size = len(docs)
        lengths = np.array([len(doc) for doc in docs])
        doc_ids = np.repeat(np.arange(self._size), lengths)
        self._postings, term_freqs = np.unique(
            np.concatenate(docs) * np.int64(self._size) + doc_ids, return_counts=True
        )
        term_ids, self._entries = np.divmod(self._postings, self._size)
        weights = (
            idf[term_ids]
            * term_freqs
            / (term_freqs + K1 * (1 - B + B * lengths[self._entries] / mean_length))
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]
        starts = np.flatnonzero(run_start_mask(term_ids, self._entries // block_size))
        self._block_offsets = np.append(starts, len(term_ids))
        self._block_max = np.maximum.reduceat(self._weights, starts)
        self._block_range = self._entries[starts] // block_size
        self._n_ranges = -(-self._size // block_size)
        self._first_block = np.searchsorted(term_ids[starts], np.arange(len(idf) + 1))

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[Hit]:
        """Yield every (query ID, document ID, score) with a score of at least `threshold`.

        `query_ids` and `term_ids` are parallel arrays of each query's distinct terms, sorted by query ID.
        """
        batch_size = max(1, _CELLS_PER_BATCH // self._n_ranges)
        for first_query in range(
            0, query_ids[-1] + 1 if len(query_ids) else 0, batch_size
        ):
            batch = slice(
                *np.searchsorted(query_ids, (first_query, first_query + batch_size))
            )
            starts = self._first_block[term_ids[batch]]
            n_blocks = self._first_block[term_ids[batch] + 1] - starts
            blocks = concat_ranges(starts, n_blocks)
            cells = (
                np.repeat((query_ids[batch] - first_query) * self._n_ranges, n_blocks)
                + self._block_range[blocks]
            )
            is_candidate = (
                np.bincount(cells, self._block_max[blocks])
                >= threshold - _SCORE_TOLERANCE
            )[cells]
            for cell, doc_id, score in self._wand(
                cells[is_candidate], blocks[is_candidate], threshold
            ):
                yield first_query + cell // self._n_ranges, doc_id, score

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hit]:
        """Run WAND on each (query, range) cell, with one cursor per block."""
        cursors = self._block_offsets[blocks]
        while len(cells):
            order = np.argsort(
                cells * self._size + self._entries[cursors], kind="stable"
            )
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            doc_ids = self._entries[cursors]
            max_weights = self._block_max[blocks]
            is_cell_start = run_start_mask(cells)
            cell_idx = np.cumsum(is_cell_start) - 1
            starts = np.flatnonzero(is_cell_start)
            # The pivot is the first document at which the cumulative upper bound reaches the threshold.
            bounds = np.cumsum(max_weights)
            bounds -= (bounds - max_weights)[starts][cell_idx]
            pivots = np.minimum.reduceat(
                np.where(bounds >= threshold - _SCORE_TOLERANCE, doc_ids, self._size),
                starts,
            )
            aligned = doc_ids[starts] == pivots
            scores = np.bincount(
                cell_idx, self._weights[cursors] * (doc_ids == pivots[cell_idx])
            )
            hits = aligned & (scores >= threshold)
            yield from zip(
                cells[starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )
            gaps = (pivots + aligned)[cell_idx] - doc_ids
            to_advance = np.flatnonzero(gaps > 0)
            cursors[to_advance] = np.searchsorted(
                self._postings, self._postings[cursors[to_advance]] + gaps[to_advance]
            )
            active = cursors < self._block_offsets[blocks + 1]
            cells = cells[active]
            blocks = blocks[active]
            cursors = cursors[active]
