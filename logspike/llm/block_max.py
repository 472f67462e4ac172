"""Exact top-k search of sparse vectors in a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are split into blocks, and each posting list stores its maximum weight per block.
These maxima give an upper bound on a query's dot product with any vector in a block. Blocks are
scanned in descending order of upper bound until no remaining block can contain a top-k result.
"""

from typing import NamedTuple

import numpy as np

# Round scores to this many decimals so that equal vectors tie regardless of summation order.
_DECIMALS = 12


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and row. A run is the postings of one term in one block."""

    first_run: np.ndarray
    run_block: np.ndarray
    run_max: np.ndarray
    first_posting: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def build_index(
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    n_terms: int,
    block_size: int = 32,
) -> BlockMaxIndex:
    """Index the positive ``weights`` of a sparse matrix. Similar rows should be adjacent."""
    order = np.lexsort((rows, terms))
    rows = rows[order]
    terms = terms[order]
    weights = weights[order]
    blocks = rows // block_size
    run_starts = np.flatnonzero(
        (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
    )
    return BlockMaxIndex(
        first_run=np.searchsorted(terms[run_starts], np.arange(n_terms + 1)),
        run_block=blocks[run_starts],
        run_max=np.maximum.reduceat(weights, run_starts),
        first_posting=np.append(run_starts, len(rows)),
        rows=rows,
        weights=weights,
    )


def find_nearest_rows(
    index: BlockMaxIndex, terms: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows by positive dot product with the query vector, and their scores.

    Results are sorted by descending score, with ties broken by the lower row index.
    """
    runs, term_of_run = _expand_ranges(
        index.first_run[terms], index.first_run[terms + 1]
    )
    blocks = index.run_block[runs]
    query_weights = weights[term_of_run]
    upper_bounds = np.bincount(blocks, query_weights * index.run_max[runs])
    block_order = np.argsort(-upper_bounds)
    block_ranks = np.argsort(block_order)[blocks]

    top_rows = np.empty(0, np.int64)
    top_scores = np.empty(0)
    scanned_count = 0
    candidate_count = np.count_nonzero(upper_bounds)
    while scanned_count < candidate_count:
        if (
            len(top_scores) == k
            and upper_bounds[block_order[scanned_count]] + 10.0**-_DECIMALS
            < top_scores[-1]
        ):
            break
        batch_mask = (block_ranks >= scanned_count) & (
            block_ranks < 2 * scanned_count + k
        )
        scanned_count = 2 * scanned_count + k
        batch_runs = runs[batch_mask]
        postings, run_of_posting = _expand_ranges(
            index.first_posting[batch_runs], index.first_posting[batch_runs + 1]
        )
        rows, row_of_posting = np.unique(index.rows[postings], return_inverse=True)
        scores = np.bincount(
            row_of_posting,
            query_weights[batch_mask][run_of_posting] * index.weights[postings],
        )
        rows = np.append(top_rows, rows)
        scores = np.append(top_scores, scores.round(_DECIMALS))
        top_indexes = np.lexsort((rows, -scores))[:k]
        top_rows = rows[top_indexes]
        top_scores = scores[top_indexes]
    return top_rows, top_scores


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``[start, end)`` ranges and the range index of each element."""
    lengths = ends - starts
    range_indexes = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indexes)) + (ends - np.cumsum(lengths))[range_indexes],
        range_indexes,
    )
