"""Top-k retrieval for one query on one index shard, pruned by grouping on term presence masks.

A document's mask has one bit set for each query term it contains. The sum of those terms' maximum
contributions is an upper bound on its score. Distinct masks are scored in descending order of
upper bound, stopping once no remaining mask can reach the current top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from outreach.llm.arrays import lengths_to_offsets

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Limits the number of masks per scoring batch multiplied by the number of query terms.
_BATCH_BITS = 1 << 20


class Hits(NamedTuple):
    """The top documents in rank order, and the number of documents scored to find them."""

    doc_ids: np.ndarray
    scores: np.ndarray
    n_scored: int


class Shard:
    """Concatenated posting lists: term t occurs in `docs[offsets[t]:offsets[t + 1]]`, ascending.

    `docs` holds indices into `doc_ids`, and `impacts` holds each posting's score contribution per
    unit of query weight.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        docs: np.ndarray,
        offsets: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self.doc_ids = doc_ids
        self.docs = docs
        self.offsets = offsets
        self.impacts = impacts
        self.highest = np.maximum.reduceat(impacts, offsets[:-1])
        self.keys = (
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * len(doc_ids)
            + docs
        )

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Hits:
        """Return the top `k` documents with a positive score, breaking ties by ascending id."""
        masks, grouped_docs, group_offsets = self._group_by_mask(terms)
        upper_bounds = _sum_by_mask(masks, weights * self.highest[terms])
        pending = np.argsort(-upper_bounds)
        hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), 0)
        threshold = 1
        batch_size = k
        # Still score masks whose upper bound equals the threshold, since a lower id wins the tie.
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            groups = pending[:batch_size]
            pending = pending[batch_size:]
            sizes = group_offsets[groups + 1] - group_offsets[groups]
            shifts = np.repeat(
                group_offsets[groups] - lengths_to_offsets(sizes)[:-1], sizes
            )
            docs = grouped_docs[shifts + np.arange(len(shifts))]
            scores = self._score(
                docs, np.repeat(masks[groups], sizes, axis=0), terms, weights
            )
            ids = np.concatenate([hits.doc_ids, self.doc_ids[docs]])
            scores = np.concatenate([hits.scores, scores])
            top_k = np.lexsort((ids, -scores))[:k]
            hits = Hits(ids[top_k], scores[top_k], hits.n_scored + len(docs))
            threshold = (
                max(threshold, hits.scores[-1]) if len(top_k) == k else threshold
            )
            batch_size = max(k, min(3 * batch_size, _BATCH_BITS // len(terms)))
        matched = hits.scores > 0
        return Hits(hits.doc_ids[matched], hits.scores[matched], hits.n_scored)

    def _group_by_mask(
        self, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct masks as byte rows, the documents sorted by mask, and group offsets."""
        mask_words = np.zeros((-(-len(terms) // 64), len(self.doc_ids)), "<u8")
        for bit, term in enumerate(terms):
            posting_list = self.docs[self.offsets[term] : self.offsets[term + 1]]
            mask_words[bit // 64][posting_list] |= np.uint64(1 << bit % 64)
        grouped_docs = np.lexsort(mask_words)
        sorted_masks = mask_words.T[grouped_docs]
        boundaries = (
            np.flatnonzero((sorted_masks[1:] ^ sorted_masks[:-1]).any(axis=1)) + 1
        )
        group_offsets = np.concatenate([[0], boundaries, [len(grouped_docs)]])
        return (
            np.ascontiguousarray(sorted_masks[group_offsets[:-1]]).view(np.uint8),
            grouped_docs,
            group_offsets,
        )

    def _score(
        self,
        docs: np.ndarray,
        masks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        rows, bits = np.nonzero(
            np.unpackbits(masks, axis=1, count=len(terms), bitorder="little")
        )
        postings = np.searchsorted(
            self.keys, terms[bits] * len(self.doc_ids) + docs[rows]
        )
        contributions = weights[bits] * self.impacts[postings]
        return np.add.reduceat(
            contributions, np.searchsorted(rows, np.arange(len(docs)))
        )


def _sum_by_mask(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the `values` selected by each mask's set bits, using one lookup table per byte."""
    lookup_tables = (
        np.pad(values, (0, -len(values) % 8)).reshape(-1, 8) @ _BYTE_TO_BITS.T
    )
    return sum(table[byte] for table, byte in zip(lookup_tables, masks.T))
