"""The Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007) for top-k retrieval.

Scoring a document looks it up in every impact-ordered posting list and marks its positions as seen.
A list's *best position* is the end of its contiguous prefix of seen positions. The impacts there
are an upper bound for any unseen document, and are no higher than those at the last sorted access,
so the search terminates earlier than the threshold algorithm. Sorted access resumes directly after
the best positions, and no document is scored twice.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabtrace.llm.blocks import lengths_to_offsets, concat_ranges

# Number of postings read from each list in the first pass; grows by 50% with each later pass.
_INITIAL_STRIDE = 4
# Limits memory use for queries with very many terms.
_LOOKUP_BATCH_SIZE = 1 << 18


class Ranking(NamedTuple):
    """The top documents in rank order, their scores, and the number of documents scored."""

    docs: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Posting lists for `n_terms` terms, sorted by descending impact (must be below 2**31)."""

    def __init__(
        self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int
    ):
        impact_order = np.argsort((terms << 31) - impacts)
        self._n_terms = n_terms
        self._bounds = lengths_to_offsets(np.bincount(terms, minlength=n_terms))
        self._docs = docs[impact_order]
        # A trailing zero-impact sentinel represents a document that is missing from a list.
        self._impacts = np.append(impacts[impact_order], 0)
        keys = np.append(
            self._docs * n_terms + terms[impact_order], np.iinfo(np.int64).max
        )
        self._places = np.argsort(keys)
        self._keys = keys[self._places]

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> Ranking:
        """Return the top `k` documents by weighted impact sum, breaking ties by document number.

        Scores below `min_score` (for example, the k-th score from other lists) are excluded.
        The threshold must fall strictly below the k-th score, because an unseen document with an
        equal score might have a lower number.
        """
        has_postings = self._bounds[terms] < self._bounds[terms + 1]
        terms = terms[has_postings]
        weights = weights[has_postings]
        cursors = self._bounds[terms]
        ends = self._bounds[terms + 1]
        seen_buffer = bytearray(len(self._impacts))
        seen = np.frombuffer(seen_buffer, bool)
        docs = scores = np.empty(0, np.int64)
        n_scored, stride = 0, _INITIAL_STRIDE
        while (cursors < ends).any():
            scanned = concat_ranges(cursors, np.minimum(ends - cursors, stride))
            new_docs = np.unique(self._docs[scanned[~seen[scanned]]])
            docs = np.append(docs, new_docs)
            score_batches = [scores]
            for positions in self._locate(new_docs, terms):
                seen[positions] = True
                score_batches.append(self._impacts[positions] @ weights)
            scores = np.concatenate(score_batches)
            top_k = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[top_k], scores[top_k]
            n_scored = n_scored + len(new_docs)
            stride = stride + stride // 2

            ranges = zip(cursors.tolist(), ends.tolist())
            first_unseen = np.array(
                [seen_buffer.find(0, start, end) for start, end in ranges]
            )
            cursors = np.where(first_unseen < 0, ends, first_unseen)
            threshold = (self._impacts[cursors - 1] * (first_unseen >= 0)) @ weights
            if len(docs) == k:
                min_score = max(min_score, scores[-1])
            if threshold < min_score:
                break
        return Ranking(docs[scores >= min_score], scores[scores >= min_score], n_scored)

    def _locate(self, docs: np.ndarray, terms: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each document's position in each term's posting list, in batches of documents."""
        batch_size = _LOOKUP_BATCH_SIZE // len(terms) + 1
        for start in range(0, len(docs), batch_size):
            lookup_keys = docs[start : start + batch_size, None] * self._n_terms + terms
            idx = np.searchsorted(self._keys, lookup_keys)
            yield np.where(
                self._keys[idx] == lookup_keys, self._places[idx], len(self._docs)
            )
