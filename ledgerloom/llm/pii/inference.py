"""Loopy sum-product belief propagation over chain and skip edges, vectorized across all tokens in a batch.

Arrays have one row per label and one column per token or edge. They store potentials, not log-potentials.
"""

import numpy as np

from ledgerloom.llm.pii.features import Tokens


class BeliefPropagation:
    """Run ``sweeps`` rounds of message passing. Each moves evidence one token along a line and along whole skip chains.

    Args:
        unary: Unary potential of each label for each token.
        chain: Transition potential from one label (row) to the next (column).
        skip: Symmetric pairwise potential between the labels of two mentions.
        unchained_mask: Mask of tokens that have no chain edges.
    """

    def __init__(
        self,
        tokens: Tokens,
        unary: np.ndarray,
        chain: np.ndarray,
        skip: np.ndarray,
        sweeps: int,
        unchained_mask: np.ndarray | bool = False,
    ) -> None:
        self._tokens = tokens
        self._chain = chain
        self._skip = skip
        self._local = unary.copy()
        self._linked = chain_edge_mask(tokens, unchained_mask)
        self._from_left = np.ones_like(unary)
        self._from_right = np.ones_like(unary)
        self._from_earlier = self._from_later = np.ones(
            (len(unary), len(tokens.earlier)), unary.dtype
        )
        chain_starts = np.flatnonzero(~self._linked)
        endpoints = (tokens.earlier, tokens.later)
        earlier_unary, later_unary = (unary[:, indices] for indices in endpoints)
        for _ in range(sweeps):
            left_beliefs, right_beliefs = self._chain_senders()
            self._from_left[:, 1:] = _normalize_columns(chain.T @ left_beliefs)
            self._from_right[:, :-1] = _normalize_columns(chain @ right_beliefs)
            self._from_left[:, chain_starts] = self._from_right[:, chain_starts - 1] = 1
            earlier_beliefs, later_beliefs = (
                unary[:, indices]
                * self._from_left[:, indices]
                * self._from_right[:, indices]
                for indices in endpoints
            )
            self._from_earlier = _propagate_skip_messages(
                skip, earlier_beliefs, *endpoints
            )
            self._from_later = _propagate_skip_messages(
                skip, later_beliefs[:, ::-1], tokens.later[::-1], tokens.earlier[::-1]
            )[:, ::-1]
            # A token is the earlier endpoint of at most one skip edge, and the later endpoint of at most one.
            self._local[:, tokens.earlier] = earlier_unary
            self._local[:, tokens.later] = later_unary * self._from_earlier
            self._local[:, tokens.earlier] *= self._from_later

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities for each token."""
        return _normalize_columns(self._local * self._from_left * self._from_right)

    def chain_counts(self) -> np.ndarray:
        """Return the expected count of each label pair over chain edges."""
        return _expected_pair_counts(
            self._chain,
            *(sender[:, self._linked[1:]] for sender in self._chain_senders()),
        )

    def skip_counts(self) -> np.ndarray:
        """Return the expected count of each label pair over skip edges."""
        return _expected_pair_counts(self._skip, *self._skip_senders())

    def _chain_senders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the beliefs at both endpoints of each chain edge, excluding the messages sent over that edge."""
        return (self._local * self._from_left)[:, :-1], (
            self._local * self._from_right
        )[:, 1:]

    def _skip_senders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the beliefs at both endpoints of each skip edge, excluding the messages sent over that edge."""

        def compute_beliefs(indices: np.ndarray) -> np.ndarray:
            return (
                self._local.take(indices, 1)
                * self._from_left.take(indices, 1)
                * self._from_right.take(indices, 1)
            )

        return (
            compute_beliefs(self._tokens.earlier) / self._from_later,
            compute_beliefs(self._tokens.later) / self._from_earlier,
        )


def chain_edge_mask(tokens: Tokens, unchained_mask: np.ndarray | bool) -> np.ndarray:
    """Return a mask of the tokens that have a chain edge to the previous token."""
    return ~(tokens.opens_line | unchained_mask | np.roll(unchained_mask, 1))


def _propagate_skip_messages(
    skip: np.ndarray, beliefs: np.ndarray, senders: np.ndarray, receivers: np.ndarray
) -> np.ndarray:
    """Compute converged messages along paths of consecutive edges, using a parallel prefix scan of transfer matrices."""
    edges = np.arange(len(senders))
    path_starts = np.maximum.accumulate(edges * (senders != np.roll(receivers, 1)))
    transfers = skip * _normalize_columns(beliefs).T[:, None, :]
    stride = 1
    while len(edges := edges[edges - path_starts[edges] >= stride]):
        products = transfers[edges] @ transfers[edges - stride]
        transfers[edges], stride = (
            products / products.sum(axis=(1, 2), keepdims=True),
            2 * stride,
        )
    return _normalize_columns(transfers.sum(axis=2).T)


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    matrix /= matrix.sum(axis=0)
    return matrix


def _expected_pair_counts(
    potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left = _normalize_columns(left)
    right = _normalize_columns(right)
    return potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)
