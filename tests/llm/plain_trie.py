"""Naive reference implementation of a prefix trie."""

import hashlib
from collections import defaultdict


def build_reference_trie(conversations):
    """Map each prefix to its trie node's statistics and a digest of the conversation IDs that end there.

    ``conversations`` maps each conversation ID to a list of (role, text) turns.
    """
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)
    nodes = {}
    for prefix, ids in ids_by_prefix.items():
        subtree = [prefix]
        for node in subtree:
            subtree += children[node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        nodes[prefix] = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
    return nodes
