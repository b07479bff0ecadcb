"""Pure Python reference implementation of the conversation trie."""

import hashlib
from collections import defaultdict


def nodes(conversations):
    """Yield one tuple per prefix.

    The fields are the minimum conversation ID, depth, parent's minimum ID, conversation count, child count,
    leaf count, bytes saved, and a digest of the IDs of the conversations that end at the prefix.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_bytes[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(
                prefix[-1][1].encode()
            )
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_bytes[prefix[:-1]] += saved_bytes[prefix]
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        stats = child_counts[prefix], leaf_counts[prefix], saved_bytes[prefix]
        yield ids[0], len(prefix), parent_id, len(ids), *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()
