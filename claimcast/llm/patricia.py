"""A compressed radix trie that tracks the owner id and count of each byte string."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# (key, smallest id among its occurrences or None if all are null, occurrence count)
Entry = tuple[bytes, int | None, int]

_NODE_BYTES = 320


class _Node:
    __slots__ = ("children", "copies", "label", "owner")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0


class PatriciaTrie:
    """A path-compressed trie with nodes only at branch points and at the ends of keys.

    Attributes:
        size: Approximate memory usage in bytes.
    """

    def __init__(self) -> None:
        self._root = _Node(b"")
        self._spilled_from: bytes | None = None
        self.size = 0

    def accepts(self, key: bytes) -> bool:
        """Return whether ``key`` sorts before all spilled subtrees."""
        return self._spilled_from is None or key < self._spilled_from

    def insert(self, key: bytes, owner: int | None, copies: int) -> None:
        """Add ``copies`` to the count for ``key``, keeping the smallest owner id."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.size += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                suffix_node = child
                child = _Node(child.label[:prefix_len])
                suffix_node.label = suffix_node.label[prefix_len:]
                child.children[suffix_node.label[0]] = suffix_node
                self.size += _NODE_BYTES
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.copies += copies
        if node.owner is None or (owner is not None and owner < node.owner):
            node.owner = owner

    def entries(self) -> Iterator[Entry]:
        """Iterate over the entries in lexicographic byte order."""
        return _iter_entries(b"", self._root)

    def spill(self, keep_bytes: int) -> Iterator[Entry]:
        """Keep about ``keep_bytes`` of the lowest keys (at least one); evict and yield the rest.

        Afterwards :meth:`accepts` rejects keys in the spilled range, so a key is never counted
        both in memory and in the spilled entries.
        """
        stack = [
            (b"", self._root, byte)
            for byte in sorted(self._root.children, reverse=True)
        ]
        self.size, has_entry = 0, self._root.copies > 0
        while stack and not (has_entry and self.size >= keep_bytes):
            prefix, parent, byte = stack.pop()
            node = parent.children[byte]
            self.size += _NODE_BYTES + len(node.label)
            has_entry |= node.copies > 0
            path = prefix + node.label
            stack.extend(
                (path, node, byte) for byte in sorted(node.children, reverse=True)
            )
        for prefix, parent, byte in stack:
            self._spilled_from = prefix + bytes([byte])
            yield from _iter_entries(prefix, parent.children.pop(byte))


def _iter_entries(prefix: bytes, root: _Node) -> Iterator[Entry]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.owner, node.copies
        stack.extend(
            (key, node.children[byte]) for byte in sorted(node.children, reverse=True)
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differs = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    first_mismatch = int(differs.argmax())
    return first_mismatch if differs[first_mismatch] else size
