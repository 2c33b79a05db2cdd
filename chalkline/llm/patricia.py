"""A compressed radix trie over byte strings that can spill whole subtrees to limit memory usage."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

# Estimated memory overhead per key, excluding the key bytes: two nodes and the value.
_ENTRY_BYTES = 600


@dataclass(slots=True)
class _Node[Value]:
    label: bytes
    size: int = 0
    value: Value | None = None
    children: dict[int, "_Node[Value]"] = field(default_factory=dict)


class PatriciaTrie[Value]:
    """A trie that stores one value per distinct key, combining the values of duplicate keys with ``merge``."""

    def __init__(self, merge: Callable[[Value, Value], Value]):
        self._merge = merge
        self._root: _Node[Value] = _Node(b"")

    @property
    def size(self) -> int:
        """Estimated upper bound on the trie's memory usage, in bytes."""
        return self._root.size

    def insert(self, key: bytes, value: Value) -> None:
        """Insert the value, merging it if the key already exists. Every byte of the key is compared."""
        path, depth = self._walk(key)
        if depth < len(key) and key[depth] in path[-1].children:
            path.append(self._split(path[-1], key, depth))
            depth += len(path[-1].label)
        if depth < len(key):
            path.append(path[-1].children.setdefault(key[depth], _Node(key[depth:])))

        terminal = path[-1]
        if terminal.value is not None:
            terminal.value = self._merge(terminal.value, value)
            return
        terminal.value = value
        for node in path:
            node.size += len(key) + _ENTRY_BYTES

    def spill(self, max_bytes: int, keep: bytes) -> Iterator[tuple[bytes, Value]]:
        """Evict the largest subtrees off the path to ``keep`` until the trie fits in ``max_bytes``, yielding their entries."""
        while self.size > max_bytes:
            path, _ = self._walk(keep)
            candidates = [
                (child.size, level, first_byte)
                for level, (node, next_node) in enumerate(zip(path, [*path[1:], None]))
                for first_byte, child in node.children.items()
                if child is not next_node
            ]
            if not candidates:
                return
            size, level, first_byte = max(candidates)
            ancestors = path[: level + 1]
            for node in ancestors:
                node.size -= size
            yield from _iter_entries(
                ancestors[-1].children.pop(first_byte),
                b"".join(node.label for node in ancestors),
            )

    def entries(self) -> Iterator[tuple[bytes, Value]]:
        """Iterate over all ``(key, value)`` pairs in the trie."""
        return _iter_entries(self._root, b"")

    def _walk(self, key: bytes) -> tuple[list[_Node[Value]], int]:
        """Return the longest path of nodes whose labels form a prefix of the key, and that prefix's length."""
        path, depth = [self._root], 0
        while depth < len(key):
            child = path[-1].children.get(key[depth])
            if child is None or not key.startswith(child.label, depth):
                break
            path.append(child)
            depth += len(child.label)
        return path, depth

    @staticmethod
    def _split(parent: _Node[Value], key: bytes, depth: int) -> _Node[Value]:
        """Split the matching child's label after its common prefix with ``key[depth:]`` and return the new node."""
        child = parent.children[key[depth]]
        label = child.label
        prefix_len = bisect_left(
            range(len(label)),
            True,
            key=lambda i: not key.startswith(label[: i + 1], depth),
        )
        child.label = label[prefix_len:]
        split_node = parent.children[key[depth]] = _Node(
            label[:prefix_len], child.size, None, {label[prefix_len]: child}
        )
        return split_node


def _iter_entries[Value](
    top: _Node[Value], prefix: bytes
) -> Iterator[tuple[bytes, Value]]:
    stack = [(prefix, top)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack.extend((key, child) for child in node.children.values())
