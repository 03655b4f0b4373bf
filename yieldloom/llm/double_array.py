"""A double-array trie of byte strings (Aoe, 1989) with vectorized search from multiple start positions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT = 0
_NONE = -1
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArray:
    """A trie in which node ``n`` has a child at ``base[n] + byte`` if ``check[base[n] + byte] == n``."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        """Build a trie from ``entries``. Keys must be non-empty and values non-negative."""
        bases, parents, values = {}, {}, {}
        occupied = bytearray([True])
        queue = [(_ROOT, 0, sorted(entries))]
        first_free = _ALPHABET_SIZE
        for node, depth, keys in queue:
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            occupied.extend(
                bytes(max(0, occupied.rfind(True) + 3 * _ALPHABET_SIZE - len(occupied)))
            )
            first_free = occupied.find(False, first_free)
            min_byte = min(branches)
            base = first_free - min_byte
            while any(occupied[base + byte] for byte in branches):
                base = occupied.find(False, base + min_byte + 1) - min_byte
            bases[node] = base
            for byte, child_keys in branches.items():
                occupied[base + byte], parents[base + byte] = True, node
                queue.append((base + byte, depth + 1, child_keys))
        size = len(occupied) + _ALPHABET_SIZE
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(parents, size, _NONE),
            _to_dense_array(values, size, _NONE),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key that begins at one of ``starts``.

        ``data`` must end with a sentinel byte that does not appear in any key.
        """
        results = [(starts[:0], starts[:0], self.values[:0])]
        nodes, length = np.full(len(starts), _ROOT), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            length = length + 1
            values = self.values[nodes]
            terminal = np.flatnonzero(values != _NONE)
            results.append(
                (starts[terminal], starts[terminal] + length, values[terminal])
            )
        return tuple(np.concatenate(parts) for parts in zip(*results))


def _to_dense_array(
    values_by_node: Mapping[int, int], size: int, default: int
) -> np.ndarray:
    dense = np.full(size, default, np.intp)
    dense[list(values_by_node)] = list(values_by_node.values())
    return dense
