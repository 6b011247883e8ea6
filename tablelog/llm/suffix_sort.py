"""Deep-shallow sorting of strings with long common prefixes.

Strings are first ordered by multikey quicksort, eight bytes at a time, down to
a shallow depth.  Strings still equal there usually share a long prefix; a blind
trie orders them.  It keeps only the bytes where strings part, so inserting one
takes a walk by those bytes and a single comparison.
"""

from __future__ import annotations

STEP = 8
SHALLOW = 32


def common_prefix(a: bytes, b: bytes, low: int = 0) -> int:
    """Length of the common prefix, known to be at least ``low``."""
    high = min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def sort_suffixes(strings: list[bytes], depth: int = 0) -> list[tuple[int, int]]:
    """(position in ``strings``, common prefix with the string before) in order.

    All strings must share their first ``depth`` bytes.  The first common prefix
    is 0; equal strings have their whole length in common.
    """
    out: list[tuple[int, int]] = []
    stack = [(list(range(len(strings))), depth)]
    while stack:
        part, at = stack.pop()
        if len(part) == 1:
            groups = [(part[0], 0)]
        elif at >= depth + SHALLOW:
            groups = _by_blind_trie(strings, part, at)
        else:
            middle = strings[part[len(part) // 2]][at : at + STEP]
            less, same, more = [], [], []
            for i in part:
                key = strings[i][at : at + STEP]
                (same if key == middle else less if key < middle else more).append(i)
            # Strings with an equal short key end there and are equal: the trie keeps them together.
            below = at + STEP if len(middle) == STEP else depth + SHALLOW
            stack += [(p, d) for p, d in ((more, at), (same, below), (less, at)) if p]
            continue
        first = groups[0][0]
        before = common_prefix(strings[out[-1][0]], strings[first], depth) if out else 0
        out += [(first, before), *groups[1:]]
    return out


def _by_blind_trie(strings: list[bytes], part: list[int], depth: int) -> list[tuple[int, int]]:
    # A leaf is a list of equal strings, a node a pair of (depth, children by byte).
    root: list | tuple = [part[0]]
    for i in part[1:]:
        s, path, node = strings[i], [], root
        while isinstance(node, tuple):
            path.append(node)
            at, children = node
            node = children.get(s[at] if at < len(s) else -1) or next(iter(children.values()))
        other = strings[node[0]]
        same = common_prefix(s, other, min(depth, len(s), len(other)))
        if same == len(s) == len(other):
            node.append(i)
            continue
        while path and path[-1][0] > same:
            node = path.pop()
        byte = s[same] if same < len(s) else -1
        if path and path[-1][0] == same:
            path[-1][1][byte] = [i]
            continue
        fork = (same, {other[same] if same < len(other) else -1: node, byte: [i]})
        if path:
            above = path[-1][0]
            path[-1][1][s[above] if above < len(s) else -1] = fork
        else:
            root = fork
    out: list[tuple[int, int]] = []
    stack = [(root, depth)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, tuple):
            at, children = node
            order = sorted(children)
            stack += [(children[b], at) for b in reversed(order[1:])] + [(children[order[0]], shared)]
        else:
            out += [(node[0], shared), *((i, len(strings[i])) for i in node[1:])]
    return out
