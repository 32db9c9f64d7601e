"""A read-only lexicon from words to token ids in a minimal acyclic automaton.

Words with equal endings share states, and the number of words passed on the way to a word is
its place in sorted order, under which its ids are stored. The whole lexicon is one block of
bytes that processes map into memory from a file.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_FIELDS = (("edges", "<i8"), ("targets", "<i4"), ("skips", "<i4"), ("final", "u1"), ("starts", "<i8"), ("ids", "<u4"))


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """The lexicon of ``entries`` (word to packed 32-bit ids)."""
    words = sorted((word.encode("utf-8"), ids) for word, ids in entries.items())
    known: dict[tuple, int] = {}
    counts: list[int] = []

    def state(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, *edges)
        if key not in known:
            known[key] = len(counts)
            counts.append(final + sum(counts[child] for _, child in edges))
        return known[key]

    # The path of the last word: states that may still get edges, and the bytes between them.
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], state(final, edges)))

    for word, _ in words:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        close(common)
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
        last = word
    close(0)
    root = state(*path[0])

    edges, targets, skips, final = [], [], [], np.zeros(len(counts), "u1")
    for (is_final, *out), number in known.items():
        final[number] = is_final
        passed = int(is_final)
        for byte, child in out:
            edges.append(number << 8 | byte)
            targets.append(child)
            skips.append(passed)
            passed += counts[child]
    starts = np.cumsum([0] + [len(ids) // 4 for _, ids in words])
    parts = [edges, targets, skips, final, starts, np.frombuffer(b"".join(ids for _, ids in words), "<u4")]
    arrays = [np.asarray(part, kind) for part, (_, kind) in zip(parts, _FIELDS, strict=True)]
    return np.array([root, *map(len, arrays)], "<i8").tobytes() + b"".join(a.tobytes() for a in arrays)


class Lexicon:
    """A compiled lexicon mapped from its file."""

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        self.root, *sizes = (int(n) for n in data[: 8 * (len(_FIELDS) + 1)].view("<i8"))
        at = 8 * (len(_FIELDS) + 1)
        for (name, kind), size in zip(_FIELDS, sizes, strict=True):
            end = at + size * np.dtype(kind).itemsize
            # A copy-free view; numpy needs no alignment for reading.
            setattr(self, name, np.frombuffer(data[at:end], kind))
            at = end

    def lookup(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of those ``words`` that the lexicon holds; all words walk in step."""
        words = list(words)
        if not words or not len(self.edges):
            return {}
        raw = [word.encode("utf-8", "surrogatepass") for word in words]
        letters = np.frombuffer(b"".join(raw), "u1")
        lengths = np.array([len(r) for r in raw])
        begins = np.cumsum(lengths) - lengths
        at, place = np.full(len(words), self.root), np.zeros(len(words), "i8")
        walking, step = np.arange(len(words)), 0
        found = np.zeros(len(words), bool)
        while len(walking):
            done = lengths[walking] == step
            found[walking[done]] = self.final[at[walking[done]]] == 1
            walking = walking[~done]
            edge = at[walking] << 8 | letters[begins[walking] + step]
            slot = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            there = self.edges[slot] == edge
            walking, slot = walking[there], slot[there]
            at[walking] = self.targets[slot]
            place[walking] += self.skips[slot]
            step += 1
        return {words[i]: self.ids[self.starts[place[i]] : self.starts[place[i] + 1]].tobytes() for i in np.flatnonzero(found)}
