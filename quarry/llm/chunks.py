"""Working once per distinct chunk of text instead of once per occurrence.

Words repeat heavily, so a task that needs something per word (token ids, a
hash, a network's output) finds it for each distinct word and joins it back by
position. ``ChunkIndex`` numbers the distinct chunks of a task, ``ListTable``
keeps a list of ids per chunk and lays out whole documents from it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

#: Characters of text that a task handles at a time.
SLICE_CHARS = 1_000_000
#: Distinct chunks after which a task starts its table anew.
MAX_CHUNKS = 400_000


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts as Python strings, null as empty, about SLICE_CHARS at a time."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class ChunkIndex:
    """Numbers distinct chunks in order of first sight."""

    def __init__(self) -> None:
        self.numbers: defaultdict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def __len__(self) -> int:
        return len(self.numbers)

    def number(self, documents: Iterator[Sequence]) -> tuple[np.ndarray, np.ndarray]:
        """(number of every chunk, number of chunks in each document)."""
        look = self.numbers.__getitem__
        parts = [np.fromiter(map(look, chunks), np.int32, len(chunks)) for chunks in documents]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return (np.concatenate(parts) if parts else np.empty(0, np.int32)), sizes

    def since(self, start: int) -> list:
        """The distinct chunks numbered from ``start`` on."""
        return list(islice(self.numbers, start, None))


class ListTable:
    """Ids per distinct chunk, found by ``encode`` over many chunks at a time."""

    def __init__(self, encode: Callable[[list], list[list[int]]]) -> None:
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.index = ChunkIndex()
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def lay_out(self, documents: Iterator[Sequence]) -> pa.ListArray:
        """One list of ids per document: those of its chunks, in order."""
        if len(self.index) > MAX_CHUNKS:
            self._clear()
        known = len(self.index)
        numbers, sizes = self.index.number(documents)
        if fresh := self.index.since(known):
            lists = self.encode(fresh)
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(lengths.sum()))
            self.ids = np.concatenate([self.ids, flat])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        lengths = np.diff(self.starts)[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        where = np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(total)
        offsets = np.concatenate([[0], np.concatenate([[0], ends])[np.cumsum(sizes)]])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self.ids[where]))
