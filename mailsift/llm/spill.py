"""A deque, a priority queue and an array that spill to disk when a task exceeds its memory budget."""

import uuid
import weakref
from bisect import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import fs

OUT_OF_BOUNDS = -1


class Spill:
    """Manages the memory budget and spill files of one unit of work. Deletes its directory under ``parent`` on exit."""

    def __init__(self, parent: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.held_bytes = 0
        self.written_bytes = 0
        self.batch = max(memory_bytes // 2048, 4)
        self.strips = weakref.WeakSet()
        self._parent = parent
        self._files = None
        self._folder = None
        self._unread = {}

    def __enter__(self) -> "Spill":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._folder is not None:
            self._files.delete_dir(self._folder)

    def hold(self, nbytes: int) -> None:
        """Reserve ``nbytes`` of memory. If this exceeds the budget, spill all deques to a single new file."""
        self.held_bytes += nbytes
        if self.held_bytes <= self.memory_bytes:
            return
        if self._folder is None:
            self._files, parent = fs.FileSystem.from_uri(self._parent)
            self._folder = f"{parent}/spill-{uuid.uuid4().hex}"
            self._files.create_dir(self._folder)
        path = f"{self._folder}/{self.written_bytes}"
        self._unread[path] = self.held_bytes
        with self._files.open_output_stream(path) as stream:
            for buffer in self.strips:
                for rows in rebatch(buffer.held, self.batch):
                    buffer.stored.append(
                        _Extent(
                            path, stream.tell(), rows.nbytes, rows.shape, rows.dtype
                        )
                    )
                    stream.write(rows.ravel())
                buffer.held.clear()
        self.written_bytes, self.held_bytes = self.written_bytes + self.held_bytes, 0

    def read(self, block: "np.ndarray | _Extent") -> np.ndarray:
        if isinstance(block, np.ndarray):
            return block
        with self._files.open_input_file(block.path) as file:
            return np.frombuffer(
                bytearray(file.read_at(block.nbytes, block.offset)), block.dtype
            ).reshape(block.shape)

    def take(self, block: "np.ndarray | _Extent") -> np.ndarray:
        """Read and release a block. A spill file is deleted once all of its blocks have been released."""
        rows = self.read(block)
        if rows is block:
            self.held_bytes -= block.nbytes
        else:
            self._unread[block.path] -= block.nbytes
            if self._unread[block.path] == 0:
                self._files.delete_file(block.path)
        return rows


class _Extent(NamedTuple):
    path: str
    offset: int
    nbytes: int
    shape: tuple[int, ...]
    dtype: np.dtype


class SpillableDeque:
    """Blocks of rows in insertion order that can be popped from either end. Older blocks may be spilled to disk."""

    def __init__(self, spill: Spill):
        self.spill = spill
        self.stored = deque()
        self.held = deque()
        spill.strips.add(self)

    def __bool__(self) -> bool:
        return bool(self.stored or self.held)

    def append(self, rows: np.ndarray) -> None:
        if len(rows):
            self.held.append(rows)
            self.spill.hold(rows.nbytes)

    def pop_newest(self) -> np.ndarray:
        return self.spill.take((self.held or self.stored).pop())

    def pop_oldest(self, min_rows: float = np.inf) -> np.ndarray:
        blocks = []
        while self and min_rows > 0:
            blocks.append(self.spill.take((self.stored or self.held).popleft()))
            min_rows -= len(blocks[-1])
        return np.concatenate(blocks)


class SpillablePriorityQueue:
    """A monotone priority queue of rows whose first column is the key.

    Bucket ``lanes[i]`` holds the keys in ``[bounds[i - 1], bounds[i])``, in insertion order.
    """

    def __init__(self, spill: Spill, bounds: Iterable[int]):
        self.bounds = np.fromiter(bounds, np.int64)
        self.lanes = [SpillableDeque(spill) for _ in self.bounds]

    def push(self, rows: np.ndarray) -> None:
        """Add rows, which must already be sorted by key."""
        ends = rows[:, 0].searchsorted(self.bounds).tolist()
        for bucket, start, end in zip(self.lanes, [0, *ends], ends):
            if start < end:
                bucket.append(rows[start:end].copy())


class SpillableArray:
    """A paged, write-once array of non-negative integers."""

    def __init__(self, spill: Spill, parts: Iterable[np.ndarray]):
        self.spill = spill
        self._pages = []
        self._ends = [0]
        for symbols in rebatch(parts, 128 * spill.batch):
            self._pages.append(SpillableDeque(spill))
            self._pages[-1].append(symbols)
            self._ends.append(self._ends[-1] + len(symbols))

    def __len__(self) -> int:
        return self._ends[-1]

    def batches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start position, symbols) for each batch, in order."""
        for page_index, page_start in enumerate(self._ends[:-1]):
            symbols = self._page(page_index)
            for start in range(0, len(symbols), self.spill.batch):
                yield page_start + start, symbols[start : start + self.spill.batch]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position, or ``OUT_OF_BOUNDS``. Each required page is read once."""
        low = bisect(self._ends, positions.min(initial=len(self)))
        high = bisect(self._ends, positions.max(initial=0))
        if 0 < low == high <= len(self._pages):
            return (
                self._page(low - 1)
                .take(positions - self._ends[low - 1])
                .astype(positions.dtype)
            )
        symbols = np.full(positions.shape, OUT_OF_BOUNDS, positions.dtype)
        for page_index in range(max(low - 1, 0), min(high, len(self._pages))):
            on_page = (positions >= self._ends[page_index]) & (
                positions < self._ends[page_index + 1]
            )
            if on_page.any():
                np.copyto(
                    symbols,
                    self._page(page_index).take(
                        positions - self._ends[page_index], mode="clip"
                    ),
                    where=on_page,
                )
        return symbols

    def _page(self, page_index: int) -> np.ndarray:
        buffer = self._pages[page_index]
        return self.spill.read((buffer.stored or buffer.held)[0])


def rebatch(parts: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``min_rows`` rows. The last batch may be smaller."""
    pending, n_rows = [], 0
    for part in parts:
        pending.append(part)
        n_rows += len(part)
        if n_rows >= min_rows:
            yield np.concatenate(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield np.concatenate(pending)
