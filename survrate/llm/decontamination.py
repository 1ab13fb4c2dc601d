"""Test items that occur inside documents, found by MinHash containment.

An item is contained in a document if the document has most of the item's word
shingles, however long it is.  The sketch of an item is the shingles with its
lowest hashes: just so many that a document without any of them must lack too
many shingles to contain the item.  That number depends on the item's size, so
each item has a sketch length of its own.  A document that has a member of a
sketch is a candidate, and the full sets decide.

The items are few next to the documents.  They are taken in blocks of bounded
size, and each block is looked up in one pass over all documents without a
shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.words import shingles, window_hashes, word_hashes

#: Characters of test items that one pass looks for.
BLOCK_CHARS = 64_000_000


class SizePartition(NamedTuple):
    """Items whose set sizes lie between two powers of two."""

    width: int
    fewest: int  # distinct shingles that a text must have to contain any of them
    sketch: np.ndarray
    members: np.ndarray  # all shingles of all items in order, and whose they are
    owners: np.ndarray


class ItemSketches:
    """Sketches and full shingle sets of a block of items, partitioned by size."""

    def __init__(self, items: list[tuple[int, str]], size: int, percent: int):
        self.percent = percent
        self.ids: list[int] = []
        self.sizes: list[int] = []
        parts = defaultdict(list)
        for item_id, text in items:
            body = text.encode().lower()
            members = shingles(body, size)
            if len(members):
                parts[min(size, len(body.split())), len(members).bit_length()].append((len(self.ids), members))
                self.ids.append(item_id)
                self.sizes.append(len(members))
        self.partitions = [self._partition(width, own) for (width, _), own in sorted(parts.items())]

    def _needed(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def _partition(self, width: int, items: list[tuple[int, np.ndarray]]) -> SizePartition:
        sketch = np.unique(np.concatenate([own[:len(own) - self._needed(len(own)) + 1] for _, own in items]))
        members = np.concatenate([own for _, own in items])
        owners = np.repeat(np.array([item for item, _ in items], np.int32), [len(own) for _, own in items])
        order = np.argsort(members, kind="stable")
        return SizePartition(
            width, min(self._needed(len(own)) for _, own in items), sketch, members[order], owners[order])

    def found_in(self, text: bytes) -> list[tuple[int, int, int]]:
        """Items contained in a text: id, shared shingles and all shingles."""
        words = word_hashes(text.lower())
        windows = {width: window_hashes(words, width) for width in {part.width for part in self.partitions}}
        found = []
        for part in self.partitions:
            own = windows[part.width]
            if len(own) < part.fewest or not _any_in(own, part.sketch):
                continue
            own = np.unique(own)
            start, end = (np.searchsorted(part.members, own, side) for side in ("left", "right"))
            hit = end > start
            shared = np.concatenate([part.owners[low:high] for low, high in zip(start[hit], end[hit])])
            for item, n in zip(*np.unique(shared, return_counts=True)):
                if 100 * int(n) >= self.percent * self.sizes[item]:
                    found.append((self.ids[item], int(n), self.sizes[item]))
        return found


def _any_in(windows: np.ndarray, sketch: np.ndarray) -> bool:
    # Sketches hold low hashes, so most windows drop out before the search.
    windows = windows[windows <= sketch[-1]]
    at = np.searchsorted(sketch, windows)
    return bool((sketch[np.minimum(at, len(sketch) - 1)] == windows).any())


def _blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The items' texts in broadcasts of about ``BLOCK_CHARS`` characters."""
    known = items.select("item_id", "text").where("text is not null")
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        own = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield items.sparkSession.sparkContext.broadcast([tuple(row) for row in own.collect()])


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80,
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``shared`` and ``n_shingles`` of each item in a document.

    An item (``item_id``, ``text``) is in a document if ``percent`` per cent of
    its distinct ``size``-word shingles are, A-Z in lower case.  A shorter item
    must occur as its whole sequence of words.  Items or documents without words,
    null texts included, match nothing.  Repeated documents or items give a row
    each.  Empty tables give an empty result.
    """
    def finder(shared: Broadcast):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sketches = ItemSketches(shared.value, size, percent)
            for batch in batches:
                rows = [(doc_id, *hit)
                        for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column(text))
                        for hit in sketches.found_in((body.as_py() or "").encode())]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in columns],
                    ["doc_id", "item_id", "shared", "n_shingles"])

        return find

    schema = "doc_id long, item_id long, shared long, n_shingles long"
    found = [docs.select("doc_id", text).mapInArrow(finder(shared), schema)
             for shared in _blocks(items)]
    return reduce(DataFrame.unionByName, found)


def without_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80,
                  text: str = "text") -> DataFrame:
    """The documents that contain none of the items, with all their columns.

    Containment is as in ``contained_items``.  A document without words stays.
    """
    def dropper(shared: Broadcast):
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sketches = ItemSketches(shared.value, size, percent)
            for batch in batches:
                clean = [not sketches.found_in((body.as_py() or "").encode()) for body in batch.column(text)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return drop

    for shared in _blocks(items):
        docs = docs.mapInArrow(dropper(shared), docs.schema)
    return docs
