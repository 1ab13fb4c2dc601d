"""Token counts of whole texts under a byte-level BPE vocabulary.

Only lengths leave the Arrow function.  A text is cut before white space that
follows other characters, where such a vocabulary never joins tokens, so the
counts of the pieces add up to the count of the text.  Pieces recur, within a
text and between texts: each is encoded once and its length remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters in a block of texts, in a call of the encoder, and remembered.
BLOCK_CHARS = 1 << 20
MEMORY_CHARS = 1 << 25

_PIECE = re.compile(r"\s*\S+|\s+")
_SAFE_CUT = re.compile(r"(?<=\S)(?=\s)")
# Separators that Python counts as white space and the vocabulary's pattern does not.
_UNCLEAR_SPACE = re.compile(r"[\x1c-\x1f]")


class PieceCounter:
    """Counts tokens of texts with one tokenizer, remembering pieces."""

    def __init__(self, tokenizer: str):
        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.lengths: dict[str, int] = {}
        self.remembered = 0

    def _learn(self, pieces: set[str]) -> None:
        if self.remembered > MEMORY_CHARS:
            self.lengths, self.remembered = {}, 0
        batch: list[str] = []
        chars = 0
        for piece in [*pieces, None]:
            if batch and (piece is None or chars + len(piece) > BLOCK_CHARS):
                found = self.encoder.encode_batch(batch, add_special_tokens=False)
                self.lengths.update(zip(batch, map(len, found)))
                self.remembered += chars
                batch, chars = [], 0
            if piece is not None:
                batch.append(piece)
                chars += len(piece)

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of texts that together fit in memory as lists of pieces."""
        pieces = [[text] if _UNCLEAR_SPACE.search(text) else _PIECE.findall(text) for text in texts]
        wanted = set().union(*pieces)
        if self.remembered > MEMORY_CHARS:
            self._learn(wanted)
        elif new := wanted - self.lengths.keys():
            self._learn(new)
        return [sum(map(self.lengths.__getitem__, own)) for own in pieces]


def _sections(text: str) -> Iterator[str]:
    """A long text in sections of about a block, cut where tokens never join."""
    start = 0
    if not _UNCLEAR_SPACE.search(text):
        while len(text) - start > BLOCK_CHARS and (
                cut := _SAFE_CUT.search(text, start + BLOCK_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 text: str = "text") -> DataFrame:
    """Replace the text by ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` is a tokenizer file in JSON with a byte-level BPE; its
    contents travel with the job, so executors need no copy.  No tokens are
    added at the ends; the strings of special tokens inside a text count as the
    tokenizer takes them by default.  A null or empty text has no bytes and no
    tokens.  Other columns and repeated rows stay as they are, apart from
    columns named like the three new ones, which are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    pre = json.loads(tokenizer)["pre_tokenizer"] or {}
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
        raise ValueError("the tokenizer must be a byte-level BPE that adds no leading space")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(shared.value)
        for batch in batches:
            totals = [0] * len(batch)
            rows: list[int] = []
            waiting: list[str] = []
            chars = 0

            def flush() -> None:
                for row, n in zip(rows, counter.count(waiting)):
                    totals[row] += n

            for row, value in enumerate(batch.column(text)):
                for section in _sections(value.as_py() or ""):
                    rows.append(row)
                    waiting.append(section)
                    chars += len(section)
                    if chars >= BLOCK_CHARS:
                        flush()
                        rows, waiting, chars = [], [], 0
            flush()
            kept = [name for name in batch.schema.names if name != text]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(totals, pa.int64())],
                [*kept, "n_tokens"])

    added = ["n_bytes", "n_tokens", "over_limit"]
    source = docs.drop(*[name for name in added if name != text]).withColumn(
        "n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    schema = source.drop(text).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return source.mapInArrow(lengths, schema).withColumn("over_limit", F.col("n_tokens") > limit)
