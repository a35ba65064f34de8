"""Token counts per section of a text.

A whole text is encoded once, and each token is placed by its position: it
counts for the section that holds its first byte, also when it reaches into
the next one. So the sections' counts always add up to the text's. Encoding
sections one by one would give other tokens at their edges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.llm.common import byte_slices, read
from hospark.llm.tokens import tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
REMEMBERED = 1_000_000
# Longer chunks, such as whole texts with other white space, are forgotten once they are counted.
LONGEST_REMEMBERED = 64
SLICE_BYTES = 4 << 20
# Words with the blank before them, and other white space: the tokenizer never joins these.
CHUNKS = re.compile(rb" ?[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+(?![^ \t\n\r\x0b\x0c])|[ \t\n\r\x0b\x0c]")
# White space outside ASCII, and control characters that some libraries take for it.
OTHER_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f"
                         rb"|\xe3\x80\x80")


class SpanEncoder:
    """Gives the byte length of each token of a text, remembering words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.long: list[bytes] = []

    def _lengths(self, chunk: bytes) -> bytes:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk.decode("utf-8"))
        # A byte-level token has one character for each byte.
        return np.array([len(t.value) for piece, _ in pieces for t in self.tokenizer.model.tokenize(piece)],
                        "<u4").tobytes()

    def starts(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The first byte of each token of each text."""
        for chunk in self.long:
            self.known.pop(chunk, None)
        if len(self.known) > REMEMBERED:
            self.known = {}
        chunks = [[t] if OTHER_SPACE.search(t) else CHUNKS.findall(t) for t in texts]
        known = self.known
        new = set().union(*chunks).difference(known)
        self.long = [c for c in new if len(c) > LONGEST_REMEMBERED]
        known.update((c, self._lengths(c)) for c in new)
        for text in chunks:
            lengths = np.frombuffer(b"".join(map(known.__getitem__, text)), "<u4").astype("i8")
            yield np.cumsum(lengths) - lengths


@lru_cache(maxsize=1)
def span_encoder(path: str) -> SpanEncoder:
    """The encoder of a Python process, which keeps the words it knows from task to task."""
    return SpanEncoder(path)


def line_starts(text: bytes) -> np.ndarray:
    """The first byte of each line; a line break belongs to the line that it ends."""
    raw = np.frombuffer(text, np.uint8)
    return np.concatenate(([0], np.flatnonzero(raw[:-1] == 10) + 1)) if len(raw) else np.zeros(1, "i8")


def section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of each row of ``docs`` (doc_id, text), and of each of its lines.

    Returns ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens that reach into the
    next line, counted where they start) and ``line_tokens``, the count of each
    line in order. ``tokenizer`` is the path of a byte-level tokenizer file.

    Null and empty texts have no tokens and one line without any. Special
    tokens' strings are encoded as ordinary text. Repeated rows and rows without
    a doc_id are counted like others, other columns are ignored, and an empty
    table gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(tokenizer)
        for part in byte_slices(batches, "body", SLICE_BYTES):
            texts, totals, crossing, lines = part.column("body").to_pylist(), [], [], []
            for text, starts in zip(texts, encoder.starts(texts)):
                edges = line_starts(text)
                line = np.searchsorted(edges, starts, "right") - 1
                last = np.searchsorted(edges, np.append(starts[1:], len(text)) - 1, "right") - 1 if len(starts) else line
                totals.append(len(starts))
                crossing.append(int((last > line).sum()))
                lines.append(np.bincount(line, minlength=len(edges)).astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(crossing, pa.int64()),
                 pa.array(lines, pa.list_(pa.int32()))], ["doc_id", "n_tokens", "n_crossing", "line_tokens"])

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select(F.col("doc_id").cast("long"), body.alias("body"))
            .mapInArrow(count, "doc_id long, n_tokens long, n_crossing long, line_tokens array<int>"))


def run_section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table with the tokenizer file in the TOKENIZER_DIR folder."""
    return section_tokens(read(spark, source_dir, "documents"), tokenizer_file(TOKENIZER))
