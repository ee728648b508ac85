"""Token ids of whole texts, and token counts per section of a text.

The vocabulary is a public byte-level BPE, read from a folder given by the
caller (default: the environment variable TOKENIZER_DIR).
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from wellpath.llm.textblocks import text_blocks

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = {"<|endoftext|>": 50256}
MEMO_WORDS = 400_000

# A blank followed by more white space or the end: only there can a token reach
# over a blank, so other texts are encoded word by word.
_JOINED_BLANKS = re.compile(r" (?:\s|\Z)")

SECTION_SCHEMA = ("{key} bigint, section bigint, start bigint, end bigint, n_tokens bigint, "
                  "doc_tokens bigint")


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering recent words.

    The ids equal those of the whole text encoded at once: in this vocabulary a
    blank before a word always starts a new piece.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self.byte_lengths = np.zeros(max(END_OF_TEXT.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.byte_lengths[rank] = len(token)
        for token, rank in END_OF_TEXT.items():
            self.byte_lengths[rank] = len(token)
        self._memo: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        if "<|" in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of ``text``, four bytes each."""
        if _JOINED_BLANKS.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        memo = self._memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        out = [self._ids(first)]
        for word in words:
            ids = memo.get(word)
            if ids is None:
                ids = memo[word] = self._ids(" " + word)
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    """One encoder per folder and Python worker."""
    return Encoder(folder)


def tokenizer_folder(folder: str | None) -> str:
    """The given folder, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def _owners(token_starts: np.ndarray, token_ends: np.ndarray, cuts: np.ndarray,
            rule: str) -> np.ndarray:
    """The section of each token; ``cuts`` holds the section starts."""
    first = np.searchsorted(cuts, token_starts, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(cuts, np.maximum(token_ends - 1, token_starts), side="right") - 1
    if rule == "last":
        return last
    raise ValueError(f"unknown rule {rule!r}")


def token_counts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 separator: str = "\n", rule: str = "first",
                 folder: str | None = None) -> DataFrame:
    """Attribute the tokens of whole documents to their sections.

    Each document is encoded once, as a whole. Its sections are the stretches
    between ``separator`` characters; a section includes the separator that ends
    it, so sections cover the text without gaps. The tokens' byte spans are then
    joined to the section spans inside the task. A token that crosses a boundary
    counts for the section that holds its first byte (``rule="first"``) or its
    last byte (``"last"``), so section counts always add up to the document's.

    One row per section: the key, ``section`` (from 0), ``start`` and ``end``
    (code points, end exclusive), ``n_tokens`` and ``doc_tokens`` (of the whole
    document). A NULL or empty text has one empty section without tokens; rows
    with a repeated or NULL key are each counted on their own; other columns are
    ignored.
    """
    folder = tokenizer_folder(folder)
    mark = ord(separator)
    if mark > 127:
        raise ValueError("the separator is one ASCII character")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in batches:
            ids = batch.column(0)
            texts = batch.column(1)
            for row, block in text_blocks(texts):
                parts = []
                for k in range(len(block)):
                    data = block.data[block.offsets[k]:block.offsets[k + 1]]
                    tokens = np.frombuffer(encode.encode(data.tobytes().decode()), np.uint32)
                    ends = np.cumsum(encode.byte_lengths[tokens])
                    cuts = np.flatnonzero(data == mark) + 1
                    cuts = np.concatenate([[0], cuts[cuts < len(data)]])
                    owners = _owners(ends - encode.byte_lengths[tokens], ends, cuts, rule)
                    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    parts.append((np.full(len(cuts), row + k), np.arange(len(cuts)), points[cuts],
                                  points[np.append(cuts[1:], len(data))],
                                  np.bincount(owners, minlength=len(cuts)),
                                  np.full(len(cuts), len(tokens))))
                rows, *values = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), *[pa.array(v, pa.int64()) for v in values]],
                    names=[key, "section", "start", "end", "n_tokens", "doc_tokens"])

    return docs.select(key, text).mapInArrow(count, SECTION_SCHEMA.format(key=key))


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every paragraph of every document, to budget a training mix."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
