"""Packing of documents into training sequences by best-fit decreasing.

Each document is turned into token ids with one end id after it. Documents longer than a sequence
are first cut into full windows; what remains of each is shorter than a sequence and is packed,
longest first, into the open sequence with the least room that still holds it. A segment tree over
the room left finds that sequence.

Null and empty texts are one end id. Equal documents are packed separately. No id is dropped."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that can't be looked up word by word: other characters, or more than one white space in a row.
UNUSUAL = re.compile(r"[^\n\x20-\x7E¡§«»¿À-ÖØ-öø-ÿ–—‘-„…€]")
DOUBLE_SPACE = ("  ", "\n\n", " \n", "\n ")
REMEMBERED_WORDS = 400_000


def vocabulary_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its printable stand-ins turned back into bytes: bytes that print stand
    for themselves, the others for the characters from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class IdBytes:
    """Token ids of texts as little-endian 32-bit bytes.

    Byte-level BPE never joins ids across a space before a word or across a line break, so a
    text's ids are those of its words, each with the space before it. The ids of the first
    ``REMEMBERED_WORDS`` distinct words are kept, which covers the frequent ones. Single words are
    encoded through the same vocabulary in rank form, which is much faster for short strings."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ranks = vocabulary_bytes(self.tokenizer.get_vocab(with_added_tokens=False))
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        special = {t.encode() for t in self.added}
        ranks = {token: i for token, i in ranks.items() if token not in special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {"": b""}

    def word(self, word: str) -> bytes:
        """Ids of a word that isn't known yet."""
        ids = np.array(self.words.encode_ordinary(word), dtype="<u4").tobytes()
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        """Ids of a text by the tokenizer itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, word by word where that is safe."""
        if (not text.isascii() or "\t" in text or not text.isprintable()) and UNUSUAL.search(text) or any(s in text for s in DOUBLE_SPACE):
            return self.whole(text)
        if any(t in text for t in self.added):  # such a string is one id, also within a word
            return self.whole(text)
        words = text.replace("\n", "\n\0").replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        known, new = self.known, self.word
        return b"".join([known[w] if w in known else new(w) for w in words])


@lru_cache(maxsize=2)
def id_bytes(path: str) -> IdBytes:
    """One table of known words for each worker process and tokenizer file."""
    return IdBytes(path)


class RoomTree:
    """Open sequences by the room they have left (1 to ``capacity``), in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.sequences: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``length``."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # the right child of its parent: look further up
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.sequences[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (all from 1 to ``capacity``)."""
    tree, opened = RoomTree(capacity), 0
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room, chosen = tree.take_tightest(length) or (capacity, opened)
        opened += chosen == opened
        sequence[i], offset[i] = chosen, capacity - room
        if room > length:
            tree.add(room - length, chosen)
    return sequence, offset


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """Tokenize every document and cut it: ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` of each piece."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, end = id_bytes(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = table.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc, start, len(part) // 4, zlib.crc32(part), total))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Where every piece of every document lies: ``id_col, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.

    The short pieces are dealt evenly into groups of about ``group_pieces``, each packed by one
    task; that many pieces leave next to no room, so more documents mean more groups, not larger
    ones. ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stage(document_pieces(docs, path, capacity, id_col, text_col, end_id), "packing-pieces")
    groups = max(1, round(pieces.where(F.col("length") < capacity).count() / group_pieces))
    group = F.pmod(F.xxhash64("id", "start"), F.lit(groups))

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit_decreasing(batch["length"].to_numpy(), capacity)
        return batch.assign(sequence_id=sequence * groups + int(batch["group"].iloc[0]), offset=offset).drop(columns="group")

    short = pieces.where(F.col("length") < capacity).withColumn("group", group)
    packed = short.groupBy("group").applyInPandas(pack, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long")
    # Full windows are sequences of their own, numbered below zero.
    full = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full).withColumnRenamed("id", id_col)
