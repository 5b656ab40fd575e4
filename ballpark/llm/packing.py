"""Pack tokenised documents into as few fixed-length training sequences as possible.

Long documents are cut first. Pieces are then packed in groups of bounded size by linear
grouping: the large pieces are sorted and dealt into classes of equal count, every piece
counts as long as the largest of its class, and sequences are planned over these few
lengths. The pieces themselves take the planned places, and the small ones fill the gaps,
each where the least room is left over.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballpark.llm.common import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces packed together, on average. A group leaves at most about one sequence part empty.
GROUP_PIECES = 20_000
#: Classes of equal count that large pieces are dealt into.
CLASSES = 512
#: Pieces up to this part of a sequence are small.
SMALL_PART = 1 / 4
#: How the byte-level tokenizer splits a text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters beyond Latin ones, on whose classes two tokenizer libraries might differ.
_OTHER = re.compile("[^\t\n\r -~\xa0-\u024f]")


def _bytes_by_letter() -> dict[str, int]:
    """The letters by which a byte-level vocabulary writes bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class IdEncoder:
    """Token ids of texts by a byte-level tokenizer file.

    The string of a special token in a text becomes that token, as the file has it. Latin texts go through a faster library with the vocabulary of the same file, which
    gives the same ids; all others go through the file's own.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters = _bytes_by_letter()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.special = tuple(special)
        self.latin = tiktoken.Encoding("latin", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if _OTHER.search(text) or any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.latin.encode_ordinary(text), "<u4")


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int, key: str, text: str) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = IdEncoder(tokenizer_path)
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["body"]):
                ids = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                total = len(ids)
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, stop = stop, stop + capacity
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"id": "Int64"})

    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    return texts.mapInPandas(cut, "id long, piece int, start long, length long, ids_crc32 long")


def _fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size fill ``room`` best; bit i of a state says that i can be reached."""
    states, mask = [1], (1 << (room + 1)) - 1
    for size, count in zip(sizes, counts):
        reached = states[-1]
        for n in range(1, min(count, room // size) + 1):
            reached |= (states[-1] << (n * size)) & mask
        states.append(reached)
    left, taken = states[-1].bit_length() - 1, [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not states[i] >> left & 1:
            left -= sizes[i]
            taken[i] += 1
    return taken


def plan(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Sequences over a few sizes: how many of each size one takes, and how often it is used.

    Each step fills a sequence around the largest size left as full as it gets, and uses
    that filling as often as the counts allow.
    """
    counts, plans = list(counts), []
    for i in range(len(sizes)):
        while counts[i]:
            counts[i] -= 1
            taken = _fullest(sizes, counts, capacity - sizes[i])
            counts[i] += 1
            taken[i] += 1
            times = min(counts[j] // n for j, n in enumerate(taken) if n)
            counts = [count - times * n for count, n in zip(counts, taken)]
            plans.append((taken, times))
    return plans


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequence, from 0, of every piece; no sequence holds more than ``capacity``."""
    sequence = np.full(len(lengths), -1, np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_large = int(np.count_nonzero(lengths > capacity * SMALL_PART))
    classes = [c for c in np.array_split(order[:n_large], min(CLASSES, max(n_large, 1))) if len(c)]
    queues: dict[int, list[int]] = {}
    for own in classes:  # classes that round up to the same length are one
        queues.setdefault(int(lengths[own[0]]), []).extend(own.tolist())
    sizes = list(queues)
    room: list[int] = []
    for taken, times in plan(sizes, [len(q) for q in queues.values()], capacity):
        for _ in range(times):
            left = capacity
            for size, n in zip(sizes, taken):
                for _ in range(n):
                    piece = queues[size].pop()
                    sequence[piece] = len(room)
                    left -= int(lengths[piece])
            room.append(left)

    by_room: dict[int, list[int]] = {}
    for number, left in enumerate(room):
        by_room.setdefault(left, []).append(number)
    levels = sum(1 << left for left in by_room)  # bit i: some sequence has room for exactly i
    for piece in order[n_large:].tolist():
        length = int(lengths[piece])
        fitting = levels >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            number = by_room[left].pop()
            if not by_room[left]:
                levels ^= 1 << left
        else:
            number, left = len(room), capacity
            room.append(capacity)
        sequence[piece] = number
        own = by_room.setdefault(left - length, [])
        own.append(number)
        levels |= 1 << (left - length)
    return sequence


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Where every piece of every document goes.

    A document is its text's token ids and a final id 0; a null text is empty. Only one
    longer than ``capacity`` is cut, into pieces of that length of which the first may be
    shorter. Returns per piece: ``key``, ``piece`` from 0, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.
    Each input row counts as a document, also when its key is null or there twice.
    """
    pieces = stored(cut_documents(documents, tokenizer_path, capacity, key, text), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "piece", "ids_crc32"], ignore_index=True)
        frame["sequence"] = pack(frame["length"].to_numpy(), capacity)
        frame = frame.sort_values("sequence", kind="stable", ignore_index=True)
        frame["offset"] = frame.groupby("sequence")["length"].cumsum() - frame["length"]
        frame["sequence_id"] = frame["group"] * 2**32 + frame["sequence"]
        return frame.drop(columns=["group", "sequence"])

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    placed = grouped.groupBy("group").applyInPandas(
        place, "id long, piece int, start long, length long, ids_crc32 long, offset long, sequence_id long"
    )
    return placed.select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
