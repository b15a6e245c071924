"""Packing token sequences of bounded length whose training costs are alike.

The cost of a piece of text grows with its length and, through attention, with
the square of its length.  Pieces are taken from the most to the least costly,
and each goes to the sequence that has cost least so far among those with room
for it.  There are only as many sequences as the tokens need; once no sequence
has room for a whole piece, the piece is cut at the end of the roomiest one.

Each task tokenizes its documents and packs them in blocks of a few million
tokens, so no text is shuffled, memory stays bounded, and padding is less than
one sequence a block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
END_ID = 1
QUADRATIC = 1 / 4096  # cost of a piece of n tokens: n + QUADRATIC * n * n
BLOCK_TOKENS = 4_000_000

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "padded_length long, ids binary"
)

# How byte-level BPE vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file and its added tokens, which stand for their names in texts.

    Such files write bytes as printable characters: those that are printable
    in Latin-1 as themselves, the others as the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    tokenizer = json.loads(tokenizer_json)
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"].items()
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary if token not in added}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Packs documents of these lengths: ``(document, start, length, sequence, offset)`` per piece.

    Full sequences are cut from long documents first; what is left of each
    document is packed by cost.
    """
    pieces, rest, sequences = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            rest.append((length % capacity, doc))
    used = np.zeros(-(-sum(n for n, _ in rest) // capacity), dtype=np.int64)
    cost = np.zeros(len(used))
    for length, doc in sorted(rest, reverse=True):
        start = lengths[doc] - length
        while length:
            room = capacity - used
            fits = room >= length
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(length, int(room[at]))
            pieces.append((doc, start, n, sequences + at, int(used[at])))
            used[at] += n
            cost[at] += n + QUADRATIC * n * n
            start, length = start + n, length - n
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenizes every row of ``docs`` (``doc_id``, ``text``) and packs the tokens into sequences.

    ``tokenizer_path`` names a ``tokenizers`` file with a byte-level BPE
    vocabulary, read once where the job starts.  Each text is followed by
    ``end_id``; a NULL text is only that.  Returns one row per piece of a document:
    ``start`` and ``length`` in the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` there, ``padded_length`` of the sequence (its
    tokens if these are a power of two, else ``capacity``) and ``ids`` as little-endian
    unsigned 32-bit numbers.  Repeated rows are packed each; an empty table
    gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def packed(block: list[tuple[int, np.ndarray]], first_sequence: int) -> pd.DataFrame:
        pieces = pack_lengths([len(ids) for _, ids in block], capacity)
        table = pd.DataFrame(pieces, columns=["doc", "start", "length", "sequence_id", "offset"])
        total = table.groupby("sequence_id")["length"].transform("sum")
        return pd.DataFrame(
            {
                "doc_id": pd.array([block[d][0] for d in table["doc"]], dtype="Int64"),
                "start": table["start"],
                "length": table["length"],
                "doc_tokens": [len(block[d][1]) for d in table["doc"]],
                "sequence_id": table["sequence_id"] + first_sequence,
                "offset": table["offset"],
                "padded_length": total.where(total & (total - 1) == 0, capacity),
                "ids": [block[d][1][s : s + n].tobytes() for d, s, n, _, _ in pieces],
            }
        )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 40
        block, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all")
                block.append((None if pd.isna(doc_id) else int(doc_id), np.append(ids, end_id).astype("<u4")))
                tokens += len(ids) + 1
                if tokens >= BLOCK_TOKENS:
                    result = packed(block, sequence)
                    sequence = int(result["sequence_id"].max()) + 1
                    block, tokens = [], 0
                    yield result
        if block:
            yield packed(block, sequence)

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
