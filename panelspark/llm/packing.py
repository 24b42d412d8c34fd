"""Token sequences of a fixed length, packed online from whole documents.

Each task keeps a few windows open and puts every document's end into the one
it fits best. When it fits none, the fullest window is topped up with its
first tokens and emitted. What stays open at the end of the tasks is merged,
many tasks' windows at a time.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.session import ship_package, stored

PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
# How byte-level tokenizers of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[tuple, Encoder] = {}


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    Strings of ``added`` tokens stand for their id wherever they occur, and the
    text around them is encoded apart.
    """

    def __init__(self, ranks: str, pattern: str, end_id: int, added: dict[str, int]):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={}).encode_to_numpy
        self.end = end_id.to_bytes(4, "little")
        self.added = {text: token.to_bytes(4, "little") for text, token in added.items()}
        self.cut = re.compile("(" + ("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)") + ")")

    def __call__(self, text: str) -> bytes:
        parts = self.cut.split(text)  # every second one is an added token
        return b"".join([*(self.added[part] if k % 2 else self.plain(part) for k, part in enumerate(parts)), self.end])

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        return self.encode(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def added_tokens(tokenizer_path: Path) -> dict[str, int]:
    """Strings and ids of the tokens that a tokenizer file adds to its vocabulary."""
    tokens = json.loads(tokenizer_path.read_text(encoding="utf-8"))["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokens):
        raise ValueError(f"{tokenizer_path} has added tokens that depend on the text around them")
    return {t["content"]: t["id"] for t in tokens}


class Packer:
    """A bounded set of open windows, each a list of ``(doc, start, ids, doc_tokens)``."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.most, self.free, self.windows = 4 * length, open_windows, [], []

    def add(self, doc, start: int, ids: bytes, tokens: int) -> Iterator[list]:
        """Place a piece; yields the windows that it fills."""
        while ids:
            fits = [(room, k) for k, room in enumerate(self.free) if room >= len(ids)]
            if fits:
                k = min(fits)[1]
            elif len(self.free) < self.most:
                self.free.append(self.length)
                self.windows.append([])
                k = len(self.free) - 1
            else:
                k = min(range(self.most), key=self.free.__getitem__)
            part = ids[:self.free[k]]
            self.windows[k].append((doc, start, part, tokens))
            self.free[k] -= len(part)
            start, ids = start + len(part) // 4, ids[len(part):]
            if not self.free[k]:
                self.free.pop(k)
                yield self.windows.pop(k)


def _rows(window: list, sequence: int, still_open: bool) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, tokens in window:
        yield doc, start, ids, tokens, sequence, offset, still_open
        offset += len(ids) // 4


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 1, pattern: str = SPLIT, open_windows: int = 32, merged_tasks: int = 64) -> DataFrame:
    """Pieces of all documents: doc_id, start, ids, doc_tokens, sequence_id, offset.

    ``ranks_path`` is a file on the driver with a byte-level vocabulary, one
    base64 token and its rank a line. The tokenizer file of the same name with
    the ending ``.json`` lists the added tokens, such as ``<|endoftext|>``.

    ``ids`` are the piece's tokens (little-endian, 32 bits each), ``start`` its
    place in the document and ``offset`` its place in the sequence. Every
    document ends with ``end_id``, so null and empty texts have one token.
    Sequences hold exactly ``length`` tokens, but for the last of every
    ``merged_tasks`` tasks.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, encoding="ascii") as f:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), added_tokens(Path(ranks_path).with_suffix(".json"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, added = shared.value
        key = (hash(ranks), pattern, end_id, *added.items())
        if key not in _encoders:
            _encoders[key] = Encoder(ranks, pattern, end_id, added)
        encode, packer = _encoders[key], Packer(length, open_windows)
        sequence = TaskContext.get().partitionId() << 32
        rows, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "")
                tokens, whole = len(ids) // 4, len(ids) - len(ids) % (4 * length)
                full = [[(doc, k // 4, ids[k:k + 4 * length], tokens)] for k in range(0, whole, 4 * length)]
                for window in [*full, *packer.add(doc, whole // 4, ids[whole:], tokens)]:
                    rows += _rows(window, sequence, False)
                    sequence += 1
                held += len(ids)
                if held > 8 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
        for window in packer.windows:
            rows += _rows(window, sequence, True)
            sequence += 1
        yield _batch(rows)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        packer, rows = Packer(length, 1), []
        sequence = 1 << 62 | int(pieces["sequence_id"].min())
        for piece in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            for window in packer.add(piece.doc_id, piece.start, bytes(piece.ids), piece.doc_tokens):
                rows += _rows(window, sequence, False)
                sequence += 1
        for window in packer.windows:
            rows += _rows(window, sequence, False)
        return pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"]).astype({"doc_id": "Int64"})

    packed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE), "packed")
    group = F.floor(F.shiftright("sequence_id", 32) / merged_tasks)
    left = packed.where("open").groupBy(group.alias("_tasks")).applyInPandas(merge, PIECE)
    return packed.where("not open").unionByName(left).drop("open")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)
