"""Pack documents into training sequences of a fixed number of tokens.

Two steps. Tasks first turn whole texts into token ids and cut only documents longer than
a sequence; just the pieces' sizes and checksums go on. The pieces are then dealt by hash
over tasks, and each task runs a bounded-space online best-fit: a fixed number of open
bins, found through a bitset keyed by free space; when a new bin is needed and all are
in use, the fullest closes.

A null text counts as empty: its document is the end id alone. Rows that repeat are packed
as often as they occur. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

SEQUENCE_TOKENS = 2048
OPEN_BINS = 2048
PIECES_PER_TASK = 150_000
ID_BYTES_PER_TASK = 128 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


class Encoder:
    """Token ids of a byte-level BPE vocabulary stored as a tokenizer JSON file.

    Ids equal those of the `tokenizers` library with special tokens read as plain text;
    the same vocabulary runs through `tiktoken`, which is several times faster.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        # Vocabulary entries spell each byte as a printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.path, self.slow = path, None
        self.fast = tiktoken.Encoding("vocabulary", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        try:
            return self.fast.encode_ordinary(text)
        except (KeyboardInterrupt, SystemExit, MemoryError):
            raise
        except BaseException:  # the fast splitter gives up on white space of millions of characters
            return self._reference(text)

    def _reference(self, text: str) -> list[int]:
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(self.path)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids


def id_kind(vocabulary: int) -> str:
    """Type of the smallest little-endian number that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``size``."""
    if length <= size:
        return [(0, length)]
    head = length % size
    starts = ([(0, head)] if head else []) + [(s, size) for s in range(head, length, size)]
    return starts


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32, and the ids if asked for.

    Kept ids are bytes: little-endian numbers of two bytes each, or of four for a vocabulary of more than 65,536 entries.
    """
    schema = PIECES + (", ids binary" if keep_ids else "")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        kind = id_kind(encoder.fast.n_vocab)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder(text or "")
                ids.append(end_id)
                ids = np.array(ids, "<u4")
                for k, (start, length) in enumerate(cut(len(ids), size)):
                    part = ids[start : start + length]
                    row = (doc_id, k, start, length, zlib.crc32(part.tobytes()))
                    rows.append((*row, part.astype(kind).tobytes()) if keep_ids else row)
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                cols = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(cols, names[: len(cols)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


class BestFit:
    """Bounded-space online best-fit over bins of ``size``."""

    def __init__(self, size: int, open_bins: int):
        self.size, self.left = size, open_bins
        self.mask = 0  # bit f: some open bin has f free
        self.bins: list[list[int]] = [[] for _ in range(size)]
        self.made = 0

    def _take(self, free: int) -> int:
        bin_id = self.bins[free].pop()
        if not self.bins[free]:
            self.mask ^= 1 << free
        self.left += 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset of an item of ``length``."""
        fits = self.mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            bin_id = self._take(free)
        else:
            free, bin_id = self.size, self.made
            self.made += 1
            if not self.left and length < self.size:
                self._take((self.mask & -self.mask).bit_length() - 1)  # the fullest closes
        rest = free - length
        if rest:
            self.bins[rest].append(bin_id)
            self.mask |= 1 << rest
            self.left -= 1
        return bin_id, self.size - free


def pack(
    pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS, per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written ``pieces``. Their ids, if any, come out as arrays.

    Pieces meet in hash order, so long and short ones mix and hot sources spread; the order
    is fixed by the rows, so a repeated task gives the same sequences.
    """
    spread = F.xxhash64("doc_id", "piece", "length", "ids_crc32")
    with_ids = "ids" in pieces.columns
    weight = F.coalesce(F.sum(F.octet_length("ids")), F.lit(0)) if with_ids else F.lit(0)
    count, held, tokens = pieces.agg(F.count("*"), weight, F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(-(-count // per_task), -(-held // ID_BYTES_PER_TASK), 1)
    kind = f"<u{held // tokens}" if held else "<u2"
    dealt = pieces.withColumn("_spread", spread).repartition(tasks, "_spread")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = BestFit(size, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [packer.place(n) for n in batch["length"].to_pylist()]
            ids = pa.array([base + b for b, _ in places], pa.int64())
            offsets = pa.array([o for _, o in places], pa.int64())
            columns = dict(zip(batch.schema.names, batch.columns))
            if with_ids:
                flat = np.frombuffer(b"".join(columns["ids"].to_pylist()), kind).astype(np.int32)
                ends = np.append(0, np.cumsum(columns["length"].to_numpy()))
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*columns.values(), ids, offsets], [*columns, "sequence_id", "offset"])

    order = dealt.sortWithinPartitions("_spread", "doc_id", "piece", "start", "length", "ids_crc32").drop("_spread")
    schema = PACKED if not with_ids else PACKED.replace("ids_crc32 long", "ids_crc32 long, ids array<int>")
    return order.mapInArrow(fit, schema)


def pack_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most 2,048 tokens."""
    return pack(saved(token_pieces(docs, tokenizer, keep_ids=keep_ids), "pieces"))


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences (``sequence_id``, ``ids``) of pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
