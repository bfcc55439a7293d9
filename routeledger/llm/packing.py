"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

A histogram tracks the number of open windows at each fill level. Each document is assigned to the
level, or new window, that minimises the sum of the squared counts (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps a wide range of gap sizes available,
so most documents fill a gap without being split.

Each task encodes and packs its own partition as it reads it, so no shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from routeledger.llm.documents import whole_text
from routeledger.llm.encoding import BYTES_PER_ID, TokenizerFile, id_bytes
from routeledger.session import coalesce_small_partitions

_SEQUENCES_PER_BATCH = 256
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    `end_id` is appended to each document. Sequences are padded to `window` tokens with `pad_id`,
    unless their length is a power of two. A task keeps at most `max_open` windows open. A window
    that must be closed with a gap larger than `max_gap` is first filled by splitting a document.
    Every task ends with one partial window, so partitions are coalesced up to `least_task_bytes`.
    These last three settings affect which documents share a sequence, but never drop tokens.
    """

    window: int = 4096
    end_id: int = 2
    pad_id: int = 0
    max_gap: int = 32
    max_open: int = 2048
    least_task_bytes: int = 4 * 2**20


@dataclass(frozen=True, slots=True)
class Piece:
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // BYTES_PER_ID

    def cut(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * BYTES_PER_ID : end * BYTES_PER_ID]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class OpenWindows:
    """A task's partially filled windows, indexed by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.count = 0
        self.at_level = np.zeros(size, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def put(self, window: list[Piece], level: int) -> None:
        self._windows[level].append(window)
        self.at_level[level] += 1
        self.count += 1

    def take(self, level: int) -> list[Piece]:
        self.at_level[level] -= 1
        self.count -= 1
        return self._windows[level].pop()

    def best_level(self, n_tokens: int) -> int:
        """Return the highest level where `n_tokens` minimise the sum of squares (0: new window)."""
        if n_tokens == self.size:
            return 0
        counts = self.at_level[: self.size - n_tokens + 1]
        cost_delta = np.where(counts > 0, 1 - 2 * counts, 2 * self.count + 2)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.at_level[n_tokens:] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close_fullest(self, max_gap: int) -> list[Piece]:
        """Pop the fullest window, filling it from the emptiest while its gap exceeds `max_gap`."""
        level = int(np.flatnonzero(self.at_level)[-1])
        window, gap = self.take(level), self.size - level
        while gap > max_gap and self.count:
            donor_level = int(np.flatnonzero(self.at_level)[0])
            donor = self.take(donor_level)
            piece = donor.pop()
            if len(piece) > gap:
                donor.append(piece.cut(gap, len(piece)))
                piece = piece.cut(0, gap)
            if donor:
                self.put(donor, donor_level - len(piece))
            window.append(piece)
            gap -= len(piece)
        return window


def pack(documents: Iterable[Piece], config: PackingConfig) -> Iterator[list[Piece]]:
    """Yield packed windows, first splitting oversized documents into window-sized chunks."""
    open_windows = OpenWindows(config.window)
    for document in documents:
        for start in range(0, len(document), config.window):
            piece = document.cut(start, start + config.window)
            level = open_windows.best_level(len(piece))
            window = open_windows.take(level) if level else []
            window.append(piece)
            if level + len(piece) == config.window:
                yield window
            else:
                open_windows.put(window, level + len(piece))
        if open_windows.count > config.max_open:
            yield open_windows.close_fullest(config.max_gap)
    while open_windows.count:
        yield open_windows.close_fullest(config.max_gap)


def _build_sequence_row(
    sequence_id: int, window: list[Piece], config: PackingConfig
) -> tuple:
    *offsets, n_tokens = accumulate(map(len, window), initial=0)
    padding = 0 if n_tokens.bit_count() == 1 else config.window - n_tokens
    ids = b"".join(piece.ids for piece in window) + id_bytes([config.pad_id]) * padding
    pieces = [
        (p.doc_id, p.start, len(p), p.doc_tokens, offset)
        for p, offset in zip(window, offsets)
    ]
    return sequence_id, n_tokens, ids, pieces


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, padded `ids` and `pieces`.

    `ids` holds little-endian unsigned 32-bit integers. Each piece maps `length` tokens of a
    document, beginning at `start` of its `doc_tokens`, to an `offset` in the sequence. Every input
    token belongs to exactly one piece. Null or empty text produces only the end token. Duplicate
    rows are each packed, `doc_id` may be null, other columns are ignored, and empty input returns
    no rows.

    Sequence ids are unique but not consecutive. Each partition is sorted by a hash, which mixes
    document lengths and makes task retries deterministic.
    """
    encode = tokenizer.shared(docs.sparkSession)
    end_token = id_bytes([config.end_id])
    schema = DataType.fromDDL(_SEQUENCE_SCHEMA)
    row_type = to_arrow_type(schema)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
            ):
                yield Piece(doc_id, len(ids) // BYTES_PER_ID + 1, 0, ids + end_token)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = enumerate(
            pack(encode_documents(batches), config),
            TaskContext.get().partitionId() << 32,
        )
        for window_batch in batched(windows, _SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence_row(sequence_id, window, config)
                for sequence_id, window in window_batch
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    texts = coalesce_small_partitions(docs, config.least_task_bytes).select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    )
    sorted_texts = texts.sortWithinPartitions(F.xxhash64("doc_id"), "text")
    return sorted_texts.mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its `ids` and their checksum."""
    byte_start = F.col("offset") * BYTES_PER_ID + 1
    byte_length = F.col("length") * BYTES_PER_ID
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", F.substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
