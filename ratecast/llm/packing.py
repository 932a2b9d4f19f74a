"""Best-fit packing of tokenized documents into sequences, with certified counts.

Documents are tokenized where they lie and their token ids are stored; packing
itself moves only lengths.  Groups of documents are packed by best-fit decreasing.  Dual feasible functions give each group a
lower bound on its number of sequences: a group that meets it is proven optimal.
Groups with a gap exchange the documents of their sequences that are not full,
and optimal ones pass on their emptiest sequence, as it is where rounding up costs
space.  These documents are packed again in new groups, and the new packing is
kept only where it needs fewer sequences.

Defined results: a null text is empty and holds the end id alone; every row is
packed, repeated ones too; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.storage import stored
from ratecast.llm.tokens import encoder

PIECES = "row long, doc_id long, piece int, start long, length long, ids binary"
PLACED = "row long, length long, sequence_id long, offset long, again boolean"


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int, plain_text: bool = False) -> DataFrame:
    """Pieces of at most ``room`` tokens; of a longer document the first piece takes the remainder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, plain_text=plain_text), np.array([end_id], "<u4").tobytes()
        for rows in batches:
            for i in range(0, rows.num_rows, 256):
                some, out = rows.slice(i, 256).to_pydict(), []
                texts = encode.ids([t or "" for t in some["text"]])
                for row, doc, ids in zip(some["row"], some["doc_id"], texts):
                    total = len(ids) // 4 + 1
                    begin, stop, piece = 0, (total - 1) % room + 1, 0
                    while begin < total:
                        out.append((row, doc, piece, begin, stop - begin))
                        begin, stop, piece = stop, stop + room, piece + 1
                # Pieces follow each other in the joined ids as they do in ``out``.
                ids = pa.py_buffer(b"".join(x + end for x in texts))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
                bounds = np.cumsum([0, *(4 * x[4] for x in out)], dtype=np.int32)
                columns.append(pa.Array.from_buffers(pa.binary(), len(out), [None, pa.py_buffer(bounds), ids]))
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "piece", "start", "length", "ids"])

    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(run, PIECES)


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each length, and the number of sequences."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(room + 1)]
    mask = count = 0  # bit r of the mask: some sequence has r tokens of room left
    order = np.argsort(-lengths, kind="stable")
    for k, size in zip(order.tolist(), lengths[order].tolist()):
        fits = mask >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = free[left].pop()
            if not free[left]:
                mask &= ~(1 << left)
        else:
            left, b, count = room, count, count + 1
        bins[k], offsets[k] = b, room - left
        left -= size
        if left:
            free[left].append(b)
            mask |= 1 << left
    return bins, offsets, count


def least_sequences(lengths: np.ndarray, room: int) -> int:
    """Lower bound on the sequences needed, by two families of dual feasible functions.

    A dual feasible function maps lengths so that whatever fits together still
    does; the mapped total, rounded up, is then a bound.
    """
    count = np.bincount(lengths, minlength=room + 1)
    size = np.arange(room + 1)
    best = -(-int((count * size).sum()) // room)
    # Lengths over room - a fill a sequence, lengths under a count as nothing.
    many, total = np.cumsum(count), np.cumsum(count * size)
    for a in range(1, room // 2 + 1):
        large = many[room] - many[room - a]
        best = max(best, int(large) - (-int(total[room - a] - total[a - 1]) // room))
    # Lengths are rounded to multiples of room / k, exact multiples stay.
    for k in range(1, 21):
        scaled = (k + 1) * size
        mapped = np.where(scaled % room == 0, size * k, scaled // room * room)  # in units of 1 / (k * room)
        best = max(best, -(-int((count * mapped).sum()) // (k * room)))
    return best


def _packer(room: int, attempt: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group; ``again`` marks documents that should be exchanged."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row"])
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets, count = best_fit_decreasing(lengths, room)
        filled = np.bincount(bins, weights=lengths, minlength=count)
        open_ = filled < room if count > least_sequences(lengths, room) else np.arange(count) == filled.argmin()
        return pd.DataFrame({"row": rows["row"], "length": lengths, "sequence_id": (attempt << 56) + (int(key[0]) << 32) + bins,
                             "offset": offsets, "again": open_[bins]})

    return pack


def pack_lengths(items: DataFrame, room: int, group_rows: int = 50_000, rounds: int = 3) -> DataFrame:
    """row, sequence_id, offset for items (row, length), each shorter than ``room``."""
    done, old, total = [], None, items.count()
    for attempt in range(rounds):
        groups = max(1, -(-total // group_rows))

        group = F.pmod(F.xxhash64("row", F.lit(attempt)), F.lit(groups)).alias("g")
        new = stored(items.select("row", "length", group).groupBy("g").applyInPandas(_packer(room, attempt), PLACED), "packed")
        if old is not None:
            sequences = lambda df: df.select("sequence_id").distinct().count()
            if sequences(new) >= sequences(old):
                break
        if old is not None:
            done[-1] = done[-1].where(~F.col("again"))
        done.append(new)
        old = new.where("again")
        total = old.count()
        if groups == 1 or not total:
            break
        items = old.select("row", "length")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("row", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 1024, plain_text: bool = False) -> DataFrame:
    """Every piece with its sequence: doc_id, piece, start, length, ids, sequence_id, offset, row.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers; they lie in
    the sequence from ``offset`` on.  With ``plain_text``, strings of special tokens in
    a text are encoded as ordinary text, so no document can end a sequence early.
    ``row`` tells repeated rows apart.  Full pieces have a sequence each.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, end_id, room, plain_text), "pieces")
    short = pieces.where(F.col("length") < room)
    full = pieces.where(F.col("length") == room).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    placed = pack_lengths(short.select("row", "length"), room)
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "row"]
    return short.join(placed, "row").select(columns).unionByName(full.select(columns))
