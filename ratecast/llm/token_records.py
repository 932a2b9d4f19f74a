"""Token ids in length-delimited binary records, with an offset index.

Documents are written in ascending doc_id order, one file per partition.  A
record is: payload length (8 bytes), masked checksum of those 8 bytes, payload,
masked checksum of the payload; checksums are CRC-32, rotated right by 15 bits
plus a constant, so that data holding its own checksum still checks.  The payload
is the document's ids as little-endian integers of 2 bytes where the vocabulary
allows it, else 4.  All integers are little-endian.

The index is a Parquet table with each document's file, byte offset and token
position.  Readers can shuffle it and fetch records in any order.  A task writes
a file under a name of its own, and the index names only files of tasks that
committed: a retried task never leaves a torn or doubled record behind the index.

Defined results: a null text is empty and gets the end id alone; repeated rows
are written as often as they come; rows without doc_id come first.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.tokens import encoder
from ratecast.session import file_system

INDEX = "doc_id long, shard int, file string, offset long, place long, n_tokens long, width int"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(stream) -> bytes:
    """The payload at the stream's position; raises ValueError if a checksum is wrong."""
    head = stream.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode and write all ``docs`` below ``folder``; returns the stored index.

    ``folder`` must be new and reachable from every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard = encoder(tokenizer), TaskContext.get().partitionId()
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        files, base = file_system(folder)
        files.create_dir(f"{base}/records", recursive=True)
        name, out, offset, place = f"{shard:06d}-{uuid.uuid4().hex}.rec", None, 0, 0
        end = np.array([end_id], "<u4").tobytes()
        try:
            for rows in batches:
                out = out or files.open_output_stream(f"{base}/records/{name}")
                index = []
                texts = rows["text"].fillna("").tolist()
                for i in range(0, len(texts), 256):
                    for ids in encode.ids(texts[i:i + 256]):
                        tokens = np.frombuffer(ids + end, "<u4")
                        record = frame(tokens.astype(f"<u{width}").tobytes())
                        out.write(record)
                        index.append((offset, place, len(tokens)))
                        offset, place = offset + len(record), place + len(tokens)
                at = pd.DataFrame(index, columns=["offset", "place", "n_tokens"])
                yield pd.DataFrame({"doc_id": rows["doc_id"], "shard": shard, "file": name}).reset_index(drop=True).join(at).assign(width=width)
        finally:
            if out:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first()).mapInPandas(run, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``: tokens of all documents before this one.

    Sums over files have one row per file; only they are added up in one place.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(F.broadcast(files.select("shard", before.alias("before"))), "shard").withColumn("start", F.col("before") + F.col("place")).drop("before", "place")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each indexed record, read from its file.

    The checksum is taken over the ids as unsigned 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(folder)
        name, stream = None, None
        for rows in batches:
            sizes, sums = [], []
            for r in rows.itertuples():
                if r.file != name:
                    if stream:
                        stream.close()
                    name, stream = r.file, files.open_input_file(f"{base}/records/{r.file}")
                if stream.tell() != r.offset:
                    stream.seek(r.offset)
                tokens = np.frombuffer(read_frame(stream), f"<u{r.width}").astype("<u4")
                sizes.append(len(tokens))
                sums.append(zlib.crc32(tokens.tobytes()))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["start"], "n_tokens": sizes, "ids_crc32": sums})

    return index.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
