"""Token-id files of independent zstandard frames with a seek table.

A file holds one zstandard frame per document, then two skippable frames: the
documents' ids and the seek table.  The seek table is that of the public
"zstd seekable format": per frame its compressed size, its size and a checksum
(the low 32 bits of XXH64 of the content), then a footer.  Any zstandard tool
can unpack the whole file; ``read_documents`` fetches and unpacks only the
frames asked for.

Ids are little-endian unsigned 32-bit integers, each document's followed by an
end id.  Files follow one another in ascending ``doc_id`` order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm import text_bytes
from voltaic.llm.scratch import Scratch, split_count
from voltaic.llm.tokens import encoder

_SKIP, _SEEK_MAGIC, _CHECKSUMS = 0x184D2A50, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])

FILES = "path string, first_doc long, n_docs long, n_tokens long"
LENGTHS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith(("/", "file:")) else f"/{uri}")


class FrameWriter:
    """Writes one file; it appears under its name only when complete."""

    def __init__(self, uri: str):
        self.store, self.path = _place(uri)
        self.partial = f"{self.path}.{uuid.uuid4().hex}.partial"
        self.out = self.store.open_output_stream(self.partial)
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.entries, self.doc_ids, self.n_tokens = [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document as a frame of its own."""
        raw = ids.astype("<u4").tobytes()
        frame = self.pack(raw)
        self.out.write(frame)
        self.entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.doc_ids.append(-(2**63) if doc_id is None else doc_id)
        self.n_tokens += len(ids)

    def close(self) -> None:
        """Write document ids and seek table, then publish the file."""
        names = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", _SKIP, len(names)) + names)
        table = np.array([*self.entries, (8 + len(names), 0, 0)], _ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries) + 1, _CHECKSUMS, _SEEK_MAGIC)
        self.out.write(struct.pack("<II", _SKIP | 0xE, len(table) + len(footer)) + table + footer)
        self.out.close()
        self.store.move(self.partial, self.path)


def read_documents(uri: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of the wanted documents, or of all, in file order; checks each frame's checksum."""
    store, path = _place(uri)
    with store.open_input_file(path) as file:
        size = file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEK_MAGIC:
            raise ValueError(f"{uri} ends without a seek table")
        table = np.frombuffer(file.read_at(12 * n, size - 9 - 12 * n), _ENTRY)
        begins = np.cumsum(table["packed"].astype(np.int64)) - table["packed"]
        doc_ids = np.frombuffer(file.read_at(int(table["packed"][-1]) - 8, int(begins[-1]) + 8), "<i8")
        rows = np.arange(n - 1) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted)))
        unpack = zstandard.ZstdDecompressor().decompress
        for row in rows:
            packed = file.read_at(int(table["packed"][row]), int(begins[row]))
            raw = unpack(packed, max_output_size=int(table["size"][row]))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != table["check"][row]:
                raise ValueError(f"{uri}: document {doc_ids[row]} is damaged")
            yield None if doc_ids[row] == -(2**63) else int(doc_ids[row]), np.frombuffer(raw, "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``text`` of every row and write the ids to files in ``folder``, ordered by ``doc_id``.

    Returns one row per file: path, first_doc, n_docs, n_tokens.  A null text
    is empty and holds just the end id; a null ``doc_id`` sorts first; rows
    that repeat a ``doc_id`` each keep their own frame; an empty table gives no
    file.  Other columns are ignored.  A task that runs again writes a new
    file of its own, and only files named in the result belong to the set.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = encoder(tokenizer).encode, None, f"{folder}/{uuid.uuid4().hex}.zst"
        for batch in batches:
            row = 0
            for texts in text_bytes.runs(batch["text"], 4 << 20):
                for ids in encode(texts):
                    writer = writer or FrameWriter(path)
                    writer.add(batch["doc_id"][row].as_py(), np.append(ids, np.uint32(end_id)))
                    row += 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "first_doc": writer.doc_ids[0], "n_docs": len(writer.doc_ids), "n_tokens": writer.n_tokens}],
                pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    _place(folder)[0].create_dir(_place(folder)[1], recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, FILES)


def read_lengths(files: DataFrame) -> DataFrame:
    """Per document, read from the files: its place among all ids, its length and a CRC-32 of its ids.

    ``files`` is a stored table from ``write_token_files``.  The running total
    over files is summed on the driver: one row per file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for doc_id, ids in read_documents(file["path"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=schema)

    start, placed = 0, []
    for path, n_tokens in files.orderBy("first_doc").select("path", "n_tokens").collect():
        placed.append((path, start))
        start += n_tokens
    spark = files.sparkSession
    table = spark.createDataFrame(placed, "path string, start long").repartition(max(1, min(len(placed), split_count(spark))))
    return table.mapInArrow(read, LENGTHS)


def token_lengths(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files on the shared folder and report each document as read back."""
    scratch = Scratch(docs.sparkSession, "token-files")
    files = scratch.save(write_token_files(docs, scratch.path("ids"), tokenizer, end_id), "files")
    return read_lengths(files)
