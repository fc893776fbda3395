"""Token-id files: the ids of many documents in one array, with compact boundaries.

Layout of a file: the ids as little-endian unsigned integers of 2 or 4 bytes, then two
Elias-Fano sequences (document ids and document starts), then a JSON footer, its
length in 4 bytes and the magic ``TOKEF001``. Every file holds a range of document ids
in ascending order, and a manifest table lists the files in that order.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload import fsutil

MAGIC = b"TOKEF001"
_SAMPLE = 256
_MANIFEST = "part int, file string, n_docs long, n_tokens long"
#: White space other than single spaces and line ends between words or lines.
_UNEVEN = re.compile(r"\A\s|\s\s|[^\S \n]|\s\Z")
#: Words whose ids a worker remembers.
_REMEMBERED = 600_000
_TEXTS_AT_ONCE = 256


class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(range / length)`` bits a value.

    The low bits lie in a packed array. The high bits are unary, so value ``i`` is the
    ``i``-th set bit; the position of every 256th set bit makes ``select`` look at a
    short stretch only.
    """

    def __init__(self, count: int, low_bits: int, first: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits, self.first = count, low_bits, first
        self._low = np.frombuffer(low, np.uint8)
        self._high = np.frombuffer(high, np.uint8)
        self._samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        first = int(values[0]) if len(values) else 0
        rest = values.astype(np.uint64) - np.uint64(first % (1 << 64))
        span = int(rest[-1]) if len(values) else 0
        low_bits = max(0, (span // max(1, len(values))).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((rest[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        return cls(len(values), low_bits, first, low.tobytes(), high.tobytes(), ones[::_SAMPLE].astype("<u4").tobytes())

    def _lows(self, start: int, stop: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(stop - start, np.uint64)
        a, b = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self._low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 :][: b - a]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(-1, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value ``i`` of the sequence."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = i // _SAMPLE
        at = int(self._samples[block])
        end = int(self._samples[block + 1]) if block + 1 < len(self._samples) else len(self._high) * 8
        bits = np.unpackbits(self._high[at // 8 : -(-(end + 1) // 8)], bitorder="little")[at % 8 :]
        high = at + int(np.flatnonzero(bits)[i % _SAMPLE]) - i
        return self.first + (high << self.low_bits) + int(self._lows(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """The whole sequence as signed 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        high = (ones - np.arange(len(ones))).astype(np.uint64) << np.uint64(self.low_bits)
        return (high + self._lows(0, self.count) + np.uint64(self.first % (1 << 64))).astype(np.int64)

    def parts(self) -> list[bytes]:
        return [self._low.tobytes(), self._high.tobytes(), self._samples.tobytes()]

    def header(self) -> list[int]:
        return [self.count, self.low_bits, self.first, len(self._low), len(self._high), len(self._samples) * 4]

    @classmethod
    def read(cls, header: list[int], stream) -> EliasFano:
        return cls(*header[:3], *(stream.read(size) for size in header[3:]))


class WordEncoder:
    """Encode whole texts with a byte-level tokenizer, each distinct word once.

    The tokenizer's split starts a piece before every space or line end that stands
    alone, and another after a line end. Words between them therefore have the same ids
    alone as within their text. Texts with runs of white space or with other white space
    are encoded as they are.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._dtype = dtype
        self._line_end = self._ids("\n")
        self._inner: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._dtype)

    def _learn(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        """Encode new words together, one in a line."""
        if len(known) > _REMEMBERED:
            known.clear()
        new = [word for word in words if word]
        known[""] = b""
        for start in range(0, len(new), 20_000):
            some = new[start : start + 20_000]
            ids = self._ids("\n".join([before + word for word in some]))
            data, width = ids.tobytes(), ids.itemsize
            ends = (np.flatnonzero(ids == self._line_end[0]) * width).tolist() + [len(data)]
            known.update(zip(some, [data[a:b] for a, b in zip([0, *(end + width for end in ends[:-1])], ends)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        plain = [not _UNEVEN.search(text) for text in texts]
        split = [[line.split(" ") for line in text.split("\n")] if even else [] for text, even in zip(texts, plain)]
        firsts, inner = {line[0] for lines in split for line in lines}, {word for lines in split for line in lines for word in line[1:]}
        for known, words, before in ((self._first, firsts, ""), (self._inner, inner, " ")):
            if missing := words - known.keys():
                self._learn(known, words if len(known) > _REMEMBERED else missing, before)
        first, get, line_end = self._first, self._inner.__getitem__, self._line_end.tobytes()
        return [
            line_end.join([first[line[0]] + b"".join(map(get, line[1:])) for line in lines]) if even else self._ids(text).tobytes()
            for text, even, lines in zip(texts, plain, split)
        ]


_encoders: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, partitions: int | None = None) -> DataFrame:
    """Encode ``doc_id, text`` of ``docs`` and write the ids under ``folder``.

    Files hold ascending ranges of doc_id; equal ids are ordered by text. A null text is
    encoded like an empty one; every document ends with ``end_id``. Rows with a null
    doc_id cannot be addressed and make the job fail. Other columns are ignored.
    Returns the manifest (``part, file, n_docs, n_tokens``), which is stored beside the
    files. A task that runs twice writes two files, of which the manifest names one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        model = source.read()
    shared = spark.sparkContext.broadcast(model)
    size = max(max(json.loads(model)["model"]["vocab"].values()), end_id, *(t["id"] for t in json.loads(model)["added_tokens"]), 0)
    dtype = "<u2" if size < 1 << 16 else "<u4"
    folder = fsutil.normalize(folder)

    def write(batches):
        key = f"{hash(shared.value)}{dtype}"
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value, dtype)
        encode, end = _encoders[key].encode, np.array([end_id], dtype).tobytes()
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.bin"
        stream, ids, lengths = None, [], []
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                some = batch.slice(start, _TEXTS_AT_ONCE)
                if stream is None:
                    filesystem, base = fsutil.resolve(folder)
                    filesystem.create_dir(base, recursive=True)
                    stream = filesystem.open_output_stream(f"{base}/{name}", compression=None)
                ids.append(some.column("doc_id").to_numpy(zero_copy_only=False))
                for found in encode([text or "" for text in some.column("text").to_pylist()]):
                    stream.write(found + end)
                    lengths.append((len(found) + len(end)) // len(end))
        if stream is None:
            return
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        sequences = [EliasFano.of(np.concatenate(ids)), EliasFano.of(bounds)]
        for sequence in sequences:
            for part in sequence.parts():
                stream.write(part)
        footer = json.dumps({"dtype": dtype, "tokens": int(bounds[-1]), "doc_ids": sequences[0].header(), "starts": sequences[1].header()}).encode()
        stream.write(footer + struct.pack("<I", len(footer)) + MAGIC)
        stream.close()
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name, "n_docs": len(lengths), "n_tokens": int(bounds[-1])}], pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.when(F.col("doc_id").isNull(), F.raise_error(F.lit("doc_id is null"))).otherwise(F.col("doc_id").cast("long")).alias("doc_id"), "text")
    order = ["doc_id", "text"]
    ranged = rows.repartitionByRange(partitions, "doc_id") if partitions else rows.repartitionByRange("doc_id")
    ranged.sortWithinPartitions(*order).mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


class TokenFile:
    """Read access to one file: any document by its position, or all in order."""

    def __init__(self, uri: str):
        filesystem, path = fsutil.resolve(uri)
        self._stream = filesystem.open_input_file(path)
        size = self._stream.size()
        self._stream.seek(size - 12)
        length, magic = struct.unpack("<I8s", self._stream.read(12))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        self._stream.seek(size - 12 - length)
        footer = json.loads(self._stream.read(length))
        self.dtype = np.dtype(footer["dtype"])
        self._stream.seek(footer["tokens"] * self.dtype.itemsize)
        self.doc_ids = EliasFano.read(footer["doc_ids"], self._stream)
        self.starts = EliasFano.read(footer["starts"], self._stream)

    def ids(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of this file."""
        start, stop = self.starts.select(i), self.starts.select(i + 1)
        self._stream.seek(start * self.dtype.itemsize)
        return np.frombuffer(self._stream.read((stop - start) * self.dtype.itemsize), self.dtype)

    def documents(self):
        """Each document's id, start and token ids, read in one sweep."""
        starts = self.starts.values()
        self._stream.seek(0)
        for doc_id, start, stop in zip(self.doc_ids.values().tolist(), starts[:-1].tolist(), starts[1:].tolist()):
            yield doc_id, start, np.frombuffer(self._stream.read((stop - start) * self.dtype.itemsize), self.dtype)

    def close(self) -> None:
        self._stream.close()


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Describe every document from its file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it over all files; the checksum is
    taken over the ids as little-endian unsigned 32-bit integers. The running sum over
    the manifest has one row for each file.
    """
    folder = fsutil.normalize(folder)
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("part", "file", before.alias("offset"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                source, rows = TokenFile(f"{folder}/{file['file']}"), []
                for doc_id, start, ids in source.documents():
                    rows.append((doc_id, file["offset"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
                        rows = []
                source.close()
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
