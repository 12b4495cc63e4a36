"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, in ascending id order and each closed by an end id, form one stream.
It is cut into sequences of fixed length, stored as fixed-size lists beside a mask that is false
on the padding of a file's last sequence.  Readers map a file into memory and slice any sequence
or document without copying.  An index table names the file, offset and length of every document.

A task writes each file under a new name and reports it in the index, which Spark commits; files
of lost or repeated attempts are never in the index and can be removed by age.
"""

from __future__ import annotations

import functools
import itertools
import json
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids in a sequence.
SEQUENCE = 2048
#: Sequences in one record batch of a file.
BATCH = 512
#: Words whose ids a worker remembers, about 60 MB.
MEMO = 400_000
#: Characters of the longest remembered word.
LONGEST = 64
#: Bytes of the documents encoded at a time.
SLICE = 2_000_000

INDEX = "doc_id long, part int, file string, offset long, n_tokens long"


def flags(*groups: Iterable[int]) -> np.ndarray:
    """For every byte the number of the group that holds it as a bit: 1, 2, and so on."""
    found = np.zeros(256, np.uint8)
    for bit, group in enumerate(groups):
        found[list(group)] |= 1 << bit
    return found


LETTERS = string.ascii_letters.encode()
#: First and second byte of a pair that is cut: before a white space ahead of another character, and
#: between a letter and another ASCII character.  Left out are lead bytes that white space can have.
FIRST = flags(b"\t\n\v\f\r ", LETTERS)
SECOND = flags({*range(33, 256)} - {0xC2, 0xE1, 0xE2, 0xE3}, {*range(128)} - {*LETTERS})


class WordMemo:
    """Encodes texts with one tokenizer, remembering the ids of words.

    The byte-level splitting rule always begins a token at the last white space before other
    characters and behind a run of letters.  Texts are cut at such places, and every distinct piece
    is encoded once, so the ids equal those of the whole text.  Texts with a special token written
    out stay whole, and so do all texts if the tokenizer splits by another rule.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.ids: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in special]
        rules = json.loads(self.tokenizer.to_str())
        split = rules["pre_tokenizer"] or {}
        byte_level = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        spaced = any(token.lstrip or token.rstrip or token.content.split() != [token.content] for token in special)
        self.cuts = byte_level and rules["normalizer"] is None and not spaced
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        #: Whether the text of an id begins with a space, which byte-level tokens write as G-dot.
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def cut(self, texts: pa.LargeStringArray, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts begin in their joint bytes, and the end of the last one."""
        whole = np.full(len(texts), not self.cuts)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        pairs = FIRST[data[:-1]] & SECOND[data[1:]]
        starts = np.unique(offsets)
        pairs[starts[1:-1] - 1] = 0
        begins = np.zeros(len(data) + 1, bool)
        begins[:-2] = pairs == 1
        begins[1:-1] |= pairs == 2
        for i in np.flatnonzero(whole):
            begins[offsets[i] : offsets[i + 1]] = False
        begins[starts] = True
        return np.flatnonzero(begins)

    def learn(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """New pieces with their ids, encoded many at a time."""
        # Pieces whose only white space is a space at the start need no marks between them.
        joint = [piece for piece in pieces if self.cuts and piece[0] == " " and piece.split() == [piece[1:]]]
        for some in itertools.batched(joint, 200):
            (encoded,) = self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)
            ids = np.array(encoded.ids, self.dtype)
            yield from zip(some, self.parts(ids, np.flatnonzero(self.begins[ids])), strict=True)
        for some in itertools.batched(set(pieces).difference(joint), 200):
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            starts = np.searchsorted(encoded.word_ids, np.arange(len(some)))
            yield from zip(some, self.parts(np.array(encoded.ids, self.dtype), starts), strict=True)

    def parts(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        stored, at = ids.tobytes(), (starts * self.dtype.itemsize).tolist()
        return [stored[start:end] for start, end in itertools.pairwise([*at, len(stored)])]

    def look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of every piece; new ones are remembered if they are short."""
        if len(self.ids) > MEMO:
            # Words met first are the frequent ones.
            self.ids = dict(itertools.islice(self.ids.items(), MEMO // 2))
        found = list(map(self.ids.get, pieces))
        new = dict(self.learn([piece for piece, ids in zip(pieces, found, strict=True) if ids is None]))
        self.ids.update((piece, ids) for piece, ids in new.items() if len(piece) <= LONGEST)
        return [new[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of every text as bytes of `dtype`; none for NULL."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], "<i8")[texts.offset :][: len(texts) + 1]
        if len(texts) == 0 or offsets[0] == offsets[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        begins = self.cut(texts, offsets, data)
        pieces = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.look_up(words), pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], "<i8")[np.searchsorted(begins, offsets)].tolist()
        stored = memoryview(ids.buffers()[2] or b"")
        return [bytes(stored[start:end]) for start, end in itertools.pairwise(ends)]


@functools.lru_cache(maxsize=1)
def word_memo(tokenizer_file: str) -> WordMemo:
    """One memo per Python worker, kept from task to task."""
    return WordMemo(tokenizer_file)


class SequenceFile:
    """Writes a stream of ids as sequences of one Arrow file."""

    def __init__(self, path: str, dtype: np.dtype, length: int) -> None:
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(name.rpartition("/")[0])
        self.sink = files.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.dtype, self.length, self.waiting, self.size, self.total = dtype, length, [], 0, 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        self.total += len(ids) // self.dtype.itemsize
        if self.size >= self.length * BATCH:
            self.flush()

    def flush(self, last: bool = False) -> None:
        """Write full batches; the last one holds what is left, padded to whole sequences.

        All other batches are full, so an offset alone tells where its id is.
        """
        ids, full = np.frombuffer(b"".join(self.waiting), self.dtype), self.length * BATCH
        whole = len(ids) // full * full
        for k in range(0, whole, full):
            self.write(ids[k : k + full], full)
        rest = ids[whole:]
        if last and len(rest):
            self.write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
            rest = rest[:0]
        self.waiting, self.size = [rest.tobytes()], len(rest)

    def write(self, ids: np.ndarray, real: int) -> None:
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
            for values, field in zip((ids, np.arange(len(ids)) < real), self.schema, strict=True)
        ]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        self.flush(last=True)
        self.writer.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, partitions: int, end_id: int = 0, length: int = SEQUENCE
) -> DataFrame:
    """Encode `text` of every document into `folder` and return the stored index.

    Documents are dealt to the files by ranges of `doc_id`.  NULL and empty texts hold only the
    end id.  An empty table gives an empty index.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        memo, out, part = None, None, TaskContext.get().partitionId()
        for batch in batches:
            if memo is None:
                memo, path = word_memo(tokenizer_file), f"{folder}/ids/{part:06}-{uuid.uuid4().hex}.arrow"
                out, end = SequenceFile(path, memo.dtype, length), np.array([end_id], memo.dtype).tobytes()
            step = 1 + len(batch) * SLICE // (batch.nbytes + SLICE)
            for k in range(0, len(batch), step):
                some = batch.slice(k, step)
                offsets, sizes = [], []
                for ids in memo.encode(some["text"]):
                    offsets.append(out.total)
                    out.add(ids)
                    out.add(end)
                    sizes.append(out.total - offsets[-1])
                n = len(some)
                columns = [some["doc_id"], pa.array([part] * n, pa.int32()), pa.array([path] * n), offsets, sizes]
                yield pa.record_batch(columns, names=["doc_id", "part", "file", "offset", "n_tokens"])
        if out:
            out.close()

    ranged = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(encode, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def open_ids(path: str) -> Callable[[int, int], np.ndarray]:
    """A function that gives the ids from an offset of a file, as a view wherever one batch holds them."""
    files, name = fs.FileSystem.from_uri(path)
    source = pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)
    reader = pa.ipc.open_file(source)
    batches = [reader.get_batch(i)["ids"].flatten().to_numpy() for i in range(reader.num_record_batches)]
    step = len(batches[0])

    def slice_ids(offset: int, size: int) -> np.ndarray:
        first, last = offset // step, (offset + size - 1) // step
        parts = [batches[b][max(0, offset - b * step) : offset + size - b * step] for b in range(first, last + 1)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    return slice_ids


def checksums(index: DataFrame) -> DataFrame:
    """Every document's place in the stream, its length and the checksum of its stored ids.

    `start` counts the ids of all documents before it, `ids_crc32` covers its ids as
    little-endian 32-bit integers, read back from the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids = None, None
        for batch in batches:
            sums = []
            for path, offset, size in zip(*(batch[c].to_pylist() for c in ("file", "offset", "n_tokens")), strict=True):
                if path != current:
                    current, ids = path, open_ids(path)
                sums.append(zlib.crc32(ids(offset, size).astype("<u4").tobytes()))
            yield pa.record_batch(
                [batch["doc_id"], batch["part"], batch["offset"], batch["n_tokens"], pa.array(sums, pa.int64())],
                names=["doc_id", "part", "offset", "n_tokens", "ids_crc32"],
            )

    # One row per file: the running total over them is small.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    stored = index.mapInArrow(read, "doc_id long, part int, offset long, n_tokens long, ids_crc32 long")
    return stored.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def encoded_documents(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write the token files of all documents and describe every document from them."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checksums(write_token_files(docs, tokenizer_file, folder, partitions))


def read_sequences(spark: SparkSession, index: DataFrame) -> DataFrame:
    """All sequences of the files in an index, with masks, as a DataFrame (`file`, `ids`, `mask`)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with pa.ipc.open_file(files.open_input_file(name)) as reader:
                    for i in range(reader.num_record_batches):
                        found = reader.get_batch(i)
                        ids = found["ids"].cast(pa.list_(pa.int32()))
                        mask = found["mask"].cast(pa.list_(pa.bool_()))
                        yield pa.record_batch([pa.array([path] * len(found)), ids, mask], names=["file", "ids", "mask"])

    return index.select("file").distinct().mapInArrow(read, "file string, ids array<int>, mask array<boolean>")
