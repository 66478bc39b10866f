"""Store a corpus as flat files of token ids that a training job can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard has three little-endian arrays:

- ``<name>.tokens``: all token ids, as uint16 if the vocabulary fits, otherwise uint32;
- ``<name>.offsets``: uint64 start offset of each document, plus the end offset of the last one;
- ``<name>.doc_ids``: int64. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards with their global token and document offsets. Every
task attempt writes to a unique file name and the manifest is committed last, so partial output from
a lost executor is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, length, xxhash64
from tokenizers import Tokenizer

from salesmart.llm.corpus import read_model_file, text_bytes, valid_text_bytes
from salesmart.llm.texts import (
    TextBuffer,
    as_bytes,
    iter_chunks,
    to_list_array,
    slice_by_size,
)
from salesmart.operators.ordered import with_running_totals
from salesmart.sources import files
from salesmart.sources.scratch import temporary_table

_SHARD_SCHEMA = (
    "shard int, name string, token_bytes int, n_documents long, n_tokens long"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_document long, first_token long"
_SHARD_ARRAY_NAMES = ("tokens", "offsets", "doc_ids")

_CHUNK_BYTES = 1 << 22
_TOKENS_PER_BATCH = 1 << 21
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 128
_SEPARATOR = b"^ "


@dataclass(frozen=True)
class EncodingConfig:
    """The path of a ``tokenizers`` model file and the end-of-document token id.

    Set ``word_by_word`` only for a tokenizer that splits on whitespace and drops it. Each distinct
    word is then encoded once per task, which is many times faster.
    """

    tokenizer_path: str
    end_id: int
    word_by_word: bool = False


def write_token_files(
    docs: DataFrame, folder: str, encoding: EncodingConfig, shard_bytes: int = 1 << 27
) -> None:
    """Tokenize the documents and write shards of about ``shard_bytes`` of text to a new folder.

    Executors write through Arrow, so ``folder`` must be a shared mount or a URI that Arrow supports.
    A null or empty text encodes to just the end id, and duplicate rows are preserved. Ties on
    ``doc_id`` are broken by text hash, and null ids sort last. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    location = files.qualify_path(spark, folder)
    broadcast_model = spark.sparkContext.broadcast(
        read_model_file(spark, encoding.tokenizer_path)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, _CHUNK_BYTES)
        if (first := next(chunks, None)) is not None:
            yield _write_shard(
                chain([first], chunks),
                location,
                _Encoder(broadcast_model.value, encoding),
            )

    total_bytes = docs.agg(F.sum(length(text_bytes()))).first()[0] or 0
    n_shards = max(spark.sparkContext.defaultParallelism, total_bytes // shard_bytes)
    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    texts = docs.select(col("doc_id").cast("long"), valid_text_bytes())
    texts = texts.withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with temporary_table(
        sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA)
    ) as shards:
        sizes = {"first_document": col("n_documents"), "first_token": col("n_tokens")}
        totals = with_running_totals(shards, ["shard"], **sizes)
        manifest = totals.withColumns(
            {name: col(name) - size for name, size in sizes.items()}
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array, or a binary column of little-endian uint32 values if ``packed``.
    """
    location = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(location, shard, packed)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<long>'}"
    )
    return manifest.repartitionByRange(max(1, manifest.count()), "shard").mapInArrow(
        read_partition, schema
    )


class _Encoder:
    """A per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, model: bytes, encoding: EncodingConfig):
        # Disable tokenizer threading, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encoding = encoding
        self._known: dict[bytes, bytes] = {}
        max_token_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._separator = self._ids(_SEPARATOR)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the end offsets."""
        if self._encoding.word_by_word:
            words, offsets = texts.words()
            dict_array = words.to_arrow().dictionary_encode()
            word_tokens = pa.array(
                self._remembered(as_bytes(dict_array.dictionary)), pa.large_binary()
            )
            encoded = TextBuffer.of(word_tokens.take(dict_array.indices))
            ends = encoded.bounds[offsets[1:]]
        else:
            encoded = TextBuffer.of(
                pa.array(self._each(as_bytes(texts.to_arrow())), pa.large_binary())
            )
            ends = encoded.bounds[1:]
        ends = ends // self.id_type.itemsize
        ids = np.insert(encoded.data.view(self.id_type), ends, self._encoding.end_id)
        return ids, ends + np.arange(1, len(ends) + 1)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _each(self, texts: list[bytes]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _together(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one tokenizer call, or with ``_each`` if the separator is ambiguous."""
        ids = self._ids(_SEPARATOR.join([*words, b""]))
        is_separator = ids == self._separator[0]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words) or len(self._separator) > 1:
            return self._each(words)
        offsets = np.append(0, ends - np.arange(len(words))) * ids.itemsize
        return as_bytes(
            TextBuffer(ids[~is_separator].view(np.uint8), offsets).to_arrow()
        )

    def _remembered(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            has_capacity = len(self._known) < _WORD_CACHE_SIZE
            for i, ids in zip(
                batch_indices, self._together([words[i] for i in batch_indices])
            ):
                encoded[i] = ids
                if has_capacity and len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = ids
        return encoded


def _resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path of a qualified location. Local reads are memory-mapped."""
    if location.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(location)


def _write_shard(
    chunks: Iterable[pa.RecordBatch], location: str, encoder: _Encoder
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06}-{uuid.uuid4().hex}"
    file_system, folder = _resolve_file_system(location)
    file_system.create_dir(folder)
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{folder}/{name}.{suffix}")
            )
            for suffix in _SHARD_ARRAY_NAMES
        )
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, ends = encoder.encode(TextBuffer.of(chunk["text"]))
            token_file.write(ids)
            offset_file.write((n_tokens + ends).astype("<u8"))
            doc_id_file.write(chunk["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
    return pa.record_batch(
        {
            "shard": np.int32([shard_id]),
            "name": [name],
            "token_bytes": np.int32([encoder.id_type.itemsize]),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(location: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_file_system(location)
    width = shard["token_bytes"]
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                file_system.open_input_file(f"{folder}/{shard['name']}.{suffix}")
            )
            for suffix in _SHARD_ARRAY_NAMES
        )
        offsets = np.frombuffer(offset_file.read(), "<u8").astype(np.int64)
        doc_ids = pa.array(np.frombuffer(doc_id_file.read(), "<i8"))
        if (
            len(offsets) != shard["n_documents"] + 1
            or token_file.size() != shard["n_tokens"] * width
        ):
            raise OSError(
                f"{shard['name']} does not have the size that the manifest states"
            )
        doc_ids = pa.concat_arrays(
            [doc_ids, pa.nulls(len(offsets) - 1 - len(doc_ids), pa.int64())]
        )

        for doc_slice in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
            base_offset = offsets[doc_slice.start]
            batch_offsets = offsets[doc_slice.start : doc_slice.stop + 1] - base_offset
            ids = np.frombuffer(
                token_file.read_buffer(int(batch_offsets[-1]) * width), f"<u{width}"
            )
            if packed:
                column = TextBuffer(
                    ids.astype("<u4").view(np.uint8), 4 * batch_offsets
                ).to_arrow()
                column = column.cast(pa.binary())
            else:
                column = to_list_array(batch_offsets, ids.astype(np.int64))
            start = shard["first_token"] + offsets[doc_slice]
            yield pa.record_batch(
                {"doc_id": doc_ids[doc_slice], "start": start, "token_ids": column}
            )
