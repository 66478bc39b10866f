"""Store batches of texts in a contiguous byte buffer for vectorized processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ChunkFunction = Callable[[pa.RecordBatch], Sequence]

_CHUNK_BYTES = 1 << 19
_REUSED_BYTES = 31 << 20

# Two odd constants with well-distributed bits, each defining a separate hash function.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated byte strings: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def words(self) -> tuple[TextBuffer, np.ndarray]:
        """Split on ASCII whitespace, returning the words and the word offsets of each text.

        Each word has one trailing space, so any sequence of words is a slice of ``data``.
        """
        padded = np.insert(self.data, self.bounds[1:], 0x20)
        is_space = (padded == 0x20) | ((padded >= 0x09) & (padded <= 0x0D))
        follows_word = np.concatenate([[False], ~is_space[:-1]])
        ends = np.flatnonzero(is_space & follows_word)
        padded[ends] = 0x20
        data = padded[~is_space | follows_word]
        words = TextBuffer(
            data, np.concatenate([[0], np.flatnonzero(data == 0x20) + 1])
        )
        return words, np.searchsorted(ends, self.bounds + np.arange(len(self.bounds)))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        offset = starts.min(initial=len(self.data))
        data = self.data[offset : ends.max(initial=0)].tobytes()
        return [
            data[a:b]
            for a, b in zip((starts - offset).tolist(), (ends - offset).tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string, hashing each distinct value only once."""
        encoded = self.to_arrow().dictionary_encode()
        distinct_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary))
        return np.fromiter(distinct_hashes, np.uint64)[encoded.indices.to_numpy()]


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; combined ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(
    values: np.ndarray, width: int, multiplier: int = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""

    def mix_bits(x: np.ndarray) -> np.ndarray:
        x = x * np.uint64(multiplier)
        x ^= x >> np.uint64(29)
        return x

    return mix_bits(
        rolling_reduce(values, width, lambda left, right: mix_bits(left) + right)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below ``limit``."""
    bounds = [
        *np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of ``text`` each."""
    # Freeing a block this large makes the C allocator reuse memory for smaller arrays. Otherwise
    # it mmaps each one separately, and the page faults cost up to a third of a task's runtime.
    np.empty(_REUSED_BYTES, np.uint8)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, max_bytes))


def apply_text_udf(chunk_fn: ChunkFunction, schema: str, *inputs: Column) -> Column:
    """Apply ``chunk_fn`` to ``inputs`` as an Arrow UDF that returns a struct column.

    ``inputs`` must include the binary ``text`` column. ``chunk_fn`` takes a chunk of rows and
    returns one array per field of ``schema``.
    """
    return apply_text_udf_with_setup(lambda: chunk_fn, schema, *inputs)


def apply_text_udf_with_setup(
    setup_fn: Callable[[], ChunkFunction], schema: str, *inputs: Column
) -> Column:
    """Like ``apply_text_udf``, but build the chunk function once per task with ``setup_fn``."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def cast_to_field(values, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            chunk_fn = chunk_fn or setup_fn()
            columns = [
                cast_to_field(*pair)
                for pair in zip(chunk_fn(chunk), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(struct(*inputs))
