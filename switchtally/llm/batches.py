"""Arrow and NumPy helpers for processing text on executors, in small slices to bound memory use."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from switchtally.llm.columns import sanitize_text

SLICE_BYTES = 4 << 20
_ROW_BYTES = 64


class CachedBroadcast[T]:
    """A size-bounded broadcast value, unpickled once per Python worker so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._shipped = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._shipped.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def slice_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes + _ROW_BYTES)[:-1] // limit, prepend=-1)
    )
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices containing about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    passthrough: Sequence[Column | str] = ("doc_id",),
    text: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of texts, returning the ``passthrough`` then ``output_ddl`` columns per document."""
    input_df = docs.select(
        *passthrough, (sanitize_text() if text is None else text).alias("text")
    )
    output_fields = StructType.fromDDL(output_ddl).fields
    schema = StructType(input_df.schema.fields[:-1] + output_fields)
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, slice_bytes):
            outputs = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(
                    func(batch["text"]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(batch.columns[:-1] + outputs, names)

    return input_df.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_object_array(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy object array; several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(texts.cast(pa.binary()))),
        np.uint64,
        len(texts),
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class EncodedWords:
    """Dictionary-encoded words from a batch of texts, so each distinct word is processed only once.

    Word ``i`` of the flattened batch is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.rows: np.ndarray = (
            pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.rows, minlength=len(texts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per word, for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.float64)
