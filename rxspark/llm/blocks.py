"""Compressed document blocks for operators that scan a corpus several times and then remove word spans.

Results computed for a word position in one pass must be joined back to the text in the next. Blocks
give every position a compact address that does not require a unique `doc_id`. They are roughly equal
in size regardless of data skew, and shuffle about a third as many bytes as the raw text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from rxspark.llm.batches import (
    Batches,
    PassthroughColumns,
    get_arrow_schema,
    to_utf8_bytes,
    slice_batches,
)
from rxspark.llm.words import lengths_to_offsets
from rxspark.runtime import ScratchSpace

BLOCK_BYTES = 2 << 20

_BLOCK_SCHEMA = "n_words long, rows binary"
_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"

# Per-block callback. Receives the block ID, the documents' passthrough columns, their texts and the annotations.
BlockVisitor = Callable[[int, pa.RecordBatch, list[bytes], dict[str, pa.Array]], object]


class DocumentBlocks:
    """Documents packed into numbered, checkpointed blocks of about `block_bytes` of text each."""

    def __init__(
        self, docs: DataFrame, scratch: ScratchSpace, block_bytes: int = BLOCK_BYTES
    ) -> None:
        self.carried = PassthroughColumns(docs, _SPAN_REMOVAL_SCHEMA)
        text_index = self.carried.position("text")
        schema = get_arrow_schema(_BLOCK_SCHEMA)

        def serialize_blocks(batches: Batches) -> Batches:
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 3), use_threads=False
            )
            for batch in slice_batches(batches, text_index, block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                n_words = len(
                    _find_word_offsets(
                        b" ".join(to_utf8_bytes(batch.column(text_index)))
                    )[0]
                )
                yield pa.record_batch(
                    [[n_words], [sink.getvalue().to_pybytes()]], schema=schema
                )

        blocks_df = self.carried.rows.mapInArrow(serialize_blocks, _BLOCK_SCHEMA)
        self._packed = scratch.keep(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )

    def count_words(self) -> int:
        """Return the number of words in the corpus."""
        return self._packed.select(F.sum("n_words")).first()[0] or 0

    def scan(
        self,
        visitor: BlockVisitor,
        schema: str,
        annotations_df: DataFrame | None = None,
    ) -> DataFrame:
        """Map each block to rows. `visitor` returns their columns; `annotations_df` has `block` and array columns."""
        text_index = self.carried.position("text")
        output_schema = get_arrow_schema(schema)

        def process_partition(batches: Batches) -> Batches:
            for block in _deserialize_blocks(batches, text_index):
                yield pa.record_batch(list(visitor(*block)), schema=output_schema)

        return self._with(annotations_df).mapInArrow(process_partition, schema)

    def cut(self, find_spans: BlockVisitor, annotations_df: DataFrame) -> DataFrame:
        """Remove word spans. `find_spans` returns their start and end word indices in the block; spans may overlap.

        Returns the documents with the updated `text`, `n_words` (before removal), `n_removed` and
        `removed_spans`, the half-open ranges of removed word indices. Whitespace before a span is
        preserved unless the span ends the text. Texts with no removed words are unchanged.
        """
        text_index = self.carried.position("text")

        def transform(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list]]:
            for block_id, doc_batch, texts, annotations in _deserialize_blocks(
                batches, text_index
            ):
                cleaned_texts, *stats = _remove_spans(
                    texts, *find_spans(block_id, doc_batch, texts, annotations)
                )
                is_null = (
                    doc_batch.column(text_index)
                    .is_null()
                    .to_numpy(zero_copy_only=False)
                )
                yield doc_batch, [
                    pa.array(cleaned_texts, pa.binary(), mask=is_null).view(
                        pa.string()
                    ),
                    *stats,
                ]

        return self.carried.finish(self._with(annotations_df), transform)

    def _with(self, annotations_df: DataFrame | None) -> DataFrame:
        blocks_df = self._packed.select("block", "rows")
        return (
            blocks_df
            if annotations_df is None
            else blocks_df.join(annotations_df.hint("merge"), "block", "left")
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Adjacent spans are not merged, as they may belong to different documents."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _deserialize_blocks(
    batches: Batches, text_index: int
) -> Iterator[tuple[int, pa.RecordBatch, list[bytes], dict[str, pa.Array]]]:
    for batch in batches:
        for row in range(batch.num_rows):
            doc_batch = pa.ipc.open_stream(
                batch["rows"][row].as_buffer()
            ).read_next_batch()
            annotations = {
                name: batch[name].slice(row, 1).flatten()
                for name in batch.schema.names[2:]
            }
            yield batch["block"][row].as_py(), doc_batch, to_utf8_bytes(
                doc_batch.column(text_index)
            ), annotations


def _find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    codes = np.frombuffer(text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
    return boundaries[::2], boundaries[1::2]


def _remove_spans(
    texts: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> tuple[list, np.ndarray, list, list]:
    joined = b" ".join(texts)
    text_starts = lengths_to_offsets(len(text) + 1 for text in texts)
    word_starts, word_ends = _find_word_offsets(joined)
    doc_bounds = np.searchsorted(word_starts, text_starts)
    starts, ends = merge_spans(starts, ends)
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1

    spans = [[] for _ in texts]
    for i, start, end in zip(
        doc_indices.tolist(),
        (starts - doc_bounds[doc_indices]).tolist(),
        (ends - doc_bounds[doc_indices]).tolist(),
    ):
        if spans[i] and spans[i][-1][1] == start:
            start = spans[i].pop()[0]
        spans[i].append((start, end))

    cleaned_texts = list(texts)
    for i in set(doc_indices.tolist()):
        first_word = doc_bounds[i]
        n_words = doc_bounds[i + 1] - doc_bounds[i]
        keep_offsets = [text_starts[i]]
        for start, end in spans[i]:
            if end < n_words:
                keep_offsets += [
                    word_starts[first_word + start],
                    word_starts[first_word + end],
                ]
            else:
                keep_offsets += [
                    word_ends[first_word + start - 1] if start else text_starts[i],
                    text_starts[i + 1] - 1,
                ]
        keep_offsets.append(text_starts[i + 1] - 1)
        cleaned_texts[i] = b"".join(
            joined[start:end]
            for start, end in zip(keep_offsets[::2], keep_offsets[1::2])
        )
    return (
        cleaned_texts,
        np.diff(doc_bounds),
        [sum(end - start for start, end in doc_spans) for doc_spans in spans],
        spans,
    )
