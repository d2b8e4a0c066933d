"""Write documents as compressed token ids and read them back.

A dataset is a single token stream ordered by `doc_id` and split into files at document
boundaries. File layout:

    blocks   each a header (BLOCK_HEADER_FORMAT) followed by the range-coded bytes
    index    one INDEX_DTYPE record per document
    footer   one FOOTER_FORMAT struct
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length

from feedlens.llm.batches import RaggedArray, iter_chunks, lengths_to_offsets
from feedlens.llm.corpus import read_corpus, resolve_tokenizer_path
from feedlens.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from feedlens.llm.shards import (
    DatasetError,
    KeyRanges,
    commit,
    read_manifest,
    require_uncommitted,
)
from feedlens.llm.tokenizing import CachingTokenizer
from feedlens.operators.tasks import (
    BatchIterator,
    map_batches,
    repartition_one_per_task,
)
from feedlens.storage.files import join_path, open_file, read_bytes, write_file
from feedlens.storage.scratch import resolve_output_folder, qualify_location

MAGIC = b"FLTOKEN2"
# Token count, compressed size, CRC-32 of the compressed bytes, CRC-32 of the token ids.
BLOCK_HEADER_FORMAT = "<IIII"
INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("null_id", "?"), ("n_tokens", "<i8")])
# Document count, vocabulary size, CRC-32 of the index, MAGIC.
FOOTER_FORMAT = "<QII8s"

MANIFEST_SCHEMA = "name string, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

RANGE_BYTES = 128 * 1024 * 1024
TEXT_CHUNK_BYTES = 6 * 1024 * 1024


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer: str,
    eos_id: int = 0,
    range_bytes: int = RANGE_BYTES,
    tokens_per_block: int = BLOCK_IDS,
) -> DataFrame:
    """Tokenize documents with the tokenizer file at `tokenizer`, write them, return the manifest.

    Each document is terminated by `eos_id`, so a null text produces only that token. Each file
    covers about `range_bytes` of text, in blocks of `tokens_per_block` tokens; a long document can
    span several blocks. Null doc ids sort first, and rows with duplicate doc ids are all written,
    ordered by text. Extra columns are ignored. Empty input produces an empty manifest. Fails if
    the dataset is already committed.
    """
    spark = docs_df.sparkSession
    folder = qualify_location(spark, folder)
    require_uncommitted(folder)
    tokenizer_json = read_bytes(tokenizer).decode()

    def write_partition(batches: BatchIterator) -> BatchIterator:
        for first_batch in batches:
            file_name = f"tokens-{first_batch['range'][0].as_py():06}.bin"
            writer = _TokenFileWriter(
                CachingTokenizer(tokenizer_json), eos_id, tokens_per_block
            )
            write_file(
                join_path(folder, file_name),
                writer.contents(chain([first_batch], batches)),
            )
            yield pa.RecordBatch.from_pylist([{"name": file_name, **writer.totals()}])

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    ranges = KeyRanges.measured(texts_df, "doc_id", octet_length("text"), range_bytes)
    commit(
        map_batches(
            ranges.sort(texts_df, "doc_id", "text"), write_partition, MANIFEST_SCHEMA
        ),
        folder,
    )
    return read_manifest(spark, folder, MANIFEST_SCHEMA)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A checksum mismatch fails the job.
    """
    folder = qualify_location(spark, folder)
    manifest_df = read_manifest(spark, folder, MANIFEST_SCHEMA)
    # An unpartitioned window is safe: the manifest has one row per range, so at most MAX_TASKS.
    start_offset = F.sum("tokens").over(Window.orderBy("name")) - col("tokens")

    def read_partition(batches: BatchIterator) -> BatchIterator:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            try:
                yield from _read_file(
                    join_path(folder, entry["name"]), entry["start"], entry["tokens"]
                )
            except (DatasetError, struct.error) as error:
                raise DatasetError(f"{entry['name']} is damaged: {error}") from error

    files_df = repartition_one_per_task(
        manifest_df.withColumn("start", start_offset), manifest_df.count()
    )
    return map_batches(files_df, read_partition, DOCUMENT_SCHEMA)


def run_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    folder = resolve_output_folder(spark, "tokens", output_dir)
    docs_df = read_corpus(spark, data_dir, "documents")
    write_tokens(docs_df, folder, resolve_tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, folder).withColumn("ids_crc32", crc32("ids")).drop("ids")


class _TokenFileWriter:
    """Serializes sorted document batches into a single token file."""

    def __init__(
        self, tokenizer: CachingTokenizer, eos_id: int, tokens_per_block: int
    ) -> None:
        self._tokenizer = tokenizer
        self._end_id = eos_id
        self._block_ids = tokens_per_block
        self._vocabulary = max(tokenizer.vocabulary, eos_id + 1)
        self._index: list[np.ndarray] = []

    def contents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, "text", TEXT_CHUNK_BYTES)
        )
        for ids in _rechunk_ids(map(self._encoded, chunks), self._block_ids):
            compressed = encode_block(ids, self._vocabulary)
            yield struct.pack(
                BLOCK_HEADER_FORMAT,
                len(ids),
                len(compressed),
                zlib.crc32(compressed),
                zlib.crc32(ids),
            )
            yield compressed
        index = np.concatenate(self._index)
        yield index.tobytes()
        yield struct.pack(
            FOOTER_FORMAT,
            len(index),
            self._vocabulary,
            zlib.crc32(index.tobytes()),
            MAGIC,
        )

    def totals(self) -> dict[str, int]:
        lengths = np.concatenate(self._index)["n_tokens"]
        return {"documents": len(lengths), "tokens": int(lengths.sum())}

    def _encoded(self, batch: pa.RecordBatch) -> np.ndarray:
        ids = self._tokenizer.encode(batch["text"])
        columns = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            ids.lengths + 1,
        )
        self._index.append(np.rec.fromarrays(columns, dtype=INDEX_DTYPE))
        return np.insert(ids.values, ids.offsets[1:], self._end_id)


def _rechunk_ids(chunks: Iterable[np.ndarray], block_size: int) -> Iterator[np.ndarray]:
    """Yield the ids in blocks of up to `block_size`, reusing the same buffer for every block."""
    buffer, filled = np.empty(block_size, "<i4"), 0
    for chunk in chunks:
        while len(chunk):
            head = chunk[: block_size - filled]
            chunk = chunk[block_size - filled :]
            buffer[filled : filled + len(head)] = head
            filled = (filled + len(head)) % block_size
            if not filled:
                yield buffer
    if filled:
        yield buffer[:filled]


def _read_file(location: str, start_offset: int, num_tokens: int) -> BatchIterator:
    """Yield batches of complete documents as soon as their blocks are decoded."""
    with open_file(location) as file:
        index, vocab_size = _read_index(file)
        offsets = lengths_to_offsets(index["n_tokens"])
        _require(
            offsets[-1] == num_tokens,
            "it doesn't hold the ids that the manifest states",
        )
        file.seek(0)
        first_doc, pending_ids = 0, np.empty(0, "<i4")
        while first_doc < len(index):
            remaining_tokens = num_tokens - offsets[first_doc] - len(pending_ids)
            pending_ids = np.concatenate(
                [pending_ids, _read_block(file, remaining_tokens, vocab_size)]
            )
            end_doc = (
                np.searchsorted(offsets, offsets[first_doc] + len(pending_ids), "right")
                - 1
            )
            docs, bounds = (
                index[first_doc:end_doc],
                offsets[first_doc : end_doc + 1] - offsets[first_doc],
            )
            columns = {
                "doc_id": pa.array(docs["doc_id"].copy(), mask=docs["null_id"].copy()),
                "start": start_offset + offsets[first_doc:end_doc],
                "n_tokens": np.diff(bounds),
                "ids": RaggedArray(pending_ids, bounds).to_binary().cast(pa.binary()),
            }
            yield pa.record_batch(columns)
            first_doc, pending_ids = end_doc, pending_ids[bounds[-1] :].copy()


def _read_index(file: pa.NativeFile) -> tuple[np.ndarray, int]:
    footer_offset = file.seek(max(file.size() - struct.calcsize(FOOTER_FORMAT), 0))
    num_docs, vocab_size, index_crc, magic = _read_struct(file, FOOTER_FORMAT)
    index_size = num_docs * INDEX_DTYPE.itemsize
    _require(magic == MAGIC and index_size <= footer_offset, "it has no footer")
    index_bytes = file.read_at(index_size, footer_offset - index_size)
    _require(zlib.crc32(index_bytes) == index_crc, "its index has a wrong checksum")
    return np.frombuffer(index_bytes, INDEX_DTYPE), vocab_size


def _read_block(
    file: pa.NativeFile, remaining_tokens: int, vocab_size: int
) -> np.ndarray:
    num_tokens, compressed_size, compressed_crc, ids_crc = _read_struct(
        file, BLOCK_HEADER_FORMAT
    )
    _require(
        0 < num_tokens <= remaining_tokens and compressed_size < file.size(),
        "a block has a wrong head",
    )
    compressed = file.read(compressed_size)
    _require(
        zlib.crc32(compressed) == compressed_crc, "a block's code has a wrong checksum"
    )
    ids = decode_block(compressed, num_tokens, vocab_size)
    _require(zlib.crc32(ids) == ids_crc, "a block's ids have a wrong checksum")
    return ids


def _read_struct(file: pa.NativeFile, fmt: str) -> tuple:
    return struct.unpack(fmt, file.read(struct.calcsize(fmt)))


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise DatasetError(message)
