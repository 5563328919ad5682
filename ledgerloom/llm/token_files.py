"""Store a tokenized corpus as bit-packed binary files with an index of block offsets.

``folder/shards/*.bin`` contain only blocks. Each block holds the token ids of a few megabytes of whole
documents, at the minimum bit width for the vocabulary (see ``bitpack``). ``folder/index`` is a Parquet table
with one row per block: its ``file`` and ``byte_offset``, its ``start`` in the global token stream, its
``n_tokens`` and ``bits``, and the ``doc_ids`` and ``doc_tokens`` of its documents.

Each task attempt writes its own file, and Spark commits the index rows of only one
attempt. A lost executor can therefore leave an orphaned file, but the index never references it.
"""

import uuid
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import bitpack
from ledgerloom.llm.arrays import to_binary_array, sizes_to_offsets
from ledgerloom.llm.rows import doc_id, sanitized_text
from ledgerloom.llm.tasks import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    iter_text_slices,
)
from ledgerloom.llm.tokens import (
    ENCODING_SLICE_BYTES,
    broadcast_vocabulary,
    task_encoder,
)
from ledgerloom.rules import require
from ledgerloom.session import qualify_uri, materialise
from ledgerloom.sources.byte_ranges import FileSystemCache, is_supported_uri

_INDEX_SCHEMA = """file string, byte_offset bigint, start bigint, n_tokens bigint, bits bigint,
    doc_ids array<bigint>, doc_tokens array<bigint>"""


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_file: str, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``, and a long text gets its own block. Every row is
    written: null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored
    regardless of their names. Empty input produces an empty index. The folder must be accessible to both
    Spark and PyArrow; for both, a path without a scheme resolves against Spark's default file system.
    """
    folder = qualify_uri(docs.sparkSession, folder)
    require(is_supported_uri(folder), f"tasks cannot write token files to {folder}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)
    bits = bitpack.required_bits(
        max(end_id, *Tokenizer.from_str(vocabulary.value).get_vocab().values())
    )
    texts = docs.select(doc_id(), sanitized_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_fn = partial(
        _write_shard, folder=folder, vocabulary=vocabulary, end_id=end_id, bits=bits
    )
    blocks = materialise(map_batches(ordered, write_fn, _INDEX_SCHEMA))
    # The unpartitioned window only processes one row per file, and file names sort in document order.
    file_totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_starts = file_totals.selectExpr(
        "file", "sum(total) OVER (ORDER BY file) - total AS file_start"
    )
    index = (
        blocks.join(file_starts, "file")
        .withColumn("start", F.expr("file_start + start"))
        .drop("file_start")
    )
    index.sortWithinPartitions("start").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    # Each index row expands to megabytes of ids, so the size of the index must not determine parallelism.
    blocks = _read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        blocks, partial(_read_blocks, folder=qualify_uri(spark, folder)), schema
    )


def read_ids(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """Read up to ``count`` ids from position ``start`` of the token stream, fetching only the required bytes."""
    folder = qualify_uri(spark, folder)
    end = start + count
    blocks = _read_index(spark, folder).filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )
    chunks = [np.empty(0, "<u4")]
    for block in sorted(
        blocks.drop("doc_ids", "doc_tokens").collect(), key=lambda row: row.start
    ):
        offset = max(start - block.start, 0)
        chunks.append(
            _read_block(
                folder,
                block.asDict(),
                offset,
                min(end - block.start, block.n_tokens) - offset,
            )
        )
    return np.concatenate(chunks)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


@cache
def _locate_shard_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return FileSystemCache().locate(f"{folder}/shards")


def _write_shard(
    batches: Batches, folder: str, vocabulary: Broadcast, end_id: int, bits: int
) -> Batches:
    slices = iter_text_slices(batches, ENCODING_SLICE_BYTES)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    encoder = task_encoder(vocabulary.value)
    filesystem, path = _locate_shard_folder(folder)
    filesystem.create_dir(path)
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    start = 0
    with filesystem.open_output_stream(f"{path}/{name}") as shard:
        for chunk in chain([first_slice], slices):
            ids, offsets = encoder.encode(chunk["text"], end_id)
            metadata = {
                "file": name,
                "byte_offset": shard.tell(),
                "start": start,
                "n_tokens": len(ids),
                "bits": bits,
            }
            doc_columns = {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, chunk.num_rows], chunk["doc_id"]
                ),
                "doc_tokens": [np.diff(offsets)],
            }
            shard.write(bitpack.pack(ids, bits))
            start += len(ids)
            yield pa.record_batch(
                {column: [value] for column, value in metadata.items()} | doc_columns
            )


def _read_block(folder: str, block: dict, token_offset: int, count: int) -> np.ndarray:
    filesystem, path = _locate_shard_folder(folder)
    byte_offset, size = bitpack.byte_range(token_offset, count, block["bits"])
    with filesystem.open_input_file(f"{path}/{block['file']}") as shard:
        content = shard.read_at(size, block["byte_offset"] + byte_offset)
    if len(content) != size:
        raise OSError(f"{block['file']} is shorter than its index says")
    return bitpack.unpack(content, block["bits"])[token_offset % bitpack.GROUP_SIZE :][
        :count
    ]


def _read_blocks(batches: Batches, folder: str) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (block,) = batch.slice(row_index, 1).to_pylist()
            offsets = sizes_to_offsets(block["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        _read_block(folder, block, 0, block["n_tokens"]), offsets
                    ),
                }
            )
