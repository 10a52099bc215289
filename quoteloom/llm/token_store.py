"""Store a corpus as a single stream of token ids in independently decodable rANS blocks.

A store is a directory with two tables, which Spark can commit to any file system it can write to:

- ``frequencies``: the ``frequency`` of each ``token``, shared by all blocks;
- ``blocks``: each encoded ``block`` (see :mod:`quoteloom.llm.rans`), its ``start`` offset in the stream,
  and the ``doc_ids`` and ``lengths`` of its documents, which never span blocks. The table is partitioned
  by ``first_token``, and each partition holds a contiguous, ordered range of the stream.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, make_valid_utf8, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from quoteloom.llm import arrays, rans
from quoteloom.llm.corpus import (
    broadcast,
    configure_for_text,
    select_ids_and_texts,
    settle,
)
from quoteloom.llm.tokenizing import BatchTokenizer
from quoteloom.sources.scratch import scratch_scope

BLOCK_TOKENS = 2**20

_INDEX_FIELDS = "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
_ENCODED_BLOCK_SCHEMA = f"start BIGINT, {_INDEX_FIELDS}, block BINARY"
_RAW_BLOCK_SCHEMA = f"part INT, start BIGINT, size BIGINT, {_INDEX_FIELDS}, ids BINARY, counts ARRAY<STRUCT<token INT, count BIGINT>>"

Batches = Iterator[pa.RecordBatch]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every ``text``, append ``end_id``, and write the ids in ``doc_id`` order to a new store.

    Null text is treated as empty and produces only ``end_id``. Each row is a separate document: null ids sort
    first, and the text hash breaks ties. Other columns are ignored. Blocks hold about ``block_tokens``
    tokens, but longer documents are never split. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocab_size = max(*tokenizer.get_vocab().values(), end_id) + 1
    id_type = np.min_scalar_type(vocab_size)
    tokenizer_broadcast = broadcast(spark, _BroadcastTokenizer(tokenizer.to_str()))
    tokenize = partial(_tokenize, tokenizer_broadcast, end_id, id_type, block_tokens)

    texts = select_ids_and_texts(docs).withColumn("text", make_valid_utf8("text"))
    # Include the text hash so that rows with a skewed doc_id are spread across range partitions.
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    with scratch_scope():
        raw_blocks = settle(sorted_texts.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA))
        frequencies = _write_frequencies(raw_blocks, vocab_size, f"{path}/frequencies")
        partition_sizes = dict(sorted(raw_blocks.groupBy("part").sum("size").collect()))
        partition_offsets = dict(
            zip(
                partition_sizes,
                accumulate(partition_sizes.values(), initial=0),
                strict=False,
            )
        )
        encode = partial(
            _encode,
            spark.sparkContext.broadcast((frequencies, partition_offsets)),
            id_type,
        )
        blocks = raw_blocks.drop("size", "counts").mapInArrow(
            encode, f"first_token BIGINT, {_ENCODED_BLOCK_SCHEMA}"
        )
        writer = blocks.sortWithinPartitions("first_token", "start").write.partitionBy(
            "first_token"
        )
        writer.parquet(f"{path}/blocks", compression="none")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a store in parallel and verify its checksums.

    Returns, per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens``, ``ids_crc32`` (the
    CRC-32 of the decoded ids as little-endian unsigned 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    """
    table = (
        spark.read.schema("token INT, frequency INT")
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("token")
    )
    decode = partial(
        _decode, spark.sparkContext.broadcast(table["frequency"].to_numpy()), with_ids
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    blocks = (
        configure_for_text(spark)
        .read.schema(_ENCODED_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .drop("first_token")
    )
    return blocks.mapInArrow(
        decode, f"{schema}, ids ARRAY<INT>" if with_ids else schema
    )


class _BroadcastTokenizer:
    """A broadcast tokenizer definition. Each worker builds the tokenizer once, so its tasks share the cache."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None

    def tokenizer(self) -> BatchTokenizer:
        self._tokenizer = self._tokenizer or BatchTokenizer(self._definition)
        return self._tokenizer


def _write_frequencies(raw_blocks: DataFrame, vocab_size: int, path: str) -> np.ndarray:
    """Count tokens across the corpus, then write and return one quantized frequency per vocabulary entry."""
    totals = (
        raw_blocks.select(inline("counts"))
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["count"].to_numpy()
    frequencies = rans.quantize(counts).astype(np.int32)
    table = pa.table(
        {"token": np.arange(vocab_size, dtype=np.int32), "frequency": frequencies}
    )
    raw_blocks.sparkSession.createDataFrame(table).coalesce(1).write.parquet(path)
    return frequencies


def _tokenize(
    shipped: Broadcast,
    end_id: int,
    id_type: np.dtype,
    block_tokens: int,
    batches: Batches,
) -> Batches:
    """Tokenize one partition into uncompressed blocks with partition-relative offsets and token counts."""
    tokenizer = shipped.value.tokenizer()

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = tokenizer.encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        ids_per_doc = pa.LargeListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )
        return batch.drop_columns("text").append_column("ids", ids_per_doc)

    start = 0
    for block in _group_into_blocks(map(tokenize_batch, batches), block_tokens):
        ids = block["ids"].flatten().to_numpy()
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "part": block["part"][:1],
                "start": [start],
                "size": [len(ids)],
                "doc_ids": _to_single_row_list(block["doc_id"]),
                "lengths": _to_single_row_list(block["ids"].value_lengths()),
                "ids": [ids.tobytes()],
                "counts": _to_single_row_list(
                    pa.StructArray.from_arrays(
                        [tokens, counts[tokens]], ["token", "count"]
                    )
                ),
            }
        )
        start += len(ids)


def _group_into_blocks(documents: Batches, block_tokens: int) -> Batches:
    """Rebatch whole documents, ending each batch as soon as it has at least ``block_tokens`` tokens."""
    buffer = None
    for batch in documents:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            last := np.searchsorted(
                np.cumsum(buffer["ids"].value_lengths().to_numpy()), block_tokens
            )
        ) < len(buffer):
            yield buffer.slice(0, last + 1)
            buffer = buffer.slice(last + 1)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode(shared: Broadcast, id_type: np.dtype, batches: Batches) -> Batches:
    frequencies, partition_offsets = shared.value
    coder = rans.Coder(frequencies)
    for batch in batches:
        base_offsets = np.array(
            [partition_offsets[partition] for partition in batch["part"].to_pylist()],
            np.int64,
        )
        yield pa.record_batch(
            {
                "first_token": base_offsets,
                "start": base_offsets + batch["start"].to_numpy(),
                "doc_ids": batch["doc_ids"],
                "lengths": batch["lengths"],
                "block": [
                    coder.encode(np.frombuffer(ids.as_buffer(), id_type))
                    for ids in batch["ids"]
                ],
            }
        )


def _decode(frequencies: Broadcast, with_ids: bool, batches: Batches) -> Batches:
    coder = rans.Coder(frequencies.value)
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
            ids = coder.decode(block.as_py())
            offsets = arrays.lengths_to_offsets(lengths.values.to_numpy())
            if len(ids) != offsets[-1]:
                raise rans.CorruptBlockError(
                    "the block's documents do not add up to its tokens"
                )
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": pa.array(
                    map(rans.crc32_of_ids, np.split(ids, offsets[1:-1])), pa.int64()
                ),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                )
            yield pa.record_batch(columns)
