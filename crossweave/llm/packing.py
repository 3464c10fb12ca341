"""Pack tokenized documents into fixed-length training sequences using the minimum bin slack heuristic.

Each document fills as many full sequences as it can, and its remainder goes into a bounded pool. For
each subsequent sequence, a bitset subset-sum over the pooled lengths selects the pieces that come
closest to the capacity. Documents are hash-partitioned into shards, and one task packs each shard.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from crossweave.functions.sql import quoted
from crossweave.llm.columns import sanitize_text_sql
from crossweave.llm.kernels.bin_slack import pack_partition
from crossweave.llm.kernels.tokens import load_tokenizer_definition

_PLACEMENT_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Packing:
    """Packing settings. A sequence holds up to `capacity` token ids, and `end_id` is appended to each document.

    The pool buffers `pool_windows` sequences' worth of pieces. If the best subset leaves more than `max_slack`
    positions empty, another piece is split to fill them. Setting `max_slack` to `capacity` disables this split.

    Each shard holds about `shard_bytes` of text, so the output depends only on the input rows. With None, existing
    partitions are packed in place. This saves a scan and a shuffle, but makes the output depend on the partitioning.
    """

    capacity: int = 1024
    end_id: int = 0
    max_slack: int = 8
    pool_windows: int = 4096
    shard_bytes: int | None = 16 << 20

    def __post_init__(self):
        if (
            min(self.capacity, self.pool_windows, self.shard_bytes or 1) < 1
            or min(self.max_slack, self.end_id) < 0
        ):
            raise ValueError(f"Sizes must be positive: {self}")


def pack_documents(
    docs: DataFrame,
    packing: Packing = Packing(),
    tokenizer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per document piece. Every token is in exactly one piece.

    Each piece has its `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its token
    `ids` as little-endian 32-bit integers, and its `offset` within sequence `sequence_id`. `tokenizer` is the
    path to a `tokenizers` file on the submitting machine.

    Null text is treated as empty and yields only the end id. Text is never truncated. Duplicate rows are
    packed separately, and null document ids are passed through. Other columns are ignored, and empty input
    returns no rows. Each shard ends with at most one sequence that exceeds the allowed slack.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(tokenizer)
    )
    rows = docs.selectExpr(
        f"{quoted(doc_id)} AS doc_id", f"{sanitize_text_sql(quoted(text))} AS text"
    )
    id_type = rows.schema["doc_id"].dataType
    options = asdict(packing)
    arrow_type = to_arrow_type(id_type)
    row_hash = xxhash64("doc_id", "text")
    if shard_bytes := options.pop("shard_bytes"):
        num_shards = math.ceil(
            rows.selectExpr("coalesce(sum(octet_length(text) + 1), 1)").first()[0]
            / shard_bytes
        )
        rows = rows.repartitionById(num_shards, pmod(row_hash, num_shards).cast("int"))
    # Sort so that a retried task produces the same sequences regardless of input row order.
    return rows.sortWithinPartitions(row_hash).mapInArrow(
        lambda batches: pack_partition(
            batches, tokenizer_broadcast.value, arrow_type, **options
        ),
        f"doc_id {id_type.simpleString()}, {_PLACEMENT_SCHEMA}",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = Packing.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate `pieces` into one row per sequence, with `n_tokens`, `ids` and piece start offsets (`boundaries`).

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    concatenated_ids = "aggregate(parts, X'', (ids, part) -> ids || part.ids)"
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        f"{concatenated_ids} || {padding} AS ids",
        "parts.offset AS boundaries",
    )
