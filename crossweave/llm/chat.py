"""Chat formatting as prefix trees: conversations with a common prefix share the tokens of those turns.

Sorting conversations by their turns gives the leaves of their prefix tree in depth-first order. The sort
uses range partitioning, so even a prefix shared by a third of all conversations is spread across many
tasks. Each task builds its trees in a single pass, holding one tree in memory at a time.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossweave.llm.columns import sanitize_text_sql
from crossweave.llm.kernels.tokens import load_tokenizer_definition
from crossweave.llm.kernels.turn_trees import TREE_SCHEMA, build_trees, decode_trees


@dataclass(frozen=True)
class ChatFormat:
    """Loss masking and size limits for prefix trees.

    The loss covers the text of `loss_roles` turns and, with `loss_on_end`, their end-of-turn marker.

    A tree holds at most `max_tokens`, the model's context length, and the next tree repeats any shared turns.
    A longer conversation gets its own tree instead of being truncated. `max_conversations` optionally limits
    the number of conversations per tree.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False
    max_tokens: int = 16_384
    max_conversations: float = math.inf


def format_conversations(
    turns: DataFrame, layout: ChatFormat = ChatFormat(), tokenizer: str | None = None
) -> DataFrame:
    """Tokenize `turns`, which has `conv_id`, `turn`, `role` and `text`, and return one row per prefix tree.

    A tree stores the `input_ids` of each distinct turn once, in depth-first order, with their `loss_mask` and
    their `position_ids` within their own conversation. Each element of `nodes` is a turn, with its `parent`,
    its token range from `start` to `end`, the token ranges of its `ancestors`, and its loss weight
    `n_conversations`. A turn may attend only to its ancestors and its own earlier tokens. `conversations` maps
    each `conv_id` to its `last_node`. `tokenizer` is the path to a lossless `tokenizers` file.

    Control strings in roles and texts are escaped reversibly. A null role or text is treated as empty, and null
    IDs form one conversation. Turns are ordered by number, nulls last, with ties broken by role and text.
    Duplicate rows become repeated turns. Text is never truncated, so each conversation must fit in one task.
    Other columns are ignored, and empty input produces no trees.
    """
    tokenizer_broadcast = turns.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(tokenizer)
    )
    message_sql = f"struct({sanitize_text_sql('role')} AS role, {sanitize_text_sql('text')} AS text) AS spoken"
    conversations_df = (
        turns.groupBy("conv_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(turn IS NULL, turn, {message_sql}))).spoken AS turns"
            )
        )
        .selectExpr(
            "*",
            "transform(turns, turn -> xxhash64(turn.role, length(turn.role), turn.text)) AS path",
        )
    )
    conversations_ddl = f"conversations array<struct<conv_id: {dict(conversations_df.dtypes)['conv_id']}, last_node: int>>"
    options = asdict(layout)
    return (
        conversations_df.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", "turns")
        .mapInArrow(
            lambda batches: build_trees(batches, tokenizer_broadcast.value, **options),
            f"{TREE_SCHEMA}, {conversations_ddl}",
        )
    )


def read_conversations(trees: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode `trees` into one row per conversation, with `formatted` text and unescaped `turns` and `loss_text`."""
    tokenizer_broadcast = trees.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(tokenizer)
    )
    id_type = (
        trees.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )
    schema = StructType.fromDDL(
        f"conv_id {id_type}, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    )
    arrow_schema = to_arrow_schema(schema)
    return trees.select("input_ids", "loss_mask", "nodes", "conversations").mapInArrow(
        lambda batches: decode_trees(batches, tokenizer_broadcast.value, arrow_schema),
        schema,
    )
