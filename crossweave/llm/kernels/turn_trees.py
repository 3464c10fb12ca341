"""Chat templating and prefix tree construction for a sorted partition of conversations."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from crossweave.llm.kernels.tokens import TextEncoder

register_pickle_by_value(__name__)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TREE_SCHEMA = """input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<parent: int, start: int, end: int, n_conversations: int,
        ancestors: array<struct<start: int, end: int>>>>"""
BATCH_CHARS = 2 << 20

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_FIELDS = {
    "parent": pa.int32(),
    **_INTERVAL_FIELDS,
    "n_conversations": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
}

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape special tokens by adding one more backslash between each `<` and the `|` that follows it."""
    return re.sub(r"<(?=\\*+\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def _encode_role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _decode_role_line(line: str) -> str:
    return re.sub(
        r"\\([n\\])", lambda match: match[1].replace("n", "\n"), unescape(line)
    )


class ChatTemplate:
    """Formats a turn as `<|im_start|>role`, newline, text, `<|im_end|>`, newline. Each delimiter is a single token."""

    def __init__(self, tokenizer_definition: str):
        self._encoder = TextEncoder(tokenizer_definition)
        self._tokenizer = self._encoder.tokenizer
        self._tokenizer.add_special_tokens([TURN_START, TURN_END])
        self._opening = [self._tokenizer.token_to_id(TURN_START)]
        self._closing = self._tokenizer.encode(
            TURN_END + "\n", add_special_tokens=False
        ).ids

    def encode(
        self, turns: list[Turn], loss_roles: tuple[str, ...], loss_on_end: bool
    ) -> dict[Turn, tuple]:
        """Return each turn's token ids and loss mask. Text is tokenized separately so no token spans a mask boundary."""
        parts = pa.array(
            [
                part
                for role, text in turns
                for part in (_encode_role_line(role), escape(text))
            ],
            pa.string(),
        )
        ids, offsets = self._encoder.encode(parts)
        encoded = {}
        for turn, start, text_start, end in zip(
            turns, offsets[::2], offsets[1::2], offsets[2::2]
        ):
            tokens = np.concatenate(
                [self._opening, ids[start:end], self._closing]
            ).astype(np.int32)
            mask = np.zeros(len(tokens), bool)
            mask[1 + text_start - start : 1 + end - start + loss_on_end] = (
                turn[0] in loss_roles
            )
            encoded[turn] = tokens, mask
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@dataclass
class PrefixTree:
    """Prefix tree of turns. Conversations must be added in sorted order, so nodes are appended in depth-first order."""

    nodes: list[dict] = field(default_factory=list)
    tokens: list[tuple] = field(default_factory=list)
    conversations: list[tuple] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)
    size: int = 0

    def shared(self, turns: list[Turn]) -> int:
        """Return the number of leading turns that are already in the tree."""
        mismatches = (
            depth
            for depth, (turn, (path_turn, _)) in enumerate(zip(turns, self.path))
            if turn != path_turn
        )
        return next(mismatches, min(len(turns), len(self.path)))

    def add(self, conv_id, turns: list[Turn], encoded: dict[Turn, tuple]) -> None:
        del self.path[self.shared(turns) :]
        for turn in turns[len(self.path) :]:
            ids, mask = encoded[turn]
            parent = self.path[-1][1] if self.path else None
            ancestors = visible_intervals(self.nodes[parent]) if self.path else []
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            self.path.append((turn, len(self.nodes)))
            span = {"start": self.size, "end": self.size + len(ids)}
            self.nodes.append(
                {"parent": parent, **span, "n_conversations": 0, "ancestors": ancestors}
            )
            self.tokens.append(
                (ids, np.arange(position, position + len(ids), dtype=np.int32), mask)
            )
            self.size += len(ids)
        for _, node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self.path[-1][1]))


def visible_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def build_trees(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    max_tokens: int,
    max_conversations: int,
    **loss_options,
) -> Iterator[pa.RecordBatch]:
    """Build prefix trees from a sorted partition of `(conv_id, turns)`.

    When a tree is full, a new one is started and the shared prefix is duplicated in it.
    """
    template, tree, id_type = None, PrefixTree(), None
    for id_type, conversations in _iter_conversation_chunks(batches):
        template = template or ChatTemplate(tokenizer_definition)
        completed_trees = []
        encoded = template.encode(
            list({turn for _, turns in conversations for turn in turns}), **loss_options
        )
        for conv_id, turns in conversations:
            prefix_length = tree.shared(turns)
            n_new_tokens = sum(len(encoded[turn][0]) for turn in turns[prefix_length:])
            is_full = (
                n_new_tokens
                and tree.size + n_new_tokens > max_tokens
                or len(tree.conversations) >= max_conversations
            )
            if tree.nodes and (is_full or not prefix_length):
                completed_trees.append(tree)
                tree = PrefixTree()
            tree.add(conv_id, turns, encoded)
        if completed_trees:
            yield _to_record_batch(completed_trees, id_type)
    if tree.nodes:
        yield _to_record_batch([tree], id_type)


def decode_trees(
    batches: Iterator[pa.RecordBatch], tokenizer_definition: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each conversation from the tokens that its last turn can attend to."""
    template, buffer, buffered_chars = None, [], 0
    for batch in batches:
        template = template or ChatTemplate(tokenizer_definition)
        for ids, mask, nodes, conversations in zip(*batch.columns):
            ids, mask, nodes, cache = (
                ids.values.to_numpy(),
                np.asarray(mask.values),
                nodes.as_py(),
                {},
            )
            for conversation in conversations.as_py():
                if (last_node := conversation["last_node"]) not in cache:
                    indices = np.concatenate(
                        [
                            np.arange(i["start"], i["end"])
                            for i in visible_intervals(nodes[last_node])
                        ]
                    )
                    cache = {
                        last_node: _decode_conversation(
                            template, ids[indices], mask[indices]
                        )
                    }
                buffer.append({"conv_id": conversation["conv_id"], **cache[last_node]})
                buffered_chars += len(cache[last_node]["formatted"])
                if buffered_chars >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _decode_conversation(
    template: ChatTemplate, ids: np.ndarray, mask: np.ndarray
) -> dict:
    offsets = run_offsets(mask)
    texts = [
        template.decode(ids[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    formatted = "".join(texts)
    return {
        "formatted": formatted,
        "turns": [
            (_decode_role_line(role), unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ],
        "loss_text": "".join(
            unescape(text) for text, start in zip(texts, offsets) if mask[start]
        ),
    }


def _iter_conversation_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.DataType, list]]:
    for batch in batches:
        buffer, buffered_chars = [], 0
        for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            roles, texts = (column.to_pylist() for column in turns.values.flatten())
            buffer.append((conv_id, list(zip(roles, texts))))
            buffered_chars += sum(map(len, texts))
            if buffered_chars >= BATCH_CHARS:
                yield batch["conv_id"].type, buffer
                buffer, buffered_chars = [], 0
        if buffer:
            yield batch["conv_id"].type, buffer


def _to_record_batch(trees: list[PrefixTree], id_type: pa.DataType) -> pa.RecordBatch:
    offsets = lengths_to_offsets([tree.size for tree in trees])
    columns = zip(*(node for tree in trees for node in tree.tokens))
    ids, positions, mask = (
        to_list_array(np.concatenate(column), offsets) for column in columns
    )
    conversations_type = pa.list_(
        pa.struct({"conv_id": id_type, "last_node": pa.int32()})
    )
    return pa.record_batch(
        {
            "input_ids": ids,
            "position_ids": positions,
            "loss_mask": mask,
            "nodes": pa.array(
                [tree.nodes for tree in trees], pa.list_(pa.struct(_NODE_FIELDS))
            ),
            "conversations": pa.array(
                [tree.conversations for tree in trees], conversations_type
            ),
        }
    )
