"""Batch tokenization that encodes each distinct word in a batch only once."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    spans,
)

register_pickle_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORDS_PER_CALL = 512
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to the byte-level tokenizer in the TOKENIZER_DIR directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


class TextEncoder:
    """Encodes texts to the same token IDs as tokenizing each one whole, without adding special tokens.

    A plain byte-level tokenizer never merges across a space that precedes a visible character, so texts are
    split there and the pieces' IDs are concatenated. Other tokenizers fall back to encoding each text whole.
    """

    def __init__(self, definition: str):
        # Disable parallelism because each task has one core and Spark forks its workers.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self._opens_word = None
        if _splits_at_spaces(config):
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._opens_word = np.arange(256) > 0x20
            self._opens_word[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(content[0] for content in added_tokens.values()),
                ]
            ] = False
            byte_lengths = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            byte_lengths |= {
                token_id: len(content) for token_id, content in added_tokens.items()
            }
            self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
            self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offsets into it. `texts` must not contain nulls."""
        if self._opens_word is None:
            return self._encode_each(texts)
        text_bytes, text_offsets = from_binary_array(texts, np.uint8)
        is_word_start = np.zeros(len(text_bytes) + 1, bool)
        is_word_start[: max(len(text_bytes) - 1, 0)] = (
            text_bytes[:-1] == 0x20
        ) & self._opens_word[text_bytes[1:]]
        is_word_start[text_offsets[1:] - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(to_binary_array(text_bytes, boundaries))
        word_ids = encoded.indices.to_numpy()

        # Concatenate distinct words into chunks for encoding. A piece that starts a text must also start a chunk.
        is_chunk_start = np.arange(len(encoded.dictionary)) % WORDS_PER_CALL == 0
        is_chunk_start[word_ids[~is_word_start[boundaries[:-1]]]] = True
        word_bytes, byte_offsets = from_binary_array(encoded.dictionary, np.uint8)
        chunks = to_binary_array(
            word_bytes, np.append(byte_offsets[:-1][is_chunk_start], len(word_bytes))
        )
        token_ids, _ = self._encode_each(chunks.cast(pa.string()))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        lengths = np.diff(token_offsets)[word_ids]
        return (
            token_ids[spans(token_offsets[word_ids], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.empty(0, np.uint32), *ids_per_text]
        ), lengths_to_offsets(np.array([*map(len, ids_per_text)], np.int64))


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
