"""Byte-level BPE encoding and decoding with a pretrained vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from accrue.llm.arrays import (
    binary_array,
    iter_bounded_slices,
    sizes_to_offsets,
    flatten_bytes,
    apply_text_kernel,
    struct_array,
)
from accrue.llm.merge_trees import MergeTable, apply_merges
from accrue.llm.pretokenizer import pretokenize_offsets
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Pre-tokens are deduplicated within chunks of this size, so merges run once per distinct pre-token.
CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` library.

    Its methods return column expressions, so duplicate rows, empty tables and other columns need
    no special handling. Null text is treated as empty, and no truncation, padding or extra tokens
    are applied. A special token that appears in the text is encoded as its id. The vocabulary
    (a few megabytes) is serialized with the tasks.
    """

    token_data: np.ndarray
    token_bounds: np.ndarray
    byte_ids: np.ndarray
    merges: MergeTable
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a ``tokenizers`` JSON file, by default from the ``$TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{file} does not describe a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            vocab[token]: token.translate(byte_decoder).encode("latin-1", "ignore")
            for token in vocab
        }
        id_to_bytes |= {token_id: content for content, token_id in added_tokens.items()}
        # Append an empty sentinel token to represent out-of-vocabulary ids.
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        merges = MergeTable(
            np.array(
                [MergeTable.pair(vocab[left], vocab[right]) for left, right in pairs],
                np.int64,
            ),
            np.array([vocab[left + right] for left, right in pairs], np.int64),
        )
        byte_ids = np.array([vocab[character] for character in alphabet], np.int32)
        return cls(*flatten_bytes(pa.array(tokens)), byte_ids, merges, added_tokens)

    @property
    def tokens(self) -> pa.Array:
        """The bytes of each token, indexed by id."""
        return binary_array(self.token_data, self.token_bounds)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        return apply_text_kernel(self.encode_array, "array<int>", text, CHUNK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8
        sequences become the replacement character.
        """

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in iter_bounded_slices(
                    _list_offsets(batch), CHUNK_BYTES // 4
                ):
                    yield self.decode_array(batch[row_slice])

        return make_valid_utf8(arrow_udf(decode_ids, "binary")(ids).cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            return struct_array(
                ids=ids, decoded=self.decode_array(ids).cast(pa.string())
            )

        return apply_text_kernel(
            encode_and_decode, "ids array<int>, decoded string", text, CHUNK_BYTES
        )

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts as lists of token ids, inside a task."""
        data, offsets = flatten_bytes(texts)
        pretoken_offsets = pretokenize_offsets(data, offsets, self.added)
        pretokens = binary_array(data, pretoken_offsets).dictionary_encode()
        distinct_data, distinct_offsets = flatten_bytes(pretokens.dictionary)
        ids, id_offsets = apply_merges(
            self.byte_ids[distinct_data], distinct_offsets, self.merges
        )
        id_lookup = pa.ListArray.from_arrays(id_offsets, ids)
        for content, token_id in self.added.items():
            if (index := pretokens.dictionary.index(content).as_py()) >= 0:
                replacement = pa.array([[token_id]], id_lookup.type)
                id_lookup = pa.concat_arrays(
                    [id_lookup[:index], replacement, id_lookup[index + 1 :]]
                )
        encoded = id_lookup.take(pretokens.indices)
        text_offsets = encoded.offsets.take(np.searchsorted(pretoken_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def decode_array(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, inside a task."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.token_bounds) - 2
        token_bytes = self.tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, offsets = flatten_bytes(token_bytes)
        return binary_array(data, offsets[_list_offsets(id_lists)])


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(name) for name in unsupported_model_options)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]
