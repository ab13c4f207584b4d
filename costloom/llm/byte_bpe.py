"""Byte-level BPE encoding and decoding of Arrow batches, using the tokenizers library.

The library operates on characters, so each byte is mapped to a printable character. Text is split at
guaranteed pre-tokenizer boundaries, the pieces of a batch are deduplicated and encoded once, and the ids
are then gathered for every occurrence. Decoding inverts the byte mapping.
"""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from costloom.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    iter_slices,
    text_udf,
)
from costloom.llm.corpus import sanitize_text

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + n for n, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_BATCH_BYTES = 8 << 20
# A tokenizer call uses about 100x its input size in memory, and one piece can be a whole paragraph of Chinese.
_CALL_BYTES = 32 << 10
_COLUMN_TYPES = {
    "ids": "array<int>",
    "starts": "array<int>",
    "stops": "array<int>",
    "packed_ids": "binary",
    "decoded_bytes": "binary",
}


class ByteBpe(NamedTuple):
    """A byte-level BPE tokenizer with the standard split pattern, no prefix space and no special tokens."""

    tokenizer: Tokenizer
    token_bytes: pa.Array
    token_lengths: np.ndarray

    @classmethod
    def of(cls, model: models.BPE) -> "ByteBpe":
        """Build a tokenizer from a model whose vocabulary and merges use the `BYTE_TO_CHARACTER` mapping."""
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        token_bytes = pa.array(
            (
                id_to_token[token_id].translate(CHARACTER_TO_BYTE).encode("latin-1")
                if token_id in id_to_token
                else None
            )
            for token_id in range(max(id_to_token) + 1)
        )
        return cls(
            tokenizer,
            token_bytes,
            pc.binary_length(token_bytes).fill_null(0).to_numpy(),
        )

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "ByteBpe":
        """Read a tokenizer's JSON file or a .tiktoken rank file from `folder`, by default `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix == ".json":
            return cls.of(Tokenizer.from_file(str(path)).model)
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        # tiktoken merges the adjacent pair that forms the lowest-ranked token, so every valid split is a merge rule.
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return cls.of(models.BPE(ranks, merges, ignore_merges=True))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts into lists of token ids."""
        data, text_offsets = _flatten_bytes(texts)
        # The split pattern never matches across a transition from non-whitespace to whitespace, so split there.
        spaces = np.flatnonzero(_IS_ASCII_SPACE[data[1:]]) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_MAY_END_SPACE[data[spaces - 1]]]] = is_boundary[
            text_offsets
        ] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
            encoded.values,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        id_chunks = [np.zeros(0, np.int32)]
        for chunk in (
            pieces[span].to_pylist() for span in iter_slices(pieces, _CALL_BYTES)
        ):
            id_chunks.append(
                np.array(
                    self.tokenizer.encode_batch_fast([chunk], is_pretokenized=True)[
                        0
                    ].ids,
                    np.int32,
                )
            )
        ids = np.concatenate(id_chunks)
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), piece_offsets),
            ids,
        )

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and stop in its text, in code points. Tokens sharing a character all include it."""
        data, text_offsets = _flatten_bytes(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        token_counts = ids.value_lengths().to_numpy()
        token_offsets = lengths_to_offsets(self.token_lengths[ids.flatten().to_numpy()])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], token_counts)
        starts = char_offsets[token_offsets[:-1] + 1] - 1
        stops = char_offsets[token_offsets[1:]]
        return tuple(
            to_list_array(
                lengths_to_offsets(token_counts),
                (positions - text_starts).astype(np.int32),
            )
            for positions in (starts, stops)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(in_range, flat_ids, None))
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(to_list_array(ids.offsets.to_numpy(), tokens), b""),
            None,
        )


def _flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    joined = pc.binary_join(
        to_list_array(np.array([0, len(texts)]), texts.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(joined.as_py(), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def encode(docs: DataFrame, bpe: ByteBpe, offsets: bool = True) -> DataFrame:
    """Tokenize `text` without truncation, adding `ids` and, if `offsets` is set, the token `starts` and `stops`.

    Null and empty texts have no tokens, and special-token strings are treated as ordinary text. Rows are
    encoded without a shuffle, duplicates are preserved, and empty input returns no rows. Other columns,
    null or not, pass through unless an output column has the same name. Only the vocabulary is broadcast.
    """
    return _with_tokens(docs, bpe, ["ids", "starts", "stops"] if offsets else ["ids"])


def round_trip(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode and decode in a single pass, to validate a training shard as it is built.

    Adds `packed_ids` (the ids as little-endian unsigned 32-bit integers), `starts`, `stops` and `decoded_bytes`.
    """
    return _with_tokens(docs, bpe, ["packed_ids", "starts", "stops", "decoded_bytes"])


def _with_tokens(docs: DataFrame, bpe: ByteBpe, output_cols: list[str]) -> DataFrame:
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(tuple(bpe))

    def tokenize(texts: pa.Array) -> pa.Array:
        local_bpe = ByteBpe(*broadcast_bpe.value)
        columns = {"ids": (ids := local_bpe.encode(texts))}
        if "starts" in output_cols:
            offset_chunks = [
                local_bpe.offsets(texts[span], ids[span]) for span in iter_slices(texts)
            ]
            columns["starts"], columns["stops"] = map(
                pa.concat_arrays, zip(*offset_chunks, strict=True)
            )
        if "packed_ids" in output_cols:
            packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            columns["packed_ids"], columns["decoded_bytes"] = pa.array(
                packed, pa.binary()
            ), local_bpe.decode(ids)
        return pa.StructArray.from_arrays(
            [columns[name] for name in output_cols], output_cols
        )

    fields = ", ".join(f"{name}: {_COLUMN_TYPES[name]}" for name in output_cols)
    tokens = text_udf(tokenize, f"struct<{fields}>", _BATCH_BYTES)(
        F.expr(sanitize_text())
    )
    return docs.withColumns({name: tokens[name] for name in output_cols})


def decode(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode the `ids` column, adding the raw `decoded_bytes` and the `decoded` text.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. A truncated
    character is preserved in the bytes and becomes U+FFFD in the text. An empty list decodes to an empty
    string; a null list, or a null or unknown id, decodes to null. Other columns are handled as in `encode`.
    """
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(tuple(bpe))

    def decode_ids(ids: pa.Array) -> pa.Array:
        return ByteBpe(*broadcast_bpe.value).decode(ids)

    decoded_bytes = F.arrow_udf(decode_ids, "binary")("ids")
    return df.withColumns(
        {
            "decoded_bytes": decoded_bytes,
            "decoded": F.make_valid_utf8(decoded_bytes.cast("string")),
        }
    )
