"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each word is stored as a contiguous array of tokens and an array of merge ranks for adjacent pairs.
Each step scans for the lowest-ranked pair, merges it and updates the ranks on both sides. This step
is vectorized across a batch's distinct words with the same token count, which form the rows of one
matrix. Tasks run independently, so no shuffle is needed.
"""

import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from jetstrata.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from jetstrata.llm.corpus import limit_arrow_batch_size, share, text_or_empty
from jetstrata.llm.pretokenize import word_starts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 128

# Each distinct word is tokenized once per batch, so larger batches avoid more repeated work.
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules, with merges indexed by rank."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]

    @property
    def no_merge(self) -> int:
        """Sentinel rank for token pairs with no merge rule, greater than any valid rank."""
        return len(self.merged_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each (left, right) token pair."""
        indices = self.merge_pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (
            np.where(indices < 0, self.no_merge, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format, by default from `TOKENIZER_DIR`."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path.name} is not a plain byte-level BPE tokenizer")

    # The file stores printable non-space bytes as is and maps the rest to code points from 256 up.
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    alphabet = [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}

    ids = config["model"]["vocab"]
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        i: token.translate(byte_decoder).encode("latin-1") for token, i in ids.items()
    }
    id_to_bytes |= {i: token for token, i in special_ids.items()}
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    return Vocabulary(
        spellings=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        merge_pairs=pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        ),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's `text` without truncation, returning `doc_id` and `token_ids`.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty
    text has no tokens. Rows are processed independently, so null and duplicate document ids pass
    through. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    return _map_tokenized_texts(
        docs, vocabulary, "token_ids array<int>", lambda ids, _: {"token_ids": ids}
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, returning `doc_id` and `text`.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    shared_vocab = share(encoded.sparkSession, vocabulary)

    @arrow_udf("binary")
    def detokenize_udf(ids: pa.Array) -> pa.Array:
        return detokenize(ids, shared_vocab.value)

    text = make_valid_utf8(detokenize_udf("token_ids").cast("string"))
    return encoded.select("doc_id", text.alias("text"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `packed_ids` and the `decoded` text.

    The ids are packed as little-endian unsigned 32-bit integers, as in a training shard.
    """

    def pack_and_decode(ids: pa.Array, vocab: Vocabulary) -> dict[str, pa.Array]:
        packed = ids.values.to_numpy().astype("<u4").view(np.uint8)
        return {
            "packed_ids": binary_array(
                packed, 4 * ids.offsets.to_numpy().astype(np.int64)
            ),
            "decoded": detokenize(ids, vocab).cast(pa.string()),
        }

    return _map_tokenized_texts(
        docs, vocabulary, "packed_ids binary, decoded string", pack_and_decode
    )


def tokenize(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text in a batch as a list of token ids."""
    data, offsets = flatten_bytes(texts)
    starts = word_starts(data, offsets, list(vocabulary.special_ids))
    words = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    word_tokens = _tokenize_words(words.dictionary, vocabulary).take(words.indices)
    return list_array(
        word_tokens.values,
        word_tokens.offsets.to_numpy()[np.searchsorted(starts, offsets)],
    )


def detokenize(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids in a batch to bytes."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    )
    data, offsets = flatten_bytes(vocabulary.spellings.take(valid_ids))
    return binary_array(
        data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, options))
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _map_tokenized_texts(
    docs: DataFrame, vocabulary: Vocabulary, schema: str, build_columns: Callable
) -> DataFrame:
    limit_arrow_batch_size(docs)
    shared_vocab = share(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_BATCH_BYTES):
            columns = build_columns(
                tokenize(batch["text"], shared_vocab.value), shared_vocab.value
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = docs.select(col("doc_id").cast("long"), make_valid_utf8(text_or_empty()))
    return texts.toDF("doc_id", "text").mapInArrow(
        tokenize_batches, f"doc_id long, {schema}"
    )


def _tokenize_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each word. Merged tokens overwrite the word's leading byte ids."""
    data, offsets = flatten_bytes(words)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    counts = np.diff(offsets)
    for special_token, special_id in vocabulary.special_ids.items():
        if (word_index := words.index(special_token).as_py()) >= 0:
            ids[starts[word_index]], counts[word_index] = special_id, 1
    merged = [*_merge_short_words(ids, starts, counts, vocabulary)]
    for word_index in np.flatnonzero(counts > SHORT_WORD_BYTES):
        tokens = _merge_long_word(
            ids[starts[word_index] : offsets[word_index + 1]], vocabulary
        )
        merged.append((np.array([word_index]), np.array([tokens])))
    for word_indices, tokens in merged:
        counts[word_indices] = tokens.shape[1]
        ids[starts[word_indices, None] + np.arange(tokens.shape[1])] = tokens
    return list_array(ids[concat_ranges(starts, counts)], sizes_to_offsets(counts))


def _merge_short_words(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fully merged words together with a matrix of their token ids.

    The matrix starts with the longest words and shrinks by one column per merge. Shorter words are
    added when its width matches their length, and a word is removed once it has no mergeable pairs.
    """
    max_width = sizes.max(initial=1, where=sizes <= SHORT_WORD_BYTES)
    word_indices = np.empty(0, np.int64)
    # ranks[w, i] is the rank of the pair starting at tokens[w, i]; the last column never merges.
    tokens = ranks = np.empty((0, max_width), np.int32)
    for width in range(max_width, 0, -1):
        new_indices = np.flatnonzero(sizes == width)
        new_tokens = ids[starts[new_indices, None] + np.arange(width)]
        new_ranks = np.full_like(new_tokens, vocabulary.no_merge)
        new_ranks[:, :-1] = vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])
        word_indices = np.concatenate([word_indices, new_indices])
        tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack([ranks, new_ranks])

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != vocabulary.no_merge
        yield word_indices[~can_merge], tokens[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
        word_indices, merge_pos, rows = (
            word_indices[can_merge],
            merge_pos[can_merge],
            np.arange(can_merge.sum()),
        )
        tokens, ranks = (
            matrix[keep_mask].reshape(len(word_indices), width - 1)
            for matrix in (tokens, ranks)
        )
        tokens[rows, merge_pos] = vocabulary.merged_ids[min_ranks[can_merge]]
        row = np.tile(rows, 2)
        left = np.concatenate([merge_pos - 1, merge_pos])
        in_bounds = (left >= 0) & (left < width - 2)
        row, left = row[in_bounds], left[in_bounds]
        ranks[row, left] = vocabulary.ranks(tokens[row, left], tokens[row, left + 1])


def _merge_long_word(ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Apply merges in the same order as `_merge_short_words`, using a heap and a linked list."""
    tokens, size = ids.tolist(), len(ids)
    ranks = [*vocabulary.ranks(ids[:-1], ids[1:]).tolist(), None]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = sorted(
        (rank, pos)
        for pos, rank in enumerate(ranks[:-1])
        if rank != vocabulary.no_merge
    )

    def update_rank(pos: int) -> None:
        ranks[pos] = None
        if next_pos[pos] == size:
            return
        if (
            pair := tokens[pos] << 32 | tokens[next_pos[pos]]
        ) in vocabulary.merge_pairs:
            ranks[pos] = vocabulary.merge_pairs.get_loc(pair)
            heapq.heappush(heap, (ranks[pos], pos))

    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        tokens[pos], tokens[right], ranks[right] = (
            int(vocabulary.merged_ids[rank]),
            None,
            None,
        )
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        update_rank(pos)
        if prev_pos[pos] >= 0:
            update_rank(prev_pos[pos])
    return [token for token in tokens if token is not None]
