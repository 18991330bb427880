"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from tierfolio.llm.batches import Ragged, positions_within, text_blocks
from tierfolio.llm.words import SPACE, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# The regex a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SLOT_BITS, _KEY_BYTES, _IDS_PER_SLOT = 20, 15, 8
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_CHUNK = 256
# Small enough for the intermediate arrays to fit in the CPU cache.
_BLOCK_BYTES = 2**17


class SubwordEncoder:
    """BPE encoder that produces the same ids as `tokenizers`, several times faster.

    Texts are split into chunks at guaranteed token boundaries, such as between a word and the next
    space. Most chunks hit a fixed-size cache, and `tiktoken` encodes the misses with the same
    vocabulary. Special token strings are treated as ordinary text.

    `path` is a `tokenizers` file and defaults to `DEFAULT_VOCABULARY` under TOKENIZER_DIR. It is
    read only by the process that constructs the encoder.
    """

    def __init__(self, path: str | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._tokenizer = Tokenizer.from_file(str(path))
        splitter = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and not self._tokenizer.normalizer
        )
        if not is_plain or splitter.add_prefix_space or not splitter.use_regex:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.size = self._tokenizer.get_vocab_size()
        self._merger = self._keys = self._ids = None

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Encode one or more texts as token ids, treating nulls as empty strings."""
        if self._merger is None:
            self._start()
        blocks = [
            self._encode_block(block) for block in text_blocks(texts, _BLOCK_BYTES)
        ]
        lengths = np.concatenate([block.lengths for block in blocks])
        return Ragged.of_lengths(
            np.concatenate([block.values for block in blocks]), lengths
        )

    def _start(self) -> None:
        self._tokenizer.encode_special_tokens = True
        self._keys = np.zeros((2**_SLOT_BITS, 2), np.uint64)
        # Each cache slot stores a token count followed by the token ids.
        self._ids = np.zeros(
            (2**_SLOT_BITS, 1 + _IDS_PER_SLOT), np.min_scalar_type(self.size)
        )
        self._merger = tiktoken.Encoding(
            "chunks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=_token_ranks(self._tokenizer),
            special_tokens={},
        )

    def _encode_block(self, texts: pa.Array) -> Ragged:
        data, offsets = utf8_bytes(texts)
        is_boundary = _guaranteed_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        raw = data.tobytes()
        head, tail = _chunk_keys(raw, boundaries)
        hashes = (
            head ^ (head >> 29) ^ (tail * 0xBF58476D1CE4E5B9)
        ) * 0x94D049BB133111EB
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)

        cached_keys = self._keys.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != head) | (cached_keys[:, 1] != tail)
        )
        slot_offsets = slots * self._ids.shape[1]
        counts = self._ids.take(slot_offsets).astype(np.int64)
        counts[misses] = 0
        hits = self._ids.take(
            np.repeat(slot_offsets + 1, counts) + positions_within(counts)
        )

        miss_spans = zip(boundaries[misses].tolist(), boundaries[misses + 1].tolist())
        encoded = self._tokenize(
            [raw[start:stop].decode() for start, stop in miss_spans]
        )
        ids = np.insert(
            hits, np.repeat(np.cumsum(counts)[misses], encoded.lengths), encoded.values
        )
        counts[misses] = encoded.lengths
        self._remember(
            slots[misses], np.stack([head[misses], tail[misses]], axis=1), encoded
        )
        chunks = Ragged.of_lengths(ids.astype(np.int32), counts)
        return Ragged(
            chunks.values, chunks.offsets[np.searchsorted(boundaries, offsets)]
        )

    def _tokenize(self, chunks: list[str]) -> Ragged:
        # tiktoken's backtracking regex fails on very long runs of whitespace.
        chunk_ids = [
            (
                self._merger.encode_ordinary(chunk)
                if len(chunk) < _LONG_CHUNK
                else self._tokenizer.encode(chunk, add_special_tokens=False).ids
            )
            for chunk in chunks
        ]
        lengths = np.fromiter(map(len, chunk_ids), np.int64, len(chunk_ids))
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(chunk_ids), np.int32), lengths
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: Ragged) -> None:
        eligible = np.flatnonzero(
            (keys[:, 1] >> 56 <= _KEY_BYTES) & (ids.lengths <= _IDS_PER_SLOT)
        )
        slots, first_indices = np.unique(slots[eligible], return_index=True)
        selected = eligible[first_indices]
        self._keys[slots], self._ids[slots, 0] = keys[selected], ids.lengths[selected]
        positions = ids.offsets[selected, None] + np.arange(_IDS_PER_SLOT)
        self._ids[slots, 1:] = ids.values.take(positions, mode="clip")


def _token_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map token bytes to ranks, decoding non-printable bytes stored as U+0100 and above."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }


def _guaranteed_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions that start a new token regardless of context."""
    printable = (data > SPACE) & (data < 0x7F)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    newline = data == ord("\n")
    ends_nonspace = printable.copy()
    # There are no whitespace characters from U+00C0 to U+07FF.
    ends_nonspace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_nonspace[:-1] & ((data[1:] == SPACE) | newline[1:])
    is_boundary[1:-1] |= letter[:-1] & printable[1:] & ~letter[1:]
    is_boundary[2:-1] |= ends_nonspace[:-2] & newline[1:-1] & printable[2:]
    return is_boundary


def _chunk_keys(raw: bytes, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each chunk's first 15 bytes and length (capped at 16) into a two-integer cache key."""
    uint64_windows = np.ndarray(len(raw) + 8, "<u8", raw + bytes(16), strides=(1,))
    starts = boundaries[:-1]
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES + 1)
    head = uint64_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    tail = uint64_windows[starts + 8] & _PREFIX_MASKS[:8].take(lengths - 8, mode="clip")
    return head, tail | (lengths.view(np.uint64) << 56)
