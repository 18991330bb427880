"""Vectorized word tokenization and hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierfolio.llm.batches import Ragged

# A word is any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")


class Words(NamedTuple):
    """A dictionary-encoded batch: its vocabulary, and each text as indices into it."""

    vocabulary: pa.Array
    texts: Ragged


def split_words(texts: pa.Array) -> Words:
    """Tokenize each text into `WORD_PATTERN` matches, lowercasing ASCII letters."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    words = tokens.filter(is_word).dictionary_encode()
    return Words(words.dictionary, Ragged(words.indices.to_numpy(), offsets))


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(
        data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)
    )


def utf8_texts(data: Ragged) -> pa.Array:
    """Build an Arrow string array from a ragged array of UTF-8 bytes."""
    offsets = pa.py_buffer(data.offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(data.offsets) - 1, offsets, pa.py_buffer(data.values)
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts, collapse runs of ASCII non-letters to one space and trim trailing spaces."""
    data = utf8_bytes(pc.utf8_lower(texts))
    is_ascii_letter = (data.values >= ord("a")) & (data.values <= ord("z"))
    return _collapse_separators(data, is_ascii_letter | (data.values >= 0x80))


def normalize_words(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and normalize whitespace to a single space before each word."""
    data = utf8_bytes(pc.ascii_lower(pc.binary_join_element_wise("", texts, " ")))
    return _collapse_separators(
        data, (data.values != SPACE) & ((data.values < 0x09) | (data.values > 0x0D))
    )


def _collapse_separators(data: Ragged, is_token: np.ndarray) -> pa.Array:
    """Replace each run of bytes outside the `is_token` mask with one space; drop trailing runs."""
    precedes_token = np.append(is_token, False)
    precedes_token[data.offsets] = False
    keep_mask = is_token | precedes_token[1:]
    offsets = data.offsets - np.searchsorted(np.flatnonzero(~keep_mask), data.offsets)
    normalized = data.values * is_token + np.uint8(SPACE) * ~is_token
    return utf8_texts(Ragged(normalized[keep_mask], offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
