"""Encode documents to token ids and decode them, using byte-level BPE with end-of-word suffixes.

The ids match those of the `tokenizers` library for the same file, without truncation, padding or added special
tokens. All merging is done by `merges.BacktrackingEncoder`. The library is used only to normalise and pre-tokenize
non-Latin text, where the result depends on its own Unicode tables.
"""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymill.llm.merges import BacktrackingEncoder
from tallymill.llm.rowwise import map_slices, map_values
from tallymill.storage import Location, read_settings

VOCABULARY_FILE = "word_bpe_49k.json"

# The normalizers and pre-tokenizers a vocabulary file must declare, in the `tokenizers` JSON format.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The byte-level alphabet maps these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_WORD = regex.compile(_WORD_PATTERN)
# Latin letters and common punctuation, which every Unicode version normalises and classifies identically.
_LATIN = re.compile(r"[\x00-\u024f\u2010-\u2027]*")
# Fast path for the most common chunk: one word of Latin-1 letters with optional trailing punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]++)([.,;:!?]*+)")
_WORD_END = 0x100
_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_WORD, _BYTES_PER_SYMBOL = 128, 5


class Codec:
    """A BPE encoder and decoder. Lookup structures are built lazily to keep the serialized object small."""

    def __init__(self, path: Location | None = None):
        """Load a `tokenizers` JSON file, by default `word_bpe_49k.json` in `TOKENIZER_DIR`."""
        spec = json.loads(
            read_settings(
                path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
            )
        )
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = vocab | self._special_ids
        self._names = sorted(token_to_id, key=token_to_id.get)
        self._merges = [
            (vocab[left], vocab[right]) for left, right in spec["model"]["merges"]
        ]
        self._symbols = "".join(
            chr(
                ord(token[0].translate(_NON_PRINTABLE_BYTES))
                + _WORD_END * token.endswith(suffix)
            )
            for token in self._names[: 2 * _WORD_END]
        )
        self._front = json.dumps(
            {
                **spec,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(Codec, name)
        }

    def encode(self, text: str | None) -> np.ndarray:
        """Return the token ids for `text`. Null text yields no ids, and special token strings map to their own ids."""
        return self.encode_many([text])[0]

    def encode_many(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Encode a batch of texts, splitting on ASCII whitespace and encoding each distinct chunk once.

        This is safe because neither normalisation nor pre-tokenization crosses ASCII whitespace.
        """
        chunks = pc.ascii_split_whitespace(
            pa.array([text or "" for text in texts], pa.string())
        )
        distinct_chunks = chunks.values.dictionary_encode()
        words, offsets = [], [0]
        for chunk_words in map(
            self._words.split,
            distinct_chunks.dictionary.cast("binary").to_numpy(zero_copy_only=False),
        ):
            words += chunk_words
            offsets.append(len(words))
        ids_by_chunk = _concat_pieces(
            pa.array(self._words.packed_ids(words), pa.binary()),
            pa.array(offsets, pa.int32()),
        )
        ids_by_text = _concat_pieces(
            ids_by_chunk.take(distinct_chunks.indices), chunks.offsets
        )
        return [np.frombuffer(packed, np.int32) for packed in ids_by_text.to_pylist()]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Join the token strings with spaces, copying each by offset from a shared buffer. Unknown ids are skipped."""
        ids = np.asarray(ids, np.int64)
        _, offsets, data = (
            tokens := self._name_table.take(ids[(ids >= 0) & (ids < len(self._names))])
        ).buffers()
        return (
            str(data[: np.frombuffer(offsets, np.int64)[len(tokens)] - 1], "utf-8")
            if len(tokens)
            else ""
        )

    @cached_property
    def _name_table(self) -> pa.LargeStringArray:
        tokens = [f"{token} ".encode() for token in self._names]
        offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int64)
        return pa.LargeStringArray.from_buffers(
            len(tokens), pa.py_buffer(offsets), pa.py_buffer(b"".join(tokens))
        )

    @cached_property
    def _words(self) -> "_Words":
        return _Words(
            BacktrackingEncoder(self._symbols, self._merges),
            self._special_ids,
            Tokenizer.from_str(self._front),
        )


class _Words:
    """Splits text into words and encodes them, keeping their token ids in a memory-bounded cache."""

    def __init__(
        self,
        encoder: BacktrackingEncoder,
        special_ids: dict[str, int],
        splitter: Tokenizer,
    ):
        self._backtracker = encoder
        self._splitter = splitter
        special_tokens = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # Prefix special token keys with a space so they cannot collide with regular words.
        self._specials = {
            f" {token}".encode(): array("i", [token_id]).tobytes()
            for token, token_id in special_ids.items()
        }
        self._known = dict(self._specials)
        self._known_bytes = 0

    def split(self, chunk: bytes) -> list[bytes]:
        """Split a chunk containing no ASCII whitespace into normalised words."""
        if chunk.isalpha():
            return [chunk.lower()]
        if match := _PLAIN_WORD.fullmatch(text := chunk.decode()):
            return f"{match[1].lower()} {match[2]}".encode().split()
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(f" {part}".encode())
            elif _LATIN.fullmatch(part):
                words += map(str.encode, _WORD.findall(part.lower()))
            else:
                pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(
                    self._splitter.normalizer.normalize_str(part)
                )
                words += (
                    word.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
                    for word, _ in pre_tokens
                )
        return words

    def packed_ids(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids as bytes. Uncached words are encoded in sorted order for CPU cache locality."""
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = dict(self._specials), 0
        cached_ids = list(map(self._known.get, words))
        new_entries = {
            word: self._encode(word)
            for word in sorted(
                {word for word, ids in zip(words, cached_ids) if ids is None}
            )
        }
        self._known.update(new_entries)
        self._known_bytes += _BYTES_PER_WORD * len(
            new_entries
        ) + _BYTES_PER_SYMBOL * sum(map(len, new_entries))
        return [ids or new_entries[word] for word, ids in zip(words, cached_ids)]

    def _encode(self, word: bytes) -> bytes:
        return array(
            "i",
            self._backtracker.encode(
                word[:-1].decode("latin-1") + chr(word[-1] + _WORD_END)
            ),
        ).tobytes()


def encode_texts(
    docs: DataFrame, codec: Codec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode the full `text` and add it as `token_ids` to the `keep` columns (all columns by default).

    Null and blank texts yield no tokens. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. An existing column with the output name is replaced. The same applies to
    `decode_tokens` and `round_trip`.
    """
    return map_slices(
        docs, "text", partial(_encode_batch, codec), "token_ids array<int>", keep
    )


def decode_tokens(
    encoded: DataFrame, codec: Codec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null arrays give an empty string; null and unknown ids are skipped."""
    return map_values(
        encoded, "token_ids", partial(_decode_ids, codec), "decoded string", keep
    )


def round_trip(
    docs: DataFrame, codec: Codec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and decode in one pass. `ids_sha256` is a checksum of the ids as little-endian 32-bit integers."""
    output_schema = "token_ids array<int>, ids_sha256 string, decoded string"
    return map_slices(
        docs, "text", partial(_round_trip_batch, codec), output_schema, keep
    )


def _concat_pieces(pieces: pa.BinaryArray, offsets: pa.Int32Array) -> pa.BinaryArray:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")


def _encode_batch(codec: Codec, texts: list[str | None]) -> Iterator[tuple[np.ndarray]]:
    return zip(codec.encode_many(texts))


def _decode_ids(codec: Codec, ids: list[int | None] | None) -> tuple[str]:
    return (codec.decode([token_id for token_id in ids or () if token_id is not None]),)


def _round_trip_batch(
    codec: Codec, texts: list[str | None]
) -> Iterator[tuple[np.ndarray, str, str]]:
    for ids in codec.encode_many(texts):
        yield ids, hashlib.sha256(ids.astype("<u4")).hexdigest(), codec.decode(ids)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    is_supported = (
        model.get("end_of_word_suffix")
        and spec["decoder"] is None
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and [model["vocab"]["".join(pair)] for pair in model["merges"]]
        == [*range(2 * _WORD_END, len(model["vocab"]))]
    )
    if not is_supported:
        raise ValueError(
            "the vocabulary must be a lower-casing byte-level BPE with word ends, numbered in merge order"
        )
