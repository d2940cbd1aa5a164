"""Tokenize documents into chunks of token ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wattyard.llm.frames import arrow_schema, doc_id, sanitized_text
from wattyard.llm.text import Words, slice_batches, utf8_buffers

ID_BYTES = 4
#: Approximate maximum number of words in a worker's token id cache, and the maximum length of a cached word.
CACHED_WORDS, CACHED_WORD_LENGTH = 700_000, 64
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
#: Punctuation that is tokenized separately from the preceding letters.
_PUNCTUATION = '.,:;!?"#$%&*)]'
_PROBE_TEXTS = (
    f"One  two,\tTHREE!!\n\n {_LATIN_LETTERS}{_PUNCTUATION} it's 1984\x0b\x0c\r",
    " ".join(
        f"{letter}a{letter}{punct}"
        for letter, punct in zip(_LATIN_LETTERS, _PUNCTUATION * len(_LATIN_LETTERS))
    ),
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _CachedWordEncoder(dict):
    """Encoder that caches token ids per word, for tokenizers that ignore case and whitespace.

    Plain alphabetic words go directly to the model, since normalisation and pre-tokenization dominate encoding time.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter.lower())[0][0] for letter in _LATIN_LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.isascii():
            ids = (
                _pack_ids([token.id for token in self._merge(word)])
                if word.islower()
                else self[word.lower()]
            )
        elif (letters := word.rstrip(_PUNCTUATION)) != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        elif not word.strip(_LATIN_LETTERS):
            ids = _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        else:
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            while len(self) > 0.75 * CACHED_WORDS:
                self.popitem()
        words = Words(texts)
        ids_by_code = list(
            map(self.__getitem__, words.vocabulary.to_numpy(zero_copy_only=False))
        )
        ids, offsets = utf8_buffers(
            pa.array(ids_by_code, pa.large_binary()).take(words.codes)
        )
        return [
            ids[start:end].tobytes() for start, end in pairwise(offsets[words.edges])
        ]


def build_text_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Build a function that encodes texts as little-endian 32-bit ids, given a tokenizer's JSON ``definition``.

    Uses the cached per-word encoder, which is about ten times as fast, if it matches the tokenizer on the probe texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> list[bytes]:
        return [
            _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]

    if tokenizer.pre_tokenizer is None:
        return encode_full_texts
    encode_by_word = _CachedWordEncoder(tokenizer).encode
    probes = pa.array(_PROBE_TEXTS)
    return (
        encode_by_word
        if encode_by_word(probes) == encode_full_texts(probes)
        else encode_full_texts
    )


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split into chunks of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids`` (packed
    little-endian uint32). A null or empty text produces only ``eos_token_id``. Duplicate rows and rows with a null
    id are chunked like any other. ``tokenizer_path`` need not exist on the executors.
    """
    if max_tokens < 1:
        raise ValueError("a piece must have room for a token")
    # Workers reuse a broadcast value across tasks, so storing the encoder in it also preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    schema = arrow_schema(_CHUNK_SCHEMA)
    eos_bytes = _pack_ids([eos_token_id])
    chunk_size_bytes = max_tokens * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        encode = worker_state["encode"] = worker_state.get(
            "encode"
        ) or build_text_encoder(worker_state["definition"])
        for batch in slice_batches(batches):
            rows = []
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids += eos_bytes
                for chunk_idx, byte_offset in enumerate(
                    range(0, len(ids), chunk_size_bytes)
                ):
                    chunk = ids[byte_offset : byte_offset + chunk_size_bytes]
                    rows.append(
                        (
                            document_id,
                            chunk_idx,
                            byte_offset // ID_BYTES,
                            len(chunk) // ID_BYTES,
                            chunk,
                        )
                    )
            yield pa.RecordBatch.from_pydict(
                dict(zip(schema.names, zip(*rows))), schema
            )

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        tokenize_batches, _CHUNK_SCHEMA
    )
