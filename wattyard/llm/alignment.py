"""Token alignment between two tokenizers, for transferring labels, losses or logits across vocabularies.

Tokenizer A is a byte-level BPE in the ``tokenizers`` format, and B is a SentencePiece model. Both encode the same
bytes: a leading space followed by the text. The token sequences are split into *groups* at every byte offset where
both have a token boundary. The last A token and the last B token of a group form a *link*.

An alignment is stored in the binary column ``groups`` as little-endian 32-bit integers: each group's A ids, followed
by the bitwise complements of its B ids, which are negative. :func:`group_lists` unpacks it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from wattyard.llm.frames import map_text_batches, doc_id, sanitized_text
from wattyard.llm.text import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    count_per_segment,
    expand_ranges,
    slice_batches,
    utf8_buffers,
)
from wattyard.session import scratch_folder

#: Approximate capacity of each worker's alignment cache, in words, and the maximum byte length of a cached word.
CACHED_WORDS, CACHED_WORD_BYTES = 600_000, 24
_CODE_DTYPE = np.dtype("<i4")
_SLICE_BYTES, _WORDS_AT_ONCE = 2 << 20, 4096
_SPACE_MARK = "▁"
_PROBE_TEXTS = (
    " One  two,\tTHREE!!\n\n   it's 1984 \r\n é\u00a0  ﬁ 語 🔋 <s> end  ",
    "   x \u3000 y",
)


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def find_common_boundaries(
    ends_a: Sequence[int], ends_b: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative token counts of A and B at each shared end offset, in ascending order."""
    count_a = dict(zip(ends_a, count(1)))
    count_b = dict(zip(ends_b, count(1)))
    common = sorted(count_a.keys() & count_b.keys())
    return tuple(
        np.fromiter(map(counts.get, common), np.int64, len(common))
        for counts in (count_a, count_b)
    )


class Aligner:
    """Aligns the output of two tokenizers, loaded from their file contents.

    If neither tokenizer can produce a token that spans a word and the following space, texts are aligned word by
    word and the results are cached. Otherwise each text is aligned as a whole.
    """

    def __init__(self, definition_a: str, model_b: bytes):
        self._a = Tokenizer.from_str(definition_a)
        self._b = SentencePieceProcessor(model_proto=model_b)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        alphabet = _byte_level_alphabet()
        tokens = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(self._a.get_vocab_size())
        )
        vocab_bytes_a = [
            bytes(map(alphabet.get, token)) if alphabet.keys() >= set(token) else b""
            for token in tokens
        ]
        pieces = self._b.id_to_piece(list(range(len(self._b))))
        vocab_bytes_b = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self._spellings = pa.array(vocab_bytes_a, pa.binary()), pa.array(
            vocab_bytes_b, pa.binary()
        )
        self._known: dict[bytes, bytes] = {}
        # Lookup table indexed by a text's last two bytes: true if they may end a whitespace character.
        self._ends_in_space = np.zeros((256, 256), bool)
        for *prefix, last in (
            space.encode() for space in map(chr, range(0x3001)) if space.isspace()
        ):
            self._ends_in_space[prefix[-1] if prefix else slice(None), last] = True
        pre_tokenizer = self._a.pre_tokenizer
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not any(
                map(re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search, pieces)
            )
            and self._by_word(probes) == self._whole(probes)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        """Align space-prefixed texts. A text that fails to round-trip through either tokenizer gets no groups."""
        strings = texts.to_pylist()
        encoded_a = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(strings, add_special_tokens=False)
        ]
        # SentencePiece adds the leading space itself, except to an empty text.
        space_ids = [self._b.piece_to_id(_SPACE_MARK)]
        encoded_b = [
            ids or space_ids
            for ids in self._b.encode([string[1:] for string in strings], num_threads=1)
        ]
        sides, is_lossless = [], np.ones(len(texts), bool)
        for id_lists, vocab_bytes in zip((encoded_a, encoded_b), self._spellings):
            counts, ids = np.fromiter(map(len, id_lists), np.int64), np.fromiter(
                chain.from_iterable(id_lists), _CODE_DTYPE
            )
            token_bytes = vocab_bytes.take(ids)
            decoded = pc.binary_join(to_list_array(token_bytes, counts), b"")
            is_lossless &= pc.equal(decoded, texts.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
            sides.append((counts, ids, pc.binary_length(token_bytes).to_numpy()))
        (ids_a, sizes_a), (ids_b, sizes_b) = (
            (ids[np.repeat(is_lossless, counts)], sizes[np.repeat(is_lossless, counts)])
            for counts, ids, sizes in sides
        )
        boundaries_a, boundaries_b = find_common_boundaries(
            lengths_to_offsets(sizes_a)[1:].tolist(),
            lengths_to_offsets(sizes_b)[1:].tolist(),
        )
        group_sizes_a = np.diff(boundaries_a, prepend=0)
        group_sizes_b = np.diff(boundaries_b, prepend=0)
        codes = np.empty(len(ids_a) + len(ids_b), _CODE_DTYPE)
        starts = lengths_to_offsets(group_sizes_a + group_sizes_b)[:-1]
        (
            codes[expand_ranges(starts, group_sizes_a)],
            codes[expand_ranges(starts + group_sizes_a, group_sizes_b)],
        ) = (ids_a, ~ids_b)
        return to_binary_array(
            codes, lengths_to_offsets(is_lossless * sum(counts for counts, *_ in sides))
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Align distinct words using the cache. Frequent words appear early, so the newest entries are evicted."""
        cache_keys = words.to_numpy(zero_copy_only=False).tolist()
        cached = pa.array(map(self._known.get, cache_keys), pa.binary())
        miss_indices = pc.indices_nonzero(cached.is_null())
        if not len(miss_indices):
            return cached
        uncached = words.take(miss_indices).view(pa.string())
        groups = pa.concat_arrays(
            [
                self._whole(uncached[start:][:_WORDS_AT_ONCE])
                for start in range(0, len(uncached), _WORDS_AT_ONCE)
            ]
        )
        if len(self._known) > CACHED_WORDS:
            for word in list(
                islice(reversed(self._known), len(self._known) - CACHED_WORDS * 7 // 8)
            ):
                del self._known[word]
        is_short = pc.less_equal(pc.binary_length(uncached), CACHED_WORD_BYTES)
        is_cacheable = pc.and_not(is_short, pc.match_substring(uncached, "\n"))
        columns = (
            column.filter(is_cacheable).view(pa.binary()).to_numpy(zero_copy_only=False)
            for column in (uncached, groups)
        )
        self._known.update(zip(*columns))
        return pc.replace_with_mask(cached, cached.is_null(), groups)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Align like :meth:`_whole`, but split the texts before every space that follows a non-whitespace character."""
        data, offsets = utf8_buffers(texts)
        spaces = np.flatnonzero(data == 0x20)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[spaces] = ~self._ends_in_space[
            data.take(spaces - 2, mode="clip"), data[spaces - 1]
        ]
        is_word_start[offsets] = True
        boundaries = np.flatnonzero(is_word_start)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_offsets = np.searchsorted(boundaries, offsets)
        codes, code_offsets = utf8_buffers(
            self._remembered(words.dictionary).take(words.indices)
        )
        has_unaligned_word = (
            count_per_segment(np.diff(code_offsets) == 0, word_offsets) > 0
        )
        return pc.if_else(
            has_unaligned_word, b"", to_binary_array(codes, code_offsets[word_offsets])
        )

    def align(self, texts: pa.Array) -> pa.Array:
        """Return the encoded alignment ``groups`` for each text."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        groups = self._by_word(prefixed) if self.by_word else self._whole(prefixed)
        return pc.if_else(pc.equal(prefixed, " "), b"", groups)


class AlignmentGroups:
    """A batch of the ``groups`` column: the flattened ``codes`` and the indices of each group's last A and B tokens."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8_buffers(column)
        self.codes = data.view(_CODE_DTYPE)
        self.edges = offsets // _CODE_DTYPE.itemsize
        self.of_b = self.codes < 0
        self.last_a, self.last_b = (
            np.flatnonzero(self.of_b != np.append(self.of_b, False)[1:])
            .reshape(-1, 2)
            .T
        )
        self.group_edges = np.searchsorted(self.last_a, self.edges)

    @classmethod
    def in_slices(cls, column: pa.Array) -> Iterator[AlignmentGroups]:
        return (
            cls(batch["text"])
            for batch in slice_batches(
                [pa.record_batch({"text": column})], _SLICE_BYTES
            )
        )

    def links(self) -> pa.Array:
        """Pack each group's link into an int64, with A's id in the high 32 bits. No token is empty, so a link exists."""
        return pa.array(
            self.codes[self.last_a].astype(np.int64) << 32 | ~self.codes[self.last_b]
        )

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum per-group integer ``values`` within each row."""
        return np.diff(lengths_to_offsets(values)[self.group_edges])

    def texts(self) -> pa.Array:
        """Format each row's token ids in decimal, as ``a1,a2|b1;a3|b2,b3``."""
        separators = np.zeros(len(self.codes), _CODE_DTYPE)
        (
            separators[self.last_a],
            separators[self.last_b],
            separators[self.edges[1:][np.diff(self.edges) > 0] - 1],
        ) = (1, 2, 3)
        items = pa.array(
            (self.codes ^ self.codes >> 31) << 2 | separators
        ).dictionary_encode()
        distinct = items.dictionary.to_numpy()
        parts = pa.array(distinct >> 2).cast(pa.string()), pa.array(
            [",", "|", ";", ""]
        ).take(distinct & 3)
        data, offsets = utf8_buffers(
            pc.binary_join_element_wise(*parts, "").take(items.indices)
        )
        return to_binary_array(data, offsets[self.edges]).view(pa.string())


def group_lists(groups: str = "groups") -> Column:
    """Unpack an alignment into an array of groups, each a struct of token id arrays ``a`` and ``b``."""

    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def unpack_groups(column: pa.Array) -> pa.Array:
        rows = AlignmentGroups(column)
        group_sizes_b = rows.last_b - rows.last_a
        group_sizes_a = np.diff(rows.last_b, prepend=-1) - group_sizes_b
        sides = to_list_array(rows.codes[~rows.of_b], group_sizes_a), to_list_array(
            ~rows.codes[rows.of_b], group_sizes_b
        )
        return to_list_array(
            pa.StructArray.from_arrays(sides, ["a", "b"]), np.diff(rows.group_edges)
        )

    return unpack_groups(groups)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, and alignment ``groups``.

    No special tokens are added, and special-token strings in the input are treated as plain text. A text has no tokens
    if it is null, empty, or fails to round-trip through either tokenizer, e.g. when it contains U+2581. Texts are never
    truncated. Duplicate rows and rows with null ids are preserved, and empty input gives empty output. The tokenizer
    paths need not exist on the executors.
    """
    file_contents = Path(tokenizer_a).read_text("utf-8"), Path(tokenizer_b).read_bytes()
    # Workers reuse broadcast values across tasks, so storing the aligner here also preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"files": file_contents})

    def align(texts: pa.Array) -> dict:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = broadcast_state.value
        aligner = state["aligner"] = state.get("aligner") or Aligner(*state["files"])
        rows = AlignmentGroups(groups := aligner.align(texts))
        n_b = rows.per_row(rows.last_b - rows.last_a)
        return {
            "n_a": np.diff(rows.edges) - n_b,
            "n_b": n_b,
            "n_groups": np.diff(rows.group_edges),
            "groups": groups,
        }

    added_schema = "n_a long, n_b long, n_groups long, groups binary"
    return map_text_batches(
        docs.select(doc_id(), sanitized_text()), align, added_schema, _SLICE_BYTES
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of each linked (``a_id``, ``b_id``) pair, flagging the most frequent per B id as ``best``.

    In every link, one token is a suffix of the other. The result is therefore bounded by two pairs per byte of the
    two vocabularies, regardless of corpus size.
    """

    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pa.chunked_array(
                [rows.links() for rows in AlignmentGroups.in_slices(batch["groups"])],
                pa.int64(),
            )
            yield pa.RecordBatch.from_struct_array(pc.value_counts(links))

    partial_counts = aligned.select("groups").mapInArrow(
        count_batch_links, "values long, counts long"
    )
    ids = F.expr("int(shiftright(values, 32)) as a_id"), F.expr(
        f"int(values & {2**32 - 1}) as b_id"
    )
    link_counts = partial_counts.groupBy(*ids).agg(F.sum("counts").alias("count"))
    return link_counts.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links flagged best) and ``count_sum``, using ``counts`` from :func:`count_links`.

    All pairs tied for their B id's highest count are best. Pairs missing from ``counts`` have a count of 0.
    """
    lookup = counts.selectExpr(
        "shiftleft(bigint(a_id), 32) | b_id as link", "bigint(best) as best", "count"
    ).toArrow()
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(lookup)

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def score_batch(column: pa.Array) -> pa.Array:
        parts, table = [], broadcast_lookup.value
        for rows in AlignmentGroups.in_slices(column):
            indices = pc.index_in(rows.links(), table["link"])
            sums = (
                rows.per_row(table[name].take(indices).fill_null(0).to_numpy())
                for name in ("best", "count")
            )
            parts.append([np.diff(rows.group_edges), *sums])
        return pa.StructArray.from_arrays(
            list(np.concatenate(parts, axis=1)), ["n_links", "n_best", "count_sum"]
        )

    return aligned.withColumn("_rated", score_batch("groups")).select(
        *aligned.columns, "_rated.*"
    )


def align_corpus(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Run :func:`align_tokens`, then :func:`score_links` with corpus-wide counts. Texts are tokenized only once."""
    aligned = align_tokens(docs, tokenizer_a, tokenizer_b)
    folder = scratch_folder(docs.sparkSession, "alignments")
    # Small row groups keep task buffers small, since alignments are three times the size of their texts.
    aligned.write.option("parquet.block.size", 8 << 20).parquet(
        folder, compression="zstd"
    )
    materialized = docs.sparkSession.read.schema(aligned.schema).parquet(folder)
    return score_links(materialized, count_links(materialized))
