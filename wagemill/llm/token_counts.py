"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without generating token ids."""

import base64
import heapq
import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, struct
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, pre_tokenizers

from wagemill.llm import batches
from wagemill.llm.cluster import ship_library
from wagemill.llm.documents import with_result_columns

_BLOCK_BYTES = 12 << 20
_MAX_CACHE_BYTES = 12 << 20
# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# The standard byte-level pre-tokenizer regex, needed because tiktoken rank files do not include their pattern.
_DEFAULT_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SENTENCEPIECE_SPACE = "\u2581"


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], float]
) -> int:
    """Apply BPE merges (lowest rank first, leftmost on ties) until no ranked pair remains, and return the merge count.

    Each merge relinks two neighbors and pushes at most two new pairs, so a word of n symbols takes O(n log n) time.
    Stale heap entries are skipped when popped. ``symbols`` is modified in place, with ``None`` left in the vacated
    positions.
    """
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapq.heapify(heap)
    # One sentinel terminates both ends of the list: it follows the last symbol and, as index -1, precedes the first.
    symbols.append(None)
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_links[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_idx], merged))) is not None:
            heapq.heappush(heap, (rank, prev_idx))
        if (rank := ranks.get((merged, symbols[next_idx]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_merges


class _CachedCounter:
    """Memoizes a counting function per distinct string, using a size-bounded cache.

    The cache retains the first strings it sees, which tend to include the frequent ones.
    """

    def __init__(self, count_fn: Callable[[pa.Array], np.ndarray]):
        self._count = count_fn
        self._known = pa.array([], pa.binary())
        self._counts = np.empty(0, np.int32)

    def __call__(self, strings: pa.Array) -> np.ndarray:
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        counts = np.concatenate(
            [self._counts, self._count(encoded.dictionary[n_cached:])], dtype=np.int32
        )
        for _, stop in batches.text_chunk_ranges(encoded.dictionary, _MAX_CACHE_BYTES)[
            :1
        ]:
            self._known, self._counts = encoded.dictionary[:stop], counts[:stop]
        return counts[encoded.indices[n_cached:].to_numpy()]


class Vocabulary(ABC):
    """Base class that counts tokens by splitting text into chunks ("stretches") and caching the count for each.

    No token crosses a chunk boundary, and chunks repeat far more often than whole texts.
    """

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = batches.sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        self._mark_edges(data, is_boundary)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return np.diff(
            batches.sizes_to_offsets(self._of_stretches(chunks))[
                np.searchsorted(boundaries, text_offsets)
            ]
        )

    def _mark_edges(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Mark a chunk boundary at each space that precedes a word."""
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]

    @cached_property
    def _of_stretches(self) -> _CachedCounter:
        return _CachedCounter(self._count_stretches)

    @abstractmethod
    def _count_stretches(self, chunks: pa.Array) -> np.ndarray:
        """Return the number of tokens in each chunk."""


class MergeListVocabulary(Vocabulary):
    """Merge ranks and special tokens loaded from a byte-level BPE ``tokenizer.json``.

    Text is split into words by the file's own normalizer and pre-tokenizer, so Unicode handling matches what the
    vocabulary was trained with. Other tokenizer types are rejected.
    """

    def __init__(self, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            for token in added_tokens
            if token[name]
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"{path} is not plain byte-pair encoding: {unsupported or model['type']}"
            )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        byte_symbols = {
            byte + suffix
            for byte in pre_tokenizers.ByteLevel.alphabet()
            for suffix in ("", self._word_end)
        }
        if (
            "ByteLevel" not in str(config["pre_tokenizer"])
            or not byte_symbols <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} has no symbol for every byte")
        if self._words("a, b") != self._words("a,") + self._words(
            " b"
        ) or " " in "".join(special_tokens):
            raise ValueError(f"{path} lets tokens run across spaces")

    @cached_property
    def _of_words(self) -> _CachedCounter:
        return _CachedCounter(self._count_words)

    def _count_stretches(self, chunks: pa.Array) -> np.ndarray:
        words = []
        word_offsets = [0]
        n_special_tokens = []
        for chunk in batches.decode_texts(chunks):
            parts = self._special.split(chunk)
            for part in parts:
                words += self._words(part)
            word_offsets.append(len(words))
            n_special_tokens.append(len(parts) - 1)
        n_word_tokens = np.diff(
            batches.sizes_to_offsets(self._of_words(pa.array(words, pa.binary())))[
                word_offsets
            ]
        )
        return n_word_tokens + np.array(n_special_tokens, np.int64)

    def _count_words(self, words: pa.Array) -> np.ndarray:
        symbol_lists = (
            [*word[:-1], word[-1] + self._word_end]
            for word in batches.decode_texts(words)
        )
        return np.array(
            [
                len(symbols) - count_merges(symbols, self._ranks)
                for symbols in symbol_lists
            ],
            np.int64,
        )

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


class TiktokenVocabulary(Vocabulary):
    """Token ranks loaded from a ``.tiktoken`` file, used with the standard byte-level pre-tokenizer pattern."""

    def __init__(self, path: str | Path):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        # Latin-1 maps each byte to exactly one character.
        self._tokens = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        self._ranks = _derive_merge_ranks(self._tokens)
        self._splitter = pre_tokenizers.Split(
            Regex(_DEFAULT_PRETOKENIZER_PATTERN), "isolated"
        )

    def _count_stretches(self, chunks: pa.Array) -> np.ndarray:
        pretokenized = map(
            self._splitter.pre_tokenize_str, batches.decode_texts(chunks)
        )
        return np.array(
            [
                sum(self._count_word(word) for word, _ in words)
                for words in pretokenized
            ],
            np.int64,
        )

    def _count_word(self, word: str) -> int:
        byte_chars = word.encode().decode("latin-1")
        return (
            1
            if byte_chars in self._tokens
            else len(byte_chars) - count_merges(list(byte_chars), self._ranks)
        )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE ``.model`` with byte fallback: out-of-vocabulary characters count as one token per byte.

    Text is normalized by the model's own normalizer. The model is rejected if its token counts on samples built
    from its own pieces differ from plain BPE merging.
    """

    def __init__(self, path: str | Path):
        self._model = model = SentencePieceProcessor(model_file=str(path))
        ids = range(len(model))
        regular_ids = [
            i
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self._pieces = {
            model.id_to_piece(i).replace(_SENTENCEPIECE_SPACE, " "): -model.get_score(i)
            for i in regular_ids
        }
        self._ranks = _derive_merge_ranks(self._pieces)
        if sum(map(model.is_byte, ids)) < 256:
            raise ValueError(f"{path} has no symbol for every byte")
        if any(" " in piece.lstrip(" ") for piece in self._pieces):
            raise ValueError(f"{path} lets tokens run across spaces")
        samples = (first + second for first, second in pairwise(self._pieces))
        if any(
            self._count_stretch(self._normalized(text)) != len(model.encode(text))
            for text in samples
        ):
            raise ValueError(f"{path} is not plain byte-pair encoding")

    def count(self, texts: list[bytes]) -> np.ndarray:
        return super().count(
            [self._normalized(text.decode(errors="replace")).encode() for text in texts]
        )

    def _normalized(self, text: str) -> str:
        return self._model.normalize(text).replace(_SENTENCEPIECE_SPACE, " ")

    def _mark_edges(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Mark a chunk boundary only at the first space of a run, because consecutive spaces can merge."""
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))

    def _count_stretches(self, chunks: pa.Array) -> np.ndarray:
        return np.array(
            [self._count_stretch(chunk) for chunk in batches.decode_texts(chunks)],
            np.int64,
        )

    def _count_stretch(self, chunk: str) -> int:
        symbols = list(chunk)
        n_remaining = len(chunk) - count_merges(symbols, self._ranks)
        return n_remaining + sum(
            len(symbol.encode()) - 1
            for symbol in symbols
            if symbol and symbol not in self._pieces
        )


def _derive_merge_ranks(
    token_ranks: Mapping[str, float],
) -> dict[tuple[str, str], float]:
    """Derive merge ranks from token ranks: any pair of symbols that concatenates to a token gets that token's rank."""
    return {
        (token[:i], token[i:]): rank
        for token, rank in token_ranks.items()
        for i in range(1, len(token))
    }


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a ``.json``, ``.tiktoken`` or ``.model`` file."""
    class_by_suffix = {
        ".json": MergeListVocabulary,
        ".tiktoken": TiktokenVocabulary,
        ".model": SentencePieceVocabulary,
    }
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(f"{path} does not end in one of {', '.join(class_by_suffix)}")
    return class_by_suffix[Path(path).suffix](path)


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str | Path,
    limit: int = 2048,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Text is never truncated, and no BOS or EOS tokens are added. A special token in the text counts as one token
    with a ``.json`` vocabulary, and as ordinary text with a ``.tiktoken`` or ``.model`` vocabulary.

    Null or empty text has zero tokens, duplicate rows are counted independently, and empty input produces empty
    output. Existing columns with the same names as the result columns are overwritten. No shuffle is required, and
    only the vocabulary is broadcast.
    """
    ship_library(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values, so the vocabulary's count cache persists across tasks.
        blocks = (
            batches.to_utf8_bytes(texts[start:stop])
            for start, stop in batches.text_chunk_ranges(texts, _BLOCK_BYTES)
        )
        return pa.array(
            np.concatenate(
                [np.empty(0, np.int64), *map(vocabulary.value.count, blocks)]
            )
        )

    n_tokens = count_tokens_udf("text")
    n_bytes = octet_length("text").cast("bigint")
    results = struct(
        n_bytes.alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
    )
    return with_result_columns(docs, text_column, results)
