"""Count tokens on executors using a pretrained tokenizer file."""

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from importlib import metadata
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.columnar import slice_text_batches
from pulseloom.llm.texts import text_or_empty

SLICE_BYTES = 4 * 2**20
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Separator between words encoded in a single call, chosen because it is rare in text.
_DIVIDER = "~"
_SPACING_PROBE = " It's 12 o'clock,\tsaid\n\nÉmile  (twice).\r\n\x0b\x0cEnd "


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.json`` file for the tokenizers library or a ``.model`` file for sentencepiece.

    Only the driver needs the file. Set ``drops_spaces`` if the tokenizer splits on whitespace
    and discards it. Each distinct word is then encoded only once, which is many times faster.
    """

    path: str
    drops_spaces: bool = False

    def __post_init__(self):
        if Path(self.path).suffix not in _LIBRARIES:
            raise ValueError(f"{self.path} is neither a .json nor a .model file")
        if self.drops_spaces:
            count_tokens = _make_text_counter(self.library, self.content())
            if self.library != "tokenizers" or count_tokens(_SPACING_PROBE) != sum(
                map(count_tokens, _SPACING_PROBE.split())
            ):
                raise ValueError(f"{self.path} does not drop white space")

    @property
    def library(self) -> str:
        """The name of the library that reads the file."""
        return _LIBRARIES[Path(self.path).suffix]

    def content(self) -> bytes:
        """Read the file as bytes."""
        return Path(self.path).read_bytes()

    def version_digest(self) -> str:
        """Hash everything other than the text that affects token counts."""
        version_info = (
            f"{self.library} {metadata.version(self.library)} {self.drops_spaces}\n"
        )
        return hashlib.sha256(version_info.encode() + self.content()).hexdigest()

    def normalized(self, text: Column) -> Column:
        """Normalize whitespace when doing so cannot change the token count."""
        return (
            F.trim(F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
            if self.drops_spaces
            else text
        )


def encode_and_count(df: DataFrame, key: str, tokenizer: TokenizerFile) -> DataFrame:
    """Return each row's ``key`` and the ``n_tokens`` of its full ``text``, treating null as empty.

    No special tokens are added, and any truncation or padding configured in the file is disabled.
    """
    content = df.sparkSession.sparkContext.broadcast(tokenizer.content())

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count_tokens = None
        for batch in slice_text_batches(batches, SLICE_BYTES):
            count_tokens = count_tokens or _make_column_counter(
                tokenizer, content.value
            )
            yield pa.record_batch(
                {key: batch[key], "n_tokens": count_tokens(batch["text"])}
            )

    texts = df.select(key, text_or_empty().alias("text"))
    return texts.mapInArrow(
        count_partition_tokens, f"{key} {texts.dtypes[0][1]}, n_tokens long"
    )


def _make_column_counter(
    tokenizer: TokenizerFile, content: bytes
) -> Callable[[pa.Array], np.ndarray]:
    if tokenizer.drops_spaces:
        return _CachedWordTokenCounter(content).count
    count_tokens = _make_text_counter(tokenizer.library, content)
    return lambda texts: np.fromiter(
        map(count_tokens, texts.to_pylist()), np.int64, len(texts)
    )


def _make_text_counter(library: str, content: bytes) -> Callable[[str], int]:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    tokenizer = _load_unbounded_tokenizer(content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_unbounded_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _CachedWordTokenCounter:
    """Counts a text's tokens by summing per-word counts, which are kept in a bounded cache."""

    def __init__(self, content: bytes):
        self._tokenizer = _load_unbounded_tokenizer(content)
        self._divider_ids = self._ids([_DIVIDER])[0]
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        for uncached_words in batched(
            [word for word in words if word not in self._known], WORDS_PER_CALL
        ):
            self._known.update(zip(uncached_words, self._count_words(uncached_words)))
        tokens_per_word = np.fromiter(
            map(self._known.get, words), np.int64, len(words)
        )[encoded.indices.to_numpy()]
        return np.bincount(
            pc.list_parent_indices(word_lists).to_numpy(), tokens_per_word, len(texts)
        ).astype(np.int64)

    def _count_words(self, words: Sequence[str]) -> list[int]:
        """Count tokens per word, encoding the words as one string for speed unless the separators are ambiguous."""
        (ids,) = self._ids(["".join(f"{word} {_DIVIDER} " for word in words)])
        separator_positions = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) == 1 and len(separator_positions) == len(words):
            return (np.diff(separator_positions, prepend=-1) - 1).tolist()
        return list(map(len, self._ids(list(words))))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
