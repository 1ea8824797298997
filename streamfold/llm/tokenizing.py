"""Token ids of whole texts, as the tokenizers and sentencepiece libraries give them."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from .words import PLAIN, Words, split_words, worker_cache

#: Distinct words whose ids a Python worker keeps.
WORDS_KEPT = 1_000_000
#: New words that the library encodes at once. It returns some hundred bytes for each.
WORDS_AT_ONCE = 5_000
#: Characters of a long text that are encoded at once.
PIECE_CHARS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_tokenizer(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a tokenizer's file to every executor; the result finds it in a task."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text in front of single spaces, without the space."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])").search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_sentencepiece(texts: list[str], path: str) -> list[int]:
    """The number of ids of each text.

    A long text is cut at single spaces and its parts are counted alone, which gives the
    same number: no piece of the vocabulary reaches over a space that follows another
    character, and every part gets back the space that it lost at its start.
    """
    import sentencepiece

    cache = worker_cache("tokenizers")
    if path not in cache:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if any("▁" in model.id_to_piece(i).lstrip("▁")
               for i in range(model.get_piece_size())):
            raise ValueError(f"{path}: a piece reaches over a space")
        cache[path] = model
    return [sum(map(len, cache[path].encode(list(_pieces(text)), num_threads=1))) for text in texts]


class WordEncoder:
    """Ids of whole texts from a BPE tokenizer that never joins words.

    For a tokenizer that splits at white space and drops it, the ids of a text are those
    of its white-space separated words, one after another. Each distinct word is encoded
    once by the library and then looked up by its 64-bit code. White space here is ASCII only, so that every
    cut is one the tokenizer makes itself. The library's defaults hold for special strings
    inside texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        for cut in " \t\n\r\v\f":
            if self.library.encode(f"a{cut}b", add_special_tokens=False).ids != [
                    *self.library.encode("a", add_special_tokens=False).ids,
                    *self.library.encode("b", add_special_tokens=False).ids]:
                raise ValueError(f"{path}: this tokenizer doesn't drop white space")
        self._forget()

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder that this Python process keeps for a file."""
        cache = worker_cache("tokenizers")
        if path not in cache:
            cache[path] = cls(path)
        return cache[path]

    def _forget(self) -> None:
        """Start with no known words: their codes in order, and where the ids of each lie."""
        self.codes = np.empty(0, np.uint64)
        self.begin, self.length = np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, "<u4")

    def _learn(self, words: Words, codes: np.ndarray, places: np.ndarray) -> None:
        """Encode new words, given by their codes in order and a place where each occurs."""
        data, ids, lengths = words.data.tobytes(), [self.ids], []
        for at in range(0, len(places), WORDS_AT_ONCE):
            part = places[at:at + WORDS_AT_ONCE]
            texts = [data[a:b].decode() for a, b in zip(words.start[part].tolist(),
                                                        words.end[part].tolist())]
            found = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        length = np.array(lengths, np.int32)
        begin = len(self.ids) + np.cumsum(length, dtype=np.int64) - length
        at = np.searchsorted(self.codes, codes)
        self.codes, self.begin, self.length = (
            np.insert(old, at, new) for old, new in (
                (self.codes, codes), (self.begin, begin), (self.length, length)))
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; a null text is empty."""
        words = split_words(texts, PLAIN)
        codes, places, word = np.unique(words.code, return_index=True, return_inverse=True)
        new = ~np.isin(codes, self.codes, assume_unique=True)
        if len(self.codes) + new.sum() > WORDS_KEPT:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(words, codes[new], places[new])
        known = np.searchsorted(self.codes, codes)
        length = self.length[known][word]
        ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        ids = self.ids[np.repeat(self.begin[known][word] - ends[:-1], length) + np.arange(ends[-1])]
        data, bounds = ids.tobytes(), (4 * ends[words.first]).tolist()
        return [data[a:b] for a, b in pairwise(bounds)]


def texts_of(column: pa.Array) -> list[str]:
    """A text column as strings; null is the empty text."""
    return [x or "" for x in column.to_pylist()]
