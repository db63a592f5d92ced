"""Token ids of whole texts from a public tokenizer file, encoded once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``).

    It is read where the job is planned and travels to the tasks, so that
    executors need no copy of the folder. Such a file has a few MB at most.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, with the words it has met in earlier tasks."""
    return WordEncoder(definition)


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space.

    With such a vocabulary the ids of a text are those of its white-space
    separated words, one after the other. Each distinct word is therefore
    encoded once and looked up afterwards, which is several times faster than
    encoding running text. The strings of special tokens are ordinary text.
    """

    #: Stands between words that are encoded together; words holding it are encoded alone.
    MARK = "\x01"
    #: The same between words of ASCII letters.
    PLAIN_MARK = "0"

    def __init__(self, definition: str, most_words: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        self.known: dict[bytes, bytes] = {}
        if self._ids("a \n b").tolist() != [*self._ids("a"), *self._ids("b")]:
            raise ValueError("the vocabulary does not drop white space between words")
        # Lower-case ASCII words need no normalising and are split at white space alone.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: set[bytes]) -> None:
        plain, others, mark = {}, {}, self.MARK.encode()
        for word in words:
            if word.isalpha():
                plain[word] = word.decode()
            elif word[:-1].isalpha() and word[-1:] in b",.":
                plain[word] = f"{word[:-1].decode()} {word[-1:].decode()}"
            elif mark in word:
                self.known[word] = self._ids(word.decode()).tobytes()
            else:
                others[word] = word.decode()
        self._learn_together(plain, self.plain, self.PLAIN_MARK)
        self._learn_together(others, self.tokenizer, self.MARK)

    def _learn_together(self, words: dict[bytes, str], tokenizer: Tokenizer, mark: str) -> None:
        """Encode many words as one text and take its ids apart at the marks."""
        own, = tokenizer.encode(mark, add_special_tokens=False).ids
        keys, texts = list(words), list(words.values())
        parts = range(0, len(words), 500)
        for at, encoded in zip(parts, tokenizer.encode_batch_fast(
                [f" {mark} ".join(texts[at:at + 500]) for at in parts], add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, dtype="<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(keys[at:at + 500], [*np.flatnonzero(ids == own).tolist(), len(ids)], strict=True):
                self.known[word] = data[4 * start:4 * end]
                start = end + 1

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        return (b"".join(ids) for _, ids in self.encode_words(texts))

    def encode_words(self, texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], list[bytes]]]:
        """The words of each text, with A-Z in lower case, and the ids of each word."""
        for part in batched_by_size(texts, 1 << 21):
            if len(self.known) > self.most_words:
                self.known.clear()
            known = self.known
            words = [text.lower().split() for text in part]
            ids = [list(map(known.get, own)) for own in words]
            gaps = [[place for place, found in enumerate(own) if found is None] if None in own else ()
                    for own in ids]
            self._learn({own[place] for own, places in zip(words, gaps) for place in places})
            for own, found, places in zip(words, ids, gaps):
                for place in places:
                    found[place] = known[own[place]]
                yield own, found


def batched_by_size(texts: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """Runs of texts of about ``size`` bytes together; a longer text is a run of its own."""
    part, total = [], 0
    for text in texts:
        if part and total + len(text) > size:
            yield part
            part, total = [], 0
        part.append(text)
        total += len(text)
    if part:
        yield part
