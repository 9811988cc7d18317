"""Token ids of whole texts, by the ``tokenizers`` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words that a Python worker keeps with their ids before it sets them aside;
# with those set aside last, up to about 150 MB.
MEMO_WORDS = 400_000
# Characters of texts whose words are looked up together.
TOGETHER = 4 << 20
# Marks that often follow a word.
_MARKS = ".,;:!?$#%&*"
# Byte-level models write a byte as its Latin-1 character if that is visible,
# else as the next free one from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}
_PACKERS = [struct.Struct(f"<{n}I").pack for n in range(32)]


def load_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, to hand to the executors (1-2 MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space gives a text the ids of its words in
    order, so each different word of some texts is looked up once for all of
    them, and encoded if it is new.  Where words of letters reach the
    tokenizer's model in lower case and unsplit, they are handed to the model
    directly, and marks after them are encoded apart.  Other tokenizers get
    whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._words: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}  # set aside
        self._by_word = self._ids("one two\n| ") == [*self._ids("one"), *self._ids("two"), *self._ids("|")]
        # The model meets each word once here, so its own cache only costs time.
        self._model = self._tokenizer.model
        if hasattr(self._model, "_resize_cache"):
            self._model._resize_cache(0)
        self._letters = (all(self._letter_ids(x.lower()) == self._bytes(self._ids(x)) for x in ("One", "Straße", "ÀÉÎÕÜÑ", "étéàí"))
                         and all(self._ids(f"one{x}{y}") == self._ids("one") + self._ids(x + y) for x in _MARKS for y in _MARKS))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return _PACKERS[len(ids)](*ids) if len(ids) < len(_PACKERS) else struct.pack(f"<{len(ids)}I", *ids)

    def _whole_ids(self, word: str) -> bytes:
        return self._bytes(self._ids(word))

    def _letter_ids(self, word: str) -> bytes:
        """Ids of a lower-case word of Latin-1 letters, from the model alone."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return self._bytes([token.id for token in self._model.tokenize(word)])

    def _word_ids(self, word: str) -> bytes:
        """Ids of a word as it stands in a text.  Words of letters are kept in
        lower case and without the marks after them."""
        stem = word.rstrip(_MARKS)
        if not (self._letters and stem.isalpha() and (stem.isascii() or max(stem) <= "\xff")):
            return self._known(word, self._whole_ids)
        ids = self._known(stem.lower(), self._letter_ids)
        return ids if len(stem) == len(word) else ids + self._known(word[len(stem):], self._whole_ids)

    def _known(self, word: str, encode: Callable[[str], bytes]) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._words[word] = self._older.get(word) or encode(word)
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if not self._by_word:
            for text in texts:
                yield np.array(self._ids(text), "<u4").tobytes()
            return
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_together(some)
                some, size = [], 0
        if some:
            yield from self._encode_together(some)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        if len(self._words) > MEMO_WORDS:
            # Frequent words come back from there; rare ones fade out.
            self._words, self._older = {"": b""}, self._words
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = words.values.dictionary_encode()
        word, get = coded.indices.to_numpy(), self._words.get
        known = [ids if (ids := get(x)) is not None else self._word_ids(x) for x in coded.dictionary.to_numpy(zero_copy_only=False)]
        lengths = np.fromiter(map(len, known), np.int32, len(known)) // 4
        counts = lengths[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # Each id's place among the ids of the different words.
        place = np.repeat(((np.cumsum(lengths) - lengths)[word] - ends[:-1]).astype(np.int32), counts)
        place += np.arange(len(place), dtype=np.int32)
        ids = np.frombuffer(b"".join(known), "<u4")[place]
        bounds = ends[words.offsets.to_numpy()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield ids[start:end].tobytes()


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(tokenizer_json)


def drop_text_encoder() -> None:
    """Give back the memory of this worker's encoder, mostly that of the words
    it knows.  The next call of :func:`text_encoder` makes a new one."""
    text_encoder.cache_clear()
    pa.default_memory_pool().release_unused()
