"""Token ids from public vocabulary files, computed once per distinct word and worker."""

from __future__ import annotations

import base64
import os
import re
import unicodedata

import tiktoken
from tokenizers import Tokenizer

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker keeps.
KEPT_WORDS = 500_000
_built: dict[tuple, object] = {}


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoder(kind: type, vocabulary: bytes) -> WordIds | ByteIds:
    """The encoder of a vocabulary, built once in each Python worker."""
    key = (kind, len(vocabulary), hash(vocabulary))
    if key not in _built:
        _built.clear()
        _built[key] = kind(vocabulary)
    return _built[key]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + at) for at, b in enumerate(rest)}


class WordIds(dict):
    """Ids of words under a tokenizer that drops white space, as little-endian 32-bit integers.

    Such a tokenizer never joins anything over white space, so the ids of a text are
    those of its words in a row. A plain lower-case word goes straight to the merges,
    which gives the same ids in a third of the time.
    """

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if len(text) > 1 and text[-1] in ".," and text[-2].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        if text.isalpha() and text.islower() and max(text) < "ƀ" and unicodedata.is_normalized("NFC", text):
            ids = [token.id for token in self.model.tokenize("".join(map(self.letters.__getitem__, word)))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class ByteIds(dict):
    """Ids under a lossless byte-level vocabulary, as little-endian 16-bit integers.

    The vocabulary's split pattern always starts a new token at a single space and at a
    single line end. So a text without white space in a row is encoded word by word, each
    distinct word once; any other text as a whole.
    """

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.coding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.double_space = re.compile(r"\s\s")

    @property
    def size(self) -> int:
        return self.coding.n_vocab

    def _encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(2, "little") for i in self.coding.encode_ordinary(text))

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.double_space.search(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0"))) \
            if "\0" not in text else self._encode(text)

    def decode(self, ids: bytes) -> str:
        return self.coding.decode([int.from_bytes(ids[at:at + 2], "little") for at in range(0, len(ids), 2)])
