"""Tokenizer files: read once, sent to the tasks, and applied to whole texts.

``.json`` files are read with the ``tokenizers`` library and ``.model`` files
with ``sentencepiece``. No begin, end or other special tokens are added, and
nothing is cut or padded; strings of special tokens inside a text are handled
as the library does by default.

Many vocabularies drop white space, so that a text's tokens are the tokens of
its words one after the other. With ``by_word=True`` each word is then encoded
once and looked up afterwards, several times faster than encoding whole
texts. Leave it off for vocabularies that keep white space.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.metadata import version

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from attendflow.llm.text import return_memory

# Words remembered by one Python worker, about 200 bytes each, in two halves.
REMEMBERED_WORDS = 600_000

# Bytes of texts whose new words are encoded together.
BYTES_AT_ONCE = 1 << 18

# New words that one call of the library encodes. A call needs many times their size.
WORDS_AT_ONCE = 1024

# Marks that often end a word.
ENDINGS = b".,;:!?"

# A character that is a token of its own between two words.
MARK = "\x01"


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer on its way to the tasks; ``digest`` names file and library."""

    digest: str
    kind: str
    by_word: bool
    data: Broadcast


def read_tokenizer(spark: SparkSession, path: str, by_word: bool = False) -> SharedTokenizer:
    """Read the file at ``path`` (on the machine of the Spark driver) for use in tasks."""
    kind = os.path.splitext(path)[1]
    if kind not in (".json", ".model"):
        raise ValueError(f"not a .json or .model tokenizer: {path}")
    with open(path, "rb") as file:
        data = file.read()
    library = "tokenizers" if kind == ".json" else "sentencepiece"
    digest = hashlib.sha256(f"{library} {version(library)} ".encode() + data).hexdigest()
    return SharedTokenizer(digest, kind, by_word, spark.sparkContext.broadcast(data))


def _library_encoder(kind: str, data: bytes):
    """A function from one text to its token ids."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=data)
        return lambda text: model.encode(text, num_threads=1)

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(data)
    model.no_truncation()
    model.no_padding()
    return lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, kind: str, by_word: bool, data: bytes) -> None:
        self._encode = _library_encoder(kind, data)
        self._by_word = by_word
        mark = self._encode(f" {MARK} ")
        self._mark = mark[0] if len(mark) == 1 else None
        # Vocabularies that split such a mark off need not see a word again for it.
        self._endings = {}
        for ending in map(chr, ENDINGS):
            ids = self._encode(ending)
            if by_word and all(self._encode(w + ending) == self._encode(w) + ids for w in ("a", "Z", "word", "Of", "7", "x1", "2027")):
                self._endings[ord(ending)] = np.array(ids, "<u4").tobytes()
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text."""
        if not self._by_word:
            for text in texts:
                yield np.array(self._encode(text.decode()), "<u4").tobytes()
            return
        waiting, size = [], 0
        for number, text in enumerate(texts, 1):
            waiting.append(text.split())
            size += len(text)
            if size >= BYTES_AT_ONCE or number == len(texts):
                self._learn(set().union(*waiting))
                for words in waiting:
                    yield b"".join(map(self._words.__getitem__, words))
                waiting, size = [], 0

    def _learn(self, words: set[bytes]) -> None:
        if len(self._words) > REMEMBERED_WORDS // 2:
            self._older, self._words = self._words, {}  # what was not used lately goes
        new, ended = [], []
        for word in words.difference(self._words):
            ids = self._older.get(word)
            if ids is not None:
                self._words[word] = ids
            elif word[-1] in self._endings and word[-2:-1].isalnum():
                ended.append(word)
            else:
                new.append(word)
        new += {word[:-1] for word in ended}.difference(self._words, new)
        for start in range(0, len(new), WORDS_AT_ONCE):
            self._encode_words(new[start : start + WORDS_AT_ONCE])
        for word in ended:
            self._words[word] = self._words[word[:-1]] + self._endings[word[-1]]

    def _encode_words(self, new: list[bytes]) -> None:
        mark = MARK.encode()
        if self._mark is not None and mark not in b" ".join(new):
            # One call for many words: the library's cost per call is high.
            ids = np.array(self._encode((b" %b " % mark).join(new).decode()), "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(new, [*(4 * np.flatnonzero(ids == self._mark)).tolist(), len(data)]):
                self._words[word] = data[start:end]
                start = end + 4
        else:
            for word in new:
                self._words[word] = np.array(self._encode(word.decode()), "<u4").tobytes()


_loaded: dict[tuple[str, bool], TokenIds] = {}


def token_ids(shared: SharedTokenizer) -> TokenIds:
    """The tokenizer inside a task, loaded once by each Python worker."""
    key = (shared.digest, shared.by_word)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TokenIds(shared.kind, shared.by_word, shared.data.value)
    return _loaded[key]


def forget_tokenizer() -> None:
    """Free the tokenizer and words that an earlier step left in this Python worker."""
    _loaded.clear()
    return_memory()
