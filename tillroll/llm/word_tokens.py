"""Tokenise many texts quickly with a word-level tokenizer.

The tokenizer splits at white space before anything else, so a text's ids
are those of its words in turn.  Each distinct word of a batch is looked up
once, and words seen before come from a bounded memory.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered per worker process; the memory is emptied when full.
REMEMBERED_WORDS = 1_000_000
#: New words that are tokenised as one text.
JOINED_WORDS = 1000
#: Closes the last token of every word in the tokenizer's vocabulary.
WORD_END = "</w>"
#: A comma or full stop after an ASCII letter or digit and before white space
#: is a word of its own to the tokenizer.
LAST_STOP = r"([A-Za-z0-9])([.,])[ \n]"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, by default ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes batches of texts; ids equal the tokenizer's own for each text."""

    _latest: tuple[int, "WordEncoder"] | None = None

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # Special tokens count only as they are spelt, so they are cut out of
        # the texts; what looks like one after folding to lower case is text.
        self.tokenizer.encode_special_tokens = True
        self.special = {token.content: np.array([i], np.uint32).tobytes()
                        for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.special_pattern = "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> "WordEncoder":
        """The encoder of this process, kept from task to task."""
        key = hash(definition)
        if cls._latest is None or cls._latest[0] != key:
            cls._latest = key, cls(definition)
        return cls._latest[1]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``.

        Words of ASCII letters are tokenised many at a time, as one text; each
        of them ends with the only token that closes a word.
        """
        plain, others = [], []
        for word in words:
            (plain if word.isascii() and word.isalpha() else others).append(word)
        for start in range(0, len(plain), JOINED_WORDS):
            part = plain[start:start + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            packed, ends = ids.tobytes(), (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            self.known.update((word, packed[a:b]) for word, a, b in zip(part, [0, *ends], ends))
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, np.uint32).tobytes()

    def _ids_of(self, words: pa.Array) -> list[bytes]:
        """Ids of each word, as packed 32-bit integers.

        ASCII words are folded to lower case first, as the tokenizer does;
        special tokens are not.
        """
        special = [(i, words[i].as_py()) for i in np.flatnonzero(
            pc.is_in(words, pa.array(list(self.special), words.type)).to_numpy(zero_copy_only=False)).tolist()]
        words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words).to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(list(set(words).difference(self.known)))
        ids = list(map(self.known.__getitem__, words))
        for i, token in special:
            ids[i] = self.special[token]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (strings) in one array, and how many each text has.

        A missing text has none.
        """
        texts = pc.fill_null(texts, "")
        if self.special and pc.any(pc.match_substring_regex(texts, self.special_pattern)).as_py():
            texts = pc.replace_substring_regex(texts, self.special_pattern, r" \1 ")
        texts = pc.replace_substring_regex(texts, LAST_STOP, r"\1 \2 ")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        packed = self._ids_of(coded.dictionary)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        table = np.frombuffer(b"".join(packed), np.uint32)
        first = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        ids = table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[codes] - ends + lengths, lengths)]
        word_ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        totals = np.concatenate([[0], ends])[word_ends]
        return ids, np.diff(totals)
