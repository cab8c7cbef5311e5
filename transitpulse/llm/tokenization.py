"""Tokenizing on executors: one tokenizer a process, and a bounded memory of the ids of recent words.

The tokenizers used here never merge across white space, so the ids of a text
are those of its words in a row. Most words of a corpus repeat; each is encoded
once while it stays in memory.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache

import regex
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Words that each of the two generations of a memory holds at most.
GENERATION = 500_000

#: How byte-level ranks split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How tokenizers with word ends split a text; white space is dropped.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
#: Marks that never belong to a word; an apostrophe may.
MARKS = b".,;:!?|$%&*#"
#: Characters on which all Unicode versions and forms agree; other words go through the whole tokenizer.
PLAIN = re.compile(r"[\n\x20-\x7e\xc0-\xff]*")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordMemory(dict):
    """Words (bytes) to their ids (little-endian, 32 bits each); a missing word is encoded when it is asked for.

    A plain word is split by ``split`` and its parts go straight to the
    tokenizer's model, which is several times as fast as the whole tokenizer.
    ``space`` is what a part may hold before its letters.
    When a generation is full, the older one is forgotten; words in use move to
    the new one, so frequent words stay.
    """

    def __init__(self, tokenizer: Tokenizer, split: str, lower: bool, space: str, generation: int = GENERATION):
        super().__init__()
        self._space, self._space_byte = space, space.encode()
        self._tokenizer, self._model, self._lower = tokenizer, tokenizer.model, lower
        self._split, self._spelling = regex.compile(split), byte_characters()
        self._generation, self._old = generation, {}

    def ids(self, words: list[bytes]) -> bytes:
        """The ids of ``words`` in a row."""
        return b"".join(map(self.__getitem__, words))

    def rotate(self) -> None:
        """Forget the older generation if the newer one is full; call it now and then."""
        if len(self) > self._generation:
            self._old = dict(self)
            self.clear()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            if len(letters) < len(word) and letters.removeprefix(self._space_byte).isalpha():  # two parts: a word and marks
                ids = self[letters] + self[word[len(letters):]]
            else:
                ids = self._encode(word.decode("utf-8", "replace"))
        self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        if not (text.isascii() and text.isprintable() or PLAIN.fullmatch(text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            text = text.lower() if self._lower else text
            parts = [text] if text.removeprefix(self._space).isalpha() else self._split.findall(text)
            if len(parts) != 1:
                return self.ids([part.encode() for part in parts])
            ids = [t.id for t in self._model.tokenize(parts[0].encode().decode("latin-1").translate(self._spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def word_memory(path: str) -> WordMemory:
    """Memory over the tokenizer in the JSON file ``path``; special tokens inside texts are ordinary text.

    The tokenizer must lower-case texts, split them as :data:`WORD_SPLIT` does
    and drop white space.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordMemory(tokenizer, WORD_SPLIT, lower=True, space="")


@lru_cache(maxsize=4)
def byte_ranks(path: str) -> dict[bytes, int]:
    """Tokens (bytes) and their ids from a file with a base64 token and a rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> Tokenizer:
    """Byte-level BPE tokenizer from a rank file.

    Ranks order tokens, not merges: any two neighbours whose bytes together are
    a token may merge, lowest rank first. So each token gets a merge for every
    way to cut it into two tokens.
    """
    ranks = byte_ranks(path)
    characters = byte_characters()
    spell = {token: "".join(map(characters.__getitem__, token)) for token in ranks}
    merges = [(spell[token[:k]], spell[token[k:]]) for token in sorted(ranks, key=ranks.__getitem__)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True,
                                     cache_capacity=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@lru_cache(maxsize=4)
def byte_memory(path: str) -> WordMemory:
    """Memory over :func:`byte_tokenizer`."""
    return WordMemory(byte_tokenizer(path), SPLIT, lower=False, space=" ", generation=GENERATION // 2)
