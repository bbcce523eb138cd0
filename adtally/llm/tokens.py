"""Token ids of whole texts, by public tokenizers whose files every executor holds.

The encoders give the same ids as the tokenizers themselves, only faster: a
text is cut where no token can reach across, and pieces seen before are looked up.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from adtally.llm.textbytes import text_bytes

#: How the byte-level tokenizer splits a text before it merges bytes; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of characters this long are left to the slower tokenizer, which needs no stack for them.
LONG_RUN = re.compile(r"\s{50000}|[^\s]{50000}")


class ByteTokens:
    """Byte-level tokens of the 50k vocabulary.

    With ``added`` the tokens added to the vocabulary are whole wherever a text
    holds them; without it their strings are ordinary text.
    """

    def __init__(self, folder: str, added: bool):
        path = os.path.join(folder, "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._path, self._added, self._slow = path, added, None
        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                       special_tokens=special if added else {})

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50_000 and LONG_RUN.search(text):
            if self._slow is None:
                self._slow = Tokenizer.from_file(self._path)
                self._slow.encode_special_tokens = not self._added
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if self._added else self._fast.encode_ordinary(text)


class WordTokens:
    """Tokens of the lower-case vocabulary with word ends, where no token spans white space."""

    #: Words whose ids are remembered, and the longest one remembered.
    WORDS, LETTERS = 400_000, 40

    def __init__(self, folder: str):
        self._tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():  # nothing to tidy up or to split
            ids = [token.id for token in self._merge(word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self._known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        if len(self._known) + len(new) > self.WORDS:
            self._known.clear()
        for k in new:
            found[k] = self._encode_word(words[k])
            if len(words[k]) <= self.LETTERS:
                self._known[words[k]] = found[k]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins among them; null texts are empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # tokens added to the vocabulary keep their case
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([,.]) ", r"\1 \2 ")
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(self._look_up(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        data, at = text_bytes(ids)
        return data.view("<u4"), at[words.offsets.to_numpy() - words.offsets[0].as_py()] // 4
