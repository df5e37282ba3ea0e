"""Subword ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

# The vocabulary's split pattern: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class SubwordEncoder:
    """Encodes texts exactly as the vocabulary's own tokenizer does, without special tokens added.

    Words of ordinary text are looked up in a table of words met before, and
    new words are encoded together. Texts with unusual white space, where a
    word's ids depend on what stands around it, are encoded whole.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items()
                 if word not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.special)
        size = max([*ranks.values(), *self.special.values()]) + 1
        self.after_space = np.zeros(size, dtype=bool)
        self.ends_sentence = np.zeros(size, dtype=bool)
        for word, i in ranks.items():
            self.after_space[i] = word[:1] == b" "
            self.ends_sentence[i] = word.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in word
        self.most_words = most_words
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words, each with the space before it; a word that starts a line has a line feed instead."""
        lines = [w for w in words if w[0] == "\n"]
        self.known.update(zip(lines, map(self.whole, lines), strict=True))
        words = [w for w in words if w[0] != "\n"]
        if words:
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), dtype="<u4")
            at = np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * 4
            data = ids.tobytes()
            self.known.update(zip(words, (data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most_words:
            self.known = {}
        out: list[bytes | None] = [None] * len(texts)
        split = {}
        for i, text in enumerate(texts):
            marked = text.replace("\n", " \n")
            if (not text or not text.isprintable() and any(c.isspace() and c != "\n" for c in set(text) - {" "})
                    or "  " in marked or "\n " in marked or marked[0] in " \n" or marked[-1] in " \n"
                    or any(s in text for s in self.special)):
                out[i] = self.whole(text)
            else:
                split[i] = marked.split(" ")
        new = {w for words in split.values() for w in words[1:]}.difference(self.known)
        self.learn(list(new))
        known = self.known.__getitem__
        for i, words in split.items():
            out[i] = self.whole(words[0]) + b"".join(map(known, words[1:]))
        return out
