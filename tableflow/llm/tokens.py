"""Byte-pair token ids inside tasks, from a vocabulary file of ranks."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Vocabulary = tuple[bytes, tuple[tuple[str, int], ...]]

_loaded: dict[Vocabulary, tiktoken.Encoding] = {}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The content of a rank file, and the added tokens with their ids from the ``.json`` file of the same name beside it.

    The default is ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``
    names. Both are read where the job is set up and travel with the job, so
    executors need no copy of the files.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        return ranks.read(), tuple((t["content"], t["id"]) for t in json.load(tokenizer)["added_tokens"])


class Encoder:
    """Encodes whole texts; an added token in a text, such as an end marker, gets its own id."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.uint32)
        encoding = _loaded.get(self.vocabulary)
        if encoding is None:
            lines, added = self.vocabulary
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
            encoding = _loaded[self.vocabulary] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(added))
        return np.asarray(encoding.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)
