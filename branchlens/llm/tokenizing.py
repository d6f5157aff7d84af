"""Token ids of whole texts, equal to those of the ``tokenizers`` library and several times faster."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before merging bytes (the pattern published with GPT-2).
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that ``tiktoken`` can't split: its pattern steps back through it and gives up near a million characters.
_LONG_BLANK = 100_000
_long_blank = re.compile(rf"\s{{{_LONG_BLANK}}}")


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """Byte strings and their ids, if the ids follow the order of the merges; else None.

    Tokenizer files write bytes as visible characters: printable Latin-1 stands
    for itself, every other byte for the next character from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or model.get("ignore_merges") or len(merged) + 256 > len(vocab):
        return None
    ids = {*merged, *(vocab[c] for c in byte_of)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if i in ids}


@lru_cache(maxsize=2)
def shared_encoder(spec: str) -> TokenEncoder:
    """One encoder for all tasks of a worker process, as building one takes longer than a small task."""
    return TokenEncoder(spec)


class TokenEncoder:
    """Encodes whole texts to little-endian 32-bit token ids.

    For a byte-level tokenizer without normalizer, ``tiktoken`` merges the bytes by
    the file's own vocabulary; it gives the same ids and is several times faster on
    rare words.  Texts that hold a special token's string or very long white space, and
    other kinds of tokenizers, go to ``tokenizers``.  No special tokens are added, and their
    strings inside a text are treated as the tokenizer's file says.
    """

    def __init__(self, spec: str):
        """``spec`` is the content of a tokenizer's JSON file."""
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(spec)
        split = config.get("pre_tokenizer") or {}
        self._specials = [t["content"] for t in config.get("added_tokens", [])]
        ranks = None
        if config.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space"):
            ranks = _byte_ranks(config["model"])
        self._merge = ranks and tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(self, text: str | None) -> list[int]:
        """The token ids of a text; null counts as empty."""
        if not text:
            return []
        long_blank = len(text) >= _LONG_BLANK and _long_blank.search(text)
        if self._merge and not long_blank and not any(s in text for s in self._specials):
            return self._merge(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids
