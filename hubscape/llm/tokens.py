"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path

import tiktoken

# Maps UTF-8 text to token ids. Any picklable function with this signature works.
Tokenizer = Callable[[bytes], list[int]]

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# GPT-2 style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches up to 8,192 characters, stopping at the end of the text or a word; falls back to exactly 8,192.
_CHUNK_PATTERN = re.compile(r".{1,8192}\Z|.{0,8191}\S(?=[ \n])|.{8192}", re.DOTALL)


def load_bpe_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a ``.tiktoken`` rank file, by default the multilingual one in ``$TOKENIZER_DIR``.

    The vocabulary is serialized with the job, so executors do not need the file. Text is encoded in chunks split at
    word boundaries, which leaves the tokens unchanged and stops very long runs of letters or whitespace from
    stalling a task.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        file.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: bytes) -> list[int]:
        tokens = []
        for chunk in _CHUNK_PATTERN.findall(text.decode(errors="replace")):
            tokens += encoding.encode_ordinary(chunk)
        return tokens

    return encode
