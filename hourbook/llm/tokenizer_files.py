"""A common interface for encoding text as token ids or spans with pretrained tokenizers."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

from hourbook.llm.arrays import lengths_to_offsets

# Pre-tokenization pattern applied before byte-level BPE merges for tiktoken rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

IdEncoder = Callable[[str], Sequence[int]]
SpanEncoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


class _Encoders(NamedTuple):
    ids: IdEncoder
    spans: SpanEncoder


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.tiktoken``, tokenizers ``.json`` or SentencePiece ``.model`` file.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a tokenizer file, resolving a relative path against ``TOKENIZER_DIR`` if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"A tokenizer file must end in one of {', '.join(_ENCODER_LOADERS)}: {file}"
            )
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> SpanEncoder:
        """Return a function that maps text to token start and end offsets, in code points.

        A token containing part of a character spans the whole character. No special tokens are
        added, and special token strings in the input are encoded as ordinary text.
        """
        return _ENCODER_LOADERS[self.suffix](self.content).spans

    def id_encoder(self) -> IdEncoder:
        """Return a function that maps text to token ids, tokenizing the same way as ``encoder``."""
        return _ENCODER_LOADERS[self.suffix](self.content).ids


def _load_tiktoken_encoders(content: bytes) -> _Encoders:
    entries = map(bytes.split, content.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    make_encoding = partial(
        tiktoken.Encoding, "ranks", mergeable_ranks=ranks, special_tokens={}
    )
    encoding = make_encoding(pat_str=SPLIT_PATTERN)
    byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode_ids(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's matcher fails on about a million consecutive spaces; fall back to `regex`.
            piece_encoding = make_encoding(pat_str="(?s).+")
            pieces = regex.findall(SPLIT_PATTERN, text)
            return np.array(
                [
                    token
                    for piece in pieces
                    for token in piece_encoding.encode_ordinary(piece)
                ]
            )

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        byte_offsets = lengths_to_offsets(byte_lengths[encode_ids(text)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[byte_offsets[:-1]] - 1, char_counts[byte_offsets[1:] - 1]

    return _Encoders(encode_ids, encode_spans)


def _load_json_encoders(content: bytes) -> _Encoders:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A post-processor may trim whitespace from the offsets even though it is part of the token.
    tokenizer.post_processor = None
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return _Encoders(
        lambda text: encode(text).ids,
        lambda text: _offsets_to_spans(encode(text).offsets, text),
    )


def _load_sentencepiece_encoders(content: bytes) -> _Encoders:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    encode_offsets = partial(model.encode, out_type="offset_mapping")
    return _Encoders(
        model.encode,
        lambda text: _offsets_to_spans(encode_offsets(text)["offsets"], text),
    )


def _offsets_to_spans(
    offsets: list[tuple[int, int]], text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert offset pairs to arrays of starts and ends.

    A zero-width token, such as a leading byte or an inserted space, spans the next character.
    """
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(starts, len(text) - 1)
    return starts, np.maximum(ends, starts + 1)


_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoders,
    ".json": _load_json_encoders,
    ".model": _load_sentencepiece_encoders,
}
