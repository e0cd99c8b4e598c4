"""Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""

import json
import os
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level BPE merges only within these pieces: contractions; runs of letters, digits or other
# symbols, each with an optional leading space; and whitespace.
_PRETOKENIZE_TEMPLATE = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# The file maps these bytes to their own code points, and all others to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(256 + i): b for i, b in enumerate(_NON_PRINTABLE_BYTES)
}

Merge = tuple[int, int, int]


def default_path() -> str:
    """Return the path of the default vocabulary file under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and the merges (left, right, result) in priority order.

    `pieces` is the pre-tokenization regex. `basic_pieces` is a faster version that is valid only
    for text with no characters above U+FFFF.
    """

    token_bytes: Sequence[bytes]
    merges: Sequence[Merge]
    special_ids: Mapping[str, int]
    pieces: str
    basic_pieces: str

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a local vocabulary file. Raise ValueError if it is not plain byte-level BPE."""
        config = json.loads(Path(path or default_path()).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not is_plain_byte_level(config)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        vocab = model["vocab"]
        if not vocab.keys() >= _CHAR_TO_BYTE.keys():
            raise ValueError(f"{path} lacks a token for some byte")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(_CHAR_TO_BYTE[c] for c in t)
            for t, i in vocab.items()
            if t not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            special_ids,
            *_build_pretokenize_patterns(),
        )


def is_plain_byte_level(config: Mapping) -> bool:
    """Return whether a tokenizer splits unmodified text into special tokens and byte-level pieces."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


def compute_lookahead_bytes(
    merges: Sequence[Merge], token_bytes: Sequence[bytes]
) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Consider applying the merges in order to a text and to any extension of it. The results agree up
    to a boundary, initially the end of the shorter text. The boundary moves left only when a merge
    crosses it, and then by the length of the left token. `max_shift[t]` is the farthest the
    boundary can have moved while token `t` starts at it.

    Raise ValueError unless each multi-byte token is produced by one merge before any merge uses it.
    """
    max_shift = {
        token: 0 for token, content in enumerate(token_bytes) if len(content) == 1
    }
    for left, right, result in merges:
        if left not in max_shift or right not in max_shift or result in max_shift:
            raise ValueError(
                f"the merge that makes {token_bytes[result]!r} is out of order"
            )
        max_shift[left] = max(
            max_shift[left], len(token_bytes[left]) + max_shift[right]
        )
        max_shift[result] = max_shift[left]
    return max(max_shift.values())


def _build_pretokenize_patterns() -> tuple[str, str]:
    """Build pre-tokenization regexes with explicit classes for all of Unicode and for the BMP.

    Unicode adds letters every year, so recent ones are checked against the `tokenizers` library.
    """
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = codepoints.tobytes().decode("utf-32-le", "surrogatepass")
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def find_codepoints(pattern: str, example: str) -> list[int]:
        return [
            ord(c)
            for c in regex.findall(pattern, all_chars)
            if unicodedata.category(c) != "Cn"
            or len(pre_tokenizer.pre_tokenize_str(example + c)) == 1
        ]

    classes = {
        "L": find_codepoints(r"\p{L}", "a"),
        "N": find_codepoints(r"\p{N}", "1"),
        "S": find_codepoints(r"\s", "\t"),
    }
    full_pattern, bmp_pattern = (
        _PRETOKENIZE_TEMPLATE.format(
            **{
                name: _format_codepoint_ranges(members, max_codepoint)
                for name, members in classes.items()
            }
        )
        for max_codepoint in (sys.maxunicode, 0xFFFF)
    )
    return full_pattern, bmp_pattern


def _format_codepoint_ranges(codepoints: list[int], max_codepoint: int) -> str:
    in_range = np.array(
        [codepoint for codepoint in codepoints if codepoint <= max_codepoint]
    )
    runs = np.split(in_range, np.flatnonzero(np.diff(in_range) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
