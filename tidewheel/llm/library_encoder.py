"""Text encoding with any ``tokenizers`` library tokenizer, cached per distinct piece."""

import json
import re

import tokenizers

from tidewheel.llm.pieces import (
    COMMON_LETTERS,
    CachedEncoder,
    splits_on_word_boundaries,
)


def build_library_encoder(tokenizer_json: str) -> CachedEncoder:
    """Build an encoder that matches the library's token ids, without adding special tokens, truncating or padding.

    Most uncached pieces are a space followed by a few letters. For these, normalization and pre-tokenization reduce
    to a per-character mapping, so a fast path calls the library's model directly, which is four times as fast.
    """
    spec = json.loads(tokenizer_json)
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    has_added_words = any(
        token["content"].strip().isalpha() for token in spec["added_tokens"]
    )
    char_map = (
        _build_char_map(tokenizer)
        if splits_on_word_boundaries(spec) and not has_added_words
        else {}
    )
    letters = "".join(map(chr, char_map)).strip()
    is_plain_word = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(piece: str) -> list[int]:
        if is_plain_word(piece):
            return [token.id for token in tokenize(piece.translate(char_map))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return CachedEncoder(spec, lambda pieces: map(encode, pieces))


def _build_char_map(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map a leading space and each common letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    space = pre_tokenize(" a")[0].removesuffix("a")
    return {ord(" "): space} | {
        code_point: pre_tokenize(chr(code_point))[0] for code_point in COMMON_LETTERS
    }
