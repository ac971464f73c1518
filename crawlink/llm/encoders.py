"""Token ids of whole texts from the definition of a public tokenizer."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

from crawlink.session import ship_by_value

ship_by_value(__name__)

# How byte-level tokenizers cut a text before merging bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The quick encoder's pattern runs out of stack on some 800,000 blanks in a row.
_LONG_BLANKS = 100_000


def byte_of_character() -> dict[str, int]:
    """The byte that each character stands for in byte-level vocabularies: printable bytes stand for
    themselves, the others follow from character 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _quick_encoding(parts: dict):
    """The same tokenizer for the tiktoken library, which encodes about six times as fast, or None
    if the definition is not plain byte-level BPE."""
    import tiktoken

    model, before = parts["model"], parts["pre_tokenizer"] or {}
    options = (parts["normalizer"], before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True))
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in parts["added_tokens"])
    if model.get("type") != "BPE" or model.get("dropout") or options != (None, "ByteLevel", False, True) or not plain:
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    byte = byte_of_character()
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ids", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


def json_encoder(definition: bytes, special_as_text: bool = False) -> Callable[[str], list[int]]:
    """Function from a text to its ids by a ``.json`` definition, without added begin or end tokens.
    Special tokens written in a text are found as such, or read as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    exact = []

    def by_definition(text: str) -> list[int]:
        if not exact:
            model = tokenizers.Tokenizer.from_str(definition.decode("utf-8"))
            model.no_truncation()
            model.no_padding()
            model.encode_special_tokens = special_as_text
            exact.append(model)
        return exact[0].encode(text, add_special_tokens=False).ids

    quick = _quick_encoding(json.loads(definition))
    if quick is None:
        return by_definition
    long_blanks = re.compile(r"\s{%d}" % _LONG_BLANKS)

    def encode(text: str) -> list[int]:
        if len(text) >= _LONG_BLANKS and long_blanks.search(text):
            return by_definition(text)
        return quick.encode_ordinary(text) if special_as_text else quick.encode(text, allowed_special="all")

    return encode


def model_encoder(definition: bytes) -> Callable[[str], list[int]]:
    """Function from a text to its ids by a sentencepiece ``.model`` definition."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda text: model.encode(text, num_threads=1)
