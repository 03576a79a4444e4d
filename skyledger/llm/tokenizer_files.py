"""Public tokenizer files: load them on the driver, use them in tasks."""

from __future__ import annotations

import json
import os
import re

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from skyledger.session import share_package

# Words longer than this are encoded each time, so that a cache is bounded in bytes too.
LONGEST_CACHED = 64

# How byte-level tokenizers cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Their files write visible Latin-1 characters as themselves and all other bytes as the characters from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(byte): byte for byte in _VISIBLE} | {
    chr(256 + at): byte for at, byte in enumerate(byte for byte in range(256) if byte not in _VISIBLE)}

_mergers: dict[str, Encoding | None] = {}
_loaded: dict[int, Tokenizer] = {}
_known: dict[tuple[str, str], dict] = {}
# Latin letters up to the next ASCII character that is no letter: every split pattern ends a match there.
_HEAD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\x21-\x40\x5B-\x60\x7B-\x7E])")


def share_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB, whatever the data's size) to all executors.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    share_package(spark)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast((f"{name}-{os.path.getsize(file.name)}", file.read()))


def open_tokenizer(shared: Broadcast) -> tuple[str, Tokenizer]:
    """The broadcast tokenizer, parsed once per worker process, and its key."""
    key, text = shared.value
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded[key] = Tokenizer.from_str(text)
    return key, _loaded[key]


def open_merger(shared: Broadcast) -> Encoding | None:
    """The broadcast tokenizer in a form that merges faster, if it is a byte-level BPE that allows this.

    Its tokens are numbered in the order in which they are merged, so the
    vocabulary alone tells every merge.
    """
    key, text = shared.value
    if key not in _mergers:
        rules = json.loads(text)
        model, pre = rules["model"], rules.get("pre_tokenizer") or {}
        ids = [model["vocab"].get("".join(pair if isinstance(pair, list) else pair.split(" "))) for pair in model.get("merges", [])]
        fits = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
                and not rules.get("normalizer") and None not in ids and ids == sorted(ids))
        special = {token["content"]: token["id"] for token in rules.get("added_tokens", [])}
        ranks = {bytes(map(_BYTE_OF.__getitem__, token)): rank for token, rank in model["vocab"].items()
                 if token not in special} if fits else {}
        _mergers[key] = Encoding(key, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special) if fits else None
    return _mergers[key]


def known_words(purpose: str, key: str) -> dict:
    """What this worker process has encoded with a tokenizer so far, kept from task to task."""
    return _known.setdefault((purpose, key), {})


def forget(cache: dict, words: set[str], full: bool) -> None:
    """Take new ``words`` out of the cache again: all of them if it is full, else the long ones."""
    for word in words:
        if full or len(word) > LONGEST_CACHED:
            cache.pop(word, None)


def split_word(word: str) -> tuple[str, str]:
    """``word`` as its leading letters and the rest; tokens never span that place."""
    match = _HEAD.match(word)
    return (word[:match.end()], word[match.end():]) if match else (word, "")
