"""Byte-pair encoding and decoding of whole texts, encoding repeated passages once.

Texts are cut where a rolling hash of the last characters has a fixed
pattern, so the same passage is cut alike in every document that holds it,
wherever it stands. Each distinct chunk is encoded once per task. A cut could
split a word, so the text around it is a piece of its own, out to the nearest
places where pieces can be joined: a single space between two visible
characters, where the tokenizer's word pattern always starts a new word. The
pieces together give exactly the encoding of the whole text.

NULL and empty texts have no tokens. Ids are kept as consecutive
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.words import returning_memory

# One position in this many is a cut, on average.
CHUNK_CHARS = 1024
# Characters of encoded chunks that a task remembers before it starts anew.
REMEMBERED_CHARS = 4_000_000
# Characters of text encoded in one call.
CALL_CHARS = 250_000


def _pieces(text: str) -> list[str]:
    """The text in pieces that encode independently: chunks and the seams between them."""
    if len(text) <= CHUNK_CHARS:
        return [text] if text else []
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    rolling = code * np.uint32(2654435761)
    for shift, factor in ((1, 0x01000193), (2, 0x9E3779B1), (4, 0x85EBCA6B), (8, 0xC2B2AE35)):
        rolling[shift:] += rolling[:-shift] * np.uint32(factor)
    cuts = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(CHUNK_CHARS) == 0)
    visible = ((code > 32) & (code < 127)) | ((code >= 0xC0) & (code < 0x250))
    agreed = np.flatnonzero((code[1:-1] == 32) & visible[:-2] & visible[2:]) + 1
    ends = np.concatenate(([0], agreed, [len(text)]))
    right = np.searchsorted(ends, cuts)
    bounds = np.unique(np.concatenate(([0], ends[np.maximum(right - 1, 0)], ends[right], [len(text)])))
    return [text[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids that remembers chunks between calls."""
    tokenizer = _load(definition)
    known: dict[str, bytes] = {}
    held = 0

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal held
        if held > REMEMBERED_CHARS:
            known.clear()
            held = 0
        split = [_pieces(text) for text in texts]
        fresh = [p for p in dict.fromkeys(p for pieces in split for p in pieces) if p not in known]
        for piece, found in zip(fresh, tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            known[piece] = np.array(found.ids, dtype="<u4").tobytes()
            held += len(piece)
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    return encode


def _in_calls(texts: Iterable[str]) -> Iterator[list[str]]:
    call: list[str] = []
    size = 0
    for text in texts:
        call.append(text)
        size += len(text)
        if size >= CALL_CHARS:
            yield call
            call, size = [], 0
    if call:
        yield call


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    if (json.loads(definition).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
    return definition


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids (binary) of a text column, as the tokenizer encodes each whole text.

    `tokenizer_file` is the JSON file of a byte-level BPE tokenizer whose word
    pattern puts a single leading space with the word after it. No special
    tokens are added; those that stand in a text are recognised.
    """
    definition = _definition(tokenizer_file)

    @returning_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for batch in batches:
            for call in _in_calls(text.as_py() or "" for text in batch):
                yield pa.array(encoder(call), pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, T.BinaryType())(text)


def _spelled(definition: str) -> list[bytes]:
    """The bytes of every token id."""
    byte = _byte_of_letter()
    tokenizer = json.loads(definition)
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"] | added
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelled[i] = bytes(map(byte.__getitem__, token))
    return spelled


def _byte_of_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _text_of(ids: bytes | None, spelled: list[bytes]) -> str:
    return b"".join(map(spelled.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist())).decode("utf-8", "replace")


def encode_and_decode(text: Column, tokenizer_file: str) -> Column:
    """A struct of a text's token ids, as from `encode`, and `decoded`, the text that these ids spell.

    Both steps share a Python worker, so the ids are not sent to a second one.
    """
    definition = _definition(tokenizer_file)

    @returning_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, spelled = _encoder(definition), _spelled(definition)
        for batch in batches:
            for call in _in_calls(text.as_py() or "" for text in batch):
                ids = encoder(call)
                decoded = pa.array([_text_of(x, spelled) for x in ids], pa.string())
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "ids binary, decoded string")(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids as `encode` keeps them, special tokens included."""
    definition = _definition(tokenizer_file)

    @returning_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = _spelled(definition)
        for batch in batches:
            yield pa.array([_text_of(x.as_py(), spelled) for x in batch], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, T.StringType())(ids)
