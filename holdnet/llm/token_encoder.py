"""Token ids of many texts at once.

Most words of a corpus are repeats, so texts are cut into pieces, and every
different piece is encoded once. The tokenizer decides each piece's ids; the
cuts stand only where no token can cross.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_CHARACTERS = 8_000_000
KEPT = "kept_token_encoder"
# White space as the tokenizers' split pattern knows it, and letters that are letters in every version of Unicode.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ȿ]+")
# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as the characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip(sorted({*range(256)} - VISIBLE), range(256, 512)))

# What a UTF-8 byte can be: white space, a letter, the first of a two-byte letter, or the first of a
# character that may be white space.
SPACE, LETTER, LONG_LETTER, UNSURE = 1, 2, 4, 8
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(9, 14), 32]] = SPACE
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[0xC3:0xC9] = LONG_LETTER
KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = UNSURE


def splits_at_words(settings: dict) -> bool:
    """Whether a tokenizer's texts can be encoded piece by piece."""
    split = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and settings["truncation"] is None
        and settings["padding"] is None
        and (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) == ("ByteLevel", True, False)
        and all(re.fullmatch(rf"[!-/:-@\[-`{{-~][^{SPACES}]*", t["content"]) for t in settings["added_tokens"])
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
    )


def cut(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 texts at which a piece starts; ``edges`` are the texts' starts and the end.

    Besides the edges, a piece starts at white space after other text, after a
    single line break or tab, and at the punctuation after a word.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    data = np.append(data, np.uint8(0))
    kind = KINDS[data]
    space = (kind & SPACE).astype(bool)
    unsure = (kind & UNSURE).astype(bool)
    solid = ~(space | unsure)
    solid[1:] &= ~unsure[:-1]
    solid[2:] &= ~unsure[:-2]
    pair = (kind & LONG_LETTER).astype(bool)
    pair[:-1] &= (data[:-1] != 0xC3) | (data[1:] != 0x97) & (data[1:] != 0xB7)  # not the signs × and ÷
    letter = (kind & LETTER).astype(bool) | pair
    letter[1:] |= pair[:-1]

    starts = edge.copy()
    starts[1:] |= space[1:] & solid[:-1]
    starts[1:] |= starts[:-1] & space[:-1] & (data[:-1] != 32) & solid[1:]
    first = np.flatnonzero(letter & (edge | ~np.append(False, letter[:-1])))
    after = np.flatnonzero(np.append(False, letter[:-1]) & (edge | ~letter))
    whole = (edge[first] | space[first - 1]) & (data[after] < 128)
    starts[after[whole]] = True
    return starts[:-1]


class Encoder:
    """Encodes texts and remembers the ids of their pieces."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.by_piece = splits_at_words(json.loads(tokenizer_json))
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def _new_ids(self, piece: str) -> bytes:
        if not self.by_piece or not WORD.fullmatch(piece):
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if piece.isascii():
            characters = piece.replace(" ", "Ġ")
        else:
            characters = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self.model.tokenize(characters)]).tobytes()

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of different pieces. A full memory keeps only the latest ones, which hold the frequent words."""
        found = list(map(self.known.get, pieces))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self.known[pieces[i]] = self._new_ids(pieces[i])
                self.characters += len(pieces[i])
        if self.characters > CACHED_CHARACTERS:
            self.known = dict(zip(pieces, found))
            self.characters = sum(map(len, pieces))
        return found

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text and then ``end``, as little-endian unsigned 32-bit integers. Null texts are empty."""
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
        edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
        low, high = int(edges[0]), int(edges[-1])
        edges = edges - low
        text = pa.py_buffer(b"") if high == low else texts.buffers()[2].slice(low, high - low)
        if self.by_piece:
            starts = np.flatnonzero(cut(np.frombuffer(text, np.uint8), edges))
        else:
            starts = np.unique(edges[:-1][np.diff(edges) > 0])
        bounds = np.append(starts, high - low).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), text).dictionary_encode()
        ids = pa.array([*self.piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), end], pa.binary())
        # The end follows the pieces of each text.
        before = np.searchsorted(starts, edges[1:])
        order = np.insert(pieces.indices.to_numpy(), before, len(ids) - 1)
        joined = ids.take(pa.array(order))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[before + np.arange(1, len(texts) + 1)]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), joined.buffers()[2]]
        )


def encoder(tokenizer_json: str) -> Encoder:
    """A tokenizer's encoder, which a Python worker keeps from task to task."""
    # Each task brings its own copy of this function; only a module outlives them.
    kept = sys.modules.setdefault(KEPT, ModuleType(KEPT)).__dict__
    if kept.get("tokenizer") != tokenizer_json:
        kept.update(tokenizer=tokenizer_json, encoder=Encoder(tokenizer_json))
    return kept["encoder"]
