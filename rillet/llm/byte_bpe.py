"""Byte-level BPE: encode whole texts to token ids, and decode ids back to bytes.

Runs the ``tokenizers`` library over Arrow batches.  A rank file (one line per
token: base64 bytes, rank) is turned into that library's model: every byte has a
printable stand-in character, and every split of a token into two known tokens
is a merge.  The split pattern cuts a text into pieces that no token crosses, so
pieces recur and each worker encodes a piece once while it is in its cache.  Ids
are kept as packed integers, never as lists of Python numbers.

Special tokens have no meaning here; their strings are ordinary text.

Defined results for odd input: a null or empty text has no tokens, and no ids decode
to no bytes; texts of any length are encoded whole; repeated rows are encoded alike;
an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Where texts are cut before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces a worker keeps encoded. Only speed depends on it.
CACHED_PIECES = 300_000

#: A character outside printable ASCII, its white space and the accented Latin letters up to U+024F.
_OTHER = re.compile("[^\\t-\\r -~\u00c0-\u024f]")
_LETTERS, _SPACE = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", r" \t-\r"
#: ``SPLIT_PATTERN`` for texts without other characters, for which the standard library's faster matcher does.
_LATIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^{_SPACE}{_LETTERS}0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


_SHOWN = dict(enumerate(byte_characters()))


def _show(data: bytes) -> str:
    """Bytes as their stand-in characters."""
    return data.decode("latin-1").translate(_SHOWN)


class PieceCache(dict):
    """Packed ids of pieces, encoded when first asked for; full, it keeps what it has, which the common pieces are in."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece), np.int32).tobytes()
        if len(self) < CACHED_PIECES:
            self[piece] = ids
        return ids


class Codec:
    """One vocabulary: pieces to ids with the library's model, ids to bytes with a table.

    ``ranks`` gives each token's id by its bytes, ``tokenize`` the ids of a piece
    written in stand-in characters.
    """

    def __init__(self, ranks: dict[bytes, int], tokenize: Callable[[str], list], pattern: str = SPLIT_PATTERN):
        import regex

        self.any_split = regex.compile(pattern).findall
        self.latin_split = _LATIN_SPLIT.findall if pattern == SPLIT_PATTERN else self.any_split
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pieces = PieceCache(lambda piece: [t.id for t in tokenize(_show(piece.encode()))])

    @classmethod
    def of_ranks(cls, lines: bytes, pattern: str = SPLIT_PATTERN) -> Codec:
        """From a rank file."""
        from tokenizers import models

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        merges = []
        for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
            halves = [(token[:i], token[i:]) for i in range(1, len(token))]
            known = [(ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks]
            merges += [(_show(a), _show(b)) for _, _, a, b in sorted(known)]
        vocabulary = {_show(token): rank for token, rank in ranks.items()}
        return cls(ranks, models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True, cache_capacity=0).tokenize, pattern)

    @classmethod
    def of_description(cls, description: str) -> Codec:
        """From the library's own JSON description of a byte-level vocabulary with the usual split pattern."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(description)
        byte = {character: value for value, character in enumerate(byte_characters())}
        ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in tokenizer.get_vocab(with_added_tokens=False).items()}
        return cls(ranks, tokenizer.model.tokenize)

    def packed(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after the other."""
        split = self.any_split if _OTHER.search(text) else self.latin_split
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def character_spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First and one-past-last character of each token.

        A character whose bytes are split over several tokens belongs to each of them.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(self.tokens[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ids) else ends
        return character[starts], character[ends - 1] + 1


_CODECS: dict[str, Codec] = {}


def _codec(shared, pattern: str) -> Codec:
    """The worker's codec for a broadcast rank file, built once per process."""
    lines = shared.value
    key = hashlib.sha1(lines + pattern.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = Codec.of_ranks(lines, pattern)
    return _CODECS[key]


class ByteBpe:
    """Column functions for one vocabulary.

    ``rank_file`` is read by the driver and broadcast: a vocabulary has a fixed
    size, under a few MB.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            self.shared = spark.sparkContext.broadcast(lines.read())
        self.pattern = pattern

    def encode(self, text: Column) -> Column:
        """Token ids, array<int>. Null counts as an empty text, which has no tokens."""
        shared, pattern = self.shared, self.pattern

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            codec = _codec(shared, pattern)
            rows = [codec.packed(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

        return ids(text)

    def encode_with_spans(self, text: Column) -> Column:
        """Ids with the characters each token covers: array<struct<id, start, end>>, end exclusive."""
        shared, pattern = self.shared, self.pattern

        @F.arrow_udf("array<struct<id:int,start:int,end:int>>")
        def spans(texts: pa.Array) -> pa.Array:
            codec = _codec(shared, pattern)
            kind = pa.list_(pa.struct([("id", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            rows = []
            for value in texts:
                found = codec.encode(value.as_py() or "")
                starts, ends = codec.character_spans(value.as_py() or "", found)
                rows.append([{"id": i, "start": s, "end": e} for i, s, e in zip(found, starts.tolist(), ends.tolist())])
            return pa.array(rows, kind)

        return spans(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of the tokens, binary; null or no ids give no bytes.

        Bytes, not a string: a cut between tokens may fall inside a character.
        An id outside the vocabulary is an error.
        """
        shared, pattern = self.shared, self.pattern

        @F.arrow_udf("binary")
        def data(rows: pa.Array) -> pa.Array:
            codec = _codec(shared, pattern)
            return pa.array([codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.binary())

        return data(ids)
