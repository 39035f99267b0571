"""SentencePiece encoding that keeps, for every piece, the bytes of the source text it came from.

A text is normalised by the longest-prefix rules of the model's compiled character
map, and every normalised byte remembers the source byte it stems from. The pieces
of the encoded text follow one another without gaps in the normalised text, so the
running sum of their lengths gives each piece's span there, and the alignment turns
it into a span of the source.

Most models do not change characters and never merge across a space. For those, a
text is encoded word by word through a cache of words seen before, which gives the
same ids as encoding the whole text and is several times faster.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from paddock.llm.frames import batch, texts, type_of

SPACE = "▁"  # how SentencePiece writes a space inside a piece
WIDTH = len(SPACE.encode())
CACHED_WORDS = 300_000  # in each of two generations; words in use move to the newer one
LONGEST_CACHED = 40  # characters; longer words are encoded each time


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie from byte strings to replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped string that starts at a position."""
        found, units = None, self.units
        node = self._child(0, units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            has_value = units[node] >> 8 & 1
            node = self._child(node, units[node])
            if has_value:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found:
            length, start = found
            return length, self.replacements[start:self.replacements.index(b"\0", start)]
        return None

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


class PieceCodec:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes, begin: bool = True, end: bool = True):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules, self.begin, self.end = proto.normalizer_spec, begin, end
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with space suffixes or user-defined pieces are not supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.unknown = self.library.unk_id()
        self.widths = np.array([0 if p.type == p.CONTROL else 1 if p.type == p.BYTE else len(p.piece.encode())
                                for p in proto.pieces])
        self.by_word = (
            self.map is None and self.rules.add_dummy_prefix and self.rules.escape_whitespaces
            and not self.rules.remove_extra_whitespaces
            and not any(SPACE in p.piece.lstrip(SPACE) or " " in p.piece for p in proto.pieces))
        self.starts_word = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """The library's ids of a whole text."""
        if not self.by_word or SPACE in text:
            return np.array(self.library.encode(text, add_bos=self.begin, add_eos=self.end), "<u4")
        body = b"".join(self._words(text)) if text else b""
        first = self.library.bos_id() if self.begin else -1
        last = self.library.eos_id() if self.end else -1
        around = [i.to_bytes(4, "little") if i >= 0 else b"" for i in (first, last)]
        return np.frombuffer(around[0] + body + around[1], "<u4")

    def _words(self, text: str) -> list[bytes]:
        """The ids of each word. The library puts a space before whatever it encodes, so a word's own is left out."""
        words = text.split(" ")
        if "" in words:  # several spaces in a row belong to the word after them
            words = [w[1:] for w in re.findall(" +[^ ]+| +$", " " + text)]
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        if missing := {w for w in words if w not in recent}:
            fresh = [w for w in missing if w not in older]
            recent.update((w, older[w]) for w in missing if w in older)
            if fresh:
                recent.update(self._encoded(fresh))
        found = [recent[w] for w in words]
        for word in missing:
            if len(word) > LONGEST_CACHED:
                del recent[word]
        return found

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """Encodes distinct words in one text and cuts its ids where a piece begins with a space."""
        plain = [w for w in words if w and w[0] != " "]
        out = {w: np.array(self.library.encode(w), "<u4").tobytes() for w in words if w[:1] == " "}
        if "" in words:
            out[""] = self.library.piece_to_id(SPACE).to_bytes(4, "little")
        if plain:
            ids = np.array(self.library.encode(" ".join(plain)), "<u4")
            cuts = (np.flatnonzero(self.starts_word[ids]) * 4).tolist()
            all_ids = ids.tobytes()
            out.update((w, all_ids[i:j]) for w, i, j in zip(plain, cuts, [*cuts[1:], len(all_ids)], strict=True))
        return out

    def normalise(self, text: str) -> tuple[bytes | None, np.ndarray]:
        """The normalised text (None where only spaces change) and the source byte of each of its bytes.

        The alignment has one more entry, the length of the source.
        """
        source = text.encode()
        if not source:
            return b"", np.zeros(1, np.int64)
        if self.map is None and not self.rules.remove_extra_whitespaces:
            wide = WIDTH if self.rules.escape_whitespaces else 1
            counts = np.where(np.frombuffer(source, np.uint8) == 32, wide, 1)
            prefix = np.zeros(wide if self.rules.add_dummy_prefix else 0, np.int64)
            return None, np.concatenate([prefix, np.repeat(np.arange(len(source)), counts), [len(source)]])
        parts, at = [], 0
        while at < len(source):
            hit = self.map and self.map.longest_prefix(source, at)
            if not hit:
                lead = source[at]
                length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                hit = length, source[at:at + length]
            parts.append((hit[1], at))
            at += hit[0]
        return self._spaced(parts, len(source))

    def _spaced(self, parts: list[tuple[bytes, int]], length: int) -> tuple[bytes, np.ndarray]:
        """Applies the rules for spaces to normalised parts."""
        tight = self.rules.remove_extra_whitespaces
        space = SPACE.encode() if self.rules.escape_whitespaces else b" "
        chars = [(bytes([b]), at) for part, at in parts for b in part]
        if tight:
            while chars and chars[0][0] == b" ":
                chars.pop(0)
            end = len(chars)
            while end and chars[end - 1][0] == b" ":
                end -= 1
            length = chars[end][1] if end < len(chars) else length
            chars = [c for i, c in enumerate(chars[:end]) if c[0] != b" " or chars[i - 1][0] != b" "]
        if chars and self.rules.add_dummy_prefix:
            chars.insert(0, (b" ", chars[0][1]))
        out = [(space if b == b" " else b, at) for b, at in chars]
        return b"".join(b for b, _ in out), np.array([at for b, at in out for _ in b] + [length], np.int64)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last source byte (exclusive) of every piece. Begin and end ids get empty spans."""
        _, source = self.normalise(text)
        widths = self.widths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as the text it stands for
            pieces = self.library.encode(text, out_type=str, add_bos=self.begin, add_eos=self.end)
            widths = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], widths)
        ends = np.cumsum(widths)
        if len(ends) and ends[-1] != len(source) - 1:
            raise ValueError("the pieces do not add up to the normalised text")
        return source[ends - widths], source[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@functools.lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a Python worker, kept with its cache from one task to the next."""
    return PieceCodec(model)


def encode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids and source spans of every text, with begin and end ids.

    Returns the id column, ``ids``, ``begins`` and ``ends`` (byte offsets into the UTF-8
    text) and ``lossless`` (decoding gives the text back), one row per input row. A null text is encoded as an empty one.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for rows in batches:
            for at in range(0, rows.num_rows, 50):
                some = rows.slice(at, 50)
                found = []
                for text in texts(some.column(1)):
                    ids = codec.ids(text)
                    found.append((ids.astype(np.int32), *(x.astype(np.int32) for x in codec.spans(text, ids)),
                                  codec.decode(ids) == text))
                lists = [pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in range(3)]
                yield batch(names, [some.column(0), *lists, pa.array([f[3] for f in found], pa.bool_())])

    names = [id_column, "ids", "begins", "ends", "lossless"]
    schema = (f"`{id_column}` {type_of(docs, id_column)}, ids array<int>, begins array<int>, ends array<int>, "
              "lossless boolean")
    return docs.select(id_column, text_column).mapInArrow(work, schema)


def decode(encoded: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The text of every row's ids. Null ids give an empty text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            decoded = [library.decode(ids or []) for ids in rows.column(1).to_pylist()]
            yield batch([id_column, "text"], [rows.column(0), pa.array(decoded, pa.string())])

    schema = f"`{id_column}` {type_of(encoded, id_column)}, text string"
    return encoded.select(id_column, ids_column).mapInArrow(work, schema)


def round_trip(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes and decodes every text in one pass and returns digests in place of ids and text.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers), ``decoded_sha256`` (of the decoded UTF-8 text) and ``n_source_bytes``, the
    source bytes that the pieces' spans cover. A null text counts as an empty one.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for rows in batches:
            found = []
            for text in rows.column(1):
                text = text.as_py() or ""
                ids = codec.ids(text)
                begins, ends = codec.spans(text, ids)
                found.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                              hashlib.sha256(codec.decode(ids).encode()).hexdigest(), int((ends - begins).sum())))
            columns = zip(*found) if found else [[]] * 4
            yield batch(names, [rows.column(0), *(pa.array(list(c), t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.string(), pa.int64())))])

    names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256", "n_source_bytes"]
    schema = (f"`{id_column}` {type_of(docs, id_column)}, n_tokens long, ids_sha256 string, "
              "decoded_sha256 string, n_source_bytes long")
    return docs.select(id_column, text_column).mapInArrow(work, schema)
