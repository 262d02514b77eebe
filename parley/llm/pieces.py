"""SentencePiece encoding that keeps every piece's place in the original text.

A SentencePiece model first rewrites a text by its compiled character map:
at each position the longest entry that matches is replaced. ``Aligner``
repeats this step and records for every byte of the rewritten text the
original byte it came from. Pieces tile the rewritten text, so a running sum
of their lengths, looked up in that record, gives their original byte spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parley.llm.batches import map_texts

SPACE = "▁".encode()  # stands for a space inside pieces


class CharacterMap:
    """The compiled character map of a model: a double-array trie of source
    strings, then the zero-ended replacements its values point to."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.targets = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        units, found = self.units, None
        if not units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            unit = units[node]
            node ^= step(unit)
            if unit >> 8 & 1:
                found = (i + 1 - at, units[node] & 0x7FFFFFFF)
        if found:
            return found[0], self.targets[found[1] : self.targets.index(b"\0", found[1])]
        return None


class Aligner:
    """Source offsets of a text's normalised bytes, by the model's settings."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = SPACE if spec.escape_whitespaces else b" "

    def offsets(self, text: bytes) -> np.ndarray:
        """For each normalised byte the offset of its source, then ``len(text)``."""
        if not self.map.units and not self.squeeze:
            if not text:
                return np.zeros(1, np.int64)
            data = np.frombuffer(text, np.uint8)
            source = np.repeat(np.arange(len(data)), np.where(data == 32, len(self.space), 1))
            before = np.zeros(len(self.space) * self.prefix, np.int64)
            return np.concatenate([before, source, [len(data)]])
        return self._walk(text)

    def _walk(self, text: bytes) -> np.ndarray:
        chunks, at = [], 0
        while at < len(text):
            length, target = self.map.longest(text, at) or (0, b"")
            if not length:
                length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                target = text[at : at + length]
            chunks.append((at, target))
            at += length
        source, spaced = [], self.squeeze
        for at, target in chunks:
            if self.squeeze and spaced:
                target = target.lstrip(b" ")
            if target:
                source += [(at, byte) for byte in target]
                spaced = target.endswith(b" ")
        end = len(text)
        while self.squeeze and source and source[-1][1] == 32:
            end = source.pop()[0]
        if not source:
            return np.array([len(text)])
        first = [source[0][0]] * (len(self.space) * self.prefix)
        body = [at for at, byte in source for _ in range(len(self.space) if byte == 32 else 1)]
        return np.array([*first, *body, end])


class PieceEncoder:
    """Ids as the library's ``encode`` gives them with begin and end ids, the
    byte offsets between pieces, and the text that ``decode`` makes of the ids."""

    def __init__(self, model: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        self.aligner = Aligner(proto.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        width = {kinds.BYTE: 1, kinds.CONTROL: 0}
        self.widths = np.array([width.get(p.type, len(p.piece.encode())) for p in proto.pieces])
        self.unknown = self.model.unk_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, str]:
        """(ids, offsets, decoded): piece ``i`` covers the original bytes from
        ``offsets[i]`` to ``offsets[i + 1]``."""
        ids = self.model.encode_as_numpy(text, add_bos=True, add_eos=True)
        widths = self.widths[ids]
        if (ids == self.unknown).any():  # its width is that of the characters it stands for
            surfaces = self.model.encode(text, out_type=str)
            widths[1:-1] = [len(s.encode()) if i == self.unknown else w for i, s, w in zip(ids[1:-1], surfaces, widths[1:-1])]
        source = self.aligner.offsets(text.encode())
        ends = np.concatenate([[0], np.cumsum(widths)])
        if ends[-1] != len(source) - 1:
            raise ValueError("the pieces do not tile the normalised text")
        return ids, source[ends], self.model.decode(ids)


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Encode each row's text with a SentencePiece model and decode it again.

    ``model`` is a path readable on every executor. New columns: ``ids``
    (binary, little-endian unsigned 32-bit, begin and end ids included),
    ``offsets`` (binary, the same layout, one more than ids: the original byte
    offsets between pieces) and ``decoded``. A null text is encoded as an
    empty one. The text column is left out; other columns stay, but for those
    the new ones replace.
    """

    def make():
        encoder = PieceEncoder(model)

        def compute(rows, data, bounds):
            out = [encoder.encode(t or "") for t in rows.column(text).to_pylist()]
            pack = lambda i: pa.array([x[i].astype("<u4").tobytes() for x in out], pa.binary())
            return [pack(0), pack(1), pa.array([x[2] for x in out], pa.string())]

        return compute

    new = {"ids": T.BinaryType(), "offsets": T.BinaryType(), "decoded": T.StringType()}
    return map_texts(docs, text, new, make, drop=(text,))
