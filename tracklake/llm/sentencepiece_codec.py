"""SentencePiece encoding and decoding in numpy batches.

A text is cut where no piece can reach across: before the spaces of each word and around
line breaks. Each distinct chunk of a block is segmented once. Chunks of equal length advance
together: the hashes of all their substrings are looked up among the sorted hashes of the
pieces, and a vectorised maximum over the last piece's length stores the back-pointers.

Characters without a piece become byte pieces, and so does a literal U+2581, which the
vocabulary uses for spaces. Decoding therefore restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tracklake.llm.text_blocks import HASH_BASE, mix, text_blocks

SPACE, BREAK, MARK = 0x20, 0x0A, 0x2581
# Stands for a literal U+2581, which must not match the pieces' spaces.
LITERAL_MARK = 0x110000
# Score of a character that has to be spelled in bytes.
SPELLED = -30.0
FILTER_BITS = 20


def read_pieces(model_file: str) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Text and score of every piece of a model, and the ids of the 256 byte pieces.

    Pieces that ordinary text must not produce (control, unknown, unused) have no text. Files
    of merge rules hold ranks (0, -1, -2, ...) instead of log-probabilities; ranks are turned
    into those by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, scores, spelled = [], [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spelled[int(piece[3:5], 16)] = i
        plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pieces.append(piece.encode() if plain else b"")
        scores.append(model.get_score(i) if plain else 0.0)
    found = np.array(scores)
    if found.min() < -1000:
        found = -np.log(2 - found)
    return pieces, found, spelled


class PieceCodec:
    """Encodes and decodes blocks of texts with one vocabulary."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, spelled: list[int]):
        self.spelled = np.array(spelled)
        texts = [p.decode() for p in pieces]
        self.longest = max(map(len, texts))
        self.powers = np.cumprod(np.full(self.longest + 1, HASH_BASE))
        keys = np.array([self.key(t) for t in texts], np.uint64)
        usable = np.flatnonzero([bool(t) for t in texts])
        order = usable[np.argsort(keys[usable])]
        self.keys, self.ids, self.scores = keys[order], order, np.asarray(scores)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        raw = [p.replace(chr(MARK).encode(), b" ") for p in pieces]
        for byte, piece in enumerate(spelled):
            raw[piece] = bytes([byte])
        self.sizes = np.array([len(r) for r in raw])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def key(self, text: str) -> int:
        codes = np.array([ord(c) for c in text], np.uint64)
        return int((mix(codes * HASH_BASE) * self.powers[: len(codes)]).sum(dtype=np.uint64))

    def segment(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks in order, and how many each has."""
        sizes = np.array([len(c) for c in chunks])
        parts, counts = [], np.zeros(len(chunks), np.int64)
        for size in np.unique(sizes):
            members = np.flatnonzero(sizes == size)
            step = max(1, 400_000 // int(size))
            for at in range(0, len(members), step):
                part = members[at : at + step]
                codes = np.frombuffer("".join([chunks[i] for i in part]).encode("utf-32-le"), np.uint32)
                found, counts[part] = self._viterbi(codes.reshape(len(part), size))
                parts.append((part, found))
        ids, first = np.zeros(counts.sum(), np.int64), np.cumsum(counts) - counts
        for part, found in parts:
            times = counts[part]
            ids[np.arange(len(found)) + np.repeat(first[part] - (np.cumsum(times) - times), times)] = found
        return ids, counts

    def _viterbi(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, size = codes.shape
        codes = np.where(codes == MARK, LITERAL_MARK, np.where(codes == SPACE, MARK, codes))
        hashes = mix(codes.astype(np.uint64) * HASH_BASE)
        best = np.full((size + 1, n), -np.inf)
        best[0] = 0
        length, piece = np.zeros((size + 1, n), np.int64), np.full((size + 1, n), -1)
        # Hash of the substring from each start to the current end, grown by one character.
        running = np.zeros((n, size), np.uint64)
        for end in range(1, size + 1):
            first = max(0, end - self.longest)
            starts = np.arange(first, end)
            running[:, first:end] += hashes[:, end - 1 : end] * self.powers[end - 1 - starts]
            keys = running[:, first:end]
            row, column = np.nonzero(self.filter[keys >> np.uint64(64 - FILTER_BITS)])
            wanted = keys[row, column]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            row, start, at = row[hit], starts[column[hit]], at[hit]
            scores = np.full((n, end - first), -np.inf)
            which = np.zeros((n, end - first), np.int64)
            scores[row, start - first] = best[start, row] + self.scores[at]
            which[row, start - first] = self.ids[at]
            # A character without a piece of its own can always be spelled in bytes.
            alone = np.isneginf(scores[:, -1])
            scores[alone, -1], which[alone, -1] = best[end - 1, alone] + SPELLED, -1
            pick = scores.argmax(axis=1)
            rows = np.arange(n)
            best[end], piece[end], length[end] = scores[rows, pick], which[rows, pick], end - first - pick
        # Walk back from the end; a spelled character takes one place for each of its bytes.
        out = np.full((n, size * 4), -1)
        place, rows = np.full(n, size), np.arange(n)
        slot = np.full(n, size * 4)
        while (live := rows[place[rows] > 0]).size:
            rows = live
            found = piece[place[rows], rows]
            plain = found >= 0
            slot[rows[plain]] -= 1
            out[rows[plain], slot[rows[plain]]] = found[plain]
            for r in rows[~plain]:
                code = codes[r, place[r] - 1]
                for byte in reversed(chr(MARK if code == LITERAL_MARK else SPACE if code == MARK else code).encode()):
                    slot[r] -= 1
                    out[r, slot[r]] = self.spelled[byte]
            place[rows] -= length[place[rows], rows]
        return out[out >= 0], size * 4 - slot

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a block of texts, and the offsets of the texts among them."""
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        if not len(filled):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        # Every text starts with one more space, as the vocabulary's words do.
        data = np.insert(data, offsets[filled], SPACE)
        begins = offsets[filled] + np.arange(len(filled))
        before = np.concatenate(([BREAK], data[:-1]))
        cut = ((data == SPACE) & (before != SPACE)) | (data == BREAK) | (before == BREAK)
        cut[begins] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        raw = data.tobytes()
        number: dict[bytes, int] = {}
        chunk = np.array([number.setdefault(raw[a:b], len(number)) for a, b in zip(starts.tolist(), ends.tolist())])
        ids, counts = self.segment([c.decode() for c in number])
        first = np.cumsum(counts) - counts
        times = counts[chunk]
        total = np.cumsum(times)
        out = ids[np.arange(total[-1]) + np.repeat(first[chunk] - (total - times), times)]
        places = np.zeros(len(offsets), np.int64)
        np.add.at(places, filled[np.searchsorted(begins, starts, "right") - 1] + 1, times)
        return out, np.cumsum(places)

    def decode(self, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a block of encoded texts, and the texts' offsets."""
        sizes = self.sizes[ids]
        total = np.concatenate(([0], np.cumsum(sizes)))
        data = self.raw[np.arange(total[-1]) + np.repeat(self.begins[ids] - total[:-1], sizes)]
        offsets = total[places]
        filled = np.flatnonzero(np.diff(places))
        data = np.delete(data, offsets[filled])  # the space that encoding put first
        return data, offsets - np.concatenate(([0], np.cumsum(np.diff(places) > 0)))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, restored`` for every row of ``docs`` (``doc_id, text``).

    ``tokens`` are piece ids; ``restored`` tells that decoding them gave back the exact text. A
    null or empty text has no tokens. The model file is read on the driver alone.
    """
    vocabulary = read_pieces(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*vocabulary)
        for batch, data, offsets in text_blocks(batches):
            ids, places = codec.encode(data, offsets)
            back, ends = codec.decode(ids, places)
            if np.array_equal(back, data) and np.array_equal(ends, offsets):
                same = [True] * batch.num_rows
            else:
                same = [
                    np.array_equal(back[ends[i] : ends[i + 1]], data[offsets[i] : offsets[i + 1]]) for i in range(batch.num_rows)
                ]
            tokens = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(places), "tokens": tokens, "restored": same,
            })

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, tokens array<int>, restored boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, tokens``; a null list gives an empty text."""
    vocabulary = read_pieces(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*vocabulary)
        for batch in batches:
            tokens = batch.column("tokens")
            places = np.concatenate(([0], np.cumsum([len(t) if t.is_valid else 0 for t in tokens])))
            data, offsets = codec.decode(tokens.flatten().to_numpy(zero_copy_only=False).astype(np.int64), places)
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"
    return encoded.select("doc_id", "tokens").mapInArrow(decode, schema)
