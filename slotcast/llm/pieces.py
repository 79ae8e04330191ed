"""SentencePiece encoding and decoding by a shared-prefix Viterbi search.

Marked words (spaces written as U+2581 in front) never share a piece, so each
distinct word of a text slice is encoded once.  The words are sorted, which
makes them a trie in depth-first order: the forward states of the prefix that a
word shares with the one before it are kept, and only the rest is searched.

A forward state is the last piece of the best way to write a prefix.  For a
unigram model, best is the greatest sum of scores.  For a merge (BPE) model it
is the way the merges would choose: the one whose neighbouring pieces would
also be cut between them if they stood alone."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from slotcast.llm.textbytes import slices

MARK = "▁"
SLICE = 6 << 20
# Characters of encoded words that a worker keeps for the next slices.
KEPT_CHARS = 4 << 20


class PieceModel:
    """Vocabulary of a SentencePiece model that keeps texts as they are."""

    def __init__(self, data: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        kinds, norm = proto.trainer_spec, proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces or kinds.treat_whitespace_as_suffix:
            raise ValueError("only models without text normalisation are supported")
        if kinds.model_type not in (kinds.UNIGRAM, kinds.BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.merges, self.prefix = kinds.model_type == kinds.BPE, MARK if norm.add_dummy_prefix else ""
        self.ids, self.scores, self.bytes, self.spelled, self.unknown = {}, {}, {}, [], 0
        for i, p in enumerate(proto.pieces):
            text = p.piece.replace(MARK, " ").encode()
            if p.type == p.NORMAL:
                self.ids[p.piece], self.scores[p.piece] = i, p.score
            elif p.type == p.BYTE:
                text = bytes([int(p.piece[3:5], 16)])
                self.bytes[text[0]] = i
            elif p.type == p.UNKNOWN:
                self.unknown, text = i, " ⁇ ".encode()
            elif p.type == p.CONTROL:
                text = b""
            else:
                raise ValueError("user-defined pieces are not supported")
            self.spelled.append(text)
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.longest = max(map(len, self.ids), default=1)
        self.worst = min(self.scores.values(), default=0.0) - 10.0
        # A newline that no longer piece holds stands alone, which makes more words equal.
        alone = not any("\n" in p and len(p) > 1 for p in self.ids)
        self.cut = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self._pairs: dict[tuple[str, str], bool] = {}
        self._known: dict[str, list[int]] = {}
        self._known_chars = 0
        self._bytes_of_ids = pa.array(self.spelled, pa.large_binary())

    def _merged(self, text: str) -> list[str]:
        """Apply merges to a short text, best score first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.scores.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, left: str, right: str) -> bool:
        key = (left, right)
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) > 2_000_000:
                self._pairs.clear()
            known = self._pairs[key] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def _spell(self, piece: str) -> list[int]:
        i = self.ids.get(piece)
        if i is not None:
            return [i]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def encode_words(self, words) -> dict[str, list[int]]:
        """Piece ids of each distinct marked word."""
        out, before = {}, ""
        last, total = [""], [0.0]  # for each prefix length: last piece, sum of scores
        ids, scores, longest = self.ids, self.scores, self.longest
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], total[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                if self.merges:
                    for start in range(max(0, end - longest), end):
                        piece = word[start:end]
                        if (piece in ids or start == end - 1) and self._stands(last[start], piece):
                            break
                    last.append(piece)
                else:
                    best, piece = -np.inf, ""
                    for start in range(max(0, end - longest), end):
                        s = scores.get(word[start:end], self.worst if start == end - 1 else None)
                        if s is not None and total[start] + s > best:
                            best, piece = total[start] + s, word[start:end]
                    last.append(piece)
                    total.append(best)
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            out[word] = [i for p in reversed(found) for i in self._spell(p)]
            before = word
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        cut = [None if t is None else self.cut.findall((self.prefix + t).replace(" ", MARK)) if t else [] for t in texts]
        new = set().union(*filter(None, cut)).difference(self._known)
        known = self._known
        known.update(self.encode_words(new))
        found = [None if words is None else np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32) for words in cut]
        self._known_chars += sum(map(len, new))
        if self._known_chars > KEPT_CHARS:
            self._known, self._known_chars = {}, 0
        return found

    def decode(self, pieces: pa.ListArray) -> list[str | None]:
        """The text that each list of ids spells; NULL for NULL."""
        spelled = self._bytes_of_ids.take(pieces.flatten())
        sizes = pa.compute.fill_null(pa.compute.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        letters = np.concatenate(([0], np.cumsum(pa.compute.binary_length(spelled).to_numpy(zero_copy_only=False))))
        ends = letters[np.concatenate(([0], np.cumsum(sizes)))].tolist()
        data = memoryview(spelled.buffers()[2] or b"")
        texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
        if self.prefix:
            texts = [t.removeprefix(" ") for t in texts]
        return [t if there else None for t, there in zip(texts, pieces.is_valid().to_pylist())]


def load_model(path: str) -> PieceModel:
    with open(path, "rb") as f:
        return PieceModel(f.read())


def encode_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", out_col: str = "pieces") -> DataFrame:
    """docs plus the piece ids of each text: NULL for NULL, none for an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = docs.select(*[F.col(c).alias("text" if c == text_col else f"c{i}") for i, c in enumerate(docs.columns)])

    def run(batches):
        for table in slices(batches, limit=SLICE):
            found = shared.value.encode(table.column("text").to_pylist())
            sizes = np.array([0 if f is None else len(f) for f in found])
            flat = np.concatenate([f for f in found if f is not None] or [np.zeros(0, np.int32)])
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                               mask=np.array([f is None for f in found] + [False]))
            yield from table.append_column("pieces", pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))).to_batches()

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema)
    return own.mapInArrow(run, f"{kinds}, pieces array<int>").toDF(*docs.columns, out_col)


def decode_pieces(rows: DataFrame, model: PieceModel, pieces_col: str = "pieces", out_col: str = "decoded") -> DataFrame:
    """rows plus the text that each list of piece ids spells.

    The text read back is the text encoded, but that U+2581 becomes a space."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    own = rows.select(*[F.col(c).alias("pieces" if c == pieces_col else f"c{i}") for i, c in enumerate(rows.columns)])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = pa.Table.from_batches([batch.slice(start, 1000)])
                texts = shared.value.decode(part.column("pieces").combine_chunks())
                yield from part.append_column("decoded", pa.array(texts, pa.string())).to_batches()

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema)
    return own.mapInArrow(run, f"{kinds}, decoded string").toDF(*rows.columns, out_col)
