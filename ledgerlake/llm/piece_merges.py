"""SentencePiece encoding and decoding for merge-type vocabularies, many words at a time."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
WORDS_KEPT = 1_000_000
CHARS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 4_000
LONG_WORD = 256
POSITION_BITS = 32
NONE = -1


class PieceMerger:
    """Encode and decode with the pieces and scores of a SentencePiece BPE model.

    Encoding starts from single characters.  The agenda holds every pair of
    neighbouring symbols that together are a piece; the pair with the best
    score, the leftmost of equals, is merged until no pair is left.  Short
    words are worked on side by side, one merge of each at a time; a long one
    has a heap as its agenda.  Characters without a piece become their UTF-8
    bytes.

    Holds for models that neither normalise nor drop white space, have byte
    pieces, and no piece with a space after another character; others are
    refused.
    """

    def __init__(self, path: str) -> None:
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        plain = [i for i in range(len(model))
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        probe = " ﬁ  ①\t"
        if (any(SPACE in self.pieces[i].lstrip(SPACE) or "\n" in self.pieces[i] for i in plain)
                or model.decode(model.encode(probe)) != probe or model.encode("a") == model.encode(" a")):
            raise ValueError("the model normalises text or has pieces that span words")
        self.ids = {self.pieces[i]: i for i in plain}
        self.of_char = np.full(0x110000, NONE, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_of = {int(i): b for b, i in enumerate(self.bytes)}
        pairs = sorted((self.ids[a] * len(model) + self.ids[b], i) for piece, i in self.ids.items()
                       for k in range(1, len(piece)) if (a := piece[:k]) in self.ids and (b := piece[k:]) in self.ids)
        self.pair_keys = np.array([k for k, _ in pairs] or [-1], np.int64)
        self.pair_ids = np.array([i for _, i in pairs] or [NONE], np.int32)
        self.scores = np.array([model.get_score(i) for i in range(len(model))] + [-np.inf], np.float32)
        self.shown = [self.pieces[i].replace(SPACE, " ").encode() for i in range(len(model))]
        for i, b in self.byte_of.items():
            self.shown[i] = bytes([b])
        self.decimal = [str(i).encode() for i in range(len(model))]
        self.known: dict[str, bytes] = {}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or NONE."""
        keys = left.astype(np.int64) * len(self.pieces) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], NONE)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers; short words of like length share a table."""
        order = sorted((i for i in range(len(words)) if len(words[i]) <= LONG_WORD), key=lambda i: len(words[i]))
        out = [b"" if len(word) <= LONG_WORD else self.merge_long(word) for word in words]
        at = 0
        while at < len(order):
            rows = max(1, min(WORDS_AT_ONCE, WORDS_AT_ONCE * 16 // max(1, len(words[order[min(at + 1000, len(order) - 1)]]))))
            part = order[at:at + rows]
            for i, ids in zip(part, self.merge([words[i] for i in part]), strict=True):
                out[i] = ids
            at += rows
        return out

    def merge(self, words: list[str]) -> list[bytes]:
        width = max(map(len, words), default=0)
        symbols = np.full((len(words), width + 1), NONE, np.int32)
        lengths = np.array(list(map(len, words)))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        flat = self.of_char[codes]
        odd = np.flatnonzero(flat == NONE)
        flat[odd] = -2 - np.arange(len(odd))  # stands for this character and merges with nothing
        unknown = [chr(c) for c in codes[odd]]
        symbols[np.arange(width + 1) < lengths[:, None]] = flat
        pairs = self.merged(symbols[:, :-1], symbols[:, 1:])
        active = np.arange(len(words))
        while len(active) and width:
            score = self.scores[pairs[active]]
            best = score.argmax(axis=1)
            going = score[np.arange(len(active)), best] > -np.inf
            active, best = active[going], best[going]
            if not len(active):
                break
            part, around = symbols[active], pairs[active]
            columns = np.arange(width + 1)
            moved = columns + (columns > best[:, None])  # drop the right symbol of the merged pair
            new = np.take_along_axis(part, np.minimum(moved, width), axis=1)
            new[:, -1] = NONE
            row = np.arange(len(active))
            new[row, best] = around[row, best]
            around = np.take_along_axis(around, np.minimum(moved[:, :-1], width - 1), axis=1)
            around[:, -1] = NONE
            around[row, best] = self.merged(new[row, best], new[row, best + 1])
            before = np.maximum(best - 1, 0)
            around[row, before] = np.where(best > 0, self.merged(new[row, before], new[row, before + 1]), around[row, before])
            symbols[active], pairs[active] = new, around
        counts = (symbols != NONE).sum(axis=1)
        ids = symbols[symbols != NONE]
        if unknown:
            spelled = [self.bytes[list(c.encode("utf-8", "replace"))] for c in unknown]
            sizes = np.ones(len(ids), np.int64)
            odd = np.flatnonzero(ids < 0)
            sizes[odd] = [len(spelled[-2 - ids[i]]) for i in odd]
            counts = np.add.reduceat(np.r_[sizes, 0], np.r_[0, np.cumsum(counts)[:-1]]) * (counts > 0)
            long = np.repeat(ids, sizes)
            long[np.repeat(ids < 0, sizes)] = np.concatenate([spelled[-2 - ids[i]] for i in odd])
            ids = long
        data, ends = ids.astype("<i4").tobytes(), np.r_[0, np.cumsum(counts)] * 4
        return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    @cached_property
    def ranks(self) -> list[int]:
        """The place of each piece by descending score; pieces of equal score share one."""
        return np.unique(-self.scores[:-1], return_inverse=True)[1].tolist()

    @cached_property
    def piece_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ids.tolist(), strict=True))

    def merge_long(self, word: str) -> bytes:
        """The ids of one word, in time that grows little faster than its length.

        Each symbol knows its neighbours and the piece that it makes with the
        next one.  Agenda entries hold that piece's rank and the symbol's
        position; one whose symbol has since got another rank is out of date.
        """
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")
        flat = self.of_char[codes]
        symbols, makes = flat.tolist(), [*self.merged(flat[:-1], flat[1:]).tolist(), NONE]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        ranks, size = self.ranks, len(self.pieces)
        agenda = [ranks[piece] << POSITION_BITS | at for at, piece in enumerate(makes) if piece != NONE]
        heapq.heapify(agenda)

        def pair_up(at: int) -> None:
            left, right = symbols[at], symbols[after[at]] if after[at] < len(word) else NONE
            makes[at] = piece = NONE if left < 0 or right < 0 else self.piece_of_pair.get(left * size + right, NONE)
            if piece != NONE:
                heapq.heappush(agenda, ranks[piece] << POSITION_BITS | at)

        while agenda:
            rank, at = divmod(heapq.heappop(agenda), 1 << POSITION_BITS)
            if makes[at] == NONE or ranks[makes[at]] != rank:
                continue
            gone = after[at]
            symbols[at], makes[gone], after[at] = makes[at], NONE, after[gone]
            if after[at] < len(word):
                before[after[at]] = at
            pair_up(at)
            if before[at] >= 0:
                pair_up(before[at])
        ids, at = [], 0
        while at < len(word):
            ids.extend((symbols[at],) if symbols[at] >= 0 else self.bytes[list(chr(codes[at]).encode("utf-8", "replace"))])
            at = after[at]
        return np.array(ids, "<i4").tobytes()

    @staticmethod
    def words(text: str) -> list[str]:
        """Cut before each run of spaces and each line feed; spaces are written as in the pieces."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in text or "\n" + SPACE in text:
            return re.findall(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*|[^{SPACE}\n]+", text)
        return text.replace("\n", f"{SPACE}\n")[1:].split(SPACE)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as the library gives them."""
        cut = []
        for text in texts:
            words = self.words(text)
            cut.append(words)
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(cut))))
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known.clear()
            new = list(set(chain.from_iterable(cut)))
        self.known.update(zip(new, self.encode_words([w if w[:1] in (SPACE, "\n") else SPACE + w for w in new]), strict=True))
        for words in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> bytes:
        """The text of plain and byte ids in UTF-8, as the library gives it: malformed bytes become U+FFFD."""
        shown = b"".join(map(self.shown.__getitem__, ids))
        if ids and self.pieces[ids[0]].startswith(SPACE):
            shown = shown[1:]
        try:
            shown.decode()
        except UnicodeDecodeError:
            return self.library.decode(ids).encode()
        return shown


SCHEMA = "_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
MERGERS: dict[str, PieceMerger] = {}


def encode_and_decode(docs: DataFrame, model: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text with a SentencePiece BPE model file and decode the ids again.

    Returns ``id_col``, ``n_tokens`` with the end id, ``ids_sha256`` of the
    decimal ids joined by spaces, and ``decoded_sha256`` of the decoded text.
    The first text of each Arrow batch is also encoded and decoded by the
    sentencepiece library; a difference fails the job.

    Null and empty texts have the end id alone and decode to the empty text.
    Each repeated row gives a row.  Extra columns are ignored.  An empty
    table gives an empty result.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in MERGERS:
            MERGERS[model] = PieceMerger(model)
        merger = MERGERS[model]
        end = b" %d" % end_id
        for batch in batches:
            rows: list[tuple] = []
            for texts in in_parts(text.as_py() or "" for text in batch.column(1)):
                for text, array in zip(texts, merger.encode(texts), strict=True):
                    ids = array.tolist()
                    decoded = merger.decode(ids)
                    if not rows and (ids != merger.library.encode(text) or decoded != merger.library.decode(ids).encode()):
                        raise ValueError("ids or text differ from the sentencepiece library's")
                    digits = b" ".join(map(merger.decimal.__getitem__, ids)) + end
                    rows.append((len(ids) + 1, hashlib.sha256(digits if ids else digits[1:]).hexdigest(),
                                 hashlib.sha256(decoded).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c) for c in zip(*rows))], ["_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, text_col).mapInArrow(digested, SCHEMA).withColumnRenamed("_id", id_col)


def in_parts(texts: Iterator[str]) -> Iterator[list[str]]:
    """Group texts so that each group but one of a single long text has at most ``CHARS_AT_ONCE`` characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > CHARS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
