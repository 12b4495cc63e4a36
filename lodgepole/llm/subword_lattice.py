"""SentencePiece encoding and decoding through the lattice of pieces inside each word.

Texts fall into words that no piece crosses.  The characters of all new words of a few documents
are joined to the piece table, one longer prefix at a time, which gives the lattice of pieces inside
each word, and a fold over the lattice picks the segmentation.  The fold applies the merges of a BPE
model once in rank order, so the ids equal the library's; characters without a piece become bytes.
One pass is enough because no merge makes room for one of lower rank, which `load_pieces` checks.

Documents stay in the task that reads them, so neither texts nor words are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Letters, with all of the scripts beyond Latin and none of the general punctuation.
LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u1fff\u2c00-\ud7ff\uf900-\U0010ffff"
#: Line ends and digits stand alone; runs of letters and of other signs take the spaces before them.
WORD = f"\n|[0-9]| *[{LETTERS}]+| *[^{LETTERS}0-9 \n]+| +"
#: Longest word encoded by the fold, whose state is one bit per character boundary.
FOLD_CHARS = 60
#: Documents whose new words are encoded together.
TOGETHER = 1000
#: Words that a task remembers before it starts afresh, which bounds its memory.
REMEMBERED = 200_000
SPACE = "▁"
#: Models give all longer runs of spaces one rank, so words with such a run need more than one pass.
INDENT = "   "


@dataclass(frozen=True)
class Pieces:
    """The pieces of a model: (id, piece, rank), lowest rank merged first, and the id of byte 0.

    Pieces have plain spaces where the model writes its own space sign.
    """

    rows: list[tuple[int, str, float]]
    byte_zero: int


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    rows = [(i, model.id_to_piece(i).replace(SPACE, " "), -model.get_score(i)) for i in ids]
    if not all(re.fullmatch(WORD, piece) for _, piece, _ in rows):
        raise ValueError("the model has pieces that cross words")
    ranks = {piece: rank for _, piece, rank in rows}
    lead = len(model.encode("\n"))
    for piece in ranks:
        if INDENT not in piece and merges_to_one(piece, ranks) != (len(model.encode("\n" + piece)) == lead + 1):
            raise ValueError(f"the merges of {piece!r} are not in rank order")
    return Pieces(rows, model.piece_to_id("<0x00>"))


def merges_to_one(piece: str, ranks: dict[str, float]) -> bool:
    """Whether one pass over the merges inside a piece, in rank order, leaves the whole piece."""
    spans = [(a, b) for a in range(len(piece)) for b in range(a + 2, len(piece) + 1) if piece[a:b] in ranks]
    cuts = set(range(len(piece) + 1))
    for a, b in sorted(spans, key=lambda span: (ranks[piece[slice(*span)]], span)):
        inner = cuts.intersection(range(a + 1, b))
        if a in cuts and b in cuts and len(inner) == 1:
            cuts -= inner
    return len(cuts) == 2


class Prefixes:
    """The piece table as steps from a prefix and one more character to the longer prefix.

    Prefix 0 is empty.  `ids` and `ranks` belong to the prefixes that are pieces; others have id -1.
    """

    def __init__(self, pieces: Pieces) -> None:
        steps: dict[int, int] = {}
        ends = {}
        for i, piece, rank in pieces.rows:
            at = 0
            for char in piece:
                at = steps.setdefault(at << 21 | ord(char), len(steps) + 1)
            ends[at] = (i, rank)
        self.steps = np.array(sorted(steps), np.int64)
        self.after = np.array([steps[step] for step in self.steps.tolist()], np.int64)
        self.ids = np.full(len(steps) + 1, -1, np.int64)
        self.ranks = np.zeros(len(steps) + 1)
        for at, (i, rank) in ends.items():
            self.ids[at], self.ranks[at] = i, rank

    def longer(self, prefix: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which prefixes go on with these characters, and the longer prefixes of those that do."""
        wanted = prefix << 21 | chars
        place = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        found = self.steps[place] == wanted
        return found, self.after[place[found]]


def lattice(chars: np.ndarray, rest: np.ndarray, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First character, length and prefix of every piece found, given the characters left in each word."""
    start, prefix = np.arange(len(chars)), np.zeros(len(chars), np.int64)
    edges, size = [], 0
    while len(start):
        found, prefix = prefixes.longer(prefix, chars[start + size])
        start, size = start[found], size + 1
        whole = prefixes.ids[prefix] >= 0
        edges.append((start[whole], np.full(whole.sum(), size), prefix[whole]))
        more = rest[start] > size
        start, prefix = start[more], prefix[more]
    return tuple(np.concatenate(part) for part in zip(*edges, strict=True))


def bit(place: np.ndarray) -> np.ndarray:
    return np.uint64(1) << place.astype(np.uint64)


def merged(sizes: np.ndarray, word: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The boundaries left in each word after all merges, as a bit set.

    All boundaries are set at first.  Edges come by word, by rank, then from the left; one that spans
    exactly two symbols clears the boundary between them.  Every step takes the next edge of all words.
    """
    cuts = bit(sizes + 1) - np.uint64(1)
    outer, inner = bit(begin) | bit(end), bit(end) - bit(begin + 1)
    nth = np.arange(len(word)) - np.searchsorted(word, word)
    order = np.argsort(nth, kind="stable")
    for now in np.split(order, np.cumsum(np.bincount(nth))[:-1]) if len(order) else ():
        left = cuts[word[now]]
        fits = ((left & outer[now]) == outer[now]) & (np.bitwise_count(left & inner[now]) == 1)
        cuts[word[now[fits]]] &= ~inner[now[fits]]
    return cuts


def encode_words(words: list[str], prefixes: Prefixes, byte_zero: int) -> list[bytes]:
    """The ids of foldable words, four bytes each."""
    text = "".join(words)
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    sizes = np.array([len(word) for word in words], np.int64)
    first = np.cumsum(sizes) - sizes
    word_of = np.repeat(np.arange(len(words)), sizes)
    begin_of = np.arange(len(chars)) - first[word_of]
    start, size, prefix = lattice(chars, sizes[word_of] - begin_of, prefixes)

    long = np.flatnonzero(size > 1)
    long = long[np.lexsort((begin_of[start[long]], prefixes.ranks[prefix[long]], word_of[start[long]]))]
    begin = begin_of[start[long]]
    cuts = merged(sizes, word_of[start[long]], begin, begin + size[long])

    # Symbols are what lies between two boundaries; those without a piece are single characters.
    ids = np.full(len(chars), -1, np.int64)
    left, begin = cuts[word_of[start]], begin_of[start]
    kept = (left & (bit(begin + size + 1) - bit(begin))) == (bit(begin) | bit(begin + size))
    ids[start[kept]] = prefixes.ids[prefix[kept]]
    symbols = np.flatnonzero(cuts[word_of] & bit(begin_of))
    ids, unknown = ids[symbols], ids[symbols] < 0
    code = chars[symbols]
    octets = np.where(unknown, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
    found = np.repeat(ids, octets).astype("<i4")
    found[np.repeat(unknown, octets)] = byte_zero + np.frombuffer("".join(map(chr, code[unknown])).encode(), np.uint8).astype("<i4")
    ends = 4 * np.cumsum(np.bincount(word_of[symbols], octets, len(words)).astype(np.int64))
    stored = found.tobytes()
    return [stored[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def foldable(word: str) -> bool:
    """Whether a word is encoded by the fold, as all but very long and indented ones are."""
    return len(word) <= FOLD_CHARS and not word.startswith(INDENT)


class Book(dict):
    """The ids of words, as bytes.  It asks the library for those that are not `foldable`."""

    def __init__(self, model_file: str) -> None:
        super().__init__()
        self.model_file, self.model = model_file, None

    def __missing__(self, word: str) -> bytes:
        if self.model is None:
            from sentencepiece import SentencePieceProcessor

            self.model = SentencePieceProcessor(model_file=self.model_file)
        lead = len(self.model.encode("\n"))  # a line end keeps apart what follows it
        self[word] = np.array(self.model.encode("\n" + word)[lead:], "<i4").tobytes()
        return self[word]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id` and the `ids` of its whole text; NULL and empty texts have none."""
    pieces = load_pieces(model_file)
    prefixes, byte_zero = Prefixes(pieces), pieces.byte_zero

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, book = re.compile(WORD).findall, Book(model_file)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                # The model sees one space before a text that is not empty.
                texts = [split(" " + text.replace(SPACE, " ")) if text else [] for text in some["text"].to_pylist()]
                if len(book) > REMEMBERED:
                    book.clear()
                new = [word for word in set().union(*texts).difference(book) if foldable(word)]
                if new:
                    book.update(zip(new, encode_words(new, prefixes, byte_zero), strict=True))
                found = [b"".join(map(book.__getitem__, words)) for words in texts]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
                yield pa.record_batch([some["doc_id"], pa.ListArray.from_arrays(pa.array(ends), values)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(assemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """`doc_id` and the `text` that `ids` stand for; the inverse of `encode`, with NULL texts empty."""
    pieces = load_pieces(model_file)
    by_id = {i: piece.encode() for i, piece, _ in pieces.rows}
    by_id |= {pieces.byte_zero + value: bytes([value]) for value in range(256)}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(by_id.__getitem__, ids or ())).decode(errors="replace") for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([text[1:] for text in texts], pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, text string")
