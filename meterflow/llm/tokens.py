"""Token ids of whole Arrow text columns, with the ``tokenizers`` library.

A byte-level BPE splits a text before every space that stands in front of a
visible character, so such pieces have the same ids wherever they occur.  Each
worker therefore encodes a piece once and reuses its ids; other texts are
encoded as they stand.  Most pieces are a word, perhaps with a punctuation mark or a line
break and another word behind it.  Where the vocabulary splits these too, they are put
together from the ids of their parts.
"""

from __future__ import annotations

import array
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are encoded together; only a longer single text makes a longer slice.
SLICE_BYTES = 4 << 20
#: Pieces whose ids a worker keeps at once (about 200 bytes each); in two halves: when the newer one is full, the older one goes.
KEPT_PIECES = 600_000
#: New pieces that are encoded as one text.
GROUP = 64
#: Characters of the longest piece that is kept.
PIECE_CHARACTERS = 100
#: A piece that begins with one of these is never joined to the space run before it.
_VISIBLE = re.compile("[!-~¡-ᙿ]")
_MARKS = ".,;:!?"
_WORDS = re.compile(rf"([^\W_]+)([{_MARKS}]?)(?:(\n[^\W_]+)([{_MARKS}]?))?")
_ENCODERS: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``Tokenizer.encode`` does without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.lines: dict[str, bytes] = {}  # of a line break and a word
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        splitter = self.tokenizer.pre_tokenizer
        self.splits_marks = splitter is not None and all(
            [end - start for _, (start, end) in splitter.pre_tokenize_str(f" ab{mark}\nCd{mark}")] == [3, 1, 1, 2, 1] for mark in _MARKS)
        self.marks = dict(zip(["", *_MARKS], self.ids(["", *_MARKS])))

    def ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array.array("I", x.ids).tobytes() for x in encoded]

    def learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces, putting together those that consist of words and marks."""
        made, whole = [], []
        for piece in pieces:
            if self.splits_marks and (piece[-1] in _MARKS or "\n" in piece) and (found := _WORDS.fullmatch(piece)):
                made.append((piece, *found.groups("")))
            else:
                whole.append(piece)
        if len(self.lines) > KEPT_PIECES // 4:
            self.lines.clear()
        lines = list({line for *_, line, _ in made if line} - self.lines.keys())
        self.lines.update(zip(lines, self.ids(lines)))
        self.learn_whole(whole)
        self.learn_whole(list({word for _, word, *_ in made} - self.kept.keys()))
        kept, marks = self.kept, self.marks
        for piece, word, mark, line, last in made:
            kept[piece] = kept[word] + marks[mark] + (self.lines[line] + marks[last] if line else b"")

    def learn_whole(self, pieces: list[str]) -> None:
        """Encode many pieces as one text and cut it where an id begins with a space."""
        groups = [pieces[k : k + GROUP] for k in range(0, len(pieces), GROUP)]
        for group, ids in zip(groups, self.ids([" " + " ".join(group) for group in groups])):
            cuts = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist() + [len(ids)]
            if len(cuts) == len(group) + 1:
                self.kept.update(zip(group, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))
            else:
                self.kept.update(zip(group, self.ids([" " + piece for piece in group])))

    def piece_ids(self, pieces: list[str]) -> list[bytes | None]:
        """The ids of different pieces, each behind a space; None where they depend on what stands before it."""
        if 2 * len(self.kept) > KEPT_PIECES:
            self.kept, self.older = {}, self.kept
        found = list(map(self.kept.get, pieces))
        missing, long = [], []
        for k in (k for k, ids in enumerate(found) if ids is None):
            if pieces[k] in self.older:
                found[k] = self.kept[pieces[k]] = self.older[pieces[k]]
            elif _VISIBLE.match(pieces[k]):
                (missing if len(pieces[k]) <= PIECE_CHARACTERS else long).append(k)
        self.learn([pieces[k] for k in missing])
        for k in missing:
            found[k] = self.kept[pieces[k]]
        for k, ids in zip(long, self.ids([" " + pieces[k] for k in long])):
            found[k] = ids
        return found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a piece that occurs often in them is looked up once."""
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        starts, which = split.offsets.to_numpy(), pieces.indices.to_numpy().astype(np.int64)
        found = self.piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        alone = np.zeros(len(texts), bool)  # texts that aren't made of pieces
        for token in self.special:
            alone |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        heads = np.zeros(len(which), bool)
        heads[starts[:-1]] = True
        unknown = np.array([ids is None for ids in found], bool)[which] & ~heads
        alone |= np.diff(np.concatenate([[0], np.cumsum(unknown)])[starts]) > 0
        # The first piece has no space before it, so each has ids of its own.
        which[starts[:-1]] = len(found) + np.arange(len(texts))
        found = [ids or b"" for ids in found] + self.ids(pieces.dictionary.take(pieces.indices.take(pa.array(starts[:-1]))).to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        table = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(b"".join(found), "<u4"))
        ids = memoryview(table.take(pa.array(which)).flatten().to_numpy()).cast("B")
        ends = 4 * np.concatenate([[0], np.cumsum(sizes[which])])[starts]
        for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            yield self.ids([texts[k].as_py()])[0] if alone[k] else bytes(ids[a:b])


def encoder(path: str) -> Encoder:
    """The worker's encoder of the vocabulary at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def token_ids(texts: pa.Array, path: str, end_id: int | None = None) -> Iterator[bytes]:
    """The ids of each text (null: empty) as bytes, followed by ``end_id``."""
    end = b"" if end_id is None else array.array("I", [end_id]).tobytes()
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES, "right")))
        for ids in encoder(path).encode(texts.slice(first, last - first)):
            yield ids + end
        first = last
    # An idle worker would otherwise hold on to the memory of its largest slice.
    pa.default_memory_pool().release_unused()


def vocabulary_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
