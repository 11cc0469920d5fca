"""Token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np

# White space and separators other than the space and the line feed. A run of
# them may be split differently beside other white space, so texts with words
# that hold one are encoded in one piece.
_ODD_SPACE = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")

# A word made of Latin letters ends before punctuation, so "word" and "word," share an entry.
_LATIN = r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^ \n!-&(-/:-@\[-`{-~])"

# With spaces, a word takes the one space before it. Other white space stands for itself:
# all of it at the end of a text, elsewhere all but its last character, then that.
_CHUNKS = {
    False: re.compile(rf"{_LATIN}|[^ \n]+"),
    True: re.compile(rf" ?{_LATIN}| ?[^ \n]+|[ \n]+(?=[ \n][^ \n])|[ \n]+"),
}

# What parts words that are encoded together. It yields one id, which no other word holds.
_BETWEEN = {False: " \x01 ", True: "\n"}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """Numbers words in order of appearance and notes the new ones."""

    def __init__(self):
        self.new = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes texts with a byte-pair tokenizer file of the tokenizers library.

    Merges never cross the start of a word (with its leading space, if
    ``spaces``), so a text's ids are those of its words in a row. Each word is
    encoded once and kept. When the store holds ``limit`` words or ``limit_bytes``
    of text, only words that were met repeatedly stay. ``shrink`` leaves the most
    used ones, so an encoder that waits for its next texts takes little memory.

    The name of a special token in a text becomes that token, as the library has
    it, or ordinary text with ``plain``.
    """

    def __init__(self, path: str, spaces: bool, plain: bool = False, limit: int = 600_000,
                 limit_bytes: int = 32 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if not plain]
        self.odd_word = re.compile("|".join([_ODD_SPACE.pattern, *names]), re.IGNORECASE)
        self.chunks, self.limit, self.limit_bytes = _CHUNKS[spaces], limit, limit_bytes
        self.between = _BETWEEN[spaces]
        self.part_id = self._whole([self.between])[0][0]
        self.words = _Words()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.odd = np.zeros(1 << 16, bool)
        self.uses = np.zeros(0, np.int64)
        self.used = self.known = self.bytes = 0

    def shrink(self, share: int = 4) -> None:
        """Keep the most used words, up to one part in ``share`` of the store."""
        if self.known > self.limit // share or self.bytes > self.limit_bytes // share:
            self._forget(share)

    def _forget(self, share: int = 2) -> None:
        """Keep the words used more than once, or more often if they still fill that part of the store."""
        least = 2
        sizes = np.fromiter(map(len, self.words), np.int64, self.known)
        while True:
            kept = self.uses >= least
            if kept.sum() <= self.limit // share and sizes[kept].sum() <= self.limit_bytes // share:
                break
            least *= 2
        starts = np.append(0, self.ends[:self.known - 1])
        lengths = (self.ends[:self.known] - starts)[kept]
        ends = np.cumsum(lengths)
        total = int(lengths.sum())
        self.ids = self.ids[np.repeat(starts[kept] - ends + lengths, lengths) + np.arange(total)]
        words = _Words()
        words.update((w, i) for i, w in enumerate(itertools.compress(self.words, kept)))
        self.words, self.known, self.used, self.bytes = words, len(words), total, int(sizes[kept].sum())
        self.ends, self.odd = ends, self.odd[:len(kept)][kept]
        self.uses = np.zeros(self.known, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``words`` in a row, how many each has, and which words are odd.

        Words are joined and encoded as one text, which is faster than one by one,
        unless one of them is odd or holds what parts them.
        """
        text = self.between.join(words)
        if not self.odd_word.search(text):
            ids = np.array(self._whole([text])[0], np.uint32)
            parts = ids == self.part_id
            if parts.sum() == len(words) - 1:
                sizes = np.diff(np.flatnonzero(parts), prepend=-1, append=len(ids)) - 1
                return ids[~parts], sizes, np.zeros(len(words), bool)
        each = self._whole(words)
        return (np.fromiter((i for x in each for i in x), np.uint32), np.array([len(x) for x in each]),
                np.array([bool(self.odd_word.search(w)) for w in words]))

    def _learn(self) -> None:
        new, self.words.new = self.words.new, []
        for at in range(0, len(new), 500):
            words = new[at:at + 500]
            ids, sizes, odd = self._ids_of(words)
            n, stop = self.known + len(words), self.used + len(ids)
            if n > len(self.ends):
                self.ends, self.odd = np.resize(self.ends, 2 * n), np.resize(self.odd, 2 * n)
            if stop > len(self.ids):
                self.ids = np.resize(self.ids, 2 * stop)
            self.ids[self.used:stop] = ids
            self.ends[self.known:n] = self.used + np.cumsum(sizes)
            self.odd[self.known:n] = odd
            self.used, self.known = stop, n
            self.bytes += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit arrays."""
        if self.known > self.limit or self.bytes > self.limit_bytes:
            self._forget()
        look_up = self.words.__getitem__
        numbers = [np.array(list(map(look_up, self.chunks.findall(t))), np.int64) for t in texts]
        self._learn()
        if numbers:
            uses = np.bincount(np.concatenate(numbers), minlength=self.known)
            uses[:len(self.uses)] += self.uses
            self.uses = uses
        out = []
        for text, words in zip(texts, numbers):
            if self.odd[words].any():
                out.append(np.array(self._whole([text])[0], np.uint32))
                continue
            ends = self.ends[words]
            sizes = ends - np.where(words > 0, self.ends[words - 1], 0)
            stops = np.cumsum(sizes)
            total = int(stops[-1]) if len(stops) else 0
            out.append(self.ids[np.repeat(ends - stops, sizes) + np.arange(total)])
        return out


_ENCODERS: dict[tuple, WordEncoder] = {}


def word_encoder(path: str, spaces: bool) -> WordEncoder:
    """The encoder of a file, loaded once per Python worker."""
    if (path, spaces) not in _ENCODERS:
        _ENCODERS[path, spaces] = WordEncoder(path, spaces)
    return _ENCODERS[path, spaces]
