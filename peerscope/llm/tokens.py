"""Token ids and token counts of texts, by the rules of published tokenizer files.

Both encoders cut a text into parts that the tokenizer provably treats on their own, and
remember the result for each distinct part, so the tokenizer library sees a frequent part
once per worker.  That memory is bounded.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np

# Distinct parts that a worker remembers before the ones not used lately are forgotten.
MEMORY_PARTS = 700_000
# Characters of text that are cut into parts at a time.
SLICE = 1_000_000
PUNCTUATION = ".,;:!?|"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class Memory:
    """Results of ``solve`` for parts, in a recent and an older generation."""

    def __init__(self, solve: Callable[[list], Iterable], known: dict | None = None, most: int | None = None):
        self.solve, self.always, self.most = solve, known or {}, most or MEMORY_PARTS
        self.recent, self.older = dict(self.always), {}

    def covering(self, parts: list[list]) -> dict[Any, Any]:
        """A table that holds the result of every one of ``parts``."""
        wanted = set().union(*parts)
        missing = wanted - self.recent.keys()
        if len(self.recent) + len(missing) > self.most + len(self.always):
            self.recent, self.older = dict(self.always), self.recent
            missing = wanted - self.recent.keys()
        if missing:
            again = missing & self.older.keys()
            self.recent |= {part: self.older[part] for part in again}
            fresh = list(missing - again)
            self.recent |= zip(fresh, self.solve(fresh))
        return self.recent


def slices(texts: Iterable[str | None], joins: str = " ") -> Iterator[list[tuple[int, str]]]:
    """(text number, part of the text) in lists of about ``SLICE`` characters.

    A longer text is cut at a space that follows none of ``joins``; that space is left out.
    """
    batch, held = [], 0
    for number, text in enumerate(texts):
        text, start = text or "", 0
        while True:
            end = text.find(" ", start + SLICE) if len(text) - start > SLICE else -1
            while end > 0 and text[end - 1] in joins:
                end = text.find(" ", end + 1)
            batch.append((number, text[start:] if end < 0 else text[start:end]))
            held += len(batch[-1][1])
            if held >= SLICE:
                yield batch
                batch, held = [], 0
            if end < 0:
                break
            start = end + 1
    yield batch


def only_letters(word: str) -> bool:
    """Whether a word has letters only, also after composing and making them small."""
    return word.isalpha() and (word.isascii() or
                               unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Ids of a tokenizer that drops white space and never joins what stands on its two sides.

    That holds for the ASCII white-space characters if its split pattern has no match that
    contains one, as in tokenizers that mark word ends.  Texts are then encoded word by word.
    """

    def __init__(self, path: str, memory_parts: int | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        for text in ["a b", "a  b", " a\tb\n", "a\x0b\x0cb\r", "1 , 2 's", "<|x|> é"]:
            if self._each([text])[0] != b"".join(self._each(text.split())):
                raise ValueError(f"{path} does not encode words on their own")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "</w>"
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.lowers = self._each(["AbZ"]) == self._each(["abz"])
        self.memory = Memory(self._ids, most=memory_parts)

    def _each(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word.  Words of letters only go to the tokenizer many at a time:
        each gives one run of ids, and only its last id stands for the end of a word.
        Punctuation behind the letters is a run of its own."""
        texts = [word.decode() for word in words]
        heads = [text.rstrip(PUNCTUATION) for text in texts]
        plain = {head for head in set(heads) if only_letters(head)}
        tails = [text[len(head):] if head in plain else text for text, head in zip(texts, heads)]
        other = list(set(tails))
        found = dict(zip(other, self._each(other)))
        inorder = list(plain)
        for start in range(0, len(inorder), 1000):
            part = inorder[start:start + 1000]
            ids = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids
            ends = (np.flatnonzero(self.ends[ids]) * 4 + 4).tolist()
            if len(ends) == len(part):
                data = np.array(ids, "<u4").tobytes()
                found |= {text: data[a:b] for text, a, b in zip(part, [0, *ends], ends)}
            else:
                found |= zip(part, self._each(part))
        return [found[head] + found[tail] if head in plain else found[tail]
                for head, tail in zip(heads, tails)]

    def _words(self, text: str) -> list[bytes]:
        data = text.encode("utf-8", "replace")
        # Special tokens such as <|x|> are found before letters are made small.
        return (data.translate(LOWER) if self.lowers and b"<|" not in data else data).split()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for batch in slices(texts):
            words = [self._words(part) for _, part in batch]
            known = self.memory.covering(words).__getitem__
            for (number, _), part in zip(batch, words):
                ids = b"".join(map(known, part))
                if number < len(out):
                    out[number] += ids
                else:
                    out.append(ids)
        return out


class PieceCounter:
    """Token counts of a sentencepiece model whose pieces hold its space mark only in front.

    No piece then reaches over the start of a run of spaces that follows other characters,
    so merges left and right of it cannot touch each other and the parts between such
    places are counted on their own.  ``whole`` holds the vocabulary strings that, taken
    alone, encode as one token: such a part counts 1 without any merging.
    """

    MARK = "▁"

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{self.MARK}]{self.MARK}", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach over a space")
        # The model writes a space as its mark and puts one mark before the text.
        texts = [p[1:].replace(self.MARK, " ") for p in pieces if re.match(f"{self.MARK}.", p)]
        self.whole = {text for text, n in zip(texts, self._merge(texts)) if n == 1}
        # A space at the very end: its mark, with nothing behind.
        last = self._merge(["x "])[0] - self._merge(["x"])[0]
        self.memory = Memory(self._merge, dict.fromkeys(self.whole, 1) | {"": last})
        probe = " a  b\t\n 　ﬁÅ① "
        self.keeps_text = self.model.normalize(probe) == self.MARK + probe.replace(" ", self.MARK)

    def _merge(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def _parts(self, text: str) -> list[str]:
        """The text cut at each space that follows another character.  The part behind it
        loses the space, and the model puts it back."""
        if "  " in text or text[:1] == " " or self.MARK in text:
            return re.split(f"(?<=[^ {self.MARK}]) ", text)
        return text.split(" ")

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each text."""
        texts = list(texts)
        if not self.keeps_text:
            return self._merge([text or "" for text in texts])
        totals = [0] * len(texts)
        for batch in slices(texts, " " + self.MARK):
            parts = [self._parts(part) if texts[number] else [] for number, part in batch]
            known = self.memory.covering(parts).__getitem__
            for (number, _), part in zip(batch, parts):
                totals[number] += sum(map(known, part))
        return totals


@lru_cache(maxsize=2)
def word_encoder(path: str, memory_parts: int | None = None) -> WordEncoder:
    """The encoder of ``path``, made once per Python process."""
    return WordEncoder(path, memory_parts)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of ``path``, made once per Python process."""
    return PieceCounter(path)
