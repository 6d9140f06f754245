"""Token ids of whole texts, from the ``tokenizers`` library, in bulk.

A byte-level tokenizer splits a text into words before it looks at the
vocabulary, and most words of a corpus recur.  So a batch's texts are taken
apart with Arrow, every distinct word goes to the library once, and the ids are
put together again with numpy.  A single blank between two words always ends
the word before it, which makes the parts independent of each other; texts with
any other white space go to the library as they are.
"""

from __future__ import annotations

import functools
from array import array
from itertools import compress
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space other than single blanks and line ends between words.
ODD_SPACE = (
    r"[\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|\A[ \n]|[ \n]\z"
)
#: Words whose ids a Python process keeps between batches; beyond them the table starts anew.
KEPT_WORDS = 500_000
TOKEN_ID = attrgetter("id")
#: Characters that are worked on at once.
SLICE_CHARS = 4_000_000


@functools.cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def _gather(flat: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` (of the given sizes) that ``place`` names, one after another."""
    starts, n = np.cumsum(sizes) - sizes, sizes[place]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[place] - (ends - n), n) + np.arange(int(ends[-1]) if len(ends) else 0)]


class WordEncoder:
    """Encodes batches of texts with one tokenizer file."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        #: Ids of words by what comes before them.
        self.kept: dict[str, dict[str, bytes]] = {" ": {}, "": {}}

    def run_ids(self, run: str) -> bytes:
        """Ids of a run of letters with the blank before it, if any, as 32-bit integers."""
        # The letters A to Z stand for themselves.
        plain = run.replace(" ", self.letters[32]) if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
        return array("I", map(TOKEN_ID, self.model.tokenize(plain))).tobytes()

    def text_ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of any texts."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: pa.Array, blank: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each of some distinct words that follow ``blank``.

        A word that the process has met before costs one look into a table.
        Letters and the marks after them never share a token, so a new word is a
        stem and a tail, and far fewer different parts go to the library.
        """
        kept, bare = self.kept[blank], self.kept[""]
        if len(kept) > KEPT_WORDS:
            kept.clear()
        texts = words.to_numpy(zero_copy_only=False).tolist()
        parts = list(map(kept.get, texts))
        if new := [k for k, ids in enumerate(parts) if ids is None]:
            simple = pc.match_substring_regex(words.take(pa.array(new)), r"\A\pL+[[:punct:]]*\z").to_numpy(zero_copy_only=False).tolist()
            hard = [k for k, easy in zip(new, simple) if not easy]
            for k, ids in zip(hard, self.text_ids([blank + texts[k] for k in hard])):
                parts[k] = kept[texts[k]] = array("I", ids).tobytes()
            for k in compress(new, simple):
                stem = texts[k].rstrip(punctuation)
                if (ids := kept.get(stem)) is None:
                    ids = kept[stem] = self.run_ids(blank + stem)
                if tail := texts[k][len(stem):]:
                    if tail not in bare:
                        bare[tail] = array("I", self.text_ids([tail])[0]).tobytes()
                    ids += bare[tail]
                parts[k] = ids
        return np.frombuffer(b"".join(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts)) // 4

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per text, for texts with nothing but single blanks and line ends."""
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
        words, bounds = parts.values, parts.offsets.to_numpy()
        coded = words.dictionary_encode()
        at, kinds = coded.indices.to_numpy(), coded.dictionary
        # A word at the start of a text or line has no blank before it, nor has a line end itself.
        line_end = pc.index_in(pa.scalar("\n", kinds.type), value_set=kinds).as_py()
        bare = np.zeros(len(at), bool)
        bare[bounds[:-1][np.diff(bounds) > 0]] = True
        if line_end is not None:
            ends = np.flatnonzero(at == line_end)
            bare[ends] = True
            bare[ends + 1] = True
        first, which = np.unique(at[bare], return_inverse=True)
        place = at.astype(np.int64)
        place[bare] = len(kinds) + which
        with_blank, n1 = self._words(kinds, " ")
        without, n2 = self._words(kinds.take(pa.array(first)), "")
        flat, sizes = np.concatenate([with_blank, without]), np.concatenate([n1, n2])
        ends = np.cumsum(sizes[place])
        return _gather(flat, sizes, place), np.diff(np.concatenate([[0], ends])[bounds])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (null: empty) as unsigned 32-bit integers."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        result: list[np.ndarray] = []
        lengths = pc.utf8_length(texts).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE_CHARS, prepend=0))
        for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
            part = texts.slice(lo, hi - lo)
            odd = pc.or_(pc.match_substring_regex(part, ODD_SPACE), pc.equal(part, "")).to_numpy(zero_copy_only=False)
            done: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(part)
            if len(plain := np.flatnonzero(~odd)):
                ids, sizes = self._plain(pa.concat_arrays([part.take(pa.array(plain))]))
                for k, x in zip(plain, np.split(ids, np.cumsum(sizes)[:-1])):
                    done[k] = x
            if odd.any():
                rest = np.flatnonzero(odd)
                for k, ids in zip(rest, self.text_ids(part.take(pa.array(rest)).to_pylist())):
                    done[k] = np.array(ids, np.uint32)
            result += done
        # Arrow keeps freed memory, which adds up over the tasks of an executor.
        pa.default_memory_pool().release_unused()
        return result


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, made once."""
    return WordEncoder(path)
