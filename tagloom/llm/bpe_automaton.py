"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merge rules produce.
It starts with one state whose arcs are the single bytes, and takes in one merge
rule after another, in their order.  The gadget for a rule (a, b) -> ab

* takes arc b away from the state that arc a leads to, and
* adds an arc ab wherever a and then b could be followed; it leads to a copy of
  b's state as that is now, so later rules about b alone don't touch it.

A rule whose pair can't come about, since earlier rules use up its pieces, has
no gadget, and its token lies on no path.

A state therefore belongs to the token that leads to it, and whether token u may
follow token t depends on the rules between the pieces on t's right edge and on
u's left edge at the time.  The gadgets are kept as tables, and an arc is worked
out when it is first needed.

A word's encoding is the only path that spells it.
Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.token_ids import WordEncoder, byte_letters

#: How byte-level vocabularies of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Arcs that a process keeps; beyond them the table starts anew.
KEPT_ARCS = 500_000
NEVER = 1 << 30
CODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Automaton:
    """The automaton of one list of merge rules over a byte vocabulary.

    Each rule joins single bytes or what earlier rules made, as in every trained
    vocabulary; a list in another order is refused.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.labels = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        #: The tokens that lie on some path: single bytes, and what the rules produce.
        self.ids = {label: i for i, label in self.labels.items() if len(label) == 1}
        #: The rule that takes arc b from the state after a, by a << 32 | b.
        self.taken: dict[int, int] = {}
        #: Pieces on the edges of a token, each with the number of the rule that used it up.
        self.right = {i: ((i << 32, NEVER),) for i in self.labels}
        self.left = {i: ((i, NEVER),) for i in self.labels}
        #: Pieces of rules that no earlier rule had made.
        self.awaited: set[int] = set()
        for rule, (a, b) in enumerate(merges):
            self._add(rule, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self.arcs: dict[int, bool] = {}
        #: The longest label for each pair of first bytes, and each label's next shorter beginning that is a label.
        self.reach: dict[bytes, int] = {}
        self.shorter: dict[int, int] = {}
        for label, i in self.ids.items():
            self.reach[label[:2]] = max(len(label), self.reach.get(label[:2], 1))
            self.shorter[i] = next((t for n in range(len(label) - 1, 0, -1) if (t := self.ids.get(label[:n])) is not None), -1)

    def _add(self, rule: int, a: int, b: int, joined: int) -> None:
        """The gadget of one merge rule, if its pair can come about."""
        missing = {t for t in (a, b) if self.ids.get(self.labels[t]) != t}
        self.awaited |= missing
        if missing or not self._arc(a, b):
            return
        if joined in self.awaited:
            raise ValueError(f"merge rule {rule} makes a token that an earlier rule needs")
        self.ids[self.labels[joined]] = joined
        self.taken[a << 32 | b] = rule
        self.right[joined] = ((joined << 32, NEVER), (b << 32, rule), *self.right[b][1:])
        self.left[joined] = ((joined, NEVER), (a, rule), *self.left[a][1:])

    def _arc(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc for ``token``."""
        taken, left = self.taken, self.left[token]
        for a, a_used in self.right[before]:
            for b, b_used in left:
                if (rule := taken.get(a | b)) is not None and rule < a_used and rule <= b_used:
                    return False
        return True

    def encode(self, word: bytes) -> list[int]:
        """The only path that spells a word.

        Each state tries the longest arc first.  A path to some place in the word
        is the only one to it, so a place from which no arc leads on is given up.
        """
        ids, arcs, shorter, labels, reach = self.ids, self.arcs, self.shorter, self.labels, self.reach
        if (whole := ids.get(word)) is not None:
            return [whole]
        path: list[int] = []
        at, size, dead = 0, len(word), set()
        token = -2
        while at < size:
            if token == -2:
                for n in range(min(size - at, reach.get(word[at:at + 2], 1)), 0, -1):
                    if (token := ids.get(word[at:at + n], -2)) >= 0:
                        break
            while token >= 0:
                if at + len(labels[token]) not in dead:
                    if not path:
                        break
                    key = path[-1] << 32 | token
                    if (known := arcs.get(key)) is None:
                        if len(arcs) >= KEPT_ARCS:
                            arcs.clear()
                        known = arcs[key] = self._arc(path[-1], token)
                    if known:
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                at += len(labels[token])
                token = -2
            else:
                dead.add(at)
                token = path.pop()
                at -= len(labels[token])
                token = shorter[token]
        return path


class AutomatonEncoder(WordEncoder):
    """Splits texts at the tokenizer file's special tokens and into ``WORDS``, and encodes the words with the automaton."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.automaton = Automaton(spec["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marks = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.words = regex.compile(WORDS)
        self.kept: dict[str, dict[str, bytes]] = {" ": {}, "": {}}
        labels = self.automaton.labels | {i: t.encode() for t, i in self.special.items()}
        size = max(labels, default=-1) + 1
        self.arc_labels = pa.array([labels.get(i, b"") for i in range(size)], pa.large_binary())
        self.numbers = pa.array([f"{i},".encode() for i in range(size)], pa.large_binary())

    def run_ids(self, run: str) -> bytes:
        return array("I", self.automaton.encode(run.encode())).tobytes()

    def text_ids(self, texts: list[str]) -> list[list[int]]:
        found = []
        for text in texts:
            ids: list[int] = []
            for part in self.marks.split(text) if self.marks else [text]:
                if part in self.special:
                    ids.append(self.special[part])
                else:
                    for word in self.words.findall(part):
                        ids += self.automaton.encode(word.encode())
            found.append(ids)
        return found

    @staticmethod
    def emit(labels: pa.Array, ids: np.ndarray) -> bytes:
        """The labels of a path, one after another."""
        written = labels.take(pa.array(ids))
        offsets, data = written.buffers()[1:]
        ends = np.frombuffer(offsets, np.int64)
        return memoryview(data)[: int(ends[len(ids)])] if len(ids) else b""

    def decode(self, ids: np.ndarray) -> str:
        """The text that a path spells; bytes that aren't UTF-8 become replacement characters."""
        return str(self.emit(self.arc_labels, ids), "utf-8", "replace")


@functools.lru_cache(maxsize=2)
def automaton_encoder(path: str) -> AutomatonEncoder:
    """The process's automaton for a tokenizer file, compiled once."""
    return AutomatonEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digest the ids of every row's text and of the text they decode to.

    One row per row of ``docs`` (doc_id, text), repeated rows included; a null
    text counts as empty and has no ids.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = automaton_encoder(tokenizer)
        for batch in batches:
            sizes, numbers, texts = [], [], []
            for ids in encoder.encode(batch.column("text")):
                sizes.append(len(ids))
                numbers.append(hashlib.sha256(encoder.emit(encoder.numbers, ids)[:-1]).hexdigest())
                texts.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, CODED)


def document_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table with the tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(spark.read.parquet(f"{tables}/documents.parquet"), path)
