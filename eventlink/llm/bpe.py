"""Byte-pair encoding by a token automaton.

The automaton reads tokens. It accepts exactly one path for every byte string,
namely the string's byte-pair encoding. It is built by one gadget per merge
rule, in the order of the rules. At first a single state has an arc for each
byte. The gadget for ``left + right -> joined``

* adds an arc ``joined`` wherever there is an arc ``left``; it leads to a copy
  of the state that follows ``right``;
* removes the arc ``right`` from the state that follows ``left``.

There is one state per token, the one its arcs lead to. What a state inherits
from the one it copies is not stored again: a state is the copied state, the
number of the rule that copied it, and the arcs removed since. So 50,000 rules
make 50,000 table rows. Words are encoded by following the tables; decoding
emits the byte label of each arc.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlink.llm.storage import in_small_batches
from eventlink.llm.text_arrays import give_back_memory

# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same split for texts without a character on which the faster ``re`` classes disagree.
SPLIT_PLAIN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_PLAIN = r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]"

# Words and arcs that a task remembers; older ones are worked out anew.
REMEMBERED = 150_000


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Automaton:
    """Tables by token. ``removed`` has the rule that took arc ``b`` from the state after ``a``, by (a, b)."""

    labels: list[bytes]
    left: list[int]  # parts of a joined token, -1 for single bytes
    right: list[int]
    made: list[int]  # number of the rule that made the token, 0 for single bytes
    removed: dict[tuple[int, int], int]
    whole: dict[str, int]  # texts that are one token wherever they occur
    unused: set[int]  # tokens that no encoding holds

    def has_arc(self, after: int, token: int, rule: int = 1 << 60) -> bool:
        """Whether ``token`` can follow ``after`` once the gadgets up to ``rule`` are in place."""
        while self.removed.get((after, token), rule + 1) > rule:
            if not self.made[token] and not self.made[after]:
                return True
            if self.made[token] >= self.made[after]:
                rule, token = self.made[token], self.left[token]
            else:
                rule, after = self.made[after] - 1, self.right[after]
        return False


def compile_merges(path: str) -> Automaton:
    """Builds the automaton from a tokenizer file with a byte-level vocabulary and merge rules."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = _byte_names()
    vocab = {bytes(names[c] for c in word): i for word, i in spec["model"]["vocab"].items()}
    whole = {t["content"]: t["id"] for t in spec["added_tokens"]}
    size = max([*vocab.values(), *whole.values()]) + 1
    labels = [b""] * size
    for word, i in [*vocab.items(), *((text.encode(), i) for text, i in whole.items())]:
        labels[i] = word
    usable = {i for word, i in vocab.items() if len(word) == 1}
    found = Automaton(labels, [-1] * size, [-1] * size, [0] * size, {}, whole, set())
    for rule, pair in enumerate(spec["model"]["merges"], 1):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        left, right = (vocab[bytes(names[c] for c in part)] for part in (left, right))
        joined = vocab[labels[left] + labels[right]]
        if joined in usable or not {left, right} <= usable or not found.has_arc(left, right, rule - 1):
            continue  # these two never stand side by side, so the rule changes nothing
        usable.add(joined)
        found.left[joined], found.right[joined], found.made[joined] = left, right, rule
        found.removed[left, right] = rule
    found.unused.update(set(vocab.values()) - usable)
    return found


class Encoder(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton
        idle = automaton.unused | set(automaton.whole.values())
        self.ids = {label: i for i, label in enumerate(automaton.labels) if label and i not in idle}
        self.longest: dict[bytes, int] = {}  # of the tokens that begin with these three bytes
        for label in self.ids:
            self.longest[label[:3]] = max(len(label), self.longest.get(label[:3], 0))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.older: dict[str, bytes] = {}
        self.find, self.find_plain = regex.compile(SPLIT).findall, re.compile(SPLIT_PLAIN).findall
        self.odd = re.compile(NOT_PLAIN).search
        self.whole = {text: np.array([i], "<u4").tobytes() for text, i in automaton.whole.items()}
        self.cut = regex.compile("(" + "|".join(regex.escape(x) for x in sorted(self.whole, key=len, reverse=True)) + ")")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = np.array(self.follow(word.encode()), "<u4").tobytes()
        self[word] = found
        return found

    def follow(self, word: bytes) -> list[int]:
        """The token path of one word, found by trying the longest arcs first.

        Every prefix of a word has exactly one path, so a place from which the
        walk could not go on is never entered again.
        """
        ids, arcs, longest, n = self.ids, self.arcs, self.longest, len(word)
        path: list[int] = []
        starts: list[int] = []
        closed: set[int] = set()
        last, start, end = -1, 0, min(n, longest.get(word[:3], 2))
        while start < n:
            while end > start:
                token = ids.get(word[start:end])
                if token is not None and end not in closed:
                    if last < 0:
                        break
                    found = arcs.get((last, token))
                    if found is None:
                        if len(arcs) >= REMEMBERED:
                            arcs.clear()
                        found = arcs[last, token] = self.automaton.has_arc(last, token)
                    if found:
                        break
                end -= 1
            else:
                closed.add(start)
                end, start = start - 1, starts.pop()
                path.pop()
                last = path[-1] if path else -1
                continue
            path.append(token)
            starts.append(start)
            last, start = token, end
            end = min(n, start + longest.get(word[start : start + 3], 2))
        return path

    def words(self, text: str) -> list[str]:
        return self.find(text) if self.odd(text) else self.find_plain(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not self.whole or not any(x in text for x in self.whole):
            return b"".join(map(self.__getitem__, self.words(text)))
        parts = self.cut.split(text)
        return b"".join(self.whole[x] if x in self.whole else b"".join(map(self.__getitem__, self.words(x))) for x in parts)


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of every whole text as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file. A null or empty text has no
    ids (an empty value). A column already named ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(compile_merges(tokenizer))

    @F.arrow_udf(T.BinaryType())
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)  # one per task, so that what it remembers is freed with the task
        for texts in batches:
            yield pa.array([encoder.encode(x) if x else b"" for x in texts.to_pylist()], pa.binary())
        del encoder
        give_back_memory()

    return in_small_batches(df).withColumn(ids, to_ids(F.col(text)))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that packed token ids stand for: the labels of their arcs, joined.

    Null ids give an empty text. Bytes that are not UTF-8, which only ids cut
    from the middle of a text can give, become replacement characters.
    """
    shared = df.sparkSession.sparkContext.broadcast(compile_merges(tokenizer).labels)

    @F.arrow_udf(T.StringType())
    def to_text(packed: pa.Array) -> pa.Array:
        label = shared.value.__getitem__
        rows = (np.frombuffer(x or b"", "<u4").tolist() for x in packed.to_pylist())
        return pa.array([b"".join(map(label, row)).decode("utf-8", "replace") for row in rows], pa.string())

    return in_small_batches(df).withColumn(text, to_text(F.col(ids)))


def tokenised_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; returns the number of tokens and digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return token_digests(docs, tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of a document's packed ids and of its decoded text."""
    coded = decode(encode(docs, tokenizer).select("doc_id", "ids"), tokenizer)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
