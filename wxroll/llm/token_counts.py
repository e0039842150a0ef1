"""Exact token counts of texts from a compiled count transducer.

A byte-pair vocabulary is compiled, as texts need it, into a deterministic
transducer over characters. Each transition carries the change in the number of
tokens of the text read so far, so counting needs no token strings and no
merges. At the start of a word every state leads to the same state: the state
map of a word is a constant plus a count, such maps compose by addition, and one
prefix sum over the words of a batch gives the counts of all its texts.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package

SPACE = "▁"
#: States and words kept in memory; beyond that they are forgotten and compiled anew.
MAX_STATES = 300_000
MAX_WORDS = 700_000


class CountTransducer:
    """Counts the tokens that a sentencepiece BPE model gives for a text.

    A state lists the piece beginnings that the text ends with. For each it holds
    the last token before the beginning and how many tokens the text had there.
    """

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        plain = [
            i
            for i in range(self.model.vocab_size())
            if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))
        ]
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        self.beginnings = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.has_bytes = any(self.model.is_byte(i) for i in range(self.model.vocab_size()))
        self.words = self._word_pattern()
        self.separate = lru_cache(300_000)(self._separate)
        self.counts: dict[str, int] = {}
        self._forget_states()

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text between characters that no piece holds side by side, where all states agree."""
        neighbours = {pair for piece in self.scores for pair in zip(piece, piece[1:])}
        self.spaced = not any(b == SPACE != a for a, b in neighbours)
        if not self.spaced:
            return re.compile(".+", re.DOTALL)
        inside = {char for pair in neighbours for char in pair} - {SPACE}
        ends = inside - {b for a, b in neighbours if a.isalpha()} - {char for char in inside if char.isalpha()}
        some = lambda chars: "[" + "".join(map(re.escape, sorted(chars))) + "]" if chars else "(?!)"
        return re.compile(f"{SPACE}*[^\\W\\d_]++(?={some(ends)})|{SPACE}*{some(inside)}+|{SPACE}+|.", re.DOTALL)

    def _forget_states(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self._number((("", "", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-scored neighbours first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _separate(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays a token of its own right after the token ``before``."""
        return self._merge(before + piece) == ([before, piece] if before else [piece])

    def _compile(self, number: int, char: str) -> tuple[int, int]:
        """The transition from a state on a character: the next state and the change in tokens."""
        state = self.states[number]
        last = next(((b + char, n) for b, before, n in state if b + char in self.scores and self.separate(before, b + char)), None)
        if last:
            token, change = last[0], last[1] + 1
        else:
            token, change = char, len(char.encode()) if self.has_bytes and char not in self.scores else 1
        open_pieces = [(b + char, before, n - change) for b, before, n in state if b + char in self.beginnings]
        self.moves[number][char] = move = (self._number((*open_pieces, ("", token, 0))), change)
        return move

    def _run(self, word: str) -> int:
        """The tokens of a word, read from the first state, where every word begins."""
        at = total = 0
        for char in word:
            at, change = self.moves[at].get(char) or self._compile(at, char)
            total += change
        return total

    def word(self, word: str) -> int:
        """The tokens of a text between two spaces, with the space before it."""
        if len(self.states) > MAX_STATES:
            self._forget_states()
        if len(self.counts) > MAX_WORDS:
            self.counts.clear()
        self.counts[word] = total = sum(map(self._run, self.words.findall(SPACE + word)))
        return total

    def batch(self, texts: pd.Series) -> np.ndarray:
        """The token counts of texts; missing texts count as empty."""
        counts, ends = array("q", [0]), np.zeros(len(texts) + 1, np.int64)
        known, count = self.counts.get, self.word
        for i, text in enumerate(texts, 1):
            first, *words = self.model.normalize(text).split(SPACE) if text else [""]
            if self.spaced and "" not in words:
                counts.append(self._run(first))
                counts.extend([known(word) or count(word) for word in words])
            else:  # runs of spaces may form tokens of their own
                counts.extend(map(self._run, self.words.findall(SPACE.join([first, *words]))))
            ends[i] = len(counts) - 1
        return np.diff(np.cumsum(np.frombuffer(counts, np.int64))[ends])


@lru_cache(2)
def transducer(model_path: str) -> CountTransducer:
    """The transducer of a model, kept by each Python worker."""
    return CountTransducer(model_path)


def with_token_count(df: DataFrame, text: str, model_path: str, output: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text as ``output`` (long).

    ``model_path`` names a sentencepiece BPE model readable by every executor.
    Begin, end and added special tokens are not counted. Null and empty texts
    have 0 tokens. Other columns stay; one named ``output`` is replaced.
    """

    ship_package(df.sparkSession)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(transducer(model_path).batch(texts))

    return df.withColumn(output, count(F.col(text)))


def document_token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document its UTF-8 bytes, tokens, and whether it has more than ``limit`` tokens."""
    sized = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = with_token_count(sized, "text", model_path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of ``folder`` by the model in TOKENIZER_DIR."""
    return document_token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
