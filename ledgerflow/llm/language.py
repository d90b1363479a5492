"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary. A word's probability
in a language is the sum over all ways to cut it into pieces, computed by the forward algorithm;
a text's score is the sum of its words' logarithms. The piece probabilities are learned from
labelled documents by expectation maximisation over the same segmentations.

Null texts and texts without a letter are ``und`` with score 0. Ties go to the language that
sorts first. Repeated documents get equal results."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]{1,24}")  # longer runs of letters are scored in stretches of 24
OUTSIDE_VOCABULARY = 1e-7
REMEMBERED_WORDS = 300_000
TEXTS_AT_ONCE = 500  # bounds the memory for split texts


class Vocabulary:
    """Lower-case pieces of a sentencepiece vocabulary, numbered from 1; ``▁`` starts a word.

    Pieces are looked up for many words at once through a hash table in arrays."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.pieces = sorted(p for p in pieces if WORD.fullmatch(p.removeprefix("▁")))
        self.longest = max(map(len, self.pieces))
        self.keys = np.zeros(8 * 2 ** len(self.pieces).bit_length(), dtype=np.uint64)
        self.numbers = np.zeros(len(self.keys), dtype=np.int32)
        for number, piece in enumerate(self.pieces, start=1):
            key = np.zeros(1, dtype=np.uint64)
            for c in piece:
                key = self.extend(key, np.array([ord(c)], dtype=np.uint64))
            slot = int(self.slots(key)[0])
            while self.keys[slot]:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.numbers[slot] = key[0], number

    @staticmethod
    def extend(key: np.ndarray, character: np.ndarray) -> np.ndarray:
        """Hash of a string from the hash of all but its last character."""
        return (key + character) * np.uint64(0x9E3779B97F4A7C15)

    def slots(self, key: np.ndarray) -> np.ndarray:
        return ((key ^ (key >> np.uint64(29))) >> np.uint64(7)).astype(np.int64) & (len(self.keys) - 1)

    def find(self, key: np.ndarray) -> np.ndarray:
        """Piece numbers of hashed strings, 0 where there is no such piece."""
        slot = self.slots(key)
        there = self.keys[slot]
        found = np.where(there == key, self.numbers[slot], 0)
        open_ = np.flatnonzero((there != key) & (there != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            there = self.keys[slot[open_]]
            hit = there == key[open_]
            found[open_[hit]] = self.numbers[slot[open_[hit]]]
            open_ = open_[~hit & (there != 0)]
        return found


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each process and file."""
    return Vocabulary(path)


def segments(words: list[str], pieces: Vocabulary) -> dict[tuple[int, int], np.ndarray]:
    """Piece numbers of all substrings ``[i:j]`` of words of equal length; 0 where there is none.

    A single character outside the vocabulary counts as a piece of its own, number -1."""
    size = len(words[0])
    characters = np.array(words, dtype=f"<U{size}").view(np.uint32).reshape(len(words), size).T.astype(np.uint64)
    found = {}
    for i in range(size):
        key = np.zeros(len(words), dtype=np.uint64)
        for j in range(i + 1, min(size, i + pieces.longest) + 1):
            key = pieces.extend(key, characters[j - 1])
            numbers = pieces.find(key)
            if j == i + 1:
                numbers[numbers == 0] = -1
            if numbers.any():
                found[i, j] = numbers
    return found


def forward(words: list[str], pieces: Vocabulary, chances: np.ndarray) -> tuple[dict, np.ndarray]:
    """Forward sums ``[word, position, language]`` of words of equal length.

    ``chances`` has a row for each piece, row 0 for none and a last row for characters outside."""
    found = segments(words, pieces)
    sums = np.zeros((len(words), len(words[0]) + 1, chances.shape[1]))
    sums[:, 0] = 1.0
    for (i, j), numbers in found.items():  # by start, so every start is complete when it is used
        sums[:, j] += sums[:, i] * chances[numbers]
    return found, sums


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of words of equal length."""
    lengths = np.array([len(w) for w in words])
    for size in np.unique(lengths):
        yield np.flatnonzero(lengths == size)


def expected_counts(words: list[str], counts: np.ndarray, pieces: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations; ``counts`` is ``[word, language]``."""
    used = np.zeros_like(chances)
    for at in by_length(words):
        found, sums = forward([words[k] for k in at], pieces, chances)
        back = np.zeros_like(sums)
        back[:, -1] = counts[at] / sums[:, -1]
        for (i, j), numbers in sorted(found.items(), key=lambda x: -x[0][1]):
            back[:, i] += back[:, j] * chances[numbers]
        for (i, j), numbers in found.items():
            np.add.at(used, numbers, sums[:, i] * back[:, j] * chances[numbers])
    return used


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities of each language, and how common the languages are."""

    languages: list[str]
    shares: np.ndarray
    chances: np.ndarray
    vocabulary_path: str

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (with its start mark) in each language."""
        scores, pieces = np.zeros((len(words), len(self.languages))), vocabulary(self.vocabulary_path)
        for at in by_length(words):
            scores[at] = np.log(forward([words[k] for k in at], pieces, self.chances)[1][:, -1])
        return scores

    def score_tokens(self, tokens: list[str]) -> np.ndarray:
        """Log-probability of white-space-separated tokens, each of none, one or more words."""
        words = [["▁" + w for w in WORD.findall(t)] for t in tokens]
        owner = np.repeat(np.arange(len(tokens)), [len(w) for w in words])
        scores = np.zeros((len(tokens), len(self.languages)))
        if len(owner):
            np.add.at(scores, owner, self.score_words(list(chain.from_iterable(words))))
        return scores


class TextScorer:
    """Scores whole texts; the scores of frequent tokens are kept between calls."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.table = np.zeros((REMEMBERED_WORDS, len(model.languages)))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Log-probability ``[text, language]``."""
        split = [t.lower().split() for t in texts]
        tokens = list(chain.from_iterable(split))
        numbers = np.fromiter(map(self.known.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        missing = np.flatnonzero(numbers < 0)
        new = {t: i for i, t in enumerate(dict.fromkeys(tokens[k] for k in missing))}
        fresh = self.model.score_tokens(list(new)) if new else self.table[:0]
        values = self.table[numbers]
        values[missing] = fresh[[new[tokens[k]] for k in missing]] if new else 0
        room = min(REMEMBERED_WORDS - len(self.known), len(new))
        if room > 0:
            first = len(self.known)
            self.table[first : first + room] = fresh[:room]
            self.known.update(zip(list(new)[:room], range(first, first + room)))
        ends = np.cumsum([len(s) for s in split])
        total = np.vstack([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
        return total[ends] - total[np.concatenate([[0], ends[:-1]])]


def learn_languages(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
    documents_per_language: int = 1500,
    rounds: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on labelled documents.

    The model is fitted on a sample of about ``documents_per_language`` documents of each language,
    drawn by a hash of the text. Its size depends on the vocabulary, not on the documents."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1, 0)), path)
    share = F.create_map(*chain.from_iterable((F.lit(x), F.lit(documents_per_language / n)) for x, n in sizes.items()))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    columns = [F.sum(F.when(F.col("lang") == x, 1).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    counted = stage(words.groupBy("word").agg(*columns), "language-words")
    pieces = len(vocabulary(path).pieces)
    chances = np.full((pieces + 2, len(languages)), 1.0 / pieces)
    for _ in range(rounds):
        chances[0], chances[-1] = 0.0, OUTSIDE_VOCABULARY
        used = piece_counts(counted, path, chances)
        chances = (used + 0.05) / (used + 0.05).sum(axis=0)
    chances[0], chances[-1] = 0.0, OUTSIDE_VOCABULARY
    n = np.array([sizes[x] for x in languages], dtype=float)
    return LanguageModel(languages, n / n.sum(), chances, path)


def piece_counts(counted: DataFrame, path: str, chances: np.ndarray) -> np.ndarray:
    """Expected piece counts over all counted words: each task sums its words, Spark sums the tasks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros_like(chances)
        for batch in batches:
            cut = [["▁" + w for w in WORD.findall(word)] for word in batch["word"]]
            counts = np.repeat(batch.iloc[:, 1:].to_numpy(dtype=float), [len(c) for c in cut], axis=0)
            if len(counts):
                used += expected_counts(list(chain.from_iterable(cut)), counts, vocabulary(path), chances)
        piece, language = np.nonzero(used[:-1])
        yield pd.DataFrame({"piece": piece, "language": language, "n": used[piece, language]})

    sums = counted.mapInPandas(count, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
    used = np.zeros_like(chances)
    used[sums["piece"], sums["language"]] = sums["n"]
    return used


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as ``²`` or ``½`` aren't letters."""
    return any(c.isalpha() for m in WORD.finditer(text) for c in m[0])


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the probability of that language) of every document."""

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = TextScorer(model)
        for batch in batches:
            names, chances = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            known = np.array([has_letter(t) for t in batch["text"]], dtype=bool)
            if known.any() and model.languages:
                texts = list(batch["text"][known])
                parts = [score(texts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
                total = np.concatenate(parts) + np.log(model.shares)
                total = np.exp(total - total.max(axis=1, keepdims=True))
                names[known] = np.array(model.languages, dtype=object)[total.argmax(axis=1)]
                chances[known] = total.max(axis=1) / total.sum(axis=1)
            yield pd.DataFrame({"id": batch["id"], "lang_pred": names, "score": chances})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(identify, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def is_held_out(id_column: Column) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0
