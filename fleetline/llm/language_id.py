"""Tell the language of texts by which languages their letter n-grams are common in.

One Bloom filter per language holds the n-grams that are common in it. The
filters share their hashes and lie side by side as bits of the same rows, so one
look-up gives all languages of an n-gram as a mask.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetline.llm.storage import written

#: Letters, and blanks before and after words, in one n-gram.
GRAM = 4
#: An n-gram is common if it is at least this share of a language's n-grams: at most the inverse of it are.
COMMON = 2e-5
#: Languages that may be told apart; bounds what is broadcast and what the driver gets.
LANGUAGES = 256
#: Rows of the filter for each n-gram of the language that has most, at least, and look-ups of an n-gram.
ROWS_PER_GRAM = 12
LOOKUPS = 4
#: Code points in one step of the counting.
STEP = 1 << 20
#: No code point from here on is a letter.
LETTERS_END = 0x323B0
BLANK = 32
UNKNOWN = "und"


def folding() -> np.ndarray:
    """For each code point its lower-case letter, or a blank where it is none."""
    fold = np.full(LETTERS_END + 1, BLANK, dtype=np.uint32)
    for code in range(LETTERS_END):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            fold[code] = ord(lower) if len(lower) == 1 else code
    return fold


def grams(texts: pa.Array, fold: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, hash) of one n-gram for each letter, in steps of bounded size.

    It begins before the letter and goes on to the blank after the word at most.
    """
    for first, codes in _streams(texts, fold):
        size = np.array([len(c) for c in codes])
        owner, stream = np.repeat(np.arange(first, first + len(codes)), size), np.concatenate(codes)
        for start in range(0, len(stream) - GRAM + 1, STEP):
            part = stream[start : start + STEP + GRAM - 1].astype(np.uint64)
            count = len(part) - GRAM + 1
            name, inside = part[:count], part[1 : count + 1] != BLANK
            word = inside
            for k in range(1, GRAM):
                letter = np.where(word, part[k : k + count], np.uint64(BLANK))  # blank from the word's end on
                name, word = name * np.uint64(0x9E3779B97F4A7C15) + letter, letter != BLANK
            yield owner[start : start + count][inside], _mixed(name[inside])


def _streams(texts: pa.Array, fold: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of texts as folded code points, each text between blanks."""
    codes, first, size = [], 0, 0
    for place, text in enumerate(texts):
        points = np.frombuffer((text.as_py() or "").encode("utf-32-le"), dtype=np.uint32)
        codes.append(np.pad(fold[np.minimum(points, LETTERS_END)], 2, constant_values=BLANK))
        size += len(codes[-1])
        if size >= STEP:
            yield first, codes
            codes, first, size = [], place + 1, 0
    if codes:
        yield first, codes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Filters(NamedTuple):
    """Bit-sliced Bloom filters: bit ``l`` of a row belongs to language ``l``."""

    languages: list[str]
    rows: np.ndarray
    #: How often each language's filter says yes to an n-gram that it doesn't hold.
    mistakes: np.ndarray

    @classmethod
    def of(cls, languages: list[str], gram: np.ndarray, language: np.ndarray) -> Filters:
        """Filters that hold ``gram[i]`` for language number ``language[i]``."""
        most = np.bincount(language, minlength=1).max()
        size = 1 << int(max(64, most * ROWS_PER_GRAM) - 1).bit_length()
        rows = np.zeros((size, (len(languages) + 7) // 8), dtype=np.uint8)
        for k in range(LOOKUPS):
            np.bitwise_or.at(rows, (cls._row(gram, k, size), language // 8), (1 << language % 8).astype(np.uint8))
        filled = np.unpackbits(rows, axis=1, bitorder="little").mean(axis=0)[: len(languages)]
        return cls(languages, rows, filled**LOOKUPS)

    @staticmethod
    def _row(gram: np.ndarray, k: int, size: int) -> np.ndarray:
        step = gram >> np.uint64(32) | np.uint64(1)
        return (gram + np.uint64(k) * step & np.uint64(size - 1)).astype(np.int64)

    def masks(self, gram: np.ndarray) -> np.ndarray:
        """All languages of each n-gram, as bits."""
        found = self.rows[self._row(gram, 0, len(self.rows))]
        for k in range(1, LOOKUPS):
            found &= self.rows[self._row(gram, k, len(self.rows))]
        return found

    def counts(self, texts: pa.Array, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(n-grams of each text, how many each language holds, corrected for mistakes)."""
        total, held = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for owner, gram in grams(texts, fold):
            total += np.bincount(owner, minlength=len(texts))
            masks = self.masks(gram)
            for l in range(len(self.languages)):
                held[:, l] += np.bincount(owner, weights=masks[:, l // 8] >> l % 8 & 1, minlength=len(texts))
        return total, np.maximum(0, (held - total[:, None] * self.mistakes) / (1 - self.mistakes))


def fit(docs: DataFrame, training: Column, text: str = "text", lang: str = "lang", common: float = COMMON) -> Filters:
    """Filters of the n-grams common in each language ``lang`` of the rows for which ``training`` is true.

    All those rows count. The driver gets at most ``1 / common`` n-grams of each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = folding()
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for _, gram in grams(batch["text"].filter(pc.equal(batch["lang"], lang)), fold):
                    different, times = np.unique(gram.view(np.int64), return_counts=True)
                    names = pa.array([lang] * len(different), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(different), pa.array(times)], ["lang", "gram", "n"])

    known = docs.where(training & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counted = known.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = written(counted, "language-n-grams")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    if totals.count() > LANGUAGES:
        raise ValueError(f"{lang} has more than {LANGUAGES} values")
    held = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * common).select("lang", "gram").toPandas()
    languages = sorted(held["lang"].unique())
    numbers = held["lang"].map({name: l for l, name in enumerate(languages)}).to_numpy(np.int64)
    return Filters.of(languages, held["gram"].to_numpy(np.int64).view(np.uint64), numbers)


def identify(docs: DataFrame, filters: Filters, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(*keep, lang_pred, score) for every row: the language that holds most of the text's n-grams, and their share.

    A null text and one without a letter are ``und`` with score 0, as is every text
    if no language is known. Ties, texts of unknown letters among them, go to the
    language whose name comes first. Texts of any length are read as a whole.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = folding()
        for batch in batches:
            *kept, texts = batch.columns
            total, held = filters.counts(texts, fold)
            best = held.argmax(axis=1)
            share = held[np.arange(len(held)), best] / np.maximum(total, 1)
            names = [filters.languages[b] if n else UNKNOWN for b, n in zip(best, total)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(share)], schema.names)

    kept = docs.select(*keep)
    if not filters.languages:
        return kept.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*keep, text).mapInArrow(predict, schema)
