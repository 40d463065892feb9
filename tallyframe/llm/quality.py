"""Quality rules for documents, applied as a short-circuit cascade.

Each rule marks texts to reject. On a small sample every rule's cost and share of
rejections is measured; the cascade then runs the rules in the order of rejections
per second and shows each rule only the texts that all earlier rules kept. A text
is kept when no rule rejects it, so the order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import col
from tallyframe.llm.wordhash import NOT_SPACE, TextBytes, ragged, text_chunks
from tallyframe.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])

#: Texts on which the rules are timed before the cascade starts.
SAMPLE_ROWS = 1_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*MEASURES, "n_letters", "n_lines")


class TextMeasures:
    """Counts over the texts of one chunk, each worked out when first asked for."""

    def __init__(self, chunk: TextBytes | None, source: tuple[TextMeasures, np.ndarray] | None = None):
        if chunk is not None:
            self.chunk = chunk
        self._source = source

    def only(self, rows: np.ndarray) -> TextMeasures:
        """The same for some of the rows; counts that are known already are kept."""
        part = TextMeasures(None, (self, rows))
        part.__dict__ |= {name: self.__dict__[name][rows] for name in COUNTS if name in self.__dict__}
        return part

    @cached_property
    def chunk(self) -> TextBytes:
        whole, rows = self._source[0].chunk, self._source[1]
        lengths = np.diff(whole.offsets)[rows]
        data = whole.data[ragged(whole.offsets[:-1][rows], lengths)]
        return TextBytes(0, data, np.concatenate([[0], np.cumsum(lengths)]))

    def _count(self, marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(total[self.chunk.offsets])

    @cached_property
    def words(self):
        return self.chunk.words(NOT_SPACE)

    @cached_property
    def n_words(self) -> np.ndarray:
        """Runs of characters other than ASCII white space."""
        return np.diff(self.words.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        return self._count(NOT_SPACE[self.chunk.data] & ((self.chunk.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Characters out of ``#*$%&|<>``."""
        return self._count(SYMBOLS[self.chunk.data])

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Letters, with every character beyond ASCII taken as one."""
        return self._count(LETTERS[self.chunk.data] & ((self.chunk.data & 0xC0) != 0x80))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines that hold a word."""
        return np.bincount(self._lines[0], minlength=self.chunk.rows)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash) of every line that holds a word."""
        chunk = self.chunk
        breaks = np.flatnonzero(chunk.data == 10)
        starts = np.sort(np.concatenate([chunk.offsets[:-1], breaks + 1]))
        row_of_break = np.searchsorted(chunk.offsets, breaks, side="right") - 1
        rows = np.sort(np.concatenate([np.arange(chunk.rows), row_of_break]))
        # A break that ends a row is followed by an empty line of the same row.
        ends = np.sort(np.concatenate([breaks, chunk.offsets[1:]]))
        filled = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, starts)
        rows, starts, ends = rows[filled], starts[filled], ends[filled]
        return rows, chunk.range_hashes(chunk.prefix_hash(), starts, ends)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        rows, hashes = self._lines
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        again = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
        return np.bincount(rows[1:][again], minlength=self.chunk.rows)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words covered by three-word windows that occur at least twice in the text."""
        at, grams = self.words.grams((0, 1, 2))
        rows = self.words.rows()
        order = np.lexsort((grams, rows[at]))
        at, grams = at[order], grams[order]
        same = (grams[1:] == grams[:-1]) & (rows[at[1:]] == rows[at[:-1]])
        twice = np.zeros(len(at), dtype=bool)
        twice[1:] |= same
        twice[:-1] |= same
        covered = np.zeros(len(rows) + 1, dtype=bool)
        for step in range(3):
            covered[at[twice] + step] = True
        return np.bincount(rows[covered[:-1]], minlength=self.chunk.rows)


Rule = Callable[[TextMeasures], np.ndarray]

#: Every rule returns True for texts to reject.
RULES: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "many_symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated_lines": lambda t: 100 * t.n_dup_lines > 50 * t.n_lines,
    "word_length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words),
    "few_letters": lambda t: 100 * t.n_letters < 60 * t.word_chars,
}


def cascade_order(docs: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES) -> list[str]:
    """Rule names by rejections per second, measured on up to ``SAMPLE_ROWS`` texts in one task."""

    def measure(batches):
        spent, hits = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                for name, rule in rules.items():
                    began = time.perf_counter()
                    hits[name] += int(rule(TextMeasures(chunk)).sum())
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame({"rule": list(rules), "worth": [hits[r] / spent[r] for r in rules]}), preserve_index=False
        )

    sample = docs.select(col(text).alias("text")).limit(SAMPLE_ROWS).coalesce(1)
    found = sample.mapInArrow(measure, "rule string, worth double").collect()
    worth = {row["rule"]: row["worth"] for row in found}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def judge(text: Column, order: list[str], rules: dict[str, Rule] = RULES) -> Column:
    """Struct of the text's measures and ``kept``: no rule, run in ``order``, rejects the whole text.

    A null text counts as empty and, with the standard rules, is rejected.
    """
    schema = ", ".join([*(f"{name}: bigint" for name in MEASURES), "kept: boolean"])

    @F.arrow_udf(f"struct<{schema}>")
    def run(texts: pa.Array) -> pa.Array:
        found = {name: np.zeros(len(texts), dtype=np.int64) for name in MEASURES}
        kept = np.zeros(len(texts), dtype=bool)
        for chunk in text_chunks(texts):
            own = slice(chunk.first, chunk.first + chunk.rows)
            measures = TextMeasures(chunk)
            for name in MEASURES:
                found[name][own] = getattr(measures, name)
            alive = np.arange(chunk.rows)
            for name in order:
                rejected = rules[name](measures)
                if rejected.any():
                    alive = alive[~rejected]
                    measures = measures.only(np.flatnonzero(~rejected))
                if not len(alive):
                    break
            kept[chunk.first + alive] = True
        return pa.StructArray.from_arrays([*map(pa.array, found.values()), pa.array(kept)], [*found, "kept"])

    return run.asNondeterministic()(text)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document.

    Columns: doc_id, the five measures, base_failed (fewer than 50 words, or more
    than half of the words in repeated three-word windows) and kept.
    """
    documents = read_table(spark, folder, "documents")
    verdict = judge(F.col("text"), cascade_order(documents))
    judged = documents.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))
