"""Benchmark decontamination: documents that quote test items.

Every passage of every document is a query against a BM25 index of the test items
(see ``item_index``). Each item that a passage hits is then compared word by word, in
order: the last quarter of an item counts as its answer, the rest as its question. The
overlap of a part is the share of its words left after the fewest changes (words
replaced, dropped or put in) that turn it into a run of the passage. An item is leaked
when ``OVERLAP`` of the whole item or of its question is there; questions of fewer than
``QUESTION_WORDS`` words are too common to count without their answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import col, fresh_name
from tallyframe.llm.item_index import ItemIndex, item_words
from tallyframe.llm.wordhash import text_chunks
from tallyframe.sources.tables import read_table

OVERLAP = 0.8
QUESTION_WORDS = 8

#: Text of test items sent to the executors at once, and items per index; more items
#: make more passes over the documents or more indexes.
PASS_BYTES, INDEX_ITEMS = 32_000_000, 2_000

LEAKS = "array<struct<item: int, score: double, question_overlap: double, answer_overlap: double>>"


class _Part:
    """A run of words to be found in passages, with the places of each word as bits."""

    def __init__(self, words: list[int]):
        self.size, self.places = len(words), {}
        for place, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << place

    def overlap(self, passage: list[int]) -> float:
        """One minus the fewest changes, per word, that turn the part into some run of the passage.

        Myers' bit-parallel search: ``more`` and ``less`` mark where the number of changes
        rises or falls from one word of the part to the next.
        """
        every, last = (1 << self.size) - 1, 1 << (self.size - 1)
        more, less, changes, fewest = every, 0, self.size, self.size
        for word in passage:
            same = self.places.get(word, 0)
            level = (((same & more) + more) ^ more) | same
            rise, fall = less | (every & ~(level | more)), more & level
            changes += bool(rise & last) - bool(fall & last)
            fewest = min(fewest, changes)
            rise, fall, same = rise << 1, fall << 1, same | less
            more, less = (fall | ~(same | rise)) & every, rise & same & every
        return 1 - fewest / self.size


def _question(words: np.ndarray) -> np.ndarray:
    return words[: len(words) - len(words) // 4]


def _quotes(words: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """What counts as a quote of an item: its words or those of its question, and how many may be missing."""
    parts = [words] if len(words) else []
    if len(_question(words)) >= QUESTION_WORDS:
        parts.append(_question(words))
    return [(part, _changes(len(part))) for part in parts]


def _changes(size: int) -> int:
    return int((1 - OVERLAP) * size + 1e-9)


class _Item:
    def __init__(self, words: np.ndarray):
        question = _question(words)
        self.whole, self.question = _Part(words.tolist()), _Part(question.tolist())
        self.answer = _Part(words[len(question) :].tolist()) if len(question) < len(words) else self.whole

    def overlaps(self, passage: list[int]) -> tuple[float, float, float] | None:
        """Overlaps of the whole item, its question and its answer, or None when the passage doesn't quote it."""
        whole, question = self.whole.overlap(passage), self.question.overlap(passage)
        asked = question if self.question.size >= QUESTION_WORDS else 0.0
        return (whole, question, self.answer.overlap(passage)) if max(whole, asked) >= OVERLAP - 1e-9 else None


def leaks(text: Column, items: list[str]) -> Column:
    """Array of the items quoted in the whole text, each once, with its best passage's figures.

    ``item`` is the place in ``items``. A null text quotes nothing; items without words
    are never found.
    """
    words = item_words(items)
    parts = [range(first, min(first + INDEX_ITEMS, len(items))) for first in range(0, len(items), INDEX_ITEMS)]
    parts = [part for part in parts if any(len(words[i]) for i in part)]
    indexes = [(part[0], ItemIndex([words[i] for i in part], [_quotes(words[i]) for i in part])) for part in parts]
    # Words put into a quote make it longer than the item.
    longest = max(map(len, words), default=0)
    cell = max(1, longest + _changes(longest))

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        details: dict[int, _Item] = {}
        for chunk in text_chunks(texts):
            own = chunk.words()
            for first, index in indexes:
                for row, begin, end, terms, blocks in index.promising(own, cell):
                    hits = index.search(terms, blocks)
                    passage = own.hashes[begin:end].tolist() if hits else []
                    for place, score in hits:
                        item = first + int(index.order[place])
                        if item not in details:
                            details[item] = _Item(words[item])
                        overlaps = details[item].overlaps(passage)
                        if overlaps:
                            own_best = found[chunk.first + row]
                            own_best[item] = max(own_best.get(item, ()), (*overlaps, score))
        rows = [
            [
                {"item": item, "score": score, "question_overlap": question, "answer_overlap": answer}
                for item, (_, question, answer, score) in sorted(own.items())
            ]
            for own in found
        ]
        fields = [("item", pa.int32()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find.asNondeterministic()(F.lower(text))


def _item_batches(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[str], bool]]:
    """The test items in batches of about ``PASS_BYTES``, as (ids, texts, whether there are more batches than one).

    A batch is fetched when it is asked for.
    """
    items = benchmark.select(col(item_id).alias("id"), F.coalesce(col(text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    part = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    for k in range(passes):
        rows = items.where(part == k).orderBy("id", "text").collect()
        yield [r["id"] for r in rows], [r["text"] for r in rows], passes > 1


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """One row per document and test item it quotes: the ids, BM25 score and both overlaps.

    The item texts are read from the column ``text`` of ``benchmark``. Null and empty texts
    quote nothing and are never quoted, repeated rows are judged one by one, other columns
    are not read, and empty tables give no rows. Where the items need several passes, each
    pass is stored before the next items are fetched.
    """
    found = None
    for ids, texts, several in _item_batches(benchmark, item_id, "text"):
        quoted = docs.select(col(id).alias("doc_id"), F.explode(leaks(col(text), texts)).alias("leak"))
        kind = benchmark.schema[item_id].dataType
        number = F.element_at(F.lit(ids).cast(f"array<{kind.simpleString()}>"), F.col("leak.item") + 1)
        rows = quoted.select("doc_id", number.alias("item_id"), "leak.score", "leak.question_overlap", "leak.answer_overlap")
        rows = rows.checkpoint() if several else rows
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that quote no test item, with all their columns.

    Null and empty texts stay, and so does everything when ``benchmark`` is empty.
    """
    for _, texts, several in _item_batches(benchmark, "item_id", "text"):
        name = fresh_name(docs, "leaks")
        marked = docs.withColumn(name, F.size(leaks(col(text), texts)))
        docs = marked.where(col(name) == 0).drop(name)
        docs = docs.checkpoint() if several else docs
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Test items quoted in the documents.

    One row per document and item: doc_id, item_id, score (BM25 of the passage),
    question_overlap and answer_overlap (shares of their words found in order).
    """
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
