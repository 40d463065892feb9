"""Per-text operators against plain Python on small rows: odd texts, nulls, repeats and clashing columns."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyframe.llm import bag_minhash, byte_bpe, decontaminate, item_index, quality, toxicity
from tallyframe.llm.wordhash import text_chunks

ODD = [None, "", " \n\t", "a", "a b c a b c a b c", "x\n x\nx\n\nx", "Ünï çödé #$% 漢字 🙂", "word " * 3000, "é" * 70_000]


def texts_frame(spark, texts):
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, `n.words` string")


def test_quality_measures_match_plain_python(spark):
    docs = texts_frame(spark, [*ODD, *ODD])
    order = quality.cascade_order(docs)
    assert sorted(order) == sorted(quality.RULES)
    found = docs.select("doc_id", quality.judge(F.col("text"), order).alias("v")).select("doc_id", "v.*").collect()
    for row in found:
        text = [*ODD, *ODD][row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[name] for name in quality.MEASURES) == wanted


def test_cascade_order_never_changes_the_verdict(spark):
    docs = texts_frame(spark, [*ODD, " ".join(f"plain{k}" for k in range(80))])
    names = list(quality.RULES)
    kept = [
        [r.kept for r in docs.select("doc_id", quality.judge(F.col("text"), order).alias("v")).orderBy("doc_id").select("v.kept").collect()]
        for order in (names, names[::-1])
    ]
    assert kept[0] == kept[1] and kept[0] == [False] * len(ODD) + [True]


def test_byte_bpe_matches_the_tokenizer_library(spark):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    vocabulary = byte_bpe._RankFile(ranks, byte_bpe.PATTERN).vocabulary
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = byte_bpe.token_digests(texts_frame(spark, ODD), ranks).collect()
    assert len(found) == len(ODD)
    for row in found:
        text = ODD[row.doc_id] or ""
        ids = np.array(peer.encode_ordinary(text), dtype="<u4")
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    twice = texts_frame(spark, ODD).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    twice = twice.select("doc_id", byte_bpe.decode(F.col("ids"), ranks).alias("text")).collect()
    assert {r.doc_id: r.text.decode() for r in twice} == {k: t or "" for k, t in enumerate(ODD)}
    assert byte_bpe.round_trip(texts_frame(spark, ODD), ranks).where("lossless").count() == len(ODD)


def test_weighted_signatures_estimate_similarity_without_bias():
    random = np.random.default_rng(5)
    left, right, true = [], [], []
    for _ in range(150):
        a, b = (random.integers(0, 9, 40), random.integers(0, 9, 40))
        b = np.where(random.random(40) < 0.7, a, b)
        left.append(a)
        right.append(b)
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    ids = np.arange(1, 41, dtype=np.uint64) * np.uint64(7919)

    def signed(bags):
        rows = np.repeat(np.arange(len(bags)), 40)
        counts = np.concatenate(bags)
        keep = counts > 0
        return bag_minhash.signatures(rows[keep], np.tile(ids, len(bags))[keep], counts[keep], len(bags))

    found = (signed(left) == signed(right)).mean(axis=1)
    assert abs((found - true).mean()) < 0.01 and np.abs(found - true).max() < 0.15


def test_block_max_search_equals_scoring_everything():
    random = np.random.default_rng(3)
    vocabulary = [f"t{k}" for k in range(120)]
    items = [" ".join(random.choice(vocabulary, random.integers(0, 25))) for _ in range(41)]
    words = item_index.item_words(items)
    index = item_index.ItemIndex(words, [[(own, len(own) // 5)] if len(own) else [] for own in words])
    for _ in range(200):
        terms = np.unique(random.integers(0, len(index.terms), 40))
        scores = np.zeros(len(items))
        for term in terms:
            own = slice(index.post_starts[term], index.post_starts[term + 1])
            scores[index.post_items[own]] += index.post_scores[own]
        assert {i for i, _ in index.search(terms)} == set(np.flatnonzero(scores >= index.targets - 1e-9))


def test_quoted_items_are_found_wherever_they_stand(spark):
    items = [" ".join(f"q{k}w{j}" for j in range(12 + 7 * k)) for k in range(6)]
    filler = " ".join(f"common{j}" for j in range(90))
    texts = [f"{filler} {items[3].upper()}, {filler}", items[0], filler, None, "", " ".join(items[5].split()[:15]), f"{items[1]}\n{items[2]}"]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(texts_frame(spark, texts), benchmark).collect()}
    assert found == {(0, 3), (1, 0), (6, 1), (6, 2)}
    docs = texts_frame(spark, texts)
    kept = decontaminate.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def fewest_changes(part: list[str], passage: list[str]) -> int:
    """Changes that turn the part into some run of the passage, by the plain table of all prefixes."""
    row = [0] * (len(passage) + 1)
    for i, word in enumerate(part, 1):
        new = [i]
        for j, other in enumerate(passage, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def made_up_quotes(picks: random.Random) -> tuple[list[str], list[str]]:
    vocabulary = [f"w{int(picks.paretovariate(0.6)) % 400}" for _ in range(3_000)]
    items = [picks.choices(vocabulary, k=size) for size in (1, 4, 9, 14, 20, 20, 20, 37, 59, 59, 30, 30)]
    texts = []
    for k in range(160):
        quote = list(items[k % len(items)])
        if k % 3 == 0:
            quote = quote[: len(quote) - len(quote) // 4]
        for _ in range(picks.randrange(1 + len(quote) // 3)):
            at = picks.randrange(len(quote))
            quote[at : at + picks.choice([0, 1, 1])] = picks.choice([[], ["new"], [picks.choice(vocabulary)]])
            quote = quote or ["new"]
        texts.append(" ".join(picks.choices(vocabulary, k=picks.randrange(150)) + quote + picks.choices(vocabulary, k=picks.randrange(150))))
    return [" ".join(words) for words in items], texts


def test_a_smaller_table_finds_the_same_passages(monkeypatch):
    items, texts = made_up_quotes(random.Random(6))
    words = item_index.item_words(items)
    index = item_index.ItemIndex(words, [[(own, len(own) // 5)] for own in words])
    (chunk,) = text_chunks(pa.array(texts))

    def passages() -> list[tuple]:
        return [(*place, terms.tolist(), blocks) for *place, terms, blocks in index.promising(chunk.words(), 70)]

    whole = passages()
    for _, _, _, terms, blocks in whole:
        assert index.search(np.array(terms), blocks) == index.search(np.array(terms))
    for entries in (1, 7, 50, 200):
        monkeypatch.setattr(item_index, "TABLE_ENTRIES", entries)
        assert passages() == whole and len(whole) > 100


def test_edited_quotes_equal_comparing_every_text_with_every_item(spark):
    items, texts = made_up_quotes(random.Random(4))
    find = decontaminate.leaks(F.col("text"), items)
    found = texts_frame(spark, texts).select("doc_id", F.inline(find)).collect()
    expected = {}
    for doc, text in enumerate(texts):
        for item, words in enumerate(map(str.split, items)):
            question = words[: len(words) - len(words) // 4]
            whole, asked = (1 - fewest_changes(part, text.split()) / len(part) for part in (words, question))
            if whole >= 0.8 - 1e-9 or (len(question) >= 8 and asked >= 0.8 - 1e-9):
                expected[doc, item] = asked
    assert {(r.doc_id, r.item) for r in found} == set(expected) and len(expected) > 100
    assert all(r.question_overlap <= expected[r.doc_id, r.item] + 1e-9 for r in found)


def test_one_changed_word_or_a_whole_question_is_a_quote(spark):
    item = [f"q{k}" for k in range(20)]
    edited = [" ".join(["before", *item[:k], "other", *item[k + 1 :], "after"]) for k in range(20)]
    texts = [*edited, " ".join(item[:15]), " ".join(item[15:]), " ".join(item[::-1]), " ".join(item[:8] + ["x"] * 12 + item[8:])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id for r in decontaminate.find_leaks(texts_frame(spark, texts), benchmark).collect()}
    assert found == set(range(21))


def test_many_items_are_taken_in_passes(spark, monkeypatch):
    items = [" ".join(f"q{k}w{j}" for j in range(20)) for k in range(12)]
    texts = [*items[:5], "nothing here", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 300)
    docs = texts_frame(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(k, k) for k in range(5)}
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, benchmark).collect()} == {5, 6}


def test_toxicity_learns_words_and_scores_odd_texts(spark):
    # Made-up labels: texts that hold "grumblefoot" are marked.
    rows = [(k, f"a plain text number {k} with words" + " grumblefoot" * (k % 3 == 0), int(k % 3 == 0)) for k in range(600)]
    rows += [(600, None, 0), (601, "", 0), (602, "no label", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    found = texts_frame(spark, ["what a grumblefoot you are", "what a text", None, ""])
    scores = [r.s for r in found.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]
    empty = toxicity.train(labelled.limit(0))
    assert toxicity.ToxicityModel(empty.positions, empty.weights, empty.intercept).margins(pa.array(["x"])).tolist() == [0.0]


@pytest.mark.parametrize("limit", [1, 10, 1 << 20])
def test_word_hashes_do_not_depend_on_chunks(limit):
    texts = pa.array(["one two one", None, "", "two", " one\n"])
    hashes = [w for c in text_chunks(texts, limit) for w in np.split(*(lambda x: (x.hashes, x.bounds[1:-1]))(c.words()))]
    assert [len(h) for h in hashes] == [3, 0, 0, 1, 1]
    assert hashes[0][0] == hashes[0][2] == hashes[4][0] != hashes[0][1] == hashes[3][0]
