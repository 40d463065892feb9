"""Alignment of two tokenizers against a plain Python version, and the perfect hash behind its counts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import token_alignment
from tallyframe.llm.perfect_hash import PerfectHash, hash_slice, slice_of

# Made-up texts; some hold what a tokenizer does not give back, or the strings of special tokens.
TEXTS = [
    None, "", " ", "a", "Plain words, plainly aligned.", "Plain words, again aligned  twice", "<|endoftext|> and <s> are text",
    "keeps▁no mark", "Ünï çödé 漢字 🙂\n\n\tx", "nul \0 inside", "word " * 3_000, "x" * 5_000, " " * 2_000, "a", "a", " lead", "  two  spaces \n and lines\n ", "end ", "a\u00a0 b\x1f c \u3000 d", "good words and▁bad ones",
]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    aligned = []
    for text in texts:
        wanted = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or any(b"".join(t for _, t in side) != wanted for side in (a, b)):
            aligned.append(([], [], [], []))
            continue
        places = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            places.append([(i, end - len(t), end) for (i, t), end in zip(side, ends, strict=True)])
        links = [(i, j) for i, start, end in places[0] for j, first, last in places[1] if start < last and first < end]
        common = sorted({p[2] for p in places[0]} & {p[2] for p in places[1]})
        groups = [[[str(i) for i, _, end in side if low < end <= high] for side in places] for low, high in zip([0, *common], common, strict=False)]
        aligned.append((a, b, links, groups))
    counts = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for a, b, links, groups in aligned:
        written = ";".join("|".join(map(",".join, group)) for group in groups)
        figures = len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)
        yield *figures, hashlib.sha256(written.encode()).hexdigest() if a else ""


@pytest.mark.parametrize("table_pairs", [30_000_000, 100])
def test_alignment_matches_a_plain_version(spark, monkeypatch, table_pairs):
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table_pairs)
    monkeypatch.setattr(token_alignment, "FAN", 2)
    texts = [t if t is None or len(t) < 4_000 else t[:4_000] for t in TEXTS]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, found int").repartition(5)
    tokenizers = token_alignment.Tokenizers.read(os.environ["TOKENIZER_DIR"])
    found = token_alignment.align_texts(docs, tokenizers, "aligned")
    assert found.columns == [*docs.columns, "aligned"]
    digest = F.when(F.col("aligned.n_a") > 0, F.sha2(F.col("aligned.groups").cast("binary"), 256)).otherwise("")
    rows = found.select("doc_id", *(f"aligned.{n}" for n in token_alignment.FIGURES), digest).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(plain_alignment(texts))
    empty = token_alignment.align_texts(docs.limit(0), tokenizers, "aligned")
    assert empty.count() == 0


def test_very_long_runs_are_encoded_whole():
    tokenizers = token_alignment.Tokenizers.read(os.environ["TOKENIZER_DIR"])
    for text in (" " * 300_000 + "x", "\n" * 300_000, "x" * 300_000):
        found = tokenizers.align([text])
        assert tokenizers.a[1].joined(found.a).tobytes() == b" " + text.encode() == tokenizers.b[1].joined(found.b).tobytes()


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 31, 50_000))
    own = slice_of(keys, 7)
    parts = [hash_slice(keys[own == n]) for n in range(7)]
    known = PerfectHash(np.array([sizes for sizes, _ in parts]), np.concatenate([bits for _, bits in parts]))
    places = known.places(keys)
    assert len(known) == len(keys) and sorted(places.tolist()) == list(range(len(keys)))
    bounds = known.slice_bounds()
    assert ((bounds[own] <= places) & (places < bounds[own + 1])).all()
    with pytest.raises(ValueError):
        hash_slice(np.array([5, 5]))
