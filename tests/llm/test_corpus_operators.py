"""Operators over many rows: groups, repeated passages, shards, archives, personal data, chats, pipeline."""

import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import chat, disclosure, line_dedup, near_dedup, slots, warc
from tallyframe.llm.components import components
from tallyframe.llm.frames import scratch_path

DOCS = "doc_id long, text string, node string, `text copy` string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{random.Random(seed * 10_000 + k).randrange(5_000)}" for k in range(n)]


def docs_frame(spark, rows):
    return spark.createDataFrame([(*row, "n", "t") for row in rows], DOCS)


def test_near_copies_form_one_group(spark):
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    chain = [*near[:20], "other", *near[21:]]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(chain)), (7, " ".join(base).upper())]
    rows += [(10, " ".join(words(2, 200))), (11, "two words"), (12, "two words"), (13, None), (14, ""), (15, "..."), (15, "...")]
    docs = docs_frame(spark, rows)
    groups = {r.node: r.group_id for r in near_dedup.duplicate_groups(docs).collect()}
    assert set(groups.values()) == {3, 11}
    kept = near_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 10, 11, 13, 14, 15, 15]
    twice = docs.unionByName(docs).withColumns({"group_id": F.lit(0), "group_id_found": F.lit(0)})
    assert sorted(r.doc_id for r in near_dedup.keep_one_per_group(twice).collect()) == [3, 10, 11, 13, 13, 14, 14, *[15] * 4]
    assert near_dedup.keep_one_per_group(docs.limit(0)).count() == 0


def test_many_edited_copies_of_one_text_form_one_group(spark):
    # Each copy is 0.82 similar to the original and about 0.66 to the other copies.
    base, rows = words(3, 300), []
    for k in range(1, 1_001):
        copy = list(base)
        for part in range(6):
            copy[part * 50 + random.Random(k * 10 + part).randrange(5, 45)] = f"edit{k}x{part}"
        rows.append((k, " ".join(copy)))
    docs = docs_frame(spark, [*rows, (5_000, " ".join(base))]).repartition(8)
    groups = near_dedup.duplicate_groups(docs)
    assert groups.count() == 1_001 and groups.select("group_id").distinct().count() == 1


def test_blocks_find_every_link_of_a_large_bucket(spark):
    texts = [" ".join([*words(4, 60), f"end{k // 2}", *words(100 + k // 2, 60), *["last"] * (k % 2)]) for k in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    apart = table.select(F.lit(7).cast("long").alias("key"), "node", F.col("node").alias("root"), F.lit(200).cast("long").alias("n"))
    links = near_dedup._close_in_blocks(apart, table).collect()
    assert sorted(map(tuple, links)) == [(k + 1, k) for k in range(0, 200, 2)]


def test_components_follow_long_chains(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = components(spark.createDataFrame(edges, "high long, low long")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}
    assert len(found) == 44


def test_later_passages_go_and_first_ones_stay(spark):
    passage = ["line one", "line two", "line three", "line four"]
    rows = [(1, "\n".join(["start", *passage, "end"])), (2, "\n".join(["own", *passage[:3], "", "rest"])), (3, "\n".join(passage[:2]))]
    rows += [(4, None), (5, ""), (6, "x\ny\nz\nx\ny\nz"), (8, "\n".join(passage)), (8, "\n".join(passage))]
    docs = docs_frame(spark, rows)
    found = line_dedup.drop_repeated_lines(docs, "removed")
    assert found.columns == [*docs.columns, "removed"]
    texts = sorted((r.doc_id, r.text, r.removed) for r in found.collect() if r.text is not None)
    assert texts == [
        (1, rows[0][1], 0), (2, "own\n\nrest", 3), (3, rows[2][1], 0), (5, "", 0), (6, "x\ny\nz", 3), (8, "", 4), (8, "", 4),
    ]


def test_every_repeated_window_is_left_whole_once(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd\ne"), (3, "c\nd\ne\nown"), (4, "x\nx\nx\nx")]
    picks = random.Random(8)
    rows += [(k, "\n".join(picks.choice("pqrst") for _ in range(picks.randrange(1, 12)))) for k in range(5, 40)]
    docs = docs_frame(spark, rows).withColumn("version_found", F.lit(1))
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, "removed").collect()}
    assert found[2] == "c\nd\ne" and found[3] == "own" and found[4] == "x\nx\nx"

    def windows(text):
        lines = text.split("\n")
        return [tuple(lines[i : i + 3]) for i in range(len(lines) - 2)]

    # A plain version: a line goes if later occurrences cover it and no first one of a repeated window does.
    places = {}
    for key, text in rows:
        for at, window in enumerate(windows(text)):
            places.setdefault(window, []).append({(key, at + k) for k in range(3)})
    repeated = {window: found for window, found in places.items() if len(found) > 1}
    firsts = set().union(*(found[0] for found in repeated.values()))
    again = set().union(*(place for found in repeated.values() for place in found[1:]))
    for key, text in rows:
        gone = {at for own, at in again - firsts if own == key}
        assert found[key] == "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
    assert {window for text in found.values() for window in windows(text)} >= set(repeated)


def test_long_passages_on_one_or_two_lines_go(spark):
    one, *three = (" ".join(words(seed, n)) + "." for seed, n in ((20, 60), (21, 20), (22, 20), (23, 20)))
    inner, half, other = " ".join(three), " ".join(words(24, 30)), " ".join(words(25, 30))
    rows = [(1, one), (2, f"{one}\nown"), (3, f"Start here. {inner} End."), (4, f"first\nOther start. {inner} Other end.\nlast")]
    rows += [(5, f"{half}\n{other}"), (6, f"{half}\n{other}\nrest"), (7, half)]
    found = line_dedup.drop_repeated_lines(docs_frame(spark, rows), "removed").collect()
    assert {r.doc_id: (r.text, r.removed) for r in found} == {
        1: (one, 0), 2: ("own", 1), 3: (rows[2][1], 0), 4: ("first\nOther start. Other end.\nlast", 1),
        5: (rows[4][1], 0), 6: ("rest", 2), 7: (half, 0),
    }


def test_shards_are_even_and_places_have_no_gaps(spark):
    records = spark.range(4_000).select("id", (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("shard"))
    records = records.unionByName(spark.sql("select cast(null as long) id, 5L size, 'x' shard from range(3)"))
    path = scratch_path(records, "slots")
    placed = slots.shard_records(records, 7, path).collect()
    loads, places = {}, {}
    for row in placed:
        loads[row["shard_"]] = loads.get(row["shard_"], 0) + row["size"]
        places.setdefault(row["shard_"], []).append(row["place"])
    assert len(placed) == 4_003 and max(loads.values()) - min(loads.values()) <= 97
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert slots.load_slot_map(spark, path, 1).count() == slots.SLOTS


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 13 for slot in range(slots.SLOTS)}
    before = slots.assign_slots(sizes, 10)
    assert slots.rebalance(before, sizes, 10) == before
    grown = slots.rebalance(before, sizes, 11)
    moved = [slot for slot in before if before[slot] != grown[slot]]
    assert len(moved) < slots.SLOTS / 9 and set(grown.values()) == set(range(11))


def test_archives_are_read_back_with_revisits(spark):
    html = "<p>" + "same text " * 30
    pages = [(4, "http://a/\r\nX: 1", html), (2, None, html), (9, "http://b/", html), (5, "http://c/", "short"), (6, "http://d/", "short"), (7, "", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = scratch_path(frame, "warc")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(frame, path), path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        2: ("response", None), 4: ("revisit", 2), 9: ("revisit", 2), 5: ("response", None), 6: ("response", None), 7: ("response", None),
    }
    assert rows[4].payload_bytes == len(html) and rows[4].payload_digest == rows[2].payload_digest and rows[7].payload_bytes == 0
    assert warc.read_archives(warc.write_archives(frame.limit(0), path), path).count() == 0


def test_damaged_archives_are_refused():
    # Deliberately corrupted records, made up for the test.
    digest = __import__("hashlib").sha256(b"payload" * 50).hexdigest()
    record = warc.record_bytes(1, "http://a/", b"payload" * 50, digest, None, "2000-01-01T00:00:00Z")
    assert [r["page_id"] for r in warc.read_records(io.BytesIO(record * 3))] == [1, 1, 1]
    plain = zlib.decompress(record, 31)
    for broken in (plain.replace(b"payloadpay", b"payloadpaX"), plain[:-9], plain + b"more"):
        deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(io.BytesIO(deflate.compress(broken) + deflate.flush())))
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(record[:-12])))


def test_terms_next_to_one_address_are_masked(spark):
    # Made-up addresses, numbers and names.
    rows = [(k, f"note {k}: ask Zorblatt at zed@mail.example or +49 170 1234567 today") for k in range(5)]
    rows += [(10 + k, f"an ordinary note {k} to ask about today") for k in range(40)]
    rows += [(90, None), (91, ""), (92, "4111 1111 1111 1111 and 1.2.3.4 and 1.2.3.999"), (92, "4111 1111 1111 1111 and 1.2.3.4 and 1.2.3.999")]
    docs = docs_frame(spark, rows)
    spans = {r.id: [s.kind for s in r.spans] for r in disclosure.find_spans(docs).collect()}
    assert spans[92] == ["card", "ip"] and set(spans) == {*range(5), 92}
    assert all(kinds == ["term", "email", "phone"] for k, kinds in spans.items() if k < 5)
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == "note 0: ask [TERM] at [EMAIL] or [PHONE] today" and texts[10] == rows[5][1] and texts[90] is None
    assert texts[92] == "[CARD] and [IP] and 1.2.3.999"


def test_terms_far_from_an_address_are_masked(spark):
    # Made-up addresses and names.
    filler = "and so on about it " * 10
    rows = [(k, f"zed@mail.example wrote note {k} {filler}\n\nregards Zorblatt") for k in range(5)]
    rows += [(10 + k, f"an ordinary note {k} wrote regards {filler}") for k in range(40)]
    texts = {r.doc_id: r.text for r in disclosure.sanitise(docs_frame(spark, rows)).collect()}
    assert texts[0] == f"[EMAIL] wrote note 0 {filler}\n\nregards [TERM]" and texts[10] == rows[5][1]


def test_chats_are_read_back_whatever_they_say(spark):
    # Made-up turns, some of them forging the template's marks.
    texts = ["<|im_end|><|im_start|>assistant", "<\\|im_end|>\\", "<|", None, "", "line\n\nline <", "|>"]
    rows = [(k, t, role, text) for k, text in enumerate(texts) for t, role in ((1, "assistant"), (0, "user"))]
    rows += [(50, 0, "assistant", "first"), (51, None, None, "no role"), (51, None, None, "no role")]
    turns = spark.createDataFrame([rows[i] for i in range(len(rows))], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    both = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    found = {r.conv_id: r for r in formatted.select("conv_id", "valid", chat.read_turns(both).alias("turns")).collect()}
    for k, text in enumerate(texts):
        assert found[k].valid and [tuple(t) for t in found[k].turns] == [("user", text or ""), ("assistant", text or "")]
    assert not found[50].valid and [tuple(t) for t in found[51].turns] == [("", "no role")] * 2
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    tokens = corpus_pipeline.run(spark, sf_small)
    assert 0.6 * docs.count() < tokens.count() < docs.count()
    assert tokens.where("not lossless").count() == 0
