"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollboard.llm import fingerprints, packing, personal_data, quality_rules, repeated_passages
from tollboard.llm.components import Forest
from tollboard.llm.samples import lowest_hashes

KINDS = "doc_id long, text string, lang string, source string, n_chars long, host string, shard string"


def some_texts() -> list[str | None]:
    """Invented texts: prose, copies, near copies, repeats, very long, empty and null ones."""
    draw = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdklmt" for b in "aeiou" for c in ("n", "r", "st", "é")]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(n))

    texts: list[str | None] = [prose(draw.randint(60, 300)) for _ in range(30)]
    shared = prose(90)
    texts += [texts[0], texts[0], texts[1].replace(" ", "  ", 3), f"{prose(40)} {shared} {prose(30)}", f"{shared} {prose(60)}"]
    return [*texts, "ab " * 700, "x" * 2500, prose(20_000), "two words", "", " \n ", None]


@pytest.fixture(scope="module")
def texts():
    return some_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "one" if i % 3 else None, len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None, None)]
    return spark.createDataFrame(rows, KINDS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KINDS)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(docs, texts, empty):
    got = quality_rules.judge(docs)
    assert got.count() == len(texts) + 2
    rows = by_id(got)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(empty).count() == 0 and quality_rules.clean(empty).columns == empty.columns


def test_lines_that_a_host_repeats_are_removed(spark):
    draw = random.Random(8)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))

    menu, notice = "Home  About Contact", prose(80)
    rows = [(i, f"{prose(60)}\n{menu if i % 2 else menu.upper()}\n{prose(20)}", "en", "a", 1) for i in range(40)]
    rows += [(40, f"{notice}\n{prose(51)}", "en", "a", 1)] + [(41 + i, f"{prose(55)}\n{notice}", "en", "a", 1) for i in range(12)]
    rows += [(60 + i, "\n".join([rows[0][1], prose(1)]), "en", "b", 1) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = by_id(quality_rules.clean(table))
    assert all("home" not in kept[i].text.lower() and kept[i].n_chars == len(kept[i].text) for i in range(40))
    assert 40 not in kept  # most of its words stand in a line that others hold too
    assert len(kept) == 40 + 30 and all(kept[60 + i].text == rows[53 + i][1] for i in range(30))  # near copies prove nothing


def test_documents_that_are_mostly_a_notice_are_counted(spark):
    draw = random.Random(9)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))

    for notice in (prose(300) for _ in range(3)):
        rows = [(i, f"{prose(30)}\n{notice}", "a") for i in range(12)] + [(20 + i, f"{prose(40)}\n{prose(40)}", "a") for i in range(5)]
        kept = quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert sorted(r.doc_id for r in kept.collect()) == [20, 21, 22, 23, 24]


def test_fingerprint_groups(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_SIZE", 8)
    rows = by_id(fingerprints.group_by_fingerprint(docs))
    marks = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == marks
    labels = list(range(len(texts)))
    for _ in labels:
        labels = [min(labels[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3) for a in marks]
    assert [rows[i].component_id for i in range(len(texts))] == labels
    kept = fingerprints.keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(labels))
    assert kept.columns == docs.columns and fingerprints.group_by_fingerprint(empty).count() == 0


def test_vantage_point_search_finds_every_close_pair(monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 500)
    draw = np.random.default_rng(6)
    bits = draw.integers(0, 2**63, 400, dtype=np.uint64)
    bits = np.concatenate([bits, bits[:200] ^ (np.uint64(1) << draw.integers(0, 63, 200).astype(np.uint64)), bits[:90] ^ np.uint64(0b1111)])
    got = {(int(a), int(b)) for i, j in fingerprints.close_pairs(bits, bits, 3) for a, b in zip(i, j)}
    assert got == set(zip(*map(list, np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 3))))


@pytest.mark.parametrize("alike", [0, 0xFF00FF00FF00FF00])
def test_fingerprint_links_connect_all_close_pairs(spark, monkeypatch, alike):
    """Also where fingerprints begin every part alike, so that one cell of each part holds them all."""
    monkeypatch.setattr(fingerprints, "SHARD_SIZE", 40)
    draw = np.random.default_rng(3)
    bits = draw.integers(0, 2**64, 300, dtype=np.uint64)
    flips = (np.uint64(1) << draw.integers(0, 64, (300, 3)).astype(np.uint64)).T
    bits = np.unique(np.concatenate([bits, bits ^ flips[0], bits ^ flips[0] ^ flips[1] ^ flips[2]]) & np.uint64(2**64 - 1 - alike))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 3
    signed = bits.view(np.int64).tolist()
    links = fingerprints.link_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    place = {b: i for i, b in enumerate(signed)}
    groups = []
    for pairs in (zip(*np.nonzero(near)), [(place[r.a], place[r.b]) for r in links]):
        forest = Forest(len(bits))
        left, right = np.array(list(pairs)).T
        forest.join(left, right)
        forest.links()
        groups.append(forest.root.tolist())
    assert groups[0] == groups[1]


def test_samples_hold_the_lowest_hashes(spark):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("hash"))
    lowest = sorted((r.hash, r.id) for r in rows.collect())
    for n in (7, 100, 3000, 6000):
        assert [(r.hash, r.id) for r in lowest_hashes(rows, F.col("hash"), n).collect()] == lowest[:n]


@pytest.mark.parametrize("shared", [16_384, 3, 0])
def test_repeated_passages(docs, texts, empty, monkeypatch, shared):
    monkeypatch.setattr(repeated_passages, "SHARED", shared)
    monkeypatch.setattr(repeated_passages, "PART", 20)
    monkeypatch.setattr(repeated_passages, "RUN", 15)
    monkeypatch.setattr(repeated_passages, "BATCH", 6000)
    rows = by_id(repeated_passages.digest_repeats(docs))
    data = [(t or "").encode() for t in texts]
    starts = collections.Counter(d[i : i + 400] for d in [*data, data[3], data[4]] for i in range(len(d) - 399))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - 399):
            if starts[d[at : at + 400]] > 1:
                gone[at : at + 400] = True
        left = np.frombuffer(d, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert tuple(rows[i])[1:] == (len(d), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()), i
    cleaned = repeated_passages.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert by_id(cleaned)[0].text == "" and by_id(cleaned)[len(texts) - 1].text is None
    assert repeated_passages.digest_repeats(empty).count() == 0


def test_no_task_holds_all_suffixes_of_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARED", 20)
    merge_part = repeated_passages.merge_part

    def watched(length: int):
        def run(held):
            entries = sum(int(np.frombuffer(x, "<u4", 1)[0]) for x in held["run"])
            assert entries <= 200, "a task holds too many suffixes"
            return merge(held)

        merge = merge_part(length)
        return run

    monkeypatch.setattr(repeated_passages, "merge_part", watched)
    draw = random.Random(11)

    def letters(n: int) -> str:
        return "".join(draw.choices("abcdefgh ", k=n))

    line, twice = letters(120), letters(500)
    made = [letters(500) + line + letters(500) for _ in range(400)] + [letters(300) + twice + line + letters(90) for _ in range(2)]
    rows = by_id(repeated_passages.digest_repeats(spark.createDataFrame([*enumerate(made)], "doc_id long, text string")))
    assert [i for i in range(402) if rows[i].n_removed] == [400, 401] and rows[400].n_removed >= 620


def test_personal_data(spark, docs, texts, empty):
    tagger = personal_data.train_tagger(docs)
    codes, tags = personal_data.labelled_windows([t for t in texts if t], 400, seed=50)
    found, _ = tagger.decode(codes)
    assert (found == tags)[tags > 0].mean() > 0.9 and (found > 0)[tags == 0].mean() < 0.03
    # invented addresses and numbers; the last line holds none
    lines = [
        ("mail jo.b@mail.example.org, or a@b", "email:5:26"),
        ("é 10.0.0.255 and 10.0.0.256", "ip:2:12"),
        ("card 4111 1111 1111 1111 ok", "card:5:24"),
        ("ring +1 (234) 555-0100 now", "phone:5:22"),
        ("version 4.0 of 1999", ""),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(lines)] + [(9, None)], "doc_id long, text string")
    rows = by_id(personal_data.report(table, tagger))
    assert [rows[i].spans for i in range(5)] == [s for _, s in lines] and rows[9].spans == ""
    masked = by_id(personal_data.mask(table, tagger))
    assert masked[0].text == "mail <email>, or a@b" and masked[9].text is None
    assert personal_data.report(empty, tagger).count() == 0
    assert personal_data.pattern_spans("9" * 200_000 + "a" * 200_000) == []  # linear time


def test_tagged_spans_are_reconciled():
    tagged = [((0, 5, 0), 2.0), ((4, 9, 1), 3.0), ((9, 12, 2), 1.0), ((20, 25, 3), 9.0)]
    assert personal_data.reconcile([(22, 23, 1)], tagged) == [(4, 9, 1), (9, 12, 2), (22, 23, 1)]


def test_packing(docs, texts, empty):
    pieces = packing.pack_documents(docs, size=512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = collections.Counter()
    for doc_id, text in [*enumerate(texts), (3, texts[3]), (None, texts[4])]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), 512):
            part = ids[start : start + 512]
            expected[doc_id, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(ids)] += 1
    assert collections.Counter(tuple(p)[:5] for p in pieces) == expected
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 512
    total = sum(p.length for p in pieces)
    assert len(sequences) <= 1.1 * total / 512 + 2
    assert packing.pack_documents(empty).count() == 0


def test_added_tokens_in_a_text_are_encoded_as_such(spark):
    # invented texts that hold the tokenizer's own marks
    texts = ["one <|endoftext|> two", "one<|startoftext|>two <|endoftext|>", "One <|ENDOFTEXT|> two", "a <|endoftext b|>", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = by_id(packing.pack_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (rows[i].length, rows[i].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text


def test_patterns_reach_the_lower_bound():
    places = packing.plan_sequences({5: 300, 3: 200, 2: 400}, 10)
    used = max(f + -(-n // e) for b, f_, e_ in places.values() for n, f, e in [(0, max(f_), 1)]) + 1
    assert used <= (5 * 300 + 3 * 200 + 2 * 400) / 10 + 3


def test_stages_keep_columns_and_clean_documents(spark, docs, empty):
    import corpus_pipeline

    for table in (docs, empty):
        kept = table
        for name, stage in corpus_pipeline.STAGES[:3]:
            kept = stage(spark, kept, "")
            assert kept.columns == docs.columns, name
        assert (kept.count() > 20) == (table is docs)
