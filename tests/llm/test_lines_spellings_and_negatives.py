"""Shared lines, spelling variants and hard negatives against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tollboard.llm import hard_negatives, line_dedup, spelling_variants

SPACE = " \t\n\x0b\x0c\r"


def test_shared_lines_stay_in_one_document(spark):
    draw = random.Random(7)
    stock = ["A line that many share", "a LINE that many share\r", "\x0b Élan of the évening ", "élan of the évening", "short", "", "  ", "x" * 10, "x" * 9]
    texts: list[str | None] = ["\n".join(draw.choice([*stock, f"only here {i} {j}"]) for j in range(draw.randint(0, 12))) for i in range(60)]
    texts += [None, "", "\n", "\n".join(["Again and again", f"own {draw.random()}"] * 3000), "Again and again", "a\n\nAgain and again\n"]
    rows = [(i * 7 % 100, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "Again and again\nmine alone", "", 1), (0, texts[0], "clash", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int").repartition(3)

    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders: dict[str, set] = {}
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    want = []
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        first = {k: min(x for x in ids if x is not None) for k, ids in holders.items() if len(ids) > 1}
        left = [line for line in lines if first.get(key(line), i) == i]
        want.append((i, t if t is None else "\n".join(left), len(lines), len(lines) - len(left)))
    got = line_dedup.drop_shared_lines(table)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(map(str, ((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()))) == sorted(map(str, want))
    assert line_dedup.drop_shared_lines(table.limit(0)).count() == 0


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return near - {word}


def test_spelling_variants(spark):
    draw = random.Random(5)
    letters = "abé"
    stock = ["".join(draw.choice(letters) for _ in range(draw.randint(6, 9))) for _ in range(900)]
    words = [w for w in stock for _ in range(int(4 * draw.paretovariate(0.6)) % 3000)]
    draw.shuffle(words)
    texts = [" ".join(w.upper().replace("É", "é") if draw.random() < 0.2 else w for w in words[i::50]) + draw.choice([".", "1", " É", "\n"]) for i in range(50)]
    rows = [(t, 1) for t in [*texts, texts[0], None, "", "short words", "x" * 5000]]
    table = spark.createDataFrame(rows, "text string, n int").repartition(4)
    counts = Counter(w for t, _ in rows for w in re.findall("[a-zà-ÿÀ-ß]{6,}", "".join(c.lower() if c.isascii() else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    want = [(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()]
    assert len(want) > 200 and sum(r != f for _, f, r, *_ in want if f) > 5
    got = spelling_variants.group_spellings(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 30)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 10))
    vectors = [(centres[i % 12] + draw.normal(size=10)) / 8 for i in range(600)] + [centres[3] / 8] * 20 + [np.zeros(10)] * 2
    rows = [(i, [float(x) for x in v], int(draw.integers(4)) if i % 50 else 4 + i // 300, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] + [1.0] * 9, [None] + [1.0] * 9, [float("inf")] * 10, [1.0] * 5]
    rows += [(1000 + 10 * i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x"), (None, rows[0][1], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string").repartition(5)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, *_ in rows[: len(vectors)]}
    label = {i: k for i, _, k, _ in rows[: len(vectors)]}
    want = []
    for a in range(0, len(vectors), 10):
        scores = {i: int(whole[a] @ v) for i, v in whole.items() if i != a}
        for p in sorted((i for i in scores if label[i] == label[a]), key=lambda i: (-scores[i], i))[:5]:
            fit = [i for i in scores if label[i] != label[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(sorted(fit, key=lambda i: (-scores[i], i))[:10], 1)]
    got = hard_negatives.mine_hard_negatives(table, every=10)
    assert len(want) > 2000 and sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_cells_come_by_falling_bound_and_certify_the_result():
    draw = np.random.default_rng(1)
    vectors = np.round(20 * draw.normal(size=(12, 16))[draw.integers(12, size=4000)] + draw.normal(size=(4000, 16)))
    index = hard_negatives.MultiIndex(vectors, (hard_negatives.fit_codes(vectors[:, :8]), hard_negatives.fit_codes(vectors[:, 8:])))
    for query in vectors[:20]:
        cells = list(index.visit(query))
        assert len(cells) == 64 and sum(end - start for _, start, end in cells) == 4000
        assert all(a[0] >= b[0] for a, b in zip(cells, cells[1:]))
        assert all((index.vectors[start:end] @ query <= bound + 1e-6).all() for bound, start, end in cells)
        places, scores = index.search(query, np.ones(4000, bool), [(-np.inf, np.inf)], 5)
        assert np.sort(scores)[-5:].tolist() == np.sort(vectors @ query)[-5:].tolist() and len(places) < 4000
