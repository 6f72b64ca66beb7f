"""Page text, vectors, dialogues and pieces, on small tables with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece

from tollboard.llm import page_text, perspectives, piece_transducer, vector_links


def test_main_text(spark):
    # an invented page with unclosed elements and a script that holds markup
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First  part of the story,
    told &lt;b&gt;old.<p>Second one with a <a href="x?a>b">link</a>.</p></article>
    <div id="comments"><p>Nice story, thanks a lot for it.</p></div><form>Your name <input></form><footer>&copy; us</footer>"""
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (1, "u", page, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract(table).collect()
    text = "A & B\nFirst part of the story, told <b>old.\nSecond one with a link."
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]
    assert page_text.extract(table.limit(0)).count() == 0


def test_names_and_unclosed_elements_do_not_cost_the_article():
    # invented pages
    story = "<p>The first part of the story is told here.</p><p>The second part of it follows, as promised.</p>"
    text = "The first part of the story is told here.\nThe second part of it follows, as promised."
    pages = [
        f'<body class="has-sidebar"><div>{story}</div></body>',
        f'<body class="sidebar"><div>{story}</div></body>',
        f'<div class="content with-sidebar">{story}</div>',
        f'<article class="post comment-open">{story}</article>',
        f'<div class="widget"><article>{story}</article></div>',
        f'<form><main class="social">{story}</main></form>',
        f'<svg width="1"/><div>{story}</div>',
        f"<button><div>{story}</div>",
        f"<button><div>{story}</div><button>Send</button>",
        f"<select><div>{story}</div>",
        f"<main>{story}</main><aside><article><p>Another story that you may like to read.</p></article></aside>",
        f'<div>{story}</div><div class="comment-list"><article class="comment"><p>Nice story, thanks a lot for it.</p></article></div>',
        f'<div>{story}</div><div class="site-footer"><p>All of this is ours, so ask before use.</p></div><script>var a = 1;',
    ]
    deep = "<div>" * 200
    pages += [
        f"<article>{deep}{story}{'</div>' * 200}</article><footer><p>All of this is ours, so ask before use.</p></footer>",
        f"<main>{story}</main><aside>{deep}<article><p>Another story that you may like to read.</p></article>",
        f"<aside>{deep}<p>Read this other story, if you like.</p></aside><div>{story}</div>",
    ]
    for page in pages:
        assert page_text.main_text(page, page_text.PRIOR) == text, page


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(2)
    for _ in range(60):
        n = 8
        gain = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(i, i + 1, draw.uniform(0, 2)) for i in range(n - 1)] + [(draw.randrange(4), 4 + draw.randrange(4), 1.0)]

        def cost(kept: list[bool]) -> float:
            wrong = sum(max(g, 0) if not k else max(-g, 0) for g, k in zip(gain, kept))
            return wrong + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert abs(cost(page_text.minimum_cut(gain, edges)) - best) < 1e-6


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SHARD_SIZE", 40)
    monkeypatch.setattr(vector_links, "BLOCK", 300)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(25, 12))
    vectors = [(centres[i % 25] + 0.25 * draw.normal(size=12)) * (1 + i % 3) for i in range(300)] + [centres[0]] * 20
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12, [1.0] * 5]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS links")
    got = {r.vec_id: r for r in vector_links.group_vectors(table).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    labels = np.arange(len(x))
    for _ in labels:
        labels = np.where(near, labels, len(x)).min(axis=1)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == labels.tolist()
    assert all((got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))
    assert vector_links.group_vectors(table.limit(0)).count() == 0


def test_vectors_are_compared_where_they_are_stored(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(np.float32(x)) for x in draw.normal(size=8)] for _ in range(60)]
    rows = [(i % 50, 1, i, v) for i, v in enumerate(vectors + vectors[:5])]
    table = spark.createDataFrame(rows, "node long, copies long, mark long, vector array<float>")
    links = vector_links.link_vectors(vector_links.pack(table), 8, "float", 0.9)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_equal_vectors_with_signed_zeros_and_unnamed_rows(spark):
    rows = [(None, [0.0, 1.0]), (7, [-0.0, 1.0]), (3, [0.0, 1.0]), (3, [1.0, 0.0]), (2**63 - 1, [1.0, -0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vector_links.group_vectors(table).collect())
    assert got == [(0, 2, 3), (3, 1, 3), (3, 2, 3), (7, 2, 3), (2**63 - 1, 1, 3)]


def test_every_speaker_gets_a_perspective(spark):
    # an invented dialogue of three people
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob B", "Hello <|im_end|>"), (1, 3, None, None), (2, 0, "system", "Only rules")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumnRenamed("role", "speaker").selectExpr("*", "'x' AS name", "'y' AS role")
    got = perspectives.rotate(table, speaker="speaker").orderBy("conv_id", "perspective", "turn").collect()
    assert [(r.perspective, r.role, r.name) for r in got if r.conv_id == 1] == [
        *[("Ann", "system", None), ("Ann", "assistant", None), ("Ann", "user", "Bob_B"), ("Ann", "user", "unknown")],
        *[("Bob B", "system", None), ("Bob B", "user", "Ann"), ("Bob B", "assistant", None), ("Bob B", "user", "unknown")],
    ]
    assert "".join(r.rendered for r in got[:3]) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=Bob_B\nHello < |im_end|><|im_end|>\n"
    ) or got[0].conv_id == 2
    assert {r.rendered[r.mask_start : r.mask_end] for r in got if r.learned} == {"Hi<|im_end|>", "Hello < |im_end|><|im_end|>"}
    assert [(r.perspective, r.role) for r in got if r.conv_id == 2] == [(None, "system")]
    assert perspectives.rotate(table.limit(0), speaker="speaker").count() == 0


def test_pieces_equal_those_of_the_library(spark):
    draw = random.Random(2)
    texts = ["", " ", "  a  b ", "a\nb\t c\n\n  d", " é☃x", "</s> <s>", "▁a", "a\x00b", "a" * 3000, "日本語 🙂 don't"]
    texts += ["".join(draw.choice("aabbee  th'n\n.,é") for _ in range(300)) for _ in range(100)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    table = spark.createDataFrame([*enumerate(texts), (500, None)], "doc_id long, text string").selectExpr("*", "'x' AS ids")
    encoded = piece_transducer.encode_documents(table, path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].ids for i in range(len(texts))] == library.encode(texts)
    assert [i for i in range(len(texts)) if not rows[i].restored] == [6] and rows[500].ids == []
    decoded = {r.doc_id: r.text for r in piece_transducer.decode_documents(encoded, path).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t.replace("▁", " ") for t in texts]


def test_shortest_path_of_a_unigram_model():
    proto = piece_transducer.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁a", -1, 1), ("b", -2, 1), ("▁ab", -4, 1), ("bc", -2.5, 1), ("c", -3, 1), ("▁", -3, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    pieces = piece_transducer.PieceTransducer(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ["ab", "abc", "a bc ab", "abcbc"]:
        assert pieces.encode(text).tolist() == library.encode(text)
