"""Personal data in texts: e-mail and IP addresses, card numbers and phone numbers.

Fixed patterns find what is written by the book. A character tagger, trained on labelled spans,
adds what is written otherwise, such as a phone number without its country code. It reads windows
that overlap by half; the spans decoded from all windows of a text compete for its characters,
and the set with the highest total score that overlaps nothing, patterns first, is kept.

Every kind contains a digit or an @ sign, so windows are laid around these characters; the rest of
a text cannot hold a span.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.llm.samples import lowest_hashes
from tollboard.llm.span_tagger import SpanTagger, encode

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
#: Texts read, and windows made from them, to train the tagger.
TRAINING_TEXTS = 500
TRAINING_WINDOWS = 3_000
#: Windows tagged at once.
TAGGED = 2_048

Span = tuple[int, int, int]  # start, end, number of the kind

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that follow the fixed patterns, in time proportional to the text."""
    found, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        before = text[at:sign]
        start = at + len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, sign) if start < sign else None
        if match:
            found.append((start, match.end(), 0))
        at = match.end() if match else sign + 1
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), match.end(), 1))
    for match in DIGITS.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), match.end(), 2))
    for match in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), match.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def made_up_value(draw: np.random.Generator) -> tuple[int, str]:
    """An invented value and its tag, 0 for numbers that are not personal data."""

    def digits(n: int) -> str:
        return "".join(map(str, draw.integers(0, 10, n)))

    def word(low: int = 3, high: int = 9) -> str:
        return "".join(map(chr, draw.integers(97, 123, draw.integers(low, high))))

    a, b, c = digits(3), digits(3), digits(4)
    name, host = word(), f"{word()}.{draw.choice(['com', 'org', 'net', 'de', 'fr'])}"
    number = [digits(4) for _ in range(4)]
    parts = [str(x) for x in draw.integers(0, 256, 4)]
    options = [
        (1, [f"{name}.{digits(2)}@{word()}{digits(1)}.{host}", f"{name}@{host}", f"{name} @ {host}", f"{name}@ {host}"]),
        (2, [".".join(parts), " . ".join(parts)]),
        (3, ["".join(number), " ".join(number), "-".join(number), ".".join(number)]),
        (4, [f"+1 ({a}) {b}-{c}", f"+{digits(2)} {a} {b}{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"00{digits(2)} {a} {b} {c}"]),
        (0, [f"{draw.integers(1, 10)}.{draw.integers(0, 10)}", str(draw.integers(0, 3000)), f"20{digits(2)}-0{draw.integers(1, 10)}-1{digits(1)}"]),
        (0, ["AKIA" + word(8, 9).upper() + digits(4) + word(4, 5).upper(), f'token = "{draw.bytes(20).hex()}"', f"password={draw.bytes(9).hex()}"]),
        (0, [f"{digits(2)},{a}.{digits(2)}", f"{a}/{c}", f"{digits(2)}:{digits(2)}", f"@{name}", f"v{digits(1)}.{digits(1)}.{digits(1)}", draw.bytes(16).hex()]),
    ]
    tag, values = options[draw.integers(len(options))]
    return tag, values[draw.integers(len(values))]


def labelled_windows(texts: list[str], n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of windows of the texts into which invented values were put."""
    draw = np.random.default_rng(seed)
    texts = [re.sub(r"\S*[0-9@]\S*", "", t) for t in texts if t and t.strip()] or [""]
    codes, tags = np.empty((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for i in range(n):
        text, at = texts[draw.integers(len(texts))], 0
        shift = int(draw.integers(0, max(1, len(text) - WINDOW)))
        text = text[shift : shift + WINDOW]
        for _ in range(draw.integers(1, 3)):
            cut = text.find(" ", at + int(draw.integers(0, 50)))
            cut = len(text) if cut < 0 else cut
            tag, value = made_up_value(draw)
            text = f"{text[:cut]} {value}{draw.choice(['', '', '.', ','])} {text[cut:].lstrip()}"
            tags[i, cut + 1 : cut + 1 + len(value)] = tag
            at = cut + 1 + len(value)
        codes[i] = encode(text, WINDOW)
    return codes, tags


def train_tagger(docs: DataFrame) -> SpanTagger:
    """Train on invented values put into stretches of at most TRAINING_TEXTS documents."""
    stretch = F.substring("text", 1, 4 * WINDOW).alias("text")
    hashed = docs.where("text <> ''").select(stretch, F.xxhash64("text").alias("order"))
    rows = lowest_hashes(hashed, F.col("order"), TRAINING_TEXTS, "text").collect()
    return SpanTagger(len(KINDS)).train(*labelled_windows([r["text"] for r in rows], TRAINING_WINDOWS))


def lay_windows(text: str) -> list[int]:
    """Starts of windows that overlap by half and surround every digit and @ sign."""
    starts: list[int] = []
    half = WINDOW // 2
    for match in re.finditer("[0-9@]+", text):
        first, last = max(0, match.start() // half - 1), match.end() // half
        starts += range(max(first, starts[-1] + 1) if starts else first, last + 1)
    return [s * half for s in starts]


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[Span, float]]]:
    """For each text, the spans decoded from all its windows, with their scores."""
    found: list = [[] for _ in texts]
    windows = [(i, start) for i, text in enumerate(texts) for start in lay_windows(text)]
    for begin in range(0, len(windows), TAGGED):
        part = windows[begin : begin + TAGGED]
        tags, gain = tagger.decode(np.stack([encode(texts[i][s : s + WINDOW], WINDOW) for i, s in part]))
        edge = np.diff(tags, axis=1, prepend=0, append=0) != 0 if len(part) else np.zeros((0, 0), bool)
        for row in np.flatnonzero(tags.any(axis=1)):
            (i, start), cuts = part[row], np.flatnonzero(edge[row])
            for a, b in zip(cuts, [*cuts[1:], WINDOW]):
                # what a window cuts off is whole in the next one
                whole = (a > 0 or start == 0) and (b < WINDOW or start + b >= len(texts[i]))
                if a < b and tags[row, a] and whole:
                    found[i].append(((start + int(a), start + int(b), int(tags[row, a]) - 1), float(gain[row, a:b].sum())))
    return found


def plausible(text: str, span: Span) -> bool:
    """Whether a tagged span has what its kind cannot lack."""
    value = text[span[0] : span[1]]
    if text[span[0] - 1 : span[0]].isalnum() or text[span[1] : span[1] + 1].isalnum():
        return False
    digits = sum("0" <= c <= "9" for c in value)
    if span[2] == 0:
        return "@" in value.strip("@ ") and "." in value
    if span[2] == 1:
        parts = value.replace(" ", "").split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    if span[2] == 2:
        return 14 <= digits <= 19 and passes_luhn(re.sub("[^0-9]", "", value))
    return 9 <= digits <= 15


def reconcile(fixed: list[Span], tagged: list[tuple[Span, float]]) -> list[Span]:
    """The fixed spans, and the tagged ones with the highest total score that overlap nothing."""
    taken = sorted((a, b) for a, b, _ in fixed)
    tops = np.maximum.accumulate([b for _, b in taken]) if taken else []
    free = {}
    for span, score in tagged:
        before = bisect_right(taken, (span[1] - 1, float("inf")))
        if score > 0 and not (before and tops[before - 1] > span[0]):
            free[span] = max(score, free.get(span, 0.0))
    order = sorted(free, key=lambda s: (s[1], s[0], s[2]))
    ends, best = [s[1] for s in order], [0.0]
    for n, span in enumerate(order):
        best.append(max(best[n], best[bisect_right(ends, span[0], 0, n)] + free[span]))
    chosen, n = [], len(order)
    while n:
        if best[n] == best[n - 1]:
            n -= 1
        else:
            chosen.append(order[n - 1])
            n = bisect_right(ends, order[n - 1][0], 0, n - 1)
    return sorted([*fixed, *chosen], key=lambda s: (s[0], s[2], s[1]))


def find_spans(texts: list[str], tagger: SpanTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, the spans by pattern, and all spans."""
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        fixed = pattern_spans(text)
        tight = []
        for (a, b, kind), score in tagged:
            value = text[a:b]
            a, b = a + len(value) - len(value.lstrip(" .,;:")), b - len(value) + len(value.rstrip(" .,;:"))
            if a < b and plausible(text, (a, b, kind)):
                tight.append(((a, b, kind), score))
        yield fixed, reconcile(fixed, tight)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, b, kind in spans)


def report(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Personal data of every document, one row per input row.

    Returns ``doc_id``; the number of spans by pattern of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``); ``base_sha256``, a hash of their list; and ``spans``, all spans as
    ``kind:start:end`` in code points, by start. Without a ``tagger`` one is trained first.

    A null text counts as empty. Repeated rows are reported alike, an empty table gives an empty
    result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    tagger = tagger or train_tagger(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fixed, spans in find_spans([t or "" for t in batch["text"]], tagger):
                counts = [sum(kind == k for *_, kind in fixed) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(written(fixed).encode()).hexdigest(), written(spans)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kinds = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, kinds)


def mask(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """The columns of ``docs``, each span in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together by the kind of the first. ``n_chars``, if there,
    follows the text. A null text stays null.
    """
    tagger = tagger or train_tagger(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text, (_, spans) in zip(texts, find_spans([t or "" for t in texts], tagger)):
            parts, at = [], 0
            for a, b, kind in spans:
                if a >= at:
                    parts += [text[at:a], f"<{KINDS[kind]}>"]
                at = max(at, b)
            out.append("".join([*parts, text[at:]]) if spans else text)
        return pd.Series(out, dtype=object)

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out
