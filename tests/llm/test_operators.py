"""Every operator against a plain Python version on small tables with odd rows."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.llm import (
    exact_copies, licenses, line_runs, main_text, near_copies, packing, piece_tokens, quality, repeated_bytes, secrets,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def unique(rows):
    """By key, without the rows that repeat a key or have none."""
    counts = collections.Counter(r["doc_id"] for r in rows)
    return {r["doc_id"]: r for r in rows if r["doc_id"] is not None and counts[r["doc_id"]] == 1}


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {k: r["text"] or "" for k, r in unique(odd_docs.collect()).items()}


def test_pieces_equal_the_library_and_round_trip(odd_docs, texts):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = unique(piece_tokens.encode_documents(odd_docs, path).collect())
    for key, text in texts.items():
        assert np.frombuffer(rows[key]["ids"], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert rows[key]["decoded"] == text


@pytest.mark.parametrize("text", ["   ", "a  b   c", "x" * 300, "日本語 🙂\n\n", "<s> ▁▁ </s>", "\0", "1.5e-3,--,  ,the", " " * 37 + "end"])
def test_pieces_of_odd_strings(text):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        own = piece_tokens.PieceCoder(file.read())
    ids = library.encode(text, add_bos=True, add_eos=True)
    assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
    assert own.decode(own.encode(text)) == library.decode(ids)
    backwards = ids[::-1]
    assert own.decode(np.array(backwards, "<u4").tobytes()) == library.decode(backwards)


def test_packing_keeps_every_id_once_in_binary_lengths(odd_docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(odd_docs, path, capacity=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64 and r["offset"] == 0 for r in rows)
    pieces = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        pieces[r["doc_id"]].append(r)
    for key, text in texts.items():
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces[key]), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 2]
        assert pieces[key][0]["doc_tokens"] == len(ids)


@pytest.mark.parametrize("text", [
    "a <|endoftext|> b", "x<|startoftext|>y1 <|ENDOFTEXT|>", "a\x1cb c\x85d e\u00a0f\u3000g", "1.5e-3,--\v,the", "don't we'll IT'S", "İstanbul ǅ ﬁ", "é" * 60])
def test_token_ids_of_odd_strings(spark, text):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    docs = spark.createDataFrame([(text,), (f"  {text}\n{text} ",)], "text string")
    packed = [r[0] for r in docs.select(packing.token_ids(F.col("text"), path, 2)).collect()]
    library = Tokenizer.from_file(path)
    for row, ids in zip(docs.collect(), packed, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(row["text"], add_special_tokens=False).ids, 2]


def test_quality_statistics_and_verdicts(spark, odd_docs, texts):
    rows = unique(quality.judge(odd_docs).collect())
    for key, text in texts.items():
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = rows[key]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_quality_rejects_outliers_and_keeps_ordinary_documents(spark, data_dir):
    table = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    judged = quality.judge(table("documents")).join(table("labels"), "doc_id").where("not base_failed")
    share = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_exact_copies(odd_docs, texts):
    out = exact_copies.mark_copies(odd_docs).collect()
    rows, groups = unique(out), collections.defaultdict(list)
    for r in odd_docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    for key, text in texts.items():
        best = max(k for k in groups[text] if k is not None)
        assert (rows[key]["keep_id"], rows[key]["group_size"], rows[key]["kept"]) == (best, len(groups[text]), key == best)
    assert sum(r["kept"] for r in out) == len(groups)


def test_only_stretches_that_may_share_a_window_are_compared():
    draw = random.Random(3)
    other = lambda n: bytes(draw.choices(range(97, 123), k=n))
    common, found = other(130), {}
    for text in (other(200) + common[40:74] + other(200), other(200) + common + other(200), other(150) + common + other(150), other(90) + common[40:74] + other(90)):
        for anchor, _, start, size in zip(*(c.tolist() for c in repeated_bytes.stretches(text)), strict=True):
            found.setdefault(anchor, []).append(text[start:start + size])
    parts, anchors = zip(*((part, anchor) for anchor, group in found.items() if len(group) > 1 for part in group), strict=True)
    kept = repeated_bytes.comparable(list(parts), list(anchors))
    shares = [any(p[i:i + 100] in q for i in range(len(p) - 99) for q in parts if q is not p) for p in parts]
    assert any(shares) and not all(kept) and all(k for k, s in zip(kept, shares, strict=True) if s)


@pytest.mark.parametrize("busy", [repeated_bytes.BUSY, 2])
def test_repeated_bytes(odd_docs, texts, busy):
    named = odd_docs.withColumns({name: F.lit(1) for name in ("key", "tie", "row", "spans", "bytes")})
    rows, seen = unique(repeated_bytes.remove_repeated_bytes(named.repartition(3), busy=busy).collect()), set()
    for r in sorted(odd_docs.distinct().collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        data = (r["text"] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        if r["doc_id"] in texts:
            assert rows[r["doc_id"]]["kept"] == bytes(b for b, g in zip(data, gone) if not g)
            assert sum(x["end"] - x["start"] for x in rows[r["doc_id"]]["removed"]) == sum(gone)


def test_repeated_line_runs(spark):
    long, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(30))
    rows = [(1, f"a\n{long}\nb"), (2, f"{long}\nc"), (3, f"{other}\n\n{other} x\nd"), (4, f"e\n{other}\n{other} x"), (5, f"{other}\nf"), (6, None), (7, "")]
    out = {r["doc_id"]: r for r in line_runs.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r["removed_lines"] for k, r in out.items()} == {1: [], 2: [0], 3: [], 4: [1, 2], 5: [], 6: [], 7: []}
    assert out[2]["text"] == "c" and out[6]["text"] is None


def test_repeated_line_runs_go_to_their_last_line(spark):
    """Against every run of 50 words or more that also begins earlier, whatever its lines' lengths."""
    draw = np.random.default_rng(4)
    lines = [" ".join(f"{name}{i}" for i in range(n)) for name, n in zip("abcdefgh", (60, 40, 30, 25, 20, 9, 3, 1), strict=True)]
    docs = [[0, 1], [7, 0, 1, 6]] + [draw.integers(0, len(lines), draw.integers(1, 9)).tolist() for _ in range(60)]
    table = spark.createDataFrame([(i, "\n".join(lines[x] for x in doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    found = {r["doc_id"]: r["removed_lines"] for r in line_runs.remove_repeated_runs(table).collect()}
    seen, expected = set(), {}
    for key, doc in enumerate(docs):
        gone = set()
        for a in range(len(doc)):
            for b in range(a + 1, len(doc) + 1):
                if sum(len(lines[x].split()) for x in doc[a:b]) >= 50:
                    if tuple(doc[a:b]) in seen:
                        gone.update(range(a, b))
                    seen.add(tuple(doc[a:b]))
        expected[key] = sorted(gone)
    assert expected[1] == [1, 2] and found == expected


def test_near_copies(odd_docs, texts):
    rows = {}
    for r in near_copies.mark_near_copies(odd_docs.withColumns({c: F.lit("x") for c in ("n", "digest", "row", "low")}), words=3, percent=85).collect():
        rows[r["doc_id"]] = r
    sets = {}
    for key, text in {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"] is not None}.items():
        words = WORD.findall(text.lower())
        sets[key] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[b], changed = root[a], True
        if not changed:
            break
    for key in sets:
        assert (rows[key]["n_shingles"], rows[key]["component_id"], rows[key]["kept"]) == (len(sets[key]), root[key], root[key] == key)


def test_secret_patterns_and_redaction(spark):
    # Made-up credentials.
    rows = [(1, 'see token = "abc123def" now'), (2, "AKIA" + "Z9" * 8), (3, "x " + "0f" * 13 + " y"), (4, "password: ab"), (5, None), (6, "secret=token: abcdef123")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] != "learned"] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [("assign", 4, 22)], 2: [("access", 0, 20)], 3: [("hex", 2, 28)], 4: [], 5: [], 6: []}
    hidden = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert hidden[1] == 'see [secret]" now' and hidden[5] is None and hidden[4] == "password: ab"


def test_small_tables_get_a_network_that_finds_what_patterns_miss(spark):
    # Made-up keys and ordinary strings; none was trained on.
    draw = np.random.default_rng(11)
    keys = ["".join(draw.choice(list("0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"), 32)) + "7" for _ in range(60)]
    plain = [f"{draw.integers(256)}.{draw.integers(256)}.10.{draw.integers(256)}" for _ in range(60)]
    docs = spark.createDataFrame([(f"please use {x} for the next call",) for x in keys + plain], "text string")
    hidden = [r["text"] for r in secrets.redact(docs).collect()]
    found = [not any(x in text for text in hidden) for x in keys + plain]
    assert np.mean(found[:60]) >= 0.95 and np.mean(found[60:]) <= 0.02
    assert secrets.candidates("-" * 100_000, []) == []


def test_network_finds_held_out_secrets():
    draw = np.random.default_rng(3)
    string = lambda chars, n: "".join(draw.choice(list(chars), n))
    texts = [(f"some words before {string('0123456789abcdef', 30)}", 1.0) for _ in range(400)]  # made-up keys
    texts += [(f"some words before www.{string('aeioustrn', 12)}{draw.integers(9)}.example.com", 0.0) for _ in range(400)]
    codes = secrets.coded([secrets.window(text, 18, len(text)) for text, _ in texts])
    labels = np.array([label for _, label in texts])
    network, train = secrets.Network(), np.arange(800) % 2 == 0
    network.fit(codes[train], labels[train], steps=200)
    network.calibrate(codes[~train][::2], labels[~train][::2], 0.99)
    hits = network.secret(codes[~train][1::2])
    truth = labels[~train][1::2] > 0
    assert hits[truth].mean() > 0.95 and hits[~truth].mean() < 0.05


def test_every_string_trains_the_network(spark):
    """Leaving out a few of many strings changes the network, dealing the rows differently doesn't."""
    strings = [f"item{i}.{i * 7919 % 10007}" for i in range(3300)]
    docs = spark.createDataFrame([(x,) for x in strings], "text string")
    windows = secrets.coded([x for x, _ in secrets.invented(20)])
    scores = lambda rows: secrets.train(rows).logits(windows).tolist()
    padded = F.rpad("text", secrets.INSIDE, "\0")  # the part of a window that tells strings apart
    most = docs.orderBy(F.xxhash64(padded)).limit(3200)
    whole = scores(docs)
    assert whole == scores(docs.repartition(3)) and whole != scores(most)


def test_license_notices(spark):
    notice = licenses.NOTICES["MIT"][2]
    rows = [(1, "Some code. Released under the MIT License."), (2, f"{'intro ' * 33}{notice} and more"), (3, "released under a license"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notices(spark)).collect()
    assert sorted((r["doc_id"], r["license"], r["containment"]) for r in found) == [(1, "MIT", 1.0), (2, "MIT", 1.0)]


def test_whole_license_texts_and_spdx_lines(spark):
    """Long texts are found although every 60th word differs, SPDX lines whichever license they name."""
    long = {}
    for name, text in licenses.license_texts():
        words = text.split()
        words[30::60] = ["altered"] * len(words[30::60])
        long[len(long)] = (name, " ".join(words))
    short = {100: "# SPDX-License-Identifier: MIT\n", 101: "a b\n// SPDX-License-Identifier: (GPL-2.0-only WITH x OR Zlib).", 102: "Licensed under the GNU Affero General Public License"}
    docs = spark.createDataFrame([(k, text) for k, (_, text) in long.items()] + list(short.items()), "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    for key, (name, _) in long.items():
        assert name in {r["license"] for r in found if r["doc_id"] == key}
    assert sorted((r["doc_id"], r["license"], r["first_word"]) for r in found if r["doc_id"] >= 100) == [
        (100, "MIT", 0), (101, "GPL-2.0-only", 2), (101, "Zlib", 2), (102, "AGPL", 0)]


def test_main_text_of_pages(spark):
    page = """<html><head><title>x</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies, all of them, always.</div><main><article><h1>Title</h1><p>First &amp; <b>bo</b>ld
    text,<br>line.</p><ul><li>one<li>two</ul><form>mail</form><section class=comments><p>Nice, very nice!</p></section></article>
    </main><aside>more, more</aside><footer>&copy;</footer>"""
    rows = main_text.extract_pages(spark.createDataFrame([(1, page), (2, None), (3, "<nav>menu</nav>"), (4, "<p>unclosed")], "id int, html string")).collect()
    assert {r["id"]: r["text"] for r in rows} == {1: "Title\nFirst & bold text, line.\none\ntwo", 2: "", 3: "", 4: "unclosed"}


def test_ratios_tell_the_article_from_links_and_wrappers():
    """Made-up pages: class names that only mention a sidebar, and links that no name gives away."""
    body = "".join(f"<p>This is sentence {i}, with some words, and an end. It goes on.</p>" for i in range(6))
    article = "\n".join(["A title", *[f"This is sentence {i}, with some words, and an end. It goes on." for i in range(6)]])
    links = "".join(f"<div><a href=x>Link {i}</a></div>" for i in range(30))
    for page in (
        f'<div class="content has-sidebar"><h1>A title</h1>{body}</div><div class="sidebar">More, of this.</div>',
        f'<div class="ads-below"><main><h1>A title</h1>{body}<div class="ad">Buy this, now.</div></main></div>{links}',
        f"<body>{links}<div><h1>A title</h1>{body}</div></body>",
        f"<body><div><h1>A title</h1>{body}</div><div class=comments>{body * 3}</div></body>",
    ):
        assert main_text.main_text(page) == article
    small = '<div class="ad">A long advert, of many words, for a short article.</div><article><h1>Title</h1><p>Few words.</article>'
    assert main_text.main_text(small) == "Title\nFew words."


@pytest.mark.parametrize("part", ["<a ", '<a "', "<!", "<div>x", "</p>", "<div></p>"])
def test_long_broken_pages_take_no_longer(part):
    start = time.perf_counter()
    main_text.main_text("<div>" + part * (600_000 // len(part)))
    assert time.perf_counter() - start < 5


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    words = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    for out in (
        piece_tokens.encode_documents(none, model), packing.pack(none, words), quality.judge(none), exact_copies.mark_copies(none),
        repeated_bytes.remove_repeated_bytes(none), line_runs.remove_repeated_runs(none), near_copies.mark_near_copies(none),
        secrets.find_secrets(none), main_text.extract_pages(none, page="text"), licenses.find_licenses(none, licenses.notices(spark)),
    ):
        assert out.count() == 0


def test_parity_sketches_bound_the_difference_of_sets():
    """Parity sketches never differ in more cells than the sets differ in shingles."""
    draw = np.random.default_rng(3)
    for size in (1, 40, 900, 5000):
        one = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        for changed in (0, 1, size // 10, size):
            other = np.unique(np.append(one[changed:], draw.integers(0, 2**63, changed).astype(np.uint64)))
            a, b = near_copies.parities([one, other])
            assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= len(np.setxor1d(one, other))
