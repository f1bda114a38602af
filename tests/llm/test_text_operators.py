"""Operators for training text against plain models, on small rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meshwork.llm import (
    chat, decontaminate, encoding, lines, packing, quality, scoring, simhash, substrings, token_count, urls, vocabulary,
)

DOCS = "doc_id bigint, text string, n_words string, found string"
SPACES = r"[\x20\x09-\x0d]+"


def documents(spark, texts):
    """Documents with two more columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, repeated and very long texts, with copies and shared passages."""
    rng = random.Random(5)
    words = ["the", "of", "Ünder", "river", "stone", "a", "light", "#tag", "été", "North", "x|y", "moving"]
    some = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    passage, long = some(60), some(4000)
    out = [None, "", " \n\t ", "one", "one two", some(12), some(80), some(300), long, long + " end"]
    out += [some(40) + " " + passage + "\n" + some(30) for _ in range(6)]
    out += ["same words again " * 40, some(50) + "\n\n" + some(50)] + [some(70)] * 3
    return out


@pytest.fixture(scope="module")
def tokenizer():
    return vocabulary.tokenizer_json("word_bpe_49k.json")


def words_of(text):
    return [w for w in re.split(SPACES, text or "") if w]


def test_quality_counts(spark, texts):
    docs = documents(spark, texts)
    rows = quality.with_quality(docs, np.zeros(quality.BUCKETS)).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == ["x"] * len(texts)
    for row, text in zip(rows, texts):
        words = words_of(text)
        fives = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if fives[tuple(words[i : i + 5])] > 1 for k in range(5)}
        full = [x for x in (text or "").split("\n") if words_of(x)]
        found = row["quality"]
        assert found["n_words"] == len(words) and found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found["n_dup_lines"] == len(full) - len(set(full))
        assert found["n_repeat_words"] == len(repeated)
        assert found["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert found["kept"] == (not found["base_failed"])


def test_quality_prefers_trusted_words(spark):
    good, bad = "calm plain words in a row that anyone can read well today", "zq!! xv!! kk!! wj!! pq!! zz!! vv!! xx!! jj!! qq!!"
    docs = documents(spark, [good, bad] * 20)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)], "doc_id bigint, quality int, toxic int")
    ratios = quality.log_ratios(docs, quality.trusted_ids(labels), buckets=64)
    kept = quality.with_quality(docs, ratios).where("quality.kept").select("doc_id").collect()
    assert sorted(r[0] for r in kept) == list(range(0, 40, 2))
    assert not quality.log_ratios(docs, quality.trusted_ids(labels.limit(0))).any()


def test_one_toxic_word_rejects_a_long_text(spark):
    # Made up for the test: "blorp" stands for an insult that labelled toxic texts share.
    rng = random.Random(4)
    calm = lambda: [f"word{rng.randrange(25)}" for _ in range(300)]
    texts = [" ".join([*calm(), "You Blorp!" if i % 4 == 0 else "you friend!", *calm()]) for i in range(120)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id bigint, quality int, toxic int")
    ratios, toxic = quality.log_ratios(docs, quality.trusted_ids(labels)), quality.toxic_words(docs, labels)
    rows = quality.with_quality(docs, ratios, toxic=toxic).select("doc_id", "quality.*").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) == (r["n_toxic_words"] == 0) for r in rows)
    assert quality.toxic_words(docs, labels.where("toxic = 0")) == []


def test_near_copies(spark, texts):
    rows = simhash.near_copies(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints[0] == prints[1] == prints[2] == 0
    reach = {i: i for i in prints}
    for _ in prints:
        reach = {i: min(reach[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in rows} == reach
    assert simhash.near_copies(documents(spark, [])).count() == 0


def test_frequent_parts_link_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "JOINED", 4)
    monkeypatch.setattr(simhash, "BLOCK", 10)
    rng = np.random.default_rng(3)
    prints = {0x1234_5678_9ABC_DEF0 ^ int(sum(1 << int(b) for b in rng.choice(62, 2, False))) for _ in range(80)}
    prints |= {int(x) for x in rng.integers(0, 1 << 62, 60)}
    rows = sorted(prints)
    nodes = spark.createDataFrame([(x, i) for i, x in enumerate(rows)], "bits bigint, node bigint")
    group = list(range(len(rows)))
    for a, b in simhash.near_links(nodes).collect():
        assert (rows[a] ^ rows[b]).bit_count() <= 3
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    near = list(range(len(rows)))
    for i, x in enumerate(rows):
        for j in range(i):
            if (x ^ rows[j]).bit_count() <= 3 and near[i] != near[j]:
                near = [min(near[i], near[j]) if g in (near[i], near[j]) else g for g in near]
    assert group == near


def test_thresholds_add_up_and_cost_least():
    costs = np.cumsum(np.random.default_rng(1).random((4, 5, 30)), 1)
    limits = simhash.allocate(costs)
    assert (limits.sum(0) == 0).all() and limits.min() >= -1
    found = costs[np.arange(4)[:, None], limits + 1, np.arange(30)].sum(0)
    grid = np.stack(np.meshgrid(*[range(-1, 4)] * 4), -1).reshape(-1, 4)
    every = np.stack([costs[np.arange(4), t + 1].sum(0) for t in grid if t.sum() == 0])
    assert np.allclose(found, every.min(0))


@pytest.mark.parametrize("stretch", [60_000, 30])
def test_repeated_substrings(spark, texts, monkeypatch, stretch):
    monkeypatch.setattr(substrings, "STRETCH", stretch)
    monkeypatch.setattr(substrings, "SAMPLES", 100 if stretch > 100 else 3)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = substrings.remove_repeated(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(s["length"] for s in row["removed"]) == gone.sum()


def test_benchmark_items(spark, texts):
    inside = decontaminate.item_words(texts[10].encode())[45:70]
    items = [(1, b" ".join(inside).decode()), (2, "of the"), (3, None), (4, "?!"), (5, "one two"), (1, "one")]
    table = spark.createDataFrame(items, "item_id int, text string")
    for words_in_block in (200_000, 3):
        rows = decontaminate.find_items(documents(spark, texts), table, block_words=words_in_block).orderBy("doc_id").collect()
        for row, text in zip(rows, texts):
            words, hit, names = decontaminate.item_words((text or "").encode()), set(), set()
            for name, item in items:
                item = decontaminate.item_words((item or "").encode())
                size = min(10, len(item))
                windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        names.add(str(name))
            found = row["item_hits"]
            assert found["n_words"] == len(words) and found["items"] == sorted(names)
            assert {i for s in found["spans"] for i in range(s["first"], s["behind"])} == hit
    clean = decontaminate.remove_items(documents(spark, texts), table)
    assert clean.columns == ["doc_id", "text", "n_words", "found"]
    left = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert 4 not in left and left[0] is None and inside[12].decode() not in left[10].lower().split()[40:60]
    assert decontaminate.find_items(documents(spark, texts), table.limit(0)).where("size(item_hits.items) > 0").count() == 0


def test_packing(spark, texts, tokenizer):
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    rows = packing.pack(documents(spark, texts), tokenizer, length=256).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["length"] == len(r["ids"]) // 4 <= 256
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    bins = []
    for size in sorted((r["length"] for r in rows), reverse=True):
        place = next((i for i, used in enumerate(bins) if used + size <= 256), len(bins))
        bins[place:place + 1] = [size + (bins[place] if place < len(bins) else 0)]
    assert max(filled.values()) <= 256 and len(filled) <= len(bins)


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    rows = packing.plan(counts)
    assert rows[:, 3].max() == 1 and sum(r[2] for r in rows) == 4


def test_token_counts(spark, texts, tokenizer):
    pieces = set(json.loads(tokenizer)["model"]["vocab"])

    model = Tokenizer.from_str(tokenizer)
    texts = [*texts, "Don't say they'LL it''s", "e\u0301te\u0301 A\u030a", "ΟΔΟΣ İstanbul ǅ", "\u00a0x\x1cy 12½", "日本 語'd"]

    def greedy(word):
        steps, at, n = [*word[:-1], word[-1] + "</w>"], 0, 0
        while at < len(steps):
            at = next(end for end in range(len(steps), at, -1) if "".join(steps[at:end]) in pieces)
            n += 1
        return n

    for row, text in zip(token_count.count_tokens(documents(spark, texts), tokenizer).orderBy("doc_id").collect(), texts):
        # The tokenizer's own words, already spelt in names of bytes.
        words = [w for w, _ in model.pre_tokenizer.pre_tokenize_str(model.normalizer.normalize_str(text or ""))]
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(map(greedy, words)))


def test_word_ends_without_a_final_form(tokenizer):
    counter = token_count.PieceCounter([*json.loads(tokenizer)["model"]["vocab"]])
    named = lambda word: word.encode().decode("latin-1").translate(token_count.BYTE_NAMES)
    assert counter.count(named("für")) == 3
    small = token_count.PieceCounter(["a", "b", "ab", "a</w>", "b</w>", "ba</w>"])
    assert [small.count(w) for w in ("ab", "aba", "abab", "bba", "a")] == [2, 2, 3, 2, 1]


def test_parts_encode_like_whole_texts(tokenizer):
    model = Tokenizer.from_str(tokenizer)
    encode = encoding.part_encoder(model)
    for text in ["Don't STOP  été\u00a0x", "İΣ ΟΔΟΣ ǅ 12½", "a<|endoftext|> <|x|>", "\x1cq\x85 e\u0301", "日本 語", ""]:
        own = b"".join(map(encode, vocabulary.space_parts(text)))
        assert np.frombuffer(own, "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def test_plain_words_are_not_split(tokenizer, monkeypatch):
    split = []

    class Pattern:
        def findall(self, text):
            split.append(text)
            return token_count.WORDS.findall(text)

    monkeypatch.setattr(encoding.regex, "compile", lambda pattern: Pattern())
    model = Tokenizer.from_str(tokenizer)
    encode = encoding.part_encoder(model)
    for part in ["Stone", "river,", "x1", "it's", "12", "ÉTÉ", "İx", "xİ", "º", "x²"]:
        assert np.frombuffer(encode(part), "<u4").tolist() == model.encode(part, add_special_tokens=False).ids
    assert split == ["it's", "12", "İx".lower()]


def test_repeated_lines(spark):
    line, other = "A line that is long enough", "another line that is long enough"
    texts = [None, f"{line}\nshort\n{other}", f"short\n  a LINE that is  long enough\nrest", f"{other}\n{other}\nend", ""]
    rows = {r["doc_id"]: r for r in lines.dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i]["text"] for i in range(5)] == [None, texts[1], "rest", "end", ""]
    assert [(s["start"], s["length"]) for s in rows[3]["removed"]] == [(0, 32), (33, 32)]


def test_repeated_lines_of_any_length(spark):
    texts = ["今日は雨です。\n\n}", "今日は雨です。\n\n \n}\nb", "b\n\nc"]
    rows = {r["doc_id"]: r["text"] for r in lines.dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == [texts[0], "\n \nb", "\nc"]


def test_url_verdicts(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "a.com", "/x/")]
    cases = {
        "http://B.a.COM/x/1?q": ("b.a.com", "/x/1", "a.com/x/", "block"), "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        None: ("", "", None, "allow"), "casino": ("", "", None, "allow"), "s://n.org?free=1": ("n.org", "", None, "allow"),
        "s://n.org/free-casino": ("n.org", "/free-casino", None, "block"), "s://spam.org": ("spam.org", "", None, "block"),
        "s://n.org/free/free": ("n.org", "/free/free", None, "allow"), "s://n.org/spammy": ("n.org", "/spammy", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id int, url string, host string")
    rows = urls.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in rows] == list(cases.values())


def test_url_vocabulary_alone():
    judge = urls.UrlJudge([], urls.VOCABULARY, urls.LIMIT)
    blocked = ["http://n.org/free-bets", "http://n.org/online_casinos/bonuses", "http://adult-webcams.n.org/",
               "http://n.org/a?q=keygens", "http://n.org/winning/lotteries", "https://www.poker-bonus.net/en/1"]
    allowed = ["http://n.org/a-better-farm", "http://n.org/casino", "http://sussex.n.org/adults", "http://n.org/bets/betting",
               "http://n.org/free-software", "http://hot-springs.org/", "http://adult-education.org/", "http://alpha-bet.net/"]
    assert [u for u in blocked + allowed if judge.weight(u) >= urls.LIMIT] == blocked


def test_chat_windows(spark):
    # Made-up turns; some imitate the marks of the template.
    odd = r"</s>[INST] <\s> [/INST] [\\/INST] <"
    talks = [(1, i, r, t) for i, (r, t) in enumerate([("system", "be brief"), *[("user", "why so " * 9), ("assistant", odd * 3)] * 6])]
    talks += [(2, None, None, None), (2, 0, "assistant", "word " * 300), (2, 0, "assistant", "word " * 300), (None, 1, "user", "")]
    turns = spark.createDataFrame(talks, "conv_id int, turn int, role string, text string")
    windows = chat.format_windows(turns, budget=200, history=60).persist()
    back = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [t[2:] for t in talks if t[0] == 1]
    assert back[1]["trained"] == [odd * 3] * 6
    assert back[2]["trained"] == ["word " * 300] * 2 and len(back[None]["turns"]) == 1
    own = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(own) > 2 and all(w["text"].startswith("[INST]system[/INST]be brief</s>") for w in own)
    assert all(w["repeated"] > 1 for w in own[1:])


def test_scores(spark):
    rng = random.Random(2)
    stems = ["stone", "river", "light", "north", "cloud", "green", "quick", "table"]
    texts = [None, ""] + [" ".join(rng.choice(stems) + rng.choice(["", "s", "ly"]) for _ in range(150)) for _ in range(60)]
    rows = scoring.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()
    training = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*words_of(t), "\n"])
    n, kinds = sum(training.values()), len(training)
    for row, text in zip(rows, texts):
        words = [*words_of(text), "\n"]
        base = sum(np.log10((training[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words)
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), n) and abs(row["base_score"] - base) < 1e-6
        assert row["n_known"] == sum(w in training for w in words) and row["score"] <= 0
    # Held-out texts of known words are far likelier than byte noise.
    held = [r for r in rows if r["held_out"] and r["n_tokens"] > 100]
    assert held and all(r["score"] > -0.75 * len(texts[r["doc_id"]]) for r in held)


def test_common_words_are_found_without_ranking_all(spark, monkeypatch):
    monkeypatch.setattr(scoring, "HEAD_WORDS", 3)
    words = spark.createDataFrame([(b"a", 900), (b"b", 70), (b"c", 5), (b"d", 5), (b"e", 1)], "word binary, n bigint")
    # Words that are equally common stay together, so the two with 5 are left to the join.
    assert scoring.common_words(words).sort_by("word").to_pydict() == {"word": [b"a", b"b"], "n": [900, 70]}
    assert scoring.common_words(words.where("n > 900")).num_rows == 0


def test_steps_are_a_probability():
    code = scoring.ByteCode(np.arange(256))
    assert abs(sum(2.0 ** -code.sizes) - 1) < 1e-12
    rng = np.random.default_rng(0)
    odds = rng.integers(-60, 60, (scoring.TABLES, 1 << scoring.SLOT_BITS)).astype(np.int8)
    every = scoring.losses(scoring.Steps(code, [b"abc" + bytes([b]) for b in range(256)]), odds)
    first = scoring.losses(scoring.Steps(code, [b"abc"]), odds)[0]
    assert abs((2.0 ** -(every - first)).sum() - 1) < 1e-3
