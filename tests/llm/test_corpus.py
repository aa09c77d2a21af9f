"""Corpus operators against plain Python on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, chat, exact_search, language, language_model, mixing
from ledgerlake.llm import near_duplicates as near
from ledgerlake.llm import nearest, passages
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.queries import vocabulary

DOCUMENT = "doc_id bigint, text string, lang string, source string, component_id string, size string"


def _words(count, seed, vocabulary=3000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and texts that are NULL, empty, blank, short, long or repetitive."""
    base, other = _words(200, 1), _words(300, 2)
    edited = base[:100] + ["edited"] + base[101:]
    passage = other[50:140]
    return {
        7: " ".join(base),
        3: " ".join(base),
        9: " ".join(edited).upper(),
        4: " ".join(other),
        12: " ".join(_words(60, 3) + passage + _words(60, 4)),
        2: " ".join(passage[:49] + _words(10, 5)),
        20: None,
        21: "",
        22: " \t\n ",
        23: "one",
        24: "one",
        25: "a " * 400,
        26: " ".join(_words(5000, 6)),
        -5: "two words",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, None if i == 4 else f"s{i % 3}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENT)


def _tokens(text):
    return (text or "").encode().lower().split()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (300, 301), (301, 300)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(documents, texts):
    sets = {i: {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if (w := _tokens(t)) else set() for i, t in texts.items()}
    groups = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((groups[a], groups[b]), reverse=True)
            groups = {i: new if g == old else g for i, g in groups.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(documents, 3, 85).collect()}
    assert got == {i: (len(sets[i]), groups[i], groups[i] == i) for i in texts}
    assert near.near_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_without_an_id_stay_alone(spark):
    text = " ".join(_words(50, 9))
    rows = spark.createDataFrame([(4, text), (None, text), (6, text), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in near.near_duplicates(rows).collect()), key=repr)
    assert got == [(4, 46, 4, True), (6, 46, 4, False), (None, 0, None, True), (None, 46, None, True)]


def test_encoding_needs_no_library_on_executors():
    """What a task unpickles works in a process that cannot import the library."""
    code = (
        "import pickle, sys; encoder, definition = pickle.load(sys.stdin.buffer); ids = encoder(definition).encode('Hello there'); "
        "assert encoder(definition) is encoder(definition) and 'ledgerlake' not in sys.modules; print(ids.hex())"
    )
    task = cloudpickle.dumps((bpe.shared_encoder, vocabulary()))
    done = subprocess.run([sys.executable, "-I", "-c", code], input=task, capture_output=True, cwd="/")
    assert done.stdout.decode().strip() == bpe.shared_encoder(vocabulary()).encode("Hello there").hex(), done.stderr.decode()


def test_superminhash_estimates_similarity():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = near.superminhash([values[:2000], values[1000:]], 256)
    assert abs((a == b).mean() - 1 / 3) < 0.12


def test_apportionment_gives_the_highest_quotients():
    draw = random.Random(3)
    for _ in range(200):
        weights = [draw.choice([0, 1, 5, draw.random() * 100]) for _ in range(draw.randrange(1, 9))]
        seats, given = draw.randrange(60), [0] * len(weights)
        for _ in range(seats if sum(weights) else 0):
            given[max(range(len(weights)), key=lambda i: weights[i] / (2 * given[i] + 1))] += 1
        assert mixing.sainte_lague(np.array(weights), seats).sum() == sum(given)
        assert sorted(mixing.sainte_lague(np.array(weights), seats)) == sorted(given)


def test_mix(documents, texts):
    rows = mixing.mix_sources(documents).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sum(r.target for r in rows if r.doc_id in (4, 26, 7, 9)) == pytest.approx(sum(r.size for r in rows), rel=1e-9)
    again = {r.doc_id: r.taken for r in mixing.mix_sources(documents).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    taken = mixing.mixed_documents(documents, mixing.mix_sources(documents)).collect()
    words = Counter()
    for r in taken:
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({i: n for i, n in again.items() if n})


def test_passages(documents, texts):
    seen, want = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for s in range(len(words) - 49):
            if seen.setdefault(tuple(words[s : s + 50]), i) < i:
                gone.update(range(s, s + 50))
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in passages.remove_repeated_passages(documents).collect()}
    assert got == want and want[12][1] == 90


def test_passages_around_a_common_phrase(spark, monkeypatch):
    """No shard holds all the texts around a common phrase, and copies that include it are found as before."""
    phrase, sizes = _words(30, 60), []
    rows = [(i, " ".join(_words(45, 8000 + i) + phrase + _words(45, 9000 + i))) for i in range(1200)]
    rows += [(2000 + i, " ".join(["other", *rows[i][1].split()[20:80], "end"])) for i in range(5)]
    search = passages._searched

    def counted(texts, parts, window):
        sizes.append(parts.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0)
        return search(texts, parts, window)

    monkeypatch.setattr(passages, "_searched", counted)
    monkeypatch.setattr(passages, "ANCHOR_SEGMENTS", 100, raising=False)
    given = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(given).collect()}
    assert got == {i: 60 if i >= 2000 else 0 for i, _ in rows}
    assert max(sizes) <= 100


def test_language_model(documents, texts):
    learn = documents.selectExpr("*", "doc_id <> 9 AS learn")
    counts = Counter(w for i, t in texts.items() if i != 9 for w in [*_tokens(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(learn).collect():
        words = [*_tokens(texts[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert language_model.score_texts(learn.limit(0)).count() == 0


def test_byte_pairs_match_the_library(spark, texts):
    definition = vocabulary()
    library = Tokenizer.from_str(definition)
    draw = random.Random(5)
    odd = ["<|endoftext|> a<|endoftext|>", "aaaa" * 900, " " * 700 + "x", "\u2028\x85 \x1c é\u0301 \U0001f600"]
    odd += ["".join(draw.choice("aeinorst") for _ in range(4000)) for _ in range(5)]
    given = dict(enumerate([*texts.values(), *odd]))
    rows = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    for r in bpe.decode_texts(bpe.encode_texts(rows, definition), definition).collect():
        ids = library.encode(given[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False) == (given[r.doc_id] or "")


def test_chats_read_back(spark):
    # Made-up turns, some of which imitate the marks of chat templates.
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|> <\\\\|", None, "", "long " * 3000]
    rows = [(1, 0, "system", "Be brief.")] + [(1, i + 1, "assistant" if i % 2 else "user", odd[i % 6]) for i in range(24)]
    rows += [(2, None, None, "no turn"), (2, 0, "assistant", "same"), (2, 0, "assistant", "same")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(given, budget=200, history=50)
    read = {(r.conv_id, r.number): r for r in chat.read_turns(windows).collect()}
    assert [(read[1, i + 1].role, read[1, i + 1].text) for i in range(25)] == [(r[2], r[3] or "") for r in rows[:25]]
    assert len(read) == 28 and all(r.target == (r.role == "assistant") for r in read.values())
    assert all(r.formatted.startswith("<|im_start|>system") for r in windows.where("conv_id = 1").collect())


@pytest.mark.parametrize(("budget", "history"), [(60, 0), (100, 90), (200, 50), (300, 400), (2048, 512)])
def test_chat_windows_keep_their_budget(spark, budget, history):
    """Only a turn that does not fit beside the system turn exceeds it; digests equal those of the turns given."""
    # Made-up turns; the system turn of conversation 2 comes late, that of 3 fills most budgets, and 4 has none.
    draw, roles = random.Random(budget), ["user", "assistant"]
    rows = [(c, t, roles[t % 2], "x" * draw.choice([0, 9, 80, 300, 700])) for c in (1, 2, 3, 4) for t in range(40)]
    for conv, turn, size in ((1, 0, 30), (2, 7, 40), (3, 0, 500)):
        rows[(conv - 1) * 40 + turn] = (conv, turn, "system", "r" * size)
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(given, budget=budget, history=history).cache()
    late, repeated = 0, 0
    for w in windows.collect():
        tokens = [-(-t.length // 4) + 5 for t in w.turns]
        system = w.conv_id in (1, 3) or w.conv_id == 2 and w.window > 8
        assert sum(tokens) <= budget or len(tokens) <= 1 + system
        numbers = [t.number for t in w.turns]
        assert numbers[system:] == sorted(set(numbers) - set(numbers[:system]))  # the system turn comes first
        if w.conv_id == 2 and w.window > 8:
            assert w.turns[0].number == 8 and w.turns[0].repeated
            late += 1
        repeated += sum(t.repeated for t in w.turns)
    assert late and repeated
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2, 3, 4):
        turns = [r[2:] for r in rows if r[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in turns), loss)]
        assert (got[conv].n_turns, got[conv].loss_chars) == (40, len(loss))
        assert [got[conv].turns_sha256, got[conv].loss_sha256] == digests


def test_languages(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    draw = random.Random(4)
    rows = [(i, "".join(draw.choice(letters[lang] + " ") for _ in range(200)), lang) for i, lang in enumerate([*letters] * 40)]
    rows += [(900, None, "aa"), (901, "12 %", "aa"), (902, "abc", None)]
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(given.where("doc_id % 4 <> 2"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(given, model).collect()}
    assert found[900] == found[901] == ("und", 0.0)
    assert np.mean([found[i][0] == lang for i, _, lang in rows[:120]]) > 0.95
    copies = given.where("doc_id % 4 <> 2").union(given.where("doc_id = 1").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("n"))
    again = language.fit_languages(copies, texts_per_language=1000)
    assert again.languages == model.languages and np.allclose(again.weights, model.weights, atol=1e-3)
    nothing = language.fit_languages(given.limit(0))
    assert {r.lang_pred for r in language.identify_languages(given, nothing).collect()} == {"und"}


def test_language_weights_equal_kernel_ridge_regression(spark):
    """With every text a landmark, scores are those of kernel ridge regression over the n-grams that texts share."""
    draw, letters = random.Random(8), {"aa": "abcde", "bb": "defgh"}
    rows = [(i, "".join(draw.choice(letters[lang]) for _ in range(60)), lang) for i, lang in enumerate([*letters] * 12)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), landmarks=24)
    grams = [{t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)} for _, t, _ in rows]
    kernel = np.array([[len(a & b) / math.sqrt(len(a) * len(b)) for b in grams] for a in grams])
    wanted = np.array([[lang == name for name in letters] for _, _, lang in rows], float)
    scores = kernel @ np.linalg.solve(kernel + 0.1 * np.eye(len(rows)), wanted)
    names, best = model.predict([t for _, t, _ in rows])
    assert names == [[*letters][i] for i in scores.argmax(axis=1)]
    assert np.allclose(best, np.clip(scores.max(axis=1), 0, 1), atol=0.01)


def test_vector_searches(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.standard_normal(24).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(60)]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 24), (3003, [float("nan")] * 24), (3004, [None] * 24)]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    valid = [(i, np.array(v)) for i, v in rows[:-5]]
    ids, table = np.array([i for i, _ in valid]), np.stack([v for _, v in valid])

    def best(i, vectors, most):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores.round(9))) if j != i]
        return [int(ids[j]) for j in order[:most]]

    queries = given.where("vec_id % 100 = 0")
    exact, near_ones = {}, {}
    for r in exact_search.highest_products(given, queries, most=10).orderBy("query_id", "rank").collect():
        exact.setdefault(r.query_id, []).append(r.vec_id)
    for r in nearest.nearest_neighbours(given, queries, most=20).orderBy("query_id", "rank").collect():
        near_ones.setdefault(r.query_id, []).append(r.vec_id)
    weights = np.floor(1024 * table)
    asked = [i for i in range(len(ids)) if ids[i] % 100 == 0]
    assert all(exact[ids[i]] == best(i, weights, 10) for i in asked)
    assert np.mean([len({*near_ones[ids[i]]} & {*best(i, table, 20)}) / 20 for i in asked]) >= 0.9


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary(os.environ["TOKENIZER_DIR"]) == vocabulary()
