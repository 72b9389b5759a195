"""Every corpus query and the corpus pipeline on small tables with odd rows, made up here, and on empty ones."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from farpoint.llm import lexical_search, line_quality, queries, whitening
from tests.llm.test_operators import lower, words_of

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
QUERIES = [
    queries.remove_repeated_strings, queries.fingerprint_documents, queries.count_document_tokens, queries.group_near_duplicates, queries.drop_recurring_lines,
    queries.identify_languages, queries.remove_recurring_phrases, queries.encode_documents, queries.score_documents_toxicity, queries.find_contaminated_documents,
    queries.judge_line_quality, queries.rank_benchmark_documents, queries.whiten_embeddings,
]


def sentences(rng, n, letters="aeioubdfgkmnrst"):
    words = ["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", "."]) for w in words) + "."


def write(spark, folder, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    items = [(i, sentences(rng, 16)) for i in range(6)] + [(6, "one"), (7, None), (8, ""), (3, "another text of an item")]
    texts = [(sentences(rng, rng.randrange(25, 120)), "aa") for _ in range(60)] + [(sentences(rng, 60, "pqrvwxyzöé"), "bb") for _ in range(40)]
    copied = texts[0][0]
    texts += [(copied, "aa"), (copied + " more", "aa"), (f"{sentences(rng, 40)} {items[0][1]}", "aa"), (items[1][1], "aa"), (None, None), ("", None), ("12 34 ½", "aa")]
    # one very long text, one that repeats itself, and pages made of menus, symbols and capitals
    texts += [(" ".join(sentences(rng, 50) for _ in range(3000)), "aa"), ("word " * 3000, "aa"), ("\n".join(["Home | News | Sport | Contact"] + [sentences(rng, 30)] * 2), "aa")]
    texts += [("\n".join(" | ".join(sentences(rng, 2) for _ in range(9)) for _ in range(4)), "aa"), (" ".join(f"{w}$$$" for w in sentences(rng, 50).split()), "aa"), (sentences(rng, 50).upper(), "aa")]
    made = np.random.default_rng(2).normal(size=(40, 6)) * [5, 4, 3, 2, 1, 0]
    vectors = [(i, [float(x) for x in v], 0) for i, v in enumerate(made)] + [(40, None, 0), (41, [1.0] * 5 + [None], 0), (42, [1.0] * 5 + [float("nan")], 0), (43, [], 0), (44, [2.0], 0)]
    return {
        "documents": [(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(texts)],
        "embeddings": vectors,
        "benchmark": items,
        "labels": [(i, 1, int(i % 9 == 0)) for i in range(len(texts))],
    }


@pytest.fixture(scope="module")
def root(spark, tables, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("nothing"), {})


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0


@pytest.mark.parametrize("query", [q for q in QUERIES[:11]], ids=lambda q: q.__name__)
def test_every_document_has_one_row(spark, root, tables, query):
    found = query(spark, root).select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in tables["documents"]]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_digests_of_tokens(spark, root, tables):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    words = tokenizers.Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    coded = {r.doc_id: tuple(r[1:]) for r in queries.encode_documents(spark, root).collect()}
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.count_document_tokens(spark, root).collect()}
    for i, text, *_ in tables["documents"]:
        ids = pieces.encode(text or "", add_bos=True, add_eos=True)
        assert coded[i] == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(pieces.decode(ids).encode()))
        n = len(words.encode(text or "", add_special_tokens=False).ids)
        assert counted[i] == (len((text or "").encode()), n, n > 2048)


def test_folds_and_letters(spark, root, tables):
    toxic = {r.doc_id: r for r in queries.score_documents_toxicity(spark, root).collect()}
    languages = {r.doc_id: r for r in queries.identify_languages(spark, root).collect()}
    for i, text, *_ in tables["documents"]:
        fold = zlib.crc32(str(i).encode())
        assert toxic[i].held_out == (fold % 3 == 1) and languages[i].held_out == (fold % 4 == 2)
        assert 0 <= toxic[i].score <= 1 and toxic[i].predicted == int(toxic[i].score >= 0.7)
        assert (languages[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))


def test_quality_measures(spark, root, tables):
    found = {r.doc_id: r for r in queries.judge_line_quality(spark, root).collect()}
    for i, text, *_ in tables["documents"]:
        words = words_of(text)
        windows = Counter(tuple(words[a : a + 8]) for a in range(len(words) - 7))
        again = {a + b for a in range(len(words) - 7) if windows[tuple(words[a : a + 8])] > 1 for b in range(8)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert tuple(found[i][1:7]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and found[i].kept)
    # prose stays; a text of 16 words, ones without words, a repeated word and pages of menus, symbols or capitals go
    assert [i for i, r in sorted(found.items()) if not r.kept] == [103, 104, 105, 106, 108, *range(109, 113)]


@pytest.mark.parametrize(("line", "fault"), [
    ("", None), ("A short line of prose.", None), ("It costs $50, or $60 with tax & delivery.", None), ("# 1. Heading with many words in it", None),
    ("Home > News > Sport", "navigation"), ("Home | About us | Contact", "navigation"), ("© 2020 All rights reserved", "boilerplate"),
    ("Read more", "punctuation"), ("BUY NOW AND SAVE MORE THAN EVER BEFORE", "capitals"), ("*** ### $$$", "symbols"), ("一个没有空格的句子也是一整行文字而不是一个碎片所以它应该留下来", None),
])
def test_line_rules(line, fault):
    assert line_quality.line_fault(line) == fault


@pytest.mark.parametrize("size", [1, 8192])
def test_search_equals_brute_force(spark, root, tables, monkeypatch, size):
    monkeypatch.setattr(lexical_search, "BUCKET", 7)
    monkeypatch.setattr(lexical_search, "QUERIES", 4 * size)
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    docs = [(i, Counter(words_of(lower(t), pattern))) for i, t, *_ in tables["documents"]]
    docs = [(i, c) for i, c in docs if c]
    total = sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    expected = []
    for item, text in tables["benchmark"]:
        scores = defaultdict(int)
        for term in set(words_of(lower(text), pattern)) & set(df):
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[term] + 1)))
            for i, c in docs:
                if term in c:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * sum(c.values()) * len(docs) // total)))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:10]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.rank_benchmark_documents(spark, root).collect())) == sorted(expected)


def test_whitened_vectors(spark, root, tables):
    found = queries.whiten_embeddings(spark, root).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array([v for i, v, _ in tables["embeddings"] if i < 40], np.float32).astype(float)) + 100000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    # the last entry is the same in all vectors, so there are five components
    assert found.vec_id.tolist() == np.repeat(range(40), 5).tolist() and found.component.tolist() == list(range(1, 6)) * 40
    got, expected = found.whitened.to_numpy().reshape(40, 5), (x - x.mean(0)) @ vectors / np.sqrt(values)
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert found.deviation.tolist() == np.repeat(((40 * x - x.sum(0)) ** 2).sum(1), 5).tolist()
    assert np.allclose(found.explained[:5], values / np.trace(np.cov(x.T, bias=True))) and found.identity_error.max() < 1e-9


def test_components_of_equal_and_near_eigenvalues():
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    for spectrum in ([7, 7, 7, 3, 3 + 1e-9, 1, *[0] * 24], [1.0] * 30, range(30, 0, -1)):
        matrix = basis @ np.diag(np.array(spectrum, float)) @ basis.T
        values, vectors = whitening.leading_components(matrix, 8)
        assert np.allclose(values, sorted(spectrum, reverse=True)[:8], atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(8), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-8)
    assert np.allclose(whitening.leading_components(np.array([[4.0]]), 8)[0], [4])


def test_pipeline(spark, tmp_path):
    rng = random.Random(9)
    items = [(0, sentences(rng, 20))]
    clean = [f"{sentences(rng, 60)}\n{sentences(rng, 40)}" for _ in range(30)]
    menu = "Home page and news for all of our readers"
    texts = [f"{menu}\n{t}" for t in clean] + [clean[0] + " again.", clean[1], items[0][1], None, "", "12 34", " ".join(sentences(rng, 50) for _ in range(2000))]
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(texts)]
    folder = write(spark, tmp_path / "corpus", {"documents": rows, "benchmark": items})
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # copies, the benchmark's passage and texts without letters go; everything else stays without its menu
    assert sorted(found) == [*range(30), len(texts) - 1]
    for i, text in [*enumerate(clean), (len(texts) - 1, texts[-1])]:
        ids = pieces.encode(text, add_bos=True, add_eos=True)
        assert (found[i].text, found[i].n_tokens) == (pieces.decode(ids), len(ids))


def test_pipeline_of_an_empty_table(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0
