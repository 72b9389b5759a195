"""The corpus operators against brute force, the tokenizer libraries and planted cases, on rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from farpoint.llm import decontamination, fingerprints, language, line_templates, near_dedup, phrase_dedup, pieces, recurrence, substring_dedup, token_counts, toxicity
from farpoint.llm.components import connected_components

SCHEMA = "doc_id long, text string, score int, kept string"
ODD = [None, "", " ", "a", "\n\n", "x" * 3000, "日本語 ❤️ é ́x \x1cz \u0085", "it's <|endoftext|> A", "  two  spaces \n\n c\td ", "▁x▁ ▁"]


def prose(rng: random.Random, words: int, vocabulary: int = 300) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', '', '.', chr(10) + 'Next'])}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Random prose, shared passages, copies with edits, repeated rows and odd texts; two columns have names that operators return."""
    rng = random.Random(4)
    passage, base = prose(rng, 90), prose(rng, 150)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(30)]
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(8)]
    for _ in range(12):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [texts[0], base, base] + ODD
    rng.shuffle(texts)
    made = [(i, t, 7, "k") for i, t in enumerate(texts)]
    return made + [made[3], (None, passage, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("crowd", [4096, 2])
def test_repeated_strings(docs, rows, nothing, monkeypatch, crowd):
    monkeypatch.setattr(recurrence, "CROWD", crowd)
    count = Counter(b[i : i + 400] for _, t, *_ in rows for b in [(t or "").encode()] for i in range(len(b) - 399))
    expected = Counter()
    for i, text, *_ in rows:
        body = (text or "").encode()
        gone = [False] * len(body)
        for at in range(len(body) - 399):
            if count[body[at : at + 400]] > 1:
                gone[at : at + 400] = [True] * 400
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        expected[i, 7 if i is not None else None, len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone, strict=True) if not g)] += 1
    found = substring_dedup.remove_repeats(docs, ["doc_id", "score"]).collect()
    assert Counter((*r[:5], bytes(r[5])) for r in found) == expected
    assert substring_dedup.remove_repeats(nothing, ["doc_id"]).count() == 0


@pytest.mark.parametrize("crowd", [4096, 2])
def test_recurring_phrases(docs, rows, nothing, monkeypatch, crowd):
    monkeypatch.setattr(recurrence, "CROWD", crowd)
    first = {}
    for i, text, *_ in rows:
        words = words_of(text)
        for at in range(len(words) - 12 if i is not None else 0):
            first[tuple(words[at : at + 13])] = min(i, first.get(tuple(words[at : at + 13]), i))
    expected = Counter()
    for i, text, *_ in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for at in range(len(words) - 12 if i is not None else 0):
            if first[tuple(words[at : at + 13])] < i:
                gone[at : at + 13] = [True] * 13
        expected[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)] += 1
    assert Counter(map(tuple, phrase_dedup.remove_recurring_phrases(docs, ["doc_id"]).collect())) == expected
    assert phrase_dedup.remove_recurring_phrases(nothing, ["doc_id"]).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, rows, nothing, size):
    sets = []
    for i, text, *_ in rows:
        words = words_of(lower(text))
        sets.append((i, {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()))
    group = {i: i for i, _ in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if a is not None and b is not None and x and 100 * len(x & y) >= 80 * len(x | y) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = near_dedup.group_near_duplicates(docs, size=size).where("id is not null").collect()
    assert {r.id: r.component for r in found} == group
    assert {(r.id, r.n_shingles) for r in found} == {(i, len(s)) for i, s in sets if i is not None}
    assert near_dedup.group_near_duplicates(nothing).count() == 0


def test_near_duplicates_apart_from_the_centre_of_their_crowd(spark, monkeypatch):
    """Variants of one text, too far from it and from each other, of which some have a close copy."""
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 16)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base)]
    for i in range(60):
        words = base.copy()
        for at in rng.sample(range(0, 400, 4), 26):
            words[at] = f"v{i}x{at}"
        texts.append(" ".join(words))
        if i % 6 == 0:
            texts.append(f"{texts[-1]} more words")
    sets = [{tuple(t.split()[a : a + 2]) for a in range(len(t.split()) - 1)} for t in texts]
    near = [next(j for j, y in enumerate(sets) if len(x & y) >= 0.8 * len(x | y)) for x in sets]
    assert len(set(near)) == 61
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.id: r.component for r in near_dedup.group_near_duplicates(docs, size=2).collect()} == dict(enumerate(near))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 40)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(21), 0), 30: 30, 40: 30}


def test_links_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    links = spark.range(5).selectExpr("id as a", "id + 1 as b").mapInArrow(count, "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert seen.value == 5


def test_jobs_that_read_a_small_benchmark_do_not_follow_the_shuffle_partitions(spark):
    items = spark.range(200).selectExpr("cast(id as string) as item_id", "concat('item ', id) as text")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup("small benchmark", "")
        blocks = list(decontamination._blocks(items, "item_id", "text", 1 << 20))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small benchmark")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(blocks[0][0]) == sorted(map(str, range(200))) and len(blocks) == 1
    assert len(jobs) < 30


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_benchmark_passages(spark, docs, rows, nothing, block_bytes):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    source = words_of(rows[5][1], pattern) + words_of(rows[8][1], pattern) + ["w1"] * 20
    items = [(1, " ".join(source[:30]).upper()), (2, "A"), (3, None), (4, ""), (10, " ".join(source[10:24])), (5, "w3 w4 w5 w6"), (5, "w3 w4 w5 w6")]
    expected = Counter()
    for i, text, *_ in rows:
        words, hit, ids = words_of(lower(text), pattern), set(), set()
        for item, body in items:
            wanted = words_of(lower(body), pattern)
            n = min(13, len(wanted))
            windows = {tuple(wanted[a : a + n]) for a in range(len(wanted) - n + 1)} if n else set()
            at = [a for a in range(len(words) - n + 1) if tuple(words[a : a + n]) in windows]
            hit.update(x for a in at for x in range(a, a + n))
            ids.update([str(item)] * bool(at))
        expected[i, len(words), len(hit), tuple(sorted(ids))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark, ["doc_id"], block_bytes=block_bytes).collect()
    assert Counter((*r[:3], tuple(r["items"])) for r in found) == expected
    assert decontamination.find_benchmark_passages(nothing, benchmark, ["doc_id"]).count() == 0


def test_sentencepiece_codec(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter()
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[i, len(ids), tuple(ids), library.decode(ids)] += 1
    found = pieces.encode_and_decode(docs, ["doc_id"], path).collect()
    assert Counter((r.doc_id, r.n_tokens, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), r.decoded) for r in found) == expected


def test_merging_rows_and_single_chunks_agree():
    codec = pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chunks = [f"▁{w}" for w in ("thereating", "ñññ", "aaaaaaa", "", "x❤y", "...")]
    assert codec.merge_rows(chunks) == [np.array(codec.merge(c), "<u4").tobytes() for c in chunks]


def test_token_counts_fill_the_cache_once(docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    cache = str(tmp_path / "counts")
    for _ in range(2):
        assert Counter(map(tuple, token_counts.count_tokens(docs, ["doc_id"], path, cache, drops_spaces=True).collect())) == expected
        stored = docs.sparkSession.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() == len({" ".join(re.split(r"[ \t\r\n]+", t or "")).strip(" ") for _, t, *_ in rows})


def test_fingerprints_follow_descending_ids(docs, rows, nothing):
    found = fingerprints.compare_with_next(docs).collect()
    assert len(found) == len(rows)
    ordered = sorted(((i if i is not None else -1, t or "") for i, t, *_ in rows), key=lambda r: (-r[0], r[1]))
    expected = Counter((i if i >= 0 else None, len(t), fingerprints.edited(t, n)) for (i, t), (_, n) in zip(ordered, ordered[1:] + ordered[:1], strict=True))
    assert Counter((r.id, r.n_chars, r.edited) for r in found) == expected
    texts = {i: t or "" for i, t, *_ in rows}
    prints = {(texts[r.id], r.fingerprint) for r in found if r.id is not None}
    assert len(prints) == len({t for t, _ in prints}) == len({p for _, p in prints})
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprints.compare_with_next(nothing).count() == 0


def test_common_extensions():
    a, b = (fingerprints.PrefixHashes(t) for t in ("abcdeXfgh", "abcdYYfgh"))
    assert (a.common_start(b), a.common_end(b), a.likeness(a)) == (4, 3, 1.0)
    assert a.span(6, 9) == b.span(6, 9) != a.span(5, 8)


def test_languages_of_held_out_texts(spark, nothing):
    rng = random.Random(1)
    endings = {"aa": ["ung", "ich", "der"], "bb": ["cion", "los", "que"], "cc": ["eau", "oux", "les"]}
    made = [(i, " ".join(rng.choice("bdfgkmn") + rng.choice(endings[name]) for _ in range(40)), name) for i in range(240) for name in [sorted(endings)[i % 3]]]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 4 <> 0"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "12 34", None)], docs.schema)
    found = language.predict_language(docs.where("doc_id % 4 = 0").union(odd), ["doc_id", "lang"], model).collect()
    assert [r.lang_pred for r in found if r.doc_id >= 1000] == ["und", "und"]
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found if r.doc_id < 1000)
    assert language.predict_language(nothing, ["doc_id"], language.learn_languages(nothing.withColumn("lang", F.lit("aa")))).count() == 0


def test_toxic_texts_are_found(spark):
    """The toxic words are made up for this test."""
    rng = random.Random(2)
    made = []
    for i in range(1500):
        words = prose(rng, 60).split(" ")
        if toxic := i % 8 == 0:
            words[10:12] = rng.sample(["grumblax", "snorfel", "vexowort"], 2)
        made.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in made if r[0] % 2 == 0], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id % 3 <> 1"), labels.where("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, ["doc_id"], model).collect()}
    held = [(scores[i] >= 0.7, bool(t)) for i, _, t in made if i % 3 == 1]
    assert sum(a and b for a, b in held) >= 0.9 * sum(b for _, b in held)
    assert sum(a and not b for a, b in held) <= 0.02 * len(held)


def test_recurring_templates_are_dropped(spark, nothing):
    rng = random.Random(3)

    def letters(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))

    made = [(i, f"{letters(60)}\nServed by node {i} for user{i} at port 80\n\nAll rights reserved", i) for i in range(8)]
    copy = f"{letters(30)}\n{letters(40)}"
    made += [(i, copy, i) for i in range(8, 16)] + [(16, None, 1), (17, "", 1)]
    docs = spark.createDataFrame(made, "doc_id long, text string, line int")
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(found) == 18 and found[3].line == 3
    assert all(found[i].text == made[i][1].split("\nServed")[0] + "\n" for i in range(8))
    assert all(found[i].text == made[i][1] for i in range(8, 18))
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_short_pages_lose_their_boilerplate_and_copies_keep_their_text(spark):
    rng = random.Random(5)

    def letters(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))

    head, foot, article = letters(12), letters(9), [letters(60), letters(50)]
    own = [letters(8) for _ in range(8)]
    made = [f"{head}\n{line}\n{foot}" for line in own]
    # copies with one word replaced, long pages with a common line, and a page that has only this line
    copies = ["\n".join([article[0], article[1].replace(article[1].split(" ")[20 + i], "edited")]) for i in range(8)]
    common, long = letters(6), [letters(70) for _ in range(5)]
    made += copies + [f"{line}\n{common}" for line in long] + [common]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [found[i] for i in range(22)] == own + copies + long + [""]


def test_edited_copies_keep_their_lines(spark):
    """A thousand copies of one text, each with a few other words, beside pages with a common line."""
    rng = random.Random(7)

    def letters(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))

    base, common, made = [letters(12) for _ in range(12)], letters(7), []
    for _ in range(1000):
        lines = [line.split(" ") for line in base]
        for _ in range(3):
            rng.choice(lines)[rng.randrange(12)] = letters(1)
        made.append("\n".join(" ".join(line) for line in lines))
    own = [letters(60) for _ in range(9)]
    docs = spark.createDataFrame(list(enumerate(made + [f"{line}\n{common}" for line in own])), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert sum(found[i] == text for i, text in enumerate(made)) == 1000
    assert [found[1000 + i] for i in range(9)] == own


def test_a_leaf_has_several_templates(spark):
    rng = random.Random(6)

    def letters(words: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))

    # names and forums are made up for the test
    own = [letters(60) for _ in range(16)]
    made = [f"{line}\nPosted by user {letters(2)} in forum {letters(1)}" for line in own[:8]]
    made += [f"{line}\nPosted by user comments are not moderated here" for line in own[8:]]
    single = f"{letters(60)}\nPosted by user request after the meeting ended"
    docs = spark.createDataFrame(list(enumerate(made + [single])), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [found[i] for i in range(17)] == own + [single]
