"""Document operators against plain versions of their rules. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import similar_documents as similar
from ledgerflow.llm.decontamination import covered_words, find_contamination
from ledgerflow.llm.language import LanguageModel, identify_language, learn_languages, vocabulary
from ledgerflow.llm.lines import remove_repeated_passages
from ledgerflow.llm.packing import best_fit_decreasing, id_bytes, pack_documents
from ledgerflow.operators.components import connected_components

DOCUMENT = "doc_id long, text string, n_shingles string, id string, words string"


def made_up_documents(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCUMENT)


def sentence(rng, n, words=4000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def roots(n, links):
    found = list(range(n))
    for _ in range(n):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200}


@pytest.mark.parametrize("part_shingles", [400_000, 150])
def test_similar_documents_equal_brute_force(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(similar, "PART_SHINGLES", part_shingles)
    rng = random.Random(3)
    base = sentence(rng, 60).split()
    copies = []
    for _ in range(25):  # near copies of one text, some too far from it
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        copies.append(" ".join(words))
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "A  b\nc", *copies, copies[0], *[sentence(rng, 40) for _ in range(20)]]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(made_up_documents(spark, texts)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, roots(len(sets), links)))}


def test_no_task_holds_a_whole_family_of_unlinked_templates(spark, monkeypatch):
    compare, largest = similar.compare_parts, []

    def recorded(members, percent):
        largest.append(members.groupBy("family", "part", "block").count().agg(F.max("count")).first()[0] or 0)
        return compare(members, percent)

    monkeypatch.setattr(similar, "PART_SHINGLES", 1000)
    monkeypatch.setattr(similar, "compare_parts", recorded)
    rng = random.Random(13)
    template = sentence(rng, 50)
    pages = [f"{template} {sentence(rng, 14, 10**9)}" for _ in range(150)]  # 46 of 60 shingles are shared
    pages.append(f"{pages[0]} end")
    found = {r.doc_id: r.component_id for r in similar.similar_documents(made_up_documents(spark, pages)).collect()}
    assert found == {i: i for i in range(150)} | {150: 0}
    assert len(largest) == 3 and max(largest) < 75


def test_similar_documents_of_an_empty_table(spark):
    assert similar.similar_documents(made_up_documents(spark, []).where("false")).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    items = [sentence(rng, n, 30) for n in (14, 10, 3, 1)] + ["", None, "Wort ÉTÉ"]
    pieces = [*(i for i in items if i), "w1 w2 w3", "wort ÉTÉ!", "wort été"]
    texts = [None, "", *[" -- ".join([sentence(rng, 5, 30), rng.choice(pieces), sentence(rng, 4, 30)]).upper() for _ in range(40)]]
    texts = [t and t.replace("É", "É") for t in texts]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    expected = {}
    for d, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for k, item in enumerate(items):
            own = split(item)
            for s in range(max(1, len(own) - 9)) if own else []:
                window = own[s : s + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(k))
        expected[d] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_contamination(made_up_documents(spark, texts), benchmark).withColumn("hit", covered_words(F.col("hits"))).collect()
    assert {r.doc_id: (r.n_words, r.hit, sorted({i for h in r.hits for i in h["items"]})) for r in rows} == expected


def test_repeated_passages_stay_in_one_document(spark):
    rng = random.Random(7)
    passage = "\n".join(sentence(rng, 26) for _ in range(2))
    own = [sentence(rng, 30) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n{passage}\nshort line", f"{own[3]}\nshort line", None, ""]
    got = {r.doc_id: r.text for r in remove_repeated_passages(made_up_documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: own[1], 2: f"{own[2]}\nshort line", 3: texts[3], 4: None, 5: ""}


def test_pipeline_keeps_rows_without_id_and_one_row_of_each_id(spark):
    rng = random.Random(17)
    texts = [sentence(rng, 40) for _ in range(4)]
    rows = [(2**60 + 1, texts[0], "a", 0), (None, texts[1], "b", 0), (None, texts[2], None, 0), (7, texts[3], "d", 0), (7, texts[3], "d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    plain = lambda found: sorted((tuple(r) for r in found.collect()), key=str)
    expected = [(i, t, s, len(t)) for i, t, s, _ in rows]
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert plain(cleaned) == sorted(expected, key=str)
    assert plain(corpus_pipeline.keep_one_of_similar(spark, cleaned, "")) == sorted(expected[:4], key=str)


def test_pipeline_keeps_unlabelled_documents_and_fills_their_language(spark):
    rng = random.Random(23)
    words = {"de": "der die und nicht wir haben ein haus garten".split(), "en": "the and not we have a house garden with".split()}
    made = lambda lang: " ".join(rng.choices(words[lang], k=30))
    rows = [(i, made(x), x) for i, x in enumerate(["de", "en"] * 20)] + [(100, made("de"), None), (101, made("en"), None), (102, "123 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i: lang for i, _, lang in rows[:40]} | {100: "de", 101: "en"}
    assert corpus_pipeline.keep_known_languages(spark, docs.where("lang is null"), "").count() == 3


@pytest.mark.parametrize("line_words", [11, 15, 19])
def test_repeated_passages_of_short_lines_go(spark, line_words):
    rng = random.Random(line_words)
    passage = "\n".join(sentence(rng, line_words) for _ in range(60 // line_words))
    own = [sentence(rng, 8) for _ in range(6)]
    texts = [f"{own[2 * i]}\n{passage}\n{own[2 * i + 1]}" for i in range(3)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(made_up_documents(spark, texts)).collect()}
    assert got[0] == texts[0]
    assert [got[1], got[2]] == [f"{own[2]}\n{own[3]}", f"{own[4]}\n{own[5]}"]


def test_packing_keeps_every_id_once(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    rng = random.Random(9)
    texts = [None, "", "a", *[sentence(rng, rng.randrange(1, 900)) for _ in range(60)], "tab\tand  spaces", "Привет, мир"]
    rows = pack_documents(made_up_documents(spark, texts), path).collect()
    whole = id_bytes(path).whole
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        total = len(whole(text or "")) // 4 + 1
        assert [s for s, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) == total == next(r.doc_tokens for r in rows if r.doc_id == i)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    assert sum(r.length for r in rows) / (1024 * len(sequences)) > 0.9


def test_ids_equal_those_of_the_tokenizer(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    for text in ("end <|endoftext|> next", "a<|endoftext|>b  c", "plain words, twice\nplain words"):
        assert np.frombuffer(id_bytes(path).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.random.default_rng(1).integers(1, 65, 400)
    sequence, _ = best_fit_decreasing(lengths, 64)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [r for r in room if r >= lengths[i]]
        if fitting:
            room[room.index(min(fitting))] -= lengths[i]
        else:
            room.append(64 - lengths[i])
    used = np.bincount(sequence, weights=lengths)
    assert sorted(64 - used) == sorted(room)


def test_languages_of_held_out_documents(spark, tokenizers):
    sounds = {"aa": ["the", "ing", "tion", "and", "er"], "bb": ["der", "sch", "ein", "ung", "ich"]}
    rng = random.Random(11)
    text = lambda x: " ".join("".join(rng.choices(sounds[x], k=rng.randrange(1, 4))) for _ in range(12))
    learned = spark.createDataFrame([(text(x), x) for x in sounds for _ in range(60)], "text string, lang string")
    model = learn_languages(learned, f"{tokenizers}/piece_bpe_32k.model")
    asked = [None, "", "12² - ½", *[text("aa") for _ in range(20)], *[text("bb") for _ in range(20)]]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(made_up_documents(spark, asked), model).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in range(3, 43)] == ["aa"] * 20 + ["bb"] * 20
    assert all(0 < got[i][1] <= 1 for i in range(3, 43))


def test_word_scores_sum_all_segmentations(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    pieces = vocabulary(path).pieces
    numbers = {piece: i for i, piece in enumerate(pieces, start=1)}
    chances = np.random.default_rng(3).random((len(pieces) + 2, 2))
    chances[0] = 0

    def total(word):
        """Sum over all first pieces, and all ways to cut what follows."""
        if not word:
            return np.ones(2)
        known = [n for n in range(1, len(word) + 1) if n == 1 or word[:n] in numbers]
        return sum(chances[numbers.get(word[:n], -1)] * total(word[n:]) for n in known)

    longest = max(pieces, key=len)
    assert len(longest) > 12
    words = ["▁", "▁a", "▁being", "▁straße", "▁ñandú", "▁語", longest]
    scores = LanguageModel(["x", "y"], np.full(2, 0.5), chances, path).score_words(words)
    assert np.allclose(scores, [np.log(total(w)) for w in words])
