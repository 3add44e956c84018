"""Text operators against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadlens.llm import contamination, simhash
from roadlens.llm.components import component_roots
from roadlens.llm.contamination import Passages, find_passages, is_contaminated, words_hit, words_of
from roadlens.llm.corpus import with_known_language
from roadlens.llm.languages import learn_languages, pieces_of, runs_of, with_languages
from roadlens.llm.pieces import PieceCodec, Vocabulary, count_pieces, encode_texts
from roadlens.llm.simhash import fingerprint, keep_one_of_each, near_duplicates
from roadlens.llm.token_counts import length_histogram
from roadlens.llm.toxicity import Lexicon, Scorer, fold, learn_lexicon, with_toxicity


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(rng: random.Random, n: int, size: int = 40) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def passages_by_hand(text: str | None, items: list[tuple[int, str | None]], span: int):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    own, hit, keys = split(text), set(), set()
    for key, item in items:
        item = split(item)
        n = min(span, len(item))
        runs = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i : i + n]) in runs:
                hit.update(range(i, i + n))
                keys.add(key)
    return len(own), len(hit), sorted(keys)


@pytest.mark.parametrize("block", [20_000_000, 100])
def test_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
    rng = random.Random(3)
    items = [(i, words(rng, rng.choice([0, 1, 4, 9, 13, 14, 40]), 300)) for i in range(12)] + [(50, None), (51, "w1 " * 30), (52, "w1 " * 30)]
    texts = [None, "", "w1 " * 200, "W1,w1" * 20]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        cut = item.split()[rng.randrange(3) :]
        texts.append(f"{words(rng, rng.randrange(30), 300)} {' '.join(cut)} {words(rng, rng.randrange(300), 300)}")
    # The extra column bears the name of a new one.
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).select("doc_id", "n_words", words_hit(), "items").collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in found} == {i: passages_by_hand(t, items, 13) for i, t in enumerate(texts)}


def test_long_repetitive_texts_are_searched_quickly():
    """Made-up texts of a few words over and over, a megabyte each."""
    passages = Passages([(1, b"a " * 20_000), (2, b"b a " * 20_000)], 13)
    for text, spans, keys in [(b"a " * 500_000, [(0, 500_000)], {1}), (b"a b " * 250_000, [(0, 500_000)], {2}), ((b"a " * 12 + b"b ") * 40_000, [], set())]:
        began = time.monotonic()
        assert passages.search(words_of(text)) == (spans, keys)
        assert time.monotonic() - began < 20


def test_contamination_needs_a_twentieth_of_the_words(spark):
    item = " ".join(f"x{i}" for i in range(13))
    docs = spark.createDataFrame([(n, f"{item} {'y ' * n}") for n in (0, 247, 248)], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).select("doc_id", is_contaminated()).collect()
    assert dict(map(tuple, found)) == {0: True, 247: True, 248: False}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).count() == 0
    assert near_duplicates(docs).count() == 0
    assert with_languages(docs, learn_languages(docs)).count() == 0
    assert length_histogram(docs.select(F.length("text").alias("n_pieces"))).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_passages(one, none).first()["n_words"] == 2
    assert with_languages(one, learn_languages(docs)).first()["main_language"] == "und"


def test_fingerprint_takes_the_majority_of_bits(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 5)
    text = "The cat\tsat on É the mat the cat sat on the mat"
    split = text.replace("T", "t").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(split[i : i + 3]), 42) for i in range(len(split) - 2)]
    assert fingerprint(text.encode(), 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("tile, together", [(4096, 1024), (8, 4)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, tile, together):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "TOGETHER", together)
    rng = random.Random(5)
    values = [0]
    for _ in range(150):
        values.append(rng.choice([rng.getrandbits(64), rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))]))
    values = np.unique(np.array(values, np.uint64))
    group = {int(v): int(v) for v in values.view(np.int64)}
    changed = True
    while changed:
        changed = False
        for a in values:
            near = [int(v) for v in values[np.bitwise_count(values ^ a) <= 2].view(np.int64)]
            least = min(group[v] for v in near)
            changed |= any(group[v] != least for v in near)
            group.update({v: least for v in near})
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long"), 2)
    assert dict(map(tuple, component_roots(links).collect())) == {v: g for v, g in group.items() if list(group.values()).count(g) > 1}


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(map(tuple, component_roots(edges).collect()))
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    text = words(random.Random(1), 50, 1000)
    rows = [(5, text), (3, text), (3, text), (9, None), (8, ""), (7, words(random.Random(2), 50, 1000)), (None, text)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] or -1 for r in kept) == [3, 7, 8]


def test_groups_keep_one_document_whatever_their_ids(spark):
    a, b, c = (words(random.Random(i), 50, 1000) for i in range(3))
    rows = [(1, a, "x"), (1, b, "x"), (2, b, "x"), (None, c, "x"), (None, c, "x"), (None, c, "y")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, a), (1, b), (0, c)])


def test_pieces_equal_the_library_and_decode_exactly(spark, model_file, monkeypatch):
    import sentencepiece

    monkeypatch.setattr("roadlens.llm.pieces.COMMIT_EVERY", 32)
    codec, library, rng = PieceCodec(Vocabulary.load(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file), random.Random(7)
    texts = ["", " ", "  a\n\n b\t", "é中𝄞", "<s><0x41>", " " * 500, "ab" * 700, "…”.,’ x²."]
    texts += ["".join(rng.choices("aaabcdeeehilnnorstu   .,'\n01éß”", k=rng.randrange(60))) for _ in range(1500)]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32)
        assert ids.tolist() == library.encode(text), text
        assert codec.decode(ids) == text
    rows = spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (3, "", "x"), (4, "\u2581", "x")], "doc_id long, text string, exact string")
    found = {r["doc_id"]: (r["piece_ids"], r["n_pieces"], r["exact"]) for r in encode_texts(rows, codec.v).collect()}
    assert found[1] == (library.encode("a b"), 2, True)
    assert found[2] == (None, 0, None) and found[3] == ([], 0, True) and found[4][2] is False
    assert [r["n_pieces"] for r in count_pieces(rows, codec.v).orderBy("doc_id").collect()] == [r[1] for _, r in sorted(found.items())]


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 5, 1023, 1024, 5000, 5000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in [*lengths[1:], None]], "n_pieces long")).collect()
    assert len(rows) == len(set(lengths))
    for r in rows:
        n = r["n_tokens"]
        assert r["docs"] == lengths.count(n) and r["docs_from"] == sum(x >= n for x in lengths)
        assert r["tokens_from"] == sum(x for x in lengths if x >= n)
        assert r["kept_tokens"] == sum(min(x, n) for x in lengths)
        assert r["quantile"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))


def test_languages_of_mixed_and_empty_texts(spark):
    # Made-up languages of a few words each.
    english, french = "the water under that bridge with them", "une maison avec leur chien que nous"
    greek = "και το νερό"
    docs = spark.createDataFrame([(1, english, "en"), (2, french, "fr"), (3, greek, "el"), (4, None, "fr"), (5, "text", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, f"{english} {english}. {french} {french} {french}"), (2, None), (3, "12 !"), (4, "νερό")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in with_languages(asked, learn_languages(docs)).collect()}
    assert [s["lang"] for s in found[1]["language_spans"]] == ["en", "fr"] and found[1]["main_language"] == "fr"
    assert found[1]["language_spans"][1]["start"] == 2 * len(english) + 3
    assert found[2]["main_language"] == found[3]["main_language"] == "und"
    assert found[4]["main_language"] == "el"


def test_long_words_are_labelled_to_their_end(spark):
    # Made-up languages of a few words each, written without spaces.
    english, french = "thewaterunderthatbridgewiththem", "unemaisonavecleurchienquenous"
    docs = spark.createDataFrame([(1, english, "en"), (2, french, "fr")], "doc_id long, text string, lang string")
    text = f"{english * 3}{french * 9}"
    found = with_languages(spark.createDataFrame([(text,)], "text string"), learn_languages(docs)).first()
    first, second = found["language_spans"]
    assert (found["main_language"], first["lang"], second["lang"]) == ("fr", "en", "fr")
    assert first["start"] == 0 and first["end"] == second["start"] and second["end"] == len(text)
    assert found["language_share"] == (second["end"] - second["start"]) / len(text)
    assert [r for p in pieces_of(text) for r in (p[i : i + 3] for i in range(len(p) - 2))] == runs_of(text)


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_whether_or_not_a_language_is_known(spark, lang):
    rows = [(1, "the water", lang), (2, "το νερό", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    kept = with_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {1: lang, 2: lang}


def test_toxic_terms_are_found_in_disguise(spark):
    rng = random.Random(4)
    # An invented word stands for an insult; "grubnak fish" is a harmless phrase.
    rows = [(i, f"{words(rng, 30)} {'grubnak' if i % 2 else 'grubnak fish' if i % 40 == 0 else ''} {words(rng, 9)}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    asked = ["such a grubnak there", "such a GRUBN4K there", "such a grubnаk there", "such a thing there", "such a grubnak fish there", "", None]
    scores = [r["toxicity"] for r in with_toxicity(spark.createDataFrame(list(enumerate(asked)), "n int, text string"), lexicon).orderBy("n").collect()]
    assert min(scores[:3]) > 0.7 > 0.3 > max(scores[3:]) and scores[5] == scores[6]
    assert fold("Tr4sh$$$, Ünd") == " trash und "
    assert with_toxicity(docs, learn_lexicon(docs, docs.where("label = 0"))).where("toxic_terms > 0").count() == 0


def test_signs_for_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, "½ ² ⅷ ① 42", None), (4, "½the²", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["main_language"], r["language_share"]) for r in with_languages(docs, learn_languages(docs)).collect()}
    assert found == {1: ("en", 1.0), 2: ("de", 1.0), 3: ("und", 0.0), 4: ("en", 1.0)}


def test_many_languages_need_little_memory(spark):
    # Made-up languages, each with an alphabet of its own.
    letters = [chr(0x4E00 + i) for i in range(4000)]
    rng = random.Random(8)
    texts = [(i, " ".join("".join(rng.choices(letters[i * 20 : i * 20 + 20], k=5)) for _ in range(200)), f"l{i:03}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    assert len(model.runs) > 50_000 and model.gains.nbytes + model.known.nbytes < 2_000_000
    assert all(r["main_language"] == r["lang"] for r in with_languages(docs, model).collect())


def test_long_texts_of_excused_terms_take_little_time():
    scorer = Scorer(Lexicon({"bad": 3.0}, ["bad luck"], 1.0, 0.0))
    begun = time.monotonic()
    assert scorer.density("bad luck " * 60_000) == (0.0, 0)
    assert scorer.density("bad luck " * 60_000 + "bad")[1] == 1
    assert time.monotonic() - begun < 20
