"""Text-corpus operators against brute force, exact round trips and held-out labels, on small and odd rows."""

from __future__ import annotations

import array
import os
import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterflow.llm import (chained_passages, credentials, decontamination, jaccard_join, line_dedup, packing, page_text,
                           quality_rules, tokens, toxicity, wavelet)
from meterflow.llm.tokens import token_ids, vocabulary_path
from meterflow.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids int, start string"


def made_up(n: int, seed: int) -> str:
    """Made-up words for the test, ten to a line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    return "\n".join(" ".join(words[k : k + 10]) for k in range(0, n, 10))


def changed(text: str, every: int) -> str:
    words = text.split(" ")
    return " ".join("changed" if k % every == 7 else w for k, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and blank texts, copies, near copies, a repeated row, a long text, clashing extra columns."""
    base = made_up(300, 1)
    texts = [None, "", "  \n\t ", "one", base, base, changed(base, 90), changed(base, 30), made_up(200, 2), "a  b \n\n c",
             made_up(9000, 3), "é " * 80, "same " * 120, base + "\n" + made_up(100, 4)]
    rows = [(k, t, "en" if k % 3 else None, None, len(t or ""), 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[8]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(None))


def token_bytes(text: str, end: int) -> bytes:
    return array.array("I", [*plain_tokenizer().encode(text, add_special_tokens=False).ids, end]).tobytes()


def test_packing_covers_every_token_once_without_padding(docs, texts):
    pieces, sequences = {}, {}
    for row in packing.pack_documents(docs).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length, row.context))
    for doc, text in texts.items():
        copies = 2 if doc == 8 else 1
        assert sum(len(ids) for _, ids in pieces[doc]) == copies * len(token_bytes(text, 1))
        if copies == 1:
            assert b"".join(ids for _, ids in sorted(pieces[doc])) == token_bytes(text, 1)
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at == parts[0][2] and at & (at - 1) == 0 and at <= 2048


def test_token_shards_round_trip(spark, docs, texts, tmp_path):
    wavelet.write_token_shards(docs, f"{tmp_path}/shards")
    start = 0
    for row in sorted(wavelet.read_token_shards(spark, f"{tmp_path}/shards").collect(), key=lambda r: r.start):
        assert bytes(row.ids) == token_bytes(texts[row.doc_id], 0) and row.start == start
        start += row.n_tokens


def test_wavelet_matrix_queries():
    tokens = np.random.default_rng(1).integers(0, 40, 3000).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all()
    assert [matrix.token(k) for k in range(0, 3000, 97)] == tokens[::97].tolist()
    assert matrix.count(7) == (tokens == 7).sum() and matrix.count(7, 100, 900) == (tokens[100:900] == 7).sum()
    assert matrix.positions(7) == np.flatnonzero(tokens == 7).tolist() and matrix.count(99) == 0


@pytest.mark.parametrize("size, percent, unit", [(3, 90, 1_000_000), (5, 80, 1_000_000), (5, 80, 300)])
def test_jaccard_components_match_brute_force(docs, texts, size, percent, unit, monkeypatch):
    monkeypatch.setattr(jaccard_join, "UNIT_SHINGLES", unit)  # small units cut blocks into bands and chunks
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(text.lower())
        sets[doc] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs, size, percent).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_documents_that_share_only_a_passage_are_not_searched(spark, monkeypatch):
    written, passage = {}, made_up(120, 50)

    def kept(df, name):
        written[name] = materialize(df, name)
        return written[name]

    monkeypatch.setattr(jaccard_join, "materialize", kept)
    rows = [(k, passage + "\n" + made_up(180, 60 + k)) for k in range(20)]
    rows.append((20, changed(rows[3][1], 90)))
    found = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: 3 if k == 20 else k for k in range(21)}
    assert sorted(r.doc_id for r in written["search-units"].collect()) == [3, 20]


def test_benchmark_passage_with_replaced_words_is_found(spark, docs):
    item = made_up(40, 9)
    benchmark = spark.createDataFrame([(1, item), (2, made_up(30, 10)), (3, None), (4, "too short"), (None, item)], "item_id long, text string")
    leaking = spark.createDataFrame([(100, made_up(50, 11) + " " + changed(item, 12) + " " + made_up(50, 12))], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs.select("doc_id", "text").union(leaking), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 1)] and found[0].n_words > 35


def test_benchmark_passage_is_found_wherever_a_fifth_of_its_words_is_replaced(spark):
    item, longer = made_up(13, 30).split(), made_up(45, 31).split()
    texts = [[*item[:k], "changed", *item[k + 1 :]] for k in range(13)]
    texts += [["changed" if k % 5 == first else w for k, w in enumerate(longer)] for first in range(5)]
    few = len(texts)
    texts += [["changed" if k in (2, 6, 10) else w for k, w in enumerate(item)]]  # too many of 13
    rows = [(k, " ".join([made_up(30, 50 + k), *words, made_up(30, 90 + k)])) for k, words in enumerate(texts)]
    rows.append((few + 1, " ".join(longer[-11:] + made_up(30, 32).split())))  # begins within the item
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(longer))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(found) == {(k, 1 if k < 13 else 2) for k in range(few)} | {(few + 1, 2)}
    assert all(found[k, 1].n_same == 12 and found[k, 1].n_words == 13 for k in range(13))
    assert all(found[k, 2].n_words == 45 and found[k, 2].n_same == 36 for k in range(13, few))
    assert found[few + 1, 2].start_word == 0 and found[few + 1, 2].n_same == 11


def test_line_runs_keep_their_first_copy(docs, texts):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[4].text == texts[4] and found[5].text == "" and found[0].text is None
    assert found[13].text == made_up(100, 4) and found[13].removed_lines == 30
    assert found[8].text == texts[8] and found[10].text == texts[10]


def test_single_repeated_lines_go_if_long_or_common(spark):
    long, common, chance = " ".join(made_up(20, 60).split()), "All rights reserved.", "So it is."
    rows = []
    for k in range(30):
        own = made_up(20, 200 + k).split("\n")
        rows.append((k, "\n".join(["}", own[0], *[long] * (k in (3, 9)), own[1], *[common] * (k % 2), *[chance] * (k in (4, 8))])))
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        gone = [line for line, first in ((long, 3), (common, 1)) if k > first and line in text]
        assert found[k].text == "\n".join(line for line in text.split("\n") if line not in gone) and found[k].removed_lines == len(gone)


def test_fuzzy_passage_points_at_first_document(spark):
    passage = made_up(120, 20)
    rows = [(1, made_up(90, 21) + "\n" + passage), (2, made_up(200, 22)), (3, changed(passage, 25) + "\n" + made_up(70, 23)), (4, None), (5, "")]
    found = chained_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(3, 1)}
    assert found[0].first_start >= 85 and found[0].end_word - found[0].start_word > 100


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in toxicity.toxicity_scores(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    caught = [r.predicted for r in rows if labels[r.doc_id]]
    assert sum(caught) > 0.6 * len(caught)
    assert sum(r.predicted for r in rows if not labels[r.doc_id]) < 0.01 * len(rows)


def test_page_text(spark):
    page = """<html><head><title>t</title></head><body><header>Site</header>%s<h2>Salt &amp; sea %d</h2><p>One <b>two</b>
        three<p>Four %d<div class="cookie-notice">We use</div><form>Name</form><section class="comments"><p>Nice</p></section>
        <footer>f</footer></body></html>"""
    pages = [(k, "http://a.example/%d" % k, page % ("<div class=top>Always here</div>", k, k)) for k in range(4)]
    pages += [(9, None, None), (10, "x", ""), (11, "http://b.example/", "<article><h1>T</h1><p>x&lt;y</article><p>after")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Salt & sea {k}\nOne two three\nFour {k}" for k in range(4)} | {9: "", 10: "", 11: "T\nx<y"}


def test_template_is_learned_on_pages_that_mark_an_article(spark):
    page = "<body><div class=story>Story %d</div><article><h3>Teaser %d</h3><div class=note>Read more of our stories</div></article></body>"
    pages = [(k, "http://c.example/%d" % k, page % (k, k)) for k in range(4)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Story {k}\nTeaser {k}" for k in range(4)}


@pytest.mark.parametrize("opening", [
    '<article style="overflow:hidden">', '<article aria-hidden="false">', '<article title="A hidden valley">', '<article class="post no-sidebar">',
    '<div class="has-sidebar"><article>', '<div class="widget"><article>', '<div data-class="menu">', '<article class="comment">'])
def test_harmless_attributes_keep_the_article(opening):
    page = f"<body>{opening}<p>Story</p><p hidden>secret</p><div class='site-footer cols'>foot</div></article></div><div class=comment-list><article>Nice</article></div>"
    blocks = [text for text, *_ in page_text.page_blocks(page)[1]]
    assert blocks == ["Story"]


def test_weak_credentials_need_complementary_parts(spark):
    # Made-up credentials for the test.
    key, secret = "AKIA" + "ABCDEFGH12345678", "Ab1/" * 10
    rows = [(1, f"é id {key} and {secret} at https://s3.example.com/x"), (2, f"only {secret} here"), (3, None),
            (4, "password = 'abcdefghijkl' token:short 0123456789abcdef"), (5, key + " far " * 100 + secret)]
    found = {r.doc_id: r for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in sorted(found[1].linked)] == [3, 4] and found[1].access[0].start == 5
    assert not found[2].linked and not found[5].linked and not found[3].access
    assert [(s.start, s.end) for s in found[4].assign] == [(0, 24)] and len(found[4].hex) == 1


def test_long_address_is_linked_with_the_key_at_its_end(spark):
    # Made-up credentials for the test.
    key, secret = "AKIA" + "ABCDEFGH12345678", "Ab1/" * 10
    text = "https://s3.example.com/?q=" + "x-" * 600 + "&id=" + key + " " + secret
    found = credentials.find_credentials(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert sorted((s.kind, s.start) for s in found.linked) == [(3, text.index(secret)), (4, 0)]


def test_quality_measures_and_guarantee(spark, docs, texts):
    measured = {r.doc_id: r for r in quality_rules.measure(docs).select("row.doc_id", *quality_rules.COUNTS).collect()}
    for doc, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else set()
        assert (measured[doc].n_words, measured[doc].word_chars) == (len(words), sum(map(len, words)))
        assert measured[doc].n_repeat_words == len(repeated) or len(words) >= 1000
    tail = spark.range(1).select(quality_rules.binomial_tail("3L", "200L", 0.05)).first()[0]
    assert abs(tail - 0.00905) < 1e-4


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none).count() == 0
    assert jaccard_join.jaccard_components(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert chained_passages.repeated_passages(none).count() == 0
    assert credentials.find_credentials(none).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name


def test_token_ids_equal_plain_calls(monkeypatch):
    """Made-up texts of words, marks, line breaks, other scripts and a special token, with a store that keeps overflowing."""
    monkeypatch.setattr(tokens, "KEPT_PIECES", 300)
    rng = random.Random(4)
    parts = ["a", "é", "²", "ß", "中", "\n", "\n\n", ".", ",", " ", "  ", "_", "1", "I'm", "<|endoftext|>", "\t", "ab", "Cd", "!?", "\u0301", "x" * 150]
    made = [None, *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000))]
    found = list(token_ids(pa.array(made), vocabulary_path(None), 7))
    assert found == [token_bytes(text or "", 7) for text in made]


def test_article_is_whole_and_alone(spark):
    """Made-up pages of a host: one stored three times, a subheading that all share, a teaser below, and unclosed tags."""
    page = "<body><main><h1>Dish %d</h1><h2>Ingredients</h2><p>Mix %d things in a bowl, let them rest for an hour and bake them until they are brown</p>%s</main><div class=next>Next up: dish %d</div></body>"
    pages = [(k, "http://a.example/", page % (k, k, "<blockquote>Quote</blockquote>" if k < 3 else "", k + 1)) for k in (0, 0, 0, 3, 4, 5)]
    pages.append((6, "http://a.example/", page % (6, 6, "", 7) + "<font>" * 5000 + "end"))
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Dish {k}\nIngredients\nMix {k} things in a bowl, let them rest for an hour and bake them until they are brown" + "\nQuote" * (k == 0) for k in (0, 3, 4, 5, 6)}
