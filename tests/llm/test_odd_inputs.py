"""Texts, pages and tables that once gave wrong results: subjects named like menus, clashing columns, lone letters.

All pages, texts and packets are made up for these tests.
"""

from __future__ import annotations

import numpy as np

from fernlake.llm import decontaminate, language, pages, secrets, simhash, toxicity


def page(n: int, body: str) -> str:
    return (f'<html><body><nav><a href="/">Home</a></nav><article><h1>Title {n}</h1>{body}</article>'
            '<footer>About us</footer></body></html>')


def test_subjects_named_like_menus_stay_in_the_article():
    body = ('<p>Opening words number {0}.</p><section id="search"><h2 id="related-work">Related work</h2>'
            '<p>Others did {0} things.</p></section><div class="share">Share this</div>')
    texts = pages.extract_group([page(n, body.format(n)) for n in range(8)])
    assert texts[3] == "Title 3\nOpening words number 3.\nRelated work\nOthers did 3 things."


def test_subheadings_of_all_pages_stay():
    body = "<h2>Ingredients</h2><p>{0} eggs and {0} spoons of flour.</p><h2>Steps</h2><p>Stir {0} times.</p>"
    inside = pages.extract_group([page(n, body.format(n)) for n in range(8)])
    assert inside[2].split("\n")[1::2] == ["Ingredients", "Steps"]
    plain = pages.extract_group([page(n, body.format(n)).replace("article", "div") for n in range(8)])
    assert plain == inside


def test_a_very_long_text_is_scanned_in_linear_time():
    chance = np.random.default_rng(3)
    scores = np.where(chance.random(1_000_000) < 0.3, 2.0, -1.0)
    # Each segment starts lower than the last and ends lower too, the worst case for a walk back.
    falling = np.tile([1.0, -1.5], 500_000)
    assert len(toxicity.maximal_segments(falling)) == 500_000
    assert sum(end - start for start, end, _ in toxicity.maximal_segments(scores)) <= len(scores)


def test_one_letter_among_signs_has_a_language(spark, piece_model):
    docs = spark.createDataFrame([(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de")] * 20,
                                 "id long, text string, lang string")
    model = language.learn_languages(spark, docs, "id", "text", "lang", piece_model)
    odd = spark.createDataFrame([(1, "12 m²"), (2, "12 ²"), (3, None)], "id long, text string")
    found = {r["id"]: r["lang_pred"] for r in language.predict_languages(odd, "id", "text", model).collect()}
    assert found[1] in ("de", "en") and found[2] == found[3] == "und"


def test_near_duplicates_beside_a_column_named_root(spark):
    docs = spark.createDataFrame([(i, "one text that two rows hold" if i < 3 else None, "r") for i in range(1, 5)],
                                 "id long, text string, root string")
    kept = simhash.one_per_group(spark, docs, "id", "text")
    assert kept.columns == docs.columns and sorted(r["id"] for r in kept.collect()) == [1, 3]


def test_short_benchmark_items_are_reported_or_searched(spark):
    items = spark.createDataFrame([(1, "Blue  whale"), (2, "a question that is long enough"), (3, None)],
                                  "item long, text string")
    docs = spark.createDataFrame([(1, "the blue whale sings")], "id long, text string")
    left_out = decontaminate.unsearched_items(items, "item", "text")
    assert sorted(r["item"] for r in left_out.collect()) == [1, 3]
    search = (docs, "id", "text", items, "item", "text")
    assert decontaminate.benchmark_matches(*search).count() == 0
    assert [tuple(r) for r in decontaminate.benchmark_matches(*search, shortest=1).collect()] == [(1, 1, 0)]


def test_network_messages_are_no_keys():
    def der(tag: int, *content: bytes) -> bytes:
        body = b"".join(content)
        return bytes([tag, len(body)]) + body

    number, curve = der(2, b"\x01"), der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")
    request = der(0x30, number, der(4, b"public"), der(0xA0, number, number, number, der(0x30)))
    long_name = der(0x30, number, der(4, b"a community name of some length"), der(0xA0, number, number))
    assert not secrets.is_der_key(request) and not secrets.is_der_key(long_name)
    assert secrets.is_der_key(der(0x30, number, der(4, bytes(32)), der(0xA0, curve)))
    assert secrets.is_der_key(der(0x30, der(2, b"\0"), *[der(2, b"\x11" * 8)] * 8))
    assert secrets.is_der_key(der(0x30, der(2, b"\0"), der(0x30, curve), der(4, bytes(40))))
