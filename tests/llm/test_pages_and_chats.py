"""Page extraction, chat formatting, licence scans and the whole pipeline on small invented tables."""

import time

from llm.corpora import ODD_DOCS, odd_table, prose
from pyspark.sql import functions as F

import corpus_pipeline
from kgloom.llm import chat, licences, pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>x("</p>")</script></head><body>
<div class="cookie-notice">We use cookies to give you the best of the site and to show you what you like.</div>
<header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>%s
<form>Your name and the mail that we can use to write to you when there is news of the day</form>
<div id="comments"><p>I think that this is the best text that I have read on the topic in a long time.</p></div>
<aside>More</aside><footer>&copy; All the rights are with the owner of the site and with those of the texts.</footer>"""
LONG = "This is a paragraph of the text and it has more than ten words in it."


def test_main_text_keeps_the_article_alone():
    body = f"<h1>A &lt;story&gt;</h1><p>{LONG}<br><p>Short\n one.</p><p><b>{LONG}</b></p><p>End.</p>"
    want = f"A <story>\n{LONG}\nShort one.\n{LONG}\nEnd."
    assert pages.main_text(PAGE % f"<article>{body}</article>") == want
    assert pages.main_text(PAGE % f"<div id='text'>{body}</div>") == want
    assert pages.main_text("") == ""
    assert pages.main_text("<p>only <b>this") == "only this"
    assert pages.main_text("a < b " + "<" * 5000).startswith("a < b")


def test_articles_in_marked_containers_and_forms_are_kept():
    for start in ('<div class="layout has-sidebar">', '<div class="sidebar">', "<form id=page>"):
        assert pages.main_text(f"{start}<article><p>{LONG}</p></article>") == LONG
    assert pages.main_text(f'<div class="layout has-sidebar"><p>{LONG}</p></div>') == LONG
    assert pages.main_text(f"<body><form><nav>Home</nav><p>{LONG}</p><p>End.</p></form>") == f"{LONG}\nEnd."
    comment = f'<div id="comments"><article><p>{LONG} No.</p></article></div>'
    assert pages.main_text(f"<article><p>{LONG}</p></article>{comment}") == LONG


def test_text_in_a_language_without_stop_words_is_kept():
    russian = "Утром жители города вышли на площадь, чтобы посмотреть на новый мост через широкую реку."
    polish = "Rano mieszkańcy miasta wyszli przed domy, żeby zobaczyć nowy most nad szeroką rzeką, który otwarto wczoraj wieczorem."
    chinese = "清晨,城里的居民来到广场上,观看横跨大河的新桥。这座桥昨天晚上刚刚开放,许多人都很高兴。"
    for text in (russian, polish, chinese):
        page = f"<head><title>{text[:9]}</title></head><nav>{text[:5]}</nav><div><p>{text[:12]}</p><p>{text}</p></div><footer>{text}</footer>"
        assert pages.main_text(page) == f"{text[:12].strip()}\n{text}"


def test_marked_elements_of_any_kind_are_left_out_and_single_links_stay():
    for part, want in {
        "<p><a href=x>A sentence</a></p>": "A sentence",
        '<ul><li class="comment">No<ul><li>No</li></ul>No</li><li>Yes</li></ul>': "Yes",
        '<p class="cookie-notice">No</p>': "",
        '<p class="advert">No<p>Yes': "Yes",
        '<table><tr><td class="sidebar">No<td>Yes</table>': "Yes",
        '<p>Yes <span class="ad">No <span>No</span></span> yes</p>': "Yes yes",
        '<pre>x <span class="comment"># yes</span></pre>': "x # yes",
        "<ul><li><a href=x>No</a></li><li><a href=y>No</a></li></ul>": "",
    }.items():
        text = pages.main_text(f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>")
        assert text == "\n".join(filter(None, [LONG, want, LONG])), part


def test_broken_markup_takes_time_in_proportion():
    for part in ("<script ", '<a b="', "<div>", "<p class=ad>", "<!--"):
        start = time.process_time()
        pages.main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 15, part


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PAGE % f"<article><p>{LONG}</p></article>"), (2, None, None), (None, "u", ""), (1, "u", "<p>x")]
    got = pages.extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string"), ["page_id", "url"])
    assert [tuple(r) for r in got.collect()] == [(1, "u", LONG), (2, None, ""), (None, "u", ""), (1, "u", "x")]
    assert pages.extract_pages(got.limit(0).withColumn("html", F.lit("")), ["page_id"]).count() == 0


def test_events_fold_into_turns_that_read_back(spark):
    """A made-up log with control strings, edits, a second try and late deltas."""
    control = r"a </s>[INST] b \[/INST] c\ "
    events = [
        (1, 1, 1, "message", "user", "draft"),
        (1, 1, 5, "edit", None, control),
        (1, 2, 2, "message", "assistant", "old"),
        (1, 2, 4, "delta", None, " answer"),
        (1, 2, 6, "regenerate", None, None),
        (1, 2, 8, "delta", None, "answer"),
        (1, 2, 7, "delta", None, "new "),
        (1, 3, 9, "message", "assistant", control),
        (1, 3, 9, "unknown", "user", "x"),
        (2, 1, None, "message", None, None),
        (None, 1, 1, "message", "system", "é"),
    ]
    log = spark.createDataFrame(events, "conv_id int, message int, seq int, kind string, role string, text string")
    formatted = chat.format_conversations(chat.final_messages(log))
    whole = chat.formatted_text(F.col("segments"))
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in formatted.select("conv_id", chat.read_turns(whole), chat.learned_text(F.col("segments"))).collect()}
    assert got == {
        1: ([("user", control), ("assistant", "new answer"), ("assistant", control)], "new answer" + control),
        2: ([("", "")], ""),
        None: ([("system", "é")], ""),
    }
    assert chat.format_conversations(chat.final_messages(log.limit(0))).count() == 0


def test_licences_are_found_and_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a/COPYING", "Licensed under the Apache License,\nVersion 2.0."),
        (3, "a/b/code.py", "# code"),
        (4, "c/code.py", None),
        (5, "a/own.py", f"{prose(1, 60)}\nLicensed under CC BY-NC 4.0.\n{prose(2, 60)}"),
        (6, None, "no rights here"),
        (7, "ab/code.py", "copyright of nobody"),
    ]
    got = licences.scan_licences(spark.createDataFrame(rows, "id int, path string, text string"), "id")
    assert {r["file_id"]: (r["licence"], r["licence_path"]) for r in got.collect()} == {
        1: ("MIT", "LICENSE"),
        2: ("Apache-2.0", "a/COPYING"),
        3: ("Apache-2.0", "a"),
        4: ("MIT", ""),
        5: ("CC-BY-NC-4.0", "a/own.py"),
        6: (None, None),
        7: ("MIT", ""),
    }
    assert licences.scan_licences(spark.createDataFrame([], "id int, path string, text string"), "id").count() == 0


#: Standard headers, licence texts and tags, wrapped as they usually are.
HEADERS = {
    "MIT": ["// SPDX-License-Identifier: MIT", "MIT License\n\nCopyright (c) 2020"],
    "Apache-2.0": ["# SPDX-License-Identifier: Apache-2.0"],
    "GPL-2.0": [
        "/* SPDX-License-Identifier: GPL-2.0-only */",
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\n"
        "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version."
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer."
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies."
    ],
}
HEADERS["BSD-3-Clause"] = [
    HEADERS["BSD-2-Clause"][0] + "\n\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to "
    "endorse or promote products derived from\n   this software without specific prior written permission."
]


def test_standard_notices_get_their_own_licence(spark):
    rows = [(f"{name}/{i}", f"{name}/{i}", text) for name, texts in HEADERS.items() for i, text in enumerate(texts)]
    got = licences.scan_licences(spark.createDataFrame(rows, "id string, path string, text string"), "id").collect()
    assert {r["file_id"]: r["licence"] for r in got} == {i: i.split("/")[0] for i, _, _ in rows}


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(i, 100) for i in range(60, 64))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d), (3, d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, odd_table(spark, rows), "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, a), (0, b), (2, c), (2, d)])


def test_pipeline_stages_take_effect(spark, tmp_path):
    passage = prose(50, 40)
    good = {i: prose(i, 200) for i in range(20, 24)}
    # The credential is made up for the test.
    rows = [*ODD_DOCS, *good.items(), (30, good[20] + " copy"), (31, good[21]), (32, f"{prose(32, 100)} {passage}")]
    rows.append((33, f"{prose(33, 200)} password=abcdef0123456789xyz"))
    docs = odd_table(spark, rows).withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("bigint")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.dtypes == docs.dtypes
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept.collect()}
    assert {20, 21, 22, 23, 33} <= set(texts) and not {1, 2, 3, 7, 8, 30, 31, 32} & set(texts)
    assert texts[33][0] == f"{prose(33, 200)} [SECRET]" and texts[33][1] == len(texts[33][0])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == set(texts)
