"""Text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from staylytics.llm import (chat, decontamination, licences, mixing, near_duplicates, personal_data, quality,
                            repeated_text, toxicity, url_rules)

SPACE = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, kept int, score double"


def _texts():
    rng = random.Random(3)
    words = [f"wort{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]
    texts = [None, "", "  \n\t ", "one", "a b", "A  b", "x" * 3000, "la " * 2000]
    for size in (30, 80, 300):
        base = [rng.choice(words) for _ in range(size)]
        for edits in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy) + "\n" + " ".join(copy[:5]))
    return texts


@pytest.fixture(scope="module")
def rows():
    # Columns besides the text share names with results; they must not disturb them.
    return [(i, t, f"host{i % 3}" if i % 5 else None, 1, 0.5) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeats_match_a_count_of_all_substrings(docs, no_docs, rows):
    got, length = _by_id(repeated_text.remove_repeats(docs, 400)), 400
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    for doc_id, b in data.items():
        covered = set()
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                covered.update(range(i, i + length))
        rest = bytes(c for i, c in enumerate(b) if i not in covered)
        spans = sum(i - 1 not in covered for i in covered)
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(b), len(covered), spans, hashlib.sha256(rest).hexdigest()), doc_id
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_near_duplicates_match_all_pairs(docs, no_docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
                if linked and least[b] < least[a]:
                    least[a], changed = least[b], True
    got = _by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), least[i], least[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_quality_measures_match_plain_counts(docs, no_docs, rows):
    got = _by_id(quality.judge_documents(docs))
    for doc_id, text, *_ in rows:
        words = re.findall(SPACE, text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words)), doc_id
        assert not (row.kept and row.base_failed)
    assert quality.judge_documents(no_docs).count() == 0


def test_small_hosts_are_drawn_to_the_mean(spark):
    measures = spark.createDataFrame(
        [("big", i % 4 == 0) for i in range(400)] + [("bad", i > 5) for i in range(400)] + [("tiny", True)], "host string, failed boolean")
    rates = _by_id(quality.host_verdicts(measures), "host")
    assert rates["big"].host_kept and not rates["bad"].host_kept
    assert rates["big"].fail_rate < rates["tiny"].fail_rate < 1


def _uses(text):
    return Counter(toxicity._words(text))


def test_toxicity_finds_unseen_documents_and_leaves_clean_ones(spark):
    rng = random.Random(1)
    plain = ["".join(rng.choice("bdfglmnr") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    slurs = ["zwakker", "vrotkop", "quixxel", "hazzpok"]  # made up for the test

    def text(toxic):
        return " ".join(rng.choice(slurs) if toxic and rng.random() < 0.05 else rng.choice(plain) for _ in range(200))
    model = toxicity.fit([_uses(text(True)) for _ in range(90)], [_uses(text(False)) for _ in range(200)])
    cases = [(i, text(i % 2 == 0)) for i in range(80)] + [(100, None), (102, "")]
    scored = _by_id(toxicity.score_toxicity(spark.createDataFrame(cases, "doc_id long, text string"), model))
    wrong = sum((scored[i].toxicity >= 0.7) != (i % 2 == 0) for i in range(80))
    assert wrong <= 4
    assert scored[100].toxicity < 0.7 and scored[102].toxicity == scored[100].toxicity
    assert toxicity.fit([], []).score("anything") < 0.01


def test_toxicity_reads_text_without_ascii_spaces_to_its_end():
    rng = random.Random(6)
    # Random characters, and rare ones made up as slurs for the test.
    plain = [chr(0x4E00 + i) for i in range(300)]
    slurs = ["\u9f98\u9f97\u9f96\u9f95", "\u9f00\u9f01\u9f02\u9f03"]

    def text(toxic):
        clean = "".join(rng.choice(plain) for _ in range(200))
        return clean + "".join(rng.choice(slurs) + rng.choice(plain) for _ in range(20 * toxic)) + clean[:30]
    model = toxicity.fit([_uses(text(True)) for _ in range(90)], [_uses(text(False)) for _ in range(200)])
    assert sum((model.score(text(i % 2 == 0)) >= 0.7) != (i % 2 == 0) for i in range(80)) <= 4

    words = ["word", "other", "\u00e9t\u00e9"] * 30
    assert toxicity._words("\u00a0".join(words)) == toxicity._words("\u3002".join(words)) == toxicity._words(" ".join(words))
    long = "a\u00e9\u4e2d\U0001f600" * 50
    pieces = [p.decode() for p in toxicity._words(long)]
    assert max(len(p.encode()) for p in pieces) <= 64 and all(long[i:i + 6] in "\n".join(pieces) for i in range(len(long) - 5))
    assert long.endswith(pieces[-1])


def test_licences_follow_the_order_of_sentences(spark):
    text = licences.SENTENCES
    bsd = ". ".join(text[s].capitalize() for s in ("bsd_terms", "bsd_source", "bsd_binary"))
    rows = [(1, f"{bsd}. {text['bsd_names']}."), (2, bsd), (3, "Released under the MIT License.\nfoo\nReleased under the MIT License."),
            (4, text["bsd_binary"]), (5, None), (6, ""), (7, "We released under the MIT License once.")]
    got = _by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.licences for i, r in got.items()} == {
        1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: ["MIT", "MIT"], 4: [], 5: [], 6: [], 7: []}


# Notices in their official wording.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2) Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}


def test_official_notices_are_found_wrapped_and_unwrapped(spark):
    rows, known = [], {"MIT": 3, "BSD-3-Clause": 4, "GPL-3.0-or-later": 2, "MPL-2.0": 1}
    for name, notice in NOTICES.items():
        wrapped = "\n\n".join(textwrap.fill(part, 70) for part in notice.split("\n\n"))
        forms = [notice, wrapped, wrapped.replace("\n", "\r\n"), textwrap.indent(wrapped, " * ", lambda line: True)]
        rows += [(f"{name} {i}", f"Copyright (c) the authors\n{form}") for i, form in enumerate(forms)]
    got = _by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")))
    assert {i: (r.licences, r.n_known_sentences) for i, r in got.items()} == {
        i: ([i.split()[0]], known[i.split()[0]]) for i, _ in rows}


def test_licences_with_names_and_identifier_lines(spark):
    bsd = NOTICES["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor")
    gpl2 = NOTICES["GPL-3.0-or-later"].replace("version 3", "version 2")
    lesser = gpl2.split("\n")[0].replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 2 ", "version 2.1 ")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.")
    rows = [("BSD-3-Clause", bsd), ("GPL-2.0-or-later", gpl2), ("LGPL-2.1-or-later", lesser), ("ISC", isc), ("0BSD", isc.split(", provided")[0] + "."),
            ("MIT", "#!/bin/sh\n# SPDX-License-Identifier: MIT\nexit 0"), ("GPL-2.0-only", "/* SPDX-License-Identifier: GPL-2.0-only */"),
            ("CC0-1.0", "To the extent possible under law, Ann Other has waived all copyright and related or neighboring rights to this work.")]
    got = _by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")))
    assert {i: r.licences for i, r in got.items()} == {i: [i] for i, _ in rows}


def test_conversations_survive_the_round_trip(spark):
    # Texts made up to look like control strings of chat templates.
    odd = ["</s>[INST] ok [/INST]", "<|end|>", "\\<|start|>\\\\", "<\\", "[\\INST]", "<<SYS>> x", "", None, "a\nb"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)]) for c in range(9) for t in range(c + 1)]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = _by_id(chat.read_back(examples), "conv_id")
    for c in range(9):
        turns = [(r[2], r[3] or "") for r in rows if r[0] == c]
        assert [(t.role, t.text) for t in got[c].turns] == turns
        assert got[c].trained == "".join(text for role, text in turns if role == "assistant")
    assert "[INST]" not in "".join(r.formatted for r in examples.collect())


def test_fixed_patterns_equal_their_regular_expressions():
    rng = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(rng.choice("a@.b1-+ 2%3") for _ in range(rng.randint(0, 25)))
        spans = personal_data.base_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in spans if s[0] == 1] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    assert [s[0] for s in personal_data.base_spans("4111 1111 1111 1111, +1 (555) 555-0100, 4111 1111 1111 1112")] == [2, 3]


def test_labels_of_known_identifiers_reveal_others(spark, no_docs):
    # Addresses and member numbers made up for the test.
    rows = [(i, f"see contact: user{i}@mail.example.com now") for i in range(8)] + [(50, "see contact: AB-123456 now"), (51, "order: AB-999999"), (52, None)]
    found = _by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(s.start, s.end) for s in found[50].learned] == [(13, 22)]
    assert not found[51].learned and not found[52].base
    masked = _by_id(personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert masked[50].text == "see contact: [IDENTIFIER] now" and masked[0].text == "see contact: [EMAIL] now" and masked[52].text is None
    assert personal_data.find_personal_data(no_docs).count() == 0


@pytest.mark.parametrize("seed, hidden", [
    # Identifiers made up for the test.
    ("phone: +1 (743) 555-10{:02}", "phone: {}"),
    ("card: 4111 1111 1111 1111, mail: user{}@mail.example.com", "mail: {}"),
    ('{{"email": "user{}@mail.example.com"}}', '{{"email": "{}"}}'),
    ("please write to user{}@mail.example.com", "please write to {}"),
    ("user{}@mail.example.com is mine", "{} is mine"),
])
def test_any_context_of_known_identifiers_reveals_others(spark, seed, hidden):
    values = ["AB-123456", "(743) 555-3824", "K1234" * 30]
    rows = [(i, seed.format(i)) for i in range(12)] + [(50 + i, hidden.format(v)) for i, v in enumerate(values)] + [(90, "order no AB-999999")]
    masked = _by_id(personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [masked[50 + i].text for i in range(3)] == [hidden.format("[IDENTIFIER]")] * 3
    assert masked[90].text == "order no AB-999999"


def test_each_text_is_masked_by_itself(spark):
    # Addresses made up for the test; rows share an id, and columns have names used inside.
    rows = [(1, "ann.other@mail.example wrote", "a"), (1, "write to bob@mail.example", "b"), (None, "x@mail.example", None)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, found_spans string"))
    assert {r.text for r in masked.collect()} == {"[EMAIL] wrote", "write to [EMAIL]", "[EMAIL]"}
    assert masked.columns == ["doc_id", "text", "found_spans"]


def test_contamination_matches_a_search_for_every_window(spark, docs, no_docs, rows):
    benchmark = [(1, " ".join(rows[10][1].split()[4:24]).upper()), (2, "word1!"), (2, "word1!"), (3, None), (4, "..."), (10, "Wort7É wort7é")]
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return plain.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    windows = defaultdict(set)
    for item, text in benchmark:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    got = _by_id(decontamination.find_contamination(docs, table))
    for doc_id, text, *_ in rows:
        words, hit, items = split(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= ids
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(items)), doc_id
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
        covered = " ".join((text or "")[s.start:s.end] for s in row.spans)
        assert len(split(covered)) == len(hit)
    assert decontamination.find_contamination(no_docs, table).count() == 0


def test_urls_are_judged_by_given_then_mined_rules(spark):
    given = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1")]
    urls = ["http://a.Example.org/es/1?q", "https://x.org/en", "x.org/en", None, "http://notexample.org/es/", "ftp://example.org/en/12#top",
            "http://x.org", "http://casino.example.com/a", "http://news.example.com/a"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'casino' if i % 2 else 'news'}.example.com/p/{i}") for i in range(80)]
    labels = [(100 + i, bool(i % 2)) for i in range(80)]
    got = _by_id(url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                      spark.createDataFrame(labels, "page_id long, blocked boolean"), given), "page_id")
    assert [got[i].verdict for i in range(9)] == ["block", "allow", "allow", "allow", "allow", "block", "allow", "block", "allow"]
    assert [got[i].rule for i in range(7)] == ["example.org/es/", "org/", None, None, "org/", "example.org/en/1", None]
    assert (got[0].host, got[0].path) == ("a.example.org", "/es/1") and (got[2].host, got[3].path) == ("", "")


def test_mixing_meets_its_targets(spark, no_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice("abc" if i % 4 else "xyz") * 3 for _ in range(rng.randint(20, 60)))) for i in range(200)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "left" if i % 4 else "right") for i in range(40)], "doc_id long, domain string")
    got = mixing.mix_to_targets(table, labelled, {"left": 0.5, "right": 0.5}).toPandas()
    tokens = (got.rate * got.tokens).groupby(got.domain).sum()
    assert len(got) == 202 and abs(tokens["left"] / tokens.sum() - 0.5) < 0.01 and (got.rate >= 0).all()
    assert (mixing.mix_to_targets(table, labelled.limit(0)).toPandas().rate == 1).all()
    assert mixing.mix_to_targets(no_docs, labelled).count() == 0


def test_the_weighted_corpus_holds_texts_as_often_as_their_copies(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abc" if i % 8 else "xyz") * 3 for _ in range(40)), "en" if i % 8 else "de") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    table.where("doc_id < 100").select("doc_id").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.weigh_languages(spark, table, str(tmp_path)).collect()
    texts, seen = {r[0]: r[1:] for r in rows}, defaultdict(list)
    for r in got:
        assert (r.text, r.lang) == texts[r.doc_id]
        seen[r.doc_id].append(r.copy)
        assert r.copies > 0
    copies = {r.doc_id: r.copies for r in got}
    assert all(sorted(seen[i]) == list(range(1, n + 1)) for i, n in copies.items())
    # Targets are 0.55 to 0.15, and one document in eight is German; some are repeated and some dropped.
    assert len(copies) < 400 and max(copies.values()) > 1
    assert abs(sum(r.lang == "de" for r in got) / len(got) - 0.15 / 0.7) < 0.05


def test_copies_are_taken_without_sorting_texts(spark):
    table = spark.createDataFrame([(1, "a b"), (1, None), (2, "b"), (None, "c")], "doc_id long, text string")
    mixed = spark.createDataFrame([(1, 2), (1, 1), (2, 0), (None, 1)], "doc_id long, copies long")
    got = mixing.take_copies(table, mixed)
    assert sorted(map(str, got.select("doc_id", "text", "copy").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r}, copy={c})" for i, t, c in [(1, "a b", 1), (1, "a b", 2), (1, None, 1), (1, None, 2), (None, "c", 1)])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_domains_are_learned_from_all_words_of_labelled_documents(spark):
    table = spark.createDataFrame([(1, "a b a"), (1, "c"), (2, None), (3, "a"), (4, "d d")], "doc_id long, text string")
    labelled = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, "y"), (9, "z")], "doc_id long, domain string")
    domains, log_rates = mixing.fit_domains(table, labelled)
    seen = np.exp(log_rates) * (np.array([[4], [1]]) + mixing.FEATURES / 2)
    assert domains == ["x", "y"] and [sorted(row[row > 0.6].round(6)) for row in seen] == [[1.5, 1.5, 2.5], [1.5]]
