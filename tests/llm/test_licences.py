"""Licence notices: thresholds, size bounds and odd rows."""

import re

from wordtally.llm.licences import NOTICES, document_licences, find_notices, notice_bigrams


def found(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    best = {}
    for row in find_notices(docs, **options).collect():
        key = row.doc_id, row.licence
        best[key] = max(best.get(key, 0), round(row.dice, 3))
    return {(*key, dice) for key, dice in best.items()}


def test_every_notice_finds_itself(spark):
    texts = [f"Some text before.\n{notice}\nand after" for notices in NOTICES.values() for notice in notices]
    names = [name for name, notices in NOTICES.items() for _ in notices]
    assert found(spark, texts) == {(i, name, 1.0) for i, name in enumerate(names)}


def test_wrapped_paragraphs_and_changed_words(spark):
    permission = NOTICES["MIT"][1]
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", permission)
    assert found(spark, [f"title\n\n{wrapped}\n\nend", permission.replace("granted", "given").upper()]) == {
        (0, "MIT", 1.0), (1, "MIT", round(1 - 2 / len(notice_bigrams(permission)), 3))}


def test_dice_equals_a_plain_count_at_the_threshold(spark):
    notices = {"x": ["a b c d e f"], "y": ["a b c d q r s t u v w"]}
    texts = ["a b c d e f g h", "a b c d", "a b c d e f a b", "a b", "f e d c b a"]
    want = set()
    for i, text in enumerate(texts):
        own = set(notice_bigrams(text))
        scores = [(2 * len(own & set(notice_bigrams(n[0]))) / (len(own) + len(notice_bigrams(n[0]))), name) for name, n in notices.items()]
        if max(scores)[0] >= 0.75:
            want.add((i, max(scores)[1], round(max(scores)[0], 3)))
    assert found(spark, texts, notices=notices, threshold=0.75) == want and want


def test_notices_inside_longer_texts(spark):
    apache = NOTICES["Apache-2.0"][1]
    header = "\n".join(f"# {line}" for line in ["Copyright 2020 The Authors", "", *re.sub(r"(.{60}\S*) ", r"\1\n", apache).split("\n"), "",
                                                "Unless required by applicable law or agreed to in writing, software",
                                                'distributed under the License is distributed on an "AS IS" BASIS,',
                                                "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."])
    sentence = "This module reads the tables of the town. Licensed under the Apache License, Version 2.0. It was written in a hurry."
    assert found(spark, [header, sentence, "one\n\nLicensed under the\n\nMIT License. and more words that follow it"]) == {
        (0, "Apache-2.0", 1.0), (1, "Apache-2.0", 1.0), (2, "MIT", 1.0)}


def test_usual_wordings_give_the_right_version(spark):
    standard = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    wanted = {
        "Licensed under the MIT License.": "MIT", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0", standard.format(3): "GPL-3.0-or-later", standard.format(2): "GPL-2.0-or-later",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "It is licensed under the GPLv3.": "GPL-3.0",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
    }
    assert {(i, name) for i, name, _ in found(spark, list(wanted))} == set(enumerate(wanted.values()))
    assert found(spark, ["Licensed under the Foo License.", "Licensed under the GNU General Public License.", "SPDX-License-Identifier: Foo"]) == set()


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([(1, notice, "k"), (1, notice, "k"), (None, notice, None), (2, None, ""), (3, "", ""), (4, "\n" * 9, "")],
                                 "doc_id long, text string, licence string")
    assert sorted(str(r.doc_id) for r in find_notices(docs).collect()) == ["1", "1", "None"]
    assert find_notices(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = {(r.doc_id, line) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
             for line in r.text.split("\n") if re.fullmatch(r"(Licensed|Released) under [A-Z].*|This work is licensed .*", line)}
    assert lines <= {(r.doc_id, r.passage) for r in document_licences(spark, folder).collect()}
