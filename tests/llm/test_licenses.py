"""License statements in made-up texts."""

from kibble.llm import licenses
from kibble.llm.license_rules import PHRASES, all_rules


def found(text):
    return [(label, kind, first, last) for label, kind, first, last, _ in licenses.find_licenses(text.encode())[1]]


def test_statements_of_every_kind():
    assert found("// SPDX-License-Identifier: Apache-2.0\n") == [("apache-2.0", "tag", 0, 5)]
    assert found("* Redistribution and use in source and binary forms,\n * with or without modification, are\n * permitted") == [
        ("bsd-2-clause", "notice", 0, 13)]
    assert found("See creativecommons.org/licenses/by-sa/4.0/") == [("cc-by-sa-4.0", "link", 1, 7)]
    assert found("Released under the terms of the MIT License.") == [("mit", "grant", 0, 7)]
    assert found("Text under Mozilla Public License v2.0, (c) Ann") == [("mpl-2.0", "name", 2, 6)]
    assert found("Copyright (c) 2020 Ann") == [("copyright", "claim", 0, 2)]


def test_finds_within_more_telling_ones_are_dropped_but_phrases_stay():
    assert found("under the terms of the GNU Lesser General Public License") == [
        ("lgpl-2.1", "notice", 0, 9), ("gpl", "phrase", 7, 9)]
    assert found("CC BY-NC 4.0, cc\nby") == [("cc-by-nc-4.0", "name", 0, 4), ("cc-by", "phrase", 0, 1),
                                             ("cc-by", "name", 5, 6), ("cc-by", "phrase", 5, 6)]


def test_clean_texts_have_no_statements():
    for text in ("mit der Zeit im Haus", "a general store under the sea", "the public domain name system", "éclipse publique", ""):
        assert found(text) == []


def test_every_rule_has_a_working_pattern():
    rules = all_rules()
    assert len(rules) > 300 and all(rule.compiled() for rule in rules)
    for rule in rules:  # a rule can only be reached through words that its pattern asks for
        assert all(word in rule.pattern for word in rule.needs), rule


def test_rows_null_empty_long_and_repeated(spark):
    long = "word " * 300_000 + "all rights, reserved"
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, "CC BY"), (4, "ALL RIGHTS RESERVED ÀÉ all rights reserved")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as n_words", "2 as statements")
    result = [(r.doc_id, r.n_words, [s.first_word for s in r.statements if s.kind == "phrase"])
              for r in licenses.scan_licenses(docs).collect()]
    assert result == [(1, 0, []), (2, 0, []), (3, 300_003, [300_000]), (3, 300_003, [300_000]), (None, 2, [0]), (4, 7, [0, 4])]
    assert licenses.scan_licenses(docs.where("false")).count() == 0 and len(PHRASES) == 3
