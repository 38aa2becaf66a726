"""Find license statements in texts by ordered signature rules.

A text is first reduced to its words: runs of digits, letters and characters beyond ASCII, A to Z in
lower case. Few texts have any of the words that license statements need; only these are searched, and
only with the rules whose own words they have. Of overlapping finds, one that lies within another counts
only if its kind of evidence is more telling. Base phrases count wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from kibble.llm.license_rules import KINDS, Rule, all_rules

#: Turns A to Z into lower case and every ASCII character that isn't a letter or digit into a space.
_WORDS_ONLY = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_GAPS = re.compile(rb"  +")

_FINDS = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()),
                             ("last_word", pa.int64()), ("certainty", pa.float64())]))


@lru_cache(1)
def _compiled() -> tuple[list[tuple[Rule, re.Pattern[bytes], list[bytes]]], list[bytes]]:
    """Every rule with its pattern and the words it needs, and one word of each rule; made once per worker."""
    rules = [(rule, rule.compiled(), [f" {word} ".encode() for word in rule.needs]) for rule in all_rules()]
    return rules, sorted({needs[0] for _, _, needs in rules if needs})


def plain_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, each with a space before it, and one more at the end."""
    return b" " + _GAPS.sub(b" ", text.translate(_WORDS_ONLY)).strip() + b" "


def _unhidden(finds: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, int, Rule]]:
    """``finds`` (start, end, order, rule) without those that lie within one that is as telling or more."""
    kept, reach = [], dict.fromkeys(KINDS, 0)
    for find in sorted(finds, key=lambda f: (f[0], -f[1], f[2])):
        start, end, _, rule = find
        telling = list(KINDS)[:list(KINDS).index(rule.kind) + 1]
        if rule.kind == "phrase" or all(reach[kind] < end for kind in telling):
            kept.append(find)
        reach[rule.kind] = max(reach[rule.kind], end)
    return kept


def find_licenses(text: bytes) -> tuple[int, list[tuple[str, str, int, int, float]]]:
    """Number of words, and label, kind, first and last word and certainty of each statement."""
    words = plain_words(text)
    rules, gate = _compiled()
    n_words = words.count(b" ") - 1 if len(words) > 2 else 0
    present = {word for word in gate if word in words}
    if not present:
        return n_words, []
    order = {kind: i for i, kind in enumerate(KINDS)}
    finds = [(m.start(), m.end(), order[rule.kind] * len(rules) + i, rule)
             for i, (rule, pattern, needs) in enumerate(rules)
             if (not needs or needs[0] in present) and all(word in words for word in needs[1:])
             for m in pattern.finditer(words)]
    found, at, passed = [], 0, 0
    for start, end, _, rule in _unhidden(finds):
        passed, at = passed + words.count(b" ", at, start), start
        found.append((rule.label, rule.kind, passed, passed + words.count(b" ", start, end) - 1, KINDS[rule.kind]))
    return n_words, found


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``statements``.

    Each statement has its ``label`` (an SPDX identifier in lower case, or the kind of claim), the
    ``kind`` of evidence, its ``first_word`` and ``last_word``, counted from 0, and a ``certainty`` up to
    1. Statements come in order of their start. NULL and empty texts have no words and no statements,
    and every row is judged by itself, so repeated rows give equal results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _FINDS.value_type.names
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # bounds what one step holds
                rows = batch.slice(at, 256)
                found = [find_licenses(value.as_py() or b"") for value in rows.column(1)]
                statements = [[dict(zip(names, s, strict=True)) for s in statements] for _, statements in found]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(statements, _FINDS)],
                    ["doc_id", "n_words", "statements"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(docs[doc_id], docs[text].cast("binary")).mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, statements array<struct<label:string,kind:string,"
              "first_word:bigint,last_word:bigint,certainty:double>>")
