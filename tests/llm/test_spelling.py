"""Spelling variants against a comparison of all words. All words are made up."""

import random
from collections import Counter

from kibble.llm.spelling import near_words, pieces, spelling_variants


def edits_one(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    near = {w: [v for v in counts if edits_one(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    counts = Counter()
    while len(counts) < 400:  # few letters, so that many words are near and many share their letters
        counts["".join(rng.choices("abcé", k=rng.randint(5, 7)))] = rng.choice([3, 3, 4, 7, 9, 20, 50])
    counts |= {"chain": 3, "chaina": 6, "chainab": 12, "chainabc": 24, "chainabcd": 48}
    words = list(counts.elements())
    rng.shuffle(words)
    rows = [(" ".join(words[i::7]).title(),) for i in range(7)] + [(None,), ("",), ("rare words once, tiny: a ab abc abcd " * 2,)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("*", "1 as word", "2 as n").repartition(3)
    # str.title also changes é, which counts as another letter then.
    written = Counter(w.encode().lower().decode() for (text,) in rows[:7] for w in text.split())
    result = spelling_variants(docs).collect()
    assert len(result) == len(set(result)) and set(map(tuple, result)) == expected({w: n for w, n in written.items() if n >= 3})
    assert spelling_variants(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_words():
    text = "x" * 3_000_000 + " " + "word, " * 500_000
    parts = list(pieces(text))
    assert "".join(parts) == text and len(parts) > 2 and all(part[-1] in " ," for part in parts[:-1] + [text])
    assert list(pieces("")) == [""]


def test_signatures_of_stored_words_are_not_broadcast(spark, scratch_dir, capsys):
    spark.createDataFrame([("barks", 9), ("bark", 3)], "word string, n bigint").write.parquet(f"{scratch_dir}/words")
    near = near_words(spark.read.parquet(f"{scratch_dir}/words"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in near.collect()} == {("barks", "bark", 3), ("bark", "barks", 9)}
