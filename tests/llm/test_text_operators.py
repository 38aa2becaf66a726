"""Each operator on small rows built here, odd ones included. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kibble.llm import (bpe, cotraining, line_dedup, mixing, near_duplicates, quality_rules, token_counts,
                        url_templates, vector_search, virtual_slots)

ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ALPHABET, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    copy = prose(1, 60)
    rows = [(1, copy), (2, copy), (3, copy.replace(copy.split()[30], "changed")), (4, prose(4, 60)),
            (5, None), (6, ""), (7, " \n\t "), (8, "few words"), (9, prose(9, 3000)), (9, prose(9, 3000)),
            (None, prose(10, 40)), (11, (prose(11, 10) + "\n") * 6)]
    rows = [(i, t, None if i == 4 else "de", None if i == 4 else f"s{(i or 0) % 3}", len(t or "")) for i, t in rows]
    # Columns named like the operators' own working columns must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn(
        "tokens", F.lit("x")).withColumn("node", F.lit(1)).withColumn("places", F.lit(2)).cache()


def test_quality_measures_equal_a_plain_count(docs):
    def counted(text):
        tokens = (text or "").split()
        runs = Counter(tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7))
        covered = {j for i in range(len(tokens) - 7) if runs[tuple(tokens[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return len(tokens), len(lines) - len(set(lines)), len(covered)

    found = quality_rules.quality_report(docs).select("n_words", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter(counted(r.text) for r in docs.collect())
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == {1, 2, 3, 4, 9, None}


def test_near_duplicates_form_groups(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i].component_id for i in (1, 2, 3, 4, 5, 6)] == [1, 1, 1, 4, 5, 6]
    assert found[5].n_shingles == 0 and found[8].n_shingles == 1 and found[1].n_shingles == 56
    kept = Counter(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect())
    assert kept == Counter([1, 4, 5, 6, 7, 8, 9, None, 11])


def test_lines_with_one_changed_word_are_repeated(spark):
    line = prose(2, 12)
    tokens = line.split()
    variants = [line, " ".join([*tokens[:4], "new", *tokens[5:]]), " ".join(tokens[1:]), line + " end",
                " ".join(tokens[::-1]), "short line", "short  LINE", None, ""]
    rows = spark.createDataFrame(list(enumerate(variants)), "doc_id int, text string")
    found = line_dedup.drop_repeated_lines(rows).orderBy("doc_id").collect()
    assert [r.n_dropped for r in found] == [0, 1, 1, 1, 0, 0, 1, 0, 0]
    assert found[0].text == line and found[1].text == "" and found[7].text is None


def test_sources_give_their_targets(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 20).alias("text"), F.when(
        F.col("id") % 10 == 0, None).when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    found = mixing.words_taken(rows).join(rows, "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most"))
    for row in found.collect():
        assert abs(row.taken - row.target) <= 20 and row.most <= 2
    shards = mixing.words_taken(rows).select(F.explode("shards").alias("shard")).groupBy("shard").count().collect()
    assert sorted(r.shard for r in shards) == list(range(mixing.SHARDS))
    assert max(r["count"] for r in shards) < 1.2 * min(r["count"] for r in shards)
    assert mixing.mix(rows).columns == rows.columns
    assert abs(mixing.mix(rows).count() - 4500) <= 3


def test_the_mixture_holds_the_copies_that_were_counted(docs):
    """Repeated rows and rows without an id are drawn as often as any other."""
    taken = Counter()
    for r in mixing.words_taken(docs).collect():
        taken[r.doc_id] += len(r.shards)
    mixed = mixing.mix(docs)
    assert Counter(r.doc_id for r in mixed.collect()) == +taken and mixed.columns == docs.columns
    assert mixed.exceptAll(docs.unionAll(docs)).isEmpty()


def test_groups_equal_a_comparison_of_all_documents(spark):
    """Near copies of one text, copies of copies, and unlike documents that share a long passage."""
    rng = random.Random(8)
    passage, base = prose(20, 80), prose(21, 120).split()

    def changed(tokens, n):
        tokens = list(tokens)
        for at in rng.sample(range(len(tokens)), n):
            tokens[at] = f"new{rng.random()}"
        return tokens

    texts = [changed(base, rng.choice([0, 1, 2, 3, 4, 8])) for _ in range(60)]
    texts += [changed(texts[-1], 2) for _ in range(5)] + [(passage + " " + prose(i, rng.randint(5, 90))).split() for i in range(60)]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()} == dict(enumerate(group))


def test_a_shared_passage_pairs_its_documents_once(spark):
    """All shingles of a passage stand in the same sets, so one of them is enough to find these."""
    own = {"a": range(1000, 1010), "b": range(2000, 2020), "c": range(3000, 3005)}
    sets = spark.createDataFrame([(node, [*range(100), *alone]) for node, alone in own.items()], "node string, shingles array<long>")
    rare = near_duplicates._rare_shingles(sets, sets.select("node", F.col("node").alias("component")))
    assert sorted((r.node, r.size, r.key, r.place) for r in rare.collect()) == [("a", 110, 0, 11), ("b", 120, 0, 21), ("c", 105, 0, 6)]
    assert sorted(map(tuple, near_duplicates._cross_pairs(rare).collect())) == [("a", "b"), ("c", "a"), ("c", "b")]


def test_word_hashes_of_the_longest_line_sum_to_a_long():
    longest = 2**31 - 1  # elements that an array can hold
    assert longest * line_dedup.HASH_MASK < 2**63


@pytest.mark.parametrize("sizes", [[100] * 20, [300, 100, 200], [10, 500, 90]])
def test_targets_sum_to_the_total(spark, sizes):
    rows = spark.createDataFrame([(f"s{i:02}", size) for i, size in enumerate(sizes)], "source string, size long")
    targets = [r.target for r in mixing.source_targets(rows).collect()]
    assert sum(targets) == pytest.approx(mixing.TOTAL * sum(sizes))


def test_shards_have_equal_bytes_and_rebalancing_moves_few_slots(docs, scratch_dir):
    found = virtual_slots.shard_documents(docs, 4, scratch_dir).collect()
    for shard in range(4):
        places = sorted(r.slot for r in found if r.shard == shard)
        assert places == list(range(len(places)))
    loads = {slot: 100 for slot in range(virtual_slots.SLOTS)}
    four = virtual_slots.plan_shards(loads, 4)
    five = virtual_slots.rebalance(four, loads, 5)
    moved = [slot for slot in four if four[slot] != five[slot]]
    assert {five[slot] for slot in moved} == {4} and len(moved) == virtual_slots.SLOTS // 5


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, scratch_dir):
    path = bpe.vocabulary_path("piece_bpe_32k.model")
    cache = f"{scratch_dir}/cache"
    for _ in range(2):
        found = Counter(r.n_tokens for r in token_counts.count_tokens(docs, path, cache).collect())
    model = token_counts._model(path)
    assert found == Counter(len(model.encode(r.text or "")) for r in docs.collect())
    assert spark.read.parquet(cache).count() == docs.fillna("", "text").select("text").distinct().count()


def test_bpe_equals_the_library():
    library = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path("word_bpe_49k.json")
    theirs, ours = library.Tokenizer.from_file(path), bpe.load(path)
    rng = random.Random(3)
    texts = ["", "ΑΣ Σ", "a<|endoftext|>b", "don't 123 é", "a" * 500, prose(5, 500)] + [
        "".join(rng.choices("abehinorst '.-!é1", k=40)) for _ in range(300)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ours.encode(text)).decode() == theirs.decode(ids, skip_special_tokens=False)


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((400, 16))
    vectors[50:90] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_for_every(table, 100).orderBy("query_id", "rank").collect()
    for query in range(0, 400, 100):
        far = np.sqrt(((vectors - vectors[query])**2).sum(axis=1))
        far[query] = np.inf
        assert [r.vec_id for r in found if r.query_id == query] == np.lexsort((np.arange(400), far))[:10].tolist()


def test_urls_follow_the_longest_rule_then_their_template(spark):
    rules = [url_templates.UrlRule(True, "org", "/"), url_templates.UrlRule(False, "a.org", "/x/")]
    urls = ["HTTP://B.A.ORG/x/1?q", "https://a.org/y#f", "http://else.net/p/1", "no address", None, "http://org"]
    found = url_templates.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["a.org/x/", "org/", None, None, None, None]
    assert [r.verdict for r in found][:3] == ["block", "allow", "allow"]
    assert (found[0].host, found[0].path) == ("b.a.org", "/x/1") and (found[3].host, found[3].path) == ("", "")


def test_urls_without_a_rule_follow_their_siblings_then_their_host(spark):
    rules = [url_templates.UrlRule(False, "bad.net", "/x/"), url_templates.UrlRule(True, "good.net", "/")]
    urls = [f"http://bad.net/x/{i}" for i in range(40)] + [f"http://good.net/x/{i}" for i in range(200)]
    urls += ["http://bad.net/y/1", "http://bad.net/deep/er/page", "http://new.net/y/1"]
    found = url_templates.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).where("rule is null")
    assert [r.verdict for r in found.orderBy("page_id").collect()] == ["block", "block", "allow"]


def test_classifier_is_right_on_documents_without_labels(spark):
    rows = [(i, prose(i, 40) if i % 4 else prose(i, 40).upper().replace(" ", "!! "), "en", "s", 200) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    found = cotraining.score_quality(docs, labels).where("doc_id >= 200").collect()
    assert np.mean([r.kept == bool(r.doc_id % 4) for r in found]) > 0.95
    assert cotraining.score_quality(docs, labels.limit(0)).where("kept").count() == 400


def test_classifier_sums_cover_every_document(spark):
    """Sums of products over all rows equal a plain product of matrices, whoever gives the labels."""
    draw = np.random.default_rng(3)
    words, page = (draw.random((90, size)).astype(np.float32) for size in cotraining.VIEWS.values())
    good = [None if i % 3 == 0 else float(i % 3 == 1) for i in range(90)]
    rows = spark.createDataFrame([(g, bytearray(w.tobytes()), bytearray(p.tobytes())) for g, w, p in zip(good, words, page)],
                                 "good double, words binary, page binary").repartition(5)
    found = cotraining.class_sums(rows.where("good is not null"))
    assert np.allclose(found["words", 1], cotraining.together(words[1::3].astype(float)))
    assert np.allclose(found["page", 0], cotraining.together(page[2::3].astype(float)))
    sure, unsure = (cotraining.View(np.append(np.zeros(size), odds)) for size, odds in ((cotraining.BUCKETS, 9.0), (page.shape[1], 1.0)))
    taught = cotraining.class_sums(rows, {"words": sure, "page": unsure})
    assert np.allclose(taught["page", 1], cotraining.together(page.astype(float))) and not taught["words", 1].any()


def test_classifier_stores_shares_in_few_bytes():
    """Most texts take a byte a bucket; shares are the same however often a bucket occurs."""
    size = cotraining.BUCKETS
    rows = [[], [3, 3, 7], [5] * 300 + [6] * 100, [0] * 70_000 + [511]]
    packed = cotraining.packed_shares(pa.array(rows, pa.list_(pa.int32())), size)
    assert [len(row) for row in packed.to_pylist()] == [size, size, 2 * size, 4 * size]
    expected = np.array([np.bincount(row, minlength=size) / max(1, len(row)) for row in (np.array(r, int) for r in rows)])
    assert (cotraining.shares_of(packed, size) == expected.astype(np.float32)).all()


def test_classifier_takes_odd_rows(spark):
    kinds = "doc_id long, text string, lang string, source string, n_chars long, good int"
    docs = spark.createDataFrame([(None, None, None, None, None, 1), (1, "", "en", "s", 0, 1), (1, "fine words here", None, "s", 3, 2),
                                  (2, "x " * 30_000, "en", None, -5, 3)], kinds)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (None, 0), (3, 7)], "doc_id long, quality int")
    found = cotraining.score_quality(docs, labels).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None"] and all(0 <= r.quality <= 1 for r in found)
    assert sum(r.kept for r in found) <= 2
    assert cotraining.score_quality(docs.limit(0), labels).count() == 0


def test_empty_tables_give_empty_results(spark, docs, scratch_dir):
    none = docs.limit(0)
    assert quality_rules.keep_good(none).count() == mixing.mix(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == near_duplicates.keep_one_of_each(none).count() == 0
    assert virtual_slots.shard_documents(none, 4, scratch_dir).count() == 0
