"""Salted joins give the same rows as plain joins; hot keys are found and bounded."""

import pytest

from kibble.operators.skew import balanced_join, hot_keys


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up sales: key 'hot' holds half of the rows, plus NULL keys and a key without a match
    rows = [("hot", i) for i in range(400)] + [(f"k{i % 40}", i) for i in range(360)] \
        + [(None, i) for i in range(20)] + [("lonely", 1)]
    big = spark.createDataFrame(rows, "email string, amount int")
    small = spark.createDataFrame(
        [("hot", "v1"), ("hot", "v2"), ("hot", "v3")] + [(f"k{i}", "v1") for i in range(40)]
        + [(None, "null-version")], "email string, version string")
    return big, small


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_hot_keys_are_the_heavy_ones(spark, skewed):
    big, _ = skewed
    hot = hot_keys(big, ["email"], share=0.1, min_rows=1)
    assert [r.email for r in hot.collect()] == ["hot"]
    assert hot_keys(big, ["email"], share=0.1, min_rows=10_000) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_equals_plain_join(spark, skewed, how):
    big, small = skewed
    plain = big.join(small, ["email"], how)
    salted = balanced_join(big, small, ["email"], how, share=0.1, min_rows=1, buckets=7)
    assert salted.columns == plain.columns
    assert _rows(salted) == _rows(plain)


def test_hot_keys_join_on_a_salt(spark, skewed):
    big, small = skewed
    hot = hot_keys(big, ["email"], share=0.1, min_rows=1)
    plan = balanced_join(big, small, ["email"], "inner", hot=hot, buckets=8)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "_salt" in plan
    plain = balanced_join(big, small, ["email"], "inner", share=0.1, min_rows=10_000)
    assert "_salt" not in plain._jdf.queryExecution().optimizedPlan().toString()


def test_hot_key_sets_finds_each_set(spark):
    # made-up rows: 'a' dominates column x, ('p', 1) dominates the pair (y, z)
    rows = [("a", "q", 2)] * 50 + [("a", "p", 1)] * 30 + [(f"b{i}", "p", 1) for i in range(60)] \
        + [(f"c{i}", f"r{i}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "x string, y string, z int")
    from kibble.operators.skew import hot_key_sets
    found = hot_key_sets(df, {"x": ["x"], "yz": ["y", "z"]}, share=0.2, min_rows=1)
    assert [tuple(r) for r in found["x"].collect()] == [("a",)]
    assert sorted(tuple(r) for r in found["yz"].collect()) == [("p", 1), ("q", 2)]


def test_salted_natural_fact_and_flat_view_equal_plain_joins(spark, monkeypatch):
    from conftest import data_root
    from kibble import jobs
    from kibble.operators import audits, dimensions, fact, skew
    from kibble.operators.staging import type_staging

    def eager(df, sets, share=0.05, min_rows=1):
        return skew.hot_key_sets(df, sets, share, min_rows)

    monkeypatch.setattr(fact, "hot_key_sets", eager)
    monkeypatch.setattr(audits, "hot_key_sets", eager)
    typed = type_staging(jobs.read_table(spark, str(data_root() / "sf0.01"), "pet_sale_staging"))
    dims = {n: dimensions.BUILDERS[n](typed) for n in
            ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier")}
    salted = fact.fact_sales_natural(typed, dims, balance=True)
    plain = fact.fact_sales_natural(typed, dims, balance=False)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0

    wh = jobs.snapshot(spark, str(data_root() / "odd"))
    salted = audits.sales_flat_view(wh, balance=True)
    plain = audits.sales_flat_view(wh, balance=False)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_repeated_rows_with_a_dominant_group_of_copies(spark, monkeypatch):
    from kibble.operators import audits, skew

    # made-up rows: one record copied 300 times next to 100 unique records and a pair
    rows = [("same", 1)] * 300 + [(f"u{i}", i) for i in range(100)] + [("pair", 2)] * 2
    df = spark.createDataFrame(rows, "name string, n int")
    monkeypatch.setattr(audits, "hot_keys", lambda d, c: skew.hot_keys(d, c, share=0.1, min_rows=1))
    got = sorted(tuple(r) for r in audits.repeated_rows(df, ["name", "n"]).collect())
    assert got == [("pair", 2, 2), ("same", 1, 300)]
