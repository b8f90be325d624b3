"""Statistics and distributed ordering helpers against brute-force NumPy versions."""

import math

import numpy as np
import pytest

from tidemark.operators import ordering, stats


def _two_groups(spark, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(1, float(v)) for v in rng.integers(0, 20, 60)] + [(0, float(v)) for v in rng.integers(3, 25, 45)]
    # odd rows: a NULL value, a NULL group, a third group the tests must ignore
    rows += [(1, None), (None, 4.0), (2, 7.0)]
    return spark.createDataFrame(rows, "g int, v double"), rows


def _values(rows, g):
    return np.array([v for gg, v in rows if gg == g and v is not None], dtype=float)


def _normal_two_sided(z):
    return math.erfc(abs(z) / math.sqrt(2))


def test_welch_matches_numpy(spark):
    df, rows = _two_groups(spark)
    r = stats.welch_ttest(df, "v", "g").collect()[0]
    a, b = _values(rows, 1), _values(rows, 0)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert (r.n1, r.n2) == (len(a), len(b))
    assert r.welch_t == pytest.approx(t, rel=1e-9)
    assert r.welch_df == pytest.approx(dof, rel=1e-9)
    assert 0 <= r.welch_p <= 1


def test_mann_whitney_matches_pair_count(spark):
    df, rows = _two_groups(spark)
    r = stats.mann_whitney_u(df, "v", "g").collect()[0]
    a, b = _values(rows, 1), _values(rows, 0)
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert r.mw_u == pytest.approx(u)
    pooled = np.concatenate([a, b])
    _, counts = np.unique(pooled, return_counts=True)
    n1, n2, n = len(a), len(b), len(pooled)
    var = n1 * n2 / 12 * (n + 1 - (counts ** 3 - counts).sum() / (n * (n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert r.mw_p == pytest.approx(min(1.0, _normal_two_sided(z)), rel=1e-6)


def test_mann_whitney_empty_group(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0)], "g int, v double")
    r = stats.mann_whitney_u(df, "v", "g").collect()[0]
    assert (r.n1, r.n2, r.mw_u, r.mw_p) == (2, 0, None, None)


def test_chi_square_two_by_two_uses_yates(spark):
    cells = [("a", "x", 12), ("a", "y", 5), ("b", "x", 7), ("b", "y", 16)]
    rows = [(r, c) for r, c, k in cells for _ in range(k)] + [(None, "x")]
    df = spark.createDataFrame(rows, "r string, c string")
    table = stats.contingency_table(df, "r", "c")
    got = stats.chi_square_independence(table, "r", "c").collect()[0]
    obs = np.array([[12, 5], [7, 16]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = (((np.abs(obs - exp) - 0.5) ** 2) / exp).sum()
    assert got.df == 1
    assert got.chi2 == pytest.approx(chi2, rel=1e-9)
    assert got.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-6)


def test_contingency_table_keeps_zero_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y")], "r string, c string")
    got = sorted(tuple(r) for r in stats.contingency_table(df, "r", "c").collect())
    assert got == [("a", "x", 1), ("a", "y", 0), ("b", "x", 0), ("b", "y", 1)]


@pytest.mark.parametrize("n_parts", [None, 7])
def test_exact_quantiles_match_numpy(spark, n_parts):
    rng = np.random.default_rng(7)
    # one hot group holding most rows, heavy ties, a one-row group and NULL values
    rows = [("hot", float(v)) for v in rng.integers(0, 30, 400)]
    rows += [("cold", float(v)) for v in rng.normal(5, 2, 37)] + [("single", 3.5), ("cold", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.k: r for r in ordering.exact_quantiles(df, "v", probs, by=["k"], n_parts=n_parts).collect()}
    for k in ("hot", "cold", "single"):
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        assert got[k].n == len(vals)
        for p in probs:
            assert getattr(got[k], f"q{int(round(p * 100))}") == pytest.approx(np.percentile(vals, p * 100), abs=1e-9)


def test_exact_quantiles_of_one_value_on_most_rows_and_of_none(spark):
    values = [4.0] * 900 + [float(v) for v in range(100)]
    got = ordering.exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double"), "v", [0.02, 0.5, 0.97],
                                   names=["a", "b", "c"], n_parts=6).collect()
    assert [tuple(r) for r in got] == [(1000, *[pytest.approx(np.percentile(values, p)) for p in (2, 50, 97)])]
    none = ordering.exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]).collect()
    assert [tuple(r) for r in none] == [(0, None)]


def test_global_row_number_and_running_sum_distributed(spark):
    rng = np.random.default_rng(11)
    rows = [(int(g), int(i), int(w)) for i, (g, w) in enumerate(zip(rng.integers(0, 3, 300), rng.integers(0, 5, 300)))]
    df = spark.createDataFrame(rows, "g int, id int, w int")
    from pyspark.sql import functions as F
    numbered = ordering.global_row_number(df, [F.col("g"), F.col("id")], "rn", by=["g"], n_parts=5)
    summed = ordering.global_running_sum(df, [F.col("g"), F.col("id")], ["w"], by=["g"], n_parts=5)
    rn = {(r.g, r.id): r.rn for r in numbered.collect()}
    cs = {(r.g, r.id): r.cum_w for r in summed.collect()}
    for g in range(3):
        ids = sorted(i for gg, i, _ in rows if gg == g)
        weights = {i: w for gg, i, w in rows if gg == g}
        run = 0
        for pos, i in enumerate(ids, start=1):
            run += weights[i]
            assert rn[(g, i)] == pos
            assert cs[(g, i)] == run


def test_ntile_from_rank_matches_sql_ntile(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    for n in (1, 7, 10, 23):
        df = spark.range(1, n + 1).withColumnRenamed("id", "r")
        got = df.select("r", ordering.ntile_from_rank("r", F.lit(n), 4).alias("mine"),
                        F.ntile(4).over(Window.orderBy("r")).alias("sql")).collect()
        assert all(r.mine == r.sql for r in got)


def test_histogram_and_box_stats(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(10, 2, 200), [40.0, -15.0]])
    rows = [("a", float(v)) for v in vals] + [("b", 2.0), ("b", 2.0), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    hist = {(r.k, r.bin): r for r in stats.histogram(df, "v", ["k"], bins=10).collect()}
    counts, edges = np.histogram(vals, bins=10)
    for i in range(10):
        assert hist[("a", i + 1)]["count"] == counts[i]
        assert hist[("a", i + 1)].bin_low == pytest.approx(edges[i])
    assert sum(hist[("b", i + 1)]["count"] for i in range(10)) == 2
    box = {r.k: r for r in stats.box_stats(df, "v", ["k"]).collect()}
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    iqr = q3 - q1
    inside = vals[(vals >= q1 - 1.5 * iqr) & (vals <= q3 + 1.5 * iqr)]
    a = box["a"]
    assert (a.q1, a.median, a.q3) == pytest.approx((q1, med, q3))
    assert (a.whisker_low, a.whisker_high) == pytest.approx((inside.min(), inside.max()))
    assert a.outliers == len(vals) - len(inside)
    assert box["b"].outliers == 0


def test_describe_numeric(spark):
    rows = [("x", float(v)) for v in (1, 2, 2, 9, 4)] + [("y", 5.0), ("x", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in stats.describe_numeric(df, "v", ["k"]).collect()}
    x = np.array([1, 2, 2, 9, 4.0])
    assert got["x"].n == 5 and got["x"].mean == pytest.approx(x.mean())
    assert got["x"].std == pytest.approx(x.std(ddof=1))
    assert (got["x"].q25, got["x"].q50, got["x"].q75) == pytest.approx(tuple(np.percentile(x, [25, 50, 75])))
    assert got["y"].std is None
