from pyspark.sql import functions as F

from quarry.operators.quantiles import quantiles


def test_searched_quantiles_equal_sorted_ones(spark):
    # Many distinct values, few distinct values, one value, and none.
    rows = [(g, float(k * k % 997) / (1 if k % 3 else 7)) for g in (1, 2) for k in range(1500 * g)]
    rows += [(3, float(k % 4)) for k in range(1001)] + [(4, 2.5), (5, None)]
    values = spark.createDataFrame(rows, "g int, v double")
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    want = {r.g: r.q for r in values.where("g < 5").groupBy("g").agg(F.percentile("v", shares).alias("q")).collect()}
    for at_once in (7, 100_000):
        assert {r.g: r.quantiles for r in quantiles(values, ["g"], "v", shares, at_once).collect()} == want
    assert quantiles(values.limit(0), ["g"], "v", shares).count() == 0
