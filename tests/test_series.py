import pyarrow as pa

from tidemark.operators.series import map_series


def test_series_stay_whole_across_batches_and_share_calls(spark):
    lengths = {"A": 7, "B": 1, "": 2, None: 3, "C": 12}
    rows = [(key, ts) for key, n in lengths.items() for ts in range(n)]
    df = spark.createDataFrame(rows[::-1] + [("A", None)], "symbol string, ts int").coalesce(1)

    def described(rows: pa.Table, bounds: list[tuple[int, int]]) -> pa.Table:
        each = [rows.slice(start, end - start) for start, end in bounds]
        return pa.table({
            "symbol": pa.array([s["symbol"][0].as_py() for s in each], pa.string()),
            "times": pa.array([s["ts"].to_pylist() for s in each], pa.list_(pa.int32())),
            "together": pa.array([len(bounds)] * len(each), pa.int32()),
        })

    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = {name: spark.conf.get(name) for name in (size, "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set(size, 5)
        spark.conf.set("spark.sql.shuffle.partitions", 1)
        found = map_series(df, ["symbol"], "ts", described, "symbol string, times array<int>, together int").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(lengths)
    assert {r.symbol: r.times for r in found} == {k: [*range(n)] + [None] * (k == "A") for k, n in lengths.items()}
    assert max(r.together for r in found) > 1
