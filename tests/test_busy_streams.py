"""Busy keys reach streaming state as a few rows, and repeated micro-batches change nothing."""

from pathlib import Path

import pyarrow as pa

from tessera.operators.dealer import apply_purchases
from tessera.streaming.admission import inserts_by_url, start_purchase_admission


def test_inserts_of_a_busy_url_are_gathered_before_its_state():
    rows = pa.RecordBatch.from_pydict({"seq": [3, 1, 2], "long_url": ["a", "a", "b"], "code": ["later", "first", "other"]})
    (found,) = inserts_by_url([rows])
    assert found.to_pylist() == [
        {"long_url": "a", "seqs": [1, 3], "code": "first"}, {"long_url": "b", "seqs": [2], "code": "other"}]


def test_a_repeated_micro_batch_sells_nothing_twice(spark, tmp_path):
    cars = spark.createDataFrame([(1, 700), (2, 3), (3, None)], "id long, amount int")
    requests = spark.range(2_000).selectExpr(
        "id AS seq", "'purchase' AS op", "CASE WHEN id % 50 = 0 THEN id % 4 + 1 ELSE 1 END AS car_id")
    arrive, checkpoint, out = (str(tmp_path / name) for name in ("arrive", "checkpoint", "out"))

    def run():
        stream = spark.readStream.schema(requests.schema).parquet(arrive)
        start_purchase_admission(stream, cars, checkpoint, out).awaitTermination()
        return sorted(map(tuple, spark.read.parquet(out).select("seq", "car_id", "status").collect()))

    for part in range(2):
        requests.where(f"seq div 1000 = {part}").write.mode("append").parquet(arrive)
        decided = run()
    want = sorted(map(tuple, apply_purchases(cars, requests).collect()))
    assert decided == want
    # Without its commit file, the last micro-batch counts as unfinished and runs again.
    commits = Path(checkpoint, "commits")
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == want
