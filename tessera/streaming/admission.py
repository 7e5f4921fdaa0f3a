"""Request admission as requests arrive: purchases against stock, test-drive
slots, and link inserts.

All are decided for a whole micro-batch at once; purchases and reservations by the
operators of the batch jobs, which spread a busy car over many tasks. What later
micro-batches must know, the cars sold, the slots booked and the known URLs, is a
table in the checkpoint folder.

The results equal the batch jobs as long as ``seq`` never goes backwards between
micro-batches, wherever those begin and however often one is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.dealer import apply_purchases, apply_reservations
from tessera.operators.links import inserts


def start_decisions(
    requests: DataFrame,
    decide: Callable[[DataFrame, DataFrame], DataFrame],
    remember: Callable[[DataFrame], DataFrame],
    memory: str,
    checkpoint: str,
    out: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the decisions on each micro-batch to the Parquet folder ``out``.

    ``decide`` takes a micro-batch and what earlier ones remembered, as a table
    with the columns ``memory``; ``remember`` derives from decisions what to
    keep. A micro-batch has a folder of its own in both tables. If it runs again
    after a failure, it sees only what came before it and replaces its folders.
    """
    def admit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        held = spark.createDataFrame([], memory)
        if batch_id:
            stored = spark.read.schema(f"{memory}, batch long").parquet(f"{checkpoint}/remembered")
            held = stored.where(F.col("batch") < batch_id).drop("batch")
        decisions = decide(batch, held)
        decisions.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        written = spark.read.schema(decisions.schema).parquet(f"{out}/batch={batch_id}")
        remember(written).write.mode("overwrite").parquet(f"{checkpoint}/remembered/batch={batch_id}")
        batch.unpersist()

    writer = requests.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(admit).start()


PURCHASE_STATUS = "seq long, car_id long, status string"


def start_purchase_admission(
    requests: DataFrame, cars: DataFrame, checkpoint: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Purchases in arrival order: 'unknown_car', 'ok' while accepted purchases
    of the car are fewer than its stock, else 'sold_out'.

    One count for each car and micro-batch with sales is remembered, never more
    rows than cars were sold. ``cars`` is a static lookup.
    """
    def decide(batch: DataFrame, held: DataFrame) -> DataFrame:
        sold = held.groupBy("car_id").agg(F.sum("sold").alias("sold"))
        left = F.col("amount") - F.coalesce("sold", F.lit(0))
        stock = cars.select("id", "amount").join(sold, F.col("id") == F.col("car_id"), "left").select("id", left.alias("amount"))
        return apply_purchases(stock, batch)

    def remember(decisions: DataFrame) -> DataFrame:
        return decisions.where("status = 'ok'").groupBy("car_id").agg(F.count("*").alias("sold"))

    return start_decisions(requests, decide, remember, "car_id long, sold long", checkpoint, out, available_now)


RESERVATION_STATUS = "seq long, car_id long, day date, timeslot int, status string, slot_label string"


def start_reservation_admission(
    requests: DataFrame, cars: DataFrame, checkpoint: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Reservations in arrival order with the checks of the batch job; the first
    valid request per (car, day, slot) gets 'ok'. The booked slots are remembered."""
    slot = ["car_id", "day", "timeslot"]

    def decide(batch: DataFrame, held: DataFrame) -> DataFrame:
        found = apply_reservations(cars, batch).join(held.withColumn("booked", F.lit(True)), slot, "left")
        free = F.col("booked").isNull()
        return found.select(
            "seq", "car_id", F.when(free, F.col("day")).alias("day"), "timeslot",
            F.when(free, F.col("status")).otherwise("taken").alias("status"),
            F.when(free, F.col("slot_label")).alias("slot_label"))

    def remember(decisions: DataFrame) -> DataFrame:
        return decisions.where("status = 'ok'").select(slot)

    return start_decisions(requests, decide, remember, "car_id long, day date, timeslot int", checkpoint, out, available_now)


LINK_STATUS = "seq long, long_url string, status string, code string"


def inserts_by_url(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each URL of an Arrow batch: all its ``seqs`` in order, and the code of the first."""
    for rows in batches:
        urls = pa.Table.from_batches([rows]).sort_by("seq").group_by("long_url", use_threads=False)
        found = urls.aggregate([("seq", "list"), ("code", "first")]).select(["long_url", "seq_list", "code_first"])
        yield from found.rename_columns(["long_url", "seqs", "code"]).to_batches()


def start_link_registration(log: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Link inserts in arrival order: the first insert of an exact URL is
    'created' with its code; later ones are 'exists' with that code.

    The code handed out for each known URL is remembered. Tasks gather the inserts
    of a URL first, so that a busy one meets its code as a few lists of numbers.
    """
    def decide(batch: DataFrame, held: DataFrame) -> DataFrame:
        gathered = inserts(batch).select("seq", "long_url", "code").mapInArrow(
            inserts_by_url, "long_url string, seqs array<long>, code string")
        first = gathered.groupBy("long_url").agg(F.min(F.struct(F.col("seqs")[0].alias("seq"), "code")).alias("first"))
        known = first.join(held.withColumnRenamed("code", "known"), "long_url", "left").select(
            "long_url", F.when(F.col("known").isNull(), F.col("first.seq")).alias("created"), F.coalesce("known", "first.code").alias("code"))
        return gathered.drop("code").join(known, "long_url").withColumn("seq", F.explode("seqs")).select(
            "seq", "long_url", F.when(F.col("seq") == F.col("created"), "created").otherwise("exists").alias("status"), "code")

    def remember(decisions: DataFrame) -> DataFrame:
        return decisions.where("status = 'created'").select("long_url", "code")

    return start_decisions(log, decide, remember, "long_url string, code string", checkpoint, out, available_now)
