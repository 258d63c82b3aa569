"""Sums over the last value of each key of a stream.

A key's last record is kept as state. When a later one arrives, the stream gives what
that changes: the old value taken from its group, the new one added to its group. The
sums table only collects these changes, so a micro-batch costs what it holds, however
much came before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rentscope.operators.markets import LONG_AVG
from rentscope.sources.stage import BATCH, table_exists, write_batch
from rentscope.sources.versions import current_folder, new_folder, switch

LAST = "offset BIGINT, postalCode STRING, income DOUBLE"
CHANGE = "postalCode STRING, n BIGINT, total DOUBLE"


class LastValue(StatefulProcessor):
    """Keeps the record with the highest offset of each advert. One without a postcode,
    such as a deletion, counts nowhere but still replaces earlier ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", LAST)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = max(((r.offset, r.postalCode, r.income) for r in rows), key=lambda r: r[0])
        old = self.last.get()
        if old is not None and old[0] >= new[0]:
            return
        self.last.update(new)
        if old is not None and tuple(old[1:]) == new[1:]:
            return
        for sign, record in ((-1, old), (1, new)):
            if record is not None and record[1] is not None and record[2] is not None:
                yield Row(postalCode=record[1], n=sign, total=sign * record[2])

    def close(self) -> None:
        pass


def last_value_changes(records: DataFrame) -> DataFrame:
    """What a stream of (advert_id, offset, postalCode, income) changes in each
    postcode's number of adverts and sum of incomes."""
    return records.groupBy("advert_id").transformWithState(LastValue(), CHANGE, "Update", "None")


@dataclass(frozen=True)
class SumsTable:
    """Per postcode the number of adverts and the sum of their incomes, stored as the
    changes that each micro-batch made. A batch that runs again replaces its own. Amounts
    are whole numbers, so taking one away again leaves no rounding error."""

    path: str

    def folder(self, spark: SparkSession) -> str:
        return current_folder(spark, self.path) or f"{self.path}/data/first"

    def add(self, changes: DataFrame, batch: int) -> None:
        write_batch(total(changes), self.folder(changes.sparkSession), batch)

    def averages(self, spark: SparkSession) -> DataFrame:
        """The mean income of every postcode that has adverts now."""
        folder = self.folder(spark)
        stored = spark.read.parquet(folder) if table_exists(spark, folder) else spark.createDataFrame([], CHANGE)
        return total(stored).where("n > 0").select("postalCode", (F.col("total") / F.col("n")).alias(LONG_AVG))

    def compact(self, spark: SparkSession) -> None:
        """Add up all batches but the last, which a restarted stream may repeat. Run it
        while no stream writes to the table; readers may go on."""
        stored = spark.read.parquet(self.folder(spark))
        last = stored.agg(F.max(BATCH)).first()[0]
        earlier = total(stored.where(F.col(BATCH) < last)).withColumn(BATCH, F.lit(-1).cast("long"))
        folder = new_folder()
        earlier.unionByName(stored.where(F.col(BATCH) == last), allowMissingColumns=True).write.partitionBy(
            BATCH).parquet(f"{self.path}/{folder}")
        switch(spark, self.path, folder)


def total(changes: DataFrame) -> DataFrame:
    return changes.groupBy("postalCode").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def income_sums(folder: str) -> SumsTable:
    """The sums behind the live comparison whose tables are in ``folder``."""
    return SumsTable(f"{folder}/income_sums")
