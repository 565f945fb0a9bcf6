"""Publishing messages once, whatever breaks off in between.

A run stores its messages together with the ledger keys that they use up, as two partitions
of one write, which count once Spark has put its ``_SUCCESS`` marker there. Only then are the
messages published, and another marker says that they are. A run that has the first marker
and not the second is finished by the next start: of its messages, those that the topic does
not hold yet are sent. Nothing is renamed, so this also holds on object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.sources.files import exists, list_dirs
from recordsmith.sources.topics import Topics


class Outbox:
    """Runs of one feed under ``root``. One job at a time works on a feed.

    ``ledger`` and ``messages`` are the columns of the two tables; ``messages`` need a text
    column ``message``, and ``id_col`` tells those of one run apart.
    """

    def __init__(self, spark: SparkSession, root: str, topics: Topics, topic: str, messages: T.StructType, ledger: T.StructType, id_col: str):
        self.spark, self.root, self.topics, self.topic = spark, root.rstrip("/"), topics, topic
        self.columns = {"message": messages, "ledger": ledger}
        self.id_col = id_col

    def _complete(self, kind: str) -> list[str]:
        folder = f"{self.root}/{kind}"
        return [name for name in list_dirs(self.spark, folder, "run=") if exists(self.spark, f"{folder}/{name}/_SUCCESS")]

    def _read(self, kind: str, runs: list[str]) -> DataFrame:
        fields = T.StructType([*{f.name: f for table in self.columns.values() for f in table.fields}.values(), T.StructField("kind", T.StringType())])
        if not runs:
            return self.spark.createDataFrame([], self.columns[kind])
        stored = self.spark.read.schema(fields).option("basePath", f"{self.root}/stored").parquet(*[f"{self.root}/stored/{run}" for run in runs])
        return stored.where(F.col("kind") == kind).select(*self.columns[kind].names)

    def ledger(self) -> DataFrame:
        """The keys that all stored messages use up."""
        return self._read("ledger", self._complete("stored"))

    def messages(self) -> DataFrame:
        """All stored messages."""
        return self._read("message", self._complete("stored"))

    def store(self, messages: DataFrame, ledger: DataFrame) -> str:
        """Store one run; returns its name. Messages and ledger become valid together."""
        taken = list_dirs(self.spark, f"{self.root}/stored", "run=")
        run = f"run={max((int(name[4:]) for name in taken), default=0) + 1:010d}"
        both = messages.withColumn("kind", F.lit("message")).unionByName(ledger.withColumn("kind", F.lit("ledger")), allowMissingColumns=True)
        (both.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy("kind").parquet(f"{self.root}/stored/{run}"))
        return run

    def publish(self, run: str, may_be_sent: bool = False) -> DataFrame:
        """Send the messages of a stored run, keyed by run and id; returns them. If some ``may_be_sent``, the topic is searched for them."""
        stored = self._read("message", [run])
        keyed = stored.select(F.concat(F.lit(f"{run}/"), F.col(self.id_col).cast("string")).cast("binary").alias("key"), F.col("message").cast("binary").alias("value"))
        if may_be_sent:
            keyed = keyed.join(self.topics.read(self.spark, self.topic).select("key").distinct(), "key", "left_anti")
        self.topics.publish(keyed, self.topic)
        self.spark.createDataFrame([(run,)], "run string").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("overwrite").parquet(f"{self.root}/published/{run}")
        return stored

    def recover(self) -> None:
        """Finish what an earlier start has stored and not, or only partly, published."""
        for run in sorted(set(self._complete("stored")) - set(self._complete("published"))):
            self.publish(run, may_be_sent=True)
