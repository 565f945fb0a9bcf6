"""Sent-key ledgers: which release keys were already published.

``new_only`` suppresses rows whose key is in the ledger (a revision under an old
key is never re-sent); ``merge_ledger`` adds new keys, old entries winning.
``LedgerStore`` keeps the ledger as versioned Parquet folders: a merge writes a
new version beside the old one, and readers pass over a version until Spark has
put its ``_SUCCESS`` marker there as the last step. Nothing is renamed, so this
also holds on object stores.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.sources.files import exists, list_dirs

_VERSION = re.compile(r"^v(\d{10})$")


def new_only(df: DataFrame, ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``ledger``; a row with a null key part is kept."""
    return df.join(ledger.select(*keys).dropDuplicates(), on=list(keys), how="left_anti")


def merge_ledger(ledger: DataFrame | None, rows: DataFrame, keys: Sequence[str], ts_col: str,
                 out_col: str = "first_sent_ts") -> DataFrame:
    """The ledger plus every key of ``rows`` it lacks, stamped with that key's earliest ``ts_col``.

    Keys compare null-safely, so merging the same rows again changes nothing.
    """
    fresh = rows.groupBy(*keys).agg(F.min(ts_col).alias(out_col))
    if ledger is None:
        return fresh
    old = ledger.select(*keys, out_col)
    cond = [fresh[k].eqNullSafe(old[k]) for k in keys]
    return old.unionByName(fresh.join(old, on=cond, how="left_anti"))


class LedgerStore:
    """A ledger table under ``root`` kept as numbered versions ``v0000000001``, ``v0000000002``, ...

    Readers take the highest complete version. One job at a time replaces a given
    ledger (as one feed owns its ledger); a second writer racing for the same
    version number is detected and fails instead of mixing versions.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        return [int(m.group(1)) for m in (_VERSION.match(d) for d in list_dirs(self.spark, self.root, "v")) if m]

    def read(self) -> DataFrame | None:
        """The latest complete version, or ``None`` when no ledger has been stored."""
        for version in sorted(self._versions(), reverse=True):
            path = f"{self.root}/v{version:010d}"
            if exists(self.spark, f"{path}/_SUCCESS"):
                return self.spark.read.schema(self.schema).parquet(path)
        return None

    def replace(self, ledger: DataFrame) -> str:
        """Store ``ledger`` as the next version; returns its path. Fails if another writer has taken that number."""
        target = f"{self.root}/v{max(self._versions(), default=0) + 1:010d}"
        ledger.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(target)
        return target
