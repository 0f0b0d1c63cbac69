"""Tables kept by key: new rows are merged in, and only the parts they touch are rewritten."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.sinks import stored, write_partitioned

#: Parts of a kept table; a key's hash decides its part. A table keeps the number it began with.
PARTS = 64


def read_kept(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The kept table at ``path``, without rows if nothing was merged yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_by_key(rows: DataFrame, path: str, key: str, combine: Callable[[DataFrame], DataFrame],
                 anew: bool = False, parts: int = PARTS) -> None:
    """Merge ``rows`` into the table at ``path``, or with ``anew`` put them in its place.

    ``combine`` gets the kept and the new rows of some keys together and returns what to keep
    of them, with the same columns. It must give the same result when rows come twice, so that
    a run that stopped half-way can simply run again.
    """
    new = stored(rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")))
    both = new
    if not anew:
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        kept = read_kept(rows.sparkSession, path, new.schema).where(F.col("part").isin(touched))
        both = kept.select(*new.columns).unionByName(new)
    write_partitioned(stored(combine(both).select(*new.columns)), path, ["part"], keep_others=not anew)


def merge_new_files(rows: DataFrame, path: str, key: str, combine: Callable[[DataFrame], DataFrame],
                    file: str = "file_path") -> None:
    """Merge the rows of files that the table at ``path`` has not taken yet.

    The files taken are listed with their numbers of rows in a table beside it, written last. So
    a rerun on the same files only counts their rows and changes nothing. Landed files do not
    change: if one taken before is gone or holds another number of rows, the folder holds other
    data now, and the table begins anew.
    """
    done = f"{path}_files"
    files = stored(rows.groupBy(file).agg(F.count("*").alias("taken")))
    taken = read_kept(rows.sparkSession, done, files.schema)
    anew = not taken.join(files, [file, "taken"], "left_anti").isEmpty()
    waiting = files if anew else stored(files.join(taken, file, "left_anti"))
    if waiting.isEmpty() and not anew:
        return
    merge_by_key(rows.join(waiting, file, "left_semi"), path, key, combine, anew)
    waiting.write.mode("overwrite" if anew else "append").parquet(done)
