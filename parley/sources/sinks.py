"""Writing the pricing mart."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.runtime import materialize, read_if_written

log = logging.getLogger("parley")

MODES = ("append", "overwrite", "error", "errorifexists", "ignore")


def write_mart(offers: DataFrame, target: str, mode: str, partition_by: list[str] | None = None,
               fmt: str = "parquet") -> None:
    """Store ``offers`` at ``target`` (a path, or a catalog name without ``/``).

    ``mode`` is required: daily runs overlap, so appending the same run twice
    would repeat its offers, and the caller must choose knowingly.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    writer = offers.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target or ":" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def write_if_nonempty(offers: DataFrame, target: str, mode: str = "append",
                      partition_by: list[str] | None = None, fmt: str = "parquet") -> bool:
    """Write ``offers`` only when there are any.

    With none, a warning is logged and the target is left exactly as it was:
    no job writes to it, not even an empty commit. The offers are
    materialised first so that the emptiness test and the write see the same
    rows. Returns whether anything was written.
    """
    offers = materialize(offers)
    if offers.isEmpty():
        log.warning("no offers found; %s left untouched", target)
        return False
    write_mart(offers, target, mode, partition_by, fmt)
    return True


def merge_replacing_dialogs(target_rows: DataFrame, new_rows: DataFrame, replaced_ids: DataFrame) -> DataFrame:
    """Target rows of dialogs not in ``replaced_ids`` (repeats kept), then all
    new rows. A replaced dialog without new rows loses its old ones. Merging
    the same new rows again gives the same content."""
    kept = target_rows.join(replaced_ids.select("dialog_id"), "dialog_id", "left_anti")
    return kept.unionByName(new_rows.select(*target_rows.columns))


def append_run(rows: DataFrame, target: str, run_date: date) -> None:
    """Add the rows of a run to the table at path ``target``, partitioned by
    run date. A repeated run adds only rows that are not stored yet."""
    day = F.lit(run_date.isoformat()).cast("date")
    rows = rows.withColumn("run_date", day)
    stored = read_if_written(rows.sparkSession, target)
    if stored is not None:
        rows = rows.exceptAll(stored.where(F.col("run_date") == day).select(*rows.columns))
    write_mart(rows, target, "append", ["run_date"])


def upsert_mart(spark, target: str, new_rows: DataFrame, replaced_ids: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Merge ``new_rows`` into ``target`` (a path, or a catalog name without
    ``/``) and return the merged content.

    It is written once, to a new folder beside the current one; a failure up
    to then leaves the target as it was. A catalog table is then pointed at the
    new folder in one step, so readers find either the old or the new content
    at any time. A path cannot be switched in one step: its folder is renamed
    to ``.previous-<id>`` and the new one takes its place, with a moment in
    between when the path is missing. The previous content is kept either way.
    """
    run_id = uuid.uuid4().hex[:12]
    if "/" not in target and ":" not in target:
        return _switch_table(spark, target, merge_replacing_dialogs(spark.table(target), new_rows, replaced_ids), run_id)
    merged = merge_replacing_dialogs(spark.read.format(fmt).load(target), new_rows, replaced_ids)
    staging, previous = (f"{target.rstrip('/')}.{kind}-{run_id}" for kind in ("staging", "previous"))
    merged.write.format(fmt).save(staging)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = to_path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path, to_path(previous)):
        raise OSError(f"could not move {target} aside; merged rows are at {staging}")
    if not fs.rename(to_path(staging), path):
        fs.rename(to_path(previous), path)
        raise OSError(f"could not swap in {staging}; {target} restored")
    log.info("merged into %s; previous content kept at %s", target, previous)
    return spark.read.format(fmt).load(target)


def _switch_table(spark, table: str, content: DataFrame, run_id: str) -> DataFrame:
    facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "# Partition Information" in facts:
        raise ValueError(f"{table} is partitioned; merge into an unpartitioned table")
    folder = f"{facts['Location'].rstrip('/').rsplit('.version-', 1)[0]}.version-{run_id}"
    content.write.format(facts["Provider"]).save(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    log.info("%s now reads %s; previous content kept at %s", table, folder, facts["Location"])
    return spark.table(table)
