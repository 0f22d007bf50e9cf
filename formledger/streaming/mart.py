"""Keep the filing mart current as raw filing rows land, rebuilding only touched filings.

One stream carries the new rows of all three raw filing tables, each packed with its table
name and trimmed accession. Rows and mart are stored in buckets of the accession's hash.
Every micro-batch

1. stores its rows under its own epoch, so that a replayed batch replaces them;
2. reads all rows of the accessions it touches, from their buckets alone, and rebuilds
   their mart rows;
3. writes the touched buckets of the mart anew beside the old ones, and checks them;
4. notes which version of each bucket counts. Until then readers see the mart as it was.

A change of the constituent list rebuilds the whole mart from all stored rows. No watermark
is used: a late filing simply touches its accession again. Versions of buckets that no longer
count stay until their owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger import catalog
from formledger.functions import strip_ws
from formledger.operators import quality
from formledger.operators.dims import dim_company
from formledger.operators.mart import MART_COLUMNS, build_mart
from formledger.session import ensure_checkpoint_dir
from formledger.sources import tables

# Buckets of a new store; a store keeps the number that it began with.
BUCKETS = 32


def _landed_stream(spark: SparkSession, landing: dict[str, str]) -> tuple[DataFrame, dict[str, T.StructType]]:
    """New rows of the three tables as (table, trimmed accession, row as JSON), with each table's schema."""
    schemas, streams = {}, []
    for name in catalog.FILING_TABLES:
        schema = spark.read.parquet(landing[name]).schema
        schemas[name] = schema
        s = spark.readStream.schema(schema).parquet(landing[name])
        streams.append(
            s.select(
                F.lit(name).alias("tbl"),
                strip_ws(F.col("accession_number")).alias("accession_number"),
                F.to_json(F.struct(*[F.col(c) for c in schema.fieldNames()])).alias("row"),
            )
        )
    return streams[0].unionByName(streams[1]).unionByName(streams[2]), schemas


def _unpack(rows: DataFrame, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Stored packed rows back to the three raw tables under their own schemas."""
    out = {}
    for name, schema in schemas.items():
        r = rows.filter(F.col("tbl") == name).select(F.from_json("row", schema).alias("r"))
        out[name] = r.select("r.*")
    return out


def _rebuild(rows: DataFrame, schemas: dict[str, T.StructType], constituents: DataFrame) -> DataFrame:
    raw = _unpack(rows, schemas)
    return build_mart(raw[catalog.SUBMISSION], raw[catalog.OWNER], raw[catalog.LINE], constituents)


def _constituents_changed(spark: SparkSession, constituents: DataFrame, target: str) -> bool:
    seen = tables.read_or_none(spark, f"{target}/constituents_seen")
    current = dim_company(constituents)
    if seen is None:
        return True
    return not (current.exceptAll(seen).isEmpty() and seen.exceptAll(current).isEmpty())


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("accession_number"), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, target: str, before: int | None = None) -> list[tuple[int, str | None]]:
    """The bucket numbers of the mart and where the version of each that counts lies, if it has rows.

    With ``before``, as it was before that epoch. There are as many entries as buckets."""
    if not tables.exists(spark, f"{target}/current"):
        return []
    noted = spark.read.parquet(f"{target}/current")
    if before is not None:
        noted = noted.where(F.col("epoch") < before)
    last = noted.agg(F.max(F.struct("epoch", "revision"))).scalar()
    return [(r.bucket, r.path) for r in noted.where(F.struct("epoch", "revision") == last).collect()]


def _read_buckets(spark: SparkSession, current: list[tuple[int, str | None]], schema: T.StructType) -> DataFrame:
    paths = [path for _, path in current if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _store(mart: DataFrame, current: list[tuple[int, str | None]], touched: list[int], buckets: int, target: str, epoch: int, revision: int) -> None:
    """Write new versions of the ``touched`` buckets, check them, and note that they count from now on."""
    spark, path = mart.sparkSession, f"{target}/mart/epoch={epoch}/revision={revision}"
    spread = mart.withColumn("bucket", _bucket(buckets)).repartition("bucket")
    tables.write_table(spread, path, ["bucket"], ["trans_date", "symbol_norm"])
    written = spark.read.schema(spread.schema).parquet(path)
    # All rows of an accession lie in one bucket, so no other one needs a look.
    checks = [
        quality.null_counts(written, {"mart_acc_not_null": "accession_number"}),
        quality.duplicate_count(written, "accession_number", "mart_acc_unique"),
    ]
    quality.enforce(quality.report(checks))
    noted = dict(current)
    noted |= {b: f"{path}/bucket={b}" if tables.exists(spark, f"{path}/bucket={b}") else None for b in touched}
    rows = spark.createDataFrame(sorted(noted.items()), "bucket int, path string")
    tables.write_table(rows.coalesce(1), f"{target}/current/epoch={epoch}/revision={revision}")


def _rebuild_all(spark: SparkSession, schemas: dict[str, T.StructType], constituents: DataFrame, buckets: int, target: str, epoch: int, revision: int) -> None:
    """Build the whole mart from the rows up to ``epoch``, then note the constituents that it was built for."""
    rows = spark.read.parquet(f"{target}/rows").where(F.col("epoch") <= epoch)
    _store(_rebuild(rows, schemas, constituents), [], list(range(buckets)), buckets, target, epoch, revision)
    tables.rewrite_table(dim_company(constituents), f"{target}/constituents_seen")


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch: int,
    schemas: dict[str, T.StructType],
    constituents: DataFrame,
    target: str,
    buckets: int = BUCKETS,
) -> None:
    """Store one micro-batch of raw rows and replace the mart rows of the accessions it touches."""
    current = _current(spark, target, before=epoch)
    buckets = len(current) or buckets
    # Rows without an accession belong to no filing; they are kept in a bucket like any other.
    tables.write_table(batch.withColumn("bucket", _bucket(buckets)).repartition("bucket"), f"{target}/rows/epoch={epoch}", ["bucket"])
    if not current or _constituents_changed(spark, constituents, target):
        _rebuild_all(spark, schemas, constituents, buckets, target, epoch, 0)
        return
    rows = spark.read.parquet(f"{target}/rows")
    landed = rows.where((F.col("epoch") == epoch) & F.col("accession_number").isNotNull())
    touched = [r.bucket for r in landed.select("bucket").distinct().collect()]
    if not touched:
        return
    keys = landed.select("accession_number").distinct()
    known = rows.where((F.col("epoch") <= epoch) & F.col("bucket").isin(touched)).join(keys, "accession_number", "left_semi")
    fresh = _rebuild(known, schemas, constituents)
    stored = _read_buckets(spark, [entry for entry in current if entry[0] in touched], fresh.schema)
    _store(stored.join(keys, "accession_number", "left_anti").unionByName(fresh), current, touched, buckets, target, epoch, 0)


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    """The mart as the last completed batch left it."""
    paths = [path for _, path in _current(spark, target) if path]
    if not paths:
        raise FileNotFoundError(f"no filing matches a constituent, or no batch has run, at {target}")
    return spark.read.parquet(*paths)


def stream_mart_refresh(
    spark: SparkSession, landing: dict[str, str], constituents: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Run the refresh over everything landed so far and return the stored mart.

    Changed constituents rebuild the mart even if no new rows have landed."""
    ensure_checkpoint_dir(spark)
    stream, schemas = _landed_stream(spark, landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: refresh_batch(spark, df, epoch, schemas, constituents, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = _current(spark, target)
    if current and _constituents_changed(spark, constituents, target):
        last = spark.read.parquet(f"{target}/current").agg(F.max(F.struct("epoch", "revision")).alias("last")).first().last
        _rebuild_all(spark, schemas, constituents, len(current), target, last.epoch, last.revision + 1)
        current = _current(spark, target)
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    schema = build_mart(empty[catalog.SUBMISSION], empty[catalog.OWNER], empty[catalog.LINE], constituents).schema
    return _read_buckets(spark, current, schema).select(*MART_COLUMNS)
