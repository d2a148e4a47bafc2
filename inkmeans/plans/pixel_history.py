"""Quartiles of every pixel over all deliveries so far, kept up to date from stored sketches.

Each delivery adds one sketch of the lit intensities per month and pixel. Sketches
of a fixed size merge into sketches of the same size, so a new delivery costs its
own rows and never a look at earlier ones. Zeros, the bulk of all values, are
only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.functions.timeparts import utc_day
from inkmeans.operators.curate import with_reason
from inkmeans.operators.storage import finished_folders
from inkmeans.session import output_dir
from inkmeans.sources.tables import read_digits

# Size of a sketch. Ranks then stray by about 0.2% (one standard deviation) of the lit values.
SKETCH_SIZE = 800
# Ranks asked of a sketch; rounding to the nearest strays by 0.1% of the lit values at most.
RANKS = 500
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

STATE_SCHEMA = "month date, pos int, n bigint, sketch binary"


def add_delivery(delivered: DataFrame, state_dir: str) -> None:
    """Sketches the rows of ``delivered`` loaded after everything already in ``state_dir``.

    Deliveries must come in order of ``loaded_at``. Each is written to a folder
    named after its newest row, which counts once it is complete; a stopped run
    is simply repeated. Rows of the state without ``pos`` hold a month's number
    of images. Months are calendar months in UTC.
    """
    spark = delivered.sparkSession
    seen = [int(name) for name in finished_folders(spark, state_dir)]
    if seen:
        delivered = delivered.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(max(seen))))
    newest = delivered.select(F.unix_micros(F.max("loaded_at"))).first()[0]
    if newest is None:
        return
    rows = with_reason(delivered).filter("reason is null").select(
        F.trunc(utc_day(F.col("loaded_at")), "month").alias("month"), F.arrays_zip("features.indices", "features.values").alias("pixels"))
    lit = rows.select("month", F.inline("pixels").alias("pos", "value")).filter("value > 0")
    sketches = lit.groupBy("month", "pos").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    images = rows.groupBy("month").agg(F.count("*").alias("n")).select(
        "month", F.lit(None).cast("int").alias("pos"), "n", F.lit(None).cast("binary").alias("sketch"))
    images.union(sketches).write.mode("overwrite").parquet(f"{state_dir}/{newest}")


def quartiles_by_month(spark: SparkSession, state_dir: str) -> DataFrame:
    """(month, pos, n_rows, q25, q50, q75) over all rows loaded by the end of each month, from the sketches alone."""
    parts = [f"{state_dir}/{name}" for name in finished_folders(spark, state_dir)]
    state = spark.read.schema(STATE_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], STATE_SCHEMA)
    # One row per month: the window sees no more than that.
    months = state.filter("pos is null").groupBy("month").agg(F.sum("n").alias("n")).select(
        "month", F.sum("n").over(Window.orderBy("month")).alias("n_rows"))
    grid = months.select("month", "n_rows", F.explode(F.sequence(F.lit(0), F.lit(DIM - 1))).alias("pos"))
    merged = state.filter("pos is not null").groupBy("month", "pos").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    so_far = Window.partitionBy("pos").orderBy("month")
    held = grid.join(merged, ["month", "pos"], "left").select(
        "month", "pos", "n_rows", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n_lit"),
        F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))

    # Sketches answer fixed ranks only, so the wanted one is taken from evenly spaced ones.
    ranks = F.array(*[F.lit(i / RANKS) for i in range(RANKS + 1)])
    held = held.withColumn("lit", F.when(F.col("n_lit") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)))

    def quartile(share: float):
        # Zeros take the lowest ranks.
        place = F.col("n_rows") * share - (F.col("n_rows") - F.col("n_lit"))
        return F.when(place <= 0, 0.0).otherwise(
            F.get("lit", F.round(place / F.col("n_lit") * RANKS).cast("int")))

    return held.select("month", "pos", "n_rows", *[quartile(share).alias(name) for name, share in QUARTILES.items()])


def feature_quantiles_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quartiles of every pixel month by month; a rerun only reads what was delivered since the last one."""
    state_dir = f"{output_dir(spark, 'pixel_history', tables_dir, out_dir)}/sketches"
    add_delivery(read_digits(spark, tables_dir, "train"), state_dir)
    return quartiles_by_month(spark, state_dir)
