"""Streaming jobs that monitor label quality and forecast error from popularity readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    to_date,
    when,
)

from trackcast.functions.aggregates import share
from trackcast.functions.hashing import hash_bucket
from trackcast.operators.columns import drop_incomplete, drop_sentinel_rows
from trackcast.operators.reputation import Reputation
from trackcast.plans.songs import ARTIST, ID, LABEL, NAME_COLUMNS, read_named_songs
from trackcast.sources.keyed import KeyedTable
from trackcast.sources.models import fit_once
from trackcast.sources.store import create_empty_table
from trackcast.streaming.runner import (
    CATCH_UP,
    Pace,
    first_arrivals,
    read_feed,
    run_stream,
)
from trackcast.workspace import delete_intermediates, materialize, resolve_output_dir

FIRST_WEEK = "INTERVAL 168 HOURS"

_DAILY_SUMS_SCHEMA = (
    "release_day date, n_songs long, n_pairs long, absolute_error double, error double"
)


def stream_daily_label_audit(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain daily counts of zero and null readings in ``daily_audit`` to spot label outages."""
    output_dir = resolve_output_dir(spark, output)
    label = col(LABEL)
    daily_stats = (
        read_feed(spark, source, "popularity_readings", pace)
        .select("reading_id", to_date("read_at").alias("read_day"), LABEL)
        .transform(first_arrivals, ["reading_id"])
        .groupBy("read_day")
        .agg(
            count("*").alias("n_readings"),
            count_if(label.isNull()).alias("n_null"),
            count_if(label == 0).alias("n_zero"),
            share(label == 0).alias("zero_share"),
            avg(when(label != 0, label)).alias("mean_rated"),
        )
    )
    table = KeyedTable(spark, f"{output_dir}/daily_audit", ["read_day"])
    table.create(create_empty_table(spark, daily_stats.schema))
    run_stream(daily_stats, table.commit, output_dir, pace, mode="update")
    return table.read()


def stream_forecast_error(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = CATCH_UP,
    salts: int = 8,
) -> DataFrame:
    """Maintain the MAE and bias of first-week forecasts per release day in ``daily_error``.

    The forecast is the artist's mean popularity. Hits have far more readings than other songs, so
    the join key is salted into ``salts`` buckets to reduce skew. ``salts`` must not change between
    runs with the same ``output``.
    """
    output_dir = resolve_output_dir(spark, output)
    artist_reputation = fit_once(
        spark,
        Reputation,
        f"{output_dir}/artists",
        lambda: Reputation.fit(read_named_songs(spark, source), ARTIST, LABEL),
    )
    table = KeyedTable(spark, f"{output_dir}/daily_error", ["release_day"])
    table.create(create_empty_table(spark, _DAILY_SUMS_SCHEMA))

    def upsert_daily_totals(batch_df: DataFrame, version: int) -> None:
        error = col("artists_mean") - col(LABEL)
        is_pair = col("pair").isNotNull()
        batch_totals = materialize(
            artist_reputation.transform(batch_df, id_col="reading_id")
            .groupBy(to_date("released_at").alias("release_day"))
            .agg(
                count_if(~is_pair).alias("n_songs"),
                count_if(is_pair).alias("n_pairs"),
                F.sum(when(is_pair, F.abs(error))).alias("absolute_error"),
                F.sum(when(is_pair, error)).alias("error"),
            )
        )
        sums = [F.sum(name).alias(name) for name in batch_totals.columns[1:]]
        table.commit(
            table.lookup(batch_totals)
            .union(batch_totals)
            .groupBy("release_day")
            .agg(*sums),
            version,
        )
        delete_intermediates(batch_totals)

    # To count distinct songs, emit an extra row with a null "pair" for each reading.
    # Stateful deduplication keeps only the first such row per song.
    events = (
        _join_first_week_readings(spark, source, pace, salts)
        .withColumn("pair", explode(array("reading_id", lit(None))))
        .transform(first_arrivals, [ID, "pair"])
    )
    run_stream(events, upsert_daily_totals, output_dir, pace)
    return table.read().select(
        "release_day",
        "n_songs",
        "n_pairs",
        (col("absolute_error") / col("n_pairs")).alias("mae"),
        (col("error") / col("n_pairs")).alias("bias"),
    )


def _join_first_week_readings(
    spark: SparkSession, source: str, pace: Pace, salts: int
) -> DataFrame:
    """Join releases to their valid first-week readings, deduplicated and in any arrival order."""
    releases = (
        drop_incomplete(read_feed(spark, source, "new_tracks", pace), NAME_COLUMNS)
        .select(ID, "released_at", ARTIST)
        .transform(first_arrivals, [ID])
        .withColumn("salt", explode(lit(list(range(salts)))))
    )
    readings = (
        drop_sentinel_rows(read_feed(spark, source, "popularity_readings", pace), LABEL)
        .select("reading_id", ID, "read_at", LABEL)
        .transform(first_arrivals, ["reading_id"])
        .withColumn("salt", hash_bucket(salts, "reading", "reading_id"))
    )
    released_at = col("released_at")
    read_at = col("read_at")
    in_first_week = (read_at >= released_at) & (
        read_at < released_at + expr(FIRST_WEEK)
    )
    return releases.join(readings, [ID, "salt"]).filter(in_first_week)
