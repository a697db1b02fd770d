"""Consumer lag and topic throughput.

Structured Streaming stores offsets in checkpoint files and does not commit them to the broker, so lag has to be
computed from those files and from samples of each partition's end offset.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    max_by,
    sequence,
    size,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from ordermill.functions.columns import once, union_all
from ordermill.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_number,
    period_start,
)
from ordermill.operators.running import (
    SeriesSpec,
    with_preceding_max,
    with_preceding_sum,
)
from ordermill.sources.workspace import materialize

QUERY_KEY = ("site", "query_name")

# A query that is more than this many records behind a topic needs attention.
LAG_LIMIT = 10_000

SAMPLE_INTERVAL = 15 * SECOND

_BATCH_ID_PATTERN = r"\A(?:0|[1-9]\d{0,17})\z"


def _json_object_pattern(member: str) -> str:
    """Build a regex for a JSON object with zero or more ``member`` entries; spaces stand for optional whitespace."""
    return rf"\{{ (?:{member} (?:, {member} )*+)?\}}"


_PARTITION_OFFSET_PATTERN = r'"-?\d++" : -?(?:0|[1-9]\d*+)'
_TOPIC_OFFSETS_PATTERN = rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+" : {_json_object_pattern(_PARTITION_OFFSET_PATTERN)}'
_OFFSET_LINE_PATTERN = rf"\A {_json_object_pattern(_TOPIC_OFFSETS_PATTERN)} \z".replace(
    " ", r"[ \t\r]*+"
)

_PARSE_OFFSETS_SQL = """
flatten(transform(
  flatten(transform(lines, line -> map_entries(from_json(line, 'map<string, map<string, string>>')))),
  topic -> transform(map_entries(topic.value), entry -> struct(
    topic.key AS topic,
    try_cast(entry.key AS INT) AS log_partition,
    try_cast(entry.value AS BIGINT) AS committed_offset))))
"""
_OFFSETS_VALID_SQL = """
forall(offsets, o -> o.log_partition IS NOT NULL AND o.committed_offset IS NOT NULL)
AND size(array_distinct(transform(offsets, o -> concat(o.log_partition, '/', o.topic)))) = size(offsets)
"""


def parse_offset_files(offset_files: DataFrame) -> DataFrame:
    """Return one row per valid checkpoint offset file, with its ``batch_id`` and ``offsets`` array.

    An offset file is named after its batch ID and contains a version line, a metadata line, and one JSON line
    per source. Checksum, temporary and truncated files are skipped.
    """
    offset_lines = expr(
        r"array_remove(slice(split(file_text, '\n'), 3, length(file_text)), '')"
    )
    is_well_formed = (size("lines") > 0) & forall(
        "lines", lambda line: line.rlike(_OFFSET_LINE_PATTERN)
    )
    return (
        offset_files.filter(
            col("file_name").rlike(_BATCH_ID_PATTERN)
            & col("file_text").startswith("v1\n")
        )
        .withColumn("lines", once(offset_lines))
        .filter(is_well_formed)
        .withColumn("offsets", once(expr(_PARSE_OFFSETS_SQL)))
        .filter(_OFFSETS_VALID_SQL)
        .select(
            *QUERY_KEY,
            col("file_name").try_cast("bigint").alias("batch_id"),
            "modified_at",
            "offsets",
        )
    )


def get_latest_offsets(offset_files: DataFrame) -> DataFrame:
    """Return each query's committed offset per topic partition, from its valid file with the highest batch ID."""
    latest_batch = max_by(
        struct("batch_id", "modified_at", "offsets"), "batch_id"
    ).alias("newest")
    latest_per_query = (
        parse_offset_files(offset_files).groupBy(*QUERY_KEY).agg(latest_batch)
    )
    return latest_per_query.select(
        *QUERY_KEY, "newest", inline("newest.offsets")
    ).selectExpr(
        *QUERY_KEY,
        "topic",
        "log_partition",
        "newest.batch_id",
        "committed_offset",
        "newest.modified_at committed_at",
    )


def _clean_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(isnotnull("end_offset")).distinct()


def sample_end_offsets(
    logs_by_topic: Mapping[str, DataFrame],
    site: str,
    interval: timedelta = SAMPLE_INTERVAL,
) -> DataFrame:
    """Sample each topic partition's end offset every ``interval``, during each hour in which any log has a record.

    A sample covers the records that arrived strictly before it. The logs are first aggregated to one row per
    partition and sample, and only those rows are forward-filled.
    """
    records = union_all(
        log.withColumn("topic", lit(topic)) for topic, log in logs_by_topic.items()
    )
    partition_keys = ("topic", "log_partition")
    max_end_offset = F.max("end_offset").alias("end_offset")
    observed = records.groupBy(
        *partition_keys, (period_number("log_ts", interval) + 1).alias("sample")
    )
    observed = materialize(
        observed.agg((F.max("log_offset") + 1).alias("end_offset")), "seen-offsets"
    )
    samples_per_hour = HOUR // interval
    active_hours = observed.agg(
        collect_set(floor((col("sample") - 1) / samples_per_hour))
    ).scalar()
    grid = (
        observed.select(*partition_keys)
        .distinct()
        .withColumn("hours", active_hours)
        .withColumn("hour", explode("hours"))
    )
    sample_indices = sequence(
        col("hour") * samples_per_hour + 1, (col("hour") + 1) * samples_per_hour
    )
    samples = union_all(
        [
            observed,
            grid.select(*partition_keys, explode(sample_indices).alias("sample")),
        ]
    )
    filled_offset = (
        F.max("end_offset")
        .over(Window.partitionBy(*partition_keys).orderBy("sample"))
        .alias("end_offset")
    )
    sampled_at = timestamp_micros(col("sample") * to_micros(interval)).alias(
        "sampled_at"
    )
    end_offsets = samples.groupBy(*partition_keys, "sample").agg(max_end_offset)
    return end_offsets.select(
        lit(site).alias("site"), *partition_keys, sampled_at, filled_offset
    ).filter(isnotnull("end_offset"))


def _with_end_offsets(committed_offsets: DataFrame, samples: DataFrame) -> DataFrame:
    """Pair each committed offset with every end offset sampled for the same site, topic partition and time.

    A join would shuffle each offset as its own row and scatter a topic's partitions. Instead, both sides are shuffled
    by site and time only. The ``offsets`` are exploded afterwards and can be summed by topic without another shuffle.
    """
    shuffle_keys = ["sampled_at", "site"]
    partition_keys = ["topic", "log_partition"]
    # Rows are exploded after the shuffle, so adaptive query execution must not coalesce partitions by shuffle size.
    num_partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_all(
            [committed_offsets, samples.dropna(subset=shuffle_keys + partition_keys)]
        )
        .repartition(num_partitions, *shuffle_keys)
        .withColumn("saved", explode_outer("offsets"))
        .withColumns({name: coalesce(name, f"saved.{name}") for name in partition_keys})
        .withColumn("committed_offset", col("saved.committed_offset"))
        .withColumn(
            "ends",
            collect_list("end_offset").over(
                Window.partitionBy(*shuffle_keys, *partition_keys)
            ),
        )
        .filter(isnotnull("committed_offset"))
        .select(
            *QUERY_KEY,
            "topic",
            "sampled_at",
            "batch_id",
            "committed_offset",
            explode("ends").alias("end_offset"),
        )
    )


def compute_consumer_lag(samples: DataFrame, offset_files: DataFrame) -> DataFrame:
    """Compute consumer lag per query and topic at every sample time.

    Looking up the committed offsets is an as-of join: commits and sample times are unioned into one timeline
    per query, and the running maximum batch ID is forward-filled along it.
    """
    checkpoints = materialize(parse_offset_files(offset_files), "saved-positions")
    commits = checkpoints.selectExpr(
        *QUERY_KEY, "modified_at AS sampled_at", "false AS is_sample", "batch_id"
    )
    sample_times = (
        samples.filter(isnotnull("end_offset")).select("site", "sampled_at").distinct()
    )
    lookups = sample_times.join(
        checkpoints.select(*QUERY_KEY).distinct(), "site"
    ).withColumn("is_sample", lit(True))
    timeline = union_all([commits, lookups]).withColumn(
        "slice", period_number("sampled_at", HOUR)
    )
    as_of_batches = (
        with_preceding_max(
            timeline,
            SeriesSpec(QUERY_KEY, ("sampled_at", "is_sample")),
            col("batch_id"),
            "position",
        )
        .filter("is_sample")
        .selectExpr(*QUERY_KEY, "sampled_at", "position AS batch_id")
    )
    committed_offsets = as_of_batches.join(
        checkpoints.select(*QUERY_KEY, "batch_id", "offsets"), [*QUERY_KEY, "batch_id"]
    )
    return (
        _with_end_offsets(committed_offsets, _clean_samples(samples))
        .groupBy(*QUERY_KEY, "topic", "sampled_at", "batch_id")
        .agg(
            count("*").alias("partition_count"),
            expr("sum(end_offset - committed_offset) AS lag_records"),
        )
    )


def find_lag_episodes(lag: DataFrame, limit: int = LAG_LIMIT) -> DataFrame:
    """Find each run of consecutive samples with lag above ``limit``, with its peak and recovery time.

    Uses gaps-and-islands grouping: an episode's samples and its recovery sample are preceded by the same number of
    within-limit samples. A within-limit sample that follows another in its time slice cannot end an episode, so it
    is dropped before the shuffle by episode.
    """
    series = SeriesSpec((*QUERY_KEY, "topic"), ("sampled_at",))
    exceeds_limit = col("lag_records") > limit
    samples = materialize(
        lag.withColumn("slice", period_number("sampled_at", HOUR)), "lag-samples"
    )
    slice_window = Window.partitionBy(*series.keys, series.slice).orderBy(*series.order)
    is_relevant = coalesce(
        exceeds_limit | F.lag(exceeds_limit).over(slice_window), lit(True)
    )
    return (
        with_preceding_sum(
            samples.withColumn("matters", is_relevant),
            series,
            (~exceeds_limit).cast("int"),
            "episode",
        )
        .filter("matters")
        .groupBy(*series.keys, "episode")
        .agg(
            F.min("sampled_at").alias("started_at"),
            F.min(when(~exceeds_limit, col("sampled_at"))).alias("recovered_at"),
            count_if(exceeds_limit).alias("sample_count"),
            F.max("lag_records").alias("peak_lag"),
            expr("min_by(sampled_at, struct(-lag_records, sampled_at)) AS peak_at"),
        )
        .filter("sample_count > 0")
        .drop("episode")
    )


def compute_throughput(samples: DataFrame) -> DataFrame:
    """Compute messages per second for each topic and minute. A decrease in end offset is treated as a topic reset."""
    group_keys = ("site", "topic", "minute_start")
    end_offset = col("end_offset")
    previous_offset = F.lag(end_offset).over(
        Window.partitionBy(*group_keys, "log_partition").orderBy("sampled_at")
    )
    elapsed_seconds = expr(
        "unix_micros(max(sampled_at)) - unix_micros(min(sampled_at))"
    ) / to_micros(SECOND)
    return (
        _clean_samples(samples)
        .withColumn("minute_start", period_start("sampled_at", MINUTE))
        .withColumn(
            "step",
            when(end_offset < previous_offset, end_offset).otherwise(
                end_offset - previous_offset
            ),
        )
        .groupBy(*group_keys, "log_partition")
        .agg(try_divide(F.sum("step"), elapsed_seconds).alias("rate"))
        .filter(isnotnull("rate"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rate").alias("messages_per_second"),
            count("*").alias("partition_count"),
        )
    )
