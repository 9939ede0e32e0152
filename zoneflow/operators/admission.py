"""Select files to ingest, group them into batches, and determine when analysis is triggered.

A *listing* has one row per file with ``file_path`` and ``size_bytes``. A *ledger* records the
``file_path`` of each processed file and may contain duplicates. Paths are compared exactly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, max_by

from zoneflow.functions.filenames import BYTES_PER_MB, file_skip_reason
from zoneflow.operators.chain import follow_chain
from zoneflow.operators.running import Ordered
from zoneflow.scratch import materialise_with_metrics

# Exclusive upper bound on the total file size of a batch.
MAX_BATCH_BYTES = 1000 * BYTES_PER_MB


@dataclass(frozen=True)
class Cadence:
    """Trigger analysis after ``batches`` batches, or ``idle_seconds`` idle with a batch pending."""

    batches: int = 10
    idle_seconds: int = 60
    poll_seconds: float = 10

    def __post_init__(self) -> None:
        if self.batches < 1 or self.idle_seconds < 0 or self.poll_seconds <= 0:
            raise ValueError(f"no job can keep to {self}")


def with_file_status(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``processed``, ``hidden``, ``not_parquet`` or ``new``."""
    processed = (
        ledger.select("file_path").distinct().withColumn("status", lit("processed"))
    )
    return listing.join(processed, "file_path", "left").withColumn(
        "status", coalesce("status", file_skip_reason("file_path"), lit("new"))
    )


def eligible_files(listing: DataFrame) -> DataFrame:
    """Return the files whose name ends in ``.parquet`` and does not start with a dot."""
    return listing.filter(file_skip_reason("file_path").isNull())


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the eligible files that are not in the ledger."""
    return eligible_files(listing).join(
        ledger.select("file_path").distinct(), "file_path", "left_anti"
    )


def select_first_batch(files: DataFrame, cap_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Return the files in batch 1 of :func:`plan_batches`, using only a running total."""
    with_offsets = _with_cumulative_offsets(files, cap_bytes)
    return with_offsets.filter(f"_until < {cap_bytes} OR _position = 0").select(
        *files.columns
    )


def plan_batches(files: DataFrame, cap_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Assign files to batches, adding 1-based ``batch_no`` and ``file_no`` columns.

    Files are added in path order while the batch size stays below the cap. The first file that
    does not fit starts the next batch, so a file at or above the cap gets its own batch.

    The batch end is first computed for every file as a candidate batch start. The actual batches
    are then found by following these links from the first file.
    """
    with_offsets, (file_count, total_bytes) = materialise_with_metrics(
        _with_cumulative_offsets(files, cap_bytes), "count(*)", "nvl(max(_until), 0)"
    )
    # Any two consecutive batches total at least cap_bytes.
    max_batches = (
        min(file_count, 2 * (total_bytes // cap_bytes) + 1)
        if cap_bytes > 0
        else file_count
    )
    assignments = follow_chain(
        _find_batch_ends(with_offsets, cap_bytes, file_count), file_count, max_batches
    ).selectExpr(
        "step AS batch_no",
        "posexplode(sequence(start, end - 1)) AS (_earlier, _position)",
    )
    return with_offsets.join(assignments, "_position").select(
        *files.columns, "batch_no", expr("_earlier + 1L AS file_no")
    )


def _with_cumulative_offsets(files: DataFrame, cap_bytes: int) -> DataFrame:
    """Add positions and cumulative byte offsets in path order, clamping file sizes to the cap."""
    capped_size = least("size_bytes", lit(max(cap_bytes, 0)))
    ordered = Ordered.of(files, ["file_path"]).with_sums_before(
        _position=lit(1), _from=capped_size
    )
    return ordered.rows.withColumn("_until", col("_from") + capped_size)


def _find_batch_ends(
    with_offsets: DataFrame, cap_bytes: int, file_count: int
) -> DataFrame:
    """Find the exclusive ``end`` position for each candidate batch ``start``.

    The end is the file containing the offset at which the batch reaches the cap. Offsets are
    matched to files in buckets of ``cap_bytes``, so a window partition holds about one batch.
    """
    if cap_bytes <= 0:
        return with_offsets.selectExpr("_position AS start", "_position + 1 AS end")
    batch_limits = with_offsets.selectExpr(
        f"_from DIV {cap_bytes} + 1 AS stretch",
        f"_from + {cap_bytes} AS at",
        "_position AS start",
    )
    file_ranges = with_offsets.selectExpr(
        f"explode(sequence(_from DIV {cap_bytes}, _until DIV {cap_bytes})) AS stretch",
        "_from AS at",
        "struct(_position, _until) AS file",
    )
    bucket_window = Window.partitionBy("stretch").orderBy("at")
    preceding_window = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    end_sql = f"IF(file._until >= at, greatest(file._position, start + 1), {file_count}) AS end"
    return (
        batch_limits.unionByName(file_ranges, allowMissingColumns=True)
        .withColumn("file", F.max("file").over(preceding_window))
        .filter("start IS NOT NULL")
        .selectExpr("start", end_sql)
    )


def replay_analysis_triggers(
    ledger: DataFrame, trigger: Cadence = Cadence()
) -> DataFrame:
    """Replay a ledger and return one row for each time the analysis trigger would have fired.

    A batch's timestamp is its latest ``processed_at``; entries with a null batch ID or timestamp
    are ignored. Columns: ``run_no``, ``last_batch_id``, ``batches``, ``reason`` and ``due_at``.
    """
    idle_interval = f"INTERVAL {trigger.idle_seconds} SECONDS"
    is_full_sql = f"batches = {trigger.batches}"
    batches = (
        ledger.filter("batch_id IS NOT NULL AND processed_at IS NOT NULL")
        .groupBy("batch_id")
        .agg(F.max("processed_at").alias("ended_at"))
    )
    # Sessionise the batches on idle gaps, then split each session into fixed-size runs.
    session_start = expr(f"IF(ended_at < previous + {idle_interval}, NULL, position)")
    runs = (
        Ordered.of(batches, ["ended_at", "batch_id"])
        .with_sums_before(position=lit(1))
        .with_maxima_before(previous=col("ended_at"))
        .with_maxima_before(opened=session_start)
        .rows.withColumn("opened", coalesce(session_start, "opened"))
        .groupBy(expr(f"position - (position - opened) % {trigger.batches} AS first"))
        .agg(
            max_by("batch_id", "position").alias("last_batch_id"),
            count("*").alias("batches"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    return (
        Ordered.of(runs, ["first"])
        .with_sums_before(earlier_runs=lit(1))
        .rows.selectExpr(
            "earlier_runs + 1 AS run_no",
            "last_batch_id",
            "batches",
            f"IF({is_full_sql}, 'batches', 'idle') AS reason",
            f"IF({is_full_sql}, ended_at, ended_at + {idle_interval}) AS due_at",
        )
    )
