"""Allow or block URLs using host and path rules.

Spark generates and hashes the few candidate rules that could match each URL. The rule list is
stored as a file of sorted 64-bit xxHash digests, which all workers on a node share through a memory
map and probe by binary search. Each digest is stored with the full rule string, so hash collisions
never cause false matches.
"""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from zoneflow.llm.arrays import (
    get_lengths,
    list_array,
    lengths_to_run_ids,
    concat_ranges,
    struct_array,
)
from zoneflow.llm.kernels import apply_kernel, to_valid_utf8
from zoneflow.llm.workspace import Workspace
from zoneflow.operators.joins import salted_join, unique_column_name
from zoneflow.scratch import new_scratch_path
from zoneflow.sources.storage import Storage, encode_path_as_uri

ALLOW, BLOCK = "allow", "block"

# Maximum size of a rule list that is copied to every node (about five million rules).
FILE_LIMIT_BYTES = 256 << 20

_ENTRY_OVERHEAD_BYTES = 21
_MATCHES_TYPE = "array<struct<rule: string, verdict: string>>"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    file_limit_bytes: int = FILE_LIMIT_BYTES,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (host and path) and ``verdict``.

    The host starts after the first ``://``, ends at ``/``, ``?`` or ``#``, and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.

    ``rules`` has the columns ``host``, ``path`` (null is treated as empty) and ``verdict``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest match
    takes precedence; ties go to the longer host, and then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Duplicate rules and rules without a host or
    verdict are ignored. An unknown verdict, a slash in a host or a non-empty path without a leading
    slash raises ``ValueError``.

    A rule list larger than ``file_limit_bytes`` is joined to the URLs instead of being copied to
    every node.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    entries, shapes, size_bytes = _compile(rules)
    url = to_valid_utf8(url_column)
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_PATH_PATTERN, 2),
        }
    )
    matches_column = unique_column_name("_fits", parsed)
    if size_bytes <= file_limit_bytes:
        matches = _lookup_rules_in_file(
            _publish(entries, digest), _build_candidate_rules(shapes), digest
        )
        matched = parsed.withColumn(matches_column, matches)
    else:
        matched = _join_rules(
            parsed, entries, _build_candidate_rules(shapes), matches_column
        )
    best_match = array_max(transform(matches_column, _precedence_key))
    return matched.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        }
    ).drop(matches_column)


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER, _LOWER)


def _compile(rules: DataFrame) -> tuple[DataFrame, list[tuple[int, int]], int]:
    """Normalize, deduplicate and validate the rules.

    Return the rules, their shapes (host label count, path length) and their size in bytes.
    """
    entries = (
        rules.select(
            _ascii_lower(to_valid_utf8("host")).alias("host"),
            to_valid_utf8("path").alias("path"),
            "verdict",
        )
        .filter("host != '' AND verdict IS NOT NULL")
        .groupBy("host", "path")
        .agg(
            F.max("verdict").alias("verdict"),
            every(col("verdict").isin(ALLOW, BLOCK)).alias("known"),
        )
        .withColumn("rule", concat("host", "path"))
    )
    with Workspace(rules.sparkSession, "url-rules") as workspace:
        entries = workspace.keep(entries)
    is_valid = "known AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    shape_stats = (
        entries.groupBy(
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_chars"),
        )
        .agg(
            expr(f"sum(octet_length(rule) + {_ENTRY_OVERHEAD_BYTES}) AS size_bytes"),
            expr(f"min(rule) FILTER (WHERE NOT ({is_valid})) AS malformed"),
        )
        .collect()
    )
    if malformed := sorted(row.malformed for row in shape_stats if row.malformed):
        raise ValueError(
            f"the rule {malformed[0]!r} has a malformed host, path or verdict"
        )
    shapes = sorted((row.labels, row.path_chars) for row in shape_stats)
    return (
        entries.select("rule", "verdict"),
        shapes,
        sum(row.size_bytes for row in shape_stats),
    )


def _build_candidate_rules(shapes: list[tuple[int, int]]) -> Column:
    """Build the distinct candidate rules that would match a URL, one per rule shape."""
    shapes_array = from_json(
        lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )

    def build_candidate(shape: Column) -> Column:
        # A URL that is too short for the shape yields a shorter rule, which still matches it.
        domain = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(domain, left(col("path"), shape[1]))

    return array_distinct(transform(shapes_array, build_candidate))


def _precedence_key(fit: Column) -> Column:
    host = substring_index(fit["rule"], "/", 1)
    return struct(
        length(fit["rule"]).alias("length"),
        length(host).alias("host_length"),
        fit["rule"].alias("rule"),
        fit["verdict"].alias("verdict"),
    )


def _publish(entries: DataFrame, digest: Callable[[Column], Column]) -> str:
    """Distribute the entries to executors as an Arrow file sorted by digest and return its name."""
    spark = entries.sparkSession
    table = (
        entries.withColumn("digest", digest(col("rule"))).orderBy("digest").toArrow()
    )
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_file(buffer, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    file_name = f"url-rules-{uuid.uuid4().hex}.arrow"
    storage = Storage(spark)
    path = storage.qualified(f"{new_scratch_path(spark, 'url-digests')}/{file_name}")
    storage.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addFile(encode_path_as_uri(path))
    return file_name


def _lookup_rules_in_file(
    file_name: str, candidates: Column, digest: Callable[[Column], Column]
) -> Column:
    def lookup_batch(probe_lists: pa.Array) -> pa.Array:
        entries = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).read_all()
        digests = entries["digest"].to_numpy()
        probes = probe_lists.flatten()
        probe_digests = probes.field("digest").to_numpy()
        starts = np.searchsorted(digests, probe_digests, "left")
        hit_counts = np.searchsorted(digests, probe_digests, "right") - starts
        probe_indices = lengths_to_run_ids(hit_counts)
        hits = entries.take(concat_ranges(starts, hit_counts))
        is_match = pc.equal(
            hits["rule"], probes.field("rule").take(probe_indices)
        ).to_numpy()
        row_indices = lengths_to_run_ids(get_lengths(probe_lists))[
            probe_indices[is_match]
        ]
        matches = hits.filter(is_match)
        return list_array(
            struct_array(
                rule=matches["rule"].combine_chunks(),
                verdict=matches["verdict"].combine_chunks(),
            ),
            np.bincount(row_indices, minlength=len(probe_lists)),
        )

    probes = transform(
        candidates,
        lambda rule: struct(rule.alias("rule"), digest(rule).alias("digest")),
    )
    return apply_kernel(lookup_batch, probes, _MATCHES_TYPE)


def _join_rules(
    parsed: DataFrame, entries: DataFrame, candidates: Column, matches_column: str
) -> DataFrame:
    url_candidates = (
        parsed.select("host", "path").distinct().withColumn("rule", explode(candidates))
    )
    matches = (
        salted_join(url_candidates, entries, ["rule"])
        .groupBy("host", "path")
        .agg(collect_list(struct("rule", "verdict")).alias(matches_column))
    )
    join_key = unique_column_name("_place", parsed)
    host_path = struct("host", "path")
    lookup_table = matches.select(host_path.alias(join_key), matches_column)
    return salted_join(
        parsed.withColumn(join_key, host_path), lookup_table, [join_key], "left"
    ).drop(join_key)
