"""Find the files that reference a changed file, directly or transitively.

A source is a *referrer* of a file if its text contains that file's base name and both are in the same repository.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.paths import base_name
from tidewheel.operators.containment import join_contains
from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.operators.tiling import tiled_join
from tidewheel.plans.diffs.changes import split_changes
from tidewheel.plans.diffs.checkouts import decode_text_files
from tidewheel.session import materialize, make_scratch_path
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.tables import read_or_empty

NAME = ["repo", "base_name"]
IMPACT_KEY = ["repo", "diff_path", "file_path"]
IMPACT_SCHEMA = "repo string, diff_path string, file_path string, hops int"


def find_mentions(files: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``repo``, ``file_path`` and ``base_name`` for each source file that references one of ``names``."""
    return join_contains(
        decode_text_files(files, "source"),
        names,
        "repo",
        "file_path",
        "file_text",
        "base_name",
    )


def choose_referrers(files: DataFrame) -> DataFrame:
    """Return the referrer count and the lexicographically greatest referrer path for each changed base name."""
    names = (
        split_changes(files)
        .select("repo", base_name("changed_path").alias("base_name"))
        .distinct()
    )
    names = materialize(names, "changed-names")
    mentions = find_mentions(files, names).unionByName(names, allowMissingColumns=True)
    return mentions.groupBy(*NAME).agg(
        F.count("file_path").alias("n_referrers"),
        F.max("file_path").alias("referrer_path"),
    )


def trace_impact(files: DataFrame) -> DataFrame:
    """Return every file reachable from each diff through referrers, with the shortest distance in ``hops``.

    Each step joins the frontier to its referrers. Files that are new or reached by a shorter path form the next
    frontier, until it is empty. A step advances one hop, or increasingly many along non-branching chains.
    """
    spark = files.sparkSession
    changed_files = (
        split_changes(files)
        .selectExpr("repo", "diff_path", "changed_path AS file_path")
        .distinct()
    )
    visited_path = make_scratch_path(spark, "reached")
    frontier = overwrite_table(
        changed_files.selectExpr("*", "0 AS hops"), f"{visited_path}/step=0"
    )
    edges = materialize(_build_mention_edges(files, frontier), "mentions")
    shortcuts = _iter_shortcut_edges(edges)

    for step in count(1):
        frontier_names = frontier.select(
            "repo", "diff_path", "hops", base_name("file_path").alias("base_name")
        )
        neighbors = tiled_join(
            frontier_names, edges, NAME, "inner", "diff_path", "file_path"
        )
        visited = read_or_empty(spark, visited_path, IMPACT_SCHEMA).selectExpr(
            *IMPACT_KEY, "hops", "hops AS known_hops"
        )
        candidates = visited.union(
            neighbors.selectExpr(*IMPACT_KEY, "hops + length", "NULL")
        )
        min_hops = candidates.groupBy(*IMPACT_KEY).agg(
            *(F.min(name).alias(name) for name in ("hops", "known_hops"))
        )
        next_frontier = min_hops.where("known_hops IS NULL OR hops < known_hops").drop(
            "known_hops"
        )
        frontier = overwrite_table(next_frontier, f"{visited_path}/step={step}")
        if frontier.isEmpty():
            break
        if (shortcut_edges := next(shortcuts, None)) is not None:
            edges = edges.unionByName(shortcut_edges)
    return (
        read_or_empty(spark, visited_path, IMPACT_SCHEMA)
        .groupBy(*IMPACT_KEY)
        .agg(F.min("hops").alias("hops"))
    )


def _build_mention_edges(files: DataFrame, changed_files: DataFrame) -> DataFrame:
    """Build edges of ``length`` 1 from the base name of each source or changed file to its referrers."""
    paths = (
        files.where("kind = 'source'")
        .select("repo", "file_path")
        .union(changed_files.select("repo", "file_path"))
    )
    names = paths.select("repo", base_name("file_path").alias("base_name")).distinct()
    return find_mentions(files, names).withColumn("length", F.lit(1))


def _iter_shortcut_edges(mentions: DataFrame) -> Iterator[DataFrame]:
    """Yield edges of length 2, 4, 8, ... by pointer jumping over single-referrer names, at most one per name each time."""
    non_self_edges = mentions.where(base_name("file_path") != F.col("base_name"))
    out_degrees = non_self_edges.groupBy(*NAME).agg(
        F.count("*").alias("n"), F.max("file_path").alias("file_path")
    )
    edges = materialize(out_degrees.where("n = 1").drop("n"), "shortcuts")
    length = 1
    n_names = edges.count()
    # No chain is longer than n_names. Without this bound, edges in a cycle could be doubled forever.
    while 2 * length <= n_names and not edges.isEmpty():
        left_edges = edges.select(
            "repo",
            F.col("base_name").alias("origin"),
            base_name("file_path").alias("base_name"),
        )
        doubled_edges = left_edges.join(force_sort_merge_join(edges), NAME).selectExpr(
            "repo", "origin AS base_name", "file_path"
        )
        edges = materialize(doubled_edges, "shortcuts")
        length = 2 * length
        yield edges.withColumn("length", F.lit(length))
