"""URL filtering by host and path allowlists and blocklists, using a sorted hash index.

Tasks write the full rule strings to index files sorted by their 64-bit xxhash keys. Each executor
memory-maps the files, so its workers share them, and looks up keys by vectorised binary search.
Every hit is verified against the stored string, so hash collisions do not affect the result.
"""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import mark_run_starts, to_struct_array, text_udf
from shelfcast.llm.columns import coalesce_empty
from shelfcast.sources.folders import Folder, materialized

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Must match the seed of Spark's xxhash64, which generates the index keys.
KEY_SEED = 42
ENTRY_OVERHEAD = 32
FILE_BYTES = 64 << 20
MAX_INDEX_BYTES = 4 << 30


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule`` and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule takes precedence, then the longer host, then
    block over allow. If no rule matches, the rule is null and the verdict is ``default``. Falls
    back to a join if the index would exceed ``max_index_bytes`` of disk per executor.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as
    empty, and rules with a missing host, an unknown verdict or an invalid path are ignored. Each
    row is evaluated independently, duplicates are preserved, and empty input returns no rows.
    Existing columns with the four output names are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}, not {default!r}")
    host, path = (
        F.regexp_extract(coalesce_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    row = F.struct("*").dropFields("host", "path", "rule", "verdict")
    urls_df = pages.select(
        row.alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )

    entries = materialized(_build_index_entries(rules))
    index_stats = entries.agg(
        F.sum(F.octet_length("rule") + ENTRY_OVERHEAD), F.max("n_labels")
    ).first()
    n_bytes = index_stats[0] or 0
    n_labels = index_stats[1] or 1
    if n_bytes <= max_index_bytes:
        files = _distribute_index_files(entries, n_files=n_bytes // FILE_BYTES + 1)
        match_rules = partial(_match_rules_by_index, files=files, n_labels=n_labels)
        best_match = text_udf(match_rules, "rule string, verdict string")(
            "host", "path"
        )
        result_df = urls_df.withColumn("best", best_match)
    else:
        best_match = materialized(_match_rules_by_join(urls_df, entries, n_labels))
        result_df = urls_df.join(best_match, ["host", "path"], "left")
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return result_df.select("row.*", "host", "path", "best.rule", verdict)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one index entry per rule, and one per host listing the path lengths of its rules."""
    path = coalesce_empty("path")
    is_valid = (
        (F.length("host") > 0) & ~F.col("host").contains("/") & path.rlike(r"^(/|\z)")
    )
    valid_df = rules.filter(is_valid & F.col("verdict").isin(*VERDICTS))
    valid_df = valid_df.select(
        _ascii_lower("host").alias("host"), path.alias("path"), "verdict"
    )
    hosts_df = valid_df.groupBy(F.col("host").alias("rule")).agg(
        F.collect_set(F.length("path")).alias("lengths"),
        F.max(F.size(F.split("host", r"\."))).alias("n_labels"),
    )
    grouped_rules = valid_df.groupBy(F.concat("host", "path").alias("rule"))
    entries = grouped_rules.agg(F.max("verdict").alias("verdict")).join(
        hosts_df, "rule", "full"
    )
    return entries.withColumn("key", F.xxhash64("rule"))


def _distribute_index_files(entries: DataFrame, n_files: int) -> list[str]:
    """Write one sorted Arrow file per key range and distribute the files to executors."""

    def serialize_partition(partition: pa.Table) -> pa.Table:
        partition = (
            partition.select(["key", "rule", "verdict", "lengths"])
            .sort_by("key")
            .combine_chunks()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, partition.schema) as stream:
            stream.write_table(partition)
        return pa.table({"content": [sink.getvalue().to_pybytes()]})

    partitioned_df = entries.withColumn(
        "part", F.floor((F.col("key") / 2.0**64 + 0.5) * n_files)
    )
    serialized_df = partitioned_df.groupBy("part").applyInArrow(
        serialize_partition, "content binary"
    )
    # The text writer preserves raw bytes and works on any file system that Spark supports.
    folder = Folder.scratch(entries.sparkSession) / "index"
    writer = serialized_df.select(F.col("content").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none").text(folder.path)
    files = [name for name in folder.names() if name.startswith("part-")]
    for name in files:
        entries.sparkSession.sparkContext.addFile((folder / name).uri)
    return files


class DigestArray:
    """Index entries sorted by key, read zero-copy from a memory-mapped file."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self.entries = entries
        self.keys = entries["key"].to_numpy()

    def find(self, keys: np.ndarray, strings: pa.Array) -> pa.RecordBatch:
        """Return the entries that match ``strings``, with each one's input index as ``probe``."""
        probes = np.flatnonzero((keys >= self.keys[0]) & (keys <= self.keys[-1]))
        positions = np.searchsorted(self.keys, keys[probes])
        match_positions = np.full(len(keys), -1)
        while len(probes):
            key_matches = self.keys[positions] == keys[probes]
            probes = probes[key_matches]
            positions = positions[key_matches]
            string_matches = pc.equal(
                self.entries["rule"].take(positions), strings.take(probes)
            )
            string_matches = string_matches.to_numpy(zero_copy_only=False)
            match_positions[probes[string_matches]] = positions[string_matches]
            is_collision = ~string_matches & (positions + 1 < len(self.keys))
            probes = probes[is_collision]
            positions = positions[is_collision] + 1
        probes = np.flatnonzero(match_positions >= 0)
        return self.entries.take(match_positions[probes]).append_column(
            "probe", pa.array(probes)
        )


def _match_rules_by_index(
    hosts: pa.Array, paths: pa.Array, files: Sequence[str], n_labels: int
) -> pa.Array:
    """Find each URL's best rule: look up host suffixes, then path prefixes of indexed lengths."""
    mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in files)
    partitions = [
        DigestArray(pa.ipc.open_stream(m).read_next_batch())
        for m in mapped_files
        if m.size()
    ]
    if not partitions:
        return pa.nulls(
            len(hosts), pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    def lookup_entries(strings: list[str]) -> pa.Table:
        digests = (xxhash.xxh64_intdigest(text.encode(), KEY_SEED) for text in strings)
        keys = np.fromiter(digests, np.uint64, len(strings)).view(np.int64)
        queries = pa.array(strings, pa.string())
        return pa.Table.from_batches(
            [partition.find(keys, queries) for partition in partitions]
        )

    url_indices, domains = [], []
    for url_index, host in enumerate(hosts.to_pylist()):
        labels = host.split(".")[-n_labels:]
        url_indices += [url_index] * len(labels)
        domains += [".".join(labels[start:]) for start in range(len(labels))]
    host_matches, paths = lookup_entries(domains), paths.to_pylist()
    candidates = sorted(
        (url_indices[probe], -len(domains[probe]) - length, length, domains[probe])
        for probe, lengths in zip(
            host_matches["probe"].to_pylist(), host_matches["lengths"].to_pylist()
        )
        for length in lengths
        if length <= len(paths[url_indices[probe]])
    )
    matches = lookup_entries(
        [
            domain + paths[url_index][:length]
            for url_index, _, length, domain in candidates
        ]
    )
    matches = matches.filter(matches["verdict"].is_valid()).sort_by("probe")

    matched_rows = np.array([candidate[0] for candidate in candidates], int)[
        matches["probe"].to_numpy()
    ]
    best_indices = np.full(len(hosts), -1)
    best_indices[matched_rows[mark_run_starts(matched_rows)]] = np.flatnonzero(
        mark_run_starts(matched_rows)
    )
    best_matches = matches.take(pa.array(best_indices, mask=best_indices < 0))
    return to_struct_array(
        rule=best_matches["rule"].combine_chunks(),
        verdict=best_matches["verdict"].combine_chunks(),
    )


def _match_rules_by_join(
    urls_df: DataFrame, entries: DataFrame, n_labels: int
) -> DataFrame:
    """Find the best rule per distinct host and path, running both lookups as shuffle joins."""
    suffixes = (F.substring_index("host", ".", -n) for n in range(1, n_labels + 1))
    domains = F.explode(F.array_distinct(F.array(*suffixes))).alias("rule")
    host_matches_df = (
        urls_df.select("host", "path")
        .distinct()
        .select("*", domains)
        .join(entries, "rule")
    )
    candidates_df = host_matches_df.select(
        "host", "path", "rule", F.explode("lengths").alias("length")
    )
    candidates_df = candidates_df.filter(F.col("length") <= F.length("path"))
    candidates_df = candidates_df.withColumn(
        "rule", F.concat("rule", F.left("path", "length"))
    )
    matches_df = candidates_df.join(
        entries.filter(F.col("verdict").isNotNull()), "rule"
    )
    best_match = F.max_by(
        F.struct("rule", "verdict"), F.struct(F.length("rule"), -F.col("length"))
    )
    return matches_df.groupBy("host", "path").agg(best_match.alias("best"))
