"""Regular-expression search over log messages using an inverted trigram index.

The index identifies candidate records that contain a pattern's required trigrams. Only candidates
are fetched and tested, with the same result as a full scan. A pattern with no required trigrams,
such as ``\\w+``, falls back to a full scan. Searches never shuffle or broadcast messages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlog import filesystem
from ledgerlog.evidence import postings
from ledgerlog.evidence.trigrams import Requirement, required_trigrams
from ledgerlog.functions.ranges import prefix_range_filter
from ledgerlog.functions.text import pushdown_barrier
from ledgerlog.operators.records import RECORD_KEY
from ledgerlog.session import get_shuffle_partitions
from ledgerlog.sinks.editions import Snapshot
from ledgerlog.sources.storage import Storage
from ledgerlog.workspace import checkpoint

# A row group is the smallest unit that can be fetched.
ROW_GROUP_ROWS = 1024

_ROW_GROUPS_PER_FILE = 512
_POSTINGS_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": 256}
_TERM_COLUMNS = ("pattern_no", "alternative", "n_sets", "set_no", "trigram")
_BLOCK_KEY = ("file", "block")


class SearchResult(NamedTuple):
    """The matches and scan statistics of a search.

    Attributes:
        matches: One row per ``pattern_no`` and matching record, with ``source_file``,
            ``record_no``, ``time``, ``level``, ``match_count`` and the ``first_match`` text.
        effort: One row per ``pattern_no``, with the ``pattern``, the number of records
            ``examined`` and their ``share`` of all records.
    """

    matches: DataFrame
    effort: DataFrame


def _validate_regex(spark: SparkSession, pattern: str) -> None:
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(f"Not a regular expression: {error}") from None


def _build_terms_table(requirements: Mapping[int, Requirement | None]) -> pa.Table:
    rows = [
        dict(
            zip(
                _TERM_COLUMNS,
                (pattern_no, alternative, len(trigram_sets), set_no, trigram),
            )
        )
        for pattern_no, requirement in requirements.items()
        for alternative, trigram_sets in enumerate(requirement or [])
        for set_no, trigrams in enumerate(trigram_sets)
        for trigram in trigrams
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_TERM_COLUMNS, pa.int32()))
    )


@dataclass(frozen=True)
class MessageIndex:
    """A snapshot of the log records and their trigram index."""

    edition: Snapshot

    @classmethod
    def write(
        cls, records: DataFrame, index_dir: str, group_rows: int = ROW_GROUP_ROWS
    ) -> Self:
        """Deduplicate records and index their full messages, overwriting ``index_dir``."""
        snapshot = Snapshot.begin(records.sparkSession, index_dir)
        write_options = {
            "compression": "zstd",
            "maxRecordsPerFile": group_rows * _ROW_GROUPS_PER_FILE,
            "parquet.block.row.count.limit": group_rows,
            "parquet.column.statistics.enabled": False,
        }
        # Messages tend to repeat in bursts, so sorting by time clusters them into few row groups.
        stored_records = snapshot.write(
            "records",
            records.select(
                *RECORD_KEY, unix_micros("time").alias("micros"), "level", "message"
            )
            .dropDuplicates(RECORD_KEY)
            .sortWithinPartitions("micros"),
            **write_options,
        )
        postings_df = stored_records.select(
            col("_metadata.file_name").alias("file"),
            col("_metadata.row_index").alias("row"),
            coalesce("message", lit("")).cast("binary").alias("message"),
        ).mapInArrow(
            postings.list_trigrams, from_arrow_schema(postings.POSTINGS_SCHEMA)
        )
        snapshot.write(
            "postings",
            postings_df.sortWithinPartitions("trigram"),
            **_POSTINGS_WRITE_OPTIONS,
        )
        return cls(snapshot.publish(n_records=stored_records.count()))

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        """Open the latest index snapshot published by any session.

        Raises:
            FileNotFoundError: If the index has never been written.
        """
        return cls(Snapshot.current(spark, index_dir))

    def candidates(self, requirements: Mapping[int, Requirement | None]) -> DataFrame:
        """Return ``rows`` with the required trigrams per ``pattern_no``, ``file`` and ``block``."""
        spark = self.edition.spark
        terms = _build_terms_table(requirements)
        row_union = array_distinct(flatten(collect_list("rows"))).alias("rows")
        lists_by_size = sort_array(collect_list(struct(size("rows"), "rows")))["rows"]
        row_intersection = aggregate("lists", get("lists", 0), array_intersect)
        return (
            self.edition.read("postings")
            .where(prefix_range_filter("trigram", terms["trigram"].to_pylist()))
            .join(broadcast(spark.createDataFrame(terms)), "trigram")
            .repartition(*_BLOCK_KEY)
            .groupBy(*_BLOCK_KEY, "pattern_no", "alternative", "n_sets", "set_no")
            .agg(row_union)
            .groupBy(*_BLOCK_KEY, "pattern_no", "alternative", "n_sets")
            .agg(lists_by_size.alias("lists"))
            .where(size("lists") == col("n_sets"))
            .withColumn("rows", row_intersection)
            .groupBy(*_BLOCK_KEY, "pattern_no")
            .agg(row_union)
            .where(size("rows") > 0)
        )

    def _fetch(self, candidates: DataFrame) -> DataFrame:
        spark = self.edition.spark
        records_uri = filesystem.resolve_uri(spark, self.edition.path("records"))
        fetch = partial(
            postings.fetch_rows, Storage(filesystem.hadoop_settings(spark)), records_uri
        )
        schema = self.edition.read("records").withColumn("pattern_no", lit(0)).schema
        # Set the partition count explicitly: row indices are small, so their size does not reflect
        # the cost of fetching the rows.
        return (
            candidates.repartition(get_shuffle_partitions(spark), *_BLOCK_KEY)
            .groupBy(*_BLOCK_KEY)
            .agg(collect_list(struct("pattern_no", "rows")).alias("wanted"))
            .mapInArrow(fetch, schema)
        )

    def search(self, patterns: Sequence[str]) -> SearchResult:
        """Find messages containing a match for each Java regex. Patterns are numbered from 1.

        Raises:
            ValueError: If ``patterns`` is empty or contains an invalid regex.
        """
        spark = self.edition.spark
        patterns_by_no = dict(enumerate(patterns, start=1))
        if not patterns_by_no:
            raise ValueError("There is no pattern to search for")
        for pattern in patterns:
            _validate_regex(spark, pattern)
        requirements = {
            number: required_trigrams(pattern)
            for number, pattern in patterns_by_no.items()
        }
        candidates = checkpoint(self.candidates(requirements))
        candidate_records = self._fetch(candidates)
        if full_scan_patterns := [
            number for number, required in requirements.items() if required is None
        ]:
            full_scan_pattern_no = explode(lit(full_scan_patterns))
            candidate_records = candidate_records.union(
                self.edition.read("records").withColumn(
                    "pattern_no", full_scan_pattern_no
                )
            )

        pattern_no = col("pattern_no")
        match_exprs = (
            when(pattern_no == number, regexp_extract_all("message", lit(pattern), 0))
            for number, pattern in patterns_by_no.items()
        )
        matches = (
            candidate_records.withColumn(
                "found", pushdown_barrier(coalesce(*match_exprs))
            )
            .where(size("found") > 0)
            .select(
                "pattern_no",
                *RECORD_KEY,
                timestamp_micros("micros").alias("time"),
                "level",
                size("found").cast("bigint").alias("match_count"),
                get("found", 0).alias("first_match"),
            )
        )
        return SearchResult(
            matches, self._effort(patterns_by_no, candidates, full_scan_patterns)
        )

    def _effort(
        self,
        patterns_by_no: Mapping[int, str],
        candidates: DataFrame,
        full_scan_patterns: Sequence[int],
    ) -> DataFrame:
        n_records = lit(self.edition.facts["n_records"])
        pattern_numbers = pa.array(list(patterns_by_no), pa.int32())
        patterns_table = pa.table(
            {"pattern_no": pattern_numbers, "pattern": list(patterns_by_no.values())}
        )
        candidate_counts = candidates.groupBy("pattern_no").agg(
            F.sum(size("rows")).alias("examined")
        )
        full_scan_count = when(col("pattern_no").isin(full_scan_patterns), n_records)
        return (
            self.edition.spark.createDataFrame(patterns_table)
            .join(candidate_counts, "pattern_no", "left")
            .withColumn("examined", full_scan_count.otherwise(zeroifnull("examined")))
            .withColumn("share", try_divide("examined", n_records))
        )
