"""Deduplicate repeated runs of lines with a suffix array, using only built-in Spark functions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sensorhouse.llm.corpus import (
    pack_passthrough_columns,
    document_key,
    read_documents,
    text_or_empty,
)
from sensorhouse.llm.suffix_array import find_deepest_lcp_intervals, rank_suffixes
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.session import temporary_settings
from sensorhouse.sources.staging import (
    SHUFFLE_CLEANUP_SETTINGS,
    stage,
    stage_with_cleanup,
)

_RESULT_COLUMNS = ("text", "n_removed_lines", "removed_runs", "longest_repeat")
_POSITION_COLUMNS = ("sequence", "position")
_MAX_ID_WORDS = 8


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines, keeping trailing newlines so that concatenation restores the text."""
    return F.regexp_extract_all(text, F.lit(r"[^\n]++\n*+|\n++"), 0)


def split_lines_without_newlines(text: Column) -> Column:
    """Split like ``split_lines`` but drop the newlines, which is cheaper. Only the first line can be empty."""
    return F.filter(
        F.split(text, "\n"),
        lambda line, index: (line != "") | ((index == 0) & (text != "")),
    )


def line_id(line: Column, n_words: int) -> Column:
    """Return a struct of ``n_words`` independent 64-bit hashes of a line."""
    return F.struct(
        *(F.xxhash64(F.lit(i), line).alias(f"word{i}") for i in range(n_words))
    )


def find_collision_free_id_words(docs: DataFrame) -> int:
    """Return the line id width in 64-bit words, doubling from one until the corpus has no hash collisions."""
    lines = docs.select(
        F.explode(F.split(text_or_empty(), "\n")).alias("line")
    ).distinct()
    n_words = 1
    while (
        not lines.groupBy(line_id(F.col("line"), n_words))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if n_words == _MAX_ID_WORDS:
            raise ValueError("two different lines have the same id at every width")
        n_words *= 2
    return n_words


def remove_repeated_lines(
    docs: DataFrame, *, least_lines: int = 2, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove every run of at least ``least_lines`` lines that also starts earlier, ordered by ``doc_id`` and line.

    Returns, per row, the remaining ``text``, ``n_removed_lines``, ``removed_runs`` and ``longest_repeat``:
    the length of the longest run shared with any other position, or 0 if that is below ``least_lines``.
    A removed run (zero-based ``start`` and ``end`` lines) is maximal: extended by one line at either end, it
    has no earlier occurrence. Runs may overlap. ``source_id`` is the document where the whole run first occurs.

    Empty lines belong to the preceding line. Distinct lines are shuffled once to check for id collisions, so
    a hash collision cannot cause a removal; the texts are shuffled once more in the final join. The suffix
    array only indexes segments whose lines all occur more than once, since a repeat cannot contain a unique
    line. Identical segments are deduplicated first, so its size does not grow with the number of copies.

    Null texts become empty, and null ids sort first. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered by hash. Long texts are not
    chunked, and each doubling of the longest repeat adds a few more steps.
    """
    if least_lines < 1:
        raise ValueError("least_lines must be 1 or more")
    with temporary_settings(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        removals = stage_with_cleanup(
            docs.sparkSession, partial(_find_runs_to_remove, docs, least_lines)
        )

    keyed_docs = docs.select(
        pack_passthrough_columns(keep, _RESULT_COLUMNS),
        document_key().alias("sequence"),
        text_or_empty().alias("text"),
    )
    runs = F.coalesce("runs", F.array().cast(removals.schema["runs"].dataType))
    # Runs are sorted by both start and end, so each contributes only the lines past the previous run's end.
    prev_ends = F.array_prepend(runs["end"], 0)
    removed_counts = F.zip_with(
        runs,
        prev_ends,
        lambda run, prev_end: run["end"] - F.greatest(run["start"], prev_end),
    )
    # The removals grow with the corpus, so never broadcast them. Spark handles skew from duplicate rows here.
    results = keyed_docs.join(removals.hint("merge"), "sequence", "left").select(
        "carried",
        F.when(F.size(runs) > 0, _remove_runs(F.col("text"), runs))
        .otherwise(F.col("text"))
        .alias("text"),
        F.aggregate(
            F.array_compact(removed_counts),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        ).alias("n_removed_lines"),
        runs.alias("removed_runs"),
        F.coalesce("longest_repeat", F.lit(0)).alias("longest_repeat"),
    )
    return results.select("carried.*", *_RESULT_COLUMNS)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate lines and runs removed, along with details of the removals."""
    return remove_repeated_lines(read_documents(spark, data_dir), least_lines=1)


def _find_runs_to_remove(docs: DataFrame, least_lines: int) -> DataFrame:
    """Return each document's maximal runs and its longest repeat, as either the duplicate or the source."""
    n_words = find_collision_free_id_words(docs)
    ids = F.transform(
        split_lines_without_newlines(text_or_empty()),
        lambda line: line_id(line, n_words),
    )
    sequences = stage(
        docs.select(document_key().alias("sequence"), ids.alias("ids")).distinct()
    )
    lines = sequences.select("sequence", F.posexplode("ids").alias("position", "id"))
    segments = stage(
        _find_repeated_segments(lines.select(*_POSITION_COLUMNS, "id.*"), least_lines)
    )
    originals = segments.groupBy("symbols").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"), F.count("*").alias("n_rows")
    )
    originals = stage(originals)
    runs = stage(_find_runs_in_originals(originals, least_lines))

    end = (F.col("position") + F.col("lcp")).alias("end")
    run = F.struct(
        F.col("position").alias("start"),
        end,
        F.col("source.sequence.doc_id").alias("source_id"),
    )
    return (
        runs.unionByName(_find_runs_in_duplicates(segments, originals, runs))
        .select(
            run.alias("run"),
            "lcp",
            F.posexplode(F.array("sequence", "source.sequence")).alias(
                "side", "sequence"
            ),
        )
        .groupBy("sequence")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("side") == 0, F.col("run")))
            ).alias("runs"),
            F.max("lcp").alias("longest_repeat"),
        )
    )


def _find_repeated_segments(lines: DataFrame, least_lines: int) -> DataFrame:
    """Return the start and ``symbols`` of each segment of at least ``least_lines`` consecutive non-unique lines.

    The non-position columns of ``lines`` form the line key. A segment never exceeds its document's length.
    """
    key_columns = [
        column for column in lines.columns if column not in _POSITION_COLUMNS
    ]
    repeated = (
        lines.groupBy(*key_columns)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    repeated = stage(repeated.withColumn("symbol", F.monotonically_increasing_id()))
    symbols = F.sort_array(F.collect_list(F.struct("position", "symbol")))["symbol"]
    return (
        skew_aware_join(lines, repeated, key_columns, "inner", key_counts=repeated)
        .withColumn(
            "stretch", F.col("position") - F.row_number().over(_sequence_window())
        )
        .groupBy("sequence", "stretch")
        .agg(F.min("position").alias("position"), symbols.alias("symbols"))
        .filter(F.size("symbols") >= least_lines)
        .drop("stretch")
    )


def _explode_symbols(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per line, the input format of the suffix array."""
    size = F.size("symbols").alias("size")
    offset = F.col("offset")
    lines = segments.select(
        *_POSITION_COLUMNS, size, F.posexplode("symbols").alias("offset", "symbol")
    )
    return lines.withColumns(
        {"position": F.col("position") + offset, "length": F.col("size") - offset}
    )


def _find_runs_in_originals(originals: DataFrame, least_lines: int) -> DataFrame:
    """Return the position, ``source`` and length ``lcp`` of the maximal runs in each segment's first occurrence.

    Every run first occurs in one of these originals, so later duplicates do not affect the result, and a
    line that appears only once among the originals cannot be part of these runs.
    """
    lines = _explode_symbols(originals.select("first.*", "symbols")).select(
        *_POSITION_COLUMNS, F.col("symbol").alias("line")
    )
    repeats = find_deepest_lcp_intervals(
        rank_suffixes(_explode_symbols(_find_repeated_segments(lines, least_lines)))
    )

    # The suffixes of a run are repeats too; they share the run's end, which marks them as non-maximal.
    end = F.col("position") + F.col("lcp")
    return (
        repeats.filter(F.col("lcp") >= least_lines)
        .select("suffix.*", "source", "lcp")
        .withColumn("is_maximal", ~end.eqNullSafe(F.lag(end).over(_sequence_window())))
        .filter("is_maximal")
        .drop("is_maximal")
    )


def _find_runs_in_duplicates(
    segments: DataFrame, originals: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one run per duplicate segment. Its source is the original, unless the whole run occurs even earlier."""
    original_runs = runs.select(
        F.struct(*_POSITION_COLUMNS).alias("first"), "lcp", "source"
    )
    duplicated = originals.filter("n_rows > 1").withColumn("lcp", F.size("symbols"))
    return (
        skew_aware_join(
            segments,
            duplicated.join(original_runs, ["first", "lcp"], "left"),
            "symbols",
            "inner",
            key_counts=duplicated,
        )
        .filter(F.struct(*_POSITION_COLUMNS) != F.col("first"))
        .select(
            *_POSITION_COLUMNS, F.coalesce("source", "first").alias("source"), "lcp"
        )
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("position")


def _remove_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_slices = F.zip_with(
            F.array_prepend(runs["end"], 0),
            F.array_append(runs["start"], F.size(lines)),
            lambda start, end: F.slice(
                lines, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return F.array_join(F.flatten(remaining_slices), "")

    # Bind the lines to a lambda argument so that the text is split once rather than once per run.
    return F.transform(F.array(split_lines(text)), join_remaining_lines)[0]
