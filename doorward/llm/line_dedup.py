"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from doorward.llm import texts
from doorward.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

# Lines are identified by their length and two independent hashes totalling 96 bits.
_LINE_KEY_COLUMNS = ["long_hash", "short_hash", "chars"]


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20, annotate: bool = True
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, preserving all rows and columns of `docs`.

    Lines are split on `\\n` and compared exactly. A run of consecutive lines is removed if it also starts at an
    earlier position, ordered by id and then line number, and has at least `min_lines` lines and `min_chars`
    characters, counting one line break per line. Short and blank lines are therefore only removed as part of a
    longer run, and the first occurrence of every line is kept. With `annotate`, the `removed_lines` count and the
    maximal `repeated_runs`, as zero-based `(first_line, n_lines)`, are added, replacing columns with those names.

    A null text stays null, and a text with all its lines removed becomes empty. Rows with the same id and text are
    treated as one document and get the same result. Null ids sort last, and texts sharing an id are ordered by
    hash. Empty input returns no rows.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("min_lines and min_chars must be positive")
    duplicate_runs = _find_duplicate_runs(
        _find_repeated_lines(docs), min_lines, min_chars
    )
    runs_by_doc = duplicate_runs.groupBy("key").agg(
        sort_array(collect_list(struct("first_line", "n_lines"))).alias("runs"),
        flatten(collect_list("new_lines")).alias("removed"),
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    text = col("row.text").cast("string")
    # Pass the lines through a lambda so the text is split once rather than once per line.
    cleaned_text = transform(array(split(text, "\n")), rebuild_text)[0]
    output_columns = {"text": when(isnull("removed"), text).otherwise(cleaned_text)}
    if annotate:
        output_columns["removed_lines"] = zeroifnull(array_size("removed")).cast("long")
        output_columns["repeated_runs"] = coalesce("runs", array())
    return texts.unpack_rows(
        lookup_join(
            texts.pack_rows(docs, texts.document_key()),
            materialize(runs_by_doc),
            ["key"],
        ),
        output_columns,
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as sequences of line ids. A unique line ends a sequence."""

    def fingerprint_line(line: Column) -> Column:
        fields = (xxhash64(line), F.hash(line), length(line) + 1)
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, _LINE_KEY_COLUMNS, strict=True)
            )
        )

    lines = materialize(
        docs.select(
            texts.document_key(),
            transform(split("text", "\n"), fingerprint_line).alias("lines"),
        )
        .dropDuplicates(["key"])
        .select("key", posexplode("lines").alias("line_number", "line"))
        .select(
            "key",
            "line_number",
            "line.*",
            monotonically_increasing_id().alias("position"),
        )
    )
    line_ids = lines.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.min("position").alias("symbol"), count("*").alias("copies")
    )
    sequence_window = Window.partitionBy("key", "gaps")
    return materialize(
        lookup_join(lines, line_ids.where("copies > 1"), _LINE_KEY_COLUMNS, "inner")
        .withColumn("gaps", col("line_number") - row_number().over(_document_window()))
        .select(
            *("key", "line_number", "chars", "position", "symbol"),
            F.min("position").over(sequence_window).alias("start"),
            (F.max("position").over(sequence_window) + 1).alias("end"),
        )
    )


def _find_duplicate_runs(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the maximal runs to remove, each with the `new_lines` not covered by an earlier run."""
    suffixes = (
        build_suffix_array(lines)
        .join(lines.drop("symbol", "start", "end"), "position")
        .drop("position")
    )
    matches = find_longest_previous_matches(
        materialize(suffixes), ["key.doc_id", "key.content", "line_number"]
    )

    line_number = col("line_number")
    match_end = (col("line_number") + col("matched")).cast("int")
    min_chars_window = (
        Window.partitionBy("key").orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    meets_min_length = (
        (col("matched") >= min_lines)
        & (F.max(line_number).over(min_chars_window) < match_end)
        & (F.sum("chars").over(min_chars_window) >= min_chars)
    )
    max_previous_end = zeroifnull(
        F.max(match_end).over(
            _document_window().rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return (
        matches.withColumn(
            "offset", F.sum("chars").over(_document_window()) - col("chars")
        )
        .withColumn("long_enough", meets_min_length)
        .where("long_enough")
        .withColumn("covered", max_previous_end)
        .where(match_end > col("covered"))
        .select(
            "key",
            line_number.alias("first_line"),
            (match_end - line_number).alias("n_lines"),
            sequence(greatest(line_number, "covered"), match_end - 1).alias(
                "new_lines"
            ),
        )
    )


def _document_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("line_number")
