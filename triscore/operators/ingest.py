"""Record ingest: raw n-gram lines to typed weighted records.

A line is ``ngram TAB field1 TAB field2 ...``. The n-gram is field 0; the
weight is the field chosen by ``count_field`` (zero-based, 1 by default, the
layout of pre-counted lines; 2 is the match count of book n-gram releases).
Lines are split at every tab with trailing empty fields dropped. A line is
malformed when it has too few fields (``missing_field``) or its count field is
not a signed 64-bit integer in ASCII digits (``bad_count``).

The n-gram keeps its text exactly: trailing spaces are removed and it is split
at every single space, so leading or doubled spaces give empty tokens, which
no alphabet accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triscore.functions.text import split_spaces, strict_long, strip_trailing_spaces, tab_fields
from triscore.operators.partitioning import rows_where

MISSING_FIELD = "missing_field"
BAD_COUNT = "bad_count"

PARSED = "_parsed"


def _check_count_field(count_field: int) -> None:
    if count_field < 1:
        raise ValueError("count_field must be 1 or more; field 0 holds the n-gram")


def parsed_line(line: Column, count_field: int = 1) -> Column:
    """The struct ``tokens, cnt, reason`` of one line; ``reason`` is null when well-formed."""
    _check_count_field(count_field)
    fields = tab_fields(line)
    count_text = F.get(fields, count_field)
    cnt = strict_long(count_text)
    reason = (
        F.when(F.size(fields) < count_field + 1, F.lit(MISSING_FIELD))
        .when(cnt.isNull(), F.lit(BAD_COUNT))
    )
    tokens = split_spaces(strip_trailing_spaces(F.get(fields, 0)))
    return F.struct(tokens.alias("tokens"), cnt.alias("cnt"), reason.alias("reason"))


def parse_lines(raw: DataFrame, line_col: str = "value", count_field: int = 1) -> DataFrame:
    """Add a ``_parsed`` struct of ``tokens``, ``cnt`` and ``reason`` to every line.

    ``reason`` is null for a well-formed line. The struct is computed once so
    that records and quarantine can both be taken from the same projection.
    """
    return raw.withColumn(PARSED, parsed_line(F.col(line_col), count_field))


def with_parsed(raw: DataFrame, *fields: Column) -> DataFrame:
    """``raw`` with lines parsed in another way: ``fields`` must hold ``tokens``, ``cnt`` and ``reason``."""
    return raw.withColumn(PARSED, F.struct(*fields))


def parsed_field(name: str) -> Column:
    """A field of the parsed line, for ``records`` to keep."""
    return F.col(f"{PARSED}.{name}").alias(name)


def records(parsed: DataFrame, keep: list[str | Column] | tuple[str | Column, ...] = ()) -> DataFrame:
    """Well-formed lines as ``keep..., tokens, cnt``."""
    return rows_where(
        parsed,
        F.col(f"{PARSED}.reason").isNull(),
        *keep,
        F.col(f"{PARSED}.tokens").alias("tokens"),
        F.col(f"{PARSED}.cnt").alias("cnt"),
    )


def quarantine(parsed: DataFrame, keep: list[str] | tuple[str, ...], line_col: str) -> DataFrame:
    """Malformed lines as ``keep..., line, reason``, the line unchanged."""
    return rows_where(
        parsed,
        F.col(f"{PARSED}.reason").isNotNull(),
        *keep,
        F.col(line_col),
        F.col(f"{PARSED}.reason").alias("reason"),
    )


def strict_records(
    parsed: DataFrame, keep: list[str] | tuple[str, ...] = (), line_col: str = "value"
) -> DataFrame:
    """Records that fail the running job on the first malformed line.

    The check is an expression evaluated by the tasks themselves, so a job that
    writes these records aborts through Spark's commit protocol and leaves no
    partial output behind.
    """
    guard: Column = F.when(
        F.col(f"{PARSED}.reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("malformed n-gram line ("),
                F.col(f"{PARSED}.reason"),
                F.lit("): "),
                F.substring(F.col(line_col), 1, 200),
            )
        ),
    )
    return parsed.select(
        *keep,
        F.col(f"{PARSED}.tokens").alias("tokens"),
        F.coalesce(guard.cast("bigint"), F.col(f"{PARSED}.cnt")).alias("cnt"),
    )


def refuse_malformed(quarantined: DataFrame) -> None:
    """Raises ``ValueError`` with the first malformed line, if there is one."""
    first = quarantined.first()
    if first is not None:
        raise ValueError(f"malformed n-gram line: {first.asDict()}")


def seq_records(rows: DataFrame, count_field: int = 1) -> DataFrame:
    """SequenceFile rows ``row_key, value`` to ``row_key, tokens, cnt``."""
    return records(parse_lines(rows, "value", count_field), keep=["row_key"])


def weighted_tokens(raw: DataFrame, line_col: str = "value", count_field: int = 1) -> DataFrame:
    """``tokens, cnt`` of the well-formed lines, for counting.

    Only the line column is read; row identifiers are not carried along.
    """
    return records(parse_lines(raw.select(line_col), line_col, count_field))


def seq_quarantine(rows: DataFrame, count_field: int = 1) -> DataFrame:
    """Malformed SequenceFile rows as ``row_key, value, reason``."""
    return quarantine(parse_lines(rows, "value", count_field), keep=["row_key"], line_col="value")


def text_records(lines: DataFrame, count_field: int = 1) -> DataFrame:
    """Text lines ``shard, offset, line`` to ``shard, offset, tokens, cnt``."""
    return records(parse_lines(lines, "line", count_field), keep=["shard", "offset"])


def text_quarantine(lines: DataFrame, count_field: int = 1) -> DataFrame:
    """Malformed text lines as ``shard, offset, line, reason``."""
    return quarantine(parse_lines(lines, "line", count_field), keep=["shard", "offset"], line_col="line")


def text_file_quarantine(spark, path, count_field: int = 1) -> DataFrame:
    """Malformed lines of text files as ``shard, offset, line, reason``.

    Lines are parsed in the JVM; only byte counts, and the text of the
    malformed lines, pass through the numbering of positions.
    """
    from triscore.sources.text import read_positions

    def payload(_scan: DataFrame) -> list[Column]:
        reason = parsed_line(F.col("line"), count_field)["reason"]
        return [F.when(reason.isNotNull(), F.col("line")).alias("line"), reason.alias("reason")]

    positioned = read_positions(
        spark, path, payload, "line string, reason string", keep=F.col("reason").isNotNull()
    )
    return positioned.select("shard", "offset", "line", "reason")
