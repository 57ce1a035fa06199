"""Parsing tab-separated feed lines into labeled points.

A feed line is ``target<TAB>feature<TAB>feature...``.  Parsing is plain column
expressions (regular expressions, ``split``, ``transform``), so it runs in
whole-stage code generation next to the scan.

Rules, per line:

* one leading U+FEFF (byte-order mark) and one trailing CR are dropped;
* a line that is then empty or only ASCII spaces is *blank*: neither a point nor
  an error;
* field 0, trimmed of ASCII spaces, must be an optional sign and digits within
  32-bit range -- the target;
* each later field, trimmed, must be a decimal number (optional sign, digits
  with at most one point and at least one digit, optional exponent) or
  ``nan``/``inf``/``infinity`` in any case with an optional sign; it is parsed
  to the nearest double;
* at least one feature is needed.

A bad line's reason is the first rule it breaks: ``bad_target``,
``no_features``, ``bad_feature``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target field: optional sign and decimal digits.
TARGET_PATTERN = r"^[+-]?[0-9]+\z"
# Feature field: a decimal number with optional exponent, or a special value.
FEATURE_PATTERN = (r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                   r"|(?i:nan|inf|infinity))\z")

LINE_REASONS = ("bad_target", "no_features", "bad_feature")


def parse_number(field: Column) -> Column:
    """A trimmed, already validated feature field as a double (special values spelled out)."""
    return (F.when(field.rlike(r"^[+-]?(?i:nan)\z"), F.lit(float("nan")))
            .when(field.rlike(r"^\+?(?i:inf|infinity)\z"), F.lit(float("inf")))
            .when(field.rlike(r"^-(?i:inf|infinity)\z"), F.lit(float("-inf")))
            .otherwise(field.try_cast("double")))


def cleaned_line(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")


def parse_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``target``, ``features``, ``reason`` and ``blank`` for each line.

    ``target`` is null unless field 0 is a valid 32-bit integer; ``features``
    is null when there is no feature field or any of them is invalid.
    """
    text = cleaned_line(F.col(line_col))
    fields = F.split(text, "\t", -1)
    head = F.trim(fields[0])
    tail = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    wide_target = F.when(head.rlike(TARGET_PATTERN), head.try_cast("decimal(38,0)"))
    target_ok = (wide_target.isNotNull() & (wide_target >= F.lit(-2147483648))
                 & (wide_target <= F.lit(2147483647)))
    target = F.when(target_ok, wide_target.cast("int"))
    has_features = F.size(fields) > 1
    features_ok = has_features & F.forall(tail, lambda x: F.trim(x).rlike(FEATURE_PATTERN))
    features = F.when(features_ok, F.transform(tail, lambda x: parse_number(F.trim(x))))
    blank = text.rlike(r"^ *\z")
    reason = (F.when(blank, F.lit(None))
              .when(~F.coalesce(target_ok, F.lit(False)), F.lit("bad_target"))
              .when(~has_features, F.lit("no_features"))
              .when(~features_ok, F.lit("bad_feature")))
    return lines.select("*", target.alias("target"), features.alias("features"),
                        reason.cast("string").alias("reason"), blank.alias("blank"))


def read_labeled_tsv(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: ``line_id, target, features, weight``.

    Unparsable parts show as nulls, so a bad line never ends the job.
    """
    return (parse_fields(lines).where(~F.col("blank"))
            .select("line_id", "target", "features", F.lit(1.0).alias("weight")))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parse completely, as points with weight 1."""
    return (parsed.where(~F.col("blank") & F.col("reason").isNull())
            .select("line_id", "dataset", "file_name", "line_no", "features", "target",
                    F.lit(1.0).alias("weight")))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that do not parse, with the first rule they break."""
    return (parsed.where(~F.col("blank") & F.col("reason").isNotNull())
            .select("line_id", "dataset", "file_name", "line_no", "reason"))


def read_text_files(spark, path: str) -> DataFrame:
    """Raw feed files on storage as ``file_name, line`` rows.

    Files are read line by line with Spark's splittable text source, so a
    large file spreads over many tasks.  Line numbers are not kept: a split
    does not know how many lines precede it.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def points_from_text_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse feed files into (points, bad lines).

    Points are ``file_name, features, target, weight`` (weight 1); bad lines
    are ``file_name, line, reason``.  Blank lines are in neither.
    """
    parsed = parse_fields(read_text_files(spark, path)).where(~F.col("blank"))
    good = (parsed.where(F.col("reason").isNull())
            .select("file_name", "features", "target", F.lit(1.0).alias("weight")))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    return good, bad


def load_error_summary(parsed: DataFrame) -> DataFrame:
    """Bad lines per file and reason, with the first offending line number."""
    return (bad_lines(parsed).groupBy("file_name", "reason")
            .agg(F.first("dataset").alias("dataset"), F.count("*").alias("n_lines"),
                 F.min("line_no").alias("first_line_no"))
            .select("dataset", "file_name", "reason", "n_lines", "first_line_no"))


# DuckDB statement of the parse over a ``tsv_lines`` view.
PARSED_LINES_CTE = r"""
c AS (
  SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt FROM tsv_lines),
f AS (
  SELECT *, string_split(txt, chr(9)) AS fields, regexp_matches(txt, '^ *$') AS blank FROM c),
g AS (
  SELECT *, trim(fields[1], ' ') AS head, fields[2:] AS tail FROM f),
h AS (
  SELECT *,
    regexp_matches(head, '^[+-]?[0-9]+$')
      AND TRY_CAST(head AS HUGEINT) BETWEEN -2147483648 AND 2147483647 AS target_ok,
    len(tail) > 0 AS has_features,
    len(tail) > 0 AND len(list_filter(tail, lambda x: NOT regexp_matches(trim(x, ' '),
      '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$'))) = 0
      AS features_ok
  FROM g),
parsed AS (
  SELECT line_id, dataset, file_name, line_no, blank,
    CASE WHEN target_ok THEN CAST(head AS INTEGER) END AS target,
    CASE WHEN features_ok THEN list_transform(tail, lambda x:
      CASE WHEN regexp_matches(trim(x, ' '), '^[+-]?(?i:nan)$') THEN 'nan'::DOUBLE
           WHEN regexp_matches(trim(x, ' '), '^\+?(?i:inf|infinity)$') THEN 'inf'::DOUBLE
           WHEN regexp_matches(trim(x, ' '), '^-(?i:inf|infinity)$') THEN '-inf'::DOUBLE
           ELSE CAST(trim(x, ' ') AS DOUBLE) END) END AS features,
    CASE WHEN blank THEN NULL
         WHEN NOT target_ok THEN 'bad_target'
         WHEN NOT has_features THEN 'no_features'
         WHEN NOT features_ok THEN 'bad_feature' END AS reason
  FROM h)
"""

READ_LABELED_TSV_SQL = ("WITH" + PARSED_LINES_CTE
                        + "SELECT line_id, target, features, 1.0 AS weight FROM parsed WHERE NOT blank")

LOAD_LABELED_TEXT_SQL = ("WITH" + PARSED_LINES_CTE + """
SELECT line_id, dataset, file_name, line_no, features, target, 1.0 AS weight
FROM parsed WHERE NOT blank AND reason IS NULL""")

LOAD_ERROR_SUMMARY_SQL = ("WITH" + PARSED_LINES_CTE + """
SELECT any_value(dataset) AS dataset, file_name, reason, count(*) AS n_lines,
       min(line_no) AS first_line_no
FROM parsed WHERE reason IS NOT NULL GROUP BY file_name, reason""")
