"""Jobs over exported sparse-text image lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.operators.kmeans import assign_rows, fit_first_k
from inkmeans.operators.storage import Persisted
from inkmeans.plans.common import K_RANGE, MAX_ROUNDS, SET_A, SubsetFit
from inkmeans.plans.fits import is_best_flags, silhouettes
from inkmeans.session import output_dir
from inkmeans.sources.lines import classify_lines, parse_lines
from inkmeans.sources.tables import read_digit_lines

LINE_KEYS = ["file_name", "line_no"]


def parse_digit_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line into a labelled dense vector; write parsed rows and the quarantine."""
    target = output_dir(spark, "parsed_lines", tables_dir, out_dir)
    parsed, quarantine = parse_lines(read_digit_lines(spark, tables_dir))
    parsed.write.mode("overwrite").parquet(f"{target}/parsed")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/parsed")


def digit_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported file: lines parsed, skipped and quarantined, repeated parsed lines, label coverage."""
    classified = classify_lines(read_digit_lines(spark, tables_dir))
    parsed = F.col("status") == "parsed"
    return classified.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == "skipped").alias("n_skipped"),
        F.count_if(parsed).alias("n_parsed"),
        F.count_if(F.col("status") == "quarantined").alias("n_quarantined"),
        (F.count_if(parsed) - F.count_distinct(F.when(parsed, F.col("text")))).alias("n_repeated"),
        (F.count_distinct(F.when(parsed, F.col("label"))) == 10).alias("label_counts_ok"),
    )


def cluster_libsvm_lines_01(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part (a) from raw lines: parse, keep classes 0 and 1, first-k sweep k = 2..10 in file/line order."""
    target = output_dir(spark, "lines_sweep_01", tables_dir, out_dir)
    parsed, quarantine = parse_lines(read_digit_lines(spark, tables_dir))
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    stored = Persisted(parsed.filter(F.col("label").isin(list(SET_A))), DIM * 8)
    data = stored.view
    try:
        fits = fit_first_k(data, K_RANGE, LINE_KEYS, DIM, MAX_ROUNDS, persist=False)
        fitted = SubsetFit(data, fits)
        scores = silhouettes(fitted, [])
        flags = is_best_flags(scores)
        n = int(next(iter(fits.values())).stats.counts.sum()) if fits else 0
        rows = [(k, n, f.stats.n_clusters, f.stats.cost, scores[k], flags[k]) for k, f in sorted(fits.items())]
        winner = next((k for k, flag in flags.items() if flag), None)
        if winner is not None:
            assign_rows(data, {winner: fits[winner]}, LINE_KEYS, DIM).drop("k").write.mode("overwrite").parquet(
                f"{target}/assignment"
            )
    finally:
        stored.release()
    scores_df = spark.createDataFrame(
        rows, "k int, n bigint, n_clusters int, cost double, silhouette double, is_best boolean"
    )
    scores_df.write.mode("overwrite").parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


# ---------------------------------------------------------------- answer SQL
# DuckDB statements of the same results over the digit_lines table; the tests
# compare the jobs above with them.

_DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

CLASSIFIED_LINES_SQL = """
WITH l AS (
    SELECT file_name, line_no, line, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS text
    FROM digit_lines
),
t AS (
    SELECT *, regexp_split_to_array(text, '[ \\t]+') AS tokens FROM l
),
p AS (
    SELECT *, tokens[1] AS label_tok, tokens[2:] AS pairs,
        list_transform(tokens[2:], lambda t: TRY_CAST(split_part(t, ':', 1) AS INTEGER)) AS idx,
        list_transform(tokens[2:], lambda t: TRY_CAST(split_part(t, ':', 2) AS DOUBLE)) AS val
    FROM t
),
classified AS (
    SELECT *, CASE
        WHEN text = '' OR starts_with(text, '#') THEN 'skipped'
        WHEN regexp_full_match(label_tok, '""" + _DECIMAL_RE + """')
            AND TRY_CAST(label_tok AS DOUBLE) IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
            AND len(list_filter(pairs, lambda x: NOT regexp_full_match(x, '[0-9]+:""" + _DECIMAL_RE + """'))) = 0
            AND len(list_filter(idx, lambda i: i IS NULL OR i < 1 OR i > 784)) = 0
            AND len(list_filter(val, lambda v: v IS NULL OR v < 0 OR v > 255)) = 0
            AND len(list_distinct(idx)) = len(idx) THEN 'parsed'
        ELSE 'quarantined' END AS status
    FROM p
)"""

PARSE_DIGIT_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, CAST(TRY_CAST(label_tok AS DOUBLE) AS INTEGER) AS label,
    list_transform(range(1, 785), lambda i: coalesce(val[list_position(idx, i)], 0.0)) AS features
FROM classified WHERE status = 'parsed'"""

DIGIT_LINES_REPORT_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
    count(*) FILTER (WHERE status = 'parsed') AS n_parsed,
    count(*) FILTER (WHERE status = 'quarantined') AS n_quarantined,
    count(*) FILTER (WHERE status = 'parsed') - count(DISTINCT text) FILTER (WHERE status = 'parsed') AS n_repeated,
    count(DISTINCT CAST(TRY_CAST(label_tok AS DOUBLE) AS INTEGER)) FILTER (WHERE status = 'parsed') = 10
        AS label_counts_ok
FROM classified GROUP BY file_name"""
