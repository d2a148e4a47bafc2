"""Parsing of exported sparse-text image lines (``LABEL INDEX:VALUE ...``, 1-based indices).

All parsing is done with Spark's regular-expression and array functions, so
it runs next to the scan; only the final scatter into a dense vector uses the
Arrow helper shared with curation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkmeans import DIM
from inkmeans.functions.arrays import scatter_dense
from inkmeans.operators.storage import write_once

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
# A whole stripped line: a label token, then INDEX:VALUE tokens, separated by runs of spaces or tabs.
# The possessive *+ keeps long lines from using the stack once per token.
LINE = rf"^{DECIMAL}(?:[ \t]+[0-9]+:{DECIMAL})*+\z"


def stripped(line: Column) -> Column:
    """The line without leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(line, r"^[ \t\r]+|[ \t\r]+$", "")


def classify_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Adds ``text`` (stripped), ``status`` (skipped, parsed or quarantined), ``label``, ``indices``, ``values``.

    The token grammar is checked by one anchored regular expression per line,
    and indices and values are pulled out with ``regexp_extract_all`` and
    array casts, so classification needs no per-token lambda. The extracted
    arrays are projected as columns before the checks that read them several
    times, so each is computed once per line. ``label``, ``indices`` (0-based)
    and ``values`` are meaningful only where ``status`` is 'parsed'.
    """
    text = F.col("text")
    extracted = lines.withColumn("text", stripped(F.col("line"))).select(
        "*",
        F.regexp_extract(text, r"^([^ \t]+)", 1).try_cast("double").alias("_label"),
        F.regexp_extract_all(text, F.lit(r"[ \t]([0-9]+):"), 1).try_cast("array<bigint>").alias("_idx"),
        F.regexp_extract_all(text, F.lit(rf"[0-9]:({DECIMAL})"), 1).try_cast("array<double>").alias("_val"),
    )
    idx, val = F.col("_idx"), F.col("_val")
    n = F.size(idx)
    in_range = (n == 0) | (
        (F.size(F.array_compact(idx)) == n) & (F.array_min(idx) >= 1) & (F.array_max(idx) <= dim)
        & (F.size(F.array_compact(val)) == n) & (F.array_min(val) >= 0.0) & (F.array_max(val) <= 255.0)
    )
    parsed = (
        text.rlike(LINE)
        & F.col("_label").isin([float(d) for d in range(10)])
        & (F.size(val) == n)
        & in_range
        & (F.size(F.array_distinct(idx)) == n)
    )
    skipped = (text == "") | text.startswith("#")
    return extracted.select(
        *lines.columns, "text",
        F.when(skipped, F.lit("skipped")).when(parsed, F.lit("parsed")).otherwise(F.lit("quarantined")).alias("status"),
        F.col("_label").cast("int").alias("label"),
        F.transform(idx, lambda i: (i - 1).cast("int")).alias("indices"),
        val.alias("values"),
    )


def _densify_parsed(dim: int):
    """Batch function: dense features for rows whose status is 'parsed', null for the others."""

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            ok = pc.fill_null(pc.equal(batch.column("status"), "parsed"), False).to_numpy(zero_copy_only=False)
            good = batch.filter(pa.array(ok))
            dense = scatter_dense(good.column("indices"), good.column("values"), dim)
            offsets = np.concatenate([[0], np.cumsum(ok.astype(np.int64) * dim)]).astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(offsets), pa.array(dense.ravel()), mask=pa.array(~ok))
            keep = [batch.column(c) for c in ("file_name", "line_no", "line", "status", "label")]
            yield pa.RecordBatch.from_arrays(
                keep + [features], names=["file_name", "line_no", "line", "status", "label", "features"]
            )

    return run


def parse_lines(lines: DataFrame, dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine): parsed rows as file_name, line_no, label, features; bad lines as delivered.

    Classification and densifying run in one pass, whose result is stored, so
    that each line is parsed once for both outputs.
    """
    classified = classify_lines(lines, dim).select("file_name", "line_no", "line", "status", "label", "indices", "values")
    schema = "file_name string, line_no bigint, line string, status string, label int, features array<double>"
    dense = write_once(classified.mapInArrow(_densify_parsed(dim), schema))
    parsed = dense.filter(F.col("status") == "parsed").select("file_name", "line_no", "label", "features")
    quarantine = dense.filter(F.col("status") == "quarantined").select("file_name", "line_no", "line")
    return parsed, quarantine
