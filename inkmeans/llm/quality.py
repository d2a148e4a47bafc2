"""Quality rules kept as a ledger: every rule is evaluated once, policies only combine the results.

Each document gets its measurements and one number whose bits say which rules
it fails. A policy is a named, versioned choice of rules, so applying a new
one, or asking what each of its rules costs, needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents, words_of

# (rule, SQL condition under which a document fails it), in the order of their bits.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("symbols", "n_symbols > n_words"),
    ("long_words", "word_chars > 40 * n_words"),
    ("shouting", "2 * n_upper > word_chars"),
]
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named and versioned set of rules, all of which a document must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[rule] for rule in set(self.rules))


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(BITS))


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_words", words_of(text)).withColumns({
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        "n_upper": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long"),
    })
    # Windows of three words with their place, sorted so that equal windows are neighbours.
    size = F.greatest(F.col("n_words").cast("int") - 2, F.lit(0))
    windows = F.arrays_zip(
        *[F.slice("_words", i, size).alias(name) for i, name in ((1, "a"), (2, "b"), (3, "c"))],
        F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>")).alias("at"),
    )
    rows = rows.withColumn("_windows", F.sort_array(windows))
    places = F.expr("""
        array_distinct(flatten(filter(
            zip_with(slice(_windows, 1, greatest(size(_windows) - 1, 0)), slice(_windows, 2, size(_windows)),
                     (x, y) -> if(x.a = y.a and x.b = y.b and x.c = y.c, array(x.at, y.at), null)),
            pair -> pair is not null)))""")
    covered = F.expr("size(array_distinct(flatten(transform(_places, i -> array(i, i + 1, i + 2)))))")
    return rows.withColumn("_places", places).withColumns({
        "n_repeat_words": covered.cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })


MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, the measurements and ``failed_bits``.

    Null and empty texts have no words and fail ``few_words`` alone. Repeated
    rows are judged each by itself, an empty table gives an empty ledger, and
    other columns of ``docs`` are ignored, whatever their names.
    """
    rows = _measured(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text")
    return rows.select("doc_id", *MEASURES, _failed_bits().alias("failed_bits"))


def _failed_bits() -> Column:
    bits = " | ".join(f"if({fails}, {BITS[name]}L, 0L)" for name, fails in RULES)
    return F.expr(bits)


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes every rule of ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each rule of each policy costs: policy, version, rule, n_failed, n_only.

    ``n_failed`` documents fail the rule; ``n_only`` fail no other rule of the
    policy, and would come back if it were dropped. Only distinct bit patterns
    are combined, of which there are at most 2 ** rules.
    """
    patterns = entries.groupBy("failed_bits").count()
    wanted = entries.sparkSession.createDataFrame(
        [(p.name, p.version, p.mask, rule, BITS[rule]) for p in policies for rule in p.rules],
        "policy string, version int, mask long, rule string, bit long",
    )
    within = F.col("failed_bits").bitwiseAND(F.col("mask"))
    return (
        wanted.join(F.broadcast(patterns), F.col("failed_bits").bitwiseAND(F.col("bit")) != 0, "left")
        .groupBy("policy", "version", "rule")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
             F.coalesce(F.sum(F.when(within == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"))
    )


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and the verdicts of the base and standard policies."""
    return ledger(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(STANDARD)).alias("kept"),
        "n_lines", "n_upper", "failed_bits",
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that fail ``policy``, all columns kept."""
    rows = _measured(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), "text")
    judged = rows.select("row", *MEASURES).withColumn("failed_bits", _failed_bits())
    # A plain filter would be pushed below the measurements and compute each of them many times over.
    return judged.select(F.explode(F.when(passes(policy), F.array("row"))).alias("row")).select("row.*")
