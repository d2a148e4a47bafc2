"""Credentials in texts, told apart by how many owners hold the same one.

A key that appears under many owners is an example that was copied around. One
that only a single owner has looks live, unless that owner holds it in very many
repositories. Candidates are therefore hashed and counted over the whole corpus
by distinct repositories and owners, and both counts are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.tables import read_documents, stored

# White space, or a line end written out as in JSON.
BREAK = r"(?:\s|\\[nr])"
KEY_END = "-----END [A-Z ]*PRIVATE KEY-----"
# A private key reaches to its END line. Without one it ends with its base64 text: long runs, and shorter
# ones that end their line.
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"([^-]*+(?:-(?!----)[^-]*+)*+(?={KEY_END})"
    rf"|(?:{BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:{BREAK}*+(?:[A-Za-z0-9+/]{{40,}}+|[A-Za-z0-9+/]++(?==+\s|=*(?:[\r\n\\\"'<]|\z))))*+={{0,2}})"
    rf"(?:{KEY_END})?"
)

# Kinds in the order in which spans that start together are listed: (kind, regular expression, group with
# the secret itself, its least length, text that a document with such a secret must contain or None).
# assign, access and hex are the base kinds.
KINDS: list[tuple[str, str, int, int, str | None]] = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 6, None),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, None),
    ("private_key", PRIVATE_KEY, 1, 0, "PRIVATE KEY-----"),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1, "eyJ"),
]
BASE_KINDS = ("assign", "access", "hex")
# From this many owners on, a candidate counts as a copied example.
EXAMPLE_OWNERS = 3

# Matches of a text that are placed together.
BLOCK = 256

SPAN = "struct<start:int,rank:int,kind:string,end:int,value_hash:string>"


def _matches(pattern: str, needed: str | None) -> Column:
    """All matches in ``text``, leftmost first and without overlap."""
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return matches if needed is None else F.when(F.contains("text", F.lit(needed)), matches)


def _placed(rank: int) -> Column:
    """Spans of one kind from its matches.

    The matches and the text between them, in turn, make up the whole text, so
    their lengths add up to the matches' places in code points.
    """
    kind, pattern, group, least, _ = KINDS[rank]

    def step(acc, x):
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        value = F.regexp_extract(x["match"], pattern, group)
        if kind == "private_key":  # copies of one key may be wrapped differently
            value = F.regexp_replace(value, BREAK, "")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.sha2(value, 256).alias("value_hash"))
        spans = F.when(F.length(value) >= least, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def chain(acc, block):
        length = F.aggregate(block, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0)))
        return F.struct((acc["at"] + length).alias("at"),
                        F.array_append(acc["blocks"], F.struct(acc["at"].alias("at"), block.alias("parts"))).alias("blocks"))

    # Arrays are copied whenever they grow. Matches are placed block by block, so that only short arrays grow.
    none = F.array().cast(f"array<{SPAN}>")
    parts = F.arrays_zip(F.col(kind).alias("match"), F.split("text", pattern, -1).alias("gap"))
    blocks = F.transform(F.array(parts), lambda all_parts: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(all_parts, i * BLOCK + 1, BLOCK)))[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<at: int, parts: array<struct<match: string, gap: string>>>>").alias("blocks"))
    spans = F.flatten(F.transform(F.aggregate(blocks, start, chain)["blocks"], lambda block: F.aggregate(
        block["parts"], F.struct(block["at"].alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])))
    return F.when(F.size(kind) > 0, spans).otherwise(none)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     owner_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, owner, text_key and ``spans``.

    ``spans`` is an array of (start, rank, kind, end, value_hash) in order;
    places are code points, ends exclusive. Null texts count as empty and have
    none. The secrets themselves are not kept, only their SHA-256.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(owner_col).cast("string").alias("owner"),
                       text.alias("text"), F.xxhash64(text).alias("text_key"))
    rows = rows.select("*", *[_matches(pattern, needed).alias(kind) for kind, pattern, _, _, needed in KINDS])
    spans = F.sort_array(F.concat(*[_placed(rank) for rank in range(len(KINDS))]))
    return rows.select("doc_id", "owner", "text_key", spans.alias("spans"))


def ownership(found: DataFrame, repository_col: str = "doc_id") -> DataFrame:
    """Per candidate hash: in how many distinct repositories and owners it appears.

    Rows are first reduced to distinct (hash, owner, repository), so that a
    candidate held by a third of the corpus is combined before it is counted.
    """
    held = found.select(F.explode("spans.value_hash").alias("value_hash"), "owner",
                        F.col(repository_col).alias("repository")).distinct()
    per_owner = held.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("value_hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))


def judge_credentials(found: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Adds ``n_live`` and ``n_examples``: distinct candidates of a text with few and with many owners.

    Also adds ``holders``, an array of (start, n_owners, n_repositories) with
    each distinct candidate's first place in the text. It tells a value that one
    owner copied widely from one found once. Null owners count as one owner.
    """
    found = stored(found)
    owners = stored(ownership(found))
    held = (found.select("doc_id", "text_key", F.explode("spans").alias("span"))
            .groupBy("doc_id", "text_key", F.col("span.value_hash").alias("value_hash"))
            .agg(F.min("span.start").alias("start")))
    example = F.col("n_owners") >= example_owners
    holders = F.sort_array(F.collect_list(F.struct("start", "n_owners", "n_repositories")))
    verdicts = (
        held.join(owners, "value_hash").groupBy("doc_id", "text_key")
        .agg(F.count_if(~example).alias("n_live"), F.count_if(example).alias("n_examples"), holders.alias("holders"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_live", "n_examples", "holders")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    judged = found.join(verdicts, same, "left").drop("_id", "_key").fillna(0, ["n_live", "n_examples"])
    return judged.withColumn("holders", F.coalesce("holders", F.array().cast(judged.schema["holders"].dataType)))


def _listed(items: Column, *fields: str) -> Column:
    return F.array_join(F.transform(items, lambda x: F.concat_ws(":", *[x[field] for field in fields])), ",")


def credential_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials by kind, their places, how many look live or copied, and how widely each is held."""
    judged = judge_credentials(find_credentials(read_documents(spark, tables_dir)))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    place = ("kind", "start", "end")
    return judged.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                         F.sha2(_listed(base, *place), 256).alias("base_sha256"),
                         _listed(F.col("spans"), *place).alias("spans"), "n_live", "n_examples",
                         _listed(F.col("holders"), "start", "n_owners", "n_repositories").alias("holders"))
