"""Secrets in texts, with weak candidates confirmed by complementary parts.

Some patterns are telling by themselves: an assignment to a secret's name, an access
identifier, a long hexadecimal run.  A bare secret key or an endpoint isn't, so it is
reported only where the parts that it belongs to lie in the same scope, found by
an interval join on the positions in a text.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import materialize

#: Telling patterns by kind: the expression, the group that is measured, and its least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Weak patterns by kind, and the kinds that must lie in scope.
WEAK = {
    "secret": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", ["access"]),
    "endpoint": (r"""https?://[^\s"'<>]+""", ["access", "secret"]),
}
ORDER = [*KINDS, *WEAK]
#: Characters between two parts of one credential at most.
SCOPE = 200
#: Matches whose lengths are added up one by one; longer lists go by blocks of as many.
BLOCK = 128


def spans(rows: DataFrame, kind: str, pattern: str, group: int, least: int, where: Column | None = None) -> DataFrame:
    """``rows`` (with ``body``) and an array column ``kind`` of the pattern's matches as (start, kind number, end).

    The text between matches and the matches themselves alternate, so running totals
    of their lengths give the positions.
    """
    found = F.regexp_extract_all("body", F.lit(pattern), F.lit(0))
    rows = rows.withColumn("found", found if where is None else F.when(where, found).otherwise(F.array().cast("array<string>")))
    rows = rows.withColumn("lengths", F.when(F.size("found") > 0, F.zip_with(
        F.split("body", pattern, -1), "found", lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))))
    rows = rows.withColumn("blocks", F.expr(f"""
        aggregate(sequence(0, size(found) div {BLOCK}), array(0), (a, k) -> array_append(a, element_at(a, -1)
                  + aggregate(slice(lengths, k * {BLOCK} + 1, {BLOCK}), 0, (n, x) -> n + x)))"""))
    measured = F.transform("found", lambda m: F.length(m if not group else F.regexp_extract(m, pattern, group)) >= least)
    rows = rows.withColumn("long_enough", measured)
    end = f"""(blocks[i div {BLOCK}] + aggregate(slice(lengths, i div {BLOCK} * {BLOCK} + 1, i % {BLOCK} + 1), 0, (n, x) -> n + x))"""
    own = F.expr(f"""if(size(found) = 0, array(), filter(transform(found, (m, i) -> if(long_enough[i],
        struct({end} - length(m) as start, {ORDER.index(kind)} as kind, {end} as end), null)), s -> s is not null))""")
    return rows.withColumn(kind, own).drop("found", "lengths", "blocks", "long_enough")


def listed(parts: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(F.sort_array(parts), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_credentials(documents: DataFrame) -> DataFrame:
    """For each row ``doc_id``, the spans of every telling kind, and ``linked``, the weak ones that are confirmed.

    A span is (start, kind number in ``ORDER``, end) in code points, its end
    exclusive.  A null text is empty.  Other columns are ignored, and rows may repeat.
    """
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64(body).alias("text_id"), body.alias("body"))
    for kind, (pattern, group, least) in KINDS.items():
        # Only an assignment needs one of these characters, which most texts lack.
        assigns = F.contains("body", F.lit("=")) | F.contains("body", F.lit(":"))
        rows = spans(rows, kind, pattern, group, least, assigns if kind == "assign" else None)
    for kind, (pattern, _) in WEAK.items():
        rows = spans(rows, kind, pattern, 0, 1, F.size("access") > 0)
    found = materialize(rows.drop("body"), "credential-parts")

    def parts(kind: str, bins: Column) -> DataFrame:
        own = found.select("doc_id", "text_id", F.explode(kind).alias(kind)).distinct()
        return own.select("doc_id", "text_id", kind, F.explode(bins).alias("bin"))

    linked = None
    for kind, (_, needed) in WEAK.items():
        weak = found.select("doc_id", "text_id", F.explode(kind).alias(kind)).distinct()
        bins = F.sequence((F.col(f"{kind}.start") / SCOPE).cast("int"), (F.col(f"{kind}.end") / SCOPE).cast("int"))
        for other in needed:
            # A part reaches every bin that begins within its scope, so a join on bins finds all neighbours.
            reach = F.sequence(((F.greatest(F.col(f"{other}.start") - SCOPE, F.lit(0)) - SCOPE) / SCOPE).cast("int"), ((F.col(f"{other}.end") + SCOPE) / SCOPE).cast("int"))
            near = (F.col(f"{other}.start") <= F.col(f"{kind}.end") + SCOPE) & (F.col(f"{other}.end") >= F.col(f"{kind}.start") - SCOPE)
            theirs = parts(other, reach).select(F.col("doc_id").alias("other_doc"), F.col("text_id").alias("other_text"), F.col("bin").alias("other_bin"), other)
            same = F.col("doc_id").eqNullSafe(F.col("other_doc")) & (F.col("text_id") == F.col("other_text")) & (F.col("bin") == F.col("other_bin"))
            weak = weak.withColumn("bin", F.explode(bins)).join(theirs, same & near, "left_semi").drop("bin").distinct()
        weak = weak.select("doc_id", "text_id", F.col(kind).alias("span"))
        linked = weak if linked is None else linked.union(weak)
    linked = linked.groupBy("doc_id", "text_id").agg(F.collect_set("span").alias("linked")).select(
        F.col("doc_id").alias("other_doc"), F.col("text_id").alias("other_text"), "linked")
    joined = found.join(linked, F.col("doc_id").eqNullSafe(F.col("other_doc")) & (F.col("text_id") == F.col("other_text")), "left")
    return joined.select("doc_id", *KINDS, F.coalesce("linked", F.array().cast(found.schema["secret"].dataType)).alias("linked"))


def credential_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of ``documents``, with counts by kind and all positions."""
    found = find_credentials(spark.read.parquet(f"{root}/documents.parquet"))
    telling = F.concat(*KINDS)
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(telling), 256).alias("base_sha256"), listed(F.concat(telling, "linked")).alias("spans"))
