"""Rule-based quality filter whose cutoffs carry a guarantee.

Each text gets a severity: how far its worst rule is beyond that rule's limit.
Labelled documents decide from which severity on a stratum (a language) rejects.
A cutoff may be used only if an exact binomial test shows, from the labelled good
documents, that it rejects at most ``MOST_REJECTED`` of them.  Cutoffs are tested from
lenient to strict until one fails, and the error level is shared by all strata, so
all guarantees hold at once with probability 1 - ``ERROR``.  Everything runs as SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.session import materialize

#: White space between words, and what isn't white space.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Least words of a text, and most of its words that may lie in repeated three-word windows, in percent.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Share of good documents that a stratum may lose, and the chance that any stratum loses more.
MOST_REJECTED = 0.05
ERROR = 0.1
#: Severities that may become cutoffs, from lenient to strict.
CUTOFFS = [round(4 * 0.85**k, 4) for k in range(16)]


def measure(documents: DataFrame, keep: str = "*") -> DataFrame:
    """``row`` (the document's columns, or only ``keep``), ``stratum``, and counts of its words, symbols and repeats.

    A null text has no words.  Repeats are found in sorted window hashes, so long texts take no
    more than a sort.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    stratum = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in documents.columns else F.lit("")
    rows = documents.select(F.struct(keep).alias("row"), stratum.alias("stratum"), text.alias("body"))
    split = rows.select(
        "*", F.split(F.btrim("body", F.lit(" \t\n\x0b\x0c\r")), SPACES).alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(NOT_SPACE)).alias("lines"))
    counted = split.select(
        "row", "stratum", F.when(F.size("lines") == 0, 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("body", SYMBOL)) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split("body", "[A-Z]")) - 1).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
                     i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))""").alias("windows"))
    ordered = counted.withColumn("windows", F.expr("""
        if(size(array_distinct(windows)) = size(windows), null, sort_array(transform(windows, (h, i) -> struct(h, i))))"""))
    repeated = ordered.withColumn("windows", F.expr("""
        sort_array(transform(filter(windows, (w, j) -> coalesce(get(windows, j - 1).h = w.h, false)
                                                    or coalesce(get(windows, j + 1).h = w.h, false)), w -> w.i))"""))
    measured = repeated.withColumn("n_repeat_words", F.expr("""
        coalesce(aggregate(windows, struct(-3 as last, 0L as n),
                           (a, i) -> struct(i as last, a.n + least(3, i - a.last) as n)).n, 0L)"""))
    # A generated row is evaluated once: later filters on the counts can't be pushed below it and repeat the work.
    return measured.select("row", "stratum", F.inline(F.array(F.struct(*COUNTS))))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def severity() -> Column:
    """1 where the worst rule reaches its usual limit."""
    per_char = F.greatest(F.col("word_chars"), F.lit(1))
    return F.greatest(F.col("n_symbols") / per_char / 0.05, F.col("n_capitals") / per_char / 0.25,
                      F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)) / 0.25,
                      F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)) / 0.3)


def binomial_tail(k: str, n: str, p: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``, summed in logarithms; 1 where ``k`` isn't below the mean."""
    return F.expr(f"""
        if({k} >= {n} * {p}D, 1D, exp(aggregate(
            if({k} < 1, array(), sequence(1L, {k})),
            struct({n} * ln(1 - {p}D) as term, {n} * ln(1 - {p}D) as total),
            (a, i) -> struct(a.term + ln(({n} - i + 1) / i * {p}D / (1 - {p}D)) as term,
                             greatest(a.total, a.term + ln(({n} - i + 1) / i * {p}D / (1 - {p}D)))
                             + log1p(exp(-abs(a.total - a.term - ln(({n} - i + 1) / i * {p}D / (1 - {p}D))))) as total),
            a -> a.total)))""")


def certified_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``stratum`` and ``cutoff`` for each stratum of measured documents that has one which passes.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; other rows without either are left out.  Of
    the cutoffs that pass, the one that parts good from bad documents best is taken,
    the most lenient of equals.  A stratum with too few labels has none and loses nothing here.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    documents = measured.select(F.col("row.doc_id").cast("long").alias("doc_id"), "stratum", severity().alias("severity"), base_failed().alias("failed"))
    labelled = documents.join(known.dropDuplicates(["doc_id"]), "doc_id").where("not failed")
    passed = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: F.col("severity") >= c))
    counts = labelled.groupBy("stratum", passed.alias("passed")).agg(
        F.sum("quality").alias("good"), F.count("*").alias("n"))
    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("step"), F.lit(c).alias("cutoff")) for k, c in enumerate(CUTOFFS)]))
    # A document is rejected at the strictest steps: it reaches ``passed`` of the sorted cutoffs, counted from the strict end.
    rejected = F.col("passed") >= len(CUTOFFS) - F.col("s.step")
    tested = counts.select("*", steps.alias("s")).groupBy("stratum", "s.step", "s.cutoff").agg(
        F.sum("good").alias("good"), F.sum(F.col("n") - F.col("good")).alias("bad"),
        F.sum(F.when(rejected, F.col("good")).otherwise(0)).alias("good_rejected"),
        F.sum(F.when(rejected, F.col("n") - F.col("good")).otherwise(0)).alias("bad_rejected"))
    strata = tested.agg(F.count_distinct("stratum")).first()[0]
    fails = (binomial_tail("good_rejected", "good", MOST_REJECTED) > ERROR / max(strata, 1)).cast("int")
    so_far = Window.partitionBy("stratum").orderBy("step")
    certified = tested.withColumn("failed", F.sum(fails).over(so_far)).where("failed = 0")
    gain = F.col("bad_rejected") / F.greatest("bad", F.lit(1)) - F.col("good_rejected") / F.greatest("good", F.lit(1))
    best = certified.groupBy("stratum").agg(F.max(F.struct(gain.alias("gain"), "cutoff")).alias("best"))
    return best.where("best.gain > 0").select("stratum", "best.cutoff")


def judge(documents: DataFrame, labels: DataFrame, keep: str = "*") -> DataFrame:
    """The measures of each row of ``documents`` with ``base_failed`` and ``kept``; ``row`` has its own columns, or only ``keep``.

    ``documents`` needs ``doc_id`` and may have ``lang``.  Cutoffs take the measures of labelled
    documents alone, so the corpus itself is never stored again.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("__doc")).distinct()
    labelled = join_small(documents, known, F.col("doc_id").cast("long") == F.col("__doc"), "left_semi")
    cutoffs = certified_cutoffs(materialize(measure(labelled, "doc_id"), "labelled-measures"), labels)
    judged = join_small(measure(documents, keep), materialize(cutoffs, "cutoffs"), "stratum", "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(severity() < F.col("cutoff"), F.lit(True)))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measure and judge every row of ``documents``, with cutoffs from ``labels``."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
