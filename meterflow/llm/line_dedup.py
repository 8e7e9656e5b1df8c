"""Removal of lines that an earlier document, or an earlier part of the same one, already has.

Winnowing picks the smallest line hash of every window of lines, so two texts
that share a whole window share its fingerprint.  Positions are joined on
fingerprints, windows around shared ones are compared, and overlapping windows
with an earlier copy make the runs that are deleted, however far they reach.  A line
whose neighbours differ is deleted if it is too long, or in too many documents, to repeat by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import join_small
from meterflow.llm.words import mix, shingles, signed, word_hashes
from meterflow.session import materialize

#: Lines in the shortest run that is deleted; lines without a character don't count.
RUN_LINES = 2
#: Words from which a repeated line is deleted whatever stands around it.
LINE_WORDS = 8
#: Characters that count as a word in writing without spaces.
WORD_CHARACTERS = 8
#: Documents that have a shorter line from which it can count as boilerplate.
COMMON_DOCUMENTS = 10
#: Share of all documents, in percent, from which a line of one word is boilerplate.  Longer lines repeat by chance
#: less often, so for n words it is divided by the square of n.
COMMON_PERCENT = 1
_LETTER = re.compile(r"[^\W\d_]")


def line_words(line: str) -> int:
    """Words of a line; 0 for one without letters, such as a brace or a rule, which is only deleted in a run."""
    return max(len(line.split()), len(line) // WORD_CHARACTERS) if _LETTER.search(line) else 0


def repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``doc_id`` and ``repeated``, the numbers of its lines that have an earlier copy, in a run or by themselves.

    Lines are numbered from 0 without empty ones.  A text with fewer than
    ``run_lines`` lines is a run of its own.  A single line counts from ``LINE_WORDS``
    words on, or if so many documents have it that it must be boilerplate.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            texts = batch.column(1).to_pylist()
            for row, lines in enumerate(word_hashes(batch.column(1), lower=False, separators=b"\n")):
                if len(lines):
                    size = min(run_lines, len(lines))
                    runs = shingles(lines, size)
                    least = np.lib.stride_tricks.sliding_window_view(lines, size).min(1)
                    none = np.zeros(len(runs), int)
                    columns.append(np.stack([signed(least), signed(runs), np.arange(len(runs)), np.full(len(runs), size), none, none]))
                    n_words = np.array([line_words(line) for line in texts[row].split("\n") if line])
                    at = np.flatnonzero(n_words)
                    single, opens = signed(mix(lines[at] + np.uint64(1))), np.zeros(len(at), int)
                    opens[np.unique(single, return_index=True)[1]] = 1
                    columns.append(np.stack([single, single, at, np.ones(len(at), int), n_words[at], opens]))
                    rows += [row] * (len(runs) + len(at))
            if rows:
                values = np.concatenate(columns, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, values)],
                                                 names=["doc_id", "fingerprint", "run", "line", "size", "words", "opens"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    found = materialize(rows.mapInArrow(windows, "doc_id long, fingerprint long, run long, line long, size long, words long, opens long"), "line-windows")
    common = found.where("words = 0 and line = 0").count() * COMMON_PERCENT / 100
    # ``words`` is 0 for windows; ``opens`` marks a single line's first copy in each document.
    shared = found.groupBy("fingerprint").agg(F.count("*").alias("n"), F.max("words").alias("words"), F.sum("opens").alias("documents")).where(
        f"n > 1 and (words = 0 or words >= {LINE_WORDS} or documents >= {COMMON_DOCUMENTS} and documents * words * words >= {common})").select("fingerprint")
    joined = found.join(shared, "fingerprint", "left_semi").select("doc_id", "run", "line", "size")
    first = joined.groupBy("run").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = joined.join(first, "run").where(F.struct("doc_id", "line") > F.col("first"))
    lines = later.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line"))
    return lines.groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))


def drop_repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``documents`` without lines that occurred before (see ``repeated_lines``), and with ``removed_lines``, their number in each row.

    Earlier means a smaller ``doc_id``, or a line further up in the same text.  All
    rows and columns stay (a column named ``removed_lines`` is replaced); a text
    that only repeats earlier lines becomes empty.  Rows that repeat a ``doc_id`` count as
    one document, and rows without ``doc_id`` or text stay as they are.
    """
    documents = documents.drop("removed_lines")
    repeated = repeated_lines(documents, run_lines).select(F.col("doc_id").alias("__doc"), F.col("repeated").alias("removed_lines"))
    marked = join_small(documents, repeated, F.col("doc_id").cast("long") == F.col("__doc"), "left", "size(removed_lines)").drop("__doc")
    text = documents.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(text).to_pylist(), []
            for row, numbers in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                counts.append(len(numbers or ()))
                if numbers:
                    drop, number, kept = set(numbers), 0, []
                    for line in texts[row].split("\n"):
                        if not line or number not in drop:
                            kept.append(line)
                        number += bool(line)
                    texts[row] = "\n".join(kept) if any(kept) else ""
            columns = batch.columns[:-1] + [pa.array(counts, pa.int64())]
            columns[text] = pa.array(texts, batch.column(text).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = documents.withColumn("removed_lines", F.lit(0).cast("long")).schema
    return marked.mapInArrow(cut, schema)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without the lines that an earlier one has."""
    return drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
