"""Document rules with thresholds that follow each language and source.

Fixed cut-offs suit one kind of page and fail another. Here every document's
rates (symbols, repeated lines, word length) are summarised
per language and source in mergeable quantile sketches. A group's fence for a
rate is read from its sketch, and leans on the fence of its language, and that on
the corpus, as far as documents are few. A document is dropped when it has more
than the fence allows, and more than chance would add to a text of its length.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.statistics import BASE, base_counts
from campaignlens.llm.tables import per_batch, settled, small
from campaignlens.llm.words import text_blocks

#: Rate -> what is counted, and what it is counted in.
RATES = {
    "symbol_rate": ("n_symbols", "word_chars"),
    "dup_line_rate": ("n_dup_lines", "n_words"),
    "mean_word": ("word_chars", "n_words"),
}
PERCENTILES = [i / 100 for i in range(1, 100)]


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of ``statistics.BASE`` of every whole text."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = [base_counts(data, bounds)[0]
                 for _, _, data, bounds in text_blocks(batch.column("text"))]
        if parts:
            found = [pa.array(np.concatenate([p[name] for p in parts]), pa.int64())
                     for name in BASE]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in range(3)] + found,
                                             names=["doc_id", "lang", "source", *BASE])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                          F.col("source").cast("string"), F.col("text").cast("string"))
    return per_batch(columns, count, "doc_id long, lang string, source string, "
                     + ", ".join(f"{name} long" for name in BASE))


def _fences(sketches: DataFrame, width: float) -> DataFrame:
    """Replace each rate's sketch by the fence of that rate: the median plus ``width`` quartile
    ranges, or the mean of the percentiles where most documents have none and a few have some."""
    for rate in RATES:
        q = F.col("_q")
        mean = F.aggregate(q, F.lit(0.0), lambda total, x: total + x) / len(PERCENTILES)
        sketches = (sketches.withColumn("_q", F.kll_sketch_get_quantile_double(
                        rate, F.array(*map(F.lit, PERCENTILES))))
                    .withColumn(rate, F.greatest(q[49] + width * (q[74] - q[24]), mean)).drop("_q"))
    return sketches


def _leaning(own: str, other: str, docs: str, weight: float) -> Column:
    """The fences ``own``, of so many ``docs``, averaged with ``other``, which counts as ``weight`` of them."""
    return F.struct(*[((F.col(docs) * F.col(f"{own}.{rate}") + weight * F.col(f"{other}.{rate}"))
                       / (F.col(docs) + weight)).alias(rate) for rate in RATES])


def adaptive_rules(docs: DataFrame, width: float = 6.0, weight: float = 20.0,
                   noise: float = 4.0) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated passages. ``kept`` is false for those and for documents that
    have more of something than their group's fence allows by over ``noise`` standard
    deviations of a random count. A language's fences weigh as much as ``weight`` documents
    of a group. NULL and empty texts have zero counts and fail; a NULL language or
    source is a group of its own; repeated rows are judged one by one.
    """
    rated = document_counts(docs).withColumn(
        "base_failed", (F.col("n_words") < 20)
        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    rated = settled(rated.withColumns(
        {rate: F.when(~F.col("base_failed"), F.col(count) / F.col(size))
         for rate, (count, size) in RATES.items()}))

    def fenced(table: DataFrame, name: str, *by: str) -> DataFrame:
        merged = table.groupBy(*by).agg(F.sum("docs").alias(f"{name}_docs"), *[
            F.kll_merge_agg_double(rate).alias(rate) for rate in RATES])
        return _fences(merged, width).select(
            *[F.col(c).alias(f"{name}_{c}") for c in by], f"{name}_docs", F.struct(*RATES).alias(name))

    groups = settled(rated.filter(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("docs"),
        *[F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES]))
    corpus = fenced(groups.withColumn("all", F.lit(0)), "corpus", "all")  # no row for no documents
    language = (fenced(groups, "language", "lang").join(F.broadcast(corpus))
                .withColumn("language", _leaning("language", "corpus", "language_docs", weight)))
    fences = settled(fenced(groups, "own", "lang", "source")
                     .join(language, F.col("own_lang").eqNullSafe(F.col("language_lang")))
                     .select("own_lang", "own_source",
                             _leaning("own", "language", "own_docs", weight).alias("fence")))

    def over(rate: str) -> Column:
        count, size = RATES[rate]
        usual = F.col(f"fence.{rate}") * F.col(size)
        return F.coalesce(F.col(count) > usual + noise * F.sqrt(usual + 1), F.lit(False))

    same_group = (F.col("lang").eqNullSafe(F.col("own_lang"))
                  & F.col("source").eqNullSafe(F.col("own_source")))
    return (rated.join(small(fences), same_group, "left")
            .withColumn("kept", ~F.col("base_failed") & ~functools.reduce(operator.or_, map(over, RATES)))
            .select("doc_id", *BASE, "base_failed", "kept", *RATES))
