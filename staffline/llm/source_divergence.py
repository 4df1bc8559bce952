"""How the wording of each source departs from every other source of its language, and by which terms.

Sources are compared by chi-squared divergence over all terms of the language, pair by pair.  Most terms
occur in few sources, so the sum over all terms starts from the value that every term would have with
no occurrence on either side.  Corrections follow for terms that occur on one side, by their number of
occurrences alone, and for those that occur on both.

For the latter, each term's occurrences by source, in source order, are a path in a frequent-pattern
tree.  Terms whose paths begin alike share nodes, and every node counts its terms.  A node with one of
its ancestors is one pair of sources with one pair of counts, corrected once for all terms behind it.
All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.stages import staged_result
from staffline.operators.materialize import materialize
from staffline.operators.topk import top_k_per_group

SHARES = 1_000_000_000  # a term's share is counted in units of one part in this many
_LOWER_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def _split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of the texts in a row: each one's text and its number among the distinct terms; and those."""
    texts = texts.cast(pa.large_string())
    _, ends, letters = texts.buffers()
    lowered = _LOWER_LETTERS[np.frombuffer(letters or b"", np.uint8)]
    plain = pa.LargeStringArray.from_buffers(len(texts), ends, pa.py_buffer(lowered), offset=texts.offset)
    split = pc.ascii_split_whitespace(plain)
    found = split.flatten().dictionary_encode()
    text, term = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy())), found.indices.to_numpy()
    blank = pc.index(found.dictionary, "").as_py()
    return text[term != blank], term[term != blank], found.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up over a batch of documents."""
    for batch in batches:
        text, term, terms = _split_terms(batch.column("text"))
        if not len(term):
            continue
        origins = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        names = {o: i for i, o in enumerate(dict.fromkeys(origins))}
        origin = np.array([names[o] for o in origins])
        in_text, times = np.unique(text * len(terms) + term, return_counts=True)
        text, term = np.divmod(in_text, len(terms))
        groups, at = np.unique(origin[text] * len(terms) + term, return_inverse=True)
        group, term = np.divmod(groups, len(terms))
        columns = [pa.array(part, pa.string()).take(pa.array(group)) for part in zip(*names)]
        yield pa.RecordBatch.from_arrays(
            [*columns, terms.take(pa.array(term)).cast(pa.string()), pa.array(np.bincount(at, times).astype(np.int64)), pa.array(np.bincount(at))],
            names=["lang", "source", "term", "times", "docs"])


def _share(times: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's smoothed share of all occurrences, at least 1; exact for counts beyond a long's range too."""
    times, total, terms = (F.col(c) if isinstance(c, str) else c for c in (times, total, terms))
    exact = F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * (times + 1).cast("decimal(19,0)"),
                            (total + terms).cast("decimal(19,0)"))
    return F.when(times < SHARES, F.call_function("div", F.lit(SHARES).cast("long") * (times + 1), total + terms)).otherwise(exact) + 1


def _excess(share: Column, other: Column) -> Column:
    return F.call_function("div", (share - other) * (share - other), other)


def _divergence(docs: DataFrame, least_docs: int, top_terms: int) -> DataFrame:
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term string, times long, docs long")
    # Both aggregations find their rows together after the one shuffle by language and term.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    # A path has one step for each source of the language, no more than that source's own pairs in the result.
    kept = materialize(by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("_docs"), F.sum("times").alias("in_lang"),
        F.array_sort(F.collect_list(F.struct("source", "times"))).alias("path")).filter(F.col("_docs") >= least_docs).drop("_docs"))

    langs = kept.groupBy("lang").agg(F.sum("in_lang").alias("lang_total"), F.count("*").alias("terms"))
    paths = materialize(kept.groupBy("lang", "path").agg(F.count("*").alias("alike")))
    alone = materialize(paths.select("lang", "alike", F.inline("path")).groupBy("lang", "source", "times")
                        .agg(F.sum("alike").alias("alike")))
    totals = alone.groupBy("lang", "source").agg(F.sum(F.col("times") * F.col("alike")).alias("total"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total")
        .withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), "total", "terms"))))

    def side(name: str) -> DataFrame:
        return groups.select("lang", F.col("source").alias(name), F.col("total").alias(f"{name}_total"), F.col("none").alias(f"{name}_none"), "terms")

    nodes = (paths.select("lang", "alike", "path", F.explode(F.sequence(F.lit(1), F.size("path"))).alias("_depth"))
             .groupBy("lang", F.slice("path", F.lit(1), F.col("_depth")).alias("path")).agg(F.sum("alike").alias("alike")))
    met = (nodes.filter(F.size("path") > 1)
           .select("lang", "alike", F.element_at("path", -1).alias("_b"), F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("_a"))
           .groupBy("lang", F.col("_a.source").alias("a"), F.col("_a.times").alias("a_times"),
                    F.col("_b.source").alias("b"), F.col("_b.times").alias("b_times")).agg(F.sum("alike").alias("alike")))
    met = (met.join(side("a"), ["lang", "a"]).join(side("b").drop("terms"), ["lang", "b"])
           .withColumn("a_share", _share("a_times", "a_total", "terms")).withColumn("b_share", _share("b_times", "b_total", "terms")))
    seen = (alone.withColumnRenamed("source", "a").join(side("a"), ["lang", "a"]).withColumn("a_share", _share("times", "a_total", "terms"))
            .join(side("b").drop("terms"), "lang").filter(F.col("a") != F.col("b")))

    def amounts(rows: DataFrame, one: str, other: str, alike: str, *parts: Column) -> DataFrame:
        value = F.col(alike).cast("decimal(19,0)") * sum(parts[1:], parts[0]).cast("decimal(19,0)")
        return rows.select("lang", F.col(one).alias("source"), F.col(other).alias("item"), value.alias("value"))

    a, b, no_a, no_b = (F.col(c) for c in ("a_share", "b_share", "a_none", "b_none"))
    pairs = side("a").join(side("b").drop("terms"), "lang").filter(F.col("a") != F.col("b"))
    parts = [
        amounts(pairs, "a", "b", "terms", F.coalesce(_excess(no_a, no_b), F.lit(0))),
        amounts(seen, "a", "b", "alike", _excess(a, no_b), -_excess(no_a, no_b)),
        amounts(seen, "b", "a", "alike", _excess(no_b, a), -_excess(no_b, no_a)),
        amounts(met, "a", "b", "alike", _excess(a, b), -_excess(a, no_b), -_excess(no_a, b), _excess(no_a, no_b)),
        amounts(met, "b", "a", "alike", _excess(b, a), -_excess(b, no_a), -_excess(no_b, a), _excess(no_b, no_a)),
    ]
    summed = parts[0]
    for part in parts[1:]:
        summed = summed.unionByName(part)
    between = summed.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))

    used = (kept.select("lang", F.col("term").alias("item"), "in_lang", F.inline("path"))
            .join(groups.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"])
            .withColumn("_share", _share("times", "total", "terms")).withColumn("_usual", _share("in_lang", "lang_total", "terms"))
            .filter(F.col("_share") > F.col("_usual"))
            .select("lang", "source", "item", _excess(F.col("_share"), F.col("_usual")).alias("value")))
    order = [F.desc("value"), F.asc("item")]
    telling = top_k_per_group(used, ["lang", "source"], order, top_terms, "item")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(*order))
    both = between.withColumn("part", F.lit("pair")).unionByName(telling.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", rank.alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the terms of every source with those of the other sources, within each language.

    ``docs`` has the columns text, lang and source; nulls count as empty strings, every row is a
    document of its own, and other columns are ignored.  Terms are runs of letters and non-ASCII
    characters, A-Z lower-cased.  Those in at least ``least_docs`` documents of a language count there.

    A term's share in a source is 1 + floor(10^9 * (times + 1) / (all occurrences + number of terms)).
    A share p exceeds another q by floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (from 1, by value descending, then item):
    part 'pair' has each other source with the sum over all terms, 0 if there are none; part 'term'
    has the ``top_terms`` terms that occur in the source with a larger share than in the language.
    """
    return staged_result(docs.sparkSession, lambda: _divergence(docs, least_docs, top_terms))
