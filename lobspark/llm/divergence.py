"""How far the vocabularies of the sources of a language lie apart, in exact integer arithmetic.

A source's column holds its count of every kept term of the language. Terms are
ordered by their counts in all sources, so that equal counts lie together, and
columns are run-length encoded. Two columns are compared run by run: the
boundaries of their runs are merged, and each piece between two boundaries adds
its length times the divergence of its two counts. The vocabulary is cut into
blocks that separate tasks compare, so no column has to fit in one place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import number_rows

#: Scale of the smoothed term shares.
SCALE = 1_000_000_000
#: Rows of (source, term) counts that a task holds before it passes them on.
HELD_COUNTS = 500_000
#: Counts of one vocabulary block.
BLOCK_COUNTS = 1_000_000
#: Every byte that is part of a term stays (A-Z in lower case); all others separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences ``n`` and number of documents; the term '' counts documents only."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in held.items():
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(documents), pa.string()), "source": pa.array([source] * len(documents), pa.string()),
                    "term": pa.array(documents, pa.binary()), "n": pa.array([n[t] for t in documents], pa.int64()),
                    "documents": pa.array(documents.values(), pa.int64())})
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = text.as_py().translate(TERM_BYTES).split()
                n, documents = held[lang, source]
                n.update(terms)
                documents.update({b"", *terms})
            if sum(len(documents) for _, documents in held.values()) > HELD_COUNTS:
                yield from rows()
        yield from rows()

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text")]
    counts = docs.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text")) \
        .mapInArrow(counted, "lang string, source string, term binary, n long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: str, total: str, terms: str) -> str:
    """SQL text of the smoothed share of a term: 1 + floor(SCALE * (count + 2) / (total + 2 * terms))."""
    return f"CAST(1 + (CAST({count} + 2 AS DECIMAL(20, 0)) * {SCALE}L) DIV ({total} + 2 * {terms}) AS BIGINT)"


def divergence(p: str, q: str) -> str:
    """SQL text of floor((p - q)^2 / (p + q))."""
    return f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})"


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its value."""
    starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
    return starts, column[starts]


def smoothed(counts: np.ndarray, whole: int) -> np.ndarray:
    """The term shares of a column's runs; counts repeat, so each is worked out once, in unbounded integers."""
    values, places = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (int(c) + 2) // whole for c in values], np.int64)[places]


def column_divergence(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of the divergence of two run-length columns of shares over all their terms."""
    bounds = np.union1d(a[0], b[0])
    p = a[1][np.searchsorted(a[0], bounds, "right") - 1]
    q = b[1][np.searchsorted(b[0], bounds, "right") - 1]
    return int(((p - q) ** 2 // (p + q) * np.diff(bounds, append=length)).sum())


def block_divergences(block: pa.Table) -> pa.Table:
    """Divergence of every two sources over one block of the vocabulary.

    Rows are the counts ``n`` above 0 with the term's ``place`` and the ``source_no``,
    and for each source, whether it has counts in the block or not, one row with
    its ``whole``, which its shares are taken of.
    """
    head = pc.is_valid(block.column("whole"))
    heads, cells = block.filter(head).sort_by("source_no"), block.filter(pc.invert(head))
    wholes = heads.column("whole").to_pylist()
    places, sources, n = (cells.column(c).to_numpy() for c in ("place", "source_no", "n"))
    _, at = np.unique(places, return_inverse=True)
    length = int(at.max()) + 1
    order = np.argsort(sources, kind="stable")
    bounds = np.searchsorted(sources[order], np.arange(len(wholes) + 1))
    columns = []
    for i, whole in enumerate(wholes):
        mine = order[bounds[i]:bounds[i + 1]]
        column = np.zeros(length, np.int64)
        column[at[mine]] = n[mine]
        starts, counts = runs(column)
        columns.append((starts, smoothed(counts, whole)))
    pairs = list(combinations(range(len(wholes)), 2))
    return pa.table({
        "lang": pa.array([block.column("lang")[0].as_py()] * len(pairs), pa.string()),
        "a": pa.array([a for a, _ in pairs], pa.int32()), "b": pa.array([b for _, b in pairs], pa.int32()),
        "value": pa.array([column_divergence(columns[a], columns[b], length) for a, b in pairs], pa.int64())})


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Per lang and source: its divergence from every other source, and the terms that set it apart from its language.

    Columns lang, source, part, item, value, rank. Part ``pair``: the item is
    another source of the language and the value the divergence over all terms
    that occur in ``min_documents`` documents of the language. Part ``term``: the
    ``top_terms`` terms that the source uses more than its language does. Ranks
    follow the value downwards, then the item. Null texts, languages and sources
    count as empty; a source without terms takes part with counts of 0; repeated
    rows count each; other columns are left out; an empty table gives an empty
    result.
    """
    counts = materialize(term_counts(docs), "term-counts")
    by_term = Window.partitionBy("lang", "term")
    # The last two sums bring terms with equal counts in all sources next to each other.
    kept = (counts.where("term <> X''")
            .withColumns({"in_lang": F.sum("documents").over(by_term), "lang_n": F.sum("n").over(by_term),
                          "like": F.sum(F.xxhash64("source", "n").cast("decimal(38,0)")).over(by_term)})
            .where(F.col("in_lang") >= min_documents))
    kept = materialize(kept.select("lang", "source", "term", "n", "lang_n", "like"), "kept-terms")
    lang_sizes = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang")
                  .agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # One row for each source of a language.
    groups = materialize(
        counts.where("term = X''").select("lang", "source").join(totals, ["lang", "source"], "left").join(lang_sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
                F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
                (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("source_no")), "sources")
    pairs = pair_divergences(kept, groups)

    marked = (kept.join(groups, ["lang", "source"])
              .withColumns({"p": F.expr(share("n", "total", "terms")), "q": F.expr(share("lang_n", "lang_total", "terms"))})
              .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                     F.expr(divergence("p", "q")).alias("value")))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = marked.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(terms)


def pair_divergences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every source from every other source of its language, 0 where the language has no kept term."""
    terms = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"), F.first("like").alias("like"))
    placed = number_rows(terms, "lang", "lang_n", "like", "term", name="place")
    # A term has one count for each source at most, so a block of so many terms is bounded.
    most = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.lit(BLOCK_COUNTS) / F.count(F.lit(1))).cast("long").alias("block_terms"))
    placed = placed.join(most, "lang").select("lang", "term", "place", F.floor(F.col("place") / F.col("block_terms")).alias("block"))
    cells = (kept.select("lang", "source", "term", "n").join(placed, ["lang", "term"])
             .join(groups.select("lang", "source", "source_no"), ["lang", "source"])
             .select("lang", "block", "place", "source_no", "n", F.lit(None).cast("long").alias("whole")))
    whole = (F.col("total") + 2 * F.col("terms")).alias("whole")
    heads = placed.select("lang", "block").distinct().join(groups, "lang").select(
        "lang", "block", F.lit(None).cast("long").alias("place"), "source_no", F.lit(None).cast("long").alias("n"), whole)
    cells = cells.union(heads)
    summed = (cells.groupBy("lang", "block").applyInArrow(block_divergences, "lang string, a int, b int, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = summed.select("lang", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))), "value")
    own = groups.select("lang", "source", F.col("source_no").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("source_no").alias("b"))
    return (own.join(other, "lang").where("a <> b").join(both, ["lang", "a", "b"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))
