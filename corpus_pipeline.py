"""Cleans a text corpus and packs it into training sequences, stage by stage.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``
and ``labels.parquet``. Every stage gets what the one before it kept, as a
written table, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.llm.common import read_table
from lobspark.llm.exact_dedup import exact_duplicates
from lobspark.llm.packing import pack_documents
from lobspark.llm.passages import remove_repeats
from lobspark.llm.quality import score_documents
from lobspark.llm.simhash_dedup import near_duplicates
from lobspark.session import drop_tables, materialize, written_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the latest stage has written for its own use.
WORKING_TABLES: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage that first deletes the working tables of the stage before it.

    That stage's result has been written by then. Tables that ``docs`` still reads stay.
    """
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        if WORKING_TABLES and not any(path in file for file in docs.inputFiles() for path in WORKING_TABLES):
            drop_tables(spark, WORKING_TABLES)
        with written_tables(WORKING_TABLES):
            return function(spark, docs, folder)
    return run_stage


def keyed(docs: DataFrame) -> DataFrame:
    """The documents (all columns in ``doc``) with a unique ``row`` each, by which stages decide, as ids may be missing or shared.

    The row comes from the document's file and its place there, so reading the
    table again gives the same one. Documents that are no stored table are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs, "rows")
    file = F.shiftright(F.xxhash64("_metadata.file_path"), 1)
    return docs.select((file + F.col("_metadata.row_index")).alias("row"), F.struct(*docs.columns).alias("doc"))


def by_row(rows: DataFrame) -> DataFrame:
    """What operators read of the documents, with their row in place of the id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source")


def one_of_each(rows: DataFrame, groups: DataFrame, group: str, best: Column) -> DataFrame:
    """The document with the smallest ``best`` of every group; ``groups`` has the row as doc_id."""
    named = rows.select("row", "doc.doc_id").join(groups.select(F.col("doc_id").alias("row"), group), "row")
    chosen = named.groupBy(group).agg(F.min(F.struct(best.alias("best"), "row"))["row"].alias("row"))
    return rows.join(chosen.select("row"), "row", "left_semi").select("doc.*")


@stage
def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null and empty texts are judged like any other."""
    rows = keyed(docs)
    labels = read_table(spark, folder, "labels").join(rows.select("doc.doc_id", "row"), "doc_id")
    labels = labels.select(F.col("row").alias("doc_id"), "quality", "toxic")
    rejected = score_documents(by_row(rows), labels).where("NOT accepted").select(F.col("doc_id").alias("row"))
    return rows.join(rejected, "row", "left_anti").select("doc.*")


@stage
def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the largest id. Of all null and empty texts one stays."""
    rows = keyed(docs)
    largest = F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id"))
    return one_of_each(rows, exact_duplicates(by_row(rows)), "keep_id", largest)


@stage
def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id. Texts without words are one group."""
    rows = keyed(docs)
    smallest = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    return one_of_each(rows, near_duplicates(by_row(rows), words=3, bits=2), "component_id", smallest)


def whole_characters(data: Column) -> Column:
    """Bytes as text without the parts of characters that a cut has split; replacement characters of the text itself stay."""
    text = data.cast("string")
    own, broken = F.lit("\uffff"), F.lit("\ufffd")
    marked = F.make_valid_utf8(F.replace(text, broken, own))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.replace(marked, broken, F.lit("")), own, broken))


@stage
def documents_without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur more than once; one that has nothing left goes.

    Where a cut splits a character, its rest goes too. Null and empty texts have no passages and stay.
    """
    rows = keyed(docs)
    cut = remove_repeats(by_row(rows)).where("n_removed > 0").select(F.col("doc_id").alias("row"), whole_characters(F.col("kept")).alias("rest"))
    changed = F.col("rest").isNotNull()
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast(docs.schema["n_chars"].dataType)}
    return (rows.join(cut, "row", "left").where("rest IS NULL OR rest <> ''")
            .select(*[F.when(changed, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns]))


@stage
def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("repeated passages", documents_without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
