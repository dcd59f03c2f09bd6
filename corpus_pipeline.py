"""From raw documents to packed training sequences.

Documents whose language can't be told go first, then exact and near copies. What is left is mixed
by source weights and packed into token sequences. Each stage's result is written as Parquet in
the shared checkpoint folder and read back as the next one's documents; tables that are no longer
needed are deleted. Stages judge rows, not ids: rows that repeat a doc_id or have none are
documents like all others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlewright.llm import exact_dedup, language_id, near_dedup, sequence_packing, source_mixing
from candlewright.llm.staging import discard, stored, tables_stored

#: Rows sent to a Python worker at a time. Texts are long, and the default of 10,000 fills its memory.
BATCH_ROWS = 1000
#: Rows of one file that can be numbered.
FILE_ROWS = 1 << 40

_leftover: list[str] = []


def stage(work: Callable) -> Callable:
    """Delete the intermediate tables of the stage before, once its result has been written.

    They stay if this stage's documents still read them.
    """

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if _leftover and not any(path in file for file in docs.inputFiles() for path in _leftover):
            discard(spark, _leftover)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        with tables_stored() as tables:
            result = work(spark, docs, sf_dir)
        _leftover.extend(tables)
        return result

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """``row``, a number that every row keeps when it is read again, and ``document``, its columns.

    In stored tables the file and the place in it give the number; other documents are stored first.
    """
    document = F.struct(*docs.columns).alias("document")
    try:
        files = docs.select(F.col("_metadata.file_path").alias("file")).distinct()
        rows = docs.select(document, F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return stored(docs.select(F.monotonically_increasing_id().alias("row"), document), "rows")
    # One entry per file of the table.
    order = stored(files.withColumn("number", F.row_number().over(Window.orderBy("file"))), "files")
    return rows.join(F.broadcast(order), "file").select(
        (F.col("number") * F.lit(FILE_ROWS) + F.col("place")).alias("row"), "document")


def by_row(rows: DataFrame) -> DataFrame:
    """The documents with their row number as doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "document.text", "document.source")


def one_of_each(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """Keep the row with the least or largest ``best`` of every group; ``groups`` has row and group."""
    ids = rows.select("row", "document.doc_id")
    kept = groups.join(ids, "row").groupBy("group").agg(best.getField("row").alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("document.*")


@stage
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the table names.

    Rejects null texts and texts without a letter. Short texts that fit several of the languages
    stay. Where no document names its language there is nothing to judge by, and all stay.
    """
    # The sample is picked by id; texts without one take a hash in its place.
    model = language_id.fit_languages(docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text"))))
    if not model.names:
        return docs
    return language_id.identify_languages(docs, model, whole_rows=True).where(
        F.col("lang_pred") != language_id.UNKNOWN).select("document.*")


@stage
def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the one with the largest doc_id."""
    rows = numbered(docs)
    groups = exact_dedup.exact_duplicates(by_row(rows)).select(
        F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, F.max(F.struct("doc_id", "row")))


@stage
def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose sets of five-word shingles are at least 80% alike.

    It is the one with the smallest doc_id; rows without an id come last.
    """
    rows = numbered(docs)
    groups = near_dedup.near_duplicates(by_row(rows)).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")))


@stage
def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix by source weights takes their words.

    A document appears as often as its words were taken, rounded to whole documents.
    """
    rows = numbered(docs)
    times = source_mixing.mix_sources(by_row(rows)).where("taken > 0").select(
        F.col("doc_id").alias("row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return (rows.join(times.where("times > 0"), "row")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*"))


@stage
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences; the result holds the token ids."""
    return sequence_packing.pack_documents(docs, with_ids=True)


STAGES = [("language", known_language), ("exact duplicates", one_of_each_text),
          ("near duplicates", one_of_near_copies), ("source mix", weighted_mix), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, work in STAGES:
        with tables_stored() as result:
            docs = stored(work(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(spark, before)
        before = result
    discard(spark, _leftover)
    return docs
