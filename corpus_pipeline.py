"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again before the next one. All stages but the last return
the columns of the documents: doc_id, text, lang, source and n_chars.

Rows without a doc_id and rows that share one are cleaned like all others, and
no stage returns a row twice. If one of several rows with a doc_id is of low
quality, all of them go; a row without one is never dropped whole for its
quality or as a near copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.packing import pack, with_lengths
from shelfstar.llm.repeated_lines import keep_lines, lines_to_keep
from shelfstar.llm.repeated_passages import remove_repeated_passages
from shelfstar.llm.similar_documents import similar_documents
from shelfstar.llm.text_quality import rate_documents, trusted_documents
from shelfstar.session import fresh_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_texts(cut: DataFrame, lost: str) -> DataFrame:
    """Documents with the texts of ``cut``, without those that lost all they had; ``lost`` counts what each lost."""
    new = cut.where(~((F.col(lost) > 0) & (F.trim(F.translate("text", "\t\n\v\f\r", "     ")) == "")))
    return new.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def _with_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with a ``key`` that only equal rows share, and one row for each key.

    The key is the doc_id, or a number above 2**62 made of the row's content if the doc_id is missing or repeated.
    """
    unsure = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("id"))
    own = docs.withColumn("key", F.col("doc_id").cast("long"))
    if unsure.isEmpty():
        return own, own
    match = F.col("doc_id").eqNullSafe(F.col("id"))
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    others = docs.join(unsure, match, "left_semi").withColumn("key", made)
    sure = own.join(unsure, match, "left_anti")
    return sure.union(others), sure.union(others.dropDuplicates(["key"]))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is likely for its language, judged by a model of those labelled as good."""
    bad = rate_documents(docs, trusted_documents(spark, folder)).where("NOT good").select("doc_id")
    return docs.join(bad.hint("shuffle_hash"), "doc_id", "left_anti").select(COLUMNS)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten or more documents hold stay in the first of them alone."""
    keyed, distinct = _with_keys(docs)
    keep = lines_to_keep(distinct, min_docs=10, keep_first=True, id_col="key")
    cut = keep_lines(keyed.withColumnRenamed("doc_id", "own_id"), keep, id_col="key", carry=["own_id", "lang", "source"])
    return _with_texts(cut.drop("doc_id").withColumnRenamed("own_id", "doc_id"), "n_dropped")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more of their 5-word shingles."""
    copies = similar_documents(docs, n=5, percent=80).where("component_id != doc_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words or more stay in the first document that holds them alone."""
    return _with_texts(remove_repeated_passages(docs, window=50, layout=True, carry=["lang", "source"]), "n_removed")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 4,096 words."""
    return pack(with_lengths(docs), n_docs=docs.count())


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_common_lines),
    ("near copies", without_near_copies),
    ("passage dedup", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each one's result is written below the session's shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
