"""The standard preparation of a document collection for training a language model.

``run`` takes the stored documents through all ``STAGES`` in turn. Each stage
is written as Parquet and read again, so a lost executor or a stopped run
costs one stage at most, and each works on all that the one before it kept:

1. documents that the quality classifier rejects go, none if the labels are too few to train one;
2. of texts that are equal but for blanks, one stays;
3. of near duplicates, one document of each group stays;
4. documents are repeated or left out until the sources reach their target shares;
5. the rest is packed into sequences of 4096 tokens.

Every stage but the last returns the columns of its input. Rows that repeat an
id stay or go together, except that exact deduplication keeps one of equal
rows. Rows without an id pass the first three stages by their text alone. Null
and empty texts are ordinary documents until mixing, which has no words to
take from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import exact_dedup, mixing, near_dedup, packing, quality
from barsmith.llm.store import read_table, stored

NEAR_PERCENT = 80  # documents that share so much of their shingles are near duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the bar; the labels come from the stored table.

    Labels that are too few to train a classifier say nothing about a single
    document, so all documents stay then.
    """
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    if not model.can_judge:
        return docs
    score = "quality_score_" + "_" * max(map(len, docs.columns))
    return quality.scored(docs, model, score_col=score).where(F.col(score) >= quality.KEEP_AT).drop(score)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_dedup.near_duplicates(docs, similar_percent=NEAR_PERCENT).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.copies_of(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
