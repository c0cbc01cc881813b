"""From raw documents to packed training sequences: drop toxic, unreadable and repeated texts, then pack the rest.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. The filter stages preserve
their input columns, regardless of name, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewell.llm.batches import use_small_batches
from gaugewell.llm.corpus import read_table
from gaugewell.llm.jaccard_join import deduplicate_similar_documents
from gaugewell.llm.language_id import train_filters
from gaugewell.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    pack_for_training,
)
from gaugewell.session import build_session
from gaugewell.sources.storage import create_workspace

MIN_LANGUAGE_SCORE = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null or empty texts and duplicate rows are retained."""
    use_small_batches(spark)
    return docs.filter(fit_toxicity_model(docs, sf_dir).score() < TOXICITY_THRESHOLD)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match any language learned from the ``lang`` column, regardless of their own label.

    Texts that are null or contain no letters are dropped. If no document has a language label, all others are kept.
    """
    use_small_batches(spark)
    filters = train_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(filters.predict()["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicates, and one copy of identical rows.

    Documents are linked at a Jaccard similarity threshold of 80% over five-word shingles.
    """
    use_small_batches(spark)
    return deduplicate_similar_documents(docs, width=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment in a packed sequence, with its token ids. Null text is treated as empty."""
    use_small_batches(spark)
    return pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline, writing each stage to a Parquet directory named after it, and return the final output."""
    output_dir = output or create_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
