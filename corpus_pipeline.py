"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and returns a DataFrame, which is materialized as
Parquet. All but the last return the ``documents`` columns; any other input columns are ignored.
Every stage accepts empty input, and texts are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterline.llm import recipes
from rosterline.llm.corpus import read_table
from rosterline.llm.jaccard_join import Similarity, drop_near_duplicates
from rosterline.llm.language import UNDETERMINED
from rosterline.llm.mixing import explode_copies
from rosterline.llm.quality import score_quality, add_text_metrics
from rosterline.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SHARE = 0.6
NEAR_DUPLICATES = Similarity(words=5, percent=80)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least 60% of their words in one language known to the model.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training, but with no training rows the result is empty. Duplicate rows get the same outcome.
    """
    labelled_df = recipes.with_languages(docs.select(*COLUMNS))
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SHARE
    )
    return labelled_df.filter(is_identified).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality check and are rated likely good by rule voting.

    Null and empty texts are dropped; other nulls are ignored. Duplicate rows get the same outcome.
    """
    return (
        score_quality(add_text_metrics(docs.select(*COLUMNS)))
        .filter("kept")
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest doc_id per cluster.

    Clusters are linked by at least 80% Jaccard similarity on five-word shingles. Rows with a null
    doc_id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), NEAR_DUPLICATES)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target weight.

    A null source forms its own group, and a null text adds nothing to a source's size. Duplicate
    rows are sampled individually.
    """
    docs = docs.select(*COLUMNS)
    mixed_df = recipes.mix_corpus(
        recipes.with_size_and_quality(docs), recipes.assign_source_weights(docs)
    )
    return explode_copies(mixed_df).select(*COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document into 2,048-token sequences.

    An upsampled document is packed twice. A null text yields only the end-of-document token.
    """
    return recipes.packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing layout."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
