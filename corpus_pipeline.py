"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns. The second stage also drops rows with a null `doc_id` and deduplicates on `doc_id`.
Null and empty texts pass through every stage, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py SOURCE OUTPUT
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from sponsorlens.llm import jaccard_join, packing, toxicity
from sponsorlens.llm.decontamination import find_contamination
from sponsorlens.llm.jobs import read_table, toxicity_lexicon
from sponsorlens.llm.substring_dedup import remove_repeated_passages
from sponsorlens.llm.tokens import Encoding
from sponsorlens.llm.workers import passthrough_columns, quote_identifier
from sponsorlens.session import create_session
from sponsorlens.sources.scratch import materialize, materialized


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the passthrough columns in a struct so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", struct(*passthrough_columns(docs, "text")).alias("given")
    )


def _restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select("given.*", "text").select(
        [quote_identifier(name) for name in original_df.columns]
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold, using the lexicon trained on `labels`."""
    scored_df = toxicity_lexicon(spark, sf_dir).score(_pack_passthrough_columns(docs))
    return _restore_columns(scored_df.filter(col("score") < toxicity.THRESHOLD), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove any remaining long duplicate passages, update `n_chars`, and drop documents that become empty."""
    cleaned_df = remove_repeated_passages(
        _pack_passthrough_columns(docs).withColumn("has_text", col("text").isNotNull())
    )
    is_modified = col("n_removed") > 0
    result_df = cleaned_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    result_df = result_df.withColumn("text", when(col("has_text"), col("text")))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("given.n_chars"))
        result_df = result_df.withColumn(
            "given", col("given").withField("n_chars", n_chars)
        )
    return _restore_columns(result_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain part of a benchmark item."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split the documents, then assign each piece, with its token `ids`, to a training sequence."""
    return packing.pack_pieces(packing.tokenize_and_split(docs, Encoding.load(spark)))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the packed pieces.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor recomputes
    at most one stage. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    for _, stage in STAGES[:-1]:
        current_stack = ExitStack()
        with previous_stack:
            docs = current_stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        previous_stack = current_stack
    with previous_stack:
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(create_session(), args.source)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
