"""Jobs that run the corpus operators on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Each job reads its whole
table and returns a compact record per row, with digests in place of texts and token ids, so that
two runs can be compared. Call the operators directly to get the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from sponsorlens.llm import extraction, packing, token_files, toxicity
from sponsorlens.llm.decontamination import find_contamination
from sponsorlens.llm.jaccard_join import similarity_classes
from sponsorlens.llm.language import train_language_model
from sponsorlens.llm.lexicon_training import learn_lexicon
from sponsorlens.llm.neighbours import build_index
from sponsorlens.llm.substring_dedup import remove_repeated_passages
from sponsorlens.llm.suffix_array_dedup import remove_duplicate_bytes
from sponsorlens.llm.tokens import Encoding
from sponsorlens.sources.files import TemporaryFolder
from sponsorlens.sources.scratch import get_shared_folder


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the `source` folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_holdout() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_table(spark, source, "documents")
    predictions = train_language_model(docs.filter(~is_holdout())).identify(docs)
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def audit_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words that overlap the benchmark, and the matching benchmark items, for each document."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicate_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove every repeated passage of 35 words or more, and summarise each document's remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalised_text = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, source, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return similarity_classes(read_table(spark, source, "documents"))


def extract_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main content with a model trained on synthetic pages and pages labelled by their markup."""
    pages = read_table(spark, source, "pages")
    labelled = extraction.generate_synthetic_pages(spark).unionByName(
        extraction.label_by_markup(pages)
    )
    extracted = extraction.train_content_model(labelled).extract(pages)
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def toxicity_lexicon(spark: SparkSession, source: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled non-holdout documents."""
    labels = read_table(spark, source, "labels").filter(~is_holdout())
    return learn_lexicon(read_table(spark, source, "documents"), labels)


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, and flag those that reach the threshold."""
    scored = toxicity_lexicon(spark, source).score(
        read_table(spark, source, "documents")
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def pack_documents(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 4,096 tokens, splitting long documents into pieces."""
    pieces = packing.tokenize_and_split(
        read_table(spark, source, "documents"), Encoding.load(spark, tokenizer)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def export_token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to flat files, then read them back and summarise each document.

    If `output` is omitted, the files go to a temporary folder that lasts only as long as the application.
    """
    output = output or TemporaryFolder(spark, get_shared_folder(spark)).location
    token_files.write_token_files(
        read_table(spark, source, "documents"), output, Encoding.load(spark, tokenizer)
    )
    exported = token_files.read_token_files(spark, output)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicate_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove every 50-byte sequence found in an earlier document, and summarise each document's remaining bytes."""
    cleaned = remove_duplicate_bytes(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
