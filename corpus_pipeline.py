"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the input table directory, from which the
two classifiers read their ``labels``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.llm.near_dedup import drop_near_duplicates
from leadgrid.llm.packing import tokenize_and_split, pack_pieces
from leadgrid.llm.quality_classifier import fit_quality_classifier, score_quality
from leadgrid.llm.queries import WORD_TOKENIZER, read_labels
from leadgrid.llm.substring_dedup import remove_repeated_passages
from leadgrid.llm.tokenization import resolve_tokenizer_path
from leadgrid.llm.toxicity import fit_toxicity, score_toxicity
from leadgrid.sources.inputs import input_path
from leadgrid.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language models classify as toxic. Nothing is dropped if there are no labels."""
    model = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return (
        score_toxicity(_select_text_and_row(docs), model)
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a nearest-neighbour classifier. Nothing is dropped if there are no labels."""
    model = fit_quality_classifier(
        docs, read_labels(spark, sf_dir, "quality"), max_examples=None
    )
    return (
        score_quality(_select_text_and_row(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the first. Documents without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents emptied by the removal."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_modified = F.col("n_removed_words") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        cleaned_df.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces with token ``ids`` and a checksum, and pack them into 2048-token sequences."""
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result as Parquet."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select the text and nest all columns under ``row``, so score columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
