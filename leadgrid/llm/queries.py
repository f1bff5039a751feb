"""Predefined jobs over a directory containing the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.llm.embedding_dedup import find_embedding_duplicates
from leadgrid.llm.near_dedup import NearDuplicateRule, find_near_duplicates
from leadgrid.llm.packing import tokenize_and_split, pack_pieces
from leadgrid.llm.quality_classifier import fit_quality_classifier, score_quality
from leadgrid.llm.quality_rules import fit_ngram_weights, evaluate_quality
from leadgrid.llm.sentence_pieces import encode_pieces
from leadgrid.llm.substring_dedup import remove_repeated_passages
from leadgrid.llm.token_store import read_stored_documents, write_token_store
from leadgrid.llm.tokenization import resolve_tokenizer_path
from leadgrid.llm.toxicity import fit_toxicity, score_toxicity
from leadgrid.operators.skew import join_lookup
from leadgrid.sources.inputs import input_path
from leadgrid.sources.scratch import new_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and flag whether its token ids decode to the original text."""
    return encode_pieces(
        _read_texts(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on its text statistics and n-gram similarity to documents labelled high quality."""
    docs = _read_texts(spark, data_dir)
    labelled_df = join_lookup(
        docs,
        read_labels(spark, data_dir, "quality"),
        ["doc_id"],
        "left",
        spread_by=["text"],
    )
    weights = fit_ngram_weights(labelled_df, F.col("label") == 1)
    return evaluate_quality(docs, weights).drop("text")


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read each back via the index, and return its location and checksum."""
    store_dir = store_dir or new_scratch_folder(spark, "tokens")
    write_token_store(
        _read_texts(spark, data_dir),
        store_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return _replace_ids_with_checksum(read_stored_documents(spark, store_dir))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, group embeddings with a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        spark.read.parquet(input_path(data_dir, "embeddings")), label_col="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on four of five folds, then score every document."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _assign_fold(5) == 0)
    model = fit_quality_classifier(
        docs.filter("NOT held_out"), read_labels(spark, data_dir, "quality")
    )
    return score_quality(docs, model).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position and checksum of each piece."""
    pieces_df = tokenize_and_split(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=0,
    )
    return pack_pieces(_replace_ids_with_checksum(pieces_df))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two of three folds, then score every document."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _assign_fold(3) == 1)
    model = fit_toxicity(
        docs.filter("NOT held_out"), read_labels(spark, data_dir, "toxic")
    )
    return score_toxicity(docs, model).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), NearDuplicateRule(shingle_words=2)
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the ``labels`` table."""
    return spark.read.parquet(input_path(data_dir, "labels")).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents")).select(
        "doc_id", "text"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
