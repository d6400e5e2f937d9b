"""Jobs that run the corpus operators on full tables in a data directory, with standard settings.

Each job takes a Spark session and the directory. Edge cases are documented on the operators.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paireval.functions.literals import literal
from paireval.llm.alignment import Aligner, build_link_index
from paireval.llm.archive_files import ArchiveFolder
from paireval.llm.context_tree import compute_code_lengths
from paireval.llm.frames import ROW_POSITION
from paireval.llm.jaccard import link_documents
from paireval.llm.licences import find_licences
from paireval.llm.mixing import mix_sources
from paireval.llm.packing import pack_best_fit
from paireval.llm.product_codes import compress_vectors
from paireval.llm.quality import fit_quality_model
from paireval.llm.range_join import link_vectors
from paireval.llm.sketches import fingerprint_documents
from paireval.llm.tables import FOLD, read_table
from paireval.llm.tiered_packing import pack_in_tiers
from paireval.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    WordEndTokenizer,
    get_tokenizer_path,
)
from paireval.llm.toxicity import fit_toxicity_model
from paireval.llm.unigram import UNIGRAM_MODEL
from paireval.llm.warc import fetch_pages, write_archive
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.joins import lookup_join
from paireval.storage import resolve_output_dir

__all__ = [
    "align_tokenizers",
    "archive_pages",
    "compress_embeddings",
    "find_embedding_duplicates",
    "find_near_duplicates",
    "fingerprint_corpus",
    "mix_documents",
    "pack_documents",
    "pack_tokens",
    "scan_licences",
    "score_language_model",
    "score_quality",
    "score_toxicity",
]

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

_CLASSIFIER_HOLDOUT = f"({FOLD} <=> 0)"
_LANGUAGE_MODEL_HOLDOUT = f"({FOLD} <=> 1)"


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a co-trained model and flag whether to keep it.

    Labels for 20% of the documents, marked ``held_out``, are reserved for evaluation.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(f"NOT {_CLASSIFIER_HOLDOUT}")
    scores = fit_quality_model(documents, labels).score(documents)
    scores = project(scores, "*", held_out=_CLASSIFIER_HOLDOUT)
    return scores.select(
        "doc_id", "held_out", "score", "kept", "content_score", "metadata_score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    Labels for 20% of the documents, marked ``held_out``, are reserved for evaluation.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(f"NOT {_CLASSIFIER_HOLDOUT}")
    scores = fit_toxicity_model(documents, labels).score(documents)
    scores = project(scores, "*", held_out=_CLASSIFIER_HOLDOUT)
    return scores.select("doc_id", "held_out", "score", "predicted")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-tree weighting, as ``score``.

    ``base_score`` is the log10 probability under a unigram baseline. The 20% of documents marked
    ``held_out`` are excluded from training for both models.
    """
    documents = read_table(spark, data_dir, "documents")
    train_filter = f"NOT {_LANGUAGE_MODEL_HOLDOUT}"
    code_lengths = compute_code_lengths(
        documents, learn_from=train_filter, beside=[UNIGRAM_MODEL]
    )
    scores = project(code_lengths, "*", held_out=_LANGUAGE_MODEL_HOLDOUT)
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id",
        "held_out",
        *count_columns,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return link_documents(read_table(spark, data_dir, "documents"))


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that have a cosine similarity of at least 0.9."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by sampling one eighth of its shingles."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences that it names or quotes.

    n_base, first_word, last_word and base_labels summarise the licence family matches: their count,
    first and last start offsets, and labels. ``labels`` also includes variants and notices.
    """
    findings = find_licences(read_table(spark, data_dir, "documents"))
    return project(
        project(findings, "*", base="filter(spans, span -> span.kind = 'family')"),
        ["doc_id", "n_words"],
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(labels, ',')",
        score="score",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights of 5, 2 and 1, and report each document's usage.

    The mixture has the same word count as the corpus and repeats no document more than three times.
    """
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def pack_documents(
    spark: SparkSession, data_dir: str, *, near_copies: bool = False
) -> DataFrame:
    """Pack all documents into 2,048-word sequences, placing exact duplicates in separate sequences.

    For a corpus that has not been deduplicated, set ``near_copies`` to detect and separate near
    duplicates as well. Detection costs several times as much as the packing itself.
    """
    documents = read_table(spark, data_dir, "documents")
    return pack_best_fit(
        documents, components=link_documents(documents) if near_copies else None
    )


def pack_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into sequences of 1,024, 2,048 and 4,096 tokens, grouped into training steps.

    Each document ends with token id 2. Writes ``sequences`` and returns one row per piece, with the
    CRC-32 of its token ids as read back, its training step and its device (one of eight).
    """
    tokenizer = WordEndTokenizer(get_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    documents = read_table(spark, data_dir, "documents")
    packing = pack_in_tiers(documents, tokenizer, end_id=2, out_dir=out_dir)
    piece_columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    ]
    pieces = project(packing.pieces(), [*piece_columns, "sequence_id", "offset"])
    scheduled_pieces = pieces.join(packing.steps(), "sequence_id")
    return scheduled_pieces.select(*pieces.columns, "tier", "step", "device")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code, using 64-entry codebooks trained for two rounds.

    ``error`` is the quantization error, and ``label_error`` is its sum over all rows with the same
    label, including the null label. ``codebooks_sha256`` identifies the codebooks needed to decode.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    compressed = compress_vectors(embeddings, kept=("vec_id", "label"))
    # Wrap the label in an array to make the join key null-safe.
    codes = checkpoint_dataframe(
        project(compressed.codes, ["vec_id", "code", "error"], kind="array(label)")
    )
    label_errors = aggregate(codes, ["kind"], label_error="sum(error)")
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return project(
        lookup_join(codes, label_errors, ["kind"], spread_by=ROW_POSITION),
        ["vec_id", "lower(hex(code)) AS code", "error", "label_error"],
        codebooks_sha256=literal(
            hashlib.sha256(serialized_codebooks.encode()).hexdigest()
        ),
    )


def align_tokenizers(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level BPE and SentencePiece tokens, and score how typical each text's links are.

    ``groups_sha256`` is the digest of a text's full alignment, or empty if the text has no tokens.
    """
    byte_bpe_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    aligner = Aligner(
        JsonTokenizer(byte_bpe_path, leading_space=True, special_as_text=True),
        SentencePieceTokenizer(
            get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
        ),
    )
    digest_expr = "IF(groups = '', '', sha2(groups, 256))"
    index = build_link_index(
        read_table(spark, data_dir, "documents"), aligner, groups_as=digest_expr
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return project(
        index.scores(),
        ["doc_id", *count_columns, "groups AS groups_sha256", "n_exclusive"],
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive and verify it by reading each back via the index.

    Returns the size and digest of each payload as read back, with its record type and reference.
    """
    pages = read_table(spark, data_dir, "pages")
    folder = ArchiveFolder.at(
        spark, resolve_output_dir(spark, out_dir, "archive_pages")
    )
    write_archive(pages, folder)
    fetched = project(
        fetch_pages(pages, folder), "*", payload_bytes="bigint(length(payload))"
    )
    return fetched.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
