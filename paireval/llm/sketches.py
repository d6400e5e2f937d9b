"""Document fingerprinting with FracMinHash sketches, using only built-in SQL functions.

A text's sketch contains every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et
al., 2022). Unlike a fixed-size MinHash, it grows with the text, so it can still detect a paragraph
contained in a book. The union of sketches equals the sketch of the union, and a sketch can be
downsampled to any larger scale without the original text.

Sketches are sorted BIGINT arrays, comparable only at the same scale and shingle width. A short text
may have an empty, uninformative sketch, so a *fingerprint* also includes a digest of the words.
"""

from pyspark.sql import DataFrame

from paireval.llm.tables import select_id_and_text
from paireval.llm.texts import SHINGLE_WORDS, split_words
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.joins import salted_join

SCALE = 8

_MAX_HASH = (1 << 63) - 1


def sketch_expr(
    text: str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> str:
    """Return SQL for a text's sketch, ignoring differences in case and whitespace."""
    return f"{fingerprint_expr(text, scale, shingle_words)}.sketch"


def fingerprint_expr(
    text: str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> str:
    """Return SQL for a struct of a text's ``sketch`` and a ``digest`` of all its words."""
    next_words = "".join(
        f", get(words, i + {offset})" for offset in range(1, shingle_words)
    )
    first_words = f"slice(words, 1, greatest(size(words) - {shingle_words - 1}, 1))"
    hashes = f"transform({first_words}, (w, i) -> shiftrightunsigned(xxhash64(w{next_words}), 1))"
    sketch = f"sort_array(array_distinct({downsample_sketch(hashes, scale)}))"
    fingerprint = f"struct(xxhash64(words) AS digest, {sketch} AS sketch)"
    # Bind the word hashes to a lambda argument so they are evaluated once, not once per shingle.
    word_hashes = f"transform({split_words(f'lower({text})')}, word -> xxhash64(word))"
    return f"transform(array({word_hashes}), words -> {fingerprint})[0]"


def downsample_sketch(sketch: str, scale: int) -> str:
    """Return SQL that downsamples a sketch to a larger scale."""
    return f"filter({sketch}, kept -> kept <= {_MAX_HASH // scale}L)"


def merge_sketches(sketch: str, other: str) -> str:
    """Return SQL for the union of two sketches."""
    return f"sort_array(array_union({sketch}, {other}))"


def containment(sketch: str, other: str) -> str:
    """Return SQL estimating the fraction of one text's shingles found in another; 0 if empty."""
    return f"(size(array_intersect({sketch}, {other})) / greatest(size({sketch}), 1))"


def likeness(fingerprint: str, other: str) -> str:
    """Return SQL for a similarity score: 1 if the word digests match, else sketch containment."""
    containment_expr = containment(f"{fingerprint}.sketch", f"{other}.sketch")
    return f"IF({fingerprint}.digest = {other}.digest, 1D, {containment_expr})"


def format_fingerprint(fingerprint: str) -> str:
    """Return SQL that hex-encodes a fingerprint, with 16 digits for the digest and each hash."""
    hashes = f"array_prepend({fingerprint}.sketch, {fingerprint}.digest)"
    return (
        f"lower(array_join(transform({hashes}, kept -> lpad(hex(kept), 16, '0')), ''))"
    )


def fingerprint_documents(
    documents: DataFrame, *, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return doc_id, ``sketch`` and a hex-encoded ``fingerprint`` for each input row.

    Identical texts have identical fingerprints, and long texts are not truncated. A text shorter
    than the shingle width forms a single shingle. A text that is null or has no words gets an empty
    sketch, as may one not much longer than ``scale`` words. Duplicate rows and rows with a null
    doc_id are preserved. Other columns are ignored, and empty input produces empty output.
    """
    struct_expr = fingerprint_expr("text", scale, shingle_words)
    fingerprints = project(select_id_and_text(documents), "doc_id", own=struct_expr)
    return project(
        fingerprints, ["doc_id", "own.sketch"], fingerprint=format_fingerprint("own")
    )


def containment_in_corpus(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the fraction of each document found in another corpus, given sketches of both.

    The merged sketch of a corpus is unbounded, so it is represented as a table of hashes. Returns
    one row per doc_id, with a ``containment`` of 0 for an empty sketch.
    """
    corpus_hashes = project(
        corpus, hash="explode_outer(sketch)", known="true"
    ).distinct()
    doc_hashes = checkpoint_dataframe(
        project(sketches, "doc_id", hash="explode_outer(sketch)")
    )
    joined = salted_join(
        doc_hashes, corpus_hashes, ["hash"], "left", spread_by="doc_id"
    )
    return aggregate(joined, ["doc_id"], containment="count(known) / count(*)")
