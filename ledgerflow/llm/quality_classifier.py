"""Scores document quality with k-nearest neighbours (k-NN) over latent semantic analysis (LSA) vectors.

Word, word shape, repetition and length features are hashed into a fixed-size term vector. Vectors are
IDF-weighted and projected onto the top singular vectors of the training examples. Each document is then
compared with every example, in batches and without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from ledgerflow.llm.documents import document_text
from ledgerflow.llm.tasks import ngram_hashes, map_columns, word_hashes

# Number of buckets for each feature group.
WORD_TERMS = 512
SHAPE_TERMS = 480
REPEAT_TERMS = 16
LENGTH_TERMS = 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS + LENGTH_TERMS

# Documents per batch; bounds the size of the in-memory document-by-example similarity matrix.
DOCUMENT_BATCH_SIZE = 128

# Cosine similarities within this tolerance are tied, so floating-point error cannot break ties.
EPSILON = 1e-9

# Word shape mapping: uppercase to "A", digits to "0", lowercase and non-ASCII to "a"; other bytes are unchanged.
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_TRANSLATION = bytes.maketrans(
    _LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * 154 + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix, plus the unit vectors and labels of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, n_components: int = 48
) -> QualityModel:
    """Fit the model on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Up to `max_examples` are sampled by id hash, which bounds both the data collected to the driver (4 KiB
    each) and the broadcast size. Null ids and labels are ignored; multiple labels for an id are averaged.
    """
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", document_text().cast("binary").alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id",
        "label",
        map_columns(term_vector, "array<float>", "text").alias("terms"),
    )
    examples = (
        examples.distinct().orderBy(*sort_keys, "terms").limit(max_examples).toArrow()
    )

    batches = examples.to_batches(DOCUMENT_BATCH_SIZE)
    term_matrices = [
        batch["terms"].flatten().to_numpy().reshape(-1, N_TERMS) for batch in batches
    ]
    term_matrices = term_matrices or [np.empty((0, N_TERMS))]
    idf = 1 + np.log(
        (1 + len(examples))
        / (1 + sum(np.count_nonzero(terms, axis=0) for terms in term_matrices))
    )
    tfidf_matrices = (_normalize_rows(terms * idf) for terms in term_matrices)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(tfidf.T @ tfidf for tfidf in tfidf_matrices)
    )
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > EPSILON][:, -n_components:]
    )
    vectors = np.vstack(
        [_normalize_rows(terms @ projection) for terms in term_matrices]
    )
    return QualityModel(projection, vectors, examples["label"].to_numpy().copy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 25, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    The score depends only on the text. It is the mean label of the nearest neighbours, including ties,
    weighted by cosine similarity to the fourth power. Texts with no similar example, including empty or
    null ones, fall back to the mean of all labels, or to 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    @arrow_udf("double")
    def predict_score(texts: pa.Array) -> pa.Array:
        projection, examples, labels = broadcast_model.value
        scores = np.full(len(texts), 0.5)
        for start in range(0, len(texts) if len(labels) else 0, DOCUMENT_BATCH_SIZE):
            batch_slice = slice(start, start + DOCUMENT_BATCH_SIZE)
            terms = np.stack(
                [term_vector(text) for text in texts[batch_slice].to_pylist()]
            )
            scores[batch_slice] = _knn_scores(
                _normalize_rows(terms @ projection) @ examples.T, labels, neighbours
            )
        return pa.array(scores)

    # Mark the UDF nondeterministic so that a filter on the prediction does not make Spark evaluate it twice.
    scored = docs.withColumn(
        "score", predict_score.asNondeterministic()(document_text().cast("binary"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def term_vector(text: bytes) -> np.ndarray:
    """Return the square roots of term frequencies normalized per feature group, so no group or term dominates."""
    words = word_hashes(text.lower().split())
    shapes = np.frombuffer(text.translate(_SHAPE_TRANSLATION), np.uint8)
    shapes = shapes[:-1][shapes[:-1] != shapes[1:]]
    _, trigram_counts = np.unique(ngram_hashes(words, 3), return_counts=True)
    feature_groups = (
        np.bincount((words % WORD_TERMS).astype(int), minlength=WORD_TERMS),
        np.bincount(
            (ngram_hashes(shapes, 3) % SHAPE_TERMS).astype(int), minlength=SHAPE_TERMS
        ),
        np.bincount(
            np.log2(trigram_counts).astype(int).clip(0, REPEAT_TERMS - 1),
            trigram_counts,
            REPEAT_TERMS,
        ),
    )
    length_features = np.zeros(LENGTH_TERMS)
    length_features[min(len(words).bit_length(), LENGTH_TERMS - 1)] = 0.05
    frequencies = [counts / max(counts.sum(), 1) for counts in feature_groups]
    return np.sqrt(np.concatenate([*frequencies, length_features]), dtype=np.float32)


def _knn_scores(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth = -min(neighbours, len(labels))
    kth_similarity = np.partition(similarities, kth, axis=1)[:, kth]
    doc_idx, neighbour_idx = np.nonzero(
        similarities >= np.maximum(kth_similarity - EPSILON, EPSILON)[:, None]
    )
    weights = similarities[doc_idx, neighbour_idx] ** 4
    weighted_sum, total_weight = (
        np.bincount(doc_idx, w, len(similarities))
        for w in (weights * labels[neighbour_idx], weights)
    )
    scores = np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(similarities), labels.mean()),
        where=total_weight > 0,
    )
    return scores.round(9)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > EPSILON, norms, np.inf)
