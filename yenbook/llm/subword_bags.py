"""A fastText-style linear softmax classifier over averaged, jointly trained subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017) and Bojanowski et al., "Enriching Word
Vectors with Subword Information" (2017). A word is represented by the sum of its character n-gram embeddings and a
whole-word embedding, and a text by the mean of its words. An out-of-vocabulary misspelling therefore still shares most
of its embeddings with the intended word.
"""

import json
from dataclasses import asdict, astuple, dataclass, replace
from functools import cached_property
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yenbook.llm.arrow_texts import flat_bytes, split_words

# Split words on ASCII whitespace and punctuation, except for symbols used to obfuscate letters.
_IS_WORD_BYTE = np.array(
    [byte > 0x7F or chr(byte).isalnum() or chr(byte) in "$*@" for byte in range(256)]
)
# Smoothing term added to the word count when averaging, so a single subword cannot dominate a one-word text.
BLANK_WORDS = 10
# Large training sets are split into mini-batches of about this many subword entries.
_ENTRIES_PER_STEP = 250_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordConfig:
    """The character n-gram length range (``shortest`` to ``longest``) and the hash width in ``bits``."""

    shortest: int = 3
    longest: int = 6
    bits: int = 22

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every subword in ``words``.

        Words are padded with a space on each side to distinguish prefixes and suffixes from interior n-grams.
        """
        space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
        padded = pc.binary_join_element_wise(space, words, space, empty).cast(
            pa.large_string()
        )
        sizes = pc.utf8_length(padded).to_numpy()
        code_points = np.frombuffer(
            flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        starts = np.cumsum(sizes) - sizes
        indexed_chars = (
            (np.arange(len(word_ids)) - starts[word_ids]) << 32 | code_points
        ).astype(np.uint64)
        parts = [(word_ids[starts], np.add.reduceat(_mix_hash(indexed_chars), starts))]
        ngrams = code_points.astype(np.uint64)
        for length in range(1, self.longest + 1):
            if length >= self.shortest:
                is_within_word = word_ids[: len(ngrams)] == word_ids[length - 1 :]
                parts.append(
                    (word_ids[: len(ngrams)][is_within_word], ngrams[is_within_word])
                )
            ngrams = ngrams[:-1] * _ODD_MULTIPLIER + code_points[length:]
        word_ids, ngrams = (np.concatenate(arrays) for arrays in zip(*parts))
        return word_ids, (_mix_hash(ngrams) >> np.uint64(64 - self.bits)).astype(
            np.int32
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * _ODD_MULTIPLIER


@dataclass(frozen=True)
class Bags:
    """A sparse text-by-subword matrix in COO format (``rows``, ``columns``, ``shares``); ``texts`` is the row count."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray

    def every(self, step: int, start: int) -> "Bags":
        """Return the texts in the slice ``[start::step]``."""
        mask = self.rows % step == start
        num_texts = len(range(start, self.texts, step))
        return Bags(
            num_texts, self.rows[mask] // step, self.columns[mask], self.shares[mask]
        )

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the subword embeddings into one vector per text."""
        return _weighted_sums(self.rows, self.texts, self.shares, vectors, self.columns)

    def spread(self, gradients: np.ndarray, subwords: int) -> np.ndarray:
        """Backpropagate gradients from the text vectors to the subword embeddings."""
        return _weighted_sums(self.columns, subwords, self.shares, gradients, self.rows)


def _weighted_sums(
    targets: np.ndarray,
    count: int,
    weights: np.ndarray,
    vectors: np.ndarray,
    sources: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(targets, weights * values[sources], count) for values in vectors.T]
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The ``hashes`` of known subwords, in embedding order. Out-of-vocabulary subwords count as zero vectors."""

    subwords: SubwordConfig
    hashes: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        hash_to_index = np.full(2**self.subwords.bits, -1, np.int32)
        hash_to_index[self.hashes] = np.arange(len(self.hashes))
        return hash_to_index

    def bags(self, texts: pa.Array) -> Bags:
        """Vectorize texts using this vocabulary's subword indices, without truncation."""
        return build_bags(texts, self.subwords, self._numbers)


def build_bags(
    texts: pa.Array, subwords: SubwordConfig, hash_to_index: np.ndarray | None = None
) -> Bags:
    """Lowercase texts and vectorize them as bags of subwords, without truncation.

    Columns are subword hashes, remapped through ``hash_to_index`` if given; an index of -1 drops the subword.
    Subwords are extracted only once per distinct word.
    """
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    words = split_words(data, offsets, _IS_WORD_BYTE[data])
    word_ids, subword_ids = subwords.of(words.spellings)
    if hash_to_index is not None:
        subword_ids = hash_to_index[subword_ids]
        word_ids = word_ids[subword_ids >= 0]
        subword_ids = subword_ids[subword_ids >= 0]
    ends = np.cumsum(np.bincount(word_ids, minlength=len(words.spellings)))
    subwords_by_word = pa.LargeListArray.from_arrays(
        np.append(0, ends), subword_ids[np.argsort(word_ids, kind="stable")]
    )
    occurrences = subwords_by_word.take(words.numbers)
    pairs = (
        words.owners[occurrences.value_parent_indices().to_numpy()] << subwords.bits
        | occurrences.flatten().to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    rows, columns = np.divmod(pairs, 2**subwords.bits)
    return Bags(
        len(texts), rows, columns, counts / (np.diff(words.offsets)[rows] + BLANK_WORDS)
    )


@dataclass(frozen=True, eq=False)
class SubwordModel:
    """A classifier with one row of ``vectors`` per vocabulary subword, and softmax ``weights`` and ``biases``."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict class probabilities, with one row per text and one column per class."""
        return softmax(
            self.vocabulary.bags(texts).means(self.vectors) @ self.weights + self.biases
        )

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        arrays = {
            "hashes": self.vocabulary.hashes,
            "vectors": self.vectors,
            "weights": self.weights,
        }
        payload = {
            name: array.tolist()
            for name, array in (arrays | {"biases": self.biases}).items()
        }
        return json.dumps({"subwords": asdict(self.vocabulary.subwords), **payload})

    @classmethod
    def from_json(cls, json_str: str) -> "SubwordModel":
        """Deserialize a model from the output of ``to_json``."""
        model = json.loads(json_str)
        vocabulary = Vocabulary(
            SubwordConfig(**model["subwords"]), np.array(model["hashes"], np.int32)
        )
        vectors, weights, biases = (
            np.array(model[name]) for name in ("vectors", "weights", "biases")
        )
        return cls(vocabulary, vectors.reshape(-1, len(weights)), weights, biases)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: embedding ``dimensions``, number of Adam ``steps`` and weight ``decay``.

    Each step masks a ``dropout`` fraction of every text's subwords to simulate misspellings.
    """

    dimensions: int = 8
    steps: int = 500
    decay: float = 2e-8
    dropout: float = 0.2
    seed: int = 0


def loss_gradients(
    bags: Bags,
    labels: np.ndarray,
    vectors: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss with respect to the vectors, weights and biases.

    Both layers are linear, so the sparse matrix is applied to their product, which has only one column per class.
    """
    logit_grads = (
        softmax(bags.means(vectors @ weights) + biases) - np.eye(len(biases))[labels]
    ) / bags.texts
    subword_grads = bags.spread(logit_grads, len(vectors))
    return [
        subword_grads @ weights.T,
        vectors.T @ subword_grads,
        logit_grads.sum(axis=0),
    ]


def train(
    vocabulary: Vocabulary,
    importance: np.ndarray,
    bags: Bags,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer on texts with ``labels`` of 0 or 1.

    Only a few percent of words determine a label, and the rest would let the model overfit. Subwords with lower
    ``importance`` therefore get a lower learning rate and stronger weight decay. With an empty vocabulary, the
    model predicts the smoothed class priors.
    """
    dimensions, steps, decay, dropout, seed = astuple(config)
    vectors = np.zeros((len(vocabulary.hashes), dimensions))
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, (2 * dimensions) ** -0.5, (dimensions, 2))
    biases = np.log(np.bincount(labels, minlength=2) + 1.0)
    if len(vectors):
        learning_rates = (importance / importance.max())[:, None]
        optimizers = (
            _Adam(vectors, learning_rates, decay / learning_rates),
            _Adam(weights, 0.01, decay),
            _Adam(biases, 0.05, 0),
        )
        num_batches = min(len(bags.shares) // _ENTRIES_PER_STEP + 1, bags.texts)
        batches = [
            (bags.every(num_batches, start), labels[start::num_batches])
            for start in range(num_batches)
        ]
        for batch, batch_labels in islice(cycle(batches), steps):
            masked = replace(
                batch,
                shares=batch.shares
                * (rng.random(len(batch.shares), np.float32) >= dropout),
            )
            for optimizer, gradient in zip(
                optimizers,
                loss_gradients(masked, batch_labels, vectors, weights, biases),
            ):
                optimizer.step(gradient)
    return SubwordModel(vocabulary, vectors, weights, biases)


class _Adam:
    """Adam optimizer that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(
        self, params: np.ndarray, rate: np.ndarray | float, decay: np.ndarray | float
    ):
        self._values = params
        self._rate = rate
        self._decay = decay
        self._steps = self._mean = self._square = 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient + self._decay * self._values
        self._steps += 1
        self._mean += (gradient - self._mean) * 0.1 / (1 - 0.9**self._steps)
        self._square += (gradient**2 - self._square) * 0.01 / (1 - 0.99**self._steps)
        self._values -= self._rate * self._mean / (np.sqrt(self._square) + 1e-12)
