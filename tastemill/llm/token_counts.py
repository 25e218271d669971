"""Count tokens under a unigram model, using dynamic programming over a prefix trie.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of
a batch are therefore inserted into a trie, the Viterbi forward score is computed once per node,
and each pre-token's count is read from its terminal node. The trie is built and scored level by
level, vectorized across nodes. Very long pre-tokens would not share their deeper levels, so they
are scored individually with the same recurrence. Segmentations are never materialized.

``count_tokens`` returns per-document counts without a shuffle. ``count_pretokens`` returns counts
per distinct pre-token in the corpus, so computing totals scores each pre-token only once.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tastemill.functions.arrays import lengths_to_offsets, expand_ranges, to_numpy
from tastemill.llm.buffers import (
    SLICE_BYTES,
    to_binary_array,
    pretoken_bounds,
    iter_text_slices,
    segment_sums,
    to_utf8_buffer,
)
from tastemill.llm.corpus import repartition_small_corpus, text_or_empty

# A path's cost is packed into one integer: the negative log-probability (in units of 1 / SCALE) in the
# high bits and the token count in the low bits. Sums are exact, and ties go to the path with fewer tokens.
SCALE, COUNT_BITS = 1 << 20, 16
NO_PIECE_COST = 1 << 61
# Log-probability penalty for byte fallback, in nats, relative to the rarest piece.
BYTE_PENALTY = 10.0
# Pre-tokens longer than this many bytes are scored outside the trie, as their cost may overflow 64 bits.
MAX_TRIE_DEPTH = 4096
TOKEN_COUNTS_TYPE = pa.struct(
    {"n_pretokens": pa.int64(), "n_tokens": pa.int64(), "log_prob": pa.float64()}
)


@dataclass(frozen=True)
class Unigrams:
    """A vocabulary stored as a byte trie. ``edges`` holds sorted 256 * state + byte keys; edge i leads to state i + 1."""

    edges: np.ndarray
    costs: np.ndarray
    byte_cost: int

    @classmethod
    def of(cls, log_probs: Mapping[str, float]) -> "Unigrams":
        """Build a model from pieces and their log-probabilities. Pieces use literal spaces."""
        piece_costs = _cost(np.fromiter(log_probs.values(), np.float64))
        edges = []
        costs = [np.array([NO_PIECE_COST])]
        parent_offset = 0
        for level_edges, piece_indices, terminals in _trie_levels(
            pa.array(list(log_probs), pa.string())
        ):
            edges.append(level_edges + 256 * parent_offset)
            parent_offset += len(costs[-1])
            costs.append(np.full(len(level_edges), NO_PIECE_COST))
            costs[-1][terminals] = piece_costs[piece_indices]
        byte_cost = int(_cost(min(log_probs.values(), default=0) - BYTE_PENALTY))
        return cls(
            np.concatenate([*edges, [NO_PIECE_COST]]), np.concatenate(costs), byte_cost
        )

    @classmethod
    def read(cls, path: str) -> "Unigrams":
        return cls.of(load_piece_log_probs(path))


def load_piece_log_probs(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model and their log-probabilities.

    A BPE model stores only integer ranks. These are converted to probabilities using Zipf's law,
    so the resulting counts reflect a unigram model over the BPE pieces rather than the BPE merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores % 1 == 0).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(
        zip(
            (model.id_to_piece(piece_id).replace("▁", " ") for piece_id in ids),
            scores.tolist(),
            strict=True,
        )
    )


def count_tokens(docs: DataFrame, model: Unigrams) -> DataFrame:
    """Return doc_id, n_pretokens, n_tokens and log_prob for the most likely segmentation of each row's text.

    As in SentencePiece, a space is prepended to the text and out-of-vocabulary characters fall back to
    one token per byte. Null or empty text has no tokens. Counts depend only on the row's text, so
    null ids and duplicate rows are preserved. Other columns are ignored.
    """

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, 4 * SLICE_BYTES):
            pretokens, doc_offsets = _pretokenize(texts)
            encoded = pretokens.dictionary_encode()
            paths, codes = best_paths(encoded.dictionary, model), to_numpy(
                encoded.indices
            )
            surprisal, n_tokens = (
                segment_sums(values[codes], doc_offsets) for values in paths
            )
            yield pa.StructArray.from_arrays(
                [np.diff(doc_offsets), n_tokens, -surprisal / SCALE],
                TOKEN_COUNTS_TYPE.names,
            )

    counts = F.arrow_udf(count_batches, from_arrow_type(TOKEN_COUNTS_TYPE))(
        text_or_empty()
    )
    return (
        repartition_small_corpus(docs.select("doc_id", "text"))
        .select("doc_id", counts.alias("n"))
        .select("doc_id", "n.*")
    )


def count_pretokens(docs: DataFrame, model: Unigrams) -> DataFrame:
    """Return occurrences and n_tokens per distinct pretoken. Nulls and duplicates are handled as in ``count_tokens``.

    Occurrences are pre-aggregated within each task, so even the most frequent word shuffles only one
    row per task. Pre-tokens are then sorted so that those with a common prefix share a trie.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(
            (batch["text"] for batch in batches), 4 * SLICE_BYTES
        ):
            pretokens, occurrences = _pretokenize(texts)[0].value_counts().flatten()
            yield pa.record_batch(
                {"pretoken": pretokens.cast(pa.string()), "occurrences": occurrences}
            )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "n_tokens", best_paths(batch["pretoken"], model)[1]
            )

    schema = "pretoken STRING, occurrences LONG"
    partial_counts = repartition_small_corpus(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).mapInArrow(count_occurrences, schema)
    total_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.orderBy("pretoken").mapInArrow(
        add_token_counts, f"{schema}, n_tokens LONG"
    )


def best_paths(pretokens: pa.Array, model: Unigrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the best path's negative log-probability (times ``SCALE``) and token count for pre-tokens of any length."""
    data, bounds = to_utf8_buffer(pretokens)
    is_long = np.diff(bounds) > MAX_TRIE_DEPTH
    costs = np.zeros(len(pretokens), dtype=np.int64)
    costs[~is_long] = terminal_costs(pretokens.filter(~is_long), model)
    surprisals, n_tokens = np.divmod(costs, 1 << COUNT_BITS)
    if is_long.any():
        long_pretokens = (
            data[bounds[row] : bounds[row + 1]].tobytes()
            for row in np.flatnonzero(is_long)
        )
        surprisals[is_long], n_tokens[is_long] = zip(
            *_long_paths(long_pretokens, model)
        )
    return surprisals, n_tokens


def terminal_costs(pretokens: pa.Array, model: Unigrams) -> np.ndarray:
    """Return the best path cost for each pre-token of up to ``MAX_TRIE_DEPTH`` bytes.

    Each node tracks its forward score and its active matches. An active match is a partially matched
    piece, stored as a vocabulary trie state and the score at its start. Child nodes inherit these matches.
    """
    result = np.zeros(len(pretokens), dtype=np.int64)
    scores = states = entry_scores = np.zeros(1, dtype=np.int64)
    n_active = np.ones(1, dtype=np.int64)
    for level_edges, pretoken_indices, terminals in _trie_levels(pretokens):
        parents, symbols = np.divmod(level_edges, 256)
        inherited = expand_ranges(
            lengths_to_offsets(n_active)[parents], n_active[parents]
        )
        nodes = np.repeat(np.arange(len(level_edges)), n_active[parents])
        edge_keys = 256 * states[inherited] + symbols[nodes]
        edges = np.searchsorted(model.edges, edge_keys)
        has_edge = model.edges[edges] == edge_keys
        nodes = nodes[has_edge]
        states = edges[has_edge] + 1
        entry_scores = entry_scores[inherited[has_edge]]

        scores = scores[parents] + model.byte_cost
        np.minimum.at(scores, nodes, entry_scores + model.costs[states])
        result[pretoken_indices] = scores[terminals]

        n_active = np.bincount(nodes, minlength=len(level_edges))
        ends = np.cumsum(n_active)
        states = np.insert(states, ends, 0)
        entry_scores = np.insert(entry_scores, ends, scores)
        n_active = n_active + 1
    return result


def _long_paths(
    pretokens: Iterator[bytes], model: Unigrams
) -> Iterator[tuple[int, int]]:
    """Apply the ``terminal_costs`` recurrence to one pre-token at a time, using Python integers to avoid overflow."""
    unit = 1 << 32

    def widen_cost(cost: int) -> int:
        return (cost >> COUNT_BITS) * unit + 1

    next_state = dict(zip(model.edges.tolist(), count(1))).get
    costs = [
        None if cost == NO_PIECE_COST else widen_cost(cost)
        for cost in model.costs.tolist()
    ]
    byte_cost = widen_cost(model.byte_cost)
    for pretoken in pretokens:
        score, matches = 0, []
        for byte in pretoken:
            matches.append((0, score))
            inherited, matches = matches, []
            score += byte_cost
            for state, entry_score in inherited:
                if state := next_state(256 * state + byte):
                    matches.append((state, entry_score))
                    if (
                        cost := costs[state]
                    ) is not None and entry_score + cost < score:
                        score = entry_score + cost
        yield divmod(score, unit)


def _trie_levels(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's sorted edges (256 * parent + byte), the indices of words ending there, and their terminal nodes."""
    data, bounds = to_utf8_buffer(words)
    lengths = np.diff(bounds)
    remaining = np.flatnonzero(lengths)
    nodes = np.zeros(len(remaining), dtype=np.int64)
    for depth in count():
        if not len(remaining):
            return
        level_edges, nodes = np.unique(
            256 * nodes + data[bounds[remaining] + depth], return_inverse=True
        )
        is_terminal = lengths[remaining] == depth + 1
        yield level_edges, remaining[is_terminal], nodes[is_terminal]
        remaining = remaining[~is_terminal]
        nodes = nodes[~is_terminal]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens and return it with the per-text offsets."""
    data, text_bounds = to_utf8_buffer(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    bounds = pretoken_bounds(data, text_bounds)
    return to_binary_array(data, bounds), np.searchsorted(bounds, text_bounds)


def _cost(log_probs: np.ndarray | float) -> np.ndarray:
    return (np.rint(-SCALE * np.asarray(log_probs)).astype(np.int64) << COUNT_BITS) + 1
