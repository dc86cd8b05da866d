"""SentencePiece encoding and decoding, with long texts distributed across tasks by a max-plus scan.

A long text is split into chunks at fixed offsets. The state at a split point is the piece that covers it. Each chunk
yields a transfer matrix that scores every path from an entry state to an exit state. The matrices are multiplied in
the (max, +) semiring by tree reduction, and the best states are recovered by backtracking down the tree. Each chunk
is then encoded between its two selected states.

A matrix element is finite if the model's own encoding of the text between two states begins and ends with those two
pieces. For a unigram model the best product is the Viterbi path. For a BPE model only one path is finite, because a
sequence is the encoding of its text if and only if all its overlapping spans are. In both cases the ids match those
from encoding the whole text in a single call.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    flatten,
    length,
    sort_array,
    struct,
)

from rillworks.arguments import require_integer
from rillworks.llm.arrays import to_list_array
from rillworks.llm.blocks import Columns, map_blocks, map_groups
from rillworks.llm.tables import (
    ROW_KEY_SCHEMA,
    CheckpointStore,
    select_id_and_text,
    repeat_rows,
    row_key,
)
from rillworks.llm.vocabularies import Vocabulary, piece_processor

CHUNK_CHARS = 2**15

# Appending this protobuf message to a serialised model disables add_dummy_prefix and remove_extra_whitespaces.
_NO_NORMALISATION_SPEC = b"\x1a\x04\x18\x00\x20\x00"

# No piece contains this character, so the text on either side of it is segmented independently.
_SENTINEL = "\0"

_CHUNK_KEY_SCHEMA = f"{ROW_KEY_SCHEMA}, chunk_no int"

# The piece covering a split point, as (start, end) offsets from that point. Both ends of a text use the empty piece.
State = tuple[int, int]
# A sparse max-plus matrix that stores only finite elements.
Matrix = dict[tuple[State, State], float]

_BOUNDARY_STATE: State = (0, 0)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return doc_id, token_ids and text_hash (the text's ``xxhash64``) for each (doc_id, text) row.

    Token ids match SentencePiece's output, without BOS and EOS tokens. Null and empty texts have no tokens. Texts over
    ``chunk_chars`` code points use the distributed scan; a shorter text is a single chunk with known entry and exit
    states, and is encoded without a shuffle. Duplicate rows are preserved, document ids may be null or non-unique, and
    empty input returns no rows. The model must use byte fallback for unknown characters.
    """
    if vocabulary.library != "sentencepiece":
        raise ValueError("pieces need a SentencePiece model")
    require_integer(
        "chunk_chars", chunk_chars, 2 * _get_lattice(vocabulary.content.value).reach
    )
    texts = select_id_and_text(documents).select(row_key().alias("row_key"), "text")

    def encode_block(block: pa.RecordBatch) -> Columns:
        processor = piece_processor(vocabulary.content.value)
        return block["row_key"], _id_lists(
            [processor.encode_as_numpy(text) for text in block["text"].to_pylist()]
        )

    is_long = length("text") > chunk_chars
    encoded_short = map_blocks(
        texts.filter(~is_long), encode_block, f"{ROW_KEY_SCHEMA}, token_ids array<int>"
    )
    encoded_long = _encode_by_scan(texts.filter(is_long), vocabulary, chunk_chars)
    return encoded_short.union(encoded_long).select(
        "row_key.doc_id", "token_ids", "row_key.text_hash"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string, and null ids within a list are skipped. Decoding restores the
    original text up to the model's normalisation; in particular, a literal U+2581 is decoded as a space.
    """
    without_text = encoded.drop("text")

    def decode_block(block: pa.RecordBatch) -> Columns:
        processor = piece_processor(vocabulary.content.value)
        id_lists = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
            for ids in block["token_ids"]
        )
        return *block.columns, [
            processor.decode(ids) if ids else "" for ids in id_lists
        ]

    return map_blocks(
        without_text,
        decode_block,
        f"{without_text.schema.toNullable().toDDL()}, text string",
    )


def _encode_by_scan(
    long_texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    schema = f"{_CHUNK_KEY_SCHEMA}, window string, start int, end int"
    raw_chunks = map_blocks(
        long_texts, partial(_split_into_chunks, vocabulary, chunk_chars), schema
    )
    with CheckpointStore(long_texts.sparkSession) as checkpoints:
        # The groupBy both distributes a text's chunks across tasks and deduplicates repeated rows.
        chunks = checkpoints.keep(
            raw_chunks.groupBy(*raw_chunks.columns).agg(count("*").alias("copies"))
        )
    entries = map_blocks(
        chunks,
        partial(_transfer_entries, vocabulary),
        f"{_CHUNK_KEY_SCHEMA}, entry array<int>, exit array<int>, score double",
    )
    states = map_groups(
        entries,
        ["row_key"],
        _select_best_states,
        f"{_CHUNK_KEY_SCHEMA}, entry array<int>, exit array<int>",
    )
    encoded_chunks = map_blocks(
        chunks.join(states, ["row_key", "chunk_no"]),
        partial(_backtrack_chunks, vocabulary),
        f"{_CHUNK_KEY_SCHEMA}, copies bigint, ids array<int>",
    )
    ordered_ids = sort_array(collect_list(struct("chunk_no", "ids")))["ids"]
    return repeat_rows(
        encoded_chunks.groupBy("row_key", "copies").agg(
            flatten(ordered_ids).alias("token_ids")
        ),
        "copies",
    )


class _Lattice:
    """The segmentation lattice that a model's pieces define over normalised text."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = piece_processor(model + _NO_NORMALISATION_SPEC)
        ids = range(processor.vocab_size())
        if not any(map(processor.is_byte, ids)):
            raise ValueError("the model must fall back to bytes")
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        regular_pieces = {
            i: processor.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self.pieces = set(regular_pieces.values())
        self.neighbours = {pair for piece in self.pieces for pair in pairwise(piece)}
        self.widths = [
            len(regular_pieces[i]) if i in regular_pieces else 1 for i in ids
        ]
        self.scores = np.array([processor.get_score(i) for i in ids])
        self.reach = max(self.widths)

    def transfer(self, window: str, start: int, end: int) -> Matrix:
        """Compute the transfer matrix of window[start:end], up to a constant. Scores exclude the exit piece."""
        entry_states = self._states(window, start)
        exit_states = self._states(window, end)
        # A fence is a position that no piece can span, so all paths agree between the first and last fence.
        interior = range(start + self.reach, end - self.reach)
        first = next(
            (position for position in interior if self._is_fence(window, position)),
            None,
        )
        if first is not None:
            last = next(
                position
                for position in reversed(interior)
                if self._is_fence(window, position)
            )
            window, end = window[:first] + _SENTINEL + window[last:], end - (
                last - first
            ) + len(_SENTINEL)

        matrix = {}
        for start_offset in {state[0] for state in entry_states}:
            for end_offset in {state[1] for state in exit_states}:
                ids = self.processor.encode_as_numpy(
                    window[start + start_offset : end + end_offset]
                )
                entry_state = (
                    _BOUNDARY_STATE
                    if _BOUNDARY_STATE in entry_states
                    else (start_offset, start_offset + self.widths[ids[0]])
                )
                exit_state = (
                    _BOUNDARY_STATE
                    if _BOUNDARY_STATE in exit_states
                    else (end_offset - self.widths[ids[-1]], end_offset)
                )
                if entry_state in entry_states and exit_state in exit_states:
                    matrix[entry_state, exit_state] = self.scores[
                        ids if exit_state == _BOUNDARY_STATE else ids[:-1]
                    ].sum()
        return matrix

    def _is_fence(self, window: str, position: int) -> bool:
        return (window[position - 1], window[position]) not in self.neighbours

    def _states(self, window: str, split_point: int) -> set[State]:
        if split_point in (0, len(window)):
            return {_BOUNDARY_STATE}
        return {(0, 1)} | {
            (start - split_point, end - split_point)
            for start in range(max(split_point - self.reach + 1, 0), split_point + 1)
            for end in range(split_point + 1, min(start + self.reach, len(window)) + 1)
            if window[start:end] in self.pieces
        }


@lru_cache(maxsize=2)
def _get_lattice(model: bytes) -> _Lattice:
    return _Lattice(model)


def max_plus(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product: the best score for each entry and exit state. The product is associative."""
    product: Matrix = {}
    for (left_entry, left_exit), left_score in left.items():
        for (right_entry, right_exit), right_score in right.items():
            if right_entry == left_exit:
                product[left_entry, right_exit] = max(
                    product.get((left_entry, right_exit), -np.inf),
                    left_score + right_score,
                )
    return product


def best_states(matrices: list[Matrix]) -> list[tuple[State, State]]:
    """Return each matrix's (entry, exit) states on the best path through the whole text."""
    if len(matrices) == 1:
        return [(_BOUNDARY_STATE, _BOUNDARY_STATE)]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    parent_states = best_states(
        [max_plus(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    path = []
    for (left, right), (first, last) in zip(pairs, parent_states, strict=False):
        _, middle = max(
            (score + right[via, last], via)
            for (source, via), score in left.items()
            if source == first and (via, last) in right
        )
        path += [(first, middle), (middle, last)]
    return path + parent_states[len(pairs) :]


def _split_into_chunks(
    vocabulary: Vocabulary, chunk_chars: int, block: pa.RecordBatch
) -> Columns:
    """Split normalised texts into chunks, each in a window wide enough for any piece covering its split points."""
    model = vocabulary.content.value
    max_piece_length = _get_lattice(model).reach
    rows = []
    for row in block.to_pylist():
        text = piece_processor(model).normalize(row["text"])
        for chunk_no, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
            window_start = max(start - max_piece_length, 0)
            end = min(start + chunk_chars, len(text))
            rows.append(
                (
                    row["row_key"],
                    chunk_no,
                    text[window_start : end + max_piece_length],
                    start - window_start,
                    end - window_start,
                )
            )
    return list(zip(*rows, strict=True))


def _transfer_entries(vocabulary: Vocabulary, block: pa.RecordBatch) -> Columns:
    lattice = _get_lattice(vocabulary.content.value)
    rows = [
        (chunk["row_key"], chunk["chunk_no"], entry_state, exit_state, score)
        for chunk in block.to_pylist()
        for (entry_state, exit_state), score in lattice.transfer(
            chunk["window"], chunk["start"], chunk["end"]
        ).items()
    ]
    return list(zip(*rows, strict=True))


def _select_best_states(entries: pa.Table) -> Columns:
    """Run the scan over one text's matrices. This needs only a few elements per chunk, not the text itself."""
    matrices: list[Matrix] = [
        {} for _ in range(entries["chunk_no"].to_numpy().max() + 1)
    ]
    for row in entries.drop_columns("row_key").to_pylist():
        matrices[row["chunk_no"]][tuple(row["entry"]), tuple(row["exit"])] = row[
            "score"
        ]
    state_columns = zip(*best_states(matrices), strict=True)
    return (
        [entries["row_key"][0].as_py()] * len(matrices),
        range(len(matrices)),
        *state_columns,
    )


def _backtrack_chunks(vocabulary: Vocabulary, block: pa.RecordBatch) -> Columns:
    processor = _get_lattice(vocabulary.content.value).processor
    spans = (
        chunk["window"][
            chunk["start"] + chunk["entry"][0] : chunk["end"] + chunk["exit"][0]
        ]
        for chunk in block.to_pylist()
    )
    ids = _id_lists([processor.encode_as_numpy(span) for span in spans])
    return block["row_key"], block["chunk_no"], block["copies"], ids


def _id_lists(id_arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(id_arrays), [len(ids) for ids in id_arrays])
