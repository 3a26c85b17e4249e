"""N-best SentencePiece encoding of whole texts, and decoding.

A segmentation's score is the sum of its pieces' log probabilities. For a unigram model this matches
the model's own ranking. A BPE model only has merge ranks, which are converted using Zipf's law; its
best path is a valid, short encoding, but may differ from the result of greedy merging.
"""

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from switchtally.llm.batches import (
    CachedBroadcast,
    to_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_object_array,
)
from switchtally.llm.piece_lattice import (
    NO_PATH,
    SCORE_UNIT,
    SPACE_MARKER,
    Lattices,
    Vocabulary,
)

_ENCODED_SCHEMA = (
    "n_pieces long, ids array<int>, score double, round_trip boolean, "
    "alternatives array<struct<score: double, changes: array<struct<at: int, dropped: int, ids: array<int>>>>>"
)
_DECODE_BATCH_ROWS = 256


class PieceCodec:
    """Encodes and decodes batches of texts using a SentencePiece ``.model`` file."""

    def __init__(self, model_file: str):
        self._model = SentencePieceProcessor(model_file=model_file)
        self.vocabulary = Vocabulary(self._model)
        self._surfaces = pa.array(
            map(self._surface, range(self.vocabulary.size)), pa.large_binary()
        )
        self._prefix = (
            b" " if self._model.normalize("a").startswith(SPACE_MARKER) else b""
        )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to UTF-8 bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.vocabulary.size),
            flat_ids,
            self._model.unk_id(),
        )
        data, piece_offsets = to_byte_buffer(self._surfaces.take(valid_ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().removeprefix(self._prefix)
            for start, end in pairwise(text_offsets)
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.binary()), None)

    def encode(self, texts: pa.Array, n_best: int) -> tuple:
        """Encode a batch of texts into the output columns of ``encode_pieces``."""
        normalized = [
            self._model.normalize(text).replace(SPACE_MARKER, " ")
            for text in to_object_array(texts)
        ]
        units, text_offsets = self.vocabulary.units(
            pa.array(normalized, pa.large_string())
        )
        lattices = Lattices(self.vocabulary, units.dictionary)
        unit_codes = units.indices.to_numpy()
        best = lattices.best_ids()
        ids_per_unit = best.take(unit_codes)
        unit_offsets = ids_per_unit.offsets.to_numpy()
        n_pieces = np.diff(unit_offsets[text_offsets])
        ids = to_list_array(ids_per_unit.values, n_pieces)
        scores = np.diff(lengths_to_offsets(lattices.scores[unit_codes])[text_offsets])

        combiner = _NBestCombiner(lattices, best, n_best - 1)
        alternatives = [
            combiner.of_text(
                unit_codes[start:end],
                unit_offsets[start:end] - unit_offsets[start],
                score,
            )
            for (start, end), score in zip(pairwise(text_offsets), scores.tolist())
        ]
        round_trip = pc.equal(self.decode(ids), texts.cast(pa.binary()))
        return n_pieces, ids, scores * SCORE_UNIT, round_trip, alternatives


class _NBestCombiner:
    """Combines per-unit lattice paths into the next-best segmentations of whole texts."""

    def __init__(self, lattices: Lattices, best: pa.ListArray, n_alternatives: int):
        self._lattices = lattices
        self._best = best
        self._wanted = n_alternatives
        self._detours: dict[int, list] = {}

    def _of_unit(self, unit: int) -> list[tuple[int, int, list[int]]]:
        if unit not in self._detours:
            best_ids = self._best[unit].as_py()
            alternatives = (
                (loss, len(best_ids), ids)
                for loss, ids in self._lattices.paths(unit)
                if ids != best_ids
            )
            self._detours[unit] = list(islice(alternatives, self._wanted))
        return self._detours[unit]

    def of_text(
        self, units: np.ndarray, unit_offsets: np.ndarray, best_score: int
    ) -> list[tuple[float, list]]:
        """Return a text's alternative segmentations as (score, changes) pairs.

        Only the units with the lowest regret (score gap to their second-best path) need to be
        considered: changing any one of them beats changing any other unit.
        """
        regrets, paths = self._lattices.regrets[units], [(0, [])]
        for _ in range(min(self._wanted, np.count_nonzero(regrets < NO_PATH))):
            index = regrets.argmin()
            regrets[index] = NO_PATH
            paths += [
                (
                    loss + unit_loss,
                    [*changes, (int(unit_offsets[index]), n_dropped, ids)],
                )
                for unit_loss, n_dropped, ids in self._of_unit(int(units[index]))
                for loss, changes in paths
            ]
            paths = sorted(paths)[: self._wanted + 1]
        return [
            ((best_score - loss) * SCORE_UNIT, sorted(changes))
            for loss, changes in paths[1:]
        ]


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Return the ``n_best`` segmentations of each row's text, preserving row order and without a shuffle.

    ``ids``, ``n_pieces`` and ``score`` (natural log) describe the best segmentation. ``alternatives`` holds
    up to ``n_best - 1`` others, stored as edits to the best; see ``nth_segmentation``. Ties are broken
    deterministically. A null or empty text has no pieces and no alternatives.

    ``round_trip`` is true if decoding ``ids`` reproduces the text. It is false only where the model is
    lossy: in its normalizer, which treats U+2581 as a space, or because it has no byte fallback.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    codec = CachedBroadcast(docs.sparkSession, PieceCodec(model_file))
    return map_texts(
        docs, lambda texts: codec.value.encode(texts, n_best), _ENCODED_SCHEMA
    )


def nth_segmentation(rank: int) -> Column:
    """Return the ids of segmentation ``rank`` (0 is best) in an ``encode_pieces`` row, or null if absent."""

    def apply_change(ids: Column, change: Column) -> Column:
        suffix = F.slice(ids, change["at"] + change["dropped"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, change["at"]), change["ids"], suffix)

    if rank == 0:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["changes"]), "ids", apply_change
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of piece ids to text. A null array returns null.

    Control ids decode to an empty string, null and out-of-range ids to the model's unknown marker,
    and invalid UTF-8 bytes to U+FFFD.
    """
    codec = PieceCodec(model_file)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                codec.decode(id_lists.slice(start, _DECODE_BATCH_ROWS))
                for start in batch_starts
            ]
        )

    return F.make_valid_utf8(decode(ids).cast("string"))
