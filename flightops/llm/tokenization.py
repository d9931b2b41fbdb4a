"""SentencePiece encoding and decoding with a given model, unigram or byte-pair.

Texts are normalised as the model asks, and cut into words wherever no piece could span the cut. Each distinct word
of a chunk is segmented once, by ``viterbi``. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from flightops.llm import arrays
from flightops.llm.frames import map_texts, expand_struct
from flightops.llm.viterbi import NO_PIECE, Segmenter

# How a model file writes a space.
SPACE_MARK = "▁"

_CHUNK_BYTES = 4 << 20
_CHUNK_TOKENS = 2 << 20


def _validate_model(model: model_format.ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unused = any(entry.type == entry.UNUSED for entry in model.pieces)
    needs = {
        "be a unigram or byte-pair model": trainer.model_type
        in (trainer.UNIGRAM, trainer.BPE),
        "mark spaces at the start of words": normalizer.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "have no merges into unused pieces": not (
            unused and trainer.model_type == trainer.BPE
        ),
        "have no rules that rewrite decoded text": not model.denormalizer_spec.precompiled_charsmap,
    }
    if unmet := [need for need, met in needs.items() if not met]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


@dataclass(frozen=True)
class Normalizer:
    """What a model does to a text before it is segmented.

    Many models only put a space in front. Others have ``rules``, such as NFKC, which their file holds in a compiled
    form that the sentencepiece library applies.
    """

    leading_space: bool
    rules: Callable[[list[str]], list[str]] | None

    @classmethod
    def of(cls, model: model_format.ModelProto) -> Normalizer:
        spec = model.normalizer_spec
        if not (spec.precompiled_charsmap or spec.remove_extra_whitespaces):
            return cls(spec.add_dummy_prefix, None)
        return cls(
            spec.add_dummy_prefix,
            SentencePieceProcessor(model_proto=model.SerializeToString()).Normalize,
        )

    def to_bytes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The normalised texts end to end, with plain spaces, and their offsets. An empty text stays empty."""
        if self.rules:
            texts = pa.array(self.rules(texts.to_pylist()), pa.string())
        data, offsets = arrays.to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        if self.rules or not self.leading_space:
            return data, offsets
        filled = np.diff(offsets) > 0
        return np.insert(
            data, offsets[:-1][filled], ord(" ")
        ), offsets + arrays.lengths_to_offsets(filled)


@dataclass(frozen=True)
class UserDefinedPieces:
    """A model's user-defined pieces, such as ``<mask>``. Each is a word of its own and is never segmented."""

    ids: dict[str, int]

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where they stand in the bytes of each text: the leftmost first, and there the longest."""
        if self.ids:
            pattern = re.compile(
                "|".join(
                    map(re.escape, sorted(self.ids, key=len, reverse=True))
                ).encode()
            )
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data.data, start, end)
                )

    def overrule(self, words: pa.Array, segmented: pa.Array) -> pa.Array:
        """``segmented``, the ids of each word, with just its own id for a reserved word."""
        own = pa.array(
            [*([number] for number in self.ids.values()), None], segmented.type
        )
        return pc.coalesce(
            own.take(
                arrays.lookup_indices(words, pa.array(list(self.ids), pa.string()))
            ),
            segmented,
        )


@dataclass(frozen=True)
class Tokenizer:
    """``spellings`` holds the bytes of each id, and ``joinable`` the byte pairs that no word may end between.

    ``byte_ids`` has the unknown id for every byte if the model does not fall back on bytes.
    """

    normalizer: Normalizer
    reserved: UserDefinedPieces
    segmenter: Segmenter
    spellings: pa.Array
    starts_word: np.ndarray
    byte_ids: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, model_file: str | Path) -> Tokenizer:
        """Read a model file. Only the submitting machine needs it."""
        model = model_format.ModelProto.FromString(Path(model_file).read_bytes())
        _validate_model(model)
        trainer = model.trainer_spec
        ids = {}
        reserved = {}
        spellings = []
        byte_ids = np.full(256, trainer.unk_id, np.int32)
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for number, entry in enumerate(model.pieces):
            piece = entry.piece.replace(SPACE_MARK, " ")
            spelling = (
                {entry.UNKNOWN: trainer.unk_surface, entry.CONTROL: ""}
                .get(entry.type, piece)
                .encode()
            )
            if entry.type == entry.BYTE:
                spelling = bytes.fromhex(piece[3:5])
                byte_ids[spelling[0]] = number
            elif entry.type == entry.USER_DEFINED:
                reserved[piece] = number
            elif entry.type == entry.NORMAL:
                ids[piece] = number
                for pair in zip(spelling, spelling[1:]):
                    joinable[pair] = True
            spellings.append(spelling)
        scores = np.array([entry.score for entry in model.pieces])
        return cls(
            normalizer=Normalizer.of(model),
            reserved=UserDefinedPieces(reserved),
            segmenter=Segmenter.of(
                ids, scores, trainer.unk_id, by_merges=trainer.model_type == trainer.BPE
            ),
            spellings=pa.array(spellings, pa.binary()),
            starts_word=np.array(
                [entry.piece.startswith(SPACE_MARK) for entry in model.pieces]
            ),
            byte_ids=byte_ids,
            joinable=joinable.ravel(),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of the normalised texts, and the offsets of each text's."""
        data, offsets = self.normalizer.to_bytes(texts)
        cuts = np.ones(len(data) + 1, bool)
        cuts[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, end in self.reserved.spans(data, offsets):
            cuts[start:end] = False
            cuts[[start, end]] = True
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        return arrays.from_bytes(data, bounds), np.searchsorted(bounds, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word. A character without a piece becomes the ids of its bytes."""
        data, offsets = arrays.to_bytes(words)
        leads = data >> 6 != 2
        characters_before = arrays.lengths_to_offsets(leads)
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        pieces = self.segmenter.segment(characters, characters_before[offsets])[
            characters_before[1:] - 1
        ]
        ids = np.where(
            pieces == self.segmenter.unknown,
            self.byte_ids[data],
            np.where(leads, pieces, NO_PIECE),
        )
        segmented = arrays.to_list_array(
            ids[ids != NO_PIECE], arrays.lengths_to_offsets(ids != NO_PIECE)[offsets]
        )
        return self.reserved.overrule(words, segmented)

    def _encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, with one unknown id for a run of them."""
        words, word_offsets = self._words(texts)
        coded = words.dictionary_encode()
        per_word = self._encode_words(coded.dictionary).take(coded.indices)
        ids = per_word.values.to_numpy()
        offsets = per_word.offsets.to_numpy()[word_offsets]
        unknown = np.flatnonzero(ids == self.segmenter.unknown)
        surplus = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], offsets)
        return arrays.to_list_array(
            np.delete(ids, surplus), offsets - np.searchsorted(surplus, offsets)
        )

    def _decode(self, tokens: pa.Array) -> pa.Array:
        ids = pc.fill_null(tokens.flatten(), -1).to_numpy()
        offsets = arrays.lengths_to_offsets(_lengths(tokens))
        ids = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, self.segmenter.unknown
        )
        data, ends = arrays.to_bytes(self.spellings.take(ids))
        starts = ends[offsets[:-1]]
        stops = ends[offsets[1:]]
        if self.normalizer.leading_space:
            filled = starts < stops
            starts[filled] += self.starts_word[
                ids[np.searchsorted(ends, starts[filled], "right") - 1]
            ]
        texts = [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip(starts, stops)
        ]
        return pa.array(texts, pa.string())

    def _encode_checked(self, texts: pa.Array) -> pa.Array:
        tokens = self._encode(texts)
        return arrays.to_struct_array(
            tokens=tokens, round_trip=pc.equal(self._decode(tokens), texts)
        )

    def encode(self, docs: DataFrame, check: bool = False) -> DataFrame:
        """Add ``tokens``, the ids of ``text``, and with ``check`` also ``round_trip``: whether they decode to it.

        No start or end id is added, and a null or empty text has no tokens. Rows are encoded one by one, whatever
        their ids. A text comes back exactly unless the model's rules change it, it has a character that the model
        cannot spell, or it has ``SPACE_MARK``, which the format reads as a space.
        """
        if not check:
            return docs.withColumn(
                "tokens", map_texts(self._encode, "array<int>", _CHUNK_BYTES)
            )
        checked = map_texts(
            self._encode_checked,
            "struct<tokens: array<int>, round_trip: boolean>",
            _CHUNK_BYTES,
        )
        return expand_struct(docs, checked)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add the ``text`` that ``tokens`` spell.

        A null list is empty. Control ids spell nothing, a null or foreign id spells the model's unknown mark,
        and bytes that are not UTF-8 become U+FFFD.
        """

        def spell(tokens: pa.Array) -> pa.Array:
            chunks = arrays.chunk_slices(_lengths(tokens), _CHUNK_TOKENS)
            return pa.concat_arrays([self._decode(tokens[rows]) for rows in chunks])

        return encoded.withColumn("text", F.arrow_udf(spell, "string")("tokens"))


def _lengths(tokens: pa.Array) -> np.ndarray:
    return pc.fill_null(tokens.value_lengths(), 0).to_numpy()
