import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from flightops.llm.stages import default_model_file
from flightops.llm.tokenization import SPACE_MARK, Tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(default_model_file())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(default_model_file()))


def make_ambiguous_texts(processor):
    """Build texts with ambiguous segmentations: concatenated vocabulary pieces, and repeated patterns with tied merges."""
    rng = random.Random(1)
    pieces = [
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        for piece_id in range(259, len(processor))
    ]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 3_000, len(pieces)])], k=30))
        for _ in range(600)
    ]
    texts += [
        pattern * count + "x"
        for pattern in [" ", "a", "=", "ab", "-", "\n", ". "]
        for count in range(1, 40)
    ]
    texts += ["a" * 300_001, " " * 999, "".join(rng.choices("acgt", k=5_000))]
    return [
        *texts,
        "<s> <unk> <0x41>",
        f"a{SPACE_MARK}b",
        "\ufeff\U0010ffff e\u0301",
        "the" * 3_000,
    ]


def write_modified_model(tmp_path, modify):
    model = ModelProto.FromString(default_model_file().read_bytes())
    modify(model)
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "changed.model")


def test_encode_matches_sentencepiece_and_round_trips(spark, tokenizer, library):
    input_rows = [*enumerate(make_ambiguous_texts(library)), *EDGE_CASE_ROWS]
    rows = tokenizer.encode(
        add_conflicting_columns(documents(spark, input_rows)), check=True
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], input_rows)
    assert [
        row.text for row in rows if row.tokens != library.encode(row.text or "")
    ] == []
    assert [row.text for row in rows if not row.round_trip] == [f"a{SPACE_MARK}b"]
    assert_conflicting_columns_preserved(rows)


def test_unigram_model_finds_optimal_segmentation(spark, library, tmp_path):
    def convert_to_unigram(model):
        model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(2)
        for piece in model.pieces[259:]:
            piece.score = -rng.randrange(200, 900) / 64

    model_path = write_modified_model(tmp_path, convert_to_unigram)
    reference = SentencePieceProcessor(model_file=model_path)
    # SentencePiece sums scores in single precision, which is exact only for the shorter texts.
    texts = [text for text in make_ambiguous_texts(library) if len(text) < 10_000]
    for row in (
        Tokenizer.load(model_path).encode(documents(spark, enumerate(texts))).collect()
    ):
        reference_ids = reference.encode(row.text)
        assert reference.decode(row.tokens) == reference.decode(reference_ids)
        assert sum(map(reference.get_score, row.tokens)) == sum(
            map(reference.get_score, reference_ids)
        )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(3)
    id_sequences = [
        [
            rng.randrange(rng.choice([131, len(library)]))
            for _ in range(rng.randrange(6))
        ]
        for _ in range(500)
    ]
    expected = [
        (ids, library.decode(ids)) for ids in [*id_sequences, [1, 272, 2], [258]]
    ]
    expected += [(None, ""), ([None, -1, 10**6], library.decode([0, 0, 0]))]
    assert_same_rows(
        tokenizer.decode(
            table(spark, "tokens array<int>", [row[:1] for row in expected])
        ),
        expected,
    )


def with_nfkc(model):
    normalizer_proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_proto.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = True


def without_byte_fallback(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]


def without_leading_space(model):
    model.normalizer_spec.add_dummy_prefix = False


def with_reserved_pieces(model):
    for piece in ["<Mask>", "<Mask>ed", f"{SPACE_MARK}[sep]", "aba|", "🛫"]:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)


MODEL_VARIANTS = [
    with_nfkc,
    without_byte_fallback,
    without_leading_space,
    with_reserved_pieces,
]


def with_all_of_them(model):
    for modify in MODEL_VARIANTS:
        modify(model)


@pytest.mark.parametrize("change", [*MODEL_VARIANTS, with_all_of_them])
def test_encode_and_decode_match_sentencepiece_for_model_variants(
    spark, library, tmp_path, change
):
    model_path = write_modified_model(tmp_path, change)
    spark_tokenizer = Tokenizer.load(model_path)
    reference = SentencePieceProcessor(model_file=model_path)
    texts = [
        None,
        "",
        "  ",
        " Ｆｕｌｌ  ﬁ ①\t",
        "𓀀𓀁",
        "𓀂 x𓀀",
        "<Ma",
        "sk>",
        "a<Mask>ed<Mask>🛫 [sep]ababa|",
    ]
    texts += make_ambiguous_texts(library)[:700:5]
    encoded_df = spark_tokenizer.encode(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, ids := reference.encode(text or ""), reference.decode(ids))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        spark_tokenizer.decode(encoded_df).select("doc_id", "tokens", "text"), expected
    )


def test_rejects_unsupported_model(tmp_path):
    model_path = write_modified_model(
        tmp_path,
        lambda model: setattr(model.trainer_spec, "treat_whitespace_as_suffix", True),
    )
    with pytest.raises(ValueError, match="mark spaces at the start of words"):
        Tokenizer.load(model_path)


def test_handles_empty_input_and_null_text(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
    assert_same_rows(
        tokenizer.decode(tokenizer.encode(documents(spark, [(1, None)]))), [(1, "", [])]
    )
