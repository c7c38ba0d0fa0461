"""Convert a SentencePiece model to a ``tokenizers`` pipeline."""

from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The marker that represents a space in a piece.
METASPACE = "▁"

_Piece = ModelProto.SentencePiece


def rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, metaspace marker, unigram scores or merges, and byte fallback."""
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "only models that mark a space at the start of a piece are supported"
        )
    builders = {
        TrainerSpec.UNIGRAM: _build_unigram_model,
        TrainerSpec.BPE: _build_bpe_model,
    }
    if model.trainer_spec.model_type not in builders:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(builders[model.trainer_spec.model_type](model))
    tokenizer.normalizer = _build_normaliser(model.normalizer_spec)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        METASPACE, prepend_scheme="never", split=False
    )
    steps = [
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Metaspace(METASPACE, prepend_scheme="never"),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*steps, decoders.Strip(" ", int(model.normalizer_spec.add_dummy_prefix), 0)]
    )
    return tokenizer


def piece_byte_lengths(model: ModelProto) -> list[int]:
    """Return the decoded byte length of each piece, indexed by token id."""
    return [
        (
            1
            if piece.type == _Piece.BYTE
            else len(piece.piece.replace(METASPACE, " ").encode())
        )
        for piece in model.pieces
    ]


def control_ids(model: ModelProto) -> list[int]:
    """Return the ids of control tokens, such as EOS, which decode to no text."""
    return [
        index
        for index, piece in enumerate(model.pieces)
        if piece.type == _Piece.CONTROL
    ]


def encodes_word_by_word(model: ModelProto) -> bool:
    """Return whether the model is lossless and tokenizes each word independently of its context."""
    spec = model.normalizer_spec
    is_lossless = model.trainer_spec.byte_fallback and not (
        spec.precompiled_charsmap or spec.remove_extra_whitespaces
    )
    spans_words = any(
        METASPACE in piece.piece.lstrip(METASPACE) for piece in model.pieces
    )
    return is_lossless and spec.add_dummy_prefix and not spans_words


def _build_normaliser(spec: NormalizerSpec) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(spec.precompiled_charsmap)]
        if spec.precompiled_charsmap
        else []
    )
    if spec.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {METASPACE}]+\z|(?<= ) +"), "")
        )
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(METASPACE))
    return normalizers.Sequence(steps)


def _build_unigram_model(model: ModelProto) -> models.Model:
    """Build a unigram model, scoring control and byte pieces below any other segmentation so they never match text."""
    penalty_score = min(piece.score for piece in model.pieces) - 1
    scores = [
        (
            piece.piece,
            (
                piece.score
                if piece.type == _Piece.NORMAL
                else penalty_score * len(piece.piece)
            ),
        )
        for piece in model.pieces
    ]
    return models.Unigram(
        scores, model.trainer_spec.unk_id, model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto) -> models.Model:
    """Build a BPE model. The file has no merge list, so any two pieces forming a third merge, ranked by its score."""
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _Piece.NORMAL
    }
    merges = [
        (piece[:split], piece[split:])
        for piece in sorted(scores, key=scores.get, reverse=True)
        for split in range(1, len(piece))
        if piece[:split] in scores and piece[split:] in scores
    ]
    vocab = {piece.piece: index for index, piece in enumerate(model.pieces)}
    spec = model.trainer_spec
    return models.BPE(
        vocab,
        merges,
        unk_token=spec.unk_piece,
        fuse_unk=True,
        byte_fallback=spec.byte_fallback,
    )
