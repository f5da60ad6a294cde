"""Test piece search against brute force and the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tastegrid.llm import piece_model
from tastegrid.llm.piece_search import AhoCorasickAutomaton
from tastegrid.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    SentencePieceTokenizer,
)
from tastegrid.llm.stages import PIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def field(field_number, payload):
    return bytes([8 * field_number + 2, len(payload)]) + payload


def build_toy_model(model_type, special_piece_type=piece_model.CONTROL):
    """Build a serialized SentencePiece model with random scores and no byte pieces."""
    rng = random.Random(0)
    texts = {
        *"▁abé",
        *("".join(rng.choices("▁abé", k=rng.randint(2, 4))) for _ in range(70)),
    }
    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, special_piece_type)]
    pieces += [
        (text, -rng.randint(1, 60) / 4, piece_model.NORMAL) for text in sorted(texts)
    ]
    entries = (
        field(
            1, field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + field(2, bytes([24, model_type]))
        + field(3, field(1, b"identity"))
    )


@pytest.fixture(
    scope="module", params=["published", piece_model.UNIGRAM, piece_model.BPE]
)
def rivals(request):
    if request.param == "published":
        model = (request.getfixturevalue("tokenizer_dir") / PIECE_MODEL).read_bytes()
    else:
        model = build_toy_model(request.param)
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        SentencePieceProcessor(model_proto=model),
    )


@given(st.sets(st.text("ab", min_size=1, max_size=4)), st.text("abc"))
def test_output_links_list_every_piece_that_ends_at_a_position(pieces, text):
    automaton, state = AhoCorasickAutomaton(pieces), 0
    for end, character in enumerate(text, start=1):
        state = automaton.step(state, character)
        actual, match = [], automaton.longest[state]
        while match:
            actual.append(automaton.piece[match])
            match = automaton.output_link[match]
        assert actual == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


@settings(max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("ab é?日", max_size=60)
        | st.text("the rain.=-\n ", max_size=80)
    )
)
def test_encode_and_decode_match_sentencepiece(rivals, texts):
    encoder, decoder, reference = rivals
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    expected = [
        reference.decode(token_ids).lstrip(" ") for token_ids in ids.to_pylist()
    ]
    assert [text.lstrip(" ") for text in decoder.decode(ids).to_pylist()] == expected


@pytest.mark.parametrize("model_type", [piece_model.UNIGRAM, piece_model.BPE])
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(model_type):
    model = build_toy_model(model_type, piece_model.USER_DEFINED)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*"ab é<s>", "<s>"], k=size % 30)) for size in range(600)
    ]
    encoder = PieceEncoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode, texts)
    )
    encoded = encoder.encode(pa.array(["a<s><s> b"]))
    assert encoded.flatten().to_pylist().count(reference.piece_to_id("<s>")) == 2
    assert PieceDecoder(model).decode(encoded).to_pylist() == ["a<s><s> b"]


def test_full_texts_round_trip_on_spark(spark, tokenizer_dir):
    path = str(tokenizer_dir / PIECE_MODEL)
    tokenizer = SentencePieceTokenizer(spark, path)
    reference = SentencePieceProcessor(model_file=path)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> </s>",
        " " * 99,
        random_text(0, 400_000),
        "a" * 300_000,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, None)]
    encoded = tokenizer.tokenize(with_conflicting_columns(documents(spark, rows)))
    result = (
        encoded.withColumn("text", tokenizer.decode("token_ids")).toArrow().to_pylist()
    )
    assert len(result) == len(rows)
    for row in result:
        assert row["text"] == (dict(rows)[row["doc_id"]] or "")
        assert row["token_ids"] == reference.encode(row["text"])
        assert row["n_tokens"] == len(row["token_ids"]) and row["round_trip"]
    assert tokenizer.tokenize(documents(spark, [])).count() == 0


def test_decodes_edge_case_token_ids(tokenizer_dir):
    decoder = PieceDecoder((tokenizer_dir / PIECE_MODEL).read_bytes())
    token_ids = pa.array(
        [None, [], [1, 2], [None, -5, 99_999], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert decoder.decode(token_ids).to_pylist() == ["", "", "", " ⁇ " * 3, "�"]


@pytest.mark.parametrize(
    "model", [build_toy_model(3), build_toy_model(1, piece_model.UNUSED)]
)
def test_rejects_unsupported_models(model):
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(model)
