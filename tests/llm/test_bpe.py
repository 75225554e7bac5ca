import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricecast.llm import bpe, queries
from pricecast.llm.bpe_model import BpeModel, merge_symbols
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_LEVEL = TOKENIZER_DIR / "word_bpe_49k.json"
BYTE_LEVEL = TOKENIZER_DIR / "byte_bpe_50k.json"
# Synthetic edge-case texts.
TEXTS = [
    "",
    " \n\t ",
    "It's 2,024 O'CLOCK... we'LL see\x1c\x85\u00a0\u200b\0",
    "a<|endoftext|><|startoftext|> <|ENDOFTEXT|>\u0338<|endoftext|",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ Cafe\u0301 ǅ 한글 \u1112\u1161\u11ab 漢字 ½²",
    "🙂 👩‍🔬 \U00011935\U00011930 \U00010d50 \u1c89",
    "a" * 50_001,
    generate_text(1, 100_000),
]


@pytest.fixture(
    scope="module", params=[WORD_LEVEL, BYTE_LEVEL], ids=lambda path: path.stem
)
def pair(request):
    return BpeModel(request.param.read_text()), Tokenizer.from_file(str(request.param))


def assert_tokenizers_match(pair, texts):
    model, reference = pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = model.encode(pa.array(texts, pa.string()))
    mismatches = [
        t for t, a, b in zip(texts, ids.to_pylist(), expected, strict=True) if a != b
    ]
    assert mismatches == []
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert model.decode(ids).to_pylist() == decoded


def test_sample_token_digests_match_reference(spark, sample_dataset, sample_texts):
    reference = Tokenizer.from_file(str(WORD_LEVEL))
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(output.encode()).hexdigest() for output in outputs)
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(queries.query_token_digests(spark, str(sample_dataset)))
        == expected
    )


def test_edge_case_texts_match_reference(pair):
    assert_tokenizers_match(pair, TEXTS)


def test_all_bmp_characters_match_reference(pair):
    characters = (chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    assert_tokenizers_match(pair, [f"a{c}\u0301{c}1 {c}!" for c in characters])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aeé'stl \n.1Σ\u0301"), max_size=4))
def test_arbitrary_texts_match_reference(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_decoding_random_ids_matches_reference(pair):
    model, reference = pair
    ids = [
        random.Random(n).choices([*range(300), 49_407, 50_256, 60_000], k=n)
        for n in range(80)
    ]
    decoded = model.decode(pa.array(ids, pa.list_(pa.int32()))[1:]).to_pylist()
    assert decoded == reference.decode_batch(ids[1:], skip_special_tokens=False)


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(2, 3): (0, 10), (1, 2): (1, 11), (1, 1): (2, 12), (12, 10): (3, 13)}
    assert merge_symbols([1, 2, 3], merges) == [1, 10]
    assert merge_symbols([1, 1, 1], merges) == [12, 1]
    assert merge_symbols([1, 1, 2, 3, 1, 2], merges) == [13, 11]


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    rows = [(None, text) for text in [None, *TEXTS] * 2]
    encoded_df = bpe.encode(
        with_conflicting_columns(corpus(spark, rows)), str(BYTE_LEVEL)
    )
    result = bpe.decode(encoded_df, BYTE_LEVEL.as_uri()).collect()
    assert len(result) == len(rows)
    assert all((row.decoded, row.score) == (row.text or "", "mine") for row in result)
    assert (
        collect_sorted_rows(
            bpe.encode(corpus(spark, {}), str(WORD_LEVEL), with_decoded=True)
        )
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(spark, "ids array<long>", [(None,), ([],), ([None, -1, 64, 10**12],)])
    assert collect_sorted_rows(bpe.decode(df, str(BYTE_LEVEL)), "decoded") == [
        ("",),
        ("",),
        ("a",),
    ]


def test_rejects_unsupported_pre_tokenizer():
    spec = json.loads(WORD_LEVEL.read_text())
    with pytest.raises(ValueError, match="Metaspace"):
        BpeModel(json.dumps(spec | {"pre_tokenizer": {"type": "Metaspace"}}))
