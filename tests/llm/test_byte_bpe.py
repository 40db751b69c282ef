import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from wagecurve.llm import byte_bpe, queries
from wagecurve.llm.byte_bpe import ByteBpe, Codec, resolve_vocabulary_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"  \n\n\t\r\xa0\x85\u2003\u3000\x1c\x00'sat7!<é¿€日😀",
    "the",
    "ll",
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def test_word_splitting_and_caching_preserve_ids_and_offsets(
    plain_tokenizer, monkeypatch
):
    for name, size in {
        "_LOOKUP_BYTES": 900,
        "_OUTPUT_BYTES": 200,
        "_REMEMBERED_WORDS": 99,
    }.items():
        monkeypatch.setattr(byte_bpe, name, size)
    codec = Codec(plain_tokenizer.to_str())
    texts = generate_edge_case_texts(5000)
    actual = []
    for batch, ids, bounds in codec.encode(pa.array(texts)):
        spans = list(zip(*codec.character_spans(batch, ids, bounds)))
        actual += [
            (ids[doc_slice].tolist(), spans[doc_slice])
            for doc_slice in map(slice, bounds, bounds[1:])
        ]
    assert actual == [
        (encoded.ids, encoded.offsets) for encoded in map(plain_tokenizer.encode, texts)
    ]


@pytest.mark.parametrize("corpus", ["odd", "empty"])
def test_query_matches_tiktoken_and_round_trips(spark, sample, tmp_path, corpus):
    texts = [row["text"] for row in read_rows(sample, "documents")[:200]]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(2000),
        generate_random_text(random.Random(7), 250_000, "ab"),
    ]
    rows = [(None, "no id"), *enumerate(texts)] if corpus == "odd" else []
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "tokens", "ids", "n_tokens"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    lines = (
        resolve_vocabulary_path(f"{queries.VOCABULARY}.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        serialized_ids = " ".join(map(str, ids))
        digests = (
            sha256(value.encode()).hexdigest() for value in (serialized_ids, text or "")
        )
        expected.append((doc_id, len(ids), *digests, len(text or "")))
    assert_same_rows(queries.token_round_trip(spark, str(tmp_path)), expected)


def test_decode_joins_multibyte_characters_and_replaces_truncated_ones(
    spark, tokenizer, plain_tokenizer
):
    ids = plain_tokenizer.encode("a😀").ids
    cases = [(ids, "a😀"), (ids[:-1], "a\ufffd"), ([None, -1, 10**6, ids[0]], "a")]
    cases += [([], ""), (None, "")]
    df = spark.createDataFrame(cases, "ids array<int>, text string").coalesce(1)
    assert_same_rows(df.select("ids", tokenizer.decode("ids")), cases)


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(spark, resolve_vocabulary_path("word_bpe_49k.json"))
