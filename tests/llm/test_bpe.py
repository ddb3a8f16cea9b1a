"""Token counts, identifiers and decoded text agree with the tokenizers library."""

import gc
import hashlib
import random
import weakref

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelcraft.llm import bpe_codec, token_counts
from panelcraft.llm.bpe import read_tokenizer, tokenizer_file

ODD = ["", " ", "\n\n", "It's Ain't  we'LL", "a<|endoftext|>b <|startoftext|> c", "x" * 5000,
       "ΑΣ ΣΑΣ", "é İstanbul ǅ", "日本語 テスト 123456", "\x1c\x1d\x85    tab\t end  ",
       "🙂🙂 a‍b", "\x00null byte", "ﬁ ½ Ⅷ ² ١٢٣"]


def _random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    alphabet = ["the", "ing", "ouX", " ", " ", "  ", "\n", "'s", "é", "ß", ".", "!!", "7", "Σ", "\t", "中"]
    return ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    return ODD + _random_texts(400)


def test_counts_match_library(texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library, spec = Tokenizer.from_file(path), read_tokenizer(path)
    count = token_counts.token_counter(spec["merges"], spec["special"])
    for text in texts:
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_codec_matches_library(texts):
    path = tokenizer_file("word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), bpe_codec.Codec(read_tokenizer(path))
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids, repr(text)
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False), repr(text)


def test_columns_handle_null_and_empty(spark):
    rows = [(1, "Two words"), (2, None), (3, ""), (4, "Two words")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    counted = df.withColumn("n_tokens", token_counts.n_tokens("text", tokenizer_file("byte_bpe_50k.json")))
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [2, 0, 0, 2]
    path = tokenizer_file("word_bpe_49k.json")
    coded = df.withColumn("ids", bpe_codec.encode("text", path))
    coded = coded.withColumn("back", bpe_codec.decode("ids", path)).orderBy("doc_id").collect()
    assert coded[0].back == "two</w> words</w>" and coded[1].back == ""
    digests = df.select("doc_id", bpe_codec.round_trip("text", path).alias("r")).orderBy("doc_id").collect()
    expected = " ".join(map(str, coded[0].ids))
    assert digests[0].r.ids_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert digests[1].r.n_tokens == 0 and digests[1].r.ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_one_pass_equals_encoding_and_decoding(spark, texts):
    path = tokenizer_file("word_bpe_49k.json")
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").coalesce(1)
    rows = df.select(bpe_codec.encode_and_decode("text", path, rows=7).alias("r"), bpe_codec.encode("text", path).alias("ids"))
    for r in rows.withColumn("decoded", bpe_codec.decode("ids", path)).collect():
        assert (r.r.token_ids, r.r.decoded) == (r.ids, r.decoded)


def test_results_leave_in_slices(texts):
    codec = bpe_codec.Codec(read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    slices = list(bpe_codec.coded_slices(iter([pa.array(texts), pa.array([], pa.string())]), codec, 50))
    assert max(map(len, slices)) == 50
    assert [r["token_ids"] for s in slices for r in s.to_pylist()] == list(map(codec.encode, texts))


def test_decoded_digest_comes_from_identifiers():
    codec = bpe_codec.Codec(read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    ids = codec.encode("two words")
    codec.strings = {**codec.strings, ids[0]: "other"}
    assert codec.digests("two words")[2] == hashlib.sha256(b"other words</w>").hexdigest()


def test_codec_is_freed_when_dropped():
    codec = bpe_codec.Codec(read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    codec.encode("two words")
    dropped = weakref.ref(codec.cache)
    gc.disable()
    try:
        del codec
        assert dropped() is None
    finally:
        gc.enable()


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(bpe_codec.round_trip("text", tokenizer_file("word_bpe_49k.json"))).count() == 0
