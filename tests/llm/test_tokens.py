"""Token archive and byte-level BPE: exact round trips and equality with the tokenizer libraries."""

import base64
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from subscription_analytics.llm import byte_bpe, shared, token_archive

ODD = [None, "", " ", "\n\n a", "it's 'stop' we'll they've 'S", "a  b 　c\t\n", "Ünïcödé ñandú 語 123٣",
       "\0", "x" * 3000, "<|endoftext|> <|startoftext|>", "é ≠", "!!'s ''re\r\n"]


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.rank_file().splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_tiktoken_on_random_text(reference):
    rng = random.Random(0)
    letters = "''' sstmdrevlab1 2\n\t !?é　 語\0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 2, 3, 8, 70, 300]))) for _ in range(4000)]
    codec = byte_bpe.Codec(byte_bpe.rank_file())
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert b"".join(codec.decode(ids)) == text.encode()


def test_bpe_round_trip_in_spark(docs_of, reference):
    docs = docs_of(enumerate(ODD)).withColumn("ids", F.lit(1)).withColumn("decoded", F.lit(1))
    ranks = byte_bpe.rank_file()
    encoded = byte_bpe.encode(docs, ranks)
    for r in encoded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == reference.encode_ordinary(r["text"] or "")
    for r in byte_bpe.decode(encoded, ranks, offsets=True).collect():
        text = (r["text"] or "").encode()
        assert r["decoded"] == text and len(r["token_offsets"]) == r["n_tokens"]
        assert r["token_offsets"] == sorted(set(r["token_offsets"])) and (not text or r["token_offsets"][0] == 0)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks), ranks).count() == 0


def test_word_cache_gives_what_whole_texts_give():
    rng = random.Random(1)
    encoder = token_archive.WordEncoder(token_archive.tokenizer_json())
    tokenizer = token_archive.Tokenizer.from_str(token_archive.tokenizer_json())
    parts = ["the", "Thanwh", "x", ".", ",", " ", " ", "\n", "\t", "é", "ñandú", "'s", "1", "!?", "<|", "|>", "<|endoftext|>",
             "<|ENDOFTEXT|>", "\u0301", "\xa0", "\x1c", "İ", "Σ", "antidisestablishment", "="]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_elias_fano_gives_every_value_back():
    rng = np.random.default_rng(0)
    for values in ([0], [0, 0, 0], [0, 5, 5, 10 ** 6], rng.integers(0, 5000, 2000).cumsum(), [0] * 200 + [10 ** 7]):
        stored = token_archive.EliasFano.of(values)
        assert stored.all(len(values)).tolist() == list(values)
        assert [stored[i] for i in range(len(values))] == list(values)


@pytest.mark.parametrize("block_ids", [7, 1 << 20])
def test_archive_holds_what_the_tokenizer_gives(spark, docs_of, block_ids):
    definition = token_archive.tokenizer_json()
    tokenizer = token_archive.Tokenizer.from_str(definition)
    rows = [(3 * k, t) for k, t in enumerate(ODD * 3)]
    random.Random(5).shuffle(rows)
    path = shared.new_path(spark, "tokens")
    token_archive.write_archive(docs_of(rows).repartition(5), definition, 2, path, block_ids)
    found = {r["doc_id"]: r for r in token_archive.read_archive(spark, path).collect()}
    some = [0, 3, 27, 30, 10 ** 9]
    picked = {r["doc_id"]: tuple(r) for r in token_archive.read_documents(spark, path, some).collect()}
    assert picked == {i: (i, found[i]["n_tokens"], found[i]["ids"]) for i in some[:-1]}
    assert token_archive.read_documents(spark, path, []).count() == 0
    start = 0
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        r = found.pop(doc_id)
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
    empty = shared.new_path(spark, "tokens")
    token_archive.write_archive(docs_of([(1, "a")]).limit(0), definition, 2, empty)
    assert token_archive.read_archive(spark, empty).count() == 0
