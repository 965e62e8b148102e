"""The columns that reports on a whole folder derive from the operators, against plain Python."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from subscription_analytics.llm import byte_bpe, queries, shared, token_archive

ITEM = "which of these rivers flows north through the old town and the harbour"
# All texts are made up.
TEXTS = {1: None, 2: "", 3: "Short one.", 4: f"Quiz: {ITEM.upper()}? Then {ITEM}!", 5: "so they said: tiny item, twice: Tiny ITEM",
         6: "ordinary words " * 3000, 7: "Ünïcödé 語 and\n\n  spaces"}
BENCHMARK = {"b": ITEM, "a": "tiny item", "c": "not in any document", "d": None, "e": "?!"}


@pytest.fixture(scope="module")
def folder(spark):
    path = shared.new_path(spark, "made-up")
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(BENCHMARK.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def test_token_archive_checksums(spark, folder):
    tokenizer, start, expected = Tokenizer.from_str(token_archive.tokenizer_json()), 0, {}
    for doc_id, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_id(queries.archived_tokens(spark, folder)) == expected


def test_byte_bpe_digests(spark, folder):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.rank_file().splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc_id, text in TEXTS.items():
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        expected[doc_id] = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert by_id(queries.byte_bpe_round_trip(spark, folder)) == expected


def test_benchmark_overlap_counts_words(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    expected = {}
    for doc_id, text in TEXTS.items():
        doc, hit, items = words(text), set(), set()
        for item_id, item in BENCHMARK.items():
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            at = [i for i in range(len(doc)) if tuple(doc[i:i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            items |= {item_id} if at else set()
        expected[doc_id] = (len(doc), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert expected[4][1] == 2 * len(words(ITEM)) and expected[5][1] == 4
    assert by_id(queries.benchmark_overlap(spark, folder)) == expected
