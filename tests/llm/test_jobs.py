"""The corpus jobs on a small table, against the tokenizer library and plain Python."""

import hashlib
import os
from binascii import crc32

import pytest
from tokenizers import Tokenizer

from martloom.llm import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokens_and_counts(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    encoded = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.encoded_documents(spark, folder).collect()}
    assert encoded == {i: (len(t), sha256(" ".join(map(str, t))), sha256(library.decode(t, skip_special_tokens=False))) for i, t in ids.items()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.token_counts(spark, folder).collect()}
    assert counts == {i: (len(texts[i].encode()), len(t), len(t) > 2048) for i, t in ids.items()}


def test_held_out_documents(spark, folder, texts):
    for job, parts, held in ((jobs.document_languages, 4, 2), (jobs.document_quality, 3, 1)):
        rows = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % parts == held for i in texts}
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_equal_texts_keep_the_largest_id(spark, folder, texts):
    lower = {i: t.translate({c: c + 32 for c in range(65, 91)}) for i, t in texts.items()}
    groups = {}
    for i, text in lower.items():
        groups.setdefault(text, []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_duplicate_groups(spark, folder).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in lower.items()}


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, folder).collect()}
    assert got == {i: (len(p), *(("response", None) if first[p] == i else ("revisit", first[p]))) for i, p in pages.items()}
