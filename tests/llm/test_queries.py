"""The text queries over whole tables, against plain computations where values are fixed."""

import binascii
import collections
import hashlib
import re

import pytest

import corpus_pipeline
from vatio.llm import queries
from vatio.llm.exact_dedup import drop_exact_duplicates
from vatio.llm.secret_scan import redact_secrets
from vatio.llm.sentence_pieces import decode, encode

WORD = re.compile("[^\x20\x09-\x0d]+")
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]+)"), 24),
}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_fixed_secrets_are_counted_by_kind(spark, folder, docs):
    found = 0
    for row in queries.secret_spans(spark, folder).collect():
        spans = {k: [m for m in pattern.finditer(docs[row.doc_id]) if len(m[1]) >= least] for k, (pattern, least) in KINDS.items()}
        listed = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, kind in enumerate(KINDS) for m in spans[kind])
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(len, spans.values()))
        assert row.base_sha256 == hashlib.sha256(",".join(text for *_, text in listed).encode()).hexdigest()
        found += len(listed)
    assert found


def test_word_and_line_figures(spark, folder, docs):
    for row in queries.cleaned_documents(spark, folder).collect():
        text = docs[row.doc_id]
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(runs)
        repeated = {k + step for k, run in enumerate(runs) if often[run] > 1 for step in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        figures = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == figures
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_kept_copies_and_archived_pages(spark, folder, docs):
    groups = collections.defaultdict(list)
    for key, text in docs.items():
        groups[ascii_lower(text)].append(key)
    for row in queries.exact_duplicates(spark, folder).collect():
        same = groups[ascii_lower(docs[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    archived = queries.archived_pages(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in archived} == {
        key: (len(html), hashlib.sha1(html).hexdigest()) for key, html in pages.items()
    }


def test_scores_cover_every_document(spark, folder, docs):
    quality = queries.document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in quality} == {k: binascii.crc32(str(k).encode()) % 3 == 1 for k in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in quality)
    scores = queries.language_model_scores(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in scores} == {k: len(WORD.findall(text)) + 1 for k, text in docs.items()}


def test_the_pipeline_runs_to_its_end(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_columns_named_like_helpers_survive(spark):
    """The password is made up for the test."""
    rows = [(1, "password: abcdef123", "a", "b", "c", "d", "e"), (2, None, None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _rest string, spans string, base_spans string, _digest string, row string")
    redacted = sorted(redact_secrets(docs, [0.0] * 80**2).collect(), key=str)
    assert [tuple(r) for r in redacted] == sorted([(1, "[secret]", *"abcde"), rows[1]] * 2, key=str)
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == sorted(rows[:2], key=str)


def test_long_runs_of_spaces_are_encoded_in_time(spark):
    text = "a" + " " * 30_000 + "b  c"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert decode(encode(docs)).first().text == text
