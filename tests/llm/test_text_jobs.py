"""The text jobs on whole tables and on odd rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from tokenizers import Tokenizer

from orgweave.llm import bpe, exact_dedup, language, mixing, personal_data, sharding

SPACE = r"[\x20\x09-\x0D]+"

# Made up for the tests, personal data and secrets included.
ODD_TEXTS = [
    None, "", " \t\n", "é", "one two three", "one  two\tthree", "One Two Three", "a@b.c%x@d.e 1.2.3.4.5 1.2.300.4",
    "4111 1111 1111 1111 +1 (327) 555-3642 +12", "<|endoftext|> 's  　x\u0085 \U0001f600\U0001f600", "9" * 3000, "word " * 5000,
    "password=abc123def456x9 token: 'ffff0000ffff0000'", "a b c d e f g h", "a b c d e f g h", "aaaaaaa!!!!!!!  \n\n  b",
]


@pytest.fixture(scope="module", params=["rows", "none", "small", "odd"])
def docs(request, spark, small_dir, odd_dir):
    if request.param in ("small", "odd"):
        return spark.read.parquet(f"{small_dir if request.param == 'small' else odd_dir}/documents.parquet")
    rows = [(n if n % 7 else None, text, "en" if n % 2 else None, f"s{n % 3}" if n % 5 else None, n) for n, text in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, size long"
    return spark.createDataFrame(rows if request.param == "rows" else [], schema)


@pytest.fixture(scope="module")
def texts(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_round_trip(docs, texts):
    path = bpe.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    got = Counter((r.row.doc_id, tuple(r.ids), r.decoded) for r in bpe.encode_texts(docs, bpe.load_vocabulary(path), True).collect())
    want = Counter()
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want[doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_copies(docs, texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[sha(re.sub(SPACE, "", text))].append((-len(text), doc_id is None, doc_id or 0))
    want = Counter()
    for doc_id, text in texts:
        group = groups[sha(re.sub(SPACE, "", text))]
        _, is_null, keep = min(group)
        keep = None if is_null else keep
        want[doc_id, keep, len(group), doc_id == keep, sha(re.sub(SPACE, "", text))] += 1
    assert Counter(map(tuple, exact_dedup.find_copies(docs).collect())) == want


def shingles(text: str) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts
    )
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert Counter((r.row.doc_id, r["size"]) for r in rows) == Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t))) for i, t in texts)
    taken, target = Counter(), {}
    for row in rows:
        taken[row.row.source] += row.passes * row["size"] + row.rest
        target[row.row.source] = row.target
        assert row.passes * row["size"] + row.rest <= 2 * row["size"]
    assert all(abs(taken[source] - target[source]) <= 2 for source in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(row["size"] for row in rows))


def test_languages(docs, texts):
    rows = language.identify(docs, language.fit(docs.select("text", "lang"))).collect()
    assert Counter(r.row.doc_id for r in rows) == Counter(i for i, _ in texts)
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.row.text or ""))
    labelled = [r for r in rows if r.row.lang and r.lang_pred != "und"]
    assert sum(r.row.lang == r.lang_pred for r in labelled) >= 0.95 * len(labelled)


def test_languages_are_learned_from_different_texts(spark):
    """Many copies of a text, also with other white space, don't keep other texts out of the sample."""
    random = Random(3)
    # Made up for the test: words of random letters, so that each text is only recognised if it was learned.
    texts = [" ".join("".join(random.choices("abcdefghijklmnop", k=7)) for _ in range(40)) for _ in range(24)]
    rows = [(text.replace(" ", " " * (1 + copy % 2)), "one" if n % 2 else "two") for n, text in enumerate(texts) for copy in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify(docs.distinct(), language.fit(docs)).collect()
    assert all(r.row.lang == r.lang_pred and r.score > 0.5 for r in found)


FIXED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(docs, texts):
    rows = personal_data.find_personal_data(docs).collect()
    got = Counter((r.doc_id, tuple(tuple(s) for s in r.spans if s.kind != "secret")) for r in rows)
    want = Counter()
    for doc_id, text in texts:
        spans = [(k, m.start(), m.end()) for k, p in FIXED.items() for m in re.finditer(p, text) if passes(k, m[0])]
        want[doc_id, tuple(spans)] += 1
    assert got == want


def test_personal_data_digests(spark, odd_dir):
    """The whole job, every column computed."""
    want = {}
    for row in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        spans = [(k, m.start(), m.end()) for k, p in FIXED.items() for m in re.finditer(p, row.text or "") if passes(k, m[0])]
        kinds = Counter(kind for kind, _, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        want[row.doc_id] = (*(kinds[kind] for kind in FIXED), sha(listed), listed)
    for row in personal_data.document_personal_data(spark, odd_dir).collect():
        *counts, digest, listed = want[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256] == [*counts, digest]
        secrets = row.spans.count("secret:")
        assert secrets == row.n_secret and ",".join(s for s in row.spans.split(",") if not s.startswith("secret:")) == listed
