"""Document operators against plain Python on small, made-up texts."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from spendlens import session
from spendlens.llm import (
    decontamination,
    fingerprints,
    languages,
    packing,
    personal_data,
    repeated_passages,
    sharding,
    similarity_join,
    toxicity,
)

SCHEMA = "doc_id long, text string, score string, spans int"


def _texts():
    """Made-up documents: copies, edited copies, shared passages, odd and empty texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(90)
    out = [text(rng.randint(1, 400)) for _ in range(40)]
    out += [out[0], out[0], out[1].upper()]
    for base in (out[2], out[3]):
        edited = base.split(" ")
        edited[len(edited) // 2] = "changed"
        out.append(" ".join(edited))
    out += [f"{text(30)} {passage} {text(30)}" for _ in range(8)]
    return out + [None, "", " \n ", "one", "one two three four", "é" * 500, "x" * 3000, text(9000)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(texts):
    """Set size and smallest similar document of each text, by comparing all pairs."""

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0d]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_components_match_all_pairs(documents, texts, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicate_components(documents).collect()}
    assert got == _components(texts)
    assert similarity_join.near_duplicate_components(nothing).count() == 0


def test_links_are_found_in_crowds_around_a_passage(spark):
    # Made-up words: most of each text is one passage, and the tails overlap in steps.
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(30))
    tails = [[f"t{rng.randrange(10**6)}" for _ in range(rng.randint(4, 14))] for _ in range(150)]
    tails += [t[: len(t) - rng.randint(1, 4)] + [f"e{i}"] for i, t in enumerate(tails)]
    texts = [f"{passage} {' '.join(t)}" for t in tails]
    rng.shuffle(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicate_components(frame).collect()}
    want = _components(texts)
    assert 1 < len({label for _, label in want.values()}) < len(texts)
    assert got == want


def test_large_groups_of_near_copies_link_in_rounds(spark):
    # Made-up words: copies of one text with words changed at random, many of them just
    # under or over the threshold, beside small families that share half of that text.
    rng = random.Random(4)
    base = [f"b{i}" for i in range(120)]

    def changed(words, n):
        own = list(words)
        for at in rng.sample(range(len(own)), n):
            own[at] = f"c{rng.randrange(10**6)}"
        return " ".join(own)

    texts = [changed(base, rng.randint(0, 4)) for _ in range(140)]
    for family in range(30):
        words = base[:60] + [f"f{family}-{i}" for i in range(60)]
        texts += [changed(words, rng.randint(0, 2)) for _ in range(3)]
    rng.shuffle(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicate_components(frame).collect()}
    want = _components(texts)
    assert 30 < len({label for _, label in want.values()}) < len(texts)
    assert got == want


def test_sets_just_below_the_threshold_are_told_apart_without_their_shingles(spark, monkeypatch):
    # Made-up words: 100 copies of one text that differ too much to link, and a long text with its copy.
    rng = random.Random(4)
    texts = []
    for copy in range(100):
        words = [f"b{i}" for i in range(150)]
        for at in rng.sample(range(10, 140), 3):
            words[at] = f"c{copy}-{at}"
        texts.append(" ".join(words))
    long = [f"d{i}" for i in range(900)]
    texts += [" ".join(long), " ".join([*long[:450], "changed", *long[451:]])]
    compared = []

    def staged(df, name):
        out = session.staged(df, name)
        if name == "near-pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(similarity_join, "staged", staged)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicate_components(frame).collect()}
    assert got == _components(texts)
    assert got[101][1] == 100
    assert sum(compared) < len(texts)


def test_shards_are_even_and_keep_copies_together(documents, texts, nothing):
    rows = sharding.assign_shards(documents, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in rows if r.doc_id in (0, 40, 41)}) == 1
    assert sharding.assign_shards(nothing).count() == 0


def test_best_fit_takes_the_tightest_shard():
    found = sharding.pack([(1, 6), (2, 5), (3, 4), (4, 5)], 10)
    assert found[1] == found[3] and found[2] == found[4] != found[1]
    with pytest.raises(ValueError):
        sharding.pack([(1, 11)], 10)


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = spark.createDataFrame([(i, "same text") for i in range(400)], "doc_id long, text string")
    assert sorted(Counter(r.shard for r in sharding.assign_shards(rows, 4).collect()).values()) == [100] * 4


def test_benchmark_hits_match_a_scan(spark, documents, texts, nothing):
    items = [(1, " ".join(texts[0].split()[:40])), (2, "One, two!"), (3, None), (4, texts[-1][:400])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    cut = lambda t: word.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    want = {}
    for i, t in enumerate(texts):
        own, hit, found = cut(t), set(), []
        for item, other in items:
            other = cut(other)
            n = min(13, len(other))
            windows = {tuple(other[j : j + n]) for j in range(len(other) - n + 1)} if n else set()
            places = [j for j in range(len(own) - n + 1) if n and tuple(own[j : j + n]) in windows]
            hit |= {k for j in places for k in range(j, j + n)}
            found += [str(item)] * bool(places)
        want[i] = (len(own), len(hit), found, bool(hit) and 20 * len(hit) >= len(own))
    got = decontamination.contamination(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == want
    assert decontamination.contamination(nothing, benchmark).count() == 0


def test_fingerprints_of_edited_texts(documents, texts, nothing):
    got = {r.doc_id: r for r in fingerprints.successor_fingerprints(documents).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, following = t or "", texts[i - 1] or ""
        edited = t[: len(t) - len(t) // 3] + following[: len(t) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[0].fingerprint == got[40].fingerprint != got[1].fingerprint
    assert got[41].near_next == 1
    assert fingerprints.successor_fingerprints(nothing).count() == 0


def test_differing_passages_retry_until_known():
    import numpy as np

    shared, a, b = np.arange(500), np.arange(1000, 1900), np.arange(5000, 5030)
    found = fingerprints.differing_passages(
        [np.concatenate([shared, a]), shared], [np.concatenate([shared, b]), shared], cells=16
    )
    assert found.tolist() == [930, 0]


def test_personal_data_matches_plain_expressions(spark):
    # Made-up addresses and numbers in awkward places.
    rows = [
        "a@b.c_d@e.f +1 (988) 555-2485 x@y a.b@c.d..e@f.g", "1.2.3.4.5.6.7.8 256.1.1.1 1.2.3.4.",
        "4041894974608795-4041894974608795 4041 8949-7460 8795", "é4041894974608795 a@b.com 12-3@4-5.6-7",
        "a" * 3000 + "@b.c", "1 " * 5000, "a@" + "b." * 5000 + "c", "1" * 20000, "%@-.-", "", None,
    ]
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return {
            "email": True,
            "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(v // 10 + v % 10 for v in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in personal_data.personal_spans(frame).collect():
        want = sorted(
            (m.start(), rank, m.end())
            for rank, (kind, expression) in enumerate(kinds.items())
            for m in re.finditer(expression, rows[r.doc_id] or "")
            if valid(kind, m.group())
        )
        assert [(s.start, s["rank"], s.end) for s in r.personal if s["rank"] < 4] == want


def test_masking_and_context(spark):
    # Made-up numbers; the account number is the usual documentation example.
    text = "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, part 00, ref GB83 WEST 1234 5698 7654 32"
    frame = spark.createDataFrame([(1, text), (2, "part 123-45-6789"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.masked(frame).collect()}
    assert got == {1: "IBAN [IBAN], ssn [SSN], part 00, ref GB83 WEST 1234 5698 7654 32", 2: "part 123-45-6789", 3: None}


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up sentences around the usual documentation examples.
    rows = {
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "IBAN [IBAN] BIC COBADEFFXXX",
        "GB82WEST12345698765432 2024-01-01": "[IBAN] 2024-01-01",
        "order NO12 DE89370400440532013000EUR": "order NO12 [IBAN]EUR",
        "DE893704004405320130001": "DE893704004405320130001",
        "123-45-6789 is my social security number": "[SSN] is my social security number",
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r.text for r in personal_data.masked(frame).orderBy("doc_id").collect()] == list(rows.values())


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_passages_match_all_windows(documents, texts, nothing, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    got = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for j in range(len(d) - 399):
            if seen[d[j : j + 400]] > 1:
                gone[j : j + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(d, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), runs)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_passages.without_repeated_passages(nothing).count() == 0


def test_lists_of_repeated_passages_are_not_forced_into_every_task(spark, documents):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeated_passages.without_repeated_passages(documents)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Broadcast" not in plan


def test_packing_fills_sequences(documents, texts, nothing):
    rows = packing.pack_documents(documents, sequence_tokens=256).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in by_sequence.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack_documents(nothing).count() == 0


def test_local_search_empties_a_sequence():
    lengths = [6, 3, 5, 2, 4]
    assert len(packing.improve([[0, 1], [2, 3], [4]], lengths, 10)) == 2


def test_word_ids_equal_whole_text_ids():
    import os

    import numpy as np
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)) as file:
        source = file.read()
    odd = ["It's a test. don't 'S. ÉCOLE, İ. x... a.b, 12,3. <|endoftext|> q", "a b\x1c.c \tz.\r\n ok,", "", " ", ".", "한국어. ok."]
    whole = Tokenizer.from_str(source)
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]
    assert packing.WordEncoder(source).encode(odd) == want


def test_toxicity_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.7
    assert rows.predicted[rows.toxic == 0].mean() < 0.02


def test_languages_on_held_out_rows(spark, sf001, nothing):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, sf001).where("held_out").join(known, "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97
    model = languages.fit(["the cat and the dog", "der hund und die katze"], ["en", "de"], steps=20)
    frame = spark.createDataFrame([(1, None), (2, "12 34"), (3, "der hund")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.predict(frame, model).orderBy("doc_id").collect()] == ["und", "und", "de"]


def test_word_positions_of_blank_texts_in_a_fresh_process(monkeypatch):
    import pyarrow as pa

    from spendlens.llm import textblocks

    monkeypatch.setattr(textblocks, "_POWERS", {})
    block = next(textblocks.blocks(pa.array([None, ""])))
    assert block.prefix_hashes().tolist() == [0]
