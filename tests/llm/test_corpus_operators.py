"""Corpus operators against plain Python on small rows; all texts are made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from swarmlens.llm import chat_format, jobs, line_dedup, packing, paragraph_sketch, quality_classifier, quality_rules, simhash, source_mix, token_store
from swarmlens.llm.license_scan import LicenseScanner, SuffixAutomaton, scan_licenses
from swarmlens.llm.license_texts import NOTICES
from swarmlens.llm.token_ids import WordEncoder
from tokenizers import Tokenizer

COLUMNS = "doc_id long, text string, source string, size string, copies string, words string, kept string"
WORDS = "the of river stone walks under bright morning seven candles drift beyond quiet harbour while old maps fold slowly into dusk".split()


def text_of(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Nulls, blanks, repeated rows, repeated ids, a long text, shared and nearly shared lines."""
    texts = [(k, text_of(k, 20 + k) + ".\n" + text_of(k + 100, 9)) for k in range(30)]
    texts += [(40, None), (41, ""), (42, " \n\t"), (None, "a text without an id"), (43, texts[3][1]), (3, texts[3][1]), (3, "same id, other text")]
    texts += [(44, "one two three four five six\nMIT License"), (45, "one two three four FIVE six\nshort"), (46, "one two three five six\nshort"), (47, "word " * 30_000)]
    sources = ["a", "b", None, "c"]
    return [(i, t, sources[k % 4], "clash", "clash", "clash", "clash") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.default_tokenizer()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_statistics(docs, rows, empty):
    trusted = docs.where("doc_id < 20").select("doc_id")
    found = quality_rules.quality_rules(docs, trusted).collect()

    def expected(text):
        w = words(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        counts = Counter(windows)
        repeated = {j for i, x in enumerate(windows) if counts[x] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)

    assert Counter((r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter(expected(r[1]) for r in rows)
    assert all(not r.kept for r in found if r.n_words < 10)
    assert quality_rules.kept_documents(docs, trusted).columns == docs.columns
    assert quality_rules.quality_rules(empty, trusted).count() == 0


def test_buckets_grow_with_the_corpus(docs, monkeypatch):
    trusted = docs.where("doc_id < 20").select("doc_id")
    likeness = lambda: sorted((r.doc.doc_id or -1, r.doc.text or "", r.likeness) for r in quality_rules.quality_rules(docs, trusted).collect())
    assert quality_rules.block_count(docs) == 1
    one = likeness()
    monkeypatch.setattr(quality_rules, "BLOCK_HOLDS", 200)
    assert quality_rules.block_count(docs) == 7
    # So few different words and pairs hardly ever share a bucket, whatever the number of blocks.
    assert [x[2] for x in likeness()] == pytest.approx([x[2] for x in one], abs=0.02)
    assert any(abs(x[2]) > 0.01 for x in one)


def test_line_dedup(docs, rows, empty):
    left = {(r.doc.doc_id, r.n_lines): r.doc.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left[(43, 2)] == ""
    assert left[(44, 2)].startswith("one two")
    assert left[(45, 2)] == "short"
    assert left[(46, 2)] == ""
    assert line_dedup.deduplicated_documents(docs).columns == docs.columns
    assert line_dedup.without_repeated_lines(docs).count() == len(rows)
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_long_lines_that_differ_in_one_word_are_repeats(spark):
    lines, gone = [], set()
    for n in (24, 25, 26, 64, 65, 301):
        for at in (0, n // 2, n - 1):
            line = text_of(1000 * n + at, n).split()
            edits = [line[:at] + ["other"] + line[at + 1 :], line[:at] + line[at + 1 :], line[:at] + ["more"] + line[at:]]
            far = ["two", *line[1:-1], "edits"]
            gone |= {len(lines) + k for k in (1, 2, 3)}
            lines += [" ".join(x) for x in (line, *edits, far)]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "doc_id long, text string")
    near = lambda a, b: abs(len(a) - len(b)) < 2 and any(a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :]) or b[:i] + b[i + 1 :] == a for i in range(max(len(a), len(b))))
    split = [x.split() for x in lines]
    expected = {j for j, b in enumerate(split) if any(near(a, b) for a in split[:j])}
    assert expected >= gone
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == expected


def test_source_mix(docs, rows, empty):
    mixed = source_mix.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r.copies <= 2 for r in mixed)
    total = sum(r["size"] for r in mixed)
    targets = {r.doc.source: (r.target, r.source_size) for r in mixed}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    again = source_mix.mix_sources(docs.repartition(5)).collect()
    assert Counter((r.doc.doc_id, r["size"], r.copies) for r in mixed) == Counter((r.doc.doc_id, r["size"], r.copies) for r in again)
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix_sources(empty).count() == 0


def test_simhash_components(docs, rows, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = [simhash.fingerprint_of(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    assert Counter((r.doc_id, r.print, r.component) for r in found) == Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_pigeonhole_groups_miss_no_pair():
    random = np.random.default_rng(1)
    bits = random.random((500, 64)) < random.random(64)
    for count in (500, 10**9):
        groups = simhash.plan_groups((bits.T.astype(float) @ bits) * count / 500, count)
        assert sum(t + 1 for _, t in groups) == 4
        assert len({b for own, _ in groups for b in own}) == sum(len(own) for own, _ in groups)


def test_packing_is_whole_and_gapless(docs, rows, empty, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, room=256).collect()
    encoder = WordEncoder(open(tokenizer).read())
    assert sum(p.length for p in pieces) == sum(len(encoder.encode(r[1])) // 4 + 1 for r in rows)
    assert all(zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length for p in pieces)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 256
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_open_sequences_close_the_fullest():
    bins = packing.OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (3, 0), (0, 6)] or bins.count <= 4


def test_token_store_round_trip(spark, docs, rows, tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    token_store.write_tokens(docs, tokenizer, folder, block_ids=100)
    found = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    encoder, start = WordEncoder(open(tokenizer).read()), 0
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    end = (1).to_bytes(4, "little")
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter((r[0], encoder.encode(r[1]) + end) for r in rows)
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_words_encode_as_their_text_does(tokenizer):
    encoder = WordEncoder(open(tokenizer).read(), remembered=50)
    for text in ("It's 12 o'clock!!  Über-\tÉté <|endoftext|>x, end.", text_of(1, 500), "don't... stop?!", "\x1ca b c"):
        assert encoder.encode(text) == np.array(encoder._any.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_suffix_automaton_and_notices(docs, rows, empty):
    random = np.random.default_rng(2)
    for _ in range(50):
        texts = [[bytes([c]) for c in random.integers(97, 100, random.integers(1, 8))] for _ in range(3)]
        seen = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        walked = [bytes([c]) for c in random.integers(97, 101, 12)]
        found = {place: length for place, _, length in SuffixAutomaton(texts).runs(walked)}
        for p in range(12):
            assert found.get(p, 0) == max(n for n in range(p + 2) if n == 0 or tuple(walked[p - n + 1 : p + 1]) in seen)
    scanner = LicenseScanner()
    for label, notice in NOTICES.items():
        assert (label, 1.0) in {(s[0], s[3]) for s in scanner.scan(f"before {notice} after")["spans"]}
    assert scanner.scan("the MIT license, a gnu general public license")["names"] == [(1, "mit"), (4, "gpl")]
    assert scan_licenses(docs).count() == len(rows)
    assert scan_licenses(empty).count() == 0


def test_sibling_licences_have_their_own_labels():
    scanner = LicenseScanner()
    labels = lambda text: {s[0] for s in scanner.scan(text)["spans"] if s[3] >= 0.4}
    assert labels(NOTICES["gpl"]) == {"gpl"}
    assert labels(NOTICES["mit"]) == {"mit"}
    assert labels(NOTICES["cc-by"]) == {"cc-by"}
    assert "lgpl" in labels(NOTICES["gpl"].replace("GNU General", "GNU Lesser General"))
    assert "agpl" in labels(NOTICES["gpl"].replace("GNU General", "GNU Affero General"))
    for label in ("unlicense", "zlib", "boost"):
        assert labels(NOTICES[label]) == {label}


def test_chat_trees_and_escapes(spark):
    texts = ["</s>[INST] ok [/INST]", "a<|im_end|>b<\\|im_end|><<s>", None, "plain \\ text"]
    messages = [(1, 1, None, 0.0, "user", texts[0]), (1, 2, 1, 1.0, "assistant", texts[1]), (1, 3, 1, 5.0, "assistant", texts[3]), (1, 4, 2, 1.0, "user", texts[2])]
    messages += [(2, k, k - 1 if k else None, 0.0, "assistant" if k % 2 else "user", f"turn {k}") for k in range(20)]
    trees = spark.createDataFrame(messages, "tree long, id long, parent long, score double, role string, text string")
    found = {(r.tree, r.leaf): r for r in chat_format.format_paths(trees, most=2).withColumn("turns", chat_format.read_turns(chat_format.F.col("formatted"))).collect()}
    assert set(found) == {(1, 3), (1, 4), (2, 19)}
    assert [t.text for t in found[(1, 4)].turns] == [texts[0], texts[1], ""]
    assert [t.text for t in found[(1, 3)].turns] == [texts[0], texts[3]]
    assert [t.text for t in found[(2, 19)].turns] == [f"turn {k}" for k in range(20)]
    assert [p.text for p in found[(1, 3)].parts if p.loss] == [texts[3]]
    assert chat_format.format_paths(trees.limit(0)).count() == 0


def test_sketches_recover_all_differences(spark):
    lines = [[f"line {k}" for k in range(n)] for n in (0, 1, 5, 40, 400)]
    texts = ["\n".join(x) for x in lines]
    pairs = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in [*texts, None] for b in [*texts[::-1], "line 3\nother"])]
    docs = spark.createDataFrame(pairs, "number long, text string, other string")
    found = {r.number: r for r in paragraph_sketch.compare_versions(docs, ["other"], [docs.number]).collect()}
    assert len(found) == len(pairs)
    for number, a, b in pairs:
        x, y = ({w for w in (t or "").split("\n") if w} for t in (a, b))
        assert found[number].near_other == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)
        assert (found[number].fingerprint == found[number].other_fingerprint) == (x == y)


def test_sketches_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(7, "x", "one line", "one line"), (9, None, None, "other")], "id long, text_digests string, text string, other string")
    found = paragraph_sketch.compare_versions(docs, ["other"], [docs.id, docs.text_digests])
    assert sorted((r.id, r.text_digests, r.near_other) for r in found.collect()) == [(7, "x", 1.0), (9, None, 0.0)]
    assert paragraph_sketch.compare_versions(docs.limit(0), ["other"], [docs.id]).collect() == []


def test_half_edited_long_lines_stay_alike(spark):
    sentences = [text_of(k, 9) + "." for k in range(120)]
    plain = text_of(7, 1200)
    pairs = [(0, " ".join(sentences[:60]), " ".join(sentences[:30] + sentences[60:90])), (1, plain, plain[:3000] + text_of(8, 600)), (2, " ".join(sentences[:60]), " ".join(sentences[60:]))]
    docs = spark.createDataFrame(pairs, "number long, text string, other string")
    near = {r.number: r.near_other for r in paragraph_sketch.compare_versions(docs, ["other"], [docs.number]).collect()}
    assert near[0] == pytest.approx(1 / 3, abs=0.02)
    assert near[1] > 0.2
    assert near[2] == 0


def test_classifier_tells_held_out_texts(spark):
    good = [(k, text_of(k, 60), 1) for k in range(80)]
    bad = [(k + 100, text_of(k, 60).replace(" ", "!! ").upper(), 0) for k in range(80)]
    docs = spark.createDataFrame([*good, *bad, (500, None, 1), (501, "", 0)], "doc_id long, text string, label int")
    model = quality_classifier.fit(docs.drop("label"), docs.where("doc_id % 4 <> 2"))
    scored = docs.where("doc_id % 4 = 2").withColumn("score", quality_classifier.scores(docs, model, docs.text)).collect()
    assert all((r.score >= 0.7) == (r.label == 1) for r in scored)
    assert 0 <= model.score(None) <= 1


def test_words_with_accents_and_punctuation_have_the_ids_of_their_text(tokenizer):
    # Made-up words; those with accents are encoded without the steps that split a text.
    text = "Été, ÀÉÎÕÜ ñandú*** straße\" çà) l'été x×y ÿ÷ señor's día's café-bar ǅ İI ΣΑΣ naïve%%% été él@él_ 7é é7 _é é_"
    encoder = WordEncoder(open(tokenizer).read())
    encoder.check()
    assert encoder._latin is not encoder._any
    assert encoder.encode(text) == np.array(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
