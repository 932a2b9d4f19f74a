"""Every text operator against a plain computation, on small tables with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from ratecast.llm import on_tables, packing, personal_data, quality_model, quality_rules, simhash_dedup
from ratecast.llm import source_mixing, term_fingerprints, token_attribution, token_records, tokens, toxicity
from ratecast.llm.components import connected_components
from ratecast.llm.tokens import tokenizer_file

DOCS = "doc_id long, text string, source string, spans string, size long"  # the last two clash with result names
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def invented(seed, words, distinct=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(distinct)}" for _ in range(words))


ODD = [None, "", " \t\n ", "one", "two words", "Ünïcode 😀 wörds\nand lines\n\nand lines", "a b c a b c a b c", invented(1, 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [invented(k, 80) for k in range(2, 30)]
    texts += [texts[-1], texts[-1] + " more", texts[-2]]
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], DOCS)  # the last row twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain_simhash(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, bits=3):
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {d: plain_simhash(t) for d, t in texts.items()}
    found = simhash_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints)
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest_reachable(prints).values()))


def test_vantage_point_shards_lose_no_pair(spark):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(600)]
    for p in prints[:300]:
        for b in pick.sample(range(64), pick.randint(1, 4)):
            p ^= 1 << b
        prints.append(p)
    table = {k: p for k, p in enumerate(prints)}
    rows = spark.createDataFrame([(k, p - (p >> 63 << 64)) for k, p in table.items()], "id long, fingerprint long")
    links = simhash_dedup.near_links(rows, 3, shard_rows=64)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in table} == smallest_reachable(table)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_text_statistics_match_a_plain_count(docs):
    for r in quality_rules.text_statistics(docs).select("text", "stats.*").collect():
        text = r.text or ""
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_learned_rules_reject_what_the_labels_reject(spark):
    good = [(k, invented(k, 100)) for k in range(150)]
    junk = [(k, invented(k, 100).replace(" ", " ## ")) for k in range(150, 300)]
    table = spark.createDataFrame(good + junk + [(300, None), (301, "")], "doc_id long, text string").selectExpr("*", "'x' AS stats", "'y' AS kept")
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 300, 2)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(table, labels)
    assert kept.columns == table.columns
    found = {r.doc_id for r in kept.collect()}
    assert set(range(150)) <= found and len(found - set(range(150))) <= 15  # half of the junk has no label
    assert quality_rules.keep_good_documents(table, labels.limit(0)).count() == 300  # no labels: the base rule alone


def test_rare_kinds_of_junk_get_rules_of_their_own(spark):
    pick, rows = random.Random(4), []
    for k in range(6000):
        x = [pick.random() for _ in range(12)]
        kind = k % 100  # eleven kinds of 1% each, every one set apart by one feature alone
        if kind < 11:
            x[kind] = 1 + pick.random() / 100
        rows.append((*x, int(kind >= 11)))
    names = [f"x{i}" for i in range(12)]
    table = spark.createDataFrame(rows, [*names, "good"])
    rules = quality_rules.learn_decision_list(table, names, "good")
    wrong = table.where(f"({rules.sql()}) != (good = 1)")
    assert wrong.where("good = 0").count() <= 33 and wrong.where("good = 1").count() <= 6


def test_labels_without_a_pattern_give_no_rules(spark):
    pick = random.Random(6)
    table = spark.createDataFrame([(pick.random(), pick.random(), pick.randrange(2)) for _ in range(3000)], ["a", "b", "good"])
    assert quality_rules.learn_decision_list(table, ["a", "b"], "good").rules == ()


def test_distributed_rule_learning_takes_the_same_steps(spark):
    table = spark.range(2000).selectExpr("double(id * 7919 % 2000) AS a", "int(id * 7919 % 2000 < 1940) AS good")
    near, far = (quality_rules.learn_decision_list(table, ["a"], "good", max_conditions=1, driver_rows=n) for n in (2000, 0))
    assert near == far and near.rules


def test_personal_data_is_found_and_replaced(spark):
    text = "Mail a.b@mail.example.org or call +1 (555) 010-9999; host 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    table = spark.createDataFrame([(1, "😀 " + text, 7), (2, None, 7), (3, "", 7), (3, "", 7), (None, text, 7)], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in personal_data.personal_spans(table).collect()}
    assert [(s.kind, s.value) for s in found[1].spans] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(("😀 " + text)[s.start:s.end] == s.value for s in found[1].spans)
    assert found[2].spans == [] == found[3].spans
    clean = {r.doc_id: r for r in personal_data.sanitise(table).collect()}
    assert clean[1].text == "😀 Mail [EMAIL] or call [PHONE]; host [IP], not 10.0.0.256. Card [CARD], not 4111 1111 1111 1112."
    assert clean[2].text is None and clean[1].spans == 7


def test_words_that_name_an_entity_are_hidden(spark):
    rows = [(k, f"{invented(k, 5)} Zorblatt {invented(k + 50, 3)} z@mail.example.org {invented(k + 90, 5)}") for k in range(8)]
    rows += [(k, invented(k, 40)) for k in range(100, 160)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Zorblatt" in clean[k] for k in range(8))
    assert all(clean[k] == t for k, t in rows if k >= 100)


def test_revealing_words_are_hidden_far_from_their_entity_too(spark):
    rows = [(k, f"{invented(k, 5)} Zorblatt {invented(k + 50, 3)} z@mail.example.org {invented(k + 90, 5)}") for k in range(12)]
    rows += [(k, invented(k, 40)) for k in range(100, 300)]
    alone = "Nobody but Zorblatt was there."
    rows += [(400, alone), (None, alone), (401, f"zorblatt {invented(401, 60)} z@mail.example.org")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table).collect()}
    assert len(clean) == len(rows) and not any("zorblatt" in t.lower() for t in clean.values())
    spans = {r.doc_id: r.terms for r in personal_data.personal_spans(table).collect()}
    assert [(s.start, s.end) for s in spans[400]] == [(s.start, s.end) for s in spans[None]] == [(11, 19)]


def test_a_text_with_very_many_addresses_is_cleaned_as_a_whole(spark):
    # Made-up addresses; wide characters and sections of the text must not shift any place.
    words = [f"é{'😀' * (i % 3)} w{i}" for i in range(20_000)]
    text = "".join(f"{w} u{i}@mail.example.org " for i, w in enumerate(words))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.sanitise(table).first().text == "".join(f"{w} [EMAIL] " for w in words)
    spans = personal_data.find_patterns(table).select("spans").first().spans
    assert len(spans) == len(words) and all(text[s.start:s.end] == s.value for s in spans)


def test_of_overlapping_values_the_first_is_replaced(spark):
    text = "x" * 5000 + " 10.0.0.1@mail.example.org +1 10.0.0.2 555 " + "y" * 5000  # made up
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.sanitise(table).first().text == "x" * 5000 + " [EMAIL] [PHONE] " + "y" * 5000


def test_mix_reaches_its_targets(spark, empty):
    rows = [(k, invented(k, 5 + k % 90), ["a", "b", None, "c"][min(k % 10, 3)]) for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, source_mixing.mix_sources(table).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == 1000
    taken, target, held = Counter(), {}, Counter()
    for _, source, size, source_size, goal, copies in first:
        assert 0 <= copies <= 3
        taken[source] += size * copies
        held[source] += size
        target[source] = goal
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert all(target[s] <= 3 * held[s] for s in target) and sum(target.values()) == pytest.approx(sum(held.values()))
    assert source_mixing.mix_sources(empty).count() == 0


def test_cube_flight_keeps_both_totals():
    random_ = np.random.default_rng(3)
    chance, size = random_.random(500), random_.integers(1, 900, 500)
    out = source_mixing.cube_flight(chance, size, random_.random(500))
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum()) and out @ size == pytest.approx(chance @ size)


def test_best_fit_stays_within_its_certified_bound():
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 100, 200)
        bins, offsets, count = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        assert -(-lengths.sum() // 100) <= packing.least_sequences(lengths, 100) <= count
    assert packing.least_sequences(np.array([51] * 10), 100) == 10


@needs_tokenizer
def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain, found, sequences = Tokenizer.from_file(path), Counter(), {}
    for r in packing.pack_documents(docs, path, 2).collect():
        found[r.doc_id, r.start, r.length, tuple(np.frombuffer(r.ids, "<u4").tolist())] += 1
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    expected = Counter()
    for r in docs.collect():
        ids, start = plain.encode(r.text or "", add_special_tokens=False).ids + [2], 0
        while start < len(ids):
            stop = start + ((len(ids) - start - 1) % 1024 + 1 if start == 0 else 1024)
            expected[r.doc_id, start, stop - start, tuple(ids[start:stop])] += 1
            start = stop
    assert found == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(empty, path, 2).count() == 0


@needs_tokenizer
def test_packed_sequences_report_checksums_of_the_ids(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2).collect()
    expected = Counter((r.doc_id, r.piece, zlib.crc32(r.ids)) for r in packed)
    found = on_tables.packed_sequences(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.piece, r.ids_crc32) for r in found) == expected


@needs_tokenizer
@pytest.mark.parametrize("spans", [False, True])
def test_a_text_with_more_words_than_the_memory_holds_is_encoded(monkeypatch, spans):
    encode = tokens.TextEncoder(tokenizer_file("byte_bpe_50k.json"), spans)
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    for text in ("one two three", "one two three, four five six seven! eight"):
        plain = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.ids([text])[0], "<u4").tolist() == plain


@needs_tokenizer
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_strings_of_special_tokens_are_the_tokens_or_plain_text(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    special = [str(t) for t in plain.get_added_tokens_decoder().values()]
    text = "one " + " two".join(special) + " three" + "x".join(special)
    for plain_text in (False, True):
        plain.encode_special_tokens = plain_text
        ids = np.frombuffer(tokens.TextEncoder(tokenizer_file(name), plain_text=plain_text).ids([text])[0], "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_token_records_round_trip(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    index = token_records.write_records(docs, str(tmp_path / "a"), path, 2)
    assert sorted(map(tuple, token_records.read_records(index, str(tmp_path / "a")).collect())) == expected
    assert token_records.write_records(empty, str(tmp_path / "b"), path, 2).count() == 0


def test_a_damaged_record_is_refused(tmp_path):
    record = bytearray(token_records.frame(b"12345678"))
    record[14] ^= 1  # deliberately corrupted
    (tmp_path / "r").write_bytes(record)
    with open(tmp_path / "r", "rb") as stream, pytest.raises(ValueError):
        token_records.read_frame(stream)


@needs_tokenizer
def test_line_tokens_add_up_to_the_document(docs):
    from tokenizers import Tokenizer

    path, total = tokenizer_file("byte_bpe_50k.json"), Counter()
    rows = docs.dropDuplicates(["doc_id"])
    plain = Tokenizer.from_file(path)
    for r in token_attribution.section_tokens(rows.withColumn("lengths", token_attribution.line_lengths(rows.text)), path).collect():
        total[r.doc_id] += r.n_tokens
    assert all(total[r.doc_id] == len(plain.encode(r.text or "", add_special_tokens=False).ids) for r in rows.collect())


def test_boundary_tokens_go_to_the_larger_share():
    tokens, starts, ends = np.array([[0, 2], [2, 6], [6, 8], [8, 12]]), np.array([0, 3, 7]), np.array([3, 7, 10])
    assert token_attribution.share_out(tokens, starts, ends).tolist() == [0, 1, 1, 2]


def test_fingerprints_tell_copies_edits_and_strangers_apart(docs):
    lexicon = term_fingerprints.build_lexicon(docs, low=0.0, high=0.9)
    prints = {r.doc_id: r.p for r in term_fingerprints.add_fingerprints(docs, lexicon, {"text": "p"}).collect()}
    last = max(prints)
    assert prints[last - 2] == prints[last - 3] and prints[0] == prints[1]
    near = term_fingerprints.likeness(prints[last - 1], prints[last - 2])
    assert near > 0.8 > 0.4 > term_fingerprints.likeness(prints[last - 1], prints[10])


def test_toxic_sentences_are_learned_from_document_labels(spark):
    bad = ["blarg", "snork"]  # made-up insults
    name = lambda k: "".join(chr(97 + int(c)) for c in str(k))
    texts = [f"{invented(k, 12)}. You {bad[k % 2] if k % 4 < 2 else 'over'} there {name(k)}. {invented(k + 900, 12)}." for k in range(400)]
    toxic = np.array([int(k % 4 < 2) for k in range(400)])
    model = toxicity.fit_sentences(texts[:300], toxic[:300])
    rows = [(k, t) for k, t in enumerate(texts) if k >= 300] + [(900, None), (901, "")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert np.mean([(found[k].score >= 0.5) == toxic[k] for k in range(300, 400)]) > 0.95
    assert found[900].score == found[901].score == 0
    worst = found[300]
    assert bad[0] in texts[300][worst.worst_start:worst.worst_end]


def test_factor_scores_equal_the_sum_over_all_pairs():
    table = np.random.default_rng(2).normal(0, 0.3, (quality_model.SLOTS, 4))
    row = quality_model.features("some words in a text, some MORE!", 30.0)
    x = quality_model.values(np.array([len(row)]))
    z = 0.1 + x @ table[row, 0] + sum(x[i] * x[j] * (table[row[i], 1:] @ table[row[j], 1:]) for i in range(len(row)) for j in range(i))
    assert quality_model.FactorModel(0.1, table).score([row])[0] == pytest.approx(1 / (1 + np.exp(-z)))


def test_quality_model_judges_held_out_texts(spark, docs):
    texts = [invented(k, 60) if k % 2 else invented(k, 60).replace(" w", " $$ ") for k in range(400)]
    good = np.array([k % 2 for k in range(400)], dtype=float)
    model = quality_model.fit_factors([quality_model.features(t, None) for t in texts[:300]], good[:300])
    rows = spark.createDataFrame(list(enumerate(texts))[300:], "doc_id long, text string")
    assert np.mean([(r.score >= 0.5) == good[r.doc_id] for r in quality_model.score_quality(rows, model).collect()]) > 0.95
    assert quality_model.score_quality(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()


def test_known_words_are_not_copied_for_new_ones():
    encode = tokens.TextEncoder(tokenizer_file("word_bpe_49k.json"))
    encode.ids(["some words"])
    assert encode._known({"some", "others"}) is encode.memory
