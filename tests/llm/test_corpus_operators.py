"""Each corpus operator against a plain version of what it promises, on small texts made up here."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from taskgrid.llm import (
    byte_model,
    decontamination,
    line_dedup,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    simhash,
    url_templates,
    warc,
)

PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix odd potions near old stone bridges".split()


def prose(seed, n):
    """n made-up words in an order that depends on the seed."""
    rng = np.random.default_rng(seed)
    return " ".join(PROSE[i] + str(j % 7) for i, j in rng.integers(0, 1000, (n, 2)) % [len(PROSE), 1000])


ODD = [None, "", " \t\n\x0b\f\r ", "one", "two words", "x " * 30_000, "a" * 50_000, "é ü ß\n\n  \n", "7" * 20_000]
TEXTS = [*ODD, *(prose(i, 80) for i in range(12)), prose(3, 80), prose(3, 80) + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"site{i % 3}" if i % 5 else None, 1, "x") for i, t in enumerate(TEXTS)]
    # The last columns have names that operators might use inside.
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n bigint, key string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.filter("false")


def test_quality_measures(docs, no_docs):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + j for places in seen.values() if len(places) > 1 for i in places for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    for row in quality_rules.judge_quality(docs).collect():
        expected = measure(TEXTS[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[3] > expected[0])
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_bad_host_takes_its_documents_along(spark):
    rows = [(i, prose(i, 60) if i % 10 == 0 else "bad", "farm") for i in range(200)]
    rows += [(1000 + i, prose(i, 60), f"good{i % 9}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {1000 + i for i in range(200)}


def test_host_verdicts_equal_plain_ones(spark):
    rng = np.random.default_rng(2)
    rows = []
    for host in range(12):
        # Every other host is spoilt by one kind of fault, which grows with its number.
        for _ in range(int(rng.integers(1, 60))):
            bad = rng.random() < host / 12
            text = prose(len(rows), 60) + (" #" * 20 if host % 3 == 0 else "\nsame" * 90 if host % 3 == 1 else "") * bad
            rows.append((len(rows), text if host % 3 < 2 or not bad else "few words", f"h{host}"))
    found = quality_rules.judge_quality(spark.createDataFrame([*rows, (None, "#" * 90, None)], "doc_id bigint, text string, source string"))
    got = {r.source: r.host_rejected for r in found.collect() if r.source}

    def failures(text):
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words) < 50, 2 * len(repeated) > len(words), symbols > 0.1 * len(words), len(lines) - len(set(lines)) > 0.3 * len(lines)

    hosts = {}
    for _, text, host in rows:
        hosts.setdefault(host, []).append(failures(text))
    sizes = np.array([len(f) for f in hosts.values()])
    rates = np.array([np.mean(f, axis=0) for f in hosts.values()])
    expected = np.zeros(len(hosts), bool)
    for rate in rates.T:
        mean = rate.mean()
        if mean:
            spread = max(rate.var() - mean * (1 - mean) * (1 / sizes).mean(), 1e-9)
            weight = np.clip(mean * (1 - mean) / spread - 1, 1, 1000)
            expected |= (rate * sizes + mean * weight) / (sizes + weight) > 0.5
    assert got == dict(zip(hosts, expected.tolist(), strict=True)) and 0 < expected.sum() < len(hosts)
    # A document is rejected for its own faults only if they are the basic ones.
    assert all(r.kept == (not r.base_failed and not r.host_rejected) for r in found.filter("source is not null").collect())


def test_archive_round_trip(spark, tmp_path):
    long = "<p>" + "größe\r\n\r\nWARC/1.1 " * 80
    pages = [(1, "http://a/x y", long), (2, None, long), (9, "http://b", long), (3, "u", None), (4, "u", "short"), (5, "v", "short")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        row, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        revisit = page_id in (1, 2)
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == ("<urn:page:9>" if revisit else None)
        assert (row.payload is None) if revisit else (bytes(row.payload) == payload)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
    found = warc.read_archives(spark, path, payload=False).filter("record_type = 'revisit' and payload_bytes > 5")
    assert sorted(r.record_id for r in found.collect()) == ["<urn:page:1>", "<urn:page:2>"]


def test_pages_without_id_are_archived(spark, tmp_path):
    html = "<p>" + "long page " * 200
    pages = [(None, "http://a.example/", "short"), (None, "http://b.example/", html), (5, "http://c.example/", html)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = warc.archive_pages(spark, str(tmp_path)).collect()
    assert {(r.page_id, r.target_uri, r.payload_bytes) for r in rows} == {(i, url, len(text)) for i, url, text in pages}
    assert len(rows) == 3


def test_byte_model_is_a_distribution_and_learns(spark, docs, no_docs):
    rows = byte_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    words = {r.doc_id: re.findall(rb"[^\x20\x09-\x0D]+", (TEXTS[r.doc_id] or "").encode().lower()) + [None] for r in rows}
    train = [w for i, own in words.items() if i % 5 != 1 for w in own]
    counts = {w: train.count(w) for w in set(train)}
    for r in rows:
        expected = sum(
            np.log10((counts.get(w, 0) + 0.5) / (len(train) + 0.5 * (len(counts) + 1))) for w in words[r.doc_id]
        )
        assert r.base_score == pytest.approx(expected)
        assert (r.n_tokens, r.train_tokens) == (len(words[r.doc_id]), len(train))
        assert r.n_known == sum(w in counts for w in words[r.doc_id])
    # Held-out prose, made of known words, needs well under half of the eight bits a byte.
    held_out = [r for r in rows if r.held_out and r.doc_id > 8]
    assert held_out and all(r.score > -0.4 * np.log10(256) * len(TEXTS[r.doc_id]) for r in held_out)
    assert byte_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_byte_model_drops_no_sequence(spark, docs, monkeypatch):
    # Of three million positions, the model has seen those of the last words only once.
    rare = "vexing jackdaws quiz my big sphinx"
    texts = ["ab" * 500_000] * 3 + [rare, rare]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    score = byte_model.score_texts(rows, F.col("doc_id") == 4).filter("held_out").first().score
    assert score > -0.2 * np.log10(256) * len(rare)

    def scores():
        return {r.doc_id: r.score for r in byte_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}

    whole = scores()
    for sent in (0, 300):
        monkeypatch.setattr(byte_model, "SENT_SEQUENCES", sent)
        assert scores() == pytest.approx(whole)


def test_byte_probabilities_sum_to_one():
    data, ends = byte_model.join_texts([b"abracadabra", b"", b"banana"], byte_model.ORDER)
    keys, n = byte_model.count_keys(byte_model._sequences(data, ends))
    parts = {length: byte_model.count_keys(byte_model._shorter(keys, length), n) for length in range(1, byte_model.ORDER + 2)}
    rows = [(length, int(k) >> 8, int(k) & 255, int(c)) for length, (ks, cs) in parts.items() for k, c in zip(ks, cs, strict=True)]
    columns = np.array([(*r, sum(s[3] for s in rows if s[:2] == r[:2]), sum(s[:2] == r[:2] for s in rows)) for r in rows]).T
    model = byte_model.ByteModel(*columns)
    for context in (b"racad", b"xxxxx", b"\xff\xff\xff\xff\xff", b"xxana"):
        packed = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint64)
        assert (10 ** model.log10(packed)).sum() == pytest.approx(1)


def plain_groups(prints):
    """Smallest reachable id of each fingerprint's owner, comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicate_groups(docs, no_docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.group_near_duplicates(docs).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)
    kept = simhash.keep_first_of_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(plain_groups(prints).values())
    assert kept.columns == docs.columns
    assert simhash.group_near_duplicates(no_docs).count() == 0


def test_unlike_texts_with_one_id_stay(spark):
    rows = [(1, prose(1, 80)), (1, prose(2, 80)), (1, prose(2, 80)), (2, prose(1, 80)), (None, prose(1, 80))]
    kept = simhash.keep_first_of_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*rows[:2], rows[4]], key=str)


def test_links_within_the_radius_are_never_missed(spark):
    rng = np.random.default_rng(5)
    prints = {}
    for start in rng.integers(0, 2**62, 8).tolist():
        for _ in range(12):
            # Chains: each one differs from the last in up to three bits.
            for bit in rng.integers(0, 64, rng.integers(1, 4)).tolist():
                start ^= 1 << bit
            prints[len(prints)] = start
    table = spark.createDataFrame([(simhash._signed(p), i) for i, p in prints.items()], "fingerprint bigint, node bigint")
    edges = simhash.link_fingerprints(table.dropDuplicates(["fingerprint"]))
    found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints)


def test_boilerplate_lines(spark):
    footer, rare = "All rights reserved.", "Seen on few sites."
    texts = [f"{prose(i, 9)}\n {footer}\n\n{rare if i < 4 else 'x'}" for i in range(6)] + [None, ""]
    rows = [(i, t, f"site{i}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_removed_before bigint")
    cleaned = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=5).collect()}
    for i, text in enumerate(texts):
        expected = text.replace(f"\n {footer}", "") if text and 0 < i else text
        assert cleaned[i].text == expected
        assert cleaned[i].n_removed == int(expected != text)
    assert line_dedup.remove_boilerplate(docs.filter("false")).count() == 0


def test_lines_at_the_limit_and_rows_that_share_an_id(spark):
    rng = np.random.default_rng(6)
    # Line k stands on k sites, on some of them several times.
    lines = [(k, site) for k in range(1, 12) for site in range(k) for _ in range(int(rng.integers(1, 4)))]
    rows = [(i % 20, f"own {i}\n line {k} \nend {i}", f"s{site}") for i, (k, site) in enumerate(lines)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    cleaned = [r.text for r in line_dedup.remove_boilerplate(docs, min_sites=7).collect()]
    assert sorted(t.split("\n")[0] for t in cleaned) == sorted(f"own {i}" for i in range(len(rows)))
    for k in range(1, 12):
        count = sum(f" line {k} " in t.split("\n") for t in cleaned)
        assert count == (1 if k >= 7 else sum(line == k for line, _ in lines))


def test_url_verdicts(spark):
    urls = {
        "http://A.Example.com/en/1?q=/x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://b.net/es/é": ("b.net", "/es/é", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_templates_learn_from_rules(spark):
    rows = [(i, f"http://shop.org/{'buy' if i % 2 else 'read'}/{i}/{'old' if i % 4 < 2 else 'new'}") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    rules = [(f"shop.org/buy/{i}/", "block") for i in range(1, 80, 2)] + [(f"shop.org/read/{i}/", "allow") for i in range(0, 80, 2)]
    found = url_templates.judge_urls(pages, rules).filter("rule is null")
    assert {(r.template.split("/")[0], r.verdict) for r in found.collect()} == {("buy", "block"), ("read", "allow")}


def test_templates_are_trees_from_the_root(spark):
    rng = np.random.default_rng(8)
    segments = ["a", "b", "c", "rare", "x y"]
    paths = [[segments[i] for i in rng.choice(5, rng.integers(0, 5), p=[0.4, 0.3, 0.2, 0.02, 0.08])] for _ in range(700)]
    paths += [["deep"] * 40] * 12 + [[], ["*"]]

    def grow(members, branch, level):
        below = [m for m in members if len(paths[m]) > level]
        for m in members:
            if len(paths[m]) <= level:
                yield m, "/".join(branch)
        counts = {}
        for m in below:
            counts.setdefault(paths[m][level], []).append(m)
        rare = [m for same in counts.values() if len(same) < 10 for m in same]
        for segment, same in [*((s, v) for s, v in counts.items() if len(v) >= 10), ("*", rare)]:
            yield from grow(same, [*branch, segment], level + 1) if same else ()

    urls = [(i, f"http://h{i % 2}.org/" + "/".join(path)) for i, path in enumerate(paths)]
    found = {r.page_id: r.template for r in url_templates.judge_urls(spark.createDataFrame(urls, "page_id bigint, url string")).collect()}
    paths = [[*p[:16], "/".join(p[16:])] if len(p) > 16 else p for p in paths]
    expected = {m: t for host in range(2) for m, t in grow([i for i in range(len(paths)) if i % 2 == host], [], 0)}
    differing = {m for m in found if found[m] != expected[m]}
    # Six deep paths a host are too few for a branch.
    assert not differing, [(paths[m], found[m], expected[m]) for m in list(differing)[:3]]


def test_rules_of_one_host_do_not_reach_others(spark):
    urls = [f"http://www{i % 9}.example.com/en/{i}" for i in range(300)] + [f"http://other.org/en/{i}" for i in range(300)]
    pages = spark.createDataFrame([*enumerate(urls), (0, None), (0, None)], "page_id bigint, url string")
    found = url_templates.judge_urls(pages)
    assert found.filter("host = 'other.org' and verdict = 'block'").isEmpty()
    assert found.filter("host = ''").count() == 2
    assert url_templates.judge_urls(pages.filter("false")).isEmpty()


def test_benchmark_items(spark, docs):
    items = [(0, prose(50, 30)), (1, prose(51, 12)), (2, None), (3, " "), (4, "tiny item"), (0, prose(52, 40))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    changed = prose(50, 30).split()
    changed[-1] = "other"
    rows = [
        (100, prose(1, 40) + "\n" + prose(50, 30).upper() + " " + prose(2, 40)),
        (101, prose(51, 12)),
        (102, " ".join(changed) + " " + prose(5, 9)),
        (103, " ".join(prose(50, 30).split()[:15])),
        (104, "a Tiny  item here"),
    ]
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = decontamination.find_benchmark_items(mixed, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1), (102, 0), (104, 4)}
    assert found.filter("doc_id = 100").first().first_word == 40
    assert 100 not in {r.doc_id for r in decontamination.keep_uncontaminated(mixed, benchmark).collect()}
    assert decontamination.find_benchmark_items(mixed, benchmark.filter("false")).count() == 0


@pytest.mark.parametrize("radius", [0, 2, 7, 8, 19, 64])
def test_block_index_finds_all_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 63, 5, np.uint64)
    # Each centre with 0 to 39 changed bits, and repeated fingerprints.
    changes = [sum(1 << int(b) for b in rng.choice(64, n % 40, replace=False)) for n in range(300)]
    prints = np.concatenate([centres[np.arange(300) % 5] ^ np.array(changes, np.uint64), centres, centres])
    index = decontamination.BlockIndex(prints, radius)
    for centre in centres:
        expected = [i for i, p in enumerate(prints) if (int(p) ^ int(centre)).bit_count() <= radius]
        assert index.find(centre).tolist() == expected


def test_items_at_the_least_similarity_are_found(spark):
    # 49 words have 45 shingles. Other last words change five of them: 40 of 50 are shared.
    items = [[f"w{n}" for n in np.random.default_rng(i).integers(0, 10**9, 49)] for i in range(400)]
    schema = "doc_id bigint, text string"
    altered = spark.createDataFrame([(i, " ".join(words[:-5] + list("vwxyz"))) for i, words in enumerate(items)], schema)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = decontamination.find_benchmark_items(altered, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(i, i, 0.8) for i in range(400)}


def test_filters_judge_each_row(spark):
    item, good = prose(50, 30), prose(1, 80)
    leaked = f"{prose(2, 60)} {item}"
    rows = [(i, None, text) for i in (1, None) for text in (good, "too short", leaked)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    kept = quality_rules.keep_good_documents(docs)
    assert sorted(r.text for r in kept.collect()) == sorted([good, leaked] * 2)
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    assert [r.text for r in decontamination.keep_uncontaminated(kept, benchmark).collect()] == [good] * 2
    assert kept.columns == docs.columns


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    item = prose(50, 30)
    texts = [prose(1, 80), prose(1, 80).upper(), "too short", f"{prose(2, 60)} {item}", prose(3, 90), None, prose(4, 3000)]
    rows = [(i, f"site{i}", t, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {0, 4, 6}
    assert max(r.piece for r in pieces if r.doc_id == 6) > 0


# Addresses, numbers and keys below are made up for these tests.
PRIVATE = [
    "write to jo.doe+x@mail.example.com, or a@b.c_d@e.f or x@y",
    "é 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (408) 555-7800 +12 3",
]
SECRET = [
    "PassWord = 'hunter22' token:abc token=\"token\":abcdef api-key api_key=>x",
    "AKIA" + "Q7" * 8 + " AKIAQ7 " + "0f" * 12 + "g" + "0f" * 11,
]


def test_personal_data(spark, docs):
    rows = [(100 + i, t) for i, t in enumerate(PRIVATE)]
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {
        r.doc_id: [(dict(rows)[r.doc_id][s.start : s.end], s.kind) for s in r.found if s.base]
        for r in personal_data.find_personal_data(mixed).collect()
        if r.doc_id >= 100 or any(s.base for s in r.found)
    }
    assert found == {
        100: [("jo.doe+x@mail.example.com", "email"), ("a@b.c", "email"), ("_d@e.f", "email")],
        101: [("10.0.0.255", "ip"), ("1.2.3.4", "ip"), ("5.6.7.8", "ip")],
        102: [("4111 1111 1111 1111", "card"), ("+1 (408) 555-7800", "phone")],
    }


def card_number(seed, valid=True):
    """A made-up card number with a right or wrong check digit."""
    digits = "4" + "".join(map(str, np.random.default_rng(seed).integers(0, 10, 14)))
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits))
    return digits + str((-total + (not valid)) % 10)


def test_card_numbers_side_by_side(spark):
    texts = [f"paid by card {card_number(i)} today" for i in range(60)]
    texts += [f"order no. 9{card_number(i, valid=False)[1:]}_x shipped" for i in range(60)]
    a, b = card_number(100), card_number(101)
    grouped = " ".join(re.findall("....", a))
    texts += [f"paid by card {a} {b} today", f"paid by card {b}-{grouped} {b} today"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(rows).filter("doc_id >= 120").collect()}
    assert [texts[120][s.start : s.end] for s in found[120]] == [a, b]
    assert [texts[121][s.start : s.end] for s in found[121]] == [b, grouped, b]
    assert not any(s.base or s.kind != "card" for spans in found.values() for s in spans)


def test_copied_spans_do_not_fill_the_sample(spark):
    rows = [(card_number(i), "paid by card ", " today", "card", True, True) for i in range(90)]
    rows += [("9" + card_number(i, valid=False)[1:], "order no. ", "_x shipped", "card", False, True) for i in range(90)]
    rows.append((card_number(100), "paid by card ", " today", "card_part", False, False))
    spans = spark.createDataFrame(rows, "value string, before string, after string, kind string, strict boolean, checked boolean")
    first = spans.filter("checked").orderBy(F.xxhash64("value", "before", "after")).limit(1)
    copied = spans.union(first.crossJoin(spark.range(500)).drop("id"))
    assert personal_data.score_spans(copied).filter("extra").count() == 1


def test_trees_learn_from_all_spans(spark):
    # Made-up numbers; the false ones all have greater hashes than the 25,000 real ones.
    number = F.lpad(F.col("id").cast("string"), 15, "0")
    kinds = {"real": ("4", "paid by card ", " today"), "false": ("9", "order no. ", "_x shipped")}
    spans = {
        name: spark.range(60_000).select(
            F.concat(F.lit(first), number).alias("value"), F.lit(before).alias("before"), F.lit(after).alias("after"),
            F.lit("card").alias("kind"), F.lit(name == "real").alias("strict"), F.lit(True).alias("checked"),
        )
        for name, (first, before, after) in kinds.items()
    }
    order = F.xxhash64("value", "before", "after")
    real, false = spans["real"].filter(order < 0).limit(25_000), spans["false"].filter(order > 0).limit(2_000)
    part = spans["real"].limit(1).withColumns({"kind": F.lit("card_part"), "strict": F.lit(False), "checked": F.lit(False)})
    assert personal_data.score_spans(real.union(false).union(part)).filter("extra").count() == 1


def test_secrets_are_scanned_once(spark, docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = [(100 + i, t) for i, t in enumerate(SECRET)] + [(200, SECRET[0])]
    mixed = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = dict(enumerate(TEXTS)) | dict(rows)
    first = secret_scan.find_secrets(mixed, ledger).filter("size(found) > 0").collect()
    found = {r.doc_id: [(texts[r.doc_id][s.start : s.end], s.kind) for s in r.found] for r in first}
    assert found[100] == found[200] == [("PassWord = 'hunter22", "assign")]
    assert found[101] == [("AKIA" + "Q7" * 8, "access"), ("0f" * 12, "hex")]
    # The long runs of one character are hexadecimal digits as well.
    assert set(found) == {6, 8, 100, 101, 200}
    entries = spark.read.parquet(ledger).count()
    assert entries == len({t or "" for _, t in rows} | {t or "" for t in TEXTS})
    again = secret_scan.find_secrets(mixed, ledger)
    assert again.filter("size(found) > 0").count() == 5
    assert spark.read.parquet(ledger).count() == entries
    newer = [secret_scan.Pattern("wizard.1", "wizards[0-9]")]
    assert secret_scan.find_secrets(mixed, ledger, newer).filter("size(found) > 0").count() >= 12
    assert spark.read.parquet(ledger).count() == 2 * entries


def test_packing(docs, no_docs):
    tokenizer = packing.WordIds(packing.default_tokenizer()).tokenizer
    rows = packing.pack_texts(docs, packing.default_tokenizer()).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for n, start in enumerate(range(0, len(ids), packing.SEQUENCE_TOKENS)):
            own = ids[start : start + packing.SEQUENCE_TOKENS]
            row = pieces.pop((i, n))
            assert (row.start, row.length, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not pieces
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS
    assert packing.pack_texts(no_docs, packing.default_tokenizer()).count() == 0


def test_plan_is_close_to_the_bound():
    rng = np.random.default_rng(2)
    histogram = {int(n): int(c) for n, c in zip(rng.choice(500, 200, False) + 1, rng.integers(1, 90, 200), strict=True)}
    plan = packing.plan_sequences(histogram, 512)
    packed = {}
    for times, pieces in plan:
        assert sum(n * each for n, each in pieces.items()) <= 512
        for n, each in pieces.items():
            packed[n] = packed.get(n, 0) + times * each
    assert packed == histogram
    halves = sum(c for n, c in histogram.items() if n > 256)
    assert sum(t for t, _ in plan) <= 1.03 * max(halves, sum(n * c for n, c in histogram.items()) / 512) + 1
