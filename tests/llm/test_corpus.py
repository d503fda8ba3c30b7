"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, names, numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cairn.llm import (exact_dedup, language_id, line_dedup, mixing, near_dedup, packing, passages, personal_data,
                       quality, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = invented(1, 300)
    edited = long.split(" ")
    edited[150] = "changed"
    shared = invented(2, 60)
    return {1: long, 2: long, 3: " ".join(edited), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "ONE two", 9: "a" * 5000,
            10: shared + invented(3, 100), 11: invented(4, 100) + shared, 12: "é€𝄞 " * 80, 13: invented(5, 9000),
            14: shared + "\n" + shared}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, None if k % 3 else f"s{k % 4}", len(t or "")) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("block", [exact_dedup.BLOCK, 1])
def test_exact_copies(documents, empty, texts, monkeypatch, block):
    monkeypatch.setattr(exact_dedup, "BLOCK", block)
    documents = documents.withColumn("body", documents["lang"]).withColumn("dropped_id", documents["doc_id"])
    for keep, best in (("largest", max), ("smallest", min)):
        found = by_id(exact_dedup.group_copies(documents, keep=keep))
        for key, text in texts.items():
            group = [k for k, t in texts.items() if (t or "") == (text or "")]
            row = found[key]
            assert (row.keep_id, row.group_size, row.kept) == (best(group), len(group), key == best(group))
            assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.drop_copies(documents).columns == documents.columns
    assert exact_dedup.group_copies(empty).count() == 0


def test_near_copies_match_all_pairs(documents, empty, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    component = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = by_id(near_dedup.near_duplicates(documents))
    assert {k: r.component_id for k, r in found.items()} == component
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_clusters_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 800)
    base = invented(11, 200).split(" ")
    rows = []
    for key in range(30):
        words = list(base)
        for place in range(key):
            words[6 * place] = f"x{key}"
        rows.append((key, " ".join(words), None, None, 0))
    sets = [{tuple(WORD.findall(r[1])[k:k + 5]) for k in range(196)} for r in rows]
    component = list(range(30))
    for a in range(30):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)))
    assert [found[k].component_id for k in range(30)] == component


@pytest.fixture()
def searched(monkeypatch) -> list[tuple[int, int]]:
    """Copies of texts, and those in the largest group, of each search for near copies."""
    search, sizes = near_dedup._search, []

    def watched(documents, members, *options):
        groups = [row["count"] for row in members.groupBy("cluster", "block").count().collect()]
        sizes.append((sum(groups), max(groups, default=0)))
        return search(documents, members, *options)

    monkeypatch.setattr(near_dedup, "_search", watched)
    return sizes


def loosely_similar(count: int) -> list[tuple]:
    base = invented(21, 200).split(" ")
    starts = [key * 37 % 160 for key in range(count)]
    return [(key, " ".join(base[:start] + invented(100 + key, 40).split(" ") + base[start + 40:]), None, None, 0)
            for key, start in enumerate(starts)]


def test_loosely_similar_texts_are_searched_in_small_groups(spark, monkeypatch, searched):
    monkeypatch.setattr(near_dedup, "BLOCK", 3200)
    rows = loosely_similar(150)
    rows += [(200 + key, rows[key][1] + " more", None, None, 0) for key in range(0, 150, 5)]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)))
    assert {k: r.component_id for k, r in found.items()} == {r[0]: r[0] % 200 for r in rows}
    assert len(searched) == 2 and max(largest for _, largest in searched) <= 4 * 16


def test_loosely_similar_texts_travel_once(spark, searched):
    for count in (100, 200):
        near_dedup.near_duplicates(spark.createDataFrame(loosely_similar(count), SCHEMA)).count()
    assert [copies for copies, _ in searched] == [100, 200]


def assert_matches_a_walk(found, texts):
    seen = set()
    for key in sorted(texts):
        content = (texts[key] or "").encode()
        gone = np.zeros(len(content), bool)
        for k in range(len(content) - 99):
            gone[k:k + 100] |= content[k:k + 100] in seen
            seen.add(content[k:k + 100])
        kept = bytes(b for b, g in zip(content, gone) if not g)
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        assert tuple(found[key]) == (key, kept, len(content), int(gone.sum()), spans)


def test_search_for_passages_needs_little_memory():
    pick = np.random.default_rng(6)
    # Random letters, made up for the test.
    texts = [bytes(pick.integers(97, 123, 4000, np.uint8)).decode() for _ in range(500)]
    batch = pa.record_batch([pa.array(range(500)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    rows = sum(found.num_rows for found in passages._scan(100)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 500
    assert peak < 60e6


def test_repeated_passages_match_a_walk_over_all_strings(documents, empty, texts):
    assert_matches_a_walk(by_id(passages.remove_repeated_passages(documents)), texts)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_strings_of_a_common_signature_are_spread(spark, monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", 3)
    resolve = passages._resolve

    def watched(length):
        inner = resolve(length)

        def checked(batches):
            held = list(batches)
            signatures = [s for batch in held for s in batch.column("signature").to_pylist()]
            assert all(signatures.count(s) <= 3 for s in signatures)
            yield from inner(iter(held))

        return checked

    monkeypatch.setattr(passages, "_resolve", watched)
    shared = invented(31, 30)
    texts = {k: invented(40 + k, 20) + shared[k:] + invented(60 + k, 20) for k in range(12)}
    texts |= {20: shared * 2, 21: invented(80, 40), 22: invented(80, 40)[5:] + "é"}
    rows = [(k, t, None, None, 0) for k, t in texts.items()]
    assert_matches_a_walk(by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))), texts)


def test_suffix_order():
    texts = [b"banana", b"ananas", b"", b"nab"]
    owner, begin = passages.suffix_order(texts)
    suffixes = [texts[o][b:] for o, b in zip(owner, begin)]
    assert suffixes == sorted(suffixes) and len(suffixes) == sum(len(t) + 1 for t in texts)


def test_personal_data(spark, empty):
    text = ("Write to ann.b@mail.example.com or x@y. 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111, "
            "not 4111 1111 1111 1112. Call +1 (555) 010-9999. Bank account GB82 WEST 1234 5698 7654 32.")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "é a@b.c@d.e @@ " + "9" * 6000)], "doc_id long, text string")
    found = by_id(personal_data.summarise(personal_data.find_personal_data(rows)))
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert "iban:" in found[1].spans and "email:9:31" in found[1].spans
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].spans == "email:2:7"
    assert personal_data.find_personal_data(empty).count() == 0


def test_packing_round_trip(documents, empty, texts):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(documents).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for key, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        end = 0
        for row in sorted(pieces[key], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (end, len(ids))
            end += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:end].tobytes())
        assert end == len(ids)
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 1024
    assert packing.pack(empty).count() == 0


@pytest.mark.parametrize("size", [1, 7, 64])
def test_cuts_are_in_order_and_short_enough(size):
    cuts = packing.cut_windows(np.arange(500) % 11 == 0, np.array([100, 130, 500]), size)
    assert cuts[-1] == 500 and max(np.diff([0, *cuts])) <= size and min(np.diff([0, *cuts])) > 0


def test_cuts_cost_least():
    pick, size, total = np.random.default_rng(5), 64, 1500
    sentence = pick.random(total) < 0.08
    ends = np.append(np.flatnonzero(pick.random(total - 1) < 0.02) + 1, total)
    costs = {k: packing.WORD_CUT for k in range(packing.GRID, total, packing.GRID)}
    costs |= dict.fromkeys((np.flatnonzero(sentence) + 1).tolist(), packing.SENTENCE_CUT) | dict.fromkeys(ends.tolist(), 0)
    least = {0: 0}
    for place in sorted(costs):
        least[place] = costs[place] + min(v + size - place + k for k, v in least.items() if place - k <= size)
    cuts = packing.cut_windows(sentence, ends, size)
    assert sum(costs[k] for k in cuts) + len(cuts) * size - total == least[total]


def test_languages_on_held_out_documents(spark, data_root, empty):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    models = language_id.fit(stored.filter("crc32(cast(doc_id as string)) % 5 <> 0"))
    held = stored.filter("crc32(cast(doc_id as string)) % 5 = 0")
    found = language_id.identify(held, models).join(held.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97 and found["rejected"].mean() < 0.01
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "жжщщ юэыъ " * 50)], "doc_id long, text string")
    rows = by_id(language_id.identify(odd, models))
    assert rows[1].lang_pred == rows[2].lang_pred == "und" and all(r.rejected for r in rows.values())
    assert language_id.fit(empty) is None
    assert {r.lang_pred for r in language_id.identify(odd, None).collect()} == {"und"}


def test_mix_reaches_its_targets(spark, documents, empty):
    rows = [(k, invented(k, 20 + k % 50), None, f"s{k % 7}" if k % 9 else None, 0) for k in range(700)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert (mixed["taken"] <= 2 * mixed["size"]).all() and len(mixed) == 700
    sources = mixed.groupby(["source_size", "target"], as_index=False)["taken"].sum()
    assert len(sources) == 8 and (abs(sources["taken"] - sources["target"]) <= 0.02 * sources["target"]).all()
    assert sources["target"].sum() == pytest.approx(1.5 * sources["source_size"].sum())
    assert mixing.mix_sources(documents).count() == documents.count() and mixing.mix_sources(empty).count() == 0


def test_histograms_are_summed_before_they_go_to_one_task(documents, monkeypatch):
    plans, keep = [], mixing.checkpointed

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(mixing, "checkpointed", watched)
    mixing.mix_sources(documents)
    summed = r"Exchange SinglePartition, REPARTITION_BY_NUM[^\n]*\n[ :+-]*HashAggregate\(keys=\[origin[^\n]*bucket"
    assert sum(bool(re.search(summed, plan)) for plan in plans) == mixing.FILLS


def test_site_lines(spark, empty):
    rows = [(k, f"Menu\n{invented(k, 9)}\n\nend {k}", None, "big", 0) for k in range(40)] + [(99, None, None, None, 0)]
    found = by_id(line_dedup.drop_site_lines(spark.createDataFrame(rows, SCHEMA)))
    assert found[3].text == rows[3][1].removeprefix("Menu\n") and (found[3].n_lines, found[3].n_dropped) == (4, 1)
    assert found[99].text is None and line_dedup.drop_site_lines(empty).count() == 0


def test_small_sites_lose_lines_of_all_their_pages(spark):
    rows = [(k, f"Menu\n{invented(k, 9)}", None, "small", 0) for k in range(4)] + [(9, "Menu\nText", None, "single", 0)]
    found = by_id(line_dedup.drop_site_lines(spark.createDataFrame(rows, SCHEMA)))
    assert {k: r.text for k, r in found.items()} == {k: invented(k, 9) for k in range(4)} | {9: "Menu\nText"}


def test_url_rules_and_templates(spark):
    urls = ["https://Www.Example.com/en/1?q", "http://a.example.com/en/2#x", "x://b.net/es/9", "//no", None, "http://c.org"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert rows == {0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
                    1: ("a.example.com", "/en/2", "example.com/en/", "block"), 2: ("b.net", "/es/9", "net/es/", "block"),
                    3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("c.org", "", None, "allow")}


def test_only_labelled_templates_block_pages_without_a_rule(spark):
    urls = [f"x://b.net/{part}/{k}" for part in ("es", "fr", "en", "en/news") for k in range(40)]
    urls += [f"x://c.net/{k}" for k in range(40)]
    rules = (*url_filter.RULES, url_filter.Rule("block", "c.net", "/1"))
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules)
    verdicts = {(r.host, r.template, r.rule is None, r.verdict) for r in found.collect()}
    assert verdicts == {("b.net", "es/*", False, "block"), ("b.net", "fr/*", False, "block"), ("b.net", "en/*", True, "allow"),
                        ("b.net", "en/news/*", True, "allow"), ("c.net", "*", False, "block"), ("c.net", "*", True, "block")}


def expected_verdicts(urls: list[str | None], rules) -> list[tuple]:
    pages, segments = [], defaultdict(Counter)
    for url in urls:
        address = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = address.groups() if address else ("", "")
        fitting = [r for r in rules if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)]
        rule = max(fitting, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
        pages.append((host.lower(), path, rule))
        segments[host.lower()].update({(i, s) for i, s in enumerate(p for p in path.split("/") if p)})
    sizes = Counter(host for host, _, _ in pages)
    templates, shapes, hosts = (defaultdict(lambda: np.zeros(3)) for _ in range(3))
    placed = []
    for host, path, rule in pages:
        parts = [s if not re.search("[0-9]", s) and segments[host][i, s] >= 0.02 * sizes[host] else "*"
                 for i, s in enumerate(p for p in path.split("/") if p)]
        placed.append(((host, len(parts)), (host, *parts)))
        for group, key in ((templates, placed[-1][1]), (shapes, placed[-1][0]), (hosts, host)):
            group[key] += (1, rule is not None, rule is not None and rule.verdict == "block")
    overall = sum(h[2] for h in hosts.values()) / len(pages)
    verdicts = []
    for (host, _, rule), (shape, template) in zip(pages, placed):
        size, labelled, bad = templates[template]
        if labelled and abs(bad / labelled - shapes[shape][2] / shapes[shape][1]) <= 0.1:
            size, labelled, bad = shapes[shape]
        share = (hosts[host][2] / hosts[host][0] + 0.1 * overall) / 1.1
        purity = (bad + 0.1 * size * share) / (labelled + 0.1 * size)
        verdicts.append((rule.verdict if rule else "block" if purity >= 0.8 else "allow", round(purity, 9)))
    return verdicts


def test_url_verdicts_match_a_walk_and_stay_while_a_site_grows(spark):
    pick = random.Random(8)
    rules = (*url_filter.RULES, url_filter.Rule("block", "c.net", "/shop/1"), url_filter.Rule("allow", "d.org", "/a"),
             url_filter.Rule("block", "org", "/b/"))
    urls = [f"x://{pick.choice(['a.b.net', 'c.net', 'D.org', 'e.com', 'example.com'])}/{pick.choice(['en', 'es', 'fr', 'shop', 'b', 'a'])}"
            f"/{pick.choice(['', 'x/', 'y/'])}{pick.randrange(300)}{pick.choice(['', '?q', '#t'])}" for _ in range(600)] + [None, "odd", "x://"]
    expected = expected_verdicts(urls, rules)
    assert {"allow", "block"} == {verdict for verdict, _ in expected}
    for times in (1, 10):
        pages = spark.createDataFrame(list(enumerate(urls * times)), "page_id long, url string")
        found = sorted(url_filter.judge_urls(pages, rules=rules).collect())
        assert [(r.verdict, round(r.purity, 9)) for r in found] == expected * times


def test_quality_statistics_and_verdict(spark, documents, empty, data_root):
    run = "a b c d e f g h "
    rows = spark.createDataFrame([(1, run * 2 + "# x"), (2, "l m\nl m\n\n"), (3, None)], "doc_id long, text string")
    found = {k: tuple(r)[1:6] for k, r in by_id(quality.text_statistics(rows)).items()}
    assert found == {1: (18, 18, 1, 0, 16), 2: (4, 4, 0, 1, 0), 3: (0, 0, 0, 0, 0)}
    stored, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(stored, labels).join(labels, "doc_id").filter("not base_failed").toPandas()
    assert judged[judged["quality"] == 1]["kept"].mean() > 0.98 and judged[judged["quality"] == 0]["kept"].mean() < 0.2
    assert quality.judge_quality(empty, labels).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, f"{data_root}/odd")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()


def test_many_stretches_of_one_signature_are_resolved_in_parts(monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", 3)
    pick, length = random.Random(8), 6
    made = sorted((k // 2, 10 * (k % 2), "".join(pick.choices("ab", k=9)).encode()) for k in range(40))
    for signatures in ([7] * 40, [k // 8 for k in range(40)]):
        seen, expected, found = set(), set(), set()
        for (document, start, text), signature in zip(made, signatures):
            for k in range(len(text) - length + 1):
                if (string := (signature, text[k:k + length])) in seen:
                    expected |= {(document, start + i) for i in range(k, k + length)}
                seen.add(string)
        documents, starts, texts = zip(*made)
        held = pa.record_batch([pa.array(documents, pa.int64()), pa.array(starts, pa.int32()),
                                pa.array(signatures, pa.int64()), pa.array(texts, pa.binary())],
                               ["doc_id", "start", "signature", "content"])
        for batch in passages._resolve(length)(iter([held.slice(0, 25), held.slice(25)])):
            for row in batch.to_pylist():
                found |= {(row["doc_id"], i) for i in range(row["start"], row["stop"])}
        assert found == expected
