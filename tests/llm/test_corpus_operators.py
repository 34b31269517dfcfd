"""Corpus operators against brute-force versions on small rows made up here, odd rows among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from autorisk.llm import contamination, fixity, language_model, mixing, near_duplicates, quality_classifier, quality_rules, token_lengths, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, short, long, empty, null and repeated ones."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 5))) for _ in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(1, 60)))) for i in range(60)]
    for i in range(60, 110):
        copy = list(base)
        for _ in range(i % 5):
            copy[draw.randrange(120)] = draw.choice(words)
        rows.append((i, "\t".join(copy).upper() if i % 7 == 0 else " ".join(copy)))
    line = "same line here\n"
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "one"), (204, "ONE "), (205, "a b c d"), (206, "a b c d e"), (207, line * 9 + "#x <y>"),
             (208, " ".join(base * 40)), (209, "x" * 50_000), (210, " ".join(base[:100])), (3, "one"), (None, "a b c d")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    data = [(i, t, f"s{len(t or '') % 3}" if i != 205 else None, "en", -1, "x") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, source string, lang string, n long, count string").repartition(5)


def _lower_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_similar_documents_match_all_pairs(documents, rows):
    sets = []
    for _, text in rows:
        w = _lower_words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))
    assert Counter(map(tuple, near_duplicates.similar_documents(documents).collect())) == want


def test_large_groups_are_multiplied_in_blocks(documents, monkeypatch):
    whole = near_duplicates.similar_documents(documents).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 7)
    assert Counter(near_duplicates.similar_documents(documents).collect()) == Counter(whole)


def test_copies_of_a_text_are_indexed_once(spark):
    rows = [(k % 50, "one text that a third of all documents repeat") for k in range(100)] + [(k, f"text {k} that only a single one has") for k in range(100, 300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("doc_id as row_key", "doc_id", "text")
    sketches = near_duplicates.stored(documents.mapInArrow(near_duplicates._sketches(80, 5), near_duplicates._SKETCH.format(id="long")), "sketches")
    index = near_duplicates._index(sketches, near_duplicates._classes(sketches, 80))
    assert index.count() == index.select("mark").distinct().count() == 201


def test_quality_measures_match_a_plain_count(documents, rows):
    want = Counter()
    for i, text in rows:
        text = text or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        want[i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed] += 1
    judged = quality_rules.judge_quality(documents, documents.where("doc_id < 60")).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged) == want
    assert not any(r.kept and r.base_failed for r in judged)


def test_likelihood_ratio_matches_a_plain_count(spark):
    """Made-up texts that differ only in the stems of their words; every count is taken by hand."""
    good, bad = [f"{a}ing {b}ed {a}ly" for a in "kmp" for b in "rst"], [f"{a}ing {b}ed {a}ly" for a in "xyz" for b in "uvw"]
    texts = [*good, *bad, None, "one"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = {r.doc_id: r.grams for r in quality_rules.text_measures(documents).select("doc_id", "grams").collect()}
    assert [len(grams[k]) for k in (0, len(texts) - 2, len(texts) - 1)] == [5, 0, 1] and not {*grams[0]} & {*grams[len(good)]}
    trusted, raw = Counter(g for k in range(len(good)) for g in grams[k]), Counter(g for each in grams.values() for g in each)
    share = lambda g: raw[g] / raw.total()
    smooth = lambda g: (trusted[g] + quality_rules.BUCKETS * share(g)) / (trusted.total() + quality_rules.BUCKETS)
    want = {k: sum(math.log(smooth(g) / share(g)) for g in each) / max(1, len(each)) for k, each in grams.items()}
    least = sorted(want.values())[len(want) // 2]
    judged = quality_rules.judge_quality(documents, documents.where(F.col("doc_id") < len(good)), least_ratio=least).collect()
    assert {r.doc_id: r.log_ratio for r in judged} == pytest.approx(want, abs=1e-6)
    assert min(want[k] for k in range(len(good))) > max(want[k] for k in range(len(good), len(good + bad)))
    long = spark.createDataFrame([(k, " ".join(f"{stem}{n}ing" for n in range(12))) for k, stem in enumerate("aabb")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge_quality(long, long.where("doc_id < 2"), least_ratio=0.0).collect()} == {0: True, 1: True, 2: False, 3: False}


def test_every_trusted_document_counts(spark):
    trusted = spark.range(200_001).withColumnRenamed("id", "doc_id")
    last = trusted.orderBy(F.desc(F.xxhash64("doc_id"))).first().doc_id
    documents = spark.createDataFrame([(last, "the only trusted text of this small corpus")], "doc_id long, text string")
    assert quality_rules.judge_quality(documents, trusted).first().log_ratio == 0


def test_mix_meets_its_targets_and_repeats(documents, rows):
    plan = mixing.plan_mix(documents).collect()
    assert len(plan) == len(rows)
    sizes, weights = Counter(), {}
    for r in plan:
        sizes[r.source] += r["size"]
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s))):
        weights[source] = (5, 2, 1)[k % 3]
    full: set = set()
    while True:  # share the rest by weight until no source is above its limit
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[x] for x in weights if x not in full) for s in weights if s not in full}
        over = {s for s, x in share.items() if x > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for r in plan:
        assert r.target == pytest.approx(2 * sizes[r.source] if r.source in full else share[r.source])
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 2
    again = mixing.plan_mix(documents).collect()
    assert Counter(plan) == Counter(again)
    assert mixing.mix_documents(documents).count() == sum(r.copies for r in plan)


def test_mix_takes_what_the_targets_ask_for(spark):
    rows = [(n, f"s{n % 4}", "word " * (1 + n * n % 97)) for n in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    times: dict[int, int] = Counter()
    for seed in range(6):
        plan = mixing.plan_mix(documents, seed=seed).collect()
        taken, target = Counter(), {r.source: r.target for r in plan}
        for r in plan:
            rate = r.target / r.source_size
            assert math.floor(rate) <= r.copies <= math.ceil(rate)
            taken[r.source] += r.copies * r["size"]
            times[r.doc_id] += r.copies
        assert taken == pytest.approx(target, rel=0.02)
    assert len({times[n] for n in range(1, 4000, 4)}) > 1  # each seed takes other documents


def test_benchmark_windows_match_a_plain_search(spark, documents, rows):
    clean = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    base = clean(rows[60][1])
    items = [(1, " ".join(base[20:50])), (2, "a, b; C d"), (3, None), (4, "!!"), (5, " ".join(base[90:102])), (1, " ".join(base[20:50])), (6, " ".join(base[40:53])), (None, " ".join(base[60:80]))]
    found = contamination.find_benchmark_text(documents, spark.createDataFrame(items, "item_id long, text string"))
    want = Counter()
    for i, text in rows:
        w, hit, names = clean(text), set(), set()
        for item, question in items:
            q = clean(question)
            n = min(13, len(q))
            windows = {tuple(q[k : k + n]) for k in range(len(q) - n + 1)} if q else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.update([str(item)] if item is not None else [])
        want[i, len(w), len(hit), tuple(sorted(names))] += 1
    got = found.collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    texts = dict(rows)
    shown = next(r for r in got if r.doc_id == 60)
    assert clean(texts[60][shown.spans[0].begin : shown.spans[0].end])[:30] == base[20:50]


def test_benchmark_in_parts_gives_the_same_hits(spark, documents, rows, monkeypatch):
    words = rows[60][1].split()
    items = [(k, " ".join(words[k : k + 25])) for k in range(0, 90, 9)] + [(100, " ".join(words)), (101, "a b c d"), (101, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted(map(repr, contamination.find_benchmark_text(documents, benchmark).collect()))
    whole = found()
    monkeypatch.setattr(contamination, "MOST_BENCHMARK_WORDS", 40)
    assert found() == whole


def test_word_scores_match_plain_counts(documents, rows, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 50)
    learnt = Counter()
    for i, text in rows:
        if i is not None and i % 3:
            learnt.update([*_lower_words(text), None])
    n, v = sum(learnt.values()), len(learnt)
    want = Counter()
    for i, text in rows:
        w = [*_lower_words(text), None]
        want[i, len(w), sum(learnt[x] > 0 for x in w), n, round(sum(math.log10((learnt[x] + 1) / (n + v + 1)) for x in w), 4)] += 1
    scored = language_model.score_texts(documents.withColumn("learn", F.col("doc_id") % 3 != 0), language_model.read_pieces()).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == want
    assert all(-math.inf < r.score < 0 for r in scored)


def test_lattice_sums_all_segmentations():
    lattice = language_model.Lattice({b"a": math.log(0.5), b"ab": math.log(0.25)}, {b"b": math.log(0.5), b"c": math.log(0.25), b"bc": math.log(0.125)}, math.log(0.125), 2)
    # a|b|c, a|bc and ab|c
    assert math.exp(lattice.log_probability(b"abc")) == pytest.approx((0.5 * 0.5 * 0.25 + 0.5 * 0.125 + 0.25 * 0.25) * 0.125)


def test_text_scores_sum_all_segmentations(spark):
    """Each text's score is the product over its words of the sum over every way to cut them, and of its end."""
    texts = ["The cat sat", "the cats", "a cat, a hat", None, "the unseen xq"]
    documents = spark.createDataFrame([(k, t, k < 3) for k, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    pieces = language_model.read_pieces()
    learnt = Counter(w for t in texts[:3] for w in _lower_words(t))
    cutter, first, later = sentencepiece.SentencePieceProcessor(model_proto=pieces), Counter(), Counter()
    for word, n in learnt.items():
        begin, *rest = cutter.encode(word)
        first[begin] += n
        later.update({i: n * rest.count(i) for i in {*rest}})
    lattice = language_model.fit_lattice(pieces, [(i, first[i], later[i]) for i in {*first, *later}])

    def ways(word: bytes, weights: dict[bytes, float]) -> float:
        return sum(math.exp(weights[word[:k]]) * ways(word[k:], lattice.later) for k in range(1, len(word) + 1) if word[:k] in weights) if word else 1.0

    end = (3 + language_model.END) / (learnt.total() + 3 + 1)
    want = {k: math.log10(end) + sum(math.log10((1 - end) * math.exp(lattice.stop) * ways(w.encode(), lattice.first)) for w in _lower_words(t)) for k, t in enumerate(texts)}
    assert {r.doc_id: r.score for r in language_model.score_texts(documents, pieces).collect()} == pytest.approx(want)


def test_token_totals_answer_every_limit(documents, rows):
    lengths = token_lengths.token_lengths(documents, token_lengths.read_ranks())
    each = [r.n_tokens for r in lengths.collect()]
    for r in token_lengths.length_totals(lengths).collect():
        limit = r.n_tokens
        assert r.truncated_tokens == sum(min(x, limit) for x in each)
        assert (r.docs_over, r.tokens_over) == (sum(x > limit for x in each), sum(x for x in each if x > limit))


def test_url_rules(spark):
    rule = url_rules.Rule
    rules = [rule("net/", "block", True), rule("example.net/en/", "allow", True), rule("org/fr", "allow", True)]
    patterns = [rule("casino", "block"), rule("ad*frame", "block"), rule("casino-rules", "allow")]
    cases = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.net": ("notexample.net", "", None, "allow"),
        "https://x.org/french?a/": ("x.org", "/french", "org/fr", "allow"),
        "https://my-casino.com/": ("my-casino.com", "/", None, "block"),
        "https://mycasino.com/": ("mycasino.com", "/", None, "allow"),
        "https://y.com/casino-rules": ("y.com", "/casino-rules", None, "allow"),
        "https://y.com/advertframe": ("y.com", "/advertframe", None, "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, patterns).collect()}
    assert got == dict(enumerate(cases.values()))


def test_filter_list_syntax(spark):
    lines = ["! comment", "[Adblock Plus 2.0]", "||ads.example^", "/banner/*/img^", "|https://start.", ".swf|", "@@||good.ads.example^", "a.b##.ad", "x$image", "/ad[0-9]+/", ""]
    rules = url_rules.parse_filter_list(lines)
    assert [r.pattern for r in rules] == ["||ads.example^", "/banner/*/img^", "|start.", ".swf|", "||good.ads.example^"]
    cases = {
        "http://ads.example/": "||ads.example^", "http://a.ADS.example:80/x": "||ads.example^", "http://ads.example.com/": None, "http://bads.example/": None,
        "http://good.ads.example/": "||good.ads.example^", "http://x.y/banner/1/IMG?2": "/banner/*/img^", "http://x.y/banner/1/imgs": None,
        "http://start.org": "|start.", "http://re.start.org": None, "http://x.y/film.swf": ".swf|", "http://x.y/film.swf?1": None,
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    judged = url_rules.judge_urls(pages, [], rules)
    assert {r.page_id: r.pattern for r in judged.collect()} == dict(enumerate(cases.values()))
    assert {r.verdict for r in judged.where("pattern like '%good%' or pattern is null").collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), [], rules).isEmpty()


def test_index_finds_what_running_every_rule_finds(spark):
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ad", "go", "x1", "pix", "Shop", "é") for b in ("", "s", "er", "2", "-in", "_k", "\u212a")]
    some = lambda joints, n: "".join(pick.choice(words) + pick.choice(joints) for _ in range(n))
    lines = [pick.choice(["", "", "|", "||", "@@||", "*"]) + some(["", "*", "^", ".", "/", "-"], pick.randint(1, 4)) + pick.choice(["", "", "|", "^"]) for _ in range(10_000)]
    rules = [*url_rules.parse_filter_list(lines), *(url_rules.Rule(some(["*", "/", "."], 2), "block") for _ in range(500))]
    assert len(rules) > 10_000
    urls = ["http://" + some([".", "-", ""], 2) + pick.choice(["", "/"]) + some(["/", "?", "=", "_", ""], pick.randint(0, 4)) for _ in range(150)]
    ready = [(r, r.expression()) for r in rules]

    def plain(url):
        address = "".join(url_rules.split_url(url))
        fitting = [r for r, expression in ready if expression.match(address)]
        top = max((r.rank() for r in fitting), default=None)
        return min((r.pattern for r in fitting if r.rank() == top), default=None)

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r.pattern for r in url_rules.judge_urls(pages, [], rules).collect()}
    want = {n: plain(url) for n, url in enumerate(urls)}
    assert got == want and sum(p is not None for p in want.values()) > 50


def test_fixity_audit_finds_exactly_the_damage(spark):
    data = [(f"f{k % 3}", k // 3 * 40_000, bytes([k % 251]) * 20) for k in range(900)] + [("f0", 7, None), (None, 1, b"x")]
    kinds = "warc_file string, offset long, record binary"
    original = spark.createDataFrame(data, kinds)
    bad = {5: "changed", 77: "missing", 500: "changed"}  # damage made up for the test
    copy = [(f, o, b"?" + r if bad.get(k) == "changed" else r) for k, (f, o, r) in enumerate(data) if bad.get(k) != "missing"] + [("f9", 0, b"new")]
    got = {(r.warc_file, r.offset, r.fault) for r in fixity.find_corruption(original, spark.createDataFrame(copy, kinds)).collect()}
    assert got == {(*data[k][:2], fault) for k, fault in bad.items()} | {("f9", 0, "extra")}
    assert fixity.find_corruption(original, original).isEmpty()


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_held_out_accuracy(spark, data_root, kind):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    if kind == "toxic":
        scored = toxicity.score_toxicity(documents.withColumn("held_out", held_out), labels).where("held_out").withColumn("said", (F.col("score") >= 0.3).cast("int"))
    else:
        scored = quality_classifier.classify_quality(documents, labels.where(~held_out)).where(held_out).withColumn("said", F.col("kept").cast("int"))
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("said") == F.col(kind)).cast("int"))).first()[0]
    assert right >= 0.95


def test_empty_tables(spark, documents):
    none, items = documents.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        near_duplicates.similar_documents(none), quality_rules.judge_quality(none, labels), mixing.plan_mix(none), contamination.find_benchmark_text(none, items),
        toxicity.score_toxicity(none.withColumn("held_out", F.lit(False)), labels), quality_classifier.classify_quality(none, labels),
        language_model.score_texts(none.withColumn("learn", F.lit(True)), language_model.read_pieces()),
        token_lengths.length_totals(token_lengths.token_lengths(none, token_lengths.read_ranks())),
    ]
    assert all(r.isEmpty() for r in results)
    assert {r.n_hit for r in contamination.find_benchmark_text(documents, items).collect()} == {0}
    assert {r.score for r in toxicity.score_toxicity(documents.withColumn("held_out", F.lit(False)), labels).collect()} == {0.0}
