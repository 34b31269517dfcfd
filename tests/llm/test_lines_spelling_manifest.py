"""Common lines, spelling variants and the manifest against brute-force versions, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from autorisk.llm import common_lines, manifest, spelling

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _pages() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    shared = [f"Shared line {i}" for i in range(12)]
    rows = []
    for i in range(80):
        lines = [draw.choice([draw.choice(shared), draw.choice(shared).upper() + " \t", f"own {i} {draw.random()}", "", "  "]) for _ in range(draw.randint(1, 9))]
        rows.append((i, "\n".join(lines)))
    everywhere = "found in most\n" * 3 + "É\r\n"
    rows += [(100 + i, everywhere + f"tail {i}") for i in range(60)]
    return rows + [(None, None), (None, ""), (None, everywhere), (7, "repeated id"), (7, "repeated id"), (300, "\n"), (301, "long " * 50_000), (302, "x\n" * 5_000)]


@pytest.mark.parametrize("least, characters", [(10, 1), (3, 14), (1000, 1)])
def test_common_lines_match_counts_over_all_documents(spark, least, characters):
    rows = _pages()
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    split = [(i, (text or "").split("\n")) for i, text in rows]
    documents = Counter(k for _, lines in split for k in {key(line) for line in lines})
    stays = lambda line: len(key(line)) < characters or documents[key(line)] < least
    want = Counter((i, len(lines), sum(not stays(x) for x in lines), "\n".join(filter(stays, lines))) for i, lines in split)
    # Extra columns with the names of inner ones do not disturb.
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, batch int, id string").repartition(11)
    got = common_lines.drop_common_lines(frame, min_documents=least, min_characters=characters)
    assert Counter(map(tuple, got.collect())) == want
    assert common_lines.drop_common_lines(frame.limit(0)).collect() == []


def test_runs_settle_lines_whose_counts_lie_on_different_levels(spark):
    runs = common_lines.LineRuns(min_documents=6)
    assert runs.common() is None
    for batch in range(6):
        # Line 1 is in every batch once, line 2 only in five.
        runs.add(spark.createDataFrame([(1, 1)] + [(2, 2)] * (batch > 0) + [(9, batch)], "h1 long, h2 long"))
    assert len(runs.levels) == 2
    assert [(r.h1, r.documents) for r in runs.common().collect()] == [(1, 6)]
    runs.add(spark.createDataFrame([(2, 2), (1, 1)], "h1 long, h2 long"))
    assert sorted((r.h1, r.documents) for r in runs.common().collect()) == [(1, 6), (2, 6)]


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def test_sorted_scan_finds_all_pairs_one_edit_apart():
    draw = random.Random(1)
    for _ in range(500):
        start = "ab"[: draw.randrange(3)]
        words = sorted({start + "".join(draw.choice("abc") for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(1, 25))})
        want = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if _one_edit(words[i], words[j])]
        assert list(spelling.one_edit_pairs(words, len(start))) == want


def test_variants_match_all_pairs(spark):
    draw = random.Random(2)
    base = ["".join(draw.choice("abcdé") for _ in range(draw.randint(4, 9))) for _ in range(25)]
    texts: list[str | None] = [None, "", "123 ?"]
    for word in base:
        for times in (60, 9, 2, 1):
            at = draw.randrange(len(word))
            other = draw.choice([word, word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]])
            texts.append(", ".join([other.capitalize() if other.isascii() else other] * times))
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: c for w, c in counts.items() if len(w) >= 4 and c >= 2}
    near = {w: [v for v in n if _one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 3 * n[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    want = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = spelling.group_variants(frame, min_length=4, min_count=2, dominance=3)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert len(form) > 10
    assert spelling.group_variants(frame.limit(0)).collect() == []


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes: list[tuple[str, list[int]]], beside: dict[int, list[tuple[str, str]]]) -> tuple[str, list[int]]:
    """Root and leaves of a tree of eights; notes for each leaf the digests left and right of its path."""
    while len(nodes) > 1:
        above = []
        for run in (nodes[i : i + 8] for i in range(0, len(nodes), 8)):
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    beside[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            above.append((_sha("".join(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("block", [4, 4096])
def test_manifest_proofs_lead_to_the_root(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    rows = [(i, f"l{i % 9}" if i % 3 else "most", f"Text {i}") for i in range(150)]
    rows += [(900, None, None), (901, None, ""), (None, "most", "no id"), (5, "l5", "id again"), (6, "most", "twice"), (6, "most", "twice"), (902, "alone", "É")]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digests = [(_sha("".join(map(field, row))), _sha("".join(map(field, (*row[:2], row[2] and row[2].lower())))) if i % 4 == 0 else None) for i, row in enumerate(rows)]
    digests = [(leaf, received or leaf) for leaf, received in digests]
    beside: dict[int, list[tuple[str, str]]] = {i: [] for i in range(len(rows))}
    order = lambda i: (rows[i][0] is not None, rows[i][0] or 0, digests[i])
    tops = []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, x)):
        members = sorted((i for i in range(len(rows)) if rows[i][1] == lang), key=order)
        tops.append(_climb([(digests[i][0], [i]) for i in members], beside))
    subroot = {i: digest for digest, leaves in tops for i in leaves}
    root, _ = _climb(tops, beside)
    want = Counter()
    for i, (leaf, folded) in enumerate(digests):
        for left, right in beside[i]:
            folded = _sha(left + folded + right)
        want[rows[i][0], leaf, subroot[i], root, "".join(a + b for a, b in beside[i]), folded, folded == root] += 1

    data = [(*row, i % 4 == 0, 1) for i, row in enumerate(rows)]
    frame = spark.createDataFrame(data, "doc_id long, lang string, text string, changed boolean, tree int").repartition(3)
    received = F.when(F.col("changed"), F.lower("text")).otherwise(F.col("text"))
    frame = frame.withColumns({"leaf": manifest.row_digest("doc_id", "lang", "text"), "received": manifest.row_digest("doc_id", "lang", received)})
    assert Counter(map(tuple, manifest.audit_rows(frame).collect())) == want
    if block == 4:
        single = manifest.audit_rows(frame.where("lang = 'alone'")).collect()
        assert [(r.leaf == r.root == r.subroot, r.proof, r.verified) for r in single] == [(True, "", False)]
        assert manifest.audit_rows(frame.limit(0)).collect() == []
