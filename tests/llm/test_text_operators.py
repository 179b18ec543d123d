"""Text operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from retail_marts.llm.decontamination import ItemIndex, allowed_edits, edit_distance_within, leaked_items
from retail_marts.llm.exact_dedup import exact_duplicates
from retail_marts.llm.line_dedup import remove_repeated_lines
from retail_marts.llm.mixing import balanced_rates, mix_sources
from retail_marts.llm.near_duplicates import is_blank, near_duplicates, ngram_sets
from retail_marts.llm.pieces import PieceEncoder
from retail_marts.llm.token_counts import token_counts
from retail_marts.llm.token_files import ids_crc32, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, kept string, size int"
ODD = [(None, "Same text"), (1, None), (2, ""), (3, "same TEXT"), (3, "same TEXT"), (4, "ÄB"), (5, "äb"),
       (6, "  two  spaces\n \n<|endoftext|> end "), (7, "word " * 60_000), (8, "same text")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 4 else None, "x", 1) for i, t in rows], SCHEMA)


def words(seed, n):
    return [f"w{v}" for v in np.random.default_rng(seed).integers(0, 50_000, n)]


def test_exact_duplicates(spark):
    got = exact_duplicates(frame(spark, ODD), digest_all=True).collect()
    same = [r for r in got if r.group_size == 4]
    assert len(got) == len(ODD) and len(same) == 4
    assert [r.keep_id for r in same] == [8] * 4 and [r.doc_id for r in same if r.kept] == [8]
    assert {r.text_sha256 for r in same} == {hashlib.sha256(b"same text").hexdigest()}
    assert sum(r.kept for r in got) == 6  # null and empty are equal, the two umlauts are not
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates_in_a_group_larger_than_a_block(spark, monkeypatch):
    base, other = words(1, 300), words(2, 300)
    rows = [(i, " ".join([*base[:i], "edit", *base[i + 1:]])) for i in range(700)[:300]]
    rows += [(i + 300, " ".join([*base[:i], "other", *base[i + 1:]])) for i in range(300)]
    rows += [(900, " ".join(other)), (901, " ".join(other)), (902, ""), (903, None)]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows)).collect()}
    assert {got[i].class_id for i in range(600)} == {0} and sum(got[i].kept for i in range(600)) == 1
    assert {got[i].links for i in range(600)} == {599}
    assert (got[900].class_id, got[901].class_id, got[901].links) == (900, 900, 0)
    assert got[902].kept and got[903].kept
    assert near_duplicates(frame(spark, [])).count() == 0


def test_links_equal_a_comparison_of_all_texts(spark):
    rng, texts = np.random.default_rng(12), []
    for group in range(6):
        base = words(100 + group, 60)
        for _ in range(8):
            own = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                own[at] = "new"
            texts.append(" ".join(own))
    texts += [texts[0].upper(), texts[0].replace(" ", "  "), texts[9].title(), texts[9], "", None, "few words"]
    got = near_duplicates(frame(spark, list(enumerate(texts)))).collect()
    lower = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in lower]
    for r in got:
        own = sets[r.doc_id]
        similar = {t for t, s in zip(texts, sets) if own and len(own & s) >= 0.8 * len(own | s)}
        assert r.links == len(similar - {texts[r.doc_id]}), r.doc_id


def test_one_of_similar_stays_and_all_blank_texts(spark):
    text = " ".join(words(8, 40))
    rows = [(None, ""), (None, ""), (None, None), (1, " "), (1, " "), (2, text), (2, text), (3, text)]
    got = keep_one_of_similar(spark, frame(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "")] * 3 + [(1, " ")] * 2 + [(2, text)]


def test_whole_texts_are_shuffled_once_to_keep_one_of_similar(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = keep_one_of_similar(spark, frame(spark, ODD), "")
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = got._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Keys have few columns of known names; only a shuffle of documents carries a value of the whole row.
    shuffled = re.findall(r"\) Exchange\nInput [^\n]*(?:document|valueSet)#", plan)
    assert len(shuffled) == 1


def test_blank_texts_are_those_without_ngrams(spark):
    texts = [chr(c) * 2 for c in range(0x3100)] + ["", " \t\u2003\n", " a ", "\u3000b"]
    got = frame(spark, list(enumerate(texts))).select("doc_id", is_blank(F.col("text")).alias("blank")).collect()
    without = [not len(s) for s in ngram_sets(pa.array(texts))]
    assert [r.blank for r in sorted(got)] == without and sum(without) == 31


def test_leaks_are_found_with_edits_and_nothing_else(spark):
    item = words(3, 30)
    edited = [*item[:5], "changed", *item[6:15], *item[16:], "more"]
    rows = [(1, " ".join([*words(4, 50), *item, *words(5, 9)])), (2, " ".join(edited)), (3, " ".join(words(6, 90))),
            (4, None), (5, ""), (6, " ".join(item[:12]))]
    rows += [(7, "It was: the one short question."), (8, "Which?"), (9, "Which one")]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "the one short question"), (None, "which")],
                                  "item_id long, text string")
    got = sorted(leaked_items(frame(spark, rows), bench).collect(), key=lambda r: r.doc_id)
    assert [tuple(r) for r in got] == [(1, 7, 0), (2, 7, 2), (7, 9, 0), (8, None, 0)]
    assert leaked_items(frame(spark, rows), bench.limit(0)).count() == 0


def test_nearly_all_edited_items_are_found(spark):
    rng = np.random.default_rng(5)
    items = [words(200 + i, int(n)) for i, n in enumerate(rng.integers(8, 200, 150))]
    rows, near = [], set()
    for i, item in enumerate(items):
        edited = list(item)
        for _ in range(int(rng.uniform(0, 0.25) * len(item))):
            at = int(rng.integers(len(edited)))
            edited[at:at + int(rng.integers(0, 2))] = ["edit"] * int(rng.integers(0, 2))
        text = [*words(900 + i, 40), *edited, *words(700 + i, 40)]
        rows.append((i, " ".join(text)))
        codes = {w: n for n, w in enumerate({*item, *text})}
        distance = edit_distance_within(*(np.array([codes[w] for w in part]) for part in (item, text)))
        if distance <= allowed_edits(len(item)):
            near.add((i, i, distance))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {tuple(r) for r in leaked_items(frame(spark, rows), bench).collect()}
    assert got <= near and len(got) >= 0.9 * len(near) > 80


def test_index_of_a_very_long_item_stays_small():
    item = " ".join(words(31, 20_000))
    index = ItemIndex.build([1], [item])
    assert index.steps.nbytes + sum(x.nbytes for x in index.of_length.values()) < 20 * len(item)
    assert index.find(pa.array([f"before {item} after", "before"])) == [[{"item_id": 1, "distance": 0}], []]


def test_repeated_passages_go_and_first_ones_stay(spark):
    lines = [" ".join(words(i, 20)) for i in range(8)]
    rows = [(1, "\n".join(lines[:5])), (2, "\n".join(["new", *lines[1:4], "short"])),
            (3, "\n".join(lines[6:8] + lines[:2])), (4, None), (5, "\n".join(lines[5:6] * 6))]
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got[1] == rows[0][1] and got[2] == "new\nshort" and got[3] == rows[2][1] and got[4] == ""
    assert got[5] == lines[5]  # one copy of what repeats within itself


def test_repeated_passages_go_wherever_they_start_and_end_in_a_line(spark):
    passage = words(20, 55)
    rows = [(1, " ".join([*words(21, 30), *passage, *words(22, 30)])),
            (2, " ".join(["before", *passage[:20]]) + "\n" + " ".join([*passage[20:], "after"]) + "\nend"),
            (3, " ".join(["only", *passage[:49], "part"])), (4, " ".join([*passage[5:], "tail"]))]
    got = {r.doc_id: (r.text, r.removed_chars) for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got[1] == (rows[0][1], 0) and got[3] == (rows[2][1], 0)
    assert got[2][0] == "before after\nend" and got[4][0] == "tail"


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 40 + 1)) for i in range(900)] + [(None, None), (4, "a b")]
    docs = frame(spark, rows)
    got = mix_sources(docs, docs.columns, [3, 1, 2], 1.5, 2).collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2}
    taken, target, size = {}, {}, 0
    for r in got:
        taken[r.row.source] = taken.get(r.row.source, 0) + r["size"] * r.copies
        target[r.row.source], size = r.target, size + r["size"]
    assert abs(sum(target.values()) - 1.5 * size) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert mix_sources(docs.limit(0), docs.columns, [3, 1, 2], 1.5, 2).count() == 0


def test_rates_equal_a_search_for_the_multiplier(spark):
    rng = np.random.default_rng(8)
    sizes = {f"s{i}": {int(x): int(n) for x, n in zip(rng.lognormal(4, 1.5, 50), rng.integers(1, 90, 50))} | {0: 3}
             for i in range(6)}
    shares = dict(zip(sizes, [0.0, 0.01, 0.5, 1.0, 1.7, 2.0]))
    rows = []
    for s, own in sizes.items():
        total = sum(x * n for x, n in own.items())
        rows += [(False, s, x, n, total, shares[s] * total) for x, n in own.items()]
    frame_ = spark.createDataFrame(rows, "no_source boolean, source string, size long, n long, source_size long, target double")
    got = {(r.source, r["size"]): r.rate for r in balanced_rates(frame_, 2.0).collect()}
    for s, own in sizes.items():
        x, n = (np.array(list(v), float) for v in (own, own.values()))
        low, high = -1.0, 1.0
        for _ in range(200):
            m = (low + high) / 2
            over = (n * x * np.minimum(2, np.exp(np.minimum(m * x, 1)))).sum() > shares[s] * (x * n).sum()
            low, high = (low, m) if over else (m, high)
        want = np.full(len(x), shares[s]) if shares[s] in (0, 2) else np.minimum(2, np.exp(np.minimum(m * x, 1)))
        assert np.allclose([got[s, int(v)] for v in x], want, atol=2e-3), s


def test_common_pieces_go_to_the_model_and_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = PieceEncoder(path)
    library, encode, slow = encoder.tokenizer, encoder._encode, []
    encoder._encode = lambda texts: slow.extend(texts) or encode(texts)
    rng = random.Random(5)  # made-up texts of parts that decide where words end
    parts = [" ", " ", " ", "\n", "\t", "'s", "'ll", "'", "it", "Größe", "мир", "世界", "12", "²", ".", "—", "“", "\x00", "\x1c",
             "\u00a0", "µ", "🙂", "e\u0301", "<|endoftext|>", "<|endof"]
    for _ in range(300):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4)]
        ids, counts = encoder.encode(pa.array(texts))
        want = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(want, []) and counts.tolist() == [*map(len, want)], texts
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):  # Python's hash is equal for these two texts
        own = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        ids, _ = own.encode(pa.array(["ba", "\u6162"]))
        assert ids.tolist() == sum((own.tokenizer.encode(t, add_special_tokens=False).ids for t in ("ba", "\u6162")), [])
    slow.clear()
    encoder.encode(pa.array(["Once the traveller's old map, folded twice,\nshowed 37 “hidden” Wörter 界"]))
    assert sorted(slow) == [" 界", "Once"]


def test_token_files_and_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    docs = frame(spark, ODD)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in ODD]
        counts = token_counts(docs, path, 2048).collect()
        assert sorted(r.n_tokens for r in counts) == sorted(map(len, ids))
        folder = f"{tempfile.mkdtemp()}/tokens"
        write_token_files(docs, folder, path, end_id=2)
        back = read_token_files(spark, folder).withColumn("crc", ids_crc32("ids")).orderBy("start").collect()
        assert sorted(r.ids for r in back) == sorted([*i, 2] for i in ids)
        place = 0
        for r in back:
            assert r.start == place and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            place += r.n_tokens
        assert [r.doc_id for r in back] == sorted((i for i, _ in ODD), key=lambda i: -1 if i is None else i)
        assert read_token_files(spark, folder).where(F.col("doc_id") == 7).count() == 1
