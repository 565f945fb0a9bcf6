"""Operators on documents against brute force. All texts are made up for the tests."""

import itertools
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordsmith.llm import exact_dedup, packing, simhash_dedup, source_mixing

SCHEMA = "doc_id bigint, text string, source string, row string, id string, size string"
LONG = " ".join(f"w{i * 7919 % 10007}" for i in range(9000))
ROWS = [(1, "Same Text here", "a"), (2, "same text HERE", "a"), (3, None, "b"), (4, "", None), (5, LONG, "a"), (6, LONG + " end", "b"), (6, "É é", "b"),
        (6, "É é", "b"), (None, "no id", None), (None, None, None), (8, "one two  three\n four", "c"), (9, " \t", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y", None) for r in ROWS], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_exact_copies(docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.label_copies(docs, keep="largest").collect()}
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(lower(text), []).append(i)
    for ids in groups.values():
        best = max((i for i in ids if i is not None), default=None)
        assert {g for g in got if g[0] in ids and g[1] == best} >= {(i, best, len(ids), i == best) for i in ids if ids.count(i) == 1}
    kept = exact_dedup.drop_copies(docs, keep="smallest")
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_a_run_of_copies_crosses_partitions(spark):
    many = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('text ', id), 'Copy') AS text").repartition(7)
    rows = exact_dedup.label_copies(many).where("group_size > 1").collect()
    assert len(rows) == 2000 and {r.keep_id for r in rows} == {1} and [r.doc_id for r in rows if r.kept] == [1]


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.label_copies(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert simhash_dedup.label_near_copies(none, 4, 4).count() == simhash_dedup.drop_near_copies(none, 4, 4).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, packing.tokenizer_file()).count() == 0


def test_covering_masks_leave_out_any_few_bits():
    for radius, bits in ((2, 12), (4, 11)):
        masks = [int(m) for m in simhash_dedup.covering_masks(radius, list(range(bits)))]
        for where in itertools.combinations(range(bits), radius):
            assert any(not m & sum(1 << p for p in where) for m in masks)


@pytest.mark.parametrize("crowd", [3, 1 << 16])
def test_near_links_connect_what_all_pairs_connect(spark, crowd):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 60, rng.integers(0, 5))) for c in centres for _ in range(60)})
    rows = spark.createDataFrame([(p,) for p in prints], "a long")

    def groups(links):
        root = {p: p for p in prints}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(p for p in prints if find(p) == r) for r in map(find, prints)}

    want = groups((a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 4)
    assert groups(map(tuple, simhash_dedup.near_links(rows, 4, crowd).collect())) == want


def test_one_near_copy_stays(docs):
    kept = simhash_dedup.drop_near_copies(docs, 4, 4)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(6) == 1 and {1, 3, 5, 8} <= set(ids) and not {2, 4, 9} & set(ids) and ids.count(None) == 2


def test_groups_that_share_their_smallest_id_each_keep_a_document(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(300)) for w in "ab")
    rows = [(1, one), (2, one), (1, other), (3, other), (1, other)]
    kept = simhash_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 4)
    assert sorted(map(tuple, kept.collect())) == [(1, one), (1, other)]


def test_mixing_meets_targets(docs, spark):
    many = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', cast(1 + id % 50 AS int)) AS text", "if(id % 10 < 7, 'big', if(id % 10 < 9, 'mid', null)) AS source")
    plan = source_mixing.planned_copies(many).selectExpr("row.source", "size", "source_size", "target", "copies").toPandas()
    total = plan["size"].sum()
    for _, part in plan.groupby("source", dropna=False):
        taken, target = (part["copies"] * part["size"]).sum(), part.target.iloc[0]
        assert abs(taken - target) <= 0.02 * target + 50 and part["copies"].max() <= 2 and target <= 2 * part.source_size.iloc[0]
    assert plan.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * total)
    again = [sorted(map(str, source_mixing.mix_sources(df).collect())) for df in (docs, docs.repartition(5))]
    assert again[0] == again[1] and source_mixing.mix_sources(docs).columns == docs.columns


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    rows = packing.pack_documents(docs, packing.tokenizer_file()).collect()
    want = []
    for i, text, _ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want += [(i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=key) == sorted(want, key=key)
    for _, part in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in part:
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_small_leftovers_of_distant_tasks_share_a_sequence(spark):
    docs = spark.range(0, 128, 1, 64).selectExpr("id AS doc_id", "trim(repeat('a ', if(id IN (0, 127), 6, 13))) AS text")
    rows = packing.pack_documents(docs, packing.tokenizer_file(), capacity=20).collect()
    assert len(rows) == 128 and len({r.sequence_id for r in rows}) == 127


def test_words_encode_like_whole_texts():
    encoder = packing.shared_encoder(packing.tokenizer_file())
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("ab,' \n\t \x1cé1"), rng.integers(0, 14))) for _ in range(3000)]
    import pyarrow as pa
    texts += ["a <|endoftext|> b", "a<|endoftext|>b", " <|endoftext|>", "<|endoftext|> <|endoftext|>  x", "a <|endof text|> b", *("<|endoftext|>".join(texts[i:i + 4]) for i in range(900))]
    got = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    plain = Tokenizer.from_file(packing.tokenizer_file())
    assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_pipeline_keeps_one_of_each(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns and after.count() > 0, name


def test_new_words_are_tokenised_together_with_the_ids_they_have_alone():
    encoder = packing.WordEncoder(packing.tokenizer_file())
    calls, ids_of = [], encoder._ids
    encoder._ids = lambda texts: calls.append(len(texts)) or ids_of(texts)
    words = [f"w{n}{mark}" for n in range(500) for mark in (",", "é", "'s", "<|endoftext|>")]
    assert encoder._new_words(words) == ids_of([" " + word for word in words])
    assert sum(calls) == len(words) // packing.JOINED
    odd = ["a", "", "b\t", " c", "", "", "Ġ", "d\n\n", "e"]
    assert encoder._new_words(odd) == ids_of([" " + word for word in odd])


def test_remembered_words_take_little_memory():
    encoder = packing.WordEncoder(packing.tokenizer_file())
    batches = [pa.array([" ".join(f"w{n}" for n in range(a, a + 1000))]) for a in range(0, 100_000, 1000)]  # made-up words
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for texts in batches:
            encoder.encode(texts)
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 80 * 100_000


def test_forgotten_and_long_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    encoder, plain = packing.WordEncoder(packing.tokenizer_file()), Tokenizer.from_file(packing.tokenizer_file())
    for turn in range(30):
        texts = [" ".join(["often", "x" * 100, *(f"w{turn * k}é" for k in range(9))]), "", f"often {turn} often"]  # made-up texts
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
        words = encoder.words.to_pylist()
        assert "often" in words and "x" * 100 not in words and len(words) == len(set(words)) <= 2 * 20 + 12
