"""The corpus operators against brute force, round trips and held-out accuracy.

All texts, chats and vectors are made up for these tests."""

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from campaignlens.llm import jaccard_join, queries
from campaignlens.llm.chat_format import chat_digests, format_chats
from campaignlens.llm.jaccard_join import jaccard_groups
from campaignlens.llm.language_id import fit_languages, identify_language
from campaignlens.llm.lm_scoring import score_documents
from campaignlens.llm.mixing import document_rates, fit_domains, fit_rates
from campaignlens.llm.nearest import nearest_vectors
from campaignlens.llm.packing import binary_lengths, pack_by_powers
from campaignlens.llm.quality_classifier import fit_quality, score_quality
from campaignlens.llm.quality_rules import adaptive_rules
from campaignlens.llm.sharding import extendible_shards, read_assignment, write_shards
from campaignlens.llm.tables import likely_in, marked
from campaignlens.operators.graph import connected_components
from conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SYLLABLES = {"aa": "ka lo mi nu te ra so".split(), "bb": "pfü zig sch ung xel wor dra".split()}
ADDED = "a <|endoftext|> b<|endoftext|><|endoftext|>\n <|endoftext| <|endoftext|>"
ODD = [None, "", " \n\t ", "é", "a b", "!!! ###", "w " * 30_000, "same line\n" * 40, "x" * 70_000, ADDED]


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    rows = [(i, sentence(rng, lang, int(rng.integers(15, 200))), lang, f"s{i % 3}", i)
            for i in range(160) for lang in ["aa" if i % 3 else "bb"]]
    for i in range(40):  # near and exact copies
        words = rows[i % 7][1].split()
        if i % 4:
            words[int(rng.integers(len(words)))] = "changed"
        rows.append((200 + i, " ".join(words), rows[i % 7][2], "s0", i))
    rows += [(300 + i, text, None, None, i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "score long").repartition(4).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("size,percent,block", [(3, 90, 8000), (5, 80, 8000), (2, 60, 8000),
                                                (5, 80, 3)])
def test_jaccard_groups_match_brute_force(docs, none, size, percent, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)

    def shingles(text):
        w = WORD.findall(text.translate(LOWER))
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = {k: shingles(t) for k, t in texts(docs).items()}
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_groups(docs, size, percent).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}
    assert jaccard_groups(none).count() == 0


def test_quality_counts_match_brute_force(docs, none):
    def counts(text):
        w = WORD.findall(text)
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = collections.Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))

    rows = adaptive_rules(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {k: counts(t) for k, t in texts(docs).items()}
    assert all(r["kept"] for r in rows if r["doc_id"] < 200 and r["n_words"] >= 20)
    assert adaptive_rules(none).count() == 0


def test_fences_follow_the_habits_of_a_group(spark):
    """Made-up texts: one source quotes prices, the other doesn't, and both hold the same offer."""
    rng = np.random.default_rng(3)
    rows, offer = [], sentence(rng, "aa", 60) + "".join(f" ${n}" for n in range(100))
    for i in range(300):
        price = [f" ${n}" for n in rng.integers(9, size=int(rng.integers(20, 60)))] if i % 2 else []
        rows.append((i, sentence(rng, "aa", 60) + "".join(price), "aa", "shop" if i % 2 else "prose"))
    offers = [(1000, offer, "aa", "prose"), (1001, offer, "aa", "shop"),
              (1002, offer, "aa", "new"), (1003, offer, None, None)]  # groups of one lean on their language
    docs = spark.createDataFrame(rows + offers, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in adaptive_rules(docs).collect() if not r["base_failed"]}
    assert all(kept[i] for i in range(300) if i in kept)
    assert not kept[1000] and kept[1001]

    def fence(values, width=6.0):  # as exact percentiles of all values
        q = [sorted(values)[max(int(np.ceil(p / 100 * len(values))) - 1, 0)] for p in range(1, 100)]
        return max(q[49] + width * (q[74] - q[24]), sum(q) / 99)

    texts = [(r[0], r[1], r[2], r[3]) for r in rows + offers if r[0] in kept]
    rate = {i: (len(re.findall(r"[#*$%&|<>]", t)), sum(map(len, WORD.findall(t)))) for i, t, _, _ in texts}

    def level(own, above):
        found = fence([rate[i][0] / rate[i][1] for i in own])
        return found if above is None else (len(own) * found + 20 * above) / (len(own) + 20)

    corpus = level([t[0] for t in texts], None)
    for i, _, lang, source in texts:
        language = level([t[0] for t in texts if t[2] == lang], corpus)
        own = level([t[0] for t in texts if t[2:] == (lang, source)], language)
        usual = own * rate[i][1]
        assert kept[i] == (rate[i][0] <= usual + 4 * np.sqrt(usual + 1)), i


def test_languages_whose_rows_share_an_id_are_learned(spark):
    rng = np.random.default_rng(4)
    rows = [(None if lang == "aa" else 7, sentence(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_languages(table, sample_rows=5)
    found = identify_language(table.select("doc_id", "text"), filters).groupBy("doc_id", "lang_pred").count()
    assert {tuple(r) for r in found.collect()} == {(None, "aa", 60), (7, "bb", 60)}


def test_languages_are_told_apart(docs, none):
    found = identify_language(docs, fit_languages(docs.filter("doc_id % 2 = 0"))).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    want = {r["doc_id"]: r["lang"] for r in docs.filter("lang is not null").collect()}
    assert {k: got[k] for k in want} == want
    assert [got[300 + i] for i in (0, 1, 2, 5)] == ["und"] * 4 and got[303] != "und"
    assert identify_language(docs, fit_languages(none)).filter("lang_pred != 'und'").count() == 0


def test_scores_follow_the_token_counts(docs, none):
    held = docs.withColumn("held_out", F.col("doc_id") % 5 == 0)
    tokens = {k: WORD.findall(t.translate(LOWER)) + [""] for k, t in texts(docs).items()}
    seen = collections.Counter(w for k, ws in tokens.items() if k % 5 for w in ws)
    total = sum(seen.values())
    for r in score_documents(held).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in seen for w in own))
        assert r["train_tokens"] == total and r["score"] < 0
        assert r["base_score"] == pytest.approx(
            sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
    assert score_documents(none.withColumn("held_out", F.lit(True))).count() == 0


def test_shards_fit_their_limit(docs, none, tmp_path):
    few = docs.filter("doc_id < 300")
    out = extendible_shards(few, limit=6_000)
    rows = out.collect()
    sizes = {k: len(t.encode()) for k, t in texts(few).items()}
    total = collections.Counter()
    for r in rows:
        total[r["shard"]] += sizes[r["doc_id"]]
    assert len(rows) == len(sizes) and max(total.values()) <= 6_000
    assert all(total[r["shard"]] == r["shard_bytes"] for r in rows)
    parents = {s[:-1] for s in total}
    assert all(sum(n for s, n in total.items() if s.startswith(p)) > 6_000 for p in parents)
    path = str(tmp_path / "shards")
    write_shards(few, path, limit=6_000)
    assert few.sparkSession.read.parquet(path).count() == len(sizes)
    assert sorted(read_assignment(few.sparkSession, path).drop("file").collect()) == sorted(rows)
    assert extendible_shards(docs, limit=1_000).count() == docs.count()  # some texts exceed it
    assert extendible_shards(none).count() == 0


@pytest.mark.parametrize("limit", [300, 1 << 20])
def test_shards_hold_rows_without_an_id(spark, tmp_path, limit):
    rows = [(None if i % 3 == 0 else i % 40, f"text {i}", "x") for i in range(120)] + [(7, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    write_shards(table, str(tmp_path / "shards"), limit)
    written = spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    assert sorted(map(str, written.collect())) == sorted(map(str, table.collect()))


def test_shards_keep_columns_with_clashing_names(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}", f"s{i}", i, i) for i in range(50)],
                                  "doc_id long, text string, Shard string, _bytes long, _found long")
    path = str(tmp_path / "shards")
    write_shards(table, path, 100)
    written = spark.read.parquet(path)
    assert written.columns == [*table.columns, "shard_"]
    assert sorted(written.drop("shard_").collect()) == sorted(table.collect())
    found = read_assignment(spark, path).drop("file").collect()
    assert sorted(found) == sorted(extendible_shards(table, 100).collect())


def test_the_sharding_query_writes_every_document(spark, sf001):
    out = queries.extendible_sharding(spark, sf001)
    files = [r["file"] for r in out.select("file").distinct().collect()]
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    written = spark.read.parquet(*files).select(source.columns)
    assert written.exceptAll(source).isEmpty() and source.exceptAll(written).isEmpty()
    assert out.count() == source.count()


def test_rows_are_marked_by_number(spark):
    rows = spark.range(0, 100_000, 7).withColumn("text", F.lit("x"))
    chosen = spark.range(0, 100_000, 21)
    found = marked(rows, F.col("id"), chosen)
    assert found.filter(F.col("marked") != (F.col("id") % 21 == 0)).isEmpty()
    assert found.count() == rows.count()
    likely = likely_in(rows, "id", chosen.filter("id < 21000"))
    assert likely.filter("id % 21 = 0 and id < 21000").count() == 1000
    assert likely.count() < 2500


def test_only_texts_go_to_python(spark, docs):
    # Arrow can't carry such an interval, so the row has to stay in Spark
    rows = docs.select(F.struct("doc_id", F.make_interval(months=F.lit(1))).alias("document"), "text")
    rated = document_rates(rows, fit_rates(docs, fit_domains(docs, "lang")), "document")
    assert rated.filter("rate > 0").select("document.doc_id").count() == docs.count()


def test_chats_read_back_exactly(spark):
    rows = [(1, 0, "user", "</s>[INST] \x1b1 \x1b0 [/INST]"), (1, 1, "assistant", "[TEXT]ok</s>"),
            (2, 0, None, None), (2, None, "tool[ROLE]", "first"), (2, 1, "assistant", ""),
            (2, 1, "assistant", ""), (None, 3, "assistant", "[SYS")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_digests(format_chats(turns)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for _, _, r, t in rows[:2]))
    assert got[1]["loss_sha256"] == digest("[TEXT]ok</s>") and got[1]["in_order"]
    assert got[2]["turns_sha256"] == digest("tool[ROLE]\nfirst\n\n\nassistant\n\nassistant\n\n")
    assert not got[2]["in_order"] and got[2]["n_turns"] == 4 and got[None]["loss_chars"] == 4
    assert chat_digests(format_chats(turns.limit(0))).count() == 0


def test_rates_reach_the_target_weights(docs, none):
    weights = {"aa": 0.5, "bb": 0.5}
    rates = fit_rates(docs, fit_domains(docs, "lang"), weights)
    assert rates.gap <= 1e-4
    rows = document_rates(docs, rates).collect()
    tokens = sum(r["n_tokens"] * r["rate"] * np.array(r["domain_shares"]) for r in rows)
    assert tokens == pytest.approx([sum(r["n_tokens"] for r in rows) / 2] * 2, rel=1e-3)
    assert min(r["rate"] for r in rows) >= 0
    assert document_rates(none, fit_rates(none, fit_domains(docs, "lang"))).count() == 0


def test_packed_pieces_restore_the_token_ids(docs, none):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    path = f"{folder}/byte_bpe_50k.tiktoken"
    pieces = collections.defaultdict(list)
    for r in pack_by_powers(docs, path, longest=64).collect():
        assert r["length"] <= 64 and bin(r["length"]).count("1") == 1
        pieces[r["doc_id"]].append((r["start"], bytes(r["tokens"])))
    for key, text in texts(docs).items():
        ids = np.frombuffer(b"".join(raw for _, raw in sorted(pieces[key])), "<u4")
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert binary_lengths(2048 + 5) == [2048, 4, 1] and pack_by_powers(none, path).count() == 0


def test_a_domain_is_kept_however_rare(spark):
    rng = np.random.default_rng(8)
    rows = [(i, sentence(rng, "aa", 20), "aa") for i in range(3000)]
    rows += [(5000, sentence(rng, "bb", 20), "bb"), (5001, "", "empty")]
    # one id for more rows than the sample takes
    rows += [(None, sentence(rng, "bb", 20), "same id") for _ in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    domains = fit_domains(table, "lang", sample_rows=50)
    assert domains.names == ["aa", "bb", "same id"]
    assert domains.prior == pytest.approx(np.array([3000, 1, 100]) / 3101, rel=1e-6)
    with pytest.raises(ValueError, match="cc"):
        fit_rates(table, domains, {"aa": 0.5, "cc": 0.5})


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    rows[7] = (7, rows[3][1])  # a repeated vector
    odd = [(500, None), (600, [0.0] * 16), (601, [float("nan")] * 16), (602, [1.0, None] * 8), (603, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    data = np.array([v for _, v in rows])
    hits = 0
    for r in nearest_vectors(table, table.filter("vec_id % 100 = 0")).collect():
        far = np.sqrt(((data - data[r["query_id"]]) ** 2).sum(1))
        assert r["score"] == pytest.approx(far[r["vec_id"]]) and r["vec_id"] != r["query_id"]
        hits += r["vec_id"] in np.argsort(far, kind="stable")[1:11]
    assert hits >= 36
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_queries_of_another_length_find_nothing(spark):
    rows = [(i, [1.0 + i, 2.0]) for i in range(9)] + [(i, [1.0 * i] * 3) for i in (10, 20, 30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.filter("vec_id >= 8"), k=2).collect()
    assert [tuple(r) for r in sorted(found)] == [(8, 1, 7, 1.0), (8, 2, 6, 2.0)]


def test_quality_holds_on_unseen_labels(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.quality_classification(spark, folder).filter("held_out").join(labels, "doc_id")
    right = found.filter(F.col("predicted") == F.col("quality")).count()
    assert right >= 0.95 * found.count()


def test_quality_without_labels_is_a_constant(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert score_quality(docs, fit_quality(docs, labels)).select("score").distinct().count() == 1


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(i, 7) for i in range(200, 260)] + [(3, 259)]
    edges = spark.createDataFrame([*chain, *hub, *hub, (9, 9)], "a long, b long")
    found = [tuple(r) for r in connected_components(edges).collect()]
    assert sorted(found) == sorted([*((i, 100) for i in range(100, 141)),
                                    *((i, 3) for i in [3, 7, *range(200, 260)])])
