"""Corpus operators against brute force, on small texts made up for these tests."""

import collections
import hashlib
import itertools
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelens.llm import (
    decontamination, elias_fano, exact_dedup, language_id, line_dedup, packing, secrets, simhash, substring_dedup, token_file, tokens, toxicity,
)
from changelens.llm.texts import BATCH_BYTES, in_tasks
from changelens.session import fresh_folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, row string, found int"


def made_up_texts():
    """Random words, with copies, shared passages, near copies, periodic text, a long text, and odd rows."""
    rng = random.Random(5)
    words = ["alpha", "Beta,", "gamma", "été", "ß", "delta.", "x1", "日本", "epsilon", "zeta"] + [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(45), prose(300).split(" ")
    texts = [prose(rng.randint(1, 120)) for _ in range(25)]
    texts += [f"{prose(12)} {passage} {prose(9)}" for _ in range(6)] + [passage] * 3 + ["\n".join([prose(6), "Shared line of text ", prose(4)]) for _ in range(5)]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 60, 10)] + ["one two three four five " * 12, prose(9000)]
    texts += [None, "", " \n\t", "a", "A", None, "SHARED LINE OF TEXT\n\n", " ", "é" * 3000, texts[0].replace(" ", "\n")]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(d, t, None, "r", 1) for d, t in texts.items()], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_tasks_get_batches_of_bounded_size(spark):
    """Long rows come in more batches, not in larger ones."""
    size = 100_000
    rows = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), size).alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "bytes"])

    found = in_tasks(rows, measure, "n bigint, bytes bigint").collect()
    assert sum(r.n for r in found) == 300
    assert max(r.bytes for r in found) <= BATCH_BYTES + 2 * size


def test_secrets_are_found_once_per_blob_and_rule(spark, tmp_path):
    # Made-up credentials.
    rows = [("a", "é token = 'abcdefghijkl' x"), ("b", "é token = 'abcdefghijkl' x"), ("c", None), (None, "AKIA" + "Z" * 14 + " 0123456789abcdef"), ("d", "token: secret: abcdefghijklmnop")]
    versions = spark.createDataFrame(rows, "path string, text string")
    ledger = str(tmp_path / "ledger")
    found = {r.path: {k: [(s.start, s.end) for s in v] for k, v in r.findings.items()} for r in secrets.scan_with_ledger(versions, ledger).collect()}
    assert found == {"a": {"assign": [(2, 23)]}, "b": {"assign": [(2, 23)]}, "c": {}, None: {"access": [(0, 18)], "hex": [(19, 35)]}, "d": {}}
    before = secrets.ledger_table(spark, ledger).count()
    assert before == 4 * len(secrets.RULES)
    more = versions.union(spark.createDataFrame([("e", "api_key=" + "k" * 12)], versions.schema))
    assert secrets.scan_with_ledger(more, ledger).count() == len(rows) + 1
    assert secrets.ledger_table(spark, ledger).count() == before + len(secrets.RULES)

    # A new version of one rule runs alone: the others would fail here, were they to run on known texts.
    assign, *others = secrets.RULES
    changed = [replace(assign, version=2, least=13), *(replace(r, pattern=b"(") for r in others)]
    found = {r.path: {k: [(s.start, s.end) for s in v] for k, v in r.findings.items()} for r in secrets.scan_with_ledger(versions, ledger, changed).collect()}
    assert found == {"a": {}, "b": {}, "c": {}, None: {"access": [(0, 18)], "hex": [(19, 35)]}, "d": {}}
    assert secrets.ledger_table(spark, ledger).count() == before + len(secrets.RULES) + 4


def test_secret_digests_match_plain_search(spark, small_dir):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    want = {}
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect():
        spans = []
        for place, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            spans += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, r.text or "") if len(m[group]) >= least]
        listed = ",".join(s for _, _, s in sorted(spans))
        counts = [sum(p == place for _, p, _ in spans) for place in range(3)]
        want[r.doc_id] = (r.doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest(), listed)
    got = {r.doc_id: tuple(r)[:6] for r in secrets.document_secrets(spark, small_dir).collect()}
    assert got == want


def ids_of(texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.default_vocabulary())
    return {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for d, t in texts.items()}


def test_token_files_round_trip(spark, docs, texts, empty):
    folder = fresh_folder(spark, "token-test")
    token_file.write_tokens(docs, folder)
    start = 0
    want = []
    for d, ids in ids_of(texts, 2).items():
        want.append((d, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_file.read_documents(spark, folder).collect())) == want
    none = fresh_folder(spark, "token-test")
    token_file.write_tokens(empty, none)
    assert token_file.read_documents(spark, none).count() == 0


def test_single_documents_are_found_by_select(spark, texts):
    values = np.cumsum(np.random.default_rng(8).integers(0, 90, 1500))
    coded = elias_fano.EliasFano(elias_fano.encode(values))
    assert [coded[i] for i in range(len(coded))] == coded.values().tolist() == values.tolist()
    folder = fresh_folder(spark, "token-test")
    rows = [(None, "no id"), *texts.items()]
    token_file.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), folder)
    want = ids_of(texts, 2)
    for d in (min(texts), 126, max(texts)):
        assert [r.ids for r in token_file.read_ids(spark, folder, d).collect()] == [want[d].tolist()]
    assert token_file.read_ids(spark, folder, 7).count() == 0


def test_packing_places_every_id_once_with_little_padding(docs, texts, empty):
    rows = packing.pack(docs).toPandas()
    for d, ids in ids_of(texts, 1).items():
        at = 0
        for p in rows[rows.doc_id == d].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 2048
    used = rows.groupby("sequence_id").length.sum()
    assert sum(2048 - n for n in used if n & (n - 1)) < 0.02 * used.sum()
    assert packing.pack(empty).count() == 0


def test_exact_copies(docs, texts, empty):
    groups = collections.defaultdict(list)
    for d, t in texts.items():
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), d))
    want = sorted((d, min(g)[1], len(g), d == min(g)[1], sha(t)) for t, g in groups.items() for _, d in g)
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_shared_lines(docs, texts, empty):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for d, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    want = []
    for d, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == d]
        want.append((d, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted(map(tuple, line_dedup.drop_shared_lines(docs).collect())) == want
    assert sum(w[3] for w in want) > 0
    assert line_dedup.drop_shared_lines(empty).count() == 0


@pytest.mark.parametrize("distance", [2, 3])
def test_links_connect_all_near_fingerprints(spark, distance, monkeypatch):
    """Also where every bucket is dense, and among many fingerprints around one."""
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values) for _ in range(3)}
    values = [simhash.signed(v) for v in sorted(values)]
    near = {(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for dense in (48, 0):
        monkeypatch.setattr(simhash, "DENSE", dense)
        if dense == 0 and distance > 2:
            continue
        roots = {r.node: r.root for r in simhash.connected_components(simhash.near_links(table, distance)).collect()}
        parent = {v: v for v in values}
        for _ in values:
            for a, b in near:
                parent[a] = parent[b] = min(parent[a], parent[b])
        assert {v: roots.get(v, v) for v in values} == parent


def test_near_copies(docs, texts, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert set(rows) == set(texts)
    parent = {d: d for d in texts}
    for _ in range(5):
        for a, b in itertools.combinations(texts, 2):
            if ((rows[a].fp ^ rows[b].fp) & (1 << 64) - 1).bit_count() <= 2:
                parent[a] = parent[b] = min(parent[a], parent[b])
    assert {d: r.component_id for d, r in rows.items()} == parent
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("without_copies", [exact_dedup.without_exact_copies, simhash.without_near_copies])
def test_one_row_stays_of_rows_that_repeat_or_lack_an_id(spark, without_copies):
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (1, b), (None, c), (None, c), (None, d), (None, b)]
    rows = [(*r, "own", "row") for r in rows]
    kept = without_copies(spark.createDataFrame(rows, "doc_id bigint, text string, _row string, row string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(*r, "own", "row") for r in [(1, a), (1, b), (None, c), (None, d)]], key=str)


def test_benchmark_passages(spark, docs, texts, empty):
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    split = lambda t: re.findall(pattern, (t or "").translate(LOWER))
    long = split(texts[126])
    items = [("p", " ".join(long[3:30])), ("q", " ".join(long[5:20])), ("short", "CHANGED"), ("none", None), ("dots", "..."), ("miss", "never seen words " * 5)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for name, t in items:
        w = split(t)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(name)
    for r in decontamination.find_passages(docs, benchmark, keep=["doc_id"]).collect():
        w, hit, names = split(texts[r.row.doc_id]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[k]
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(w), len(hit), names)
    assert decontamination.without_passages(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_repeated_passages(docs, texts, empty):
    seen, want = set(), []
    for d, t in texts.items():
        w, gone = words_of(t), set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        want.append((d, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    assert sorted(map(tuple, substring_dedup.drop_repeated_passages(docs).collect())) == want
    assert sum(w[3] for w in want) > 0
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_a_passage_quoted_everywhere_fits_its_shards(spark, monkeypatch):
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = prose(24)
    texts = [prose(25) + passage + prose(25) for _ in range(400)]
    seen, want = set(), []
    for d, w in enumerate(texts):
        windows = [tuple(w[i : i + 20]) for i in range(len(w) - 19)]
        want.append((d, len({i + k for i, x in enumerate(windows) if x in seen for k in range(20)})))
        seen.update(windows)
    limit, whole = 10_000, substring_dedup.later_copies

    def within_limit(held, window):
        assert sum(b.column("text").nbytes for b in held) < 3 * limit
        return whole(held, window)

    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", limit)
    monkeypatch.setattr(substring_dedup, "later_copies", within_limit)
    rows = [(d, rng.choice(" \n").join(w)) for d, w in enumerate(texts)]
    found = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == want


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["eau", "que", "oi", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang) for i in range(200) for lang in parts]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    models = language_id.train(table.where("doc_id < 150"))
    found = language_id.predict(table.where("doc_id >= 150"), models).collect()
    assert all(r.language == r.row.lang and r.confidence > 0.5 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.language, r.confidence) for r in language_id.predict(odd, models).collect()} == {("und", 0.0)}
    assert {r.language for r in language_id.predict(odd, language_id.train(empty)).collect()} == {"und"}


def test_a_rare_language_beside_a_million_sequences_of_another(spark):
    rng = random.Random(4)
    text = lambda low, high, n: "".join(map(chr, rng.choices(range(low, high), k=n)))
    rows = [("aa", text(0x4E00, 0x9FA0, 50_000)) for _ in range(30)] + [("zz", text(0x3B1, 0x3C9, 40)) for _ in range(30)]
    models = language_id.train(spark.createDataFrame(rows, "lang string, text string").repartition(4))
    asked = spark.createDataFrame([("zz", text(0x3B1, 0x3C9, 40)), ("aa", text(0x4E00, 0x9FA0, 400))], "lang string, text string")
    assert all(r.language == r.row.lang for r in language_id.predict(asked, models).collect())


def test_toxicity_of_held_out_texts(spark, empty):
    rng = random.Random(2)
    clean = [f"{a}{b}" for a in ("ran", "sol", "mit", "gar") for b in ("do", "ka", "le", "nu", "pi")]
    rows = []
    for i in range(600):
        words = rng.choices(clean, k=40)
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(["vilest", "wretchy"]) + rng.choice(["a", "o", ""])  # made-up insults
        rows.append((i, " ".join(words), "xx", int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    model = toxicity.train(table.where("doc_id < 450").drop("toxic"), table.select("doc_id", "toxic"))
    found = toxicity.score(table.where("doc_id >= 450"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.row.toxic) for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.train(empty, table) is None


def test_toxicity_is_learned_from_long_texts_too(spark):
    rng = random.Random(3)
    clean = [f"{a}{b}" for a in ("ran", "sol", "mit", "gar") for b in ("do", "ka", "le", "nu", "pi")]
    text = lambda n, toxic: " ".join([*rng.choices(clean, k=n), *["vilesta"] * toxic, *rng.choices(clean, k=n)])  # a made-up insult
    rows = [(i, text(3_500 if i % 3 == 0 else 20, i % 3 == 0), "xx", int(i % 3 == 0)) for i in range(90)]
    rows += [(i, text(3_500, False), "xx", 0) for i in range(90, 120)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(text(20, toxic), toxic) for toxic in (True, False) * 10], "text string, toxic boolean")
    assert all((r.score >= 0.5) == r.row.toxic for r in toxicity.score(asked, model).collect())
