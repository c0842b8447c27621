"""The training-data operators on small built rows, odd ones included. All texts, names and keys are made up."""

import hashlib
import os
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import chat_examples, language_profiles, license_scan, mixing, near_duplicates, prefix_forest
from rillet.llm import quality_rules, secret_scan, surrogates
from rillet.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Codec
from rillet.llm.queries import RANK_FILE

DOCS = "doc_id long, text string, source string, lang string, kept string"


def docs(spark, texts, sources=("a",), langs=(None,)):
    """Documents with a column whose name clashes with a result."""
    rows = [(i, t, sources[i % len(sources)], langs[i % len(langs)], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, RANK_FILE)


def test_encoding_equals_another_library_and_decodes(spark, rank_file):
    import base64
    import tiktoken
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "Hello world's  end\n\n x", "é😀 aß中 <|endoftext|>", "a" * 5000, "\x00\t 　", prose(1, 300)]
    bpe = ByteBpe(spark, rank_file)
    coded = docs(spark, texts).select("doc_id", "text", bpe.encode(F.col("text")).alias("ids"))
    for row in coded.select("*", bpe.decode(F.col("ids")).alias("back")).collect():
        assert row["ids"] == other.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_split_characters_belong_to_each_of_their_tokens(rank_file):
    with open(rank_file, "rb") as lines:
        codec = Codec.of_ranks(lines.read())
    text = "é😀 aß"
    starts, ends = codec.character_spans(text, codec.encode(text))
    assert starts[0] == 0 and ends[-1] == len(text)
    assert all(a < b for a, b in zip(starts, ends)) and all(b >= a for a, b in zip(starts[1:], ends))


def test_quality_counts_and_learned_rules(spark):
    texts = [None, "", "a b c a b c", "x\nx\n\n\n x"] + [prose(i, 80) for i in range(60)] + [
        "# ".join(prose(i, 80).split()) for i in range(60)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 64)) for i in range(4, 124)], "doc_id long, quality int")
    rules = quality_rules.fit(table, labels)
    rows = {r["doc_id"]: r for r in quality_rules.judge(table, rules).collect()}
    assert [rows[i]["n_words"] for i in range(4)] == [0, 0, 6, 3]
    assert [rows[i]["n_repeat_words"] for i in (2, 3)] == [6, 0] and rows[3]["n_dup_lines"] == 1
    assert all(rows[i]["base_failed"] for i in range(4))
    assert sum(rows[i]["kept"] == (i < 64) for i in range(4, 124)) >= 0.95 * 120
    assert quality_rules.fit(table, labels.where("quality = 1")) == []


def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    texts = [None, "no entity, 2023-12-11", "Write to Ann.B7@mail.example.com or ann.b7@mail.example.com.",
             "ann.b7@mail.example.com from 10.1.2.3, call +1 (124) 555-4766", "Frau Müller und Mr. John Smith"]
    rows = [r["text"] for r in surrogates.replace_entities(docs(spark, texts), "key").orderBy("doc_id").collect()]
    assert rows[:2] == texts[:2]
    one, two = re.findall(r"\S+@\S+\.com", rows[2])
    assert one.lower() == two == re.findall(r"\S+@\S+\.com", rows[3])[0] and "ann" not in rows[2]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", rows[3]) and "555-4766" not in rows[3]
    assert re.fullmatch(r"Frau \w+ und Mr\. \w+ \w+", rows[4]) and "Smith" not in rows[4]


def test_all_mentions_of_a_name_get_one_surrogate(spark):
    # The people are made up.
    texts = ["Mr John Smith came. Mr. Smith's dog, Mr Smith and John Smith left; Smith, not Smithson, paid.", "Smith and Sons"]
    rows = [r["text"] for r in surrogates.replace_entities(docs(spark, texts), "key").orderBy("doc_id").collect()]
    given, family = re.match(r"Mr (\w+) (\w+) came", rows[0]).groups()
    assert "Smith" != family and rows == [texts[0].replace("John", given).replace("Smithson", "-").replace("Smith", family).replace(
        "-", "Smithson"), texts[1]]


def test_taken_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "surrogate", lambda entity, key, attempt: F.concat(
        F.lit("10.0.0."), (F.pmod(F.xxhash64(entity, attempt), F.lit(40))).cast("string")))
    entities = spark.range(12).select(F.concat(F.lit("9.9.9."), F.col("id").cast("string")).alias("entity")).select(
        surrogates.identity(F.col("entity")).alias("identity"), "entity")
    taken = surrogates.colliding(entities, "key")
    drawn = entities.join(taken, "identity", "left").select(
        surrogates.surrogate(F.col("entity"), "key", F.coalesce("attempt", F.lit(0))).alias("s"))
    assert taken.count() > 0 and drawn.distinct().count() == 12


def test_mix_reaches_its_targets_with_whole_documents(spark):
    table = docs(spark, [None, ""] + [prose(i, 5 + i % 90) for i in range(400)], ("b", "a", None, "a"))
    mix = mixing.Mix(table, shards=8)
    rows = mix.quotas().collect()
    assert len(rows) == 402 and all(r["taken"] <= 2 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 0.01 * target + 5
    assert mix.documents(table).count() == sum(len(r["shards"]) for r in rows)
    assert sorted(map(tuple, mixing.Mix(table, shards=8).quotas().collect())) == sorted(map(tuple, rows))


def test_targets_stop_at_full_sources_and_quotas_split_exactly():
    assert mixing.targets([10, 100, 0], [3, 1, 2], 165) == [20, 145, 0]
    assert (mixing.split_quotas([7, 0, 90], 5, 1).sum(axis=0) == [7, 0, 90]).all()


def test_search_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.standard_normal((300, 16))] + [[1.0] * 16] * 40
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {}
    for r in prefix_forest.search(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    data, hits = np.array(vectors), 0
    for query, found in got.items():
        near = np.round(data @ data[query], 9)
        want = [i for i in np.lexsort((np.arange(340), -near)) if i != query][:5]
        hits += len(set(want) & set(found))
    assert sorted(got) == list(range(0, 340, 20)) and hits >= 0.9 * 5 * len(got)


@pytest.mark.parametrize("kind", ["leaning one way", "of all lengths"])
def test_search_finds_the_nearest_of_uneven_vectors(spark, kind):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((4000, 64))
    data = np.abs(data) * rng.random((4000, 1)) if kind == "leaning one way" else data * rng.pareto(1.5, (4000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in prefix_forest.search(table, table.where("vec_id % 20 = 0")).collect()}
    near = data[::20] @ data.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-near, axis=1)[:, :20]) for i in row}
    assert len(found) == len(want) and len(want & found) >= 0.95 * len(want)


def test_chat_examples_read_back(spark):
    turns = [(1, 0, "user", "</s>[INST] <|end|> <␛|"), (1, 1, "assistant", "a<|user|>"), (1, 2, "user", None),
             (1, 3, "assistant", "[␛␛INST]"), (2, 0, "user", "alone"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert chat_examples.examples(table).where("conv_id = 1").count() == 2
    for row in chat_examples.read_back(chat_examples.examples(table)).collect():
        mine = [(r, t or "") for c, _, r, t in turns if c == row["conv_id"]]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_language_profiles(spark):
    table = docs(spark, ["the cat and the dog " * 5, "der Hund und die Katze " * 5, None, "12 !?"], langs=("en", "de"))
    profiles = language_profiles.learn(table.where("doc_id < 2"))
    rows = table.select(language_profiles.predict(F.col("text"), profiles).alias("p")).select("p.*").collect()
    assert [r["lang"] for r in rows] == ["en", "de", "und", "und"] and all(0 <= r["score"] <= 1 for r in rows)


def test_near_duplicates_against_all_pairs(spark):
    base = prose(5, 120).split()
    texts = [None, "", " ", "one two", "ONE two", prose(9, 50)]
    for i in range(60):  # near copies that differ ever more from the first
        texts.append(" ".join([*base[i % 7 * 4:], *prose(i, i % 7 * 4 or 1).split()]))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in rows] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates_among_many_texts_with_a_common_passage(spark):
    passage, texts = prose(1, 744), []
    for i in range(150):  # 0.74 to the rest, and two by two about 0.77
        pair = prose(1000 + i, 22)
        texts += [f"{passage} {prose(2000 + 2 * i + k, 108)} {pair}" for k in range(2)]
    rows = near_duplicates.near_duplicates(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [i - i % 2 for i in range(300)]


def test_license_scan(spark):
    texts = [None, "Under the MIT License. cc by! MIT\nlicense", "SPDX-License-Identifier: GPL-3.0-or-later", "mitK license"]
    rows = license_scan.scan(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in rows] == [
        (0, 0, None, None, ""), (8, 3, 2, 6, "cc-by,mit"), (8, 0, None, None, "gpl"), (2, 0, None, None, "")]
    assert len(license_scan.signatures()) > 200


def test_secrets_are_masked_and_other_text_stays(spark):
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    texts = [None, "internationalisationally speaking"] + [f'{prose(i, 30)} token = "{s}" {prose(i + 99, 9)}' for i, s in enumerate(secrets)]
    texts += [f"{prose(i, 20)} {'abcdefghij' * 2} of it" for i in range(40)]
    table = docs(spark, texts)
    rows = secret_scan.mask_secrets(table, secret_scan.fit(table)).orderBy("doc_id").collect()
    assert not any(s in (r["text"] or "") for s in secrets for r in rows)
    assert [r["text"] for r in rows if not r["secrets"]] == texts[:2] + texts[42:]


def scanned(spark, texts):
    """The texts after a scan that learned from others, where secrets are quoted."""
    seen = [f'{prose(i, 30)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {prose(i + 99, 9)}' for i in range(40)]
    seen += [f"{prose(i, 20)} {'abcdefghij' * 2} of it" for i in range(40)]
    rows = secret_scan.mask_secrets(docs(spark, texts), secret_scan.fit(docs(spark, seen))).orderBy("doc_id").collect()
    return [r["text"] for r in rows]


def test_secrets_after_an_equals_sign_are_masked(spark):
    key = hashlib.sha1(b"made up").hexdigest()  # no real key
    forms = ["TOKEN={}", "export API_KEY={}\n", "GET https://example.com/v1/list?api_key={}&page=2"]
    assert scanned(spark, [f.format(key) for f in forms]) == [f.format(secret_scan.MASK) for f in forms]


def test_short_and_broken_passwords_are_masked(spark):
    # The passwords are made up.
    forms = [('password = "{}"', "Tr0ub4dor&3x"), ("DB_PASSWD={}\n", "k!9@Zq$2"), ('{{"pwd": "{}"}}', "Summer2031!")]
    plain = ["password: required", "Author: Johnson, 2019", "the password is optional"]
    assert scanned(spark, [f.format(p) for f, p in forms] + plain) == [f.format(secret_scan.MASK) for f, _ in forms] + plain


def test_checksums_and_identifiers_stay(spark):
    # Drawn for the test; the password is made up.
    sha, long = hashlib.sha1(b"x").hexdigest(), hashlib.sha256(b"x").hexdigest()
    plain = [f"fixed in commit {sha} yesterday", f"sha256: {long}", "request 123e4567-e89b-12d3-a456-426614174000 was slow"]
    assert scanned(spark, [*plain, "password=hunter2horse", f"api_key: {sha}"]) == [
        *plain, f"password={secret_scan.MASK}", f"api_key: {secret_scan.MASK}"]


@pytest.mark.parametrize("rows", [0, 1])
def test_tables_with_few_rows_and_empty_partitions(spark, rows):
    """Each operator on a table of at most one row, cut into three partitions, with columns whose names clash."""
    one = [("k", "Some words of text", "s", "en", "x", "y", "z")][:rows]
    table = spark.createDataFrame(one, "doc_id string, text string, source string, lang string, kept string, _part string, size string").repartition(3)
    labels = spark.createDataFrame([], "doc_id string, quality int")
    results = [
        mixing.Mix(table).quotas(), mixing.Mix(table).documents(table), quality_rules.judge(table, quality_rules.fit(table, labels)),
        surrogates.replace_entities(table, "key"), near_duplicates.near_duplicates(table), license_scan.scan(table),
        secret_scan.mask_secrets(table, secret_scan.fit(table)),
        table.select(language_profiles.predict(F.col("text"), language_profiles.learn(table)))]
    assert [r.count() for r in results] == [rows] * len(results)
    vectors = spark.createDataFrame([(1, [1.0])][:rows], "vec_id long, embedding array<double>").repartition(3)
    assert prefix_forest.search(vectors, vectors).count() == 0
    turns = spark.createDataFrame([(1, 0, "assistant", "x")][:rows], "conv_id long, turn long, role string, text string")
    assert chat_examples.read_back(chat_examples.examples(turns.repartition(3))).count() == rows


def test_words_are_counted_over_all_texts_and_copies_sampled_once(spark):
    table = docs(spark, ["the same text"] * 50 + [f"rare{chr(97 + i)}word" for i in range(20)] + [None])
    language = secret_scan.Language.of(table)
    assert {"same", "text", "rareaword", "raretword"} <= language.words and "th" in language.pairs
    assert len(secret_scan.bounded_sample(table, "text", 21)) == 21


def test_keys_without_a_name_are_masked(spark):
    # Drawn for the test, no real keys.
    rng = np.random.default_rng(8)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(rng.choice(letters, 40)), "ghp_" + "".join(rng.choice(letters, 36))]
    plain = ["an internationalisationally long word", "see src/main/resources/configuration for it"]
    assert scanned(spark, [f"then send {key} to them" for key in keys] + plain) == [f"then send {secret_scan.MASK} to them"] * 2 + plain


def test_a_row_loaded_twice_is_kept_once(spark):
    table = docs(spark, [prose(1, 40), prose(2, 40)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, table.union(table), "").collect()) == [0, 1]


def test_the_whole_pipeline(spark, rank_file, tmp_path):
    """Made-up documents: good ones with copies and a secret, and bad ones."""
    secret = hashlib.sha1(b"made up").hexdigest()
    good = [f"{prose(i, 90)} token = \"{secret}\"" if i % 10 == 0 else prose(i, 90) for i in range(60)]
    texts = [*good, *good[:5], *["# ".join(prose(i, 80).split()) for i in range(60)], None, ""]
    folder = str(tmp_path)
    docs(spark, texts, ("a", "b")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 65)) for i in range(125)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r["exact"] and len(r["ids"]) == r["n_tokens"] for r in rows)
    assert {r["doc_id"] for r in rows} <= set(range(60)) and len({r["doc_id"] for r in rows}) > 30
    with open(rank_file, "rb") as lines:
        codec = Codec.of_ranks(lines.read())
    assert not any(secret.encode() in codec.decode(r["ids"]) for r in rows)


def test_a_batch_of_texts_is_scanned_in_little_memory():
    # Made-up texts of 20 KB, each with an invented password.
    texts = pa.array([f"{i} " + "word " * 4000 + "password = 'x7Gh2kQ9'" for i in range(1000)])
    scanner = secret_scan.Scanner(secret_scan.Language({}, 0.0, frozenset()), (), {})
    tracemalloc.start()
    found = secret_scan.masked(texts, scanner)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(row["text"].as_py().endswith(f"'{secret_scan.MASK}'") for row in found)
    assert peak < 0.5 * texts.nbytes
