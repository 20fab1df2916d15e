"""Training-data operations against brute force, exact round trips and held-out accuracy.

All texts, conversations and links here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from abodeflow.llm import byte_bpe, pseudo_likelihood, repeated_strings, simhash, token_counts
from abodeflow.llm.components import connected_components
from abodeflow.llm.contamination import build_index, find_contamination, words_of
from abodeflow.llm.conversations import format_conversations
from abodeflow.llm.languages import identify_languages
from abodeflow.llm.pseudo_likelihood import CLASSES, COMMON_WORDS, OFFSETS, Network, class_shares, count_words, lay_out, list_words, read_words, score_documents, step_places, train, windows
from abodeflow.llm.repetition import judge_repetition
from abodeflow.llm.sharding import assign_shards
from abodeflow.llm.token_counts import UnigramCounter, count_tokens, learn_scores

DOCS = "doc_id long, text string, row string"  # ``row`` clashes with a name used inside


def odd_documents() -> list[tuple]:
    draw = random.Random(5)
    base = "".join(draw.choice("abcdefgh \n") for _ in range(3000))
    rows = []
    for k in range(120):
        at, size = draw.randrange(0, 2600), draw.choice([150, 199, 200, 201, 260, 400])
        rows.append((k, "".join(draw.choice("xyz ") for _ in range(draw.randrange(60))) + base[at : at + size], "r"))
    return [*rows, (900, "a" * 150, None), (901, "a" * 201, "r"), (902, "ab " * 300, "r"), (903, None, "r"), (904, "", "r"),
            (905, rows[3][1], "r"), (905, rows[3][1], "r"), (None, "é" * 120, "r"), (906, "x y\0" * 90, "r")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("shard_segments", [1000, 3])
def test_repeated_strings_equal_brute_force(odd, monkeypatch, shard_segments):
    monkeypatch.setattr(repeated_strings, "SHARD_SEGMENTS", shard_segments)
    texts = [(i, (t or "").encode()) for i, t, _ in odd_documents()]
    seen: dict[bytes, int] = {}
    for _, data in texts:
        for k in range(len(data) - 199):
            seen[data[k : k + 200]] = seen.get(data[k : k + 200], 0) + 1
    want = []
    for doc_id, data in texts:
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 199):
            if seen[data[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        want.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    got = repeated_strings.remove_repeats(odd).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=repr) == sorted(want, key=repr)


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    values = {draw.getrandbits(63) for _ in range(40)}
    for value in list(values)[:15]:
        for _ in range(60):
            for _ in range(draw.randint(1, 4)):
                value ^= 1 << draw.randrange(63)
            values.add(value)
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    monkeypatch.setattr(simhash, "CELL_ROWS", 50)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    for v in values:
        assert got.get(v, v) == min(w for w in values if group[w] == group[v])


def test_odd_and_empty_documents(spark, odd, empty):
    for docs, size in ((odd, len(odd_documents())), (empty, 0)):
        assert simhash.near_duplicates(docs).count() == size
        assert judge_repetition(docs).count() == size
        assert identify_languages(docs.withColumn("lang", F.lit("en"))).count() == size
        assert score_documents(docs, rounds=1).count() == size
        assert repeated_strings.remove_repeats(docs).count() == size
        shards = [r["n"] for r in assign_shards(docs, 5).groupBy("shard").agg(F.count("*").alias("n")).collect()]
        assert sum(shards) == size and (not shards or max(shards) - min(shards) <= 1)


def test_repetition_counts(spark):
    text = "one two three four five six one two three four five\nsame line\nsame line\n$"
    row = judge_repetition(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_dup_lines, row.n_symbols, row.n_repeat_words, row.longest_repeat) == (16, 1, 1, 10, 5)
    assert row.base_failed and not row.kept


def test_benchmark_text_equals_brute_force(spark, odd):
    items = [(1, "a b c d e f g h i j k l"), (2, "short item"), (3, None), (4, "c d e f g h i j k l m")]
    docs = [(1, "x A b, c d e f g h i j k l m n"), (2, "a short item; SHORT ITEM item"), (3, None), (4, "a b c d e f g h i"), (1, "short item")]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect())
    assert got == [(1, 2, 2, ("2",)), (1, 15, 13, ("1", "4")), (2, 6, 4, ("2",)), (3, 0, 0, ()), (4, 9, 0, ())]
    assert words_of("Ab-c é9") == [b"ab", b"c", "é9".encode()]


def test_few_texts_are_indexed_at_once(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    docs = spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 4000).alias("text"))
    held = [r.n for r in build_index(docs).select(F.size("rows").alias("n")).collect()]
    assert sum(held) == 3000 and max(held) * 4000 < 5_000_000
    assert spark.conf.get(limit) == before


@pytest.mark.parametrize("slack", [0, 1, 3])
def test_close_words_equal_brute_force(spark, slack):
    draw = random.Random(slack)
    docs = [(k, " ".join(draw.choices("abcdefg", k=draw.choice([0, 3, 5, 9, 30])))) for k in range(60)]
    items = [(k, " ".join(draw.choices("abcdefgh", k=size))) for k, size in enumerate([5, 5, 6, 8, 4, 2, 0])]
    want = []
    for doc_id, text in docs:
        words, hit, listed = text.split(), set(), set()
        for item_id, item in items:
            item = item.split()
            for window in [item[k : k + 5] for k in range(max(1, len(item) - 4))] if item else []:
                for start in range(-8, len(words) + 8):
                    near = [[p for p in range(len(words)) if words[p] == w and abs(p - start - k) <= slack] for k, w in enumerate(window)]
                    if all(near):
                        firsts = [places[0] for places in near]
                        hit.update(range(min(firsts), max(firsts) + 1))
                        listed.add(str(item_id))
        want.append((doc_id, len(words), len(hit), sorted(listed)))
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(2), spark.createDataFrame(items, "item_id long, text string"), window_words=5, slack=slack)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()) == want
    assert sum(w[2] for w in want)


def test_byte_bpe_equals_tiktoken_and_decodes(spark, odd, vocabulary):
    import tiktoken

    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(vocabulary)}, special_tokens={})
    ids = odd.select("text", byte_bpe.encode_bpe(spark, F.col("text"), vocabulary).alias("ids"))
    for row in ids.withColumn("bytes", byte_bpe.decode_bpe(spark, F.col("ids"), vocabulary)).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


def best_tokens(data: bytes, scores: dict[bytes, float]) -> list[bytes]:
    """The most probable segmentation by plain search; among equals, that of fewest tokens, then of the shortest last one."""
    best: list[tuple[float, int, list[bytes]]] = [(0.0, 0, [])]
    for end in range(1, len(data) + 1):
        options = [(best[k][0] + scores[data[k:end]], best[k][1] - 1, [*best[k][2], data[k:end]]) for k in reversed(range(end)) if data[k:end] in scores]
        best.append(max(options, key=lambda o: o[:2]))
    return best[-1][2]


def test_token_counts_equal_plain_search(spark, vocabulary, sf001):
    learned = learn_scores(spark.read.parquet(os.path.join(sf001, "documents.parquet")), vocabulary)
    assert sum(map(math.exp, learned)) == pytest.approx(1)
    scores = dict(zip(vocabulary, learned, strict=True))
    assert scores[b" the"] > max(scores[b"!"], scores[b'"'], scores[b"q"])
    text = "The straightforward unbelievable résumé, 1234567 — indeed!  \n"
    total = sum(len(best_tokens(piece.encode(), scores)) for piece in UnigramCounter(vocabulary, learned).split(text))
    row = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(count_tokens(spark, F.col("text"), vocabulary, learned).alias("n")).collect()
    assert [r.n.n_tokens for r in row] == [total, 0, 0]


def test_pieces_between_spaces_split_as_in_the_text(monkeypatch):
    tokens = [*(bytes([b]) for b in range(256)), b" a", b"ab", b"  ", b" \n"]
    counter = UnigramCounter(tokens, [-math.log(len(tokens))] * len(tokens))
    draw = random.Random(1)
    # Made up for the test: short texts of letters, signs and white space of several kinds.
    texts = ["".join(draw.choices("   \n\t\x1c\u3000\x85ab1,'sé", k=draw.randint(0, 12))) for _ in range(3000)]
    for text in texts:
        first, *others = token_counts.cut_at_spaces(text)
        assert [p for piece in [first, *(" " + o for o in others)] for p in counter.split(piece)] == counter.split(text)
    scores = dict.fromkeys(tokens, -math.log(len(tokens)))
    want = [(len(found), sum(len(best_tokens(p.encode(), scores)) for p in found)) for found in map(counter.split, texts)]
    splits, split = [], counter.split
    counter.split = lambda piece: splits.append(piece) or split(piece)
    assert list(counter.tokens_in(texts)) == want
    assert len(splits) == len(set(splits))  # each distinct piece once
    monkeypatch.setattr(token_counts, "KNOWN_PIECES", 3)
    assert list(counter.tokens_in(texts)) == want


def test_pre_tokens_segmented_together_equal_plain_search(monkeypatch):
    tokens = [*(bytes([b]) for b in range(256)), b"ab", b"aba", b"bab", b"aaaa", b"ba"]
    draw = random.Random(3)
    scores = [math.log(draw.random()) for _ in tokens]
    # Made up for the test: strings of two letters, many with a common beginning.
    pre_tokens = sorted({"".join(draw.choices("ab", k=draw.randint(1, 14))).encode() for _ in range(500)})
    best = [best_tokens(p, dict(zip(tokens, scores, strict=True))) for p in pre_tokens]
    used = Counter(token for found in best for token in found)
    for long in (100, 7, 0):  # by depth, both ways, and each alone
        monkeypatch.setattr(token_counts, "LONG", long)
        segments = UnigramCounter(tokens, scores).segments(pre_tokens)
        assert segments.count[segments.ends].tolist() == [len(found) for found in best]
        assert segments.totals(np.ones(len(pre_tokens), np.int64), len(tokens)).tolist() == [used[t] for t in tokens]
        with pytest.raises(ValueError, match="byte 98"):
            UnigramCounter([b"a"], [-1.0]).segments([b"aab"])


def test_learned_token_probabilities_equal_plain_counts(spark, odd, empty, monkeypatch):
    tokens = [*(bytes([b]) for b in range(256)), b"ab", b" ab", b"aaaa", "é".encode(), b"cd", b"bcd", b" x"]
    scores = [-math.log(len(tokens))] * len(tokens)
    assert learn_scores(empty, tokens) == pytest.approx(scores)
    split = UnigramCounter(tokens, scores).split
    pieces = Counter(piece.encode() for _, text, _ in odd_documents() for piece in split(text or ""))
    for _ in range(2):
        used = Counter()
        for piece, times in pieces.items():
            for token in best_tokens(piece, dict(zip(tokens, scores, strict=True))):
                used[token] += times
        scores = [math.log((used[t] + 1) / (sum(used.values()) + len(tokens))) for t in tokens]
    assert learn_scores(odd, tokens, rounds=2) == pytest.approx(scores)
    totals = UnigramCounter(tokens, scores).token_totals(iter(pieces.items()))
    monkeypatch.setattr(token_counts, "TRIE_NODES", 5)  # so small that the trie starts anew all the time
    assert (UnigramCounter(tokens, scores).token_totals(iter(pieces.items())) == totals).all() and totals.sum() > 0


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 0


def test_model_prefers_real_word_order(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("length(text) > 500")
    vocabulary = list_words(count_words(docs))
    network, draw = train(read_words(docs, vocabulary)), random.Random(1)
    better = []
    for (text,) in docs.select("text").orderBy("doc_id").limit(200).collect():
        words = text.split()
        mixed = " ".join(draw.sample(words, len(words)))
        scores = [network.log_probabilities(*windows(lay_out([vocabulary.read(t)[0]]))).mean() for t in (text, mixed)]
        better.append(scores[0] > scores[1])
    assert np.mean(better) > 0.6


def test_probabilities_of_all_classes_sum_to_one():
    draw = np.random.default_rng(2)
    network, squares = Network.start(), Network.of(np.zeros_like(Network.start().flat()))
    around, words = draw.integers(0, CLASSES + 1, (len(OFFSETS), 512)), draw.integers(0, CLASSES, 512)
    before = network.log_probabilities(around, words).mean()
    for _ in range(20):
        network.learn(around, words, squares, 0.1)
    assert network.log_probabilities(around, words).mean() > before + 1
    for place in range(5):
        same = np.repeat(around[:, [place]], CLASSES, axis=1)
        assert np.exp(network.log_probabilities(same, draw.permutation(CLASSES))).sum() == pytest.approx(1, abs=1e-4)


def test_learning_follows_the_slope():
    """One step moves each parameter against the slope found by small differences."""
    draw = np.random.default_rng(3)
    around, words = draw.integers(0, CLASSES + 1, (len(OFFSETS), 40)), draw.integers(0, CLASSES, 40)
    start = Network.start()
    squares = Network.of(np.zeros_like(start.flat()))
    Network.of(start.flat()).learn(around, words, squares, 0.1)
    size = np.sqrt(squares.flat())
    for cell in [*np.argsort(-size)[:10], *draw.choice(np.flatnonzero(size > 1e-3), 10)]:
        losses = []
        for step in (-0.02, 0.02):
            moved = start.flat()
            moved[cell] += step
            losses.append(-Network.of(moved).log_probabilities(around, words).astype(np.float64).mean())
        assert abs(losses[1] - losses[0]) / 0.04 == pytest.approx(size[cell], rel=0.05, abs=2e-4)


def test_slopes_are_summed_by_the_word_they_belong_to():
    draw = np.random.default_rng(4)
    rows = pseudo_likelihood.input_rows(draw.zipf(1.3, (len(OFFSETS), 300)) % (CLASSES + 1))
    slopes = draw.normal(size=(300, 24)).astype(np.float32)
    want = {}
    for own in rows:
        for row, slope in zip(own.tolist(), slopes, strict=True):
            want[row] = want.get(row, 0) + slope.astype(np.float64)
    used, sums = pseudo_likelihood.sum_rows(rows, slopes)
    assert used.tolist() == sorted(want)
    assert sums == pytest.approx(np.array([want[row] for row in sorted(want)]), abs=1e-4)


def test_texts_read_together_equal_texts_read_word_by_word():
    """Odd white space, upper case outside A-Z and texts without words are made up for the test."""
    texts = [None, "", " ", "\t\n", "The the\x0bcat\x0cSAT\r\n", " lead", "trail ", "É é\xa0É ÉT", "\0 a\0", "x\x1cy\x85z", "unlisted words here", "ab b"]
    common, frequent, totals = [b"the", b"cat"], {b"sat": 4, b"lead": 2, "É".encode(): 3}, np.full(pseudo_likelihood.ENDINGS, 9.0)
    vocabulary = pseudo_likelihood.Vocabulary(common, frequent, totals)
    want = []
    for text in texts:
        classes, share, others = [], 0.0, []
        for word in (text or "").encode().lower().split():
            own = zlib.crc32(word[-3:]) % pseudo_likelihood.ENDINGS
            classes.append(common.index(word) if word in common else COMMON_WORDS + own)
            share += 0 if word in common else math.log(frequent.get(word, 1) / 10)
            others += [word] if word not in common and word not in frequent else []
        want.append((np.array(classes, dtype=np.uint16).tobytes(), pytest.approx(share), others))
    assert list(zip(*(column.to_pylist() for column in vocabulary.read_all(pa.array(texts))), strict=True)) == want
    assert [column.to_pylist() for column in vocabulary.read_all(pa.array([], pa.string()))] == [[], [], []]


def test_long_batches_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "READ", 1000)
    batch = pa.record_batch({"text": pa.array([None, "x" * 5000, *["a b"] * 900])})
    found = list(pseudo_likelihood.parts(iter([batch, batch.slice(0, 0)])))
    assert pa.Table.from_batches(found).to_pylist() == batch.to_pylist()
    assert max(part.num_rows for part in found) < 200


@pytest.mark.parametrize("places", [0, 5, 513, 20_000])
def test_every_place_is_trained_on_once(places):
    steps = [step for turn in range(2) for step in step_places(places, turn, 2)]
    assert sorted(k for step in steps for k in step) == list(range(places))


def test_random_letters_score_below_real_text(spark, sf001):
    """The noise is made up for the test: every word of a document replaced by random letters."""
    docs, draw = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("length(text) > 500").select("doc_id", "text"), random.Random(1)
    noise = [(-1 - r.doc_id, " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=len(w))) for w in r.text.split()))
             for r in docs.orderBy("doc_id").limit(100).collect()]
    scores = {r.doc_id: r.per_word for r in score_documents(docs.unionByName(spark.createDataFrame(noise, docs.schema))).collect()}
    assert np.mean([scores[-1 - k] > scores[k] for k in scores if -1 - k in scores and k >= 0]) < 0.05


@pytest.mark.parametrize("known", [300_000, COMMON_WORDS + 12, 0])
def test_shares_within_classes_follow_word_counts(spark, monkeypatch, known):
    monkeypatch.setattr(pseudo_likelihood, "KNOWN_WORDS", known)
    rare = {f"{k}ing".encode(): 1 + k % 5 for k in range(40)}
    texts = [" ".join(f"w{k}" for k in range(COMMON_WORDS))] * 9 + [" ".join(w.decode() for w, n in rare.items() if n > k) for k in range(5)]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    words = count_words(docs)
    got = sorted(r.share for r in class_shares(read_words(docs, list_words(words)), words).collect())
    total = sum(rare.values()) + 1
    want = sorted([0.0] * 9 + [sum(np.log(n / total) for n in rare.values() if n > k) for k in range(5)])
    assert got == pytest.approx(want)


def test_snapshots_fold_into_the_longest_conversation(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (3, 2, "user", "more"), (3, 2, "user", "more"), (4, 0, "user", "yes"), (5, 0, "user", "yes"), (None, 0, None, None)]
    found = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_logged) for r in found} == {3: (3, 1), 4: (1, 2), None: (1, 1)}


def test_equal_texts_share_a_shard(spark):
    docs = spark.createDataFrame([(k, f"text {k % 70}" if k < 280 else f"own {k}") for k in range(600)], "doc_id long, text string")
    placed = assign_shards(docs, 6).collect()
    for shard in range(6):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(100))
    groups = {}
    for r in placed:
        if r.doc_id < 280:
            groups.setdefault(r.doc_id % 70, set()).add(r.shard)
    assert sum(len(s) for s in groups.values()) == 70


def split_groups(spark, sizes, shards):
    """How many groups of equal texts, of the given sizes, stand in several shards."""
    docs = spark.createDataFrame([(k, f"text {k}") for k, size in enumerate(sizes) for _ in range(size)], "doc_id long, text string")
    placed = assign_shards(docs.withColumn("doc_id", F.col("doc_id") * 100_000 + F.monotonically_increasing_id() % 100_000), shards).collect()
    full = [sum(r.shard == shard for r in placed) for shard in range(shards)]
    assert sum(full) == sum(sizes) and max(full) - min(full) <= 1
    groups = {}
    for r in placed:
        groups.setdefault(r.doc_id // 100_000, set()).add(r.shard)
    return sum(len(s) > 1 for s in groups.values())


def test_pairs_share_a_shard_when_all_rows_are_linked(spark):
    assert split_groups(spark, [2] * 1200, 24) == 0


def test_larger_groups_share_a_shard(spark):
    assert split_groups(spark, [20] * 108 + [1] * 240, 24) == 0
    # Only the group that is more than a shard can hold is split.
    assert split_groups(spark, [800] + [20] * 60 + [2] * 200, 24) == 1


def test_texts_with_equal_hashes_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "text_hash", lambda text: F.length(text).cast("long"))
    texts = ["a" * 150 + "b" * 150, "c" * 150 + "d" * 150, "ef" * 200, "ef" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.kept.decode() for r in repeated_strings.remove_repeats(docs).collect()} == {0: texts[0], 1: texts[1], 2: "", 3: ""}
