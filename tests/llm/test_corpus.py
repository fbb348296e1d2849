"""The corpus operators against brute force, exact round trips and odd rows."""

import gzip
import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from seismiq.llm import (
    archives, decontamination, exact_duplicates, language, near_duplicates, ngram_trie, pieces, repeated_passages, scoring, token_files,
    url_filters,
)

# Made-up texts for these tests: nulls, blanks, copies, a long word and other scripts.
WORDS = "the sea was calm and a small boat lay under the old pier while gulls cried over the harbour".split()
ODD = [None, "", " \n\t ", "one", "One", "o n e", "naïve café – ünïcode", "a▁b  c", "x" * 5000, "日本語 テキスト", "it's <|endoftext|> 2#"]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choice(WORDS) + str(seed % 7) * (k % 5 == 0) for k in range(n))


def texts() -> list[str | None]:
    shared = sentence(99, 40)
    prose = [sentence(k, 60) for k in range(12)]
    return ODD + prose + prose[:4] + [p.replace(" ", "  ") for p in prose[:2]] + [f"{p} {shared} end" for p in prose[5:9]] + [shared * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 9 == 0 else "en", f"clash{k}") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def as_bytes(text):
    return (text or "").encode()


def test_exact_duplicates(docs, empty):
    groups = {}
    for k, t in enumerate(texts()):
        groups.setdefault(b"".join(as_bytes(t).split()), []).append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}
    report = exact_duplicates.duplicate_report(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in report} == want
    kept = exact_duplicates.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, _ in want.values()})
    assert exact_duplicates.drop_exact_duplicates(empty).count() == 0


def test_frequent_digests_have_no_gaps(spark):
    rows = [(f"d{k % 700}".encode() if k % 3 else b"hot",) for k in range(6000)]
    found = exact_duplicates.frequent_digests(spark.createDataFrame(rows, "digest binary").repartition(7), share=10)
    assert b"hot" in {bytes(r.digest) for r in found.collect()} and found.count() <= 20


def plain_simhash(text, size=3):
    words = as_bytes(text).lower().split()
    shingles = [b" ".join(words[k: k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicate_links(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(63) for _ in range(40)}
    for p in list(prints):
        for _ in range(3):
            p ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4)))
            prints.add(p)

    def groups(links):
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [(r.a, r.b) for r in near_duplicates.similar_fingerprints(frame, distance).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in found)
    assert groups(found) == groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance])


def test_near_duplicate_documents(docs, empty):
    for t in texts():
        assert near_duplicates.simhash(as_bytes(t), 3) & (1 << 64) - 1 == plain_simhash(t)
    rows = near_duplicates.near_duplicate_groups(docs, 3, 2).collect()
    assert len(rows) == len(texts()) and all(r.component_id <= r.doc_id for r in rows)
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})
    assert near_duplicates.drop_near_duplicates(empty, 3, 2).count() == 0


def test_contamination(spark, docs, empty):
    items = [(1, sentence(99, 40)), (2, "One"), (3, None), (4, ""), (10, sentence(3, 60)), (10, sentence(3, 60)), (5, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination_report(docs, benchmark, 13, 0.05).collect()}
    for k, text in enumerate(texts()):
        words, hit, found = decontamination.words_of(as_bytes(text)), set(), set()
        for item, passage in items:
            parts = decontamination.words_of(as_bytes(passage))
            for s in range(max(1, len(parts) - 12) if parts else 0):
                window = parts[s: s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at: at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert got[k] == (len(words), len(hit), sorted(found))
    assert decontamination.drop_contaminated(empty, benchmark, 13, 0.05).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0), 13, 0.05).count() == len(texts())


def test_proximity_search(spark):
    docs = spark.createDataFrame([(1, "red a b c blue d green"), (2, "red a b c d e f g h blue green"), (3, "green blue red")], "doc_id long, text string")
    query = spark.createDataFrame([(1, "red blue green")], "item_id long, text string")
    found = decontamination.search_index(decontamination.build_index(docs, 8), query, 3, within=7)
    assert {r.id for r in found.where("size(items) > 0").collect()} == {1, 3}


def test_language(spark, docs, empty):
    # Made-up words of two languages that differ in their letters.
    def text(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(80))

    rows = [(k, text(k, "aeiouklmn" if k % 2 else "bcdyzrstoeß"), "xa" if k % 2 else "xb") for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 200"))
    found = language.identify(frame.where("doc_id >= 200"), model).select("lang", "language.*").toDF("truth", "lang", "confidence", "entropy", "n", "rejected")
    assert found.where("truth = lang and not rejected").count() == 100
    others = {r.doc_id: r.language for r in language.identify(docs, model).collect()}
    assert others[0].lang == others[1].lang == others[2].lang == "und" and others[9].rejected
    untrained = language.train(empty)
    assert {r.language.lang for r in language.identify(docs, untrained).collect()} == {"und"}
    total = sum(np.exp(model.word_logs([a + b for a in "aeiouklmnbcdyzrstoß" for b in "aeiouklmnbcdyzrstoß"])).sum(axis=0))
    assert total < 2.0  # two proper distributions cannot give some words more than all


def test_rare_languages_are_learned(spark):
    # Made-up words of three languages; two of them have very few texts.
    def text(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(150))

    kinds = {"xa": "aeiouklmn", "xb": "bcdyzrstoeß", "xc": "fghjpqvwxü"}
    rows = [(text(k, kinds["xa"]), "xa") for k in range(1500)] + [(text(k, kinds["xb"]), "xb") for k in range(4)] + [(text(1, kinds["xc"]), "xc")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), characters=20_000)
    assert model.languages == ["xa", "xb", "xc"] and np.isfinite(model.limits).all()
    unseen = spark.createDataFrame([(text(9000 + k, kinds[x]), x) for k in range(20) for x in kinds], "text string, lang string")
    assert language.identify(unseen, model).where("lang = language.lang and not language.rejected").count() == 60


def test_close_languages_keep_their_documents(spark):
    # Made-up words; both labels share nearly all of them, and documents differ in how many rare words they have.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioubcdklmnrst") for _ in range(rng.randint(3, 8)))
    common = [word() for _ in range(300)]
    own = {"xa": [word() for _ in range(15)], "xb": [word() for _ in range(15)]}

    def text(lang):
        rare = rng.uniform(0, 0.3)
        return " ".join(word() if rng.random() < rare else rng.choice(common + own[lang]) for _ in range(400))

    frame = spark.createDataFrame([(k, text(x), x) for k in range(400) for x in own], "doc_id long, text string, lang string")
    found = language.identify(frame.where("doc_id >= 200"), language.train(frame.where("doc_id < 200")))
    assert found.where("language.rejected").count() <= 12  # of 400
    # Letters that neither language has are still rejected.
    other = spark.createDataFrame([("ghjpq vwxyz fghj " * 50,)], "text string")
    assert language.identify(other, language.train(frame)).where("language.rejected").count() == 1


def test_pieces(docs):
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    found = pieces.load_pieces(pieces.default_model())
    scored = [(source.id_to_piece(i), source.get_score(i)) for i in range(259, source.get_piece_size())]
    score = dict(scored)
    for word in ["▁harbour", "▁calm1", "▁naïve", "▁–", "▁xxxxxxxxxx"]:
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - 20), end):
                value = score.get(word[start:end], found.unknown if end - start == 1 else -np.inf)
                best[end] = max(best[end], best[start] + value)
        path = found.best_path(word)
        assert sum(score.get(source.id_to_piece(i), found.unknown) for i in path) == pytest.approx(best[-1])
    rows = docs.withColumn("ids", pieces.encode("text")).withColumn("again", pieces.decode("ids")).collect()
    assert all(r.again == (r.text or "") for r in rows)


def test_token_files(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    got, at = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_report(docs).collect()}, 0
    for k, text in enumerate(texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert got[k] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.token_report(empty).count() == 0


def test_token_shard_random_access():
    rng = np.random.default_rng(3)
    lines = [np.append(np.tile(rng.integers(0, 9, 6), rng.integers(0, 40)), 2).astype(np.int32) for _ in range(50)] + [np.full(999, 7, np.int32)]
    shard = token_files.Shard(token_files.write_shard(0, 0, [None, *range(50)], lines))
    assert len(shard.symbols) < sum(map(len, lines)) / 4 and shard.doc_ids[0] is None
    for k, ids in enumerate(lines):
        assert (shard.document(k) == ids).all() and (shard.document(k, 3, 11) == ids[3:11]).all()


def test_archives(spark):
    html = ["x" * 99, "y" * 100, "é" * 60, "a\r\n\r\nWARC/1.1\r\n" * 20, "", None]
    rows = [(k, f"http://www.{'ab'[k % 2]}.example.org/p{k % 5}?q=1", html[k % 6]) for k in range(60)] + [(60, None, "z"), (61, "no url\n", "y" * 100)]
    found = archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    for r in found:
        payload = as_bytes(rows[r.page_id][2])
        first = min(k for k, _, h in rows if as_bytes(h) == payload)
        refers = first if len(payload) >= 100 and first != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), refers)
        assert r.record_type == ("response" if refers is None else "revisit")
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert len(found) == 62 and keys == sorted(keys)


def test_capture_histories(spark, tmp_path, monkeypatch):
    # Made-up pages: few URLs with many captures each, repeated rows, missing values and clashing columns.
    monkeypatch.setattr(archives, "ARCHIVE_RECORDS", 40)
    rng = random.Random(2)
    rows = [(rng.choice([k, 7, None]), f"http://a.org/{rng.randint(0, 3)}", f"page {k}", rng.choice([None, *range(50)]), "x", "y") for k in range(400)]
    pages = spark.createDataFrame(rows + rows[:9], "page_id long, url string, html string, day int, digest string, archive string")
    found = archives.archive_pages(pages.repartition(3), captured_at=F.timestamp_seconds(F.col("day") * 86400)).collect()
    keys = [archives.sort_key(r.asDict()) for r in found]
    assert len(found) == 409 and keys == sorted(keys)
    assert Counter(r.captured_at[:4] for r in found)["1970"] == sum(r[3] is not None for r in rows + rows[:9])
    assert len({r.archive for r in found}) >= 11
    assert archives.archive_pages(pages.limit(0)).count() == 0


def test_damaged_payload_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org/", "whole text")], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "whole"))
    file = max((tmp_path / "whole").glob("part-*.gz"), key=lambda f: f.stat().st_size)
    content = gzip.decompress(file.read_bytes())
    assert [archives.capture(*r)["page_id"] for r in archives.records(io.BytesIO(content))] == [1]
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / file.name).write_bytes(gzip.compress(content.replace(b"whole text", b"whose text")))
    with pytest.raises(Exception, match="damaged payload"):
        archives.capture_index(spark, str(tmp_path / "damaged")).collect()


@pytest.mark.parametrize("size", [1, 4, 100])
def test_merging_blocks(size):
    rng = random.Random(size)
    runs = [sorted(({"url_key": str(rng.randint(0, 30)), "captured_at": "", "page_id": k} for k in range(50)), key=archives.sort_key) for _ in range(5)]
    blocks = sorted((run[at: at + size] for run in runs for at in range(0, 50, size)), key=lambda b: archives.sort_key(b[0]))
    assert list(map(archives.sort_key, archives.merge_blocks(iter(blocks)))) == sorted(archives.sort_key(r) for run in runs for r in run)


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7])
def test_loser_tree(k):
    rng = random.Random(k)
    row = lambda n: {"url_key": str(n), "captured_at": "", "page_id": n}
    runs = [sorted((row(rng.randint(0, 50)) for _ in range(rng.randint(0, 20))), key=archives.sort_key) for _ in range(k)]
    assert list(archives.merge_runs(runs)) == sorted((r for run in runs for r in run), key=archives.sort_key)


def test_url_lists_over_time(spark):
    captures = spark.createDataFrame([
        (1, "http://a.bad.org/x", "2024-01-05"), (2, "http://a.bad.org/x", "2024-02-05"), (3, "https://BAD.org:8080/", "2024-01-31"),
        (4, "http://notbad.org/", "2024-01-05"), (5, "http://ok.org/one?q", "2024-03-01"), (6, "http://ok.org/two", "2024-03-01"),
        (7, None, "2024-01-05"), (8, "http://a.bad.org/x", None), (1, "http://a.bad.org/x", "2024-01-05")],
        "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    entries = spark.createDataFrame([
        ("spam", "bad.org", "2024-01-01", True), ("spam", "bad.org", "2024-02-01", False), ("phish", "a.bad.org", "2024-02-01", True),
        ("spam", "ok.org/one", "2024-03-01", True), (None, "ok.org", "2024-01-01", True), ("spam", None, "2024-01-01", True)],
        "list string, rule string, day string, adds boolean").withColumn("entry_date", F.to_date("day")).drop("day")
    found = url_filters.filter_captures(captures, entries)
    assert sorted((r.page_id, r.lists) for r in found.collect()) == [
        (1, ["spam"]), (1, ["spam"]), (2, ["phish"]), (3, ["spam"]), (4, []), (5, ["spam"]), (6, []), (7, []), (8, [])]
    assert "Python" not in found._jdf.queryExecution().toString()
    assert url_filters.filter_captures(captures, entries.limit(0)).where("blocked").count() == 0
    clashing = captures.withColumns({"lists": F.lit(1), "blocked": F.lit(2), "rule": F.lit(3), "since": F.lit(4)})
    again = url_filters.filter_captures(clashing, entries)
    assert again.columns == [*captures.columns, "rule", "since", "lists", "blocked"] and again.where("blocked").count() == 5
    assert url_filters.filter_captures(captures.limit(0), entries).count() == 0


def test_repeated_rows_each_get_a_report(docs):
    benchmark = docs.sparkSession.createDataFrame([("b", sentence(99, 40))], "item_id string, text string")
    once, twice = (decontamination.contamination_report(d, benchmark, 13, 0.05).select("doc_id", "n_words", "n_hit", "contaminated").collect()
                   for d in (docs, docs.unionByName(docs)))
    assert sorted(map(tuple, twice)) == sorted([tuple(r) for r in once for _ in range(2)]) and any(r.contaminated for r in once)
    assert len(once) == docs.count()


def test_new_columns_replace_those_of_the_same_name(docs):
    found = repeated_passages.remove_repeated(docs.withColumn("n_bytes", F.lit("x")), 100)
    assert found.columns == [*docs.columns, "kept_bytes", "n_bytes", "n_removed", "n_spans"]


@pytest.mark.parametrize("most", [10_000, 2])
def test_repeated_passages(spark, docs, empty, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most)
    rng = random.Random(5)
    long = bytes(rng.choices(range(97, 123), k=2_300_000)).decode()  # longer than what is handled at once
    line = sentence(1, 12)[:60]
    extra = [(100, long, None, ""), (101, long[2_000_000:2_200_000], None, ""), (102, "ab" * 300, None, ""), (103, line * 9, None, ""), (104, f"q{line}r" * 5, None, "")]
    frame = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in repeated_passages.remove_repeated(frame, 100).collect()}
    seen = set()
    for k, text in sorted([*enumerate(texts()), *((r[0], r[1]) for r in extra)]):
        data, covered = as_bytes(text), np.zeros(len(as_bytes(text)) + 1, np.int64)
        for at in range(len(data) - 99):
            window = hash(data[at: at + 100])
            if window in seen:
                covered[at] += 1
                covered[at + 100] -= 1
            seen.add(window)
        gone = np.cumsum(covered)[:-1] > 0
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert got[k] == (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()), k
    assert repeated_passages.remove_repeated(empty, 100).count() == 0


def test_phrase_in_many_surroundings(spark, monkeypatch):
    # Made-up letters around one phrase that is shorter than a window; every tenth text repeats the one before it in part.
    compared = repeated_passages.common_windows

    def bounded(text, length):
        assert len(text) < 200_000, "too many stretches in one task"
        return compared(text, length)

    monkeypatch.setattr(repeated_passages, "common_windows", bounded)
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", 100, raising=False)
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    phrase, rows = letters(60), []
    for k in range(3000):
        rows.append((k, f"{letters(90)}0{rows[-1][1][90:210]}1{letters(30)}" if k % 10 == 9 else letters(90) + phrase + letters(90)))
    got = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    assert {r.doc_id: r.n_removed for r in got} == {k: 120 * (k % 10 == 9) for k in range(3000)}


def test_rising_numbers():
    rng = np.random.default_rng(1)
    for top, n in ((50, 20), (10 ** 6, 1000), (2 ** 63, 5000), (1, 3)):
        values = np.unique(rng.integers(0, top, n).astype(np.uint64))
        coded = ngram_trie.RisingNumbers(values)
        asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, top, 300).astype(np.uint64)])
        assert (coded.at(np.arange(len(values))) == values).all()
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_words_of_a_context():
    rng = np.random.default_rng(2)
    contexts = np.unique(rng.integers(0, 2 ** 63, 60).astype(np.uint64))
    words = [np.unique(np.append(rng.integers(0, 40, rng.integers(1, 30)), 2 ** 32 - 1)) for _ in contexts]
    counts = [rng.integers(1, 50, len(w)) for w in words]
    kinds = np.array([len(w) for w in words])
    trie = ngram_trie.Trie(contexts, kinds, np.concatenate(words), np.concatenate(counts))
    asked = np.array([5, -1, 0, 59, 5])
    shares = ngram_trie.restore(trie.of_words(asked, np.full(5, 40), np.tile(np.arange(40), 5))).reshape(5, 40)
    for c, row in zip(asked, shares):
        share = dict(zip(words[c].tolist(), np.maximum(counts[c] - trie.DISCOUNT, 0) / counts[c].sum())) if c >= 0 else {}
        assert row == pytest.approx([share.get(w, 0) for w in range(40)], rel=0.04)


def test_shards_add_up_in_steps(monkeypatch):
    rng, rows = np.random.default_rng(7), []
    for part in range(30):
        contexts = np.unique(rng.integers(0, 25, 12).astype(np.uint64))
        words = [np.unique(rng.integers(0, 30, 9)) for _ in contexts]
        fanout, words = np.array([len(w) for w in words], "<u4"), np.concatenate(words).astype("<u4")
        columns = {"contexts": contexts, "fanout": fanout, "words": words, "counts": rng.integers(0, 3, len(words)).astype("<u4")}
        rows.append({"part": str(part), "shard": 0} | {c: v.tobytes() for c, v in columns.items()})
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=4)
    whole = [b.to_pylist() for b in scoring.answer(iter(batches))]
    monkeypatch.setattr(scoring, "PAIRS_AT_ONCE", 10)
    assert [b.to_pylist() for b in scoring.answer(iter(batches))] == whole and sum(map(len, whole)) == 30


def test_scores_are_those_of_the_model(docs):
    tokens = [[b" ", *as_bytes(t).lower().split(), b"\n"] for t in texts()]
    learned = [t for k, t in enumerate(tokens) if k % 3]
    single, follow = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    total, context, kinds = sum(single.values()), Counter(), Counter()
    for (a, _), n in follow.items():
        context[a] += n
        kinds[a] += 1
    for r in scoring.score_documents(docs.repartition(5), F.col("doc_id") % 3 != 0).collect():
        want = 0.0
        for a, b in zip(tokens[r.doc_id], tokens[r.doc_id][1:]):
            base = (single[b] + 0.5) / (total + 0.5 * (len(single) + 1))
            want += np.log10(max(follow[a, b] - 0.8, 0) / context[a] + 0.8 * kinds[a] / context[a] * base if context[a] else base)
        assert r.score == pytest.approx(want, abs=0.017 * r.n_tokens)  # half a step of the coded logarithms


def test_scores(docs, empty):
    tokens = [as_bytes(t).lower().split() + [b"\n"] for t in texts()]
    known = Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    total, kinds = sum(known.values()), len(known)
    rows = scoring.score_documents(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(np.log10((known[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(known[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert scoring.score_documents(empty, F.lit(True)).count() == 0
    assert {r.score for r in scoring.score_documents(docs.where("doc_id < 2"), F.lit(False)).collect()} == {0.0}


def test_tokenizer_path_is_set():
    assert os.path.exists(token_files.default_tokenizer())
