"""Text operators against plain reference versions on small tables.  All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from receiptlens.llm import (contamination, fingerprints, languages, likelihood, pieces, quality_network, quality_rules,
                             repeated_lines, token_files, toxicity)
from receiptlens.llm.texts import with_results

ODD = [None, "", " ", "\n\n", "a", "a  b", " lead and trail ", "x\t\r\n\x0by", "日本語 한국 🎉", "Ärger & <b>so</b> #1 ***",
       "<|endoftext|> in a text", "it's  'll\n\n go.\nOn", "▁mark", "the cat sat " * 3000]
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, rows, extra=True):
    """A documents table with a column of a clashing name beside those that are read."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs.withColumn("gone", F.lit("kept")).withColumn("score", F.lit(None).cast("int")) if extra else docs


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [*enumerate(ODD), (4, "a"), (None, "no id"), (None, None)])


def prose(seed, n, words="amber birch cedar delta ember fjord grove heath inlet jetty knoll larch".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


def test_quality_measures_equal_a_plain_count(odd):
    texts = [t or "" for t in [*ODD, "a", "no id", None]]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))

    got = [tuple(r) for r in quality_rules.measured(odd).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()]
    assert sorted(got) == sorted(map(plain, texts))


def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = [prose(k, 60) for k in range(12)]
    rows = []
    for i in range(160):
        words = base[i % 12].split()
        if i >= 12:
            words[rng.randrange(60)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "\n"), (None, base[0])]
    for bucket in (fingerprints.BUCKET, 2):  # with and without crowded buckets
        monkeypatch.setattr(fingerprints, "BUCKET", bucket)
        got = [r for r in fingerprints.near_duplicates(table(spark, rows)).collect()]
        assert len(got) == len(rows)
        prints = np.array([r.fingerprint for r in got]).view(np.uint64)
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
        group = np.array([10**6 if r.doc_id is None else r.doc_id for r in got])
        while ((lower := np.array([group[row].min() for row in near])) != group).any():
            group = lower
        assert group.tolist() == [r.component_id for r in got]
    kept = fingerprints.without_near_duplicates(table(spark, rows))
    assert "gone" in kept.columns and {200} == {r.doc_id for r in kept.where("text IS NULL OR trim(text) IN ('', '\n')").collect()}


def test_pieces_equal_the_library_and_decode(odd):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = pieces.encode_documents(odd, MODEL).where("doc_id IS NOT NULL").collect()
    assert len(rows) == len(ODD) + 1 and all(r.round_trip for r in rows)
    assert all(list(r.piece_ids) == library.encode(ODD[r.doc_id] or "") for r in rows)


def test_unigram_models_take_the_best_segmentation():
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    spec.trainer_spec.model_type = 1
    for i, piece in enumerate(spec.pieces):
        piece.score = -8 - (i * 7919 % 1000) / 999 if piece.type == 1 else piece.score
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    machine = pieces.Transducer(spec.SerializeToString())
    for text in ("the international settlement", "unbelievable words"):
        assert machine.encode(machine.normalise(text)).tolist() == library.encode(text)


ODD_PARTS = [*"abceinorst  ..,:;!?-'\"()²³½¹ßéüñİĳŉσΣ09\n\t\x85\xa0\0▁日本語한🎉ｆ①ﬁ™", "́", "̈", "　", " the", "ing", "tion", "10 m²", "###", "    "]


@pytest.mark.parametrize("normaliser,texts", [(None, 40_000), ("nmt_nfkc", 10_000)])
def test_pieces_of_odd_texts_equal_the_library(normaliser, texts):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    if normaliser:
        rules = sentencepiece_model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=normaliser).serialized_model_proto())
        spec.normalizer_spec.CopyFrom(rules.normalizer_spec)
        spec.normalizer_spec.remove_extra_whitespaces = True
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    machine, rng = pieces.Transducer(spec.SerializeToString()), random.Random(4)
    odd = ["10 m².", *("".join(rng.choices(ODD_PARTS, k=rng.randrange(1, 30))) for _ in range(texts))]
    for text, want in zip(odd, library.encode(odd)):
        assert machine.encode(machine.normalise(text)).tolist() == want, text


def test_words_in_use_are_solved_once(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 4)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    machine, solved = pieces.Transducer(open(MODEL, "rb").read()), []
    solve = machine.shortest_path
    monkeypatch.setattr(machine, "shortest_path", lambda word: solved.append(word) or solve(word))
    for text in ("settlement, one", "settlement. two", "settlement three", "settlement; four", "settlement five"):
        assert machine.encode(machine.normalise(text)).tolist() == library.encode(text)
    assert solved.count("▁settlement") == 1 and len(machine.recent) + len(machine.older) < 10


@pytest.mark.parametrize("model_type", [1, 2])
def test_words_with_a_common_beginning_are_solved_together(model_type):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    spec.trainer_spec.model_type = model_type
    for i, piece in enumerate(spec.pieces):
        piece.score = -8 - (i * 7919 % 1000) / 999 if piece.type == 1 and model_type == 1 else piece.score
    model = spec.SerializeToString()
    machine, texts = pieces.Transducer(model), ["settle settlements, 日settle", "settlement settled", "unsettled set 日本 settle"]
    found = machine.encode_all([machine.normalise(t) for t in texts])
    assert [ids.tolist() for ids in found] == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)


def test_token_files_hold_every_document(odd, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    files = token_files.write(odd, str(tmp_path / "files"), tokenizer.to_str())
    rows = sorted(token_files.read(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 0, 1, 2, 3, 4, 4, *range(5, len(ODD))]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    found = {doc: np.frombuffer(data, "<u4").tolist() for f in files.collect() for doc, _, data in token_files.read_file(f.path, {5, 10, 13})}
    assert found == {i: tokenizer.encode(ODD[i], add_special_tokens=False).ids + [2] for i in (5, 10, 13)}


def test_damaged_frames_are_noticed(spark, tmp_path):
    files = token_files.write(table(spark, [(1, "some text")]), str(tmp_path / "files"), Tokenizer.from_file(TOKENIZER).to_str())
    (file,) = files.collect()
    data = bytearray(open(file.path, "rb").read())
    data[-24] ^= 1  # inside the seek table's checksum of the only document
    open(file.path, "wb").write(data)
    with pytest.raises(ValueError):
        list(token_files.read_file(file.path))


def test_likelihood_sums_over_all_segmentations():
    lattice = likelihood.Lattice(["", "", "▁", "a", "b", "ab", "▁a"], np.log([.1, .05, .2, .2, .15, .2, .1]))
    # "ab": mark+a+b, mark+ab, marked a+b
    assert np.allclose(np.exp(lattice.log_probability([b"ab", "é".encode()])), [.2 * .2 * .15 + .2 * .2 + .1 * .15, .2 * .05**2])
    used = lattice.expected([b"ab"], np.array([2.0]))
    assert np.isclose(used @ np.array([0, 0, 1, 1, 1, 2, 2]), 2 * 3)


def test_base_score_counts_words_with_one_added(odd, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 3)
    training = odd.where("doc_id % 2 = 0")
    words = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(ODD)}
    counts = Counter(w for i, ws in words.items() if i % 2 == 0 for w in ws) + Counter(words[4])
    total, kinds = sum(counts.values()), len(counts)
    rows = likelihood.likelihoods(odd, training, MODEL).where("doc_id IS NOT NULL").collect()
    assert len(rows) == len(ODD)
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert np.isclose(r.base_score, sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)) and r.score < 0


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    item, other = prose(50, 40), prose(51, 25)
    near = item.split()
    near[-1] = "other"
    rows = [(1, prose(1, 300) + " " + item.upper() + ", " + prose(2, 50)), (2, " ".join(near)), (3, prose(3, 500)),
            (4, other), (5, None), (6, ""), (None, item), (7, " ".join(item.split()[:20]))]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short"), (None, item)], "item_id long, text string")
    found = contamination.contaminated(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.first_word) for r in found) == [(0, 1, 0), (1, 1, 300), (2, 1, 0), (4, 2, 0)]
    assert sorted(r.doc_id for r in contamination.without_contaminated(table(spark, rows), benchmark).where("doc_id > 0").collect()) == [3, 5, 6, 7]


def test_recurring_lines_stay_in_the_first_document_only(spark):
    passage = prose(9, 60)
    changed = passage.split()
    changed[30] = "varied"
    own = [f"own line of document number x{c}x with some more" for c in "abcdef"]
    rows = [(3, f"{own[0]}\n{passage}\nOf it."), (5, f"{passage}\nOf it.\n{own[1]}"), (8, f"{' '.join(changed)}\n{own[2]}"),
            (9, "posted on 12 May 2024 by the editor"), (10, "posted on 3 May 2023 by the editor"), (11, None), (12, ""), (None, passage)]
    left = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(table(spark, rows)).collect()}
    assert left[3] == rows[0][1] and left[9] == rows[3][1] and left[None] == passage and left[11] is None and left[12] == ""
    assert passage not in left[5] and "varied" not in left[8] and left[10] == ""


def test_documents_shorter_than_an_item_are_compared_whole():
    words = prose(60, 40).split()
    items = contamination.Items(((1, " ".join(words)),))
    assert items.found_in(" ".join(words[:-1])) == {1: (35 / 36, 0)} == items.found_in(" ".join(words[1:]))
    assert items.found_in(" ".join(words[:30])) == {}


def test_rows_are_removed_one_by_one(spark):
    item, clean, copied = prose(70, 40), prose(71, 60), prose(72, 60)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(None, item), (None, clean), (1, item), (1, clean)]
    left = contamination.without_contaminated(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, clean), (1, clean)]
    rows = [(None, copied), (None, copied), (2, clean), (2, clean), (None, clean), (3, clean), (3, item)]
    left = fingerprints.without_near_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, copied), (2, clean), (3, item)]


def lines_left(spark, texts):
    rows = repeated_lines.without_repeated_lines(table(spark, list(enumerate(texts)))).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_scattered_changes_do_not_save_a_long_line(spark):
    words = prose(20, 64).split()
    near, far = words[:], words[:]
    near[3::4] = ["changed"] * 16
    far[3::4], far[4] = ["other"] * 16, "other"
    assert lines_left(spark, [" ".join(words), " ".join(words), " ".join(near), " ".join(far)]) == [" ".join(words), "", "", " ".join(far)]


@pytest.mark.parametrize("leaders", [repeated_lines.LEADERS, 1])
def test_a_leaf_holds_several_templates(spark, monkeypatch, leaders):
    monkeypatch.setattr(repeated_lines, "LEADERS", leaders)
    families = [[f"we saw {' '.join(f'{w}{k}' for w in 'abcdefgh')}".replace("c", f"{v}x") for v in "pqr"] for k in "klmno"]
    texts = [family[i] for i in range(3) for family in families]
    assert lines_left(spark, texts) == texts[:5] + [""] * 10


def test_alike_lines_meet_the_most_frequent_one_first(spark, monkeypatch):
    met, meetings = [], repeated_lines._meetings
    monkeypatch.setattr(repeated_lines, "_meetings", lambda *tables: met.append(meetings(*tables)) or met[-1])
    usual, alike = "we saw p q r s t u v x", [f"we saw a b c d e f g {w}" for w in "hijklmnopqrs"]
    left = lines_left(spark, [usual, usual, *alike])
    assert left == [usual, "", alike[0]] + [""] * 11 and [m.count() for m in met] == [11]


def test_the_index_of_grouped_fingerprints_is_spread(spark):
    grouped = spark.range(100).groupBy(F.xxhash64("id").alias("print")).count().select("print")
    assert "REPARTITION_BY_NUM" in fingerprints.links(grouped)._jdf.queryExecution().executedPlan().toString()


def test_short_lines_and_scripts_without_blanks_recur(spark):
    passage = "今日は天気がいいので公園まで散歩に行きましょう"
    texts = [f"All rights reserved.\n\nPage 1\n{passage}", f"All rights reserved.\n\nPage 2\n{passage}", passage.replace("公園", "学校")]
    assert lines_left(spark, texts) == [texts[0], "\nPage 2", ""]


def test_tables_of_numbers_stay(spark):
    texts = ["55 61 28 14 99\nRow 1 2 3 4 5 6", "12 40 7 90 3\nRow 9 8 7 6 5 4", "55 61 28 14 99"]
    assert lines_left(spark, texts) == [*texts[:2], ""]


def test_unlike_lines_with_a_common_part_take_few_rounds(spark, monkeypatch):
    rounds = []
    alike = repeated_lines._alike
    monkeypatch.setattr(repeated_lines, "_alike", lambda *names: rounds.append(names) or alike(*names))
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(10_000)]
    texts = [f"we saw {' '.join(w + k for k in 'klmnopqr')} the very same end of the line" for w in words]
    assert lines_left(spark, texts) == texts and len(rounds) < 6


def plain_templates(texts):
    """The texts without repeated lines, for lines of at least five tokens, by comparing every line with every template."""
    held = {}
    for doc, text in enumerate(texts):
        for line in text.split("\n"):
            held.setdefault(line, []).append(doc)
    order = sorted(held, key=lambda line: (len(held[line]), np.uint64(xxh64_intdigest(line, 42)).view(np.int64)), reverse=True)
    tokens = {line: re.sub("[0-9]+", "0", line).split(" ") for line in held}
    members = {}
    for line in order:
        for template in members:
            a, b = tokens[line], tokens[template]
            same = [x for x, y in zip(a, b) if x == y]
            if (len(a) == len(b) and a[:2] == b[:2] and len(same) >= 0.75 * len(a)
                    and sum(any(c.isalpha() for c in x) for x in same) >= 0.5 * len(a)):
                members[template].append(line)
                break
        else:
            members[line] = [line]
    keeper = {line: min(d for m in own for d in held[m]) for own in members.values() for line in own}
    return ["\n".join(line for line in text.split("\n") if keeper[line] == doc) for doc, text in enumerate(texts)]


def test_repeated_lines_equal_a_plain_comparison(spark):
    rng = random.Random(8)
    lines = []
    for _ in range(60):
        words = ["we", "saw", *(rng.choice(["ash", "elm", "fir", "oak", "yew", str(rng.randrange(99))]) for _ in range(rng.randrange(3, 9)))]
        lines.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(2, len(words))] = rng.choice(["bay", "box", "7"])
            lines.append(" ".join(words))
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(60)]
    assert lines_left(spark, texts) == plain_templates(texts)


@pytest.fixture(scope="module")
def language_model():
    english, german = "the cat and the dog are in the house", "der Hund und die Katze sind nicht im Haus"
    return languages.fit([english * 20, german * 20, "кошка и собака в доме " * 20], ["en", "de", "ru"])


def test_language_changes_only_where_it_pays():
    scores = np.zeros((60, 2))
    scores[:30, 0] = scores[30:, 1] = 2
    assert languages.one_language(scores) is None and languages.best_path(scores).tolist() == [0] * 30 + [1] * 30


def test_languages_of_texts_and_spans(spark, odd, language_model):
    model = language_model
    rows = with_results(odd, languages.labeller(model)).collect()
    assert len(rows) == len(ODD) + 3
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {0, 1, 2, 3, None}
    texts = table(spark, [(1, "die Katze und der Hund sind da"), (2, "собака и кошка"), (3, "the house and the dog " * 8 + "und die Katze ist nicht im Haus " * 8)])
    got = {r.doc_id: r for r in with_results(texts, languages.labeller(model)).collect()}
    assert (got[1].lang_pred, got[2].lang_pred, got[3].span_langs) == ("de", "ru", ["en", "de"])
    assert languages.with_known_language(odd, model).count() == len(ODD) + 3 - 5
    unlabelled = languages.train(odd.withColumn("lang", F.lit(None).cast("string")))
    assert languages.with_known_language(odd, unlabelled).count() == len(ODD) + 3 - 5


def test_classifiers_learn_and_take_odd_texts(odd):
    bad = [prose(i, 80) + " nasty fool " + prose(i + 500, 20) for i in range(60)]
    good = [prose(i + 900, 100) for i in range(60)]
    for module, pair in ((toxicity, (good, bad)), (quality_network, ([g.replace(" ", "## ") for g in good], good))):
        texts, labels = [t for ab in zip(*pair) for t in ab], [0, 1] * 60
        model = module.fit(texts[:80] * 5, labels[:80] * 5)
        docs = odd.sparkSession.createDataFrame(list(enumerate(texts[80:])), "doc_id long, text string")
        scores = {r.doc_id: r.score for r in with_results(docs, module.scorer(model)).collect()}
        assert np.mean([(scores[i] > 0.5) == bool(y) for i, y in enumerate(labels[80:])]) > 0.9
        rows = with_results(odd, module.scorer(model)).collect()
        assert len(rows) == len(ODD) + 3 and all(0 <= r.score <= 1 for r in rows)


def test_empty_tables(spark, tmp_path):
    none = table(spark, [])
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    assert quality_rules.measured(none).count() == fingerprints.near_duplicates(none).count() == 0
    assert repeated_lines.without_repeated_lines(none).count() == contamination.contaminated(none, benchmark).count() == 0
    assert contamination.contaminated(table(spark, [(1, "a b c d e f")]), benchmark.limit(0)).count() == 0
    assert likelihood.likelihoods(none, none, MODEL).count() == pieces.encode_documents(none, MODEL).count() == 0
    assert token_files.read(token_files.write(none, str(tmp_path / "none"), Tokenizer.from_file(TOKENIZER).to_str())).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module in (toxicity, quality_network):
        assert with_results(none, module.scorer(module.train(none, labels))).count() == 0
    assert with_results(none, languages.labeller(languages.train(none.withColumn("lang", F.lit("en"))))).count() == 0
