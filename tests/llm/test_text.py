"""Operators on single texts: exact results, round trips and held-out accuracy. All texts are made up for the tests."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from paddock.llm import decontamination, language, quality, sentence_pieces, toxicity, url_rules
from paddock.llm.frames import held_out, training_rows
from paddock.llm.html_text import extract_text, visible_text
from paddock.llm.jobs import URL_RULES, read_piece_model
from paddock.sources.tables import read_table

DOC = "doc_id long, text string"


def odd_texts(letters, n=1500):
    rng = random.Random(1)
    return ["", " ", "  a  b ", "é▁ x", "<s> </s>"] + ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(n)]


def test_pieces_equal_the_library_and_cover_the_text():
    codec = sentence_pieces.PieceCodec(read_piece_model())
    for text in odd_texts("ab  \n▁é日<s>.\0"):
        ids = codec.ids(text)
        assert ids.tolist() == codec.library.encode(text, add_bos=True, add_eos=True), text
        begins, ends = codec.spans(text, ids)
        assert (begins[1:] <= ends[1:]).all() and int((ends - begins).sum()) == len(text.encode())


def test_character_map_equals_the_library():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto = sentencepiece_model_pb2.ModelProto.FromString(read_piece_model())
    proto.normalizer_spec.ParseFromString(rules)
    codec = sentence_pieces.PieceCodec(proto.SerializeToString())
    for text in odd_texts("ab  \n\tＡﬁ½é日㍿́　."):
        normalised, source = codec.normalise(text)
        assert normalised.decode() == codec.library.normalize(text)
        assert len(source) == len(normalised) + 1 and (source[1:] >= source[:-1]).all()
        codec.spans(text, codec.ids(text))


def test_encoding_and_decoding_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None), (None, "x")], DOC)
    encoded = sentence_pieces.encode(docs, read_piece_model())
    assert all(r.lossless for r in encoded.collect())
    assert sorted(r.text for r in sentence_pieces.decode(encoded, read_piece_model()).collect()) == ["", "one two", "one two", "x"]
    digests = {r.doc_id: r for r in sentence_pieces.round_trip(docs, read_piece_model()).collect()}
    assert digests[2].n_tokens == 2 and digests[1].n_source_bytes == 7


PAGE = """<head><title>no</title></head><body><h1>A &amp; B</h1><p>one<b> two</b><br>three<p hidden>no<p>four
<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul><table><tr><th>Name<th>Qty<tr><td>apples<td>3</table>
<script>"</p>"</script><pre>x
  y</pre>tail<span style="display: none">no</span>"""


def test_page_layout(spark):
    assert visible_text(PAGE) == ("A & B\n\none two\nthree\n\nfour\n\n- a\n- b\n  3. c\n  4. d\n\n"
                                  "Name    Qty\napples  3\n\nx\n  y\n\ntail")
    odd = ["", None, "</p><td>loose", "<div>" * 3000 + "deep", "<table><tr><td>" * 50 + "x"]
    pages = spark.createDataFrame(list(enumerate(odd)), "page_id long, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "", "loose", "deep", "x"]


def test_text_in_form_fields_is_visible():
    form = "<p>Size <select><option>Small<option>Large</select> Note <textarea>Ring twice</textarea> please</p>"
    assert visible_text(form) == "Size Small Large Note Ring twice please"


def test_cells_stay_in_columns_beside_wide_and_spanning_ones():
    wide = " ".join(["word"] * 30)
    lines = visible_text(f"<table><tr><td>{wide}<td>x<tr><td>a<td>y<tr><td colspan=2>b<td>z</table>").split("\n")
    places = {line.index(c) for line in lines for c in "xy" if c in line}
    assert len(places) == 1 and places.pop() <= 62 and " ".join(lines).split().count("word") == 30
    assert lines[-1].startswith("b") and lines[-1].index("z") > lines[-2].index("y")


def test_deeply_nested_pages_take_little_time_and_room():
    deep = "<ul><li>x" * 20_000
    text = visible_text(deep)
    assert text.count("x") == 20_000 and len(text) < 2_000_000
    assert visible_text("<div><span>" * 20_000 + "end").strip() == "end"


def test_ten_languages_with_large_alphabets():
    rng = random.Random(5)
    alphabets = ["".join(map(chr, range(a, b))) for a, b in [(0x4E00, 0x55D0), (0x6000, 0x6400), (0xAC00, 0xB400)]]
    alphabets += ["abcdefghijklmnopqrstuvwxyz"] * 7
    words = [["".join(rng.choices(letters, k=5)) for _ in range(400)] for letters in alphabets]
    texts = [[" ".join(rng.choices(known, k=60)) for _ in range(40)] for known in words]
    model = language.build({str(i): t[:30] for i, t in enumerate(texts)})
    assert len(model.steps) <= language.CELLS
    for i, some in enumerate(texts):
        counts, _ = language.parse(some[30:], model)
        assert ((counts / model.usual[:, None]).argmin(axis=0) == i).mean() >= 0.9, i


def test_long_labelled_texts_teach(spark):
    filler = " ".join(f"plain{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(8_000))
    docs = spark.createDataFrame([(i, filler + (" nastyword" if i % 2 else "")) for i in range(20)], DOC)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert model.score("a nastyword here") > 0.5 > model.score("plainaa")


def test_a_token_far_back_in_a_url_decides(spark):
    long = "/".join(f"p{i}" for i in range(12))
    urls = [(i, f"http://{'bad' if i % 2 else 'good'}.org/{i}/{long}/{'casino' if i % 2 else 'news'}") for i in range(200)]
    pages = spark.createDataFrame([*urls, (999, f"http://other.net/0/{long}/casino")], "page_id long, url string")
    rules = [("block", "bad.org/"), ("allow", "good.org/")]
    assert url_rules.judge(pages, rules, support=0.2).where("page_id = 999").first().verdict == "block"


def test_long_words_are_not_remembered():
    codec = sentence_pieces.PieceCodec(read_piece_model())
    for text in ("x" * 5_000, "short " + "y" * 50):
        assert codec.ids(text).tolist() == codec.library.encode(text, add_bos=True, add_eos=True)
    assert set(codec.recent) == {"short"}


def test_url_verdicts(spark):
    urls = ([f"https://a{i}.example.net/fr/{i}" for i in range(30)] + [f"http://shop.com/de/{i}" for i in range(30)]
            + ["https://WWW.example.com/en/x?q=/es/", "https://b.example.com/en/1", "http://site.org/fr/2", "http://site.org/xx/", None, "none", "x://h"])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge(pages, URL_RULES).collect()}
    assert (got[0].rule, got[0].verdict, got[40].rule, got[40].verdict) == ("net/fr/", "block", "com/", "allow")
    assert (got[60].host, got[60].path, got[60].rule) == ("www.example.com", "/en/x", "www.example.com/en/")
    assert got[61].verdict == "block" and got[62].rule is None and got[62].verdict == "block"
    assert got[63].verdict == "allow" and [got[i].host for i in (64, 65, 66)] == ["", "", "h"]
    assert url_rules.judge(pages.limit(0), URL_RULES).count() == 0


def test_benchmark_items_are_found_whole_and_paraphrased(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in range(800)]
    items = [" ".join(rng.choices(words, k=30)) + ". Answer " + " ".join(rng.choices(words, k=3)) for _ in range(20)]
    filler = [" ".join(rng.choices(words, k=400)) for _ in range(60)]
    changed = items[2].split()
    changed[4:8] = ["other"]
    rows = list(enumerate(filler)) + [(100, f"{filler[0]} {items[1].upper()} {filler[1]}"), (101, " ".join(changed)), (102, None), (103, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (1, items[1])], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOC)
    got = decontamination.find_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(100, 1), (101, 2)]
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0


def test_benchmark_items_of_common_words_are_found(spark):
    asked = "Which of the two rivers reaches the northern sea first in a dry year? The longer one does."
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    alone = spark.createDataFrame([(7, f"Some notes from the course. {asked} More notes follow.")], DOC)
    assert [(r.doc_id, r.item_id) for r in decontamination.find_items(alone, benchmark).collect()] == [(7, 1)]

    rng = random.Random(4)
    fillers = [" ".join(f"w{rng.randint(0, 3000)}" for _ in range(100)) for _ in range(90)]
    docs = [(i, f"{text} {asked}" if i % 3 == 0 else text) for i, text in enumerate(fillers)]
    got = decontamination.find_items(spark.createDataFrame(docs, DOC), benchmark).collect()
    assert sorted(r.doc_id for r in got) == list(range(0, 90, 3))

    frequent = ["the", "of", "is", "to", "it", "in", "be", "or", "not", "as", "was", "for"]
    saying = "To be or not to be for it is not as it was in the"
    docs = [(i, " ".join(rng.choice(frequent) if rng.random() < 0.4 else w for w in text.split())) for i, text in enumerate(fillers)]
    docs[5] = (5, f"{docs[5][1]} {saying}")
    benchmark = spark.createDataFrame([(2, saying)], "item_id long, text string")
    assert 5 in {r.doc_id for r in decontamination.find_items(spark.createDataFrame(docs, DOC), benchmark).collect()}


def test_longest_common_subsequence_equals_a_table():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_language_on_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.learn(docs.where(training_rows()))
    found = language.identify(docs.where(held_out()), model, kept=["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "Ж"), (4, "")], DOC)
    assert [r.lang_pred == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [True, True, False, True]
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs.limit(3), nothing).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    model = language.build({"x": ["abcab", "bca", "cab", "abc"]})
    counts, letters = language.parse(["abcabbca", "ccc"], model)
    assert letters.tolist() == [8, 3] and counts[0].tolist() == [2, 3]


@pytest.mark.parametrize("module,label,limit,least", [(toxicity, "toxic", 0.3, 0.9), (quality, "quality", 0.7, 0.95)])
def test_classifiers_on_held_out_documents(spark, data_root, module, label, limit, least):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = module.learn(docs.where(training_rows()), labels.where(training_rows()))
    rows = module.score(docs.where(held_out()), model).join(labels, "doc_id").collect()
    assert sum((r.score >= limit) == (r[label] == 1) for r in rows) / len(rows) > least
    odd = module.score(spark.createDataFrame([(1, None), (1, ""), (None, "x" * 100_000)], DOC), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)
    assert module.score(docs.limit(5), module.learn(docs, labels.limit(0))).count() == 5
