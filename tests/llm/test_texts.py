"""Packing, mixing, fingerprints, languages, pages and personal data."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import fingerprints, language, mixing, packing, pages, personal
from tests.llm.rows import documents, passage


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, path).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, texts in docs.groupBy("doc_id").agg({"text": "collect_list"}).collect():
        ids = np.array(tokenizer.encode((texts or [""])[0], add_special_tokens=False).ids + [1] if texts else [1], "<u4")
        copies = max(1, len(texts))
        found = Counter((p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces[doc_id])
        assert set(found.values()) == {copies}
        at = 0
        for start, length, crc, total in sorted(found):
            assert start == at and total == len(ids)
            assert crc == zlib.crc32(ids[start : start + length].tobytes())
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS


def test_word_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, words, generator = Tokenizer.from_file(path), packing.WordTokenizer(path), random.Random(12)
    letters = [*"aeiNTRs  .,!?'-\n", *"İIıŞşÇçĞğÖöÜüẞßÉé", "\u0307", "\u0301", "漢", "ﬁ", "7"]
    texts = ["Aİ.", "İ!", "DENİZLİ, İZMİR.", "i\u0307."] + ["".join(generator.choices(letters, k=generator.randint(1, 25))) for _ in range(20000)]
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == encoded.ids, text


def test_differencing_gives_near_equal_windows():
    lengths = random.Random(5).choices(range(1, 513), k=900)
    chosen, windows = packing.balance(lengths, 2048)
    filled = np.bincount(chosen, weights=lengths, minlength=windows)
    assert filled.max() <= 2048
    assert windows <= sum(lengths) / 2048 * 1.01 + 1


def test_mix_meets_its_targets(spark):
    generator = random.Random(6)
    rows = [(i, passage(i, generator.randint(1, 60)), generator.choice(["a", "b", "é", None, "a", "a"])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixed(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in found:
        assert row.size == len(row.text.split()) and 0 <= row.copies <= 2
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        targets[row.source] = row.target
    # Shares by weight, filled up to twice the size, the rest shared again.
    weights, left = dict(zip(["a", "b", "é", None], [5, 2, 1, 5], strict=True)), 1.5 * sum(sizes.values())
    expected = {}
    while weights:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if w * level > 2 * sizes[s]]
        expected |= {s: 2 * sizes[s] for s in full} if full else {s: w * level for s, w in weights.items()}
        left -= sum(2 * sizes[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in full} if full else {}
    assert targets == pytest.approx(expected)
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)
    assert sorted(map(str, mixing.mixed(docs).collect())) == sorted(map(str, found))


def test_longer_texts_of_a_source_have_the_better_chance_that_they_are_given(spark):
    lengths = [1 + i % 2 * (i % 29) for i in range(12000)]
    rows = [(i, "w " * length, "ab"[i % 3 == 0]) for i, length in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.Mix(weights=(1, 3), share=0.8)
    chances = {(r.source, r.digits): r for r in mixing.plan_mix(docs, mix).collect()}
    copies = defaultdict(list)
    for row in mixing.mixed(docs, mix).collect():
        copies[row.source, row.size.bit_length()].append(row.copies)
    for source in "ab":
        expected = [chances[source, digits].whole + chances[source, digits].chance for digits in range(1, 6)]
        assert expected == sorted(expected) and expected[0] < expected[-1]
        for digits, copy in enumerate(expected, 1):
            found = copies[source, digits]
            assert np.mean(found) == pytest.approx(copy, abs=2 / len(found) ** 0.5)
            assert set(found) <= {int(copy), int(copy) + 1}


def test_mix_bears_odd_rows(spark):
    docs = documents(spark)
    found = mixing.mixed(docs)
    assert found.count() == docs.count()
    assert found.where("text is null and copies > 0").count() == 0


def test_fingerprints_estimate_similarity(spark):
    docs = documents(spark)
    texts = sorted({(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()}, reverse=True)
    found = {(-1 if r.doc_id is None else r.doc_id): r for r in fingerprints.compare_with_edits(docs).collect()}
    prints = {}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        third, row = len(text) // 3, found[doc_id]
        edited = text[: len(text) - third] + after[:third]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.n_chars == len(text)
        for near, other in ((row.near_edited, edited), (row.near_next, after)):
            a, b = shingles(text), shingles(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint


def test_languages_are_told_apart(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"], "cc": ["eau", "oi", "ment", "é"]}
    generator = random.Random(7)
    rows = [
        (i, " ".join("".join(generator.choices(syllables[lang], k=3)) for _ in range(generator.randint(3, 80))), lang)
        for i, lang in enumerate(generator.choices(list(syllables), k=400))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taught = language.train(docs.where(~language.held_out()))
    found = language.identify(docs.where(language.held_out()), taught).collect()
    assert len(found) > 60
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    odd = {r.text: r for r in language.identify(documents(spark), taught).collect()}
    assert odd[None].lang_pred == odd["!!! ??? 123"].lang_pred == language.UNDETERMINED
    assert odd[None].rejected and odd[None].score == 0


def test_every_label_is_learned(spark):
    # Made-up languages: each has its own few syllables.
    generator = random.Random(9)
    consonants, vowels = "bcdfghjklmnpqrstvwxz", "aeiouy"
    everything = [a + b for a in consonants for b in vowels]
    syllables = {f"l{i:03d}": generator.sample(everything, 6) for i in range(130)}
    rows = [
        (" ".join("".join(generator.choices(syllables[lang], k=3)) for _ in range(40)), lang)
        for lang in syllables
        for _ in range(12)
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(docs)
    assert model.languages == sorted(syllables)
    right = [model.predict(" ".join("".join(generator.choices(of, k=3)) for _ in range(60)))[0] == lang for lang, of in syllables.items()]
    assert np.mean(right) > 0.95


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"], ["aa", "bb", "cc"]])
def test_unlearned_languages_are_rejected_and_mixed_texts_kept(learned):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"], "cc": ["eau", "oi", "ment", "é"]}
    syllables["dd"] = ["wyx", "zv", "ypp", "jaq"]
    generator = random.Random(8)

    def text(*langs):
        return " ".join("".join(generator.choices(syllables[x], k=3)) for x in langs for _ in range(generator.randint(20, 60)))

    labels = learned * 60
    model = language.fit([text(x) for x in labels], labels)
    assert all(model.predict(text("dd"))[2] for _ in range(50))
    assert not any(model.predict(text(*learned))[2] for _ in range(50))


def test_a_text_held_by_many_rows_is_learned_once(spark, monkeypatch):
    docs = spark.createDataFrame([(f"text {max(i, 500)}", "en") for i in range(900)], "text string, lang string")
    sample = language.labelled_sample(docs, language.Training(rows_per_language=1000))
    assert sorted(sample["text"]) == [f"text {i}" for i in range(500, 900)]
    learned = []
    monkeypatch.setattr(personal.SkipChain, "fit", lambda self, graphs: learned.extend(graphs))
    personal.train(docs, rows=1000)
    assert len(learned) == 400


def test_without_labels_nothing_is_rejected(spark):
    docs = documents(spark)
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 0)).where("false")
    found = language.identify(docs, language.train(unlabelled))
    assert found.where("rejected or lang_pred <> 'und'").count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="top-header"><a href="/">Home</a></div>
<nav><ul><li><a href="/a">A</a></ul></nav><div class="content"><h2>Head&amp;line</h2><p>First  text
with <b>bo</b>ld and <a href="/x">one link</a>, going on for a while.<p>Second text that is about as long as the first.
<ul><li>an item<li>another</ul><script>var t = "</p>";</script></div><div id="comments"><p>I liked this article, a long
comment on all of it, longer than most.</p></div><form>Sign up</form><footer>Imprint</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>x</nav>"), (5, "u", "plain &lt;text")]
    found = {r.page_id: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == (
        "Head&line First text with bold and one link, going on for a while. "
        "Second text that is about as long as the first. an item another"
    )
    assert [found[i].text for i in (2, 3, 4, 5)] == ["", "", "", "plain <text"]
    assert found[1].n_chars == len(found[1].text)


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout no-sidebar"><article>{}</article></div>',
        '<div class="menu-layout"><main>{}</main><div class="menu">Home</div></div>',
        '<form action="/"><input name="state"><div>{}</div></form><div><p>Imprint</p></div>',
        '<div role="dialog"><article>{}</article></div>',
        '<div id="overlay"><div class="text">{}</div></div>',
        '<div class="cookie-consent"><p>' + "We use cookies. " * 40 + "</p></div><article>{}</article>",
        "<main><article>{}</article><div id='comments'><article><p>" + "I agree. " * 90 + "</p></article></div></main>",
        "<div class='text'>{}</div><div id='comments'><p>" + "I agree. " * 90 + "</p></div>",
        "<div class='site-nav-wrap'><article>{}</article></div><div id='comments'><article>I agree.</article></div>",
    ],
)
def test_names_and_forms_around_the_main_text_do_not_drop_it(page):
    text = "<h1>Title</h1><p>" + "First words of a text. " * 6 + "</p><p>" + "Then some more words. " * 6 + "</p>"
    assert pages.main_text(page.replace("{}", text)) == " ".join(re.sub("<[^>]+>", " ", text).split())


@pytest.mark.parametrize("around", ["<div class='content'>{}</div>", "{}", "<div><div><h1>Title</h1>{}</div></div>"])
@pytest.mark.parametrize("section", ["<div>{}</div>", "<section><div>{}</div></section>"])
def test_unequal_sections_all_belong_to_the_main_text(around, section):
    sections = [
        f"<h2>Part {i}</h2>" + f"<p>{('word%d ' % i) * (length // 6)}</p>" * 2 for i, length in enumerate([200, 500, 60, 120])
    ]
    text = around.replace("{}", "".join(section.replace("{}", s) for s in sections))
    for menu in ("", "<div><a href='/'>Home</a> <a href='/b'>All the news</a></div>"):
        page = f"<body>{menu}{text}<footer>Imprint</footer></body>"
        assert pages.main_text(page) == " ".join(re.sub("<[^>]+>", " ", text).split())


# Addresses and numbers below are made up.
PERSONAL = [
    "write to jo.doe@mail.example.com or a@b.c_d@e.f@g.h", "at 10.0.0.255, not 256.1.1.1, 1.2.3.4.5.6.7.8 nor 001.2.3.4",
    "card 4111 1111 1111 1111 and 4111111111111112", "call +1 (555) 010-9999 or +12", "@a.b x@ y@z", None, "",
    "7" * 3000 + ".", "x" * 5000 + "@", "ü +49 30 1234567 ü",
]


def _plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        found += [("card", *m.span())] if 14 <= len(digits) <= 19 and luhn % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] if 10 <= sum(map(str.isdigit, m[0])) <= 15 else []
    return sorted(found, key=lambda s: (s[1], personal.KINDS.index(s[0])))


def test_personal_data_matches_the_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in personal.find(docs, personal.train(docs)).collect():
        expected = _plain_spans(PERSONAL[row.doc_id] or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(s[0] == kind for s in expected) for kind in personal.KINDS
        )
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
