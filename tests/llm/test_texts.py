"""Text operators on small rows.  All texts, addresses and numbers are made up for the tests."""

import random
import re
from collections import Counter

from hostmetrics.llm import licenses, main_text, personal_data, quality, url_filter

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1]))
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), number, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(3)
    parts = "a@b.c @ . 1 0 23 4532015112830366 + +1\x20 - ( ) x _ @d.e 256 1.2.3.4 é .5 %".split(" ") + [" "]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert [(s.kind, s.start, s.end) for s in personal_data.base_spans(text)] == plain_spans(text), text


def test_patterns_find_unseen_identifiers(spark):
    seeds = [f"Dear member no: {i}{i}@mail.example of the club" for i in range(1, 9)]
    texts = [*seeds, "Dear member no: KX-20419-7 of the club", "in the year 123456 of the club", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    patterns = personal_data.learn_patterns(docs)
    assert "no: " in patterns and "the year " not in patterns
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, patterns).collect()}
    assert spans[8] == ["identifier"] and spans[9] == spans[10] == spans[11] == [] and spans[0] == ["email"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, patterns).collect()}
    assert masked[8] == "Dear member no: <identifier> of the club" and masked[10] is None
    assert personal_data.learn_patterns(docs.limit(0)) == frozenset()


def test_patterns_are_counted_as_whole_words(spark):
    seeds = [f"member id: {i}{i}@mail.example" for i in range(1, 6)]
    long = [f"Krankenversicherungsnummer: {i}{i}@mail.example" for i in range(1, 6)]
    texts = [*seeds, *long, "Jo said: no. They paid: yes. " * 9, "New id: KX-20419-7", "Krankenversicherungsnummer: KX-20419-8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert "id: " in patterns
    spans = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, patterns).collect()}
    assert spans[10] == [] and spans[11] == spans[12] == ["identifier"]


def test_patterns_without_fixed_forms_are_learnt_from_values_found(spark):
    seeds = [f"member no: {i}{i}@mail.example" for i in range(1, 30)]
    shared = [f"{front} KX-2041{i}-7" for i in range(4) for front in ("member no:", "passport code:")]
    more = [f"{front} QW-7733{i}-5" for i in range(4) for front in ("passport code:", "badge sign:")]
    docs = spark.createDataFrame(list(enumerate([*seeds, *shared, *more, "badge sign: ZZ-90817-1"])), "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert {"no: ", "code: ", "sign: "} <= patterns
    assert all(r.spans for r in personal_data.find_personal_data(docs, patterns).collect())


def test_patterns_in_several_passes(spark, monkeypatch):
    fronts = ["member no: ", "passport code: ", "badge sign: "]
    seeds = [f"{front}{i}{i}@mail.example" for front in fronts for i in range(1, 6)]
    text = ", then ".join(f"{front}KX-2041{i}-7" for i, front in enumerate(fronts))
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate([*seeds, text])], "doc_id long, text string, n_chars int")
    monkeypatch.setattr(personal_data, "BATCH_PATTERNS", 1)
    patterns = personal_data.learn_patterns(docs)
    assert set(patterns) == {*fronts, "no: ", "code: ", "sign: "} and len(list(patterns.batches())) > 1
    found = {r.doc_id: [text[s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(docs, patterns).collect()}
    assert found[15] == [f"KX-2041{i}-7" for i in range(3)]
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs, patterns).collect()}
    assert masked[15].text == ", then ".join(f"{front}<identifier>" for front in fronts) and len(masked[15]) == 3


def test_quality_measures_and_held_out_accuracy(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choice("the of and in river stone house green walks over".split()) + rng.choice("abcd") for _ in range(200)) for _ in range(240)]
    bad = [" ".join(rng.choice("buy now!! win $$$ click cheap".split()) + rng.choice("abcd") for _ in range(200)) for _ in range(240)]
    docs = spark.createDataFrame(list(enumerate([*good, *bad, None, "", "a b"])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 240)) for i in range(0, 480, 2)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.assess(docs, quality.fit(docs, labels)).collect()}
    right = [rows[i].kept == (i < 240) for i in range(1, 480, 2)]  # documents without a label
    assert sum(right) >= 0.97 * len(right) and not rows[480].kept and not rows[481].kept and len(rows) == 483
    text = "a b c d\n\nx\na b c d\n \nx $#"
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    assert quality.measure(text, quality.fit(docs.limit(0), labels).weights)[:5] == (11, 12, 2, 1, len(covered))


def test_url_lists(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "b.com", "/"), (None, None, None)]
    urls = {
        "http://A.org/xy?q": ("a.org", "/xy", "a.org/x", "block"), "https://t.a.org/y": ("t.a.org", "/y", "org/", "allow"),
        "x://ab.com/": ("ab.com", "/", None, "allow"), "x://c.b.com#/": ("c.b.com", "", None, "allow"),
        "b.com/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert [tuple(r)[1:] for r in judged.orderBy("page_id").collect()] == list(urls.values())
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert {r.verdict for r in url_filter.judge_urls(pages, none).collect()} == {"allow"}


def test_license_scan(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 500)
    texts = {
        "Some prose.\nLicensed under the apache license version 2.0\nmore": ["Apache-2.0"], mit.replace(". ", ".\n"): ["MIT"],
        "Prose. Released under the MIT License. More prose follows here.": ["MIT"], "The license of the driver was under the car.": [],
        "": [], None: [],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    assert [r.licenses for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_licenses_across_lines_and_paragraphs(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 500)
    prose = "The river runs past the old mill and on to the sea, as it always has in the days of the miller."
    paragraphs = mit.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    texts = {
        f"{prose}\n\n{paragraphs}\n\n{prose}": ["MIT"],
        f"{prose} This work is licensed under the\nGNU General Public License, version 3. {prose}": ["GPL-3.0"],
        f"{prose} This work is licensed under the\nGNU Lesser General Public License, version 3. {prose}": ["LGPL-3.0"],
        f"{prose} Licensed under the MIT\nLicense. Licensed under the Apache\nLicense, Version 2.0. {prose}": ["Apache-2.0", "MIT"],
        f"{prose} Licensed under\nCC BY-NC-XY 4.0. {prose}": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == list(texts.values())
    assert [r.n_matches for r in rows] == [1, 1, 1, 2, 0] and rows[0].score == 1


def test_main_text():
    prose = "This is the story of a house that was built by the river, and it is told here for all of you with care."
    page = f"""<html><head><title>t</title><script>var a = "</p>";</script></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and you have to agree to all of them before it is of any use to you.</div>
    <article><header><h1>A &amp; B</h1></header><p>{prose}<p>Short&nbsp;one.<br>Same <b>block<p>x | y | z</p><aside>Ad</aside></article>
    <section id="comments"><p>{prose}</p></section><footer>&copy; me"""
    assert main_text.extract_text(page) == f"A & B\n\n{prose}\n\nShort one. Same block\n\nx | y | z"
    soup = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>Title</div><div>{prose}</div><div>End.</div><form>Name</form>"
    assert main_text.extract_text(soup).split("\n\n")[-2:] == [prose, "End."] and "One" not in main_text.extract_text(soup)
    assert main_text.extract_text(None) == main_text.extract_text("") == main_text.extract_text("<p") == ""


def test_main_text_in_other_languages():
    texts = {
        "ru": "Старый дом у реки построили сто лет назад, и с тех пор в нём жили рыбаки, учителя и один известный художник.",
        "ja": "川のそばにある古い家は百年前に建てられ、それ以来、漁師や教師、そして一人の有名な画家が住んでいました。",
        "ar": "بني البيت القديم بجانب النهر قبل مئة عام ومنذ ذلك الحين سكنه الصيادون والمعلمون ورسام مشهور واحد من أهل المدينة.",
    }
    menu = "<div>" + " ".join(f"<a href=/{i}>{i} {i}</a>" for i in range(9)) + "</div>"
    for text in texts.values():
        assert main_text.extract_text(f"{menu}<h1>1</h1><p>{text}</p><p>{text}</p>{menu}").endswith(f"{text}\n\n{text}")
        assert main_text.extract_text(f"{menu}<article>{menu}<p>{text}</p></article>{menu}") == text
        assert main_text.extract_text(f"<article>{menu}<p>{text[:20]}</p></article>") == text[:20].strip()


def test_main_text_keeps_linked_paragraphs_and_drops_linked_blocks():
    prose = "This is the story of a house that was built by the river, and it is told here for all of you with care."
    linked = f"<p>See <a href=1>{prose}</a></p>"
    history = f"<section class='social-history'><p>{prose}</p></section>"
    page = f"<article><h2><a href=2>Title</a></h2><p>{prose}</p>{linked}{history}<div class='social-links'>Us</div></article>"
    assert main_text.extract_text(page).split("\n\n") == ["Title", prose, f"See {prose}", prose]
    teaser = f"<a href=3><div>{prose}</div><div>More</div></a>"
    assert main_text.extract_text(f"<div><p>{prose}</p></div>{teaser}") == prose
    assert main_text.extract_text(f"<article><p>{prose}</p>{teaser}</article>") == prose
    unclosed = f"<ul><li><a href=4>Home</ul><p>{prose}</p>"
    assert main_text.extract_text(unclosed) == prose


def test_main_text_of_odd_tables(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "", "x"), (1, "u", "<p>Hi", "x")], "page_id long, url string, html string, text string")
    assert sorted((r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()) == [("", 0), ("", 0), ("Hi", 2)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_long_texts_full_of_license_lines(spark):
    lines = "Licensed under the MIT\nLicense. The river runs on.\nLicensed under the Apache\nLicense, Version 2.0. The mill stands. "
    docs = spark.createDataFrame([(1, lines * 300), (2, "The mill stands. " * 2000 + lines)], "doc_id long, text string")
    assert {tuple(r.licenses) for r in licenses.scan_licenses(docs).collect()} == {("Apache-2.0", "MIT")}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
