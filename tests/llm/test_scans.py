"""Scanners, page extraction and vectors. Credentials, people and pages are made up for the tests."""

import random
import re

import numpy as np

from ledgerflow.llm import pages
from ledgerflow.llm.licences import TEMPLATES, find_licences
from ledgerflow.llm.personal_data import accepted_patterns, candidates, emails, fixed_spans
from ledgerflow.llm.secrets import find_secrets, scan_secrets
from ledgerflow.llm.spans import Covered
from ledgerflow.llm.vectors import near_duplicate_vectors


def test_secrets_follow_constants_to_sensitive_names():
    text = 'seed = "Zk39fjw02KdlQ"\ntitle = "Zk39fjw02KdlR"\ndb_passphrase = seed\n'
    assert find_secrets(text) == [("literal", 8, 21, False)]
    assert find_secrets("") == find_secrets("a token: the sign of a king") == []


def test_secrets_in_aligned_and_typed_declarations():
    for before in ("passphrase" + " " * 20 + "=" + " " * 300, "db_passphrase: str = ", "const apiCredential: string = ", "passphrase?: Optional[str]    = ", "error: passphrase = "):
        assert find_secrets(f'{before}"Zk39fjw02KdlQ"') == [("literal", len(before) + 1, len(before) + 14, False)], before
    assert find_secrets('title: str = "Zk39fjw02KdlQ"\npassphrase: str\n') == []


def test_fixed_secret_patterns_do_not_retry():
    assert [s[:3] for s in find_secrets("token:token:abcdefgh")] == []
    assert [s[:3] for s in find_secrets("é API_KEY = 'abcdef' AKIA" + "A1" * 8)] == [("assign", 2, 19), ("access", 21, 41)]
    assert find_secrets("ſecret=abcdefg") == []  # only ASCII letters match in either case


def test_scan_covers_null_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r.spans for r in scan_secrets(docs).collect()] == [[], []]
    assert scan_secrets(docs.where("false")).count() == 0


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab.@- "), 24))
        assert emails(text) == [m.span() for m in plain.finditer(text)], text
    assert emails("a" * 300_000) == []


def test_personal_data_needs_evidence():
    text = "Call 1.2.3.4, 4111 1111 1111 1111 or +1 (555) 555-2485; 300.1.1.1"
    assert [s[0] for s in sorted(fixed_spans(text), key=lambda s: s[1])] == ["ip", "card", "phone"]
    found = candidates("My contact, social security 123-45-6789, version 12.34.56.78")
    assert [s[0] for s in found if not s[3]] == ["number"]
    strong, weak = ("number", "++000+0", 50), ("number", "0-0000-", 900)
    assert accepted_patterns([strong, weak]) == ["number:++000+0"]
    assert accepted_patterns([]) == []


def test_single_strong_evidence_is_enough():
    found = candidates("Write to jane (at) example (dot) org. Peter Smith came. Number 4524 1322 60")
    judged = [(k, votes, 3) for k, _, _, _, votes in found]
    others = [("number", "--000000", 9000), ("number", "0-0000-0", 5000)]
    assert [k for k, _, _ in judged] == ["address", "person", "number"]
    for patterns in (judged, judged + others):
        assert [p.split(":")[0] for p in accepted_patterns(patterns)] == ["address", "person"]


def test_licences_with_changed_words():
    text = "intro\nReleased under the MIT License.\nLicensed under the Apache Licence, Version 2.0.\nend"
    assert [(f[0], f[3]) for f in find_licences(text)] == [("MIT", 0), ("Apache-2.0", 1)]
    assert find_licences("A licence to print money") == find_licences("") == []


def test_licences_keep_their_own_names():
    names = lambda text: [f[0] for f in find_licences(text)]
    assert names("Released under the BSD License.") == ["BSD"]
    assert names("released under the Apache License") == ["Apache"]
    assert names("It is released under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert names("This work is licensed under the GNU General Public License v3.") == ["GPL-3.0"]
    assert names("Released under the Eclipse License.") == []
    for name, text in TEMPLATES.items():
        assert names(text) == [name.removesuffix(" short").removesuffix(" named")], name
    assert names(TEMPLATES["LGPL-2.1"].replace("library", "program")) == ["LGPL-2.1"]
    assert names(TEMPLATES["BSD-3-Clause"].replace("the copyright holder", "Example Inc.")) == ["BSD-3-Clause"]


def test_short_licences_in_long_lines():
    text = "The works of this house are made in a shop of the town and you can see them there, subject to the hours of the people who use and sell them. "
    text = text * 4 + "The software of the shop is free of charge to any person, and the terms of the notice are in the files of this copy. "
    for notice in ("All rights reserved.", "Licensed under CC BY 4.0."):
        assert [f[1:3] for f in find_licences(text + notice)] == [(len(text), len(text + notice) - 1)]


PAGE = (
    '<html><head><title>T</title></head><body><header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>'
    '<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<p>Second.<div class="ad">Buy</div><script>var x="<p>no</p>"</script></article>'
    '<section id="comments"><p>Nice!</p></section><footer>End</footer></body></html>'
)


def test_main_text_leaves_out_everything_around_it(spark):
    costs = pages.tag_costs(pages.tag_counts([PAGE]))
    assert pages.main_text(PAGE, costs) == "A & B\nFirst bold text.\nSecond."
    table = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in pages.extract_main_text(table).collect()} == {1: "A & B\nFirst bold text.\nSecond.", 2: "", 3: ""}


def test_main_text_keeps_blocks_that_only_mention_layout():
    costs = pages.tag_costs(pages.tag_counts([PAGE]))
    text = "Many plain words make up this page and all of them count. " * 3
    for name in ("content has-sidebar", "sidebar"):
        assert pages.main_text(f'<body><div class="{name}"><p>{text}</p></div><div class="menu">Home</div></body>', costs) == text.strip()
    page = f'<article><p>{text}</p><section id="related-work"><p>Others did this before.</p></section><div class="related-posts">More</div><p>{text}</p></article>'
    assert pages.main_text(page, costs) == f"{text.strip()}\nOthers did this before.\n{text.strip()}"


def test_left_out_elements_end_without_closing_tags():
    costs = pages.tag_costs(pages.tag_counts([PAGE]))
    page = '<article><p>First words.<p class="ad">Buy <b>now<p>Second words.<ul><li>One<li class="share">Send<li>Two<li class="share">Post</ul><p>Last words.</article>'
    assert pages.main_text(page, costs) == "First words.\nSecond words.\nOne\nTwo\nLast words."


def test_best_region_equals_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(200):
        scores = rng.integers(-4, 5, 12).astype(float).tolist()
        start, end = pages.best_region(scores)
        assert sum(scores[start:end]) == max([0.0, *(sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13))])


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = [(c + rng.normal(size=8) * 0.15).tolist() for c in centres for _ in range(25)]
    vectors += [vectors[0], [2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.where(near, component[None, :], len(vectors)).min(axis=1)
    expected = {i: (int(near[i].sum()) - 1, int(component[i])) for i in range(len(vectors))}
    n = len(vectors)
    expected |= {n + i: (0, n + i) for i in range(6)} | {n + 6: (1, n + 6), n + 7: (1, n + 6)}
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, block_vectors=60).collect()}
    assert got == expected


def test_votes_found_decide_what_is_personal():
    patterns = "0+000000 0+00+000 0+000+00 0+0000-0 0-00+000 0+00+0-0 ++000000 0+00++00 -+000000".split()
    often = lambda *powers: [("number", v, 10**n) for v, n in zip(patterns, powers)]
    trusted, doubted = accepted_patterns(often(1, 4, 6, 6, 6, 0, 2, 0, 3)), accepted_patterns(often(4, 0, 2, 4, 6, 4, 2, 0, 4))
    assert "number:0+000+00" in trusted and "number:0+000+00" not in doubted
    assert not {"number:0+000000", "number:0+0000-0"} & {*trusted, *doubted}  # a length alone is no evidence


def test_covered_stretches_equal_a_plain_search():
    rng = random.Random(8)
    stretches = [(a, a + rng.randrange(1, 9)) for a in rng.sample(range(200), 30)]
    covered = Covered(stretches)
    for a in range(210):
        for b in range(a + 1, a + 8):
            assert covered.holds(a, b) == any(x <= a and b <= y for x, y in stretches)
            assert covered.meets(a, b) == any(x < b and a < y for x, y in stretches)


def test_many_notices_in_one_text():
    line = "Some words of a made-up file. Released under the MIT License.\n"
    found = find_licences(line * 1200)
    assert len(found) == 1200 and {f[0] for f in found} == {"MIT"}
    assert all(i * len(line) <= f[1] < f[2] <= (i + 1) * len(line) for i, f in enumerate(found))


def test_pages_inside_a_form_keep_their_text(spark):
    article = " ".join(f"word{i}" for i in range(60))
    page = f"<html><body><form action='/'><div class='nav'><a href='/'>Home</a></div><div><p>{article}</p></div><form><input>Sign up</form></form></body></html>"
    shop = f"<html><body><div><p>{article}</p></div><form>Your e-mail address <button>Send</button></form></body></html>"
    table = spark.createDataFrame([(1, page), (2, shop)], "page_id long, html string")
    assert {r.page_id: r.text for r in pages.extract_main_text(table).collect()} == {1: article, 2: article}
