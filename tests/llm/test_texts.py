"""Chat windows, page text, benchmark passages and personal data."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from microsurvey.llm import chat, contamination, personal, web

# Made up for the test, like every turn below: text that looks like the template's own marks.
MARKUP = r"\### <turn:user> \l </turn> \b ok"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_targets_are_read_back_at_any_budget(spark):
    pick = random.Random(1)
    rows = [(c, t, ("system", "user", "assistant")[t % 3], " ".join(pick.choices([MARKUP, "é", "a b", "\n"], k=pick.randrange(6)))) for c in range(6) for t in range(c * 4 + 1)]
    rows += [(50, None, None, None), (51, 0, "</turn>", MARKUP), (52, 1, "assistant", "x"), (52, 1, "assistant", "x")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window long")
    for budget, history in ((10_000, 100), (40, 12), (1, 0)):
        windows = chat.format_windows(frame, budget, history)
        for r in chat.read_back(windows).collect():
            turns = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"]))
            loss = "".join(text for _, role, text in turns if role == "assistant")
            assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
            assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
            assert r["loss_sha256"] == sha(loss)
    assert chat.read_back(chat.format_windows(frame.limit(0))).isEmpty()


def test_later_windows_repeat_the_system_turn_and_limited_history(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, t, "user" if t % 2 else "assistant", f"turn {t} says more") for t in range(1, 9)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(frame, budget=22, history=6).orderBy("window").collect()
    assert len(windows) > 2
    for w in windows[1:]:
        assert w["text"].startswith("<turn:system>be kind</turn>") and w["n_repeated"] == 2
    targets = [w["text"][s["start"] - 1 :][: s["length"]] for w in windows for s in w["loss"]]
    assert targets == [f"turn {t} says more" for t in (2, 4, 6, 8)]


def test_a_conversation_of_very_many_turns(spark):
    n = 20_000
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    frame = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.repeat(F.lit("word "), F.lit(20)).alias("text"))
    found = chat.read_back(chat.format_windows(frame)).collect()
    assert [(r["n_turns"], r["loss_chars"]) for r in found] == [(n, n // 2 * 100)]
    assert found[0]["turns_sha256"] == sha("".join(f"{('user', 'assistant')[t % 2]}\n{'word ' * 20}\n" for t in range(n)))


def test_page_text(spark):
    prose = "It was the best of times and it was the worst of times, and so on. " * 4
    page = f"""<html><head><title>no</title><style>p{{}}</style><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><div><h2>Title</h2><p>{prose}<p>Short&nbsp;&amp;\n  sweet.<p>{prose}</div>
      <div id="comments"><p>{prose}</div><script>var a = "<p>no</p>"</script><footer>&copy; me</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<article><p>One<br>line</p>two</article>")]
    found = {r["page_id"]: r for r in web.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"].split("\n")[-3:] == [prose.strip(), "Short & sweet.", prose.strip()]
    assert not re.search("cookies|Home|no$|me$", found[1]["text"], re.M)
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", ""]
    assert (found[5]["text"], found[5]["n_chars"]) == ("One line\ntwo", 12)


def test_names_and_forms_around_the_article_do_not_hide_it():
    prose = ("It was the best of times and it was the worst of times, and so on. " * 4).strip()
    comment = "This is what I think of the article and of all that was said in it. " * 4
    comments = f'<div id="comments"><article>{comment}</article></div>'
    for start in (
        '<div class="layout has-sidebar"><article>',
        '<div class="sidebar-layout"><article>',
        '<div class="page comments-open"><main>',
        '<div class="no-sidebar"><div>',
        "<form><div><main>",
        "<form><div><h1></h1>",
    ):
        end = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", start)))
        assert web.main_text(f"<body>{start}<p>{prose}</p>{end}{comments}") == prose
    assert web.main_text(f'<body><div class="sidebar"><p>{prose}</p></div><form><p>{prose}</p></form>{comments}') == ""


def test_text_rules_keep_whole_articles_without_markup():
    """Headings, last words and languages without known stop words; a page made up for the test."""
    prose = "The council of the town has met in the old hall and it was decided that the bridge is to be built again by the end of the year. " * 2
    russian = "Городской совет собрался в старом зале и решил построить мост заново до конца года, как просили жители обоих берегов реки. " * 2
    menu = '<ul><li><a href="/">Start</a><li><a href="/a">About the town and the people of the town</a></ul>'
    for text in (prose, russian):
        expected = "\n".join(["A new bridge", text.strip(), "So be it."])
        assert web.main_text(f"<body><nav>Menu</nav><h1>A new bridge</h1><p>{text}</p><p>So be it.</p><footer>Imprint</footer>") == expected
        assert web.main_text(f"<body>{menu}<p>{text}</p>{menu}") == text.strip()
    assert web.main_text("<body><p>Hello</p><p>there</p>") == ""
    assert web.main_text('<article><p>See <a href="/x">the whole list of all the bridges</a></p></article>') == "See the whole list of all the bridges"


def fewest_edits(item: str, text: str) -> int:
    before = [0] * (len(text) + 1)
    for i, c in enumerate(item):
        now = [i + 1]
        for j, x in enumerate(text):
            now.append(min(before[j] + (c != x), before[j + 1] + 1, now[-1] + 1))
        before = now
    return min(before)


def test_passages_within_the_edit_budget_are_found(spark):
    pick = random.Random(6)
    words = [f"{a}{b}{c}" for a in "btkmr" for b in "aeiou" for c in "nlst"]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    items = [(i, prose(30)) for i in range(8)] + [(90, None), (91, "too short"), (None, prose(30))]
    documents, expected = [(900, None), (901, ""), (902, prose(5000))], set()
    for i in range(60):
        item_id, item = items[i % 8]
        copy = list(item)
        for _ in range(i % 12):
            copy[pick.randrange(len(copy))] = pick.choice(["", "x", "yz"])
        text = f"{prose(pick.randrange(40))} {''.join(copy)} {prose(20)}"
        documents.append((i, text.upper().replace(" ", ", ") if i % 2 else text))
        n = contamination.EXCERPT
        parts = (item, *(item[k : k + n] for k in range(len(item) - n + 1)))
        if any(fewest_edits(part, contamination.normalized(text)) <= int(len(part) * contamination.MAX_EDIT_SHARE) for part in parts):
            expected.add((i, item_id))
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.find_passages(frame, benchmark).collect()} == expected
    kept = {r["doc_id"] for r in contamination.drop_contaminated(frame, benchmark).collect()}
    assert kept == {i for i, _ in documents} - {i for i, _ in expected}
    assert contamination.find_passages(frame, benchmark.limit(0)).isEmpty()


def test_excerpts_of_items_are_found(spark):
    pick = random.Random(7)
    prose = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    item, n = prose(400), contamination.EXCERPT
    changed = item[200:220] + "0" + item[221:240] + item[241 : 201 + n]
    parts = [item[:n], item[170 : 170 + n], item[-n:], changed, item[100 : 100 + n - 10], item[:20] + prose(n) + item[20:40], item]
    documents = spark.createDataFrame([(i, f"{prose(60)}{part}{prose(60)}") for i, part in enumerate(parts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["start"], r["end"], r["edits"]) for r in contamination.find_passages(documents, benchmark).collect()}
    assert found.keys() == {0, 1, 2, 3, 6}
    assert [found[i] for i in (0, 1, 2, 6)] == [(60, 60 + n, 0)] * 3 + [(60, 460, 0)]
    assert 0 < found[3][2] <= 2
    assert {r["doc_id"] for r in contamination.drop_contaminated(documents, benchmark).collect()} == {4, 5}


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and personal.luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
)


def test_formats_equal_plain_patterns():
    pick = random.Random(8)
    texts = ["".join(pick.choices("0123456789..  --++()@@ab_%é", k=pick.randrange(80))) for _ in range(20_000)]
    # A made-up card number, whose check digit fits and then doesn't.
    texts += ["4539 5787 6362 1486", "4539578763621487", "a@b.c@d.e", "1" * 5000, "x" * 50_000 + " a@b.c"]
    for text in texts:
        found = [(m.start(), m.end(), kind) for kind, p, fits in PATTERNS[: 4 if len(text) < 9999 else 0] for m in re.finditer(p, text) if fits(m[0], re.sub(r"\D", "", m[0]))]
        assert len(text) > 9999 or personal.format_spans(text) == personal.in_order(found)


def test_patterns_learnt_from_seeds_find_other_formats(spark):
    # Made-up people and numbers.
    rows = [(i, f"please call me +49 171 55501{i:02d} or write, the order {i}123456 is late") for i in range(20)]
    rows += [(100, "you can call me 0171-5550199, the order 99123456 is late"), (101, None), (102, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = personal.learn_patterns(documents)
    assert patterns == {"call me": "phone"}
    found = {r["doc_id"]: r for r in personal.find_personal_data(documents, patterns).collect()}
    assert (found[100]["n_phone"], found[100]["base_spans"], found[100]["spans"]) == (0, "", "phone:16:28")
    assert found[3]["spans"] == found[3]["base_spans"] == "phone:15:30"
    assert found[101]["spans"] == found[102]["spans"] == ""
    assert personal.learn_patterns(documents.limit(0)) == {}


def test_numbers_in_groups_are_whole():
    # Made-up numbers.
    for text, number in (
        ("call me (017) 555-7713, please", "(017) 555-7713"),
        ("call me 0171 555 0199.", "0171 555 0199"),
        ("call me 0171 / 555 - 0199 or 20", "0171 / 555 - 0199"),
        ("call me (0171 555 0199)", "0171 555 0199"),
        ("call me 01715550199 10.0.0.1", "01715550199"),
        ("call me 0171 555 0199 3rd floor", "0171 555 0199"),
        ("call me 0171-5550199x 12", "0171-5550199x"),
    ):
        ((_, start, end),) = [s for s in personal.slots(text, {"call me": "phone"})]
        start, end = personal.whole_number(text, start, end, [s for s, _, _ in personal.format_spans(text)])
        assert text[start:end] == number


def test_any_number_of_patterns_is_scored(spark, monkeypatch):
    # Made-up people and numbers. "the of" has the most seeds but mostly leads elsewhere.
    rows = [(i, f"please call me +49 171 55501{i:02d} or the of +49 171 55502{i:02d}") for i in range(20)]
    rows += [(i, f"the of +49 171 55503{i} and the of nothing, the of nothing") for i in range(30, 60)]
    rows += [(100, "you can call me 0171-5550199"), (100, "you can call me 0171-5550199"), (None, "a@b.example"), (101, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = personal.learn_patterns(documents)
    expected = sorted(map(str, personal.find_personal_data(documents, patterns).collect()))
    assert patterns == {"call me": "phone"} and sum("spans='phone:16:28'" in r for r in expected) == 2
    monkeypatch.setattr(personal, "MAX_BROADCAST_PATTERNS", 0)
    table = personal.learn_patterns(documents)
    assert [tuple(r) for r in table.collect()] == [("call me", "phone")]
    assert sorted(map(str, personal.find_personal_data(documents, table).collect())) == expected


def test_long_benchmark_items_are_found_in_windows():
    """A made-up item longer than a window: excerpts from everywhere in it, also across the windows' edges."""
    item = " ".join(f"{w}{i}" for i in range(900) for w in ("ka", "lo"))
    index = contamination.Index([(1, item)])
    assert index.overlap <= 2 * contamination.WINDOW + contamination.Q
    for at in range(0, len(item) - 60, 997):
        assert [found[0] for found in index.find(f"{'other words ' * 9}{item[at : at + 60]}{' and more' * 9}")] == [1]
    edge = contamination.WINDOW - contamination.EXCERPT // 2
    assert index.find(item[edge : edge + contamination.EXCERPT])
    assert index.find(item[-contamination.EXCERPT :])
    assert not index.find("other words " * 500)
