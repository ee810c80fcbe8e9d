"""Main text of web pages, block by block in two passes.

Markup that names a block's purpose takes it out, or into the article. The first
pass decides each other block on its own: it is bad when it consists of links,
and good when it is long and full of function words, as prose is. In languages
whose function words aren't known, length alone tells. Short blocks remain
ambiguous. In the second pass they take the label of the nearest decided
neighbours.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from microsurvey.llm.common import load, map_texts

# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template iframe svg object canvas select option button textarea".split())
# Elements that hold no article text.
SURROUNDING = frozenset("nav footer aside menu dialog".split())
# Words in a class, id or role that say the same of any element.
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead cookie cookies consent notice newsletter subscribe signup popup modal overlay "
    "social share sharing related recommended comment comments reply replies disqus widget copyright pagination toolbar "
    "contentinfo complementary search dialog".split()
)
# Those of them that hold texts of others, which may be articles too.
OTHERS_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion related recommended comment comments reply "
    "replies disqus widget".split()
)
# With one of these, as in "no-sidebar", a name says what the page has, not what the element is.
STATES = frozenset("has no with without".split())
ARTICLE = frozenset(("article", "main"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are with as be this by from at or have not "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un du une que est pour qui dans par sur au plus pas ne se ce il elle avec "
    "el los las y del por con no una su para al lo como más o pero sus".split()
)
WORD = re.compile(r"[^\W\d_]+")
NAMES = re.compile(r"[a-z]+")

MAX_LINK_SHARE = 0.5
SHORT = 70
LONG = 200
FEW_STOP_WORDS = 0.1
MANY_STOP_WORDS = 0.2
# A page with a smaller share of stop words is in another language.
KNOWN_LANGUAGE = 0.03


class Blocks(HTMLParser):
    """Collects text, characters in links and element of each block.

    What an element's name says of it, or that it is a form, doesn't count if
    the page's main element or first article turns up inside, so labels are
    settled at the end.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        # The place of the parent (or -1) and what the markup says: hidden, bad, named, others, form, header, good or None.
        self.elements: list[tuple[int, str | None]] = []
        self.blocks: list[tuple[str, int, int]] = []
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False
        self.found: set[str] = set()

    def inner(self) -> int:
        return self.open[-1][1] if self.open else -1

    def hidden(self) -> bool:
        return bool(self.open) and self.elements[self.inner()][1] == "hidden"

    def release(self, *kinds: str) -> None:
        """Let the open elements of these kinds say nothing."""
        for _, at in self.open:
            if self.elements[at][1] in kinds:
                self.elements[at] = (self.elements[at][0], None)

    def labelled(self) -> list[tuple[str, int, str | None]]:
        """The blocks with their labels; None where markup decides nothing."""
        labels: list[str | None] = []
        for parent, says in self.elements:
            label = labels[parent] if parent >= 0 else None
            if says in ("bad", "named", "others", "form") or (says == "header" and label != "good"):
                label = "bad"
            elif says == "good" and label is None:
                label = "good"
            labels.append(label)
        return [(text, linked, labels[at] if at >= 0 else None) for text, linked, at in self.blocks]

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append((text, self.linked, self.inner()))
        self.pieces, self.linked, self.in_link = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            if tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        if tag == "body" and self.hidden():
            self.open.clear()  # a head that was never closed
        if tag in VOID or tag == "p":
            return
        parts = [set(NAMES.findall(name)) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
        named = {w for words in parts if not words & STATES for w in words} if tag not in ("html", "body") else set()
        says = None
        if self.hidden() or tag in HIDDEN:
            says = "hidden"
        elif tag in SURROUNDING:
            says = "bad"
        elif named & OTHERS_NAMES:
            says = "others"
        elif named & SURROUNDING_NAMES:
            says = "named"
        elif tag in ("form", "header"):
            says = tag
        elif tag in ARTICLE:
            says = "good"
        if says != "hidden" and "main" not in self.found:
            if tag == "main" or ("role", "main") in attrs:
                self.found.add("main")
                self.release("named", "others", "form")
                says = "good" if tag == "main" else None
            elif tag == "article" and "article" not in self.found and says != "others":
                if not any(self.elements[at][1] in ("bad", "others") for _, at in self.open):
                    self.found.add("article")
                    self.release("named", "form")
                    says = "good"
            elif tag == "h1":  # the page's heading: the form is around the page
                self.release("form")
        self.elements.append((self.inner(), says))
        self.open.append((tag, len(self.elements) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden():
            self.pieces.append(data)
            if self.in_link:
                self.linked += len("".join(data.split()))


def stop_word_share(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)


def first_label(text: str, linked: int, label: str | None, known_language: bool) -> str:
    """``good``, ``bad`` or ``short``, from a block's own properties."""
    if label == "good":
        return "good"
    if linked > MAX_LINK_SHARE * len("".join(text.split())):
        return "bad"
    if len(text) < SHORT:
        return "short"
    if not known_language:
        return "good" if len(text) >= LONG else "short"
    density = stop_word_share(text)
    if density >= MANY_STOP_WORDS or (density >= FEW_STOP_WORDS and len(text) >= LONG):
        return "good"
    return "short" if density >= FEW_STOP_WORDS else "bad"


def settle(labels: list[str]) -> list[str]:
    """Labels with each ``short`` one replaced by that of its nearest decided neighbours; where they differ, by ``bad``.

    At the edges the only neighbour decides, so a heading stays with the first paragraph.
    """
    before, after = [None] * len(labels), [None] * len(labels)
    for found, order in ((before, range(len(labels))), (after, reversed(range(len(labels))))):
        last = None
        for i in order:
            last = found[i] = labels[i] if labels[i] != "short" else last
    return ["good" if {a, b} - {None} == {"good"} else "bad" for a, b in zip(before, after)]


def main_text(html: str) -> str:
    """The good blocks of a page, one on each line."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = [block for block in parser.labelled() if block[2] != "bad"]
    known = stop_word_share(" ".join(text for text, _, label in blocks if label is None and len(text) >= SHORT)) >= KNOWN_LANGUAGE
    labels = settle([first_label(*block, known) for block in blocks])
    return "\n".join(text for (text, _, _), label in zip(blocks, labels) if label == "good")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` of every page, from its whole ``html``.

    A page that is null, empty or has no article text gives an empty text.
    Repeated rows are answered each; further columns are left out.
    """

    def start():
        def one(page_id: int, url: str | None, html: str | None) -> tuple:
            text = main_text(html or "")
            return page_id, url, text, len(text)

        return one

    return map_texts(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", start)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(load(spark, data_dir, "pages"))
